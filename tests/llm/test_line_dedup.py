"""Test the suffix array and line deduplication against brute-force reference implementations."""

import itertools
import os
import random

from dunwright.llm import queries, suffix_array
from dunwright.llm.line_dedup import TRIM_CHARS, RepeatedLines
from dunwright.session import create_small_dataframe
from tests.llm.corpus import documents, with_conflicting_columns

LONG_LINE = "This line has enough characters to count as a repeat by itself."


def make_repetitive_sequences() -> list[list[int]]:
    """Build random, periodic and duplicate sequences, plus long ones that differ by a single symbol."""
    rng = random.Random(0)
    base = [rng.randrange(3) for _ in range(60)]
    mutated = [
        base[rng.randrange(9) : pos] + [7] + base[pos + 1 :]
        for pos in (15, 16, 17, 24, 33, 40, 59)
    ]
    short = [[rng.randrange(2) for _ in range(rng.randint(1, 12))] for _ in range(30)]
    sequences = [
        base,
        base,
        *mutated,
        *short,
        [1] * 33,
        [1] * 16,
        [1] * 8,
        [2, -5] * 12,
        base[:8],
        base[:16],
        base[20:],
    ]
    rng.shuffle(sequences)
    return sequences


def make_sequences_df(spark, sequences):
    return create_small_dataframe(
        spark, enumerate(sequences), "sequence long, symbols array<long>"
    )


def all_suffixes(sequences):
    return [
        (symbols[offset:], seq_id, offset)
        for seq_id, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    ]


def reference_deduplicate_lines(texts: list[str]) -> list[str]:
    """Deduplicate long lines and pairs of consecutive non-blank lines, keeping the first occurrence."""
    seen, results = set(), []
    for text in texts:
        lines, deleted_indices = text.split("\n"), set()
        non_blank = [
            (i, line.strip(TRIM_CHARS))
            for i, line in enumerate(lines)
            if line.strip(TRIM_CHARS)
        ]
        for run in [
            *([entry] for entry in non_blank if len(entry[1]) >= 40),
            *itertools.pairwise(non_blank),
        ]:
            indices, content = zip(*run, strict=True)
            if content in seen:
                deleted_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted_indices)
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    sequences_df = make_sequences_df(spark, make_repetitive_sequences())
    sorted_suffixes = sorted(all_suffixes(make_repetitive_sequences()))
    lcp = [
        0,
        *(
            len(os.path.commonprefix([prev[0], curr[0]]))
            for prev, curr in itertools.pairwise(sorted_suffixes)
        ),
    ]
    suffixes_df, n_suffixes = suffix_array.suffix_array(sequences_df)
    actual_df = suffix_array.with_common_prefixes(suffixes_df, sequences_df).select(
        "index", "sequence", "offset", "common"
    )
    assert n_suffixes == len(sorted_suffixes)
    assert sorted(actual_df.collect()) == [
        (index, *suffix[1:], lcp[index]) for index, suffix in enumerate(sorted_suffixes)
    ]


def test_repeats_are_maximal_across_blocks_and_merge_levels(spark, monkeypatch):
    monkeypatch.setattr(suffix_array, "BLOCKS_PER_MERGE", 4)
    suffixes = all_suffixes(make_repetitive_sequences())
    expected = []
    for i, (symbols, seq_id, offset) in enumerate(suffixes):
        if max_lcp := max(
            (
                len(os.path.commonprefix([symbols, earlier[0]]))
                for earlier in suffixes[:i]
            ),
            default=0,
        ):
            expected.append((seq_id, offset, max_lcp))
    assert (
        sorted(
            suffix_array.find_earlier_repeats(
                make_sequences_df(spark, make_repetitive_sequences())
            ).collect()
        )
        == expected
    )


def test_removes_only_later_duplicates(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        (1, f"Home\nAbout\nfirst\n{LONG_LINE}", f"Home\nAbout\nfirst\n{LONG_LINE}", []),
        (1, f"Home\nAbout\nfirst\n{LONG_LINE}", f"Home\nAbout\nfirst\n{LONG_LINE}", []),
        (2, "second\n Home\r\n\nAbout\nend\n", "second\nend\n", [(1, 3)]),
        (3, f"Home\nthird\n{LONG_LINE}", "Home\nthird", [(2, 1)]),
        (4, "a\nb\na\nb\na", "a\nb", [(2, 3)]),
        (5, f"{LONG_LINE}\n", "", [(0, 1)]),
        (6, None, None, []),
        (7, "", "", []),
        (8, f"{long_text}\nline 7\nline 8", long_text, [(50_000, 2)]),
        (None, "Home\nAbout\nlast", "last", [(0, 2)]),
    ]
    ids, texts, _, _ = zip(*reversed(cases), strict=True)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    repeats = RepeatedLines(docs_df)
    actual = sorted(repeats.report().collect(), key=lambda row: row.doc_id or 99)
    assert actual == [
        (doc_id, expected_text, removed_runs)
        for doc_id, _, expected_text, removed_runs in cases
    ]
    assert repeats.documents().columns == docs_df.columns
    assert sorted(row.doc_id or 99 for row in repeats.documents().collect()) == [
        1,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        99,
    ]


def test_empty_input_returns_no_rows(spark):
    assert RepeatedLines(documents(spark, [])).report().collect() == []


def test_deduplicated_lines_matches_reference_in_id_order(spark, sample):
    texts = [
        row.text for row in sorted(queries.read_corpus_table(spark, sample).collect())
    ]
    actual = sorted(queries.deduplicated_lines(spark, sample).collect())
    assert [row.text for row in actual] == reference_deduplicate_lines(texts)
    assert all(
        (row.n_removed_lines > 0) == (row.text != text)
        for row, text in zip(actual, texts, strict=True)
    )
