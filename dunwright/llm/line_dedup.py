"""Deduplicate runs of lines across and within documents, keeping the first occurrence.

A line that occurs only once cannot be part of a duplicate run, so only spans of recurring lines are encoded as
sequences of line ids. A suffix array over them gives the longest previously seen run starting at each line.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.llm.frames import document_key, materialize_with_rank
from dunwright.llm.suffix_array import find_earlier_repeats
from dunwright.llm.tasks import Columns, map_rows, sanitize_text
from dunwright.operators.keyed import lookup
from dunwright.session import materialize

# Characters trimmed from both ends of a line before comparison.
TRIM_CHARS = " \t\v\f\r"

DOCUMENT_KEY = ["doc", "version"]
EDIT_SCHEMA = "text string, removed array<struct<first_line: int, n_lines: int>>"


class RepeatedLines:
    """Finds maximal duplicate runs of lines and removes those that meet a size threshold.

    A run is removed if it has at least `min_lines` lines or `min_chars` characters, so a single short line may repeat.
    The first occurrence is chosen by document id (ascending, nulls last), then by position in the document. Lines are
    split on line feeds and compared with ASCII whitespace trimmed. Blank lines neither count towards a run nor break
    it, and are removed along with the enclosing run.

    Null and empty texts are unchanged. Rows with the same id are ordered by text hash. Rows with the same id and text
    are treated as one document and get the same result. The runs are computed eagerly on construction.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_lines: int = 2,
        min_chars: int = 40,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self._id_column = id_column
        self._text_column = text_column
        key_columns = document_key(id_column, text_column)
        sanitized_text = sanitize_text(text_column).alias("text")
        runs = materialize(
            _find_duplicate_runs(
                _find_recurring_sequences(docs.select(*key_columns, sanitized_text))
            ),
            "line-runs",
        )

        def deduplicate_batch(texts: pa.Array, batch_runs: pa.Array) -> Columns:
            pairs = zip(texts.to_pylist(), batch_runs.to_pylist(), strict=True)
            edits = [
                (
                    delete_runs(text, doc_runs, min_lines, min_chars)
                    if doc_runs
                    else (None, [])
                )
                for text, doc_runs in pairs
            ]
            return dict(zip(("text", "removed"), zip(*edits, strict=True), strict=True))

        # Use a shuffle hash join to avoid sorting the texts. Only texts with a duplicate run are sent to Python.
        docs_with_runs = lookup(
            docs.select(*key_columns, F.struct("*").alias("row")),
            runs.hint("shuffle_hash"),
            DOCUMENT_KEY,
        )
        original_text = F.col("row")[text_column]
        edits = map_rows(
            deduplicate_batch,
            EDIT_SCHEMA,
            F.when(F.isnotnull("runs"), sanitize_text(original_text)),
            F.col("runs"),
        )
        self._edited = docs_with_runs.select("row", edits.alias("edit")).select(
            F.col("row")
            .withField(text_column, F.coalesce("edit.text", original_text))
            .alias("row"),
            "edit.removed",
        )

    def documents(self) -> DataFrame:
        """Return the rows with all columns and duplicate runs removed, dropping rows that lose every line."""
        is_fully_removed = (F.size("removed") > 0) & (
            F.btrim(F.col("row")[self._text_column], F.lit(TRIM_CHARS + "\n")) == ""
        )
        # Avoid a filter here: predicate pushdown would cause the deduplication UDF to be evaluated twice.
        return self._edited.select(F.inline(F.when(~is_fully_removed, F.array("row"))))

    def report(self) -> DataFrame:
        """Return each row's id, remaining text and `removed` line spans, with zero-based line numbers."""
        doc_columns = [
            F.col("row")[name].alias(name)
            for name in (self._id_column, self._text_column)
        ]
        return self._edited.select(*doc_columns, "removed")


def _find_recurring_sequences(docs: DataFrame) -> DataFrame:
    """Return each maximal span of recurring lines as a `sequence` of `symbols` starting at non-blank line `first`."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(TRIM_CHARS))
    )
    digests = F.transform(
        F.array_remove(trimmed, ""), lambda line: F.unhex(F.md5(line))
    )
    exploded = docs.select(
        *DOCUMENT_KEY, F.posexplode_outer(digests).alias("line", "digest")
    )
    lines = materialize(exploded.dropna(subset="digest"), "lines")

    recurring = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        recurring.select("digest", F.monotonically_increasing_id().alias("symbol")),
        "line-ids",
    )
    sorted_lines = F.sort_array(F.collect_set(F.struct("line", "symbol")))
    lines_by_doc = (
        lookup(lines, line_ids, ["digest"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(sorted_lines.alias("lines"))
    )

    # Gaps and islands: a line's number minus its index among the recurring lines is constant within a span.
    indexed_lines = lines_by_doc.select(
        *DOCUMENT_KEY, F.posexplode("lines").alias("place", "entry")
    )
    lines_with_gap = indexed_lines.selectExpr(
        *DOCUMENT_KEY, "entry.*", "entry.line - place AS gap"
    )
    sequences = lines_with_gap.groupBy(*DOCUMENT_KEY, "gap").agg(
        F.min("line").alias("first"), sorted_lines["symbol"].alias("symbols")
    )
    return materialize_with_rank(
        sequences.drop("gap"), [*DOCUMENT_KEY, "first"], "sequence"
    )


def _find_duplicate_runs(sequences: DataFrame) -> DataFrame:
    """Return each document's previously seen `runs` as [first non-blank line, line count] pairs."""
    # An exact duplicate of an earlier sequence is a single run, so the suffix array only needs first occurrences.
    unique_sequences = materialize(
        sequences.groupBy("symbols").agg(F.min("sequence").alias("sequence")),
        "line-sequences",
    )
    full_runs = sequences.selectExpr(
        "sequence", "0 AS offset", "size(symbols) AS repeat"
    )
    duplicate_runs = find_earlier_repeats(unique_sequences).unionByName(
        full_runs.join(unique_sequences, "sequence", "left_anti")
    )
    doc_runs = duplicate_runs.join(sequences.drop("symbols"), "sequence")
    return doc_runs.groupBy(*DOCUMENT_KEY).agg(
        F.expr("collect_list(array(first + offset, repeat))").alias("runs")
    )


def delete_runs(
    text: str, runs: Iterable[list[int]], min_lines: int, min_chars: int
) -> tuple[str, list[tuple[int, int]]]:
    """Remove `runs` that meet a size threshold. Return the text and each removed span's first line and length."""
    lines = text.split("\n")
    nonblank_indices = [
        index for index, line in enumerate(lines) if line.strip(TRIM_CHARS)
    ]
    char_offsets = list(
        accumulate(
            (len(lines[index].strip(TRIM_CHARS)) for index in nonblank_indices),
            initial=0,
        )
    )

    removed_spans: list[list[int]] = []
    for first, count in sorted(runs):
        if (
            count >= min_lines
            or char_offsets[first + count] - char_offsets[first] >= min_chars
        ):
            start, end = (
                nonblank_indices[first],
                nonblank_indices[first + count - 1] + 1,
            )
            if removed_spans and start <= removed_spans[-1][1]:
                removed_spans[-1][1] = max(removed_spans[-1][1], end)
            else:
                removed_spans.append([start, end])

    boundaries = [
        0,
        *(boundary for span in removed_spans for boundary in span),
        len(lines),
    ]
    remaining_lines = [
        line
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        for line in lines[start:end]
    ]
    return "\n".join(remaining_lines), [
        (start, end - start) for start, end in removed_spans
    ]
