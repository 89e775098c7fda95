"""Distributed suffix array construction and repeat detection over integer sequences.

The input is a materialized table with a unique long `sequence` and a non-empty array of long `symbols`. A suffix
is identified by (`sequence`, `offset`), and "earlier" refers to that ordering. No step requires a task to hold
more than one sequence, or one bounded block of the array, at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwright.llm.frames import materialize_with_index, materialize_with_rank
from dunwright.llm.tasks import Columns, map_groups
from dunwright.operators.keyed import lookup, union_all
from dunwright.session import materialize, get_shuffle_partitions

# Prefix doubling starts from prefixes of this length, which are compared directly.
INITIAL_PREFIX_LENGTH = 8

MIN_BLOCK, MAX_BLOCK = 16, 1 << 16
BLOCKS_PER_MERGE = 1024

SEQUENCE_ORDER = ("sequence", "offset")
SCAN_SCHEMA = "index long, sequence long, offset int, before int, after int, repeat int, open boolean"


def find_earlier_repeats(sequences: DataFrame) -> DataFrame:
    """Return each suffix that shares a prefix with an earlier suffix, with the longest match length as `repeat`."""
    suffixes, total = suffix_array(sequences)
    return _scan_intervals(with_common_prefixes(suffixes, sequences), total)


def suffix_array(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Build the suffix array by prefix doubling, returning the suffixes with their sorted `index`, and their count.

    A suffix's sort key, `name`, starts as its first symbols. While the key is tied, each pass appends the rank of
    the pair (own key, key of the suffix one span ahead), doubling the prefix length that keys distinguish (Manber
    and Myers, 1993). Appending keeps finished keys comparable, so a sequence is excluded from further passes once
    its last tie is broken. Identical suffixes are ordered by `sequence`.
    """
    # Compute `tied` before exploding, or every suffix row would need a copy of its whole sequence.
    suffixes = sequences.withColumn(
        "tied", F.size("symbols") > INITIAL_PREFIX_LENGTH
    ).selectExpr(
        "sequence",
        "tied",
        f"""inline(transform(symbols, (symbol, at) -> struct(
            at AS offset,
            size(symbols) - at AS length,
            get(symbols, at - 1) AS preceding,
            transform(sequence(at, least(at + {INITIAL_PREFIX_LENGTH}, size(symbols)) - 1), next -> symbols[next]) AS name
        )))""",
    )
    finished = [suffixes.filter("NOT tied")]
    suffixes = suffixes.filter("tied")
    span = INITIAL_PREFIX_LENGTH
    while True:
        paired = materialize(_with_next_names(suffixes, span), "suffixes")
        finished.append(paired.filter("NOT sequence_tied").select(*suffixes.columns))
        if paired.filter("tied").isEmpty():
            return materialize_with_index(
                union_all(*finished).drop("tied"), ["name", "sequence"], "index"
            )
        refined = union_all(
            paired.filter("sequence_tied AND NOT tied"),
            _refine_tied_names(paired.filter("tied")),
        )
        suffixes = refined.select(*suffixes.columns)
        span = 2 * span


def _with_next_names(suffixes: DataFrame, span: int) -> DataFrame:
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    full_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A suffix that ends within the span keeps its key, so it sorts before longer suffixes with the same prefix.
    flagged = suffixes.withColumn("tied", F.col("tied") & (F.col("length") > span))
    next_name = F.when(F.col("tied"), F.lead("name", span).over(offset_window))
    return flagged.withColumns(
        {"next_name": next_name, "sequence_tied": F.max("tied").over(full_window)}
    )


def _refine_tied_names(tied: DataFrame) -> DataFrame:
    keys = ["name", "next_name"]
    ranks = materialize_with_rank(
        tied.groupBy(*keys).agg((F.count("*") > 1).alias("tied")), keys, "rank"
    )
    return lookup(tied.drop("tied"), ranks, keys, "inner").withColumn(
        "name", F.expr("concat(name, array(rank))")
    )


def with_common_prefixes(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `common`, the longest common prefix (LCP) length of each suffix and its predecessor in the suffix array.

    The sort keys give the LCP for identical suffixes and for those that differ within the initial prefix. Of the
    remaining pairs, only those that cannot be extended to the left are compared, which takes O(n log n) in total.
    The rest have an LCP one less than the pair one offset to their left (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = suffixes.select(
        (F.col("index") + 1).alias("index"), F.struct("*").alias("other")
    )
    key_lcp = F.col("shared")
    lcp = (
        F.when(F.isnull("other"), 0)
        .when(F.col("name") == F.col("other.name"), F.col("length"))
        .when(key_lcp < INITIAL_PREFIX_LENGTH, key_lcp)
    )
    neighbours = suffixes.join(previous, "index", "left").withColumn(
        "shared", _common_prefix_length("name", "other.name")
    )
    pairs = neighbours.withColumn("common", lcp).selectExpr(
        "index",
        *SEQUENCE_ORDER,
        "length",
        "common",
        "common IS NULL AND (preceding = other.preceding) IS NOT TRUE AS compared",
        "other.sequence AS other_sequence",
        "other.offset AS other_offset",
        # Each rank shared by two keys doubles the matched span, and the first differing rank bounds the LCP.
        f"int(least(length, other.length, {INITIAL_PREFIX_LENGTH} * pow(2, shared - {INITIAL_PREFIX_LENGTH} + 1))) AS bound",
    )
    pairs = materialize(pairs, "neighbours")

    compared = pairs.filter("compared")
    for side in ("", "other_"):
        symbols = sequences.selectExpr(f"sequence AS {side}sequence", "symbols")
        prefix = F.slice("symbols", F.col(f"{side}offset") + 1, F.col("bound"))
        compared = lookup(compared, symbols, [f"{side}sequence"], "inner").withColumn(
            f"{side}start", prefix
        )
        compared = compared.drop("symbols")
    compared = compared.withColumn(
        "common", _common_prefix_length("start", "other_start")
    )

    combined = union_all(pairs.filter("NOT compared"), compared).select(
        "index", *SEQUENCE_ORDER, "length", "common"
    )
    running_window = (
        Window.partitionBy("sequence")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return combined.withColumn(
        "common",
        F.max(F.col("offset") + F.col("common")).over(running_window) - F.col("offset"),
    )


def _common_prefix_length(column: str, other: str) -> Column:
    matches = F.zip_with(column, other, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _scan_intervals(suffixes: DataFrame, total: int) -> DataFrame:
    """Scan the LCP intervals within each block, then merge blocks level by level to resolve those that span blocks."""
    block_size = min(
        max(total // (4 * get_shuffle_partitions(suffixes.sparkSession)), MIN_BLOCK),
        MAX_BLOCK,
    )
    pending = suffixes.selectExpr(
        "index", *SEQUENCE_ORDER, "common AS before", "length AS after", "0 AS repeat"
    )
    finished = []
    while True:
        scanned = map_groups(
            pending.groupBy(F.expr(f"index div {block_size}")), _scan_block, SCAN_SCHEMA
        )
        if block_size >= total:
            return (
                union_all(*finished, scanned)
                .filter("repeat > 0")
                .select(*SEQUENCE_ORDER, "repeat")
            )
        scanned = materialize(scanned, "intervals")
        finished.append(scanned.filter("NOT open"))
        pending = scanned.filter("open")
        block_size = block_size * BLOCKS_PER_MERGE


def _scan_block(block: pa.RecordBatch) -> Columns:
    """Compute each suffix's longest `repeat` within one block of the array, and flag unresolved suffixes as `open`.

    The LCP of adjacent suffixes is the minimum of the first one's `after` and the second one's `before`. A suffix
    stays open if its LCP with a block boundary exceeds its LCP with every earlier suffix in the block. Only open
    suffixes can affect or be affected by other blocks, and there is at most one per boundary and prefix length.
    """
    block = block.sort_by("index")
    columns = {
        name: block[name].to_numpy()
        for name in ("index", *SEQUENCE_ORDER, "before", "after", "repeat")
    }
    before = columns["before"]
    after = columns["after"]
    lcps = np.concatenate([before[:1], np.minimum(after[:-1], before[1:]), after[-1:]])
    position_ranks = np.lexsort((columns["offset"], columns["sequence"])).argsort()
    repeats = np.maximum(
        columns["repeat"],
        _longest_previous_matches(position_ranks.tolist(), lcps[1:-1].tolist()),
    )

    boundary_lcps = np.maximum(
        np.minimum.accumulate(lcps[:-1]), np.minimum.accumulate(lcps[:0:-1])[::-1]
    )
    is_open = boundary_lcps > repeats
    gap_lcps = np.minimum.reduceat(lcps, np.append(0, np.flatnonzero(is_open) + 1))
    before = np.zeros_like(before)
    after = np.zeros_like(after)
    before[is_open], after[is_open] = gap_lcps[:-1], gap_lcps[1:]
    return columns | {
        "before": before,
        "after": after,
        "repeat": repeats,
        "open": is_open,
    }


def _longest_previous_matches(position_ranks: list[int], lcps: list[int]) -> list[int]:
    """Return, for each suffix, the depth of the deepest LCP interval in which it is not the earliest suffix.

    `lcps[i]` is the LCP length of suffixes i and i + 1. Intervals are traversed bottom-up (Abouelhoda, Kurtz and
    Ohlebusch, 2004), using a stack that holds the depth and earliest suffix seen for each unfinished interval.
    """
    repeats, stack = [0] * len(position_ranks), []
    for earliest, next_depth in enumerate([*lcps, 0]):
        while stack and stack[-1][0] >= next_depth:
            depth, other = stack.pop()
            earliest, later = (
                (earliest, other)
                if position_ranks[earliest] < position_ranks[other]
                else (other, earliest)
            )
            repeats[later] = depth
        stack.append((next_depth, earliest))
    return repeats
