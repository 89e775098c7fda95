"""Joins and per-key selections that stay parallel on heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwright.functions.ordering import SortTerm, sort_key_struct
from dunwright.session import get_shuffle_partitions

# Spark applies a per-task top-N before the shuffle only for limits below this setting.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# Salt buckets are sized so that this many add up to the average number of rows per task.
SALTS_PER_TASK = 4

# Maximum number of hot keys to split into bands (hash buckets), which bounds the broadcast size. Any key
# beyond the limit holds less than 1 / BANDED_KEYS of the table and is joined without splitting.
BANDED_KEYS = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    provided: Column | None = None,
) -> DataFrame:
    """Join `rows` to a pre-aggregated `table` in a way that lets Spark split a hot key across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    no downstream step relies on the join's partitioning. A side that was just grouped by the key breaks the
    first condition, so keys are matched on `greatest(key, key)`, which has the same value but forces a
    separate shuffle. Joining on temporary copies of the keys, which are then dropped, meets the second.

    Skew is detected by compressed size, and duplicate rows compress to almost nothing, so deduplicate or
    count them first. When both sides have few rows per key, a plain join is cheaper.
    """
    # The optimizer cannot infer not-null filters from the wrapped join keys.
    table = _drop_null_keys(table, keys)
    rows = _drop_null_keys(rows, keys) if how in ("inner", "left_semi") else rows
    probe = rows.selectExpr("*", *(f"{key} AS _probe_{key}" for key in keys))
    match = table.withColumnsRenamed({key: f"_match_{key}" for key in keys})
    key_conditions = [
        f"greatest(_probe_{key}, _probe_{key}) = greatest(_match_{key}, _match_{key})"
        for key in keys
    ]
    keys_equal = F.expr(" AND ".join(key_conditions))
    temp_columns = [f"_{side}_{key}" for side in ("probe", "match") for key in keys]
    return probe.join(
        match, keys_equal if provided is None else keys_equal & provided, how
    ).drop(*temp_columns)


def _drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def lookup_salted(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    key_counts: DataFrame,
    total: int,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup` that explicitly salts hot keys, for use when row counts per key are known.

    `key_counts` has two columns: the key and an upper bound on its count in `rows`. The counts sum to at most
    `total`, so fewer than `SALTS_PER_TASK` keys per task can need salting, which bounds the broadcast size.
    """
    rows_per_salt = max(
        total / (SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)), 1
    )
    salt_counts = key_counts.toDF(key, "_size").select(
        key, F.ceil(F.col("_size") / rows_per_salt).alias("_salts")
    )
    hot_keys = F.broadcast(salt_counts.filter("_salts > 1"))
    probe, match = (
        side.join(hot_keys, key, "left").fillna(1, ["_salts"]) for side in (rows, table)
    )
    salted_rows = probe.selectExpr(*rows.columns, "pmod(xxhash64(*), _salts) AS _salt")
    replicated_table = match.selectExpr(
        *table.columns, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return lookup(salted_rows, replicated_table, [key, "_salt"], how).drop("_salt")


def lookup_all(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    band_size: int = 16,
    use_all_tasks: bool = True,
) -> DataFrame:
    """Left- or inner-join to a deduplicated `table` that may have many rows per key or be heavily skewed.

    AQE does not detect skew caused by join fan-out. A key with more than `band_size` squared rows in `table` is
    therefore split into bands (hash buckets) of about `band_size` rows, and its `rows` are replicated to every
    band. Each replica then produces only a few output rows, so a task's input size reflects its workload.

    With `use_all_tasks`, the bands are spread across all shuffle partitions regardless of their size in bytes,
    which costs a second shuffle of all `rows`. Otherwise, a single `lookup` is used and AQE sizes the partitions.
    """
    value_columns = [name for name in table.columns if name not in keys]
    matches = _drop_null_keys(table, keys).select(
        *keys, F.struct(*value_columns).alias("_values")
    )
    band_counts = matches.groupBy(*keys).agg(
        F.ceil(F.count("*") / band_size).alias("_bands")
    )
    hot_keys = (
        band_counts.filter(F.col("_bands") > band_size)
        .orderBy(F.desc("_bands"), *keys)
        .limit(BANDED_KEYS)
    )
    band_expr = "pmod(xxhash64(_values), _bands) AS _band"
    banded = matches.join(F.broadcast(hot_keys), list(keys), "left").selectExpr(
        *keys, band_expr, "_values"
    )
    join_bands = (
        _join_bands_repartitioned if use_all_tasks else _join_bands_single_stage
    )
    # Drop unmatched rows from empty bands, since a hot key always has a match in another band.
    joined = join_bands(rows, banded, hot_keys, keys, how).filter(
        "_band < 0 OR _values IS NOT NULL"
    )
    return joined.selectExpr(
        *rows.columns, *(f"_values.{name} AS {name}" for name in value_columns)
    )


def _join_bands_single_stage(
    rows: DataFrame,
    banded: DataFrame,
    crowded: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on key and band. Keys other than the hot keys in `crowded` use the single band -1."""
    with_band_counts = rows.join(F.broadcast(crowded), list(keys), "left")
    replicated = with_band_counts.selectExpr(
        *rows.columns, "explode_outer(sequence(0, _bands - 1)) AS _band"
    )
    return lookup(
        replicated.fillna(-1, ["_band"]),
        banded.fillna(-1, ["_band"]),
        [*keys, "_band"],
        how,
    )


def _join_bands_repartitioned(
    rows: DataFrame,
    banded: DataFrame,
    crowded: DataFrame,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Look up matches for regular keys and band IDs for hot keys, then repartition by band to join the hot keys."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_key_bands = crowded.selectExpr(
        *keys, "explode(sequence(0, _bands - 1)) AS _band"
    )
    expanded = lookup(
        rows, union_all(banded.filter("_band IS NULL"), hot_key_bands), keys, how
    )
    # Unbanded rows get a hashed negative band, which matches nothing and keeps them evenly distributed.
    band = F.coalesce(
        "_band",
        -1 - F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS_PER_TASK * num_partitions)),
    )
    repartitioned = expanded.withColumn("_band", band).repartition(
        num_partitions, *keys, "_band"
    )
    hot_matches = banded.filter("_band IS NOT NULL").withColumnRenamed(
        "_values", "_more"
    )
    return repartitioned.join(hot_matches, [*keys, "_band"], "left").withColumn(
        "_values", F.coalesce("_more", "_values")
    )


def join_null_safe(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The output key columns come from `rows`."""
    key_aliases = {key: f"_match_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[SortTerm]
) -> DataFrame:
    """Return the first row per key. Ties in `order` are broken deterministically by the remaining columns."""
    value_columns = [name for name in rows.columns if name not in keys]
    first_row = F.min(
        sort_key_struct(
            value_columns, [term for term in order if term.column not in keys]
        )
    )
    return (
        rows.groupBy(*keys)
        .agg(first_row.alias("_first"))
        .selectExpr(*keys, *(f"_first.{name}" for name in value_columns))
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with a 1-based row number in `place`.

    Each task computes a partial top-N before a key's rows are shuffled to a single partition.
    """

    def select_top_n(
        candidates: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    spark = rows.sparkSession
    if limit >= int(spark.conf.get(GROUP_LIMIT_SETTING)):
        shard = F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark)))
        rows = select_top_n(rows.withColumn("_shard", shard), [*keys, "_shard"]).drop(
            "_shard", "place"
        )
    return select_top_n(rows, keys)


def restore_duplicates(
    row_counts: DataFrame, count_column: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, generating the duplicates in parallel chunks."""
    columns = [name for name in row_counts.columns if name != count_column]
    chunks = row_counts.selectExpr(
        "*", f"explode(sequence(1, {count_column}, {chunk})) AS _first"
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(row_counts.sparkSession), *columns, "_first"
    )
    copy_index = F.explode(
        F.expr(f"sequence(_first, least(_first + {chunk} - 1, {count_column}))")
    )
    return repartitioned.select(*columns, copy_index.alias("_copy")).drop("_copy")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
