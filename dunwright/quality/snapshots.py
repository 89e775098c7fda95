"""Existence and freshness checks for each run's manually pinned snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dunwright.operators.keyed import union_all

# Maps each snapshot table to the run parameter that pins it.
SNAPSHOT_CONFIG_FIELDS = {
    "portfolio": "portfolio_snapshot",
    "contracts": "master_snapshot",
    "customers": "master_snapshot",
}


def check_snapshot_readiness(
    campaign_runs: DataFrame, snapshots: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the pinned and previous snapshot sizes, the latest snapshot day and a verdict per run and table.

    Each table is pre-aggregated to daily row counts, so the window partitions hold only one row per day.
    """
    count_dfs, pinned_dfs = [], []
    for table_name, df in snapshots.items():
        daily_counts = (
            df.filter("snapshot_day IS NOT NULL")
            .groupBy("snapshot_day")
            .agg(F.count("*").alias("day_rows"))
        )
        count_dfs.append(
            daily_counts.select(
                *_build_day_columns(daily_counts, table_name, "snapshot_day"),
                "day_rows",
            )
        )
        pinned_dfs.append(
            campaign_runs.select(
                *_build_day_columns(
                    campaign_runs, table_name, SNAPSHOT_CONFIG_FIELDS[table_name]
                ),
                "run_id",
            )
        )
    pinned_days = union_all(*pinned_dfs)

    all_days = (
        union_all(*count_dfs, pinned_days)
        .groupBy("table_name", "day_number", "day")
        .agg(F.max("day_rows").alias("day_rows"))
    )
    table_window = Window.partitionBy("table_name").orderBy("day_number", "day")
    preceding_window = table_window.rowsBetween(Window.unboundedPreceding, -1)
    forward_window = table_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    loaded_day = F.when(F.col("day_rows").isNotNull(), F.col("day"))
    timeline = all_days.select(
        "table_name",
        "day",
        "day_rows",
        F.last(loaded_day, ignorenulls=True)
        .over(preceding_window)
        .alias("previous_day"),
        F.last("day_rows", ignorenulls=True)
        .over(preceding_window)
        .alias("previous_rows"),
        F.last(loaded_day, ignorenulls=True).over(forward_window).alias("newest_since"),
    )
    return pinned_days.join(timeline, ["table_name", "day"]).selectExpr(
        "run_id",
        "table_name",
        "day AS pinned_day",
        "coalesce(day_rows, 0) AS pinned_rows",
        "previous_day",
        "previous_rows",
        "coalesce(newest_since, previous_day) AS latest_day",
        "CASE WHEN day_rows IS NULL THEN 'missing' WHEN newest_since <> day THEN 'stale' ELSE 'current' END AS verdict",
    )


def _build_day_columns(df: DataFrame, table_name: str, day_col: str) -> list[Column]:
    """Build columns for the table name, a numeric sort key (null if `day_col` is a string) and the day as a string."""
    day_number = (
        F.lit(None)
        if isinstance(df.schema[day_col].dataType, StringType)
        else F.col(day_col)
    )
    return [
        F.lit(table_name).alias("table_name"),
        day_number.cast("long").alias("day_number"),
        F.col(day_col).cast("string").alias("day"),
    ]
