"""Approximate distinct debtor counts over any snapshot range, using stored HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.operators.timeline import collect_periods
from dunwright.sources.store import StoredTable

# 2^14 registers: about 8 KB per sketch, with a standard error below 1%.
LOG_REGISTERS = 14


def store_debtor_sketches(portfolio: DataFrame, output: str) -> DataFrame:
    """Store one sketch per franchise and snapshot day in `portfolio`, and return all stored sketches.

    Stored days absent from `portfolio` are preserved, so a daily job only needs to process the new snapshot.
    """
    debtors = portfolio.filter("person_root IS NOT NULL AND snapshot_day IS NOT NULL")
    sketches = debtors.groupBy("franchise", "snapshot_day").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("person_root", LOG_REGISTERS).alias("sketch"),
    )
    sketch_table = StoredTable(portfolio.sparkSession, output)
    if sketch_table.exists():
        not_in_batch = ~F.col("snapshot_day").isin(
            collect_periods(portfolio, "snapshot_day")
        )
        sketches = sketch_table.read().filter(not_in_batch).unionByName(sketches)
    sketch_table.replace(sketches)
    return sketch_table.read()


def estimate_debtors_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct debtor counts per franchise."""
    cumulative_window = Window.partitionBy("franchise").orderBy("snapshot_day")
    return sketches.select(
        "franchise",
        "snapshot_day",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("debtors"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "debtors_to_date"
        ),
    )


def estimate_debtors_between(
    sketches: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Estimate the distinct debtor count per franchise over an inclusive date range."""
    in_range = sketches.filter(F.col("snapshot_day").between(first_day, last_day))
    return in_range.groupBy("franchise").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("debtors")
    )
