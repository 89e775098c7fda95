"""Load daily arrears extracts into a table partitioned by snapshot day."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.functions.numbers import exact_sum
from dunwright.operators.keyed import union_all
from dunwright.session import collect_small, create_small_dataframe
from dunwright.sources.schemas import enforce_schema
from dunwright.sources.store import StoredTable

REQUIRED_COLUMNS = ("snapshot_day", "account_no", "person_root")


def load_portfolio(extract_df: DataFrame, output: str) -> DataFrame:
    """Overwrite the extract's daily partitions in `<output>/snapshots` and return their control totals.

    Rows with a null snapshot day, account or holder go to `<output>/quarantine` with a reason. Both tables are
    deduplicated, and `copies` records how many times each row occurred. Source and target totals are computed
    independently for reconciliation: `rows_read` equals the sum of the other three counts only if no rows
    were lost.
    """
    spark = extract_df.sparkSession
    df = enforce_schema(extract_df, "portfolio")
    source_counts_df = df.groupBy("snapshot_day").agg(F.count("*").alias("rows_read"))
    source_counts = collect_small(source_counts_df, "snapshot days")
    days = [day for day, _ in source_counts]

    is_incomplete = F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
    reject_reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"no_{name}") for name in REQUIRED_COLUMNS)
    )
    quarantine = StoredTable(spark, f"{output}/quarantine", partition_by="snapshot_day")
    snapshots = StoredTable(spark, f"{output}/snapshots", partition_by="snapshot_day")
    # Persist so both writes share one deduplication. Rebalancing scales each day's file count to its data size.
    deduped_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        rejected_df = deduped_df.filter(is_incomplete).withColumn(
            "reason", reject_reason
        )
        quarantine.append(rejected_df.hint("rebalance", "snapshot_day"), replacing=days)
        snapshots.append(
            deduped_df.filter(~is_incomplete).hint("rebalance", "snapshot_day"),
            replacing=days,
        )
    finally:
        deduped_df.unpersist()

    day = F.col("snapshot_day")
    partition_filter = day.isin(days) | day.isNull() if None in days else day.isin(days)
    reconciliation_df = union_all(
        create_small_dataframe(spark, source_counts, source_counts_df.schema),
        quarantine.read()
        .filter(partition_filter)
        .selectExpr("snapshot_day", "copies", "true AS rejected"),
        snapshots.read()
        .filter(partition_filter)
        .selectExpr("snapshot_day", "copies", "false AS rejected", "book_balance"),
    )
    return reconciliation_df.groupBy("snapshot_day").agg(
        F.expr("sum(rows_read) AS rows_read"),
        F.expr("sum(copies - 1) AS rows_repeated"),
        F.expr("count_if(rejected) AS rows_rejected"),
        F.expr("count_if(NOT rejected) AS rows_loaded"),
        exact_sum(F.col("book_balance"), "decimal(38,4)").alias("balance_loaded"),
    )
