"""Reports on each account's interest-cap status history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.dates import date_of_day
from dunwright.operators.caps import get_daily_cap_status, get_dated_cap_records
from dunwright.operators.keyed import union_all
from dunwright.operators.timeline import collapse_consecutive_states


def get_status_as_of(
    portfolio: DataFrame, cap_vq: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the point-in-time and latest cap status for each account and snapshot.

    This as-of join merges snapshots and loads into one row per account and day, then forward-fills the
    status. Each window partition is therefore bounded by the number of days, regardless of input row count.
    """
    snapshots = portfolio.filter("account_no IS NOT NULL").select(
        "account_no", "snapshot_day", date_of_day(F.col("snapshot_day")).alias("day")
    )
    account_days = (
        union_all(
            snapshots,
            get_dated_cap_records(cap_vq, config).withColumnRenamed("load_date", "day"),
        )
        .groupBy("account_no", "day")
        .agg(
            F.max("snapshot_day").alias("snapshot_day"), F.max("breach").alias("breach")
        )
    )
    account_window = Window.partitionBy("account_no").orderBy("day")
    running_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = account_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_status = F.last("breach", ignorenulls=True)
    return (
        account_days.withColumns(
            {
                "load_date": F.max(
                    F.when(F.col("breach").isNotNull(), F.col("day"))
                ).over(running_window),
                "breach_then": F.coalesce(last_status.over(running_window), F.lit(0)),
                "breach_latest": F.coalesce(
                    last_status.over(unbounded_window), F.lit(0)
                ),
            }
        )
        .filter("snapshot_day IS NOT NULL AND day IS NOT NULL")
        .drop("day", "breach")
    )


def build_status_periods(
    cap_vq: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Collapse each account's daily status into contiguous periods under or over the cap."""
    return collapse_consecutive_states(
        get_daily_cap_status(cap_vq, config), "account_no", "load_date", ["breach"]
    ).selectExpr(
        "account_no",
        "load_date AS first_load",
        "last_seen AS last_load",
        "breach",
        "times_seen AS loads",
        "ended_on",
    )
