"""Incrementally updated tables with one row per account or customer.

Each is a streaming aggregation. Spark partially aggregates a batch before the shuffle and keeps one small state
row per key. Only the keys updated by a batch are upserted into the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.ordering import ascending, descending, first_by
from dunwright.operators.caps import get_dated_cap_records
from dunwright.operators.contacts import PHONE_ORDER, get_phone_candidates
from dunwright.operators.eligibility import filter_by_rules
from dunwright.operators.upserts import KeyedTable
from dunwright.streaming.runner import run_batches


def track_window_entries(
    portfolio: DataFrame,
    output: str,
    config: CampaignConfig = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Track when each individual's account was first and last seen in the campaign's overdue range.

    Each account's state holds its distinct snapshot days, so it grows by at most one entry per calendar day.
    """
    entries_df = (
        filter_by_rules(portfolio, config, ["person_type", "days_overdue"])
        .filter("account_no IS NOT NULL AND snapshot_day IS NOT NULL")
        .groupBy("account_no")
        .agg(
            F.min("snapshot_day").alias("first_day"),
            F.max("snapshot_day").alias("last_day"),
            F.size(F.collect_set("snapshot_day")).alias("snapshots"),
            first_by(
                "book_balance", (ascending("snapshot_day"), descending("book_balance"))
            ).alias("entry_balance"),
        )
    )
    return _upsert_changes(entries_df, "account_no", output, every)


def track_cap_breaches(
    cap_vq: DataFrame,
    output: str,
    config: CampaignConfig = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Track accounts that have ever exceeded the interest cap, and whether they still exceed it."""
    breach_date = F.when(F.col("breach") == 1, F.col("load_date"))
    accounts_df = (
        get_dated_cap_records(cap_vq, config)
        .groupBy("account_no")
        .agg(
            F.min(breach_date).alias("first_breach"),
            F.max(breach_date).alias("last_breach"),
            F.max("load_date").alias("last_load"),
        )
    )
    breaches_df = accounts_df.filter("last_breach IS NOT NULL").selectExpr(
        "*", "last_breach = last_load AS still_over"
    )
    return _upsert_changes(breaches_df, "account_no", output, every)


def track_best_phone(
    phones: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Track each customer's top-ranked phone number and candidate count."""
    by_customer = get_phone_candidates(phones).groupBy("customer_key")
    best_phones_df = by_customer.agg(
        first_by("phone", PHONE_ORDER).alias("phone"), F.count("*").alias("rows_seen")
    )
    return _upsert_changes(best_phones_df, "customer_key", output, every)


def _upsert_changes(
    changes_df: DataFrame, key: str, output: str, every: str | None
) -> DataFrame:
    table = KeyedTable(
        changes_df.sparkSession, f"{output}/current", changes_df.schema, [key]
    )
    run_batches(changes_df, table.upsert, output, every)
    return table.read()
