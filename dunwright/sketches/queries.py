"""Entry points for the approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators.eligibility import filter_since_snapshot
from dunwright.operators.keyed import union_all
from dunwright.session import create_scratch_dir
from dunwright.sketches.balances import estimate_balance_quantiles
from dunwright.sketches.debtors import estimate_debtors_by_day, store_debtor_sketches
from dunwright.sketches.placeholders import MONITORED_COLUMNS, find_frequent_values
from dunwright.sketches.suppression import screen_accounts, store_suppression_filter
from dunwright.sources.tables import Source, read_table, read_tables


def approx_distinct_debtors(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct debtor counts for each franchise from stored sketches.

    Snapshots before `since` are not read again; their stored sketches are used. Estimates are typically within 1%.
    """
    portfolio = filter_since_snapshot(read_table(spark, source, "portfolio"), since)
    return estimate_debtors_by_day(
        store_debtor_sketches(
            portfolio, output or create_scratch_dir(spark, "debtor-sketches")
        )
    )


def approx_balance_quantiles(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Estimate the balance distribution per snapshot, franchise and channel.

    Returns five balance percentiles within the campaign's overdue range, for tuning the minimum balance thresholds.
    """
    return estimate_balance_quantiles(read_table(spark, source, "portfolio"), config)


def approx_placeholder_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find likely placeholders: IDs and contacts that appear in about 1% or more of their table's rows.

    Each table is scanned once without shuffling raw values, so this is cheap enough to run on every incoming batch.
    """
    tables = read_tables(spark, source, *MONITORED_COLUMNS)
    frequent_values = [
        find_frequent_values(df, column).select(
            F.lit(f"{table}.{column}").alias("source_column"), "*"
        )
        for df, (table, column) in zip(tables, MONITORED_COLUMNS.items(), strict=True)
    ]
    return union_all(*frequent_values)


def approx_suppression_screen(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Every account of the portfolio, screened against a stored Bloom filter of the suppression list.

    `maybe_sent` is true for every mailed account, and wrongly for about one other in 2,000. The filter is a
    fraction of the list's size.
    """
    portfolio, sent_letters = read_tables(spark, source, "portfolio", "sent_letters")
    output = output or create_scratch_dir(spark, "suppression-filter")
    store_suppression_filter(sent_letters, output)
    return screen_accounts(
        portfolio.filter("account_no IS NOT NULL").select("account_no").distinct(),
        output,
    )
