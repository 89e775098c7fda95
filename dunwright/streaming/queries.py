"""Entry points for the streaming jobs.

Parquet files for each streamed table arrive in `<landing>/<table>`. By default, a job processes the available
files and returns its stored result. If `every` sets a trigger interval, the job keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.sources.tables import Source, read_tables
from dunwright.streaming import notices, payments, trackers
from dunwright.streaming.runner import read_stream


def _read_landing_stream(spark: SparkSession, landing: str, table: str) -> DataFrame:
    return read_stream(spark, table, f"{landing}/{table}")


def stream_window_entries(
    spark: SparkSession,
    landing: str,
    output: str,
    config: CampaignConfig = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Track when each individual's account was first and last seen in the campaign's overdue range.

    Returns one row per account, with its entry balance. A late-arriving earlier snapshot backdates the entry.
    """
    return trackers.track_window_entries(
        _read_landing_stream(spark, landing, "portfolio"), output, config, every
    )


def stream_cap_breaches(
    spark: SparkSession,
    landing: str,
    output: str,
    config: CampaignConfig = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Maintain a watch list of accounts that have exceeded the interest cap.

    Returns one row per account with its first and last breach. `still_over` is true if its latest load is a breach.
    """
    return trackers.track_cap_breaches(
        _read_landing_stream(spark, landing, "cap_vq"), output, config, every
    )


def stream_best_phone(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> DataFrame:
    """Update each customer's campaign phone number as scored candidates arrive.

    Only the customers present in a micro-batch are re-ranked.
    """
    return trackers.track_best_phone(
        _read_landing_stream(spark, landing, "phones"), output, every
    )


def stream_unsent_notices(
    spark: SparkSession,
    landing: str,
    source: Source,
    output: str,
    config: CampaignConfig = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Queue newly notified accounts that are still in arrears and have not been mailed.

    Each (holder, account, notice month) is queued once. The portfolio and the suppression list are read when the
    job starts.
    """
    static_dfs = read_tables(spark, source, "portfolio", "sent_letters")
    return notices.queue_unsent_notices(
        _read_landing_stream(spark, landing, "notices_bpf"),
        *static_dfs,
        output,
        config,
        every,
    )


def stream_daily_recovery(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain recovery totals per day and payment method.

    Redelivered payments are deduplicated, and late-arriving payments update the totals for their payment date.
    """
    return payments.track_daily_recovery(
        _read_landing_stream(spark, landing, "payments"), output, every
    )


def stream_letter_payments(
    spark: SparkSession, landing: str, output: str, every: str | None = None
) -> DataFrame:
    """Emit each payment made after a letter as soon as both records have arrived.

    Returns one row per letter and positive payment on its account within 30 days, regardless of arrival order.
    """
    streams = [
        _read_landing_stream(spark, landing, table)
        for table in ("sent_letters", "payments")
    ]
    return payments.match_letter_payments(*streams, output, every)
