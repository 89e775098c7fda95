"""Streaming jobs over the payment ledger.

Both new and redelivered payments can arrive arbitrarily late, so state can never be evicted.
It is kept in the streaming state store, where each micro-batch looks up only its own keys. The
session's RocksDB state store keeps that state on disk.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.functions.dates import utc_date
from dunwright.functions.numbers import exact_sum
from dunwright.operators.payments import REACH_DAYS
from dunwright.operators.suppression import get_dated_letters
from dunwright.operators.upserts import KeyedTable, append_once
from dunwright.sources.store import StoredTable
from dunwright.streaming.runner import run_batches

# A payment that is booked more than this long after it was paid counts as late.
LATE_DATA_THRESHOLD = timedelta(hours=24)

# Each account's payments are salted across this many join keys, and its letters are replicated to each one.
ACCOUNT_SALT_BUCKETS = 16

# Length of a time bucket, as a multiple of a letter's match window. About one in this many letters has a window
# that crosses into a second bucket, and must be replicated for every salt there too.
MATCH_WINDOWS_PER_BUCKET = 4


def track_daily_recovery(
    payments: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Aggregate the amounts received and reversed per UTC date and payment method.

    Each payment is counted once in the stored totals for its payment date, no matter how late it arrives.
    """
    delay_micros = F.unix_micros("booked_at") - F.unix_micros("paid_at")
    totals_df = (
        payments.dropDuplicates(["payment_id"])
        .groupBy(utc_date(F.col("paid_at")).alias("pay_date"), "pay_method")
        .agg(
            F.count("*").alias("entries"),
            exact_sum(F.greatest("amount", F.lit(0)), "decimal(28,2)").alias(
                "received"
            ),
            exact_sum(F.least("amount", F.lit(0)), "decimal(28,2)").alias("reversed"),
            F.count_if(
                delay_micros > LATE_DATA_THRESHOLD // timedelta(microseconds=1)
            ).alias("late_entries"),
        )
    )
    table = KeyedTable(
        payments.sparkSession,
        f"{output}/totals",
        totals_df.schema,
        ["pay_date", "pay_method"],
    )
    run_batches(totals_df, table.upsert, output, every)
    return table.read()


def match_letter_payments(
    sent_letters: DataFrame,
    payments: DataFrame,
    output: str,
    every: str | None = None,
    window_days: int = REACH_DAYS,
) -> DataFrame:
    """Join each letter to the positive payments made on its account within `window_days` after it was sent.

    This is a stream-stream join, so either side may arrive first. Each match is appended exactly once, by the
    micro-batch in which its second side first appears. The `lane` join key combines a time bucket, spanning several
    match windows, with a salt, so each row is compared only with its account's records from the same period.
    """

    def time_bucket(date_col: Column | str) -> Column:
        return F.floor(
            F.unix_date(date_col) / (MATCH_WINDOWS_PER_BUCKET * (window_days + 1))
        )

    min_salted_key = time_bucket("sent_date") * ACCOUNT_SALT_BUCKETS
    max_salted_key = (
        time_bucket(F.date_add("sent_date", window_days)) + 1
    ) * ACCOUNT_SALT_BUCKETS - 1
    salted_keys = F.explode(F.sequence(min_salted_key, max_salted_key))
    letters_df = (
        get_dated_letters(sent_letters).dropDuplicates().withColumn("lane", salted_keys)
    )
    positive_payments_df = (
        payments.filter("amount > 0 AND account_no IS NOT NULL")
        .select(
            "payment_id",
            "account_no",
            "amount",
            utc_date(F.col("paid_at")).alias("day"),
        )
        .dropDuplicates(["payment_id"])
        .withColumn(
            "lane",
            time_bucket("day") * ACCOUNT_SALT_BUCKETS
            + F.pmod(F.hash("payment_id"), F.lit(ACCOUNT_SALT_BUCKETS)),
        )
    )
    matched_df = (
        positive_payments_df.join(letters_df, ["account_no", "lane"])
        .select(
            "payment_id",
            "sent_date",
            "account_no",
            "amount",
            F.datediff("day", "sent_date").alias("days_after"),
        )
        .filter(F.col("days_after").between(0, window_days))
    )
    responses_table = StoredTable(payments.sparkSession, f"{output}/responses").create(
        matched_df.schema
    )
    run_batches(
        matched_df, partial(append_once, responses_table), output, every, "append"
    )
    return responses_table.read()
