"""Filter and aggregate the payment ledger, which may contain duplicate records of a payment."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.dates import utc_date, utc_midnight

# Attribution window: a payment counts as a response for this many days after a letter is sent.
REACH_DAYS = 30


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Return distinct payments with their UTC payment date."""
    pay_date = utc_date(F.col("paid_at")).alias("pay_date")
    return payments.select("payment_id", "account_no", "amount", pay_date).distinct()


def is_before_mailing(
    timestamp_column: str, config: CampaignConfig = DEFAULT
) -> Column:
    """Check whether `timestamp_column` is before the start of the mailing date in UTC."""
    return F.col(timestamp_column) < utc_midnight(config.mailing_date)


def is_response(config: CampaignConfig = DEFAULT) -> Column:
    """Check whether `paid_at` falls within the campaign's response period."""
    period_end = utc_midnight(config.last_response_date + timedelta(days=1))
    return ~is_before_mailing("paid_at", config) & (F.col("paid_at") < period_end)


def get_response_payments(
    payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the distinct payments and reversals in the response period."""
    return deduplicate_payments(payments.filter(is_response(config)))


def get_paying_accounts(
    payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Aggregate positive payments per account, flagging any during (`paid`) or before (`paid_before`) the response period.

    `known_payments` counts only payments booked before the mailing, since later bookings would not have
    been available to a prediction made on that day.
    """
    return (
        payments.filter("amount > 0")
        .groupBy("account_no")
        .agg(
            F.bool_or(is_response(config)).cast("int").alias("paid"),
            F.bool_or(is_before_mailing("paid_at", config))
            .cast("int")
            .alias("paid_before"),
            F.count_distinct(
                F.when(is_before_mailing("booked_at", config), F.col("payment_id"))
            ).alias("known_payments"),
        )
    )
