"""Apply the suppression list of sent letters so that no account is mailed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import read_integer, to_cents
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.keyed import lookup


def _parse_entries(sent_letters: DataFrame) -> DataFrame:
    parsed = sent_letters.withColumn("account_no", read_integer(F.col("document_no")))
    return parsed.selectExpr("*", "string(account_no) = document_no AS exact")


def get_mailed_accounts(sent_letters: DataFrame) -> DataFrame:
    """Return the suppressed accounts. Only canonical integer strings match: `7` does, `007` does not."""
    return _parse_entries(sent_letters).filter("exact").select("account_no").distinct()


def get_listed_accounts(sent_letters: DataFrame) -> DataFrame:
    """Return every account parsed from the suppression list. `exact` is false when all its entries are padded."""
    return (
        _parse_entries(sent_letters)
        .groupBy("account_no")
        .agg(F.bool_or("exact").alias("exact"))
    )


def get_dated_letters(sent_letters: DataFrame) -> DataFrame:
    """Return the account and sent date of entries that have both, including padded entries and duplicates."""
    return _parse_entries(sent_letters).select("account_no", "sent_date").dropna()


def exclude_mailed_accounts(df: DataFrame, sent_letters: DataFrame) -> DataFrame:
    """Drop the rows of suppressed accounts. The holder's other accounts are not affected."""
    return lookup(df, get_mailed_accounts(sent_letters), ["account_no"], "left_anti")


def with_mailed_flag(df: DataFrame, sent_letters: DataFrame) -> DataFrame:
    """Add a `mailed` flag for suppressed accounts. `df` must not be skewed on `account_no`."""
    joined = df.join(
        get_mailed_accounts(sent_letters).selectExpr("*", "true AS mailed"),
        "account_no",
        "left",
    )
    return joined.withColumn("mailed", F.col("mailed").isNotNull())


def get_unsuppressed_accounts(
    portfolio: DataFrame, sent_letters: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the snapshot's unsuppressed accounts. `near_miss` flags those with a padded suppression entry."""
    accounts = (
        filter_snapshot(portfolio, config.portfolio_snapshot)
        .filter("account_no IS NOT NULL")
        .groupBy("account_no")
        .agg(to_cents(F.max("book_balance")).alias("book_balance"))
    )
    return (
        accounts.join(get_listed_accounts(sent_letters), "account_no", "left")
        .filter("exact IS NOT TRUE")
        .selectExpr("account_no", "book_balance", "exact IS NOT NULL AS near_miss")
    )
