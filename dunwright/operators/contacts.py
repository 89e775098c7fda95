"""Select the preferred phone number and email address for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import read_decimal, read_integer
from dunwright.functions.ordering import ascending, descending, first_by
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.keyed import (
    first_per_key,
    lookup,
    lookup_all,
    restore_duplicates,
)

# The earliest scoring date takes priority; the score only breaks ties within a date.
PHONE_ORDER = (ascending("ref_date"), descending("score"), ascending("phone"))
EMAIL_ORDER = (ascending("email_rank"), ascending("email"))


def get_phone_candidates(phones: DataFrame) -> DataFrame:
    """Return rows with a non-null customer key and phone, parsing the date and score as numbers."""
    return phones.filter("customer_key IS NOT NULL AND phone IS NOT NULL").select(
        "customer_key",
        "phone",
        read_integer(F.col("ref_date")).alias("ref_date"),
        read_decimal(F.col("score")).alias("score"),
    )


def select_best_phone(phones: DataFrame) -> DataFrame:
    """Return the top-ranked phone record for each customer."""
    return first_per_key(get_phone_candidates(phones), ["customer_key"], PHONE_ORDER)


def get_min_email_ranks(emails: DataFrame) -> DataFrame:
    """Return the minimum (best) email rank for each customer."""
    return (
        emails.filter("customer_key IS NOT NULL")
        .groupBy("customer_key")
        .agg(F.min("email_rank").alias("email_rank"))
    )


def select_best_emails(emails: DataFrame) -> DataFrame:
    """Return each customer's best-ranked rows, including ties. Unranked customers get one row with a null email."""
    return restore_duplicates(_count_tied_emails(emails), "copies")


def _count_tied_emails(emails: DataFrame) -> DataFrame:
    """Return the distinct rows of `select_best_emails`, with their occurrence count in `copies`."""
    has_rank = F.col("email_rank").isNotNull()
    grouped = emails.groupBy(
        "customer_key", "email_rank", F.when(has_rank, F.col("email")).alias("email")
    )
    email_counts = grouped.agg(
        F.when(has_rank, F.count("*")).otherwise(1).alias("copies")
    )
    min_ranks = get_min_email_ranks(emails).withColumnRenamed("email_rank", "lowest")
    return lookup(
        email_counts,
        min_ranks,
        ["customer_key"],
        "left_semi",
        provided=F.expr("email_rank <=> lowest"),
    )


def get_preferred_email(emails: DataFrame) -> DataFrame:
    """Return each customer's best-ranked email, breaking ties by address. Never falls back to a worse rank."""
    ranked = emails.filter("customer_key IS NOT NULL AND email_rank IS NOT NULL")
    return ranked.groupBy("customer_key").agg(
        first_by("email", EMAIL_ORDER).alias("email")
    )


def get_preferred_phone(phones: DataFrame) -> DataFrame:
    """Return the same phone per customer as `select_best_phone`, without the date and score."""
    return (
        get_phone_candidates(phones)
        .groupBy("customer_key")
        .agg(first_by("phone", PHONE_ORDER).alias("phone"))
    )


def get_current_customers(
    customers: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the distinct non-null customer keys in the master snapshot."""
    valid_customers = filter_snapshot(customers, config.master_snapshot).filter(
        "customer_key IS NOT NULL"
    )
    return valid_customers.select("customer_key").distinct()


def contact_book(
    customers: DataFrame,
    preferred_phones: DataFrame,
    preferred_emails: DataFrame,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Return every customer in the master snapshot with their preferred phone and email, if any.

    All three sides have one row per customer and are already partitioned by the join key, so the joins need no shuffle.
    """
    current = get_current_customers(customers, config)
    return current.join(preferred_phones, "customer_key", "left").join(
        preferred_emails, "customer_key", "left"
    )


def with_contactable(rows: DataFrame) -> DataFrame:
    """Add `contactable`, which is true when the phone or email is non-null, even if it is an empty string."""
    return rows.selectExpr("*", "phone IS NOT NULL OR email IS NOT NULL AS contactable")


def with_every_contact(
    rows: DataFrame, current: DataFrame, phones: DataFrame, emails: DataFrame
) -> DataFrame:
    """Filter to `current` customers, add their phone, and repeat each row per distinct best-ranked email."""
    customer_phones = current.join(get_preferred_phone(phones), "customer_key", "left")
    best_emails = _count_tied_emails(emails).select("customer_key", "email")
    with_phone = lookup(rows, customer_phones, ["customer_key"], "inner")
    return lookup_all(with_phone, best_emails, ["customer_key"], use_all_tasks=False)
