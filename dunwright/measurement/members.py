"""Experiment members and their payment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import flag
from dunwright.operators.keyed import lookup
from dunwright.operators.payments import get_paying_accounts, get_response_payments


def select_members(
    audience_df: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Select the measurement columns from an audience in the vendor's schema, newly built or read from an export."""
    return audience_df.select(
        F.col("NUM_CPF").alias("tax_id"),
        F.col("DOCUMENTO_DE_ORIGEM").alias("account_no"),
        F.col("JA_RECEBEU").alias("treated"),
        F.col("VALOR_DIVIDA").alias("debt"),
        F.datediff(F.lit(config.mailing_date), "DTA_ATU").alias("age_days"),
        F.col("TELEFONE_COMPLET").alias("phone"),
        F.col("EMAIL_CLIENTE").alias("email"),
        flag(F.col("TELEFONE_COMPLET").isNotNull()).alias("has_phone"),
        flag(F.col("EMAIL_CLIENTE").isNotNull()).alias("has_email"),
    )


def with_recovery(
    members_df: DataFrame, payments_df: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Add each account's `paid` flag and `recovered` amount (net of reversals) for the response period."""
    by_account = get_response_payments(payments_df, config).groupBy("account_no")
    totals_df = by_account.agg(
        F.max("amount").alias("largest"), F.sum("amount").alias("net")
    )
    return lookup(members_df, totals_df, ["account_no"]).select(
        *members_df.columns,
        flag(F.col("largest") > 0).alias("paid"),
        F.coalesce("net", F.lit(0)).alias("recovered"),
    )


def with_payment_flags(
    members_df: DataFrame, payments_df: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Add the flags from `get_paying_accounts`, defaulting to 0 for accounts with no payments."""
    accounts_df = get_paying_accounts(payments_df, config)
    return lookup(members_df, accounts_df, ["account_no"]).fillna(
        0, accounts_df.columns[1:]
    )
