"""Join overdue accounts to the contract and customer master tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.keys import account_of_contract
from dunwright.functions.numbers import read_integer, require_integer, to_cents
from dunwright.operators.eligibility import (
    get_eligible_accounts,
    filter_snapshot,
    apply_waiver,
)
from dunwright.operators.keyed import lookup, lookup_all

ACCOUNT_KEY = ("account_no", "product_code")

# The identifier and value columns of a debt, used by all downstream steps.
DEBT_COLUMNS = (
    "person_root",
    "account_no",
    "product_code",
    "contract_key",
    "customer_key",
    "book_balance",
    "current_balance",
    "last_overdue_date",
)


def filter_active_contracts(
    contracts: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Keep contracts that are still in out-of-court collection."""
    out_of_court = apply_waiver(
        "litigation", F.col("in_litigation").isin(*config.out_of_court_codes), config
    )
    not_written_off = apply_waiver(
        "writeoff", F.col("writeoff_reason").isin(*config.active_writeoff_codes), config
    )
    return contracts.filter(out_of_court & not_written_off)


def with_account_key(
    contracts: DataFrame, config: CampaignConfig = DEFAULT, strict: bool = False
) -> DataFrame:
    """Parse `contract_no` and `product_code` as integers, and derive the `account_no` used in the portfolio.

    Non-integer values become null, or fail the job if `strict` is set.
    """
    parsed_columns = {
        name: (
            require_integer(F.col(name), f"contracts.{name}")
            if strict
            else read_integer(F.col(name))
        )
        for name in ("contract_no", "product_code")
    }
    return contracts.withColumns(parsed_columns).withColumn(
        "account_no", account_of_contract(F.col("contract_no"), config)
    )


def get_open_contracts(
    contracts: DataFrame,
    config: CampaignConfig = DEFAULT,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the letter fields and any `extra_columns` for each active contract in the master snapshot."""
    active = with_account_key(
        filter_active_contracts(
            filter_snapshot(contracts, config.master_snapshot), config
        ),
        config,
    )
    balance = to_cents(F.col("current_balance")).alias("current_balance")
    return active.select(
        *ACCOUNT_KEY, "customer_key", balance, "last_overdue_date", *extra_columns
    )


def holder_types(customers: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Return the distinct (`customer_key`, `holder_type`) pairs in the master snapshot."""
    labels = (
        F.when(F.col("code") == code, name)
        for code, name in config.holder_types.items()
    )
    label = F.coalesce(*labels, F.lit(config.other_holder_type))
    return (
        filter_snapshot(customers, config.master_snapshot)
        .withColumn("code", read_integer(F.col("holder_code")))
        .select("customer_key", label.alias("holder_type"))
        .distinct()
    )


def join_contracts(
    accounts: DataFrame, contracts: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Join accounts to their distinct active contracts. Unmatched accounts are dropped."""
    return lookup_all(
        accounts, get_open_contracts(contracts, config).distinct(), ACCOUNT_KEY, "inner"
    )


def join_customers(
    df: DataFrame, customers: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Add the holder type. Rows whose customer is not in the master snapshot are dropped."""
    return lookup(df, holder_types(customers, config), ["customer_key"], "inner")


def eligible_contracts(
    portfolio: DataFrame,
    contracts: DataFrame,
    customers: DataFrame,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Return the distinct eligible debts that have an active contract and a known customer.

    Each input is deduplicated before the join, so duplicates never fan out and the result needs no
    extra shuffle to deduplicate it.
    """
    debts = join_contracts(
        get_eligible_accounts(portfolio, config).distinct(), contracts, config
    )
    return join_customers(debts, customers, config).select(
        *DEBT_COLUMNS,
        "product_group",
        "franchise",
        "channel",
        "days_overdue",
        "holder_type",
    )
