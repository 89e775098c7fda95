"""Determine which overdue accounts are eligible for a letter."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.keys import contract_key
from dunwright.functions.numbers import to_cents

ELIGIBLE = "eligible"


def filter_snapshot(df: DataFrame, day: int | str) -> DataFrame:
    """Filter to one snapshot. Pass `day` in the column's data type so the filter can be pushed down to the scan."""
    return df.filter(F.col("snapshot_day") == day)


def filter_since_snapshot(df: DataFrame, day: int | str | None) -> DataFrame:
    """Filter to snapshots on or after `day`, or return all rows if `day` is None."""
    return df if day is None else df.filter(F.col("snapshot_day") >= day)


def minimum_balance(config: CampaignConfig = DEFAULT) -> Column:
    """Return the minimum balance for a row's franchise and channel; null if no rule matches or the channel is null."""
    franchise = F.col("franchise")
    channel = F.col("channel")
    min_balance = F.when(channel.isNull(), F.lit(None).cast("int"))
    for rule in sorted(config.minimum_balances, key=lambda rule: not rule.channels):
        in_franchise = franchise == rule.franchise
        min_balance = min_balance.when(
            (
                in_franchise & channel.isin(*rule.channels)
                if rule.channels
                else in_franchise
            ),
            rule.amount,
        )
    return min_balance


def product_group(product: Column, config: CampaignConfig = DEFAULT) -> Column:
    """Map a product to its group, or to null if the product is not eligible."""
    return F.coalesce(
        *(
            F.when(product == name, group)
            for name, group in config.product_groups.items()
        )
    )


def in_overdue_range(config: CampaignConfig = DEFAULT) -> Column:
    """Check whether `days_overdue` is within the configured range, inclusive."""
    return F.col("days_overdue").between(
        config.min_days_overdue, config.max_days_overdue
    )


def apply_waiver(name: str, condition: Column, config: CampaignConfig) -> Column:
    """Return `condition`, or an always-true predicate if the config waives the named rule."""
    return F.lit(True) if name in config.waived_tests else condition


def build_portfolio_rules(config: CampaignConfig = DEFAULT) -> dict[str, Column]:
    """Build the eligibility predicates, keyed by rule name, in the order in which failures are reported."""
    min_balance = minimum_balance(config)
    block_code = F.col("block_code")
    return {
        "person_type": F.col("person_type") == config.person_type,
        "area": F.col("managing_area").isin(*config.managing_areas),
        "days_overdue": apply_waiver("days", in_overdue_range(config), config),
        "blocked": apply_waiver(
            "block", block_code.isNull() | ~block_code.isin(*config.block_codes), config
        ),
        "product": F.col("product").isin(*config.product_groups),
        "no_rule": min_balance.isNotNull(),
        "balance": F.col("book_balance") >= min_balance,
    }


def filter_by_rules(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    rules: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows that pass the named portfolio rules. All rules apply by default."""
    conditions = build_portfolio_rules(config)
    return portfolio.filter(
        reduce(operator.and_, (conditions[name] for name in rules or conditions))
    )


def get_eligible_accounts(
    portfolio: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the snapshot rows that pass every rule. Balances are checked before rounding."""
    product = F.col("product")
    return filter_by_rules(
        filter_snapshot(portfolio, config.portfolio_snapshot), config
    ).select(
        "person_root",
        "account_no",
        "product_code",
        contract_key(F.col("account_no"), product, config).alias("contract_key"),
        to_cents(F.col("book_balance")).alias("book_balance"),
        product_group(product, config).alias("product_group"),
        "franchise",
        "channel",
        "days_overdue",
    )


def get_exclusion_reasons(
    portfolio: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Label each snapshot row with the first rule it fails, or `eligible` if it passes them all."""
    failures = [
        F.when(~condition.eqNullSafe(True), name)
        for name, condition in build_portfolio_rules(config).items()
    ]
    return filter_snapshot(portfolio, config.portfolio_snapshot).select(
        "person_root",
        "account_no",
        "franchise",
        "channel",
        "book_balance",
        minimum_balance(config).alias("min_balance"),
        F.coalesce(*failures, F.lit(ELIGIBLE)).alias("reason"),
    )
