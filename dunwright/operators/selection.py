"""Rank candidate debts and select one per person for the letter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.functions.ordering import (
    ascending,
    descending,
    latest_first,
    sort_key_struct,
)
from dunwright.operators.contacts import with_contactable
from dunwright.operators.contracts import ACCOUNT_KEY, DEBT_COLUMNS
from dunwright.operators.keyed import first_per_key, lookup

HOLDING_KEY = ("person_root", *ACCOUNT_KEY, "contract_key")

# Sort order for contracts within an account.
CONTRACT_RANKING = (
    ascending("customer_key"),
    descending("current_balance"),
    latest_first("last_overdue_date"),
)

# Largest debt first. The remaining terms are tie-breakers that make the result independent of row order.
# `email` is determined by the customer and `ncor_name` by the contract key, so neither is needed.
RANKING = (
    descending("book_balance"),
    ascending("account_no"),
    ascending("product_code"),
    ascending("contract_key"),
    *CONTRACT_RANKING,
    ascending("bpf_name"),
    descending("vq_breach"),
    ascending("person_root"),
)

BASE_COLUMNS = (
    *DEBT_COLUMNS,
    "email",
    "phone",
    "bpf_name",
    "ncor_name",
    "notified",
    "vq_breach",
    "npc_breach",
)


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep the maximum balance per holder and account, as no other duplicate or restated row can be selected."""
    return accounts.groupBy(*HOLDING_KEY).agg(
        F.max("book_balance").alias("book_balance")
    )


def select_top_contracts(contracts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Select at most two contracts per account and product: the top contactable and the top non-contactable one.

    Downstream steps rank an account's contracts identically for all its holders and check only whether
    they are contactable, so no other contract can be selected. This keeps the portfolio join linear even
    when an account has many holders and contracts.
    """
    matched_contracts = with_contactable(
        lookup(contracts.distinct(), contacts, ["customer_key"], "inner")
    )
    return first_per_key(
        matched_contracts.drop("phone", "email"),
        [*ACCOUNT_KEY, "contactable"],
        CONTRACT_RANKING,
    )


def apply_account_caps(candidates: DataFrame) -> DataFrame:
    """Derive `vq_breach` from the account-level breach flags and drop outranked candidates.

    An account's latest flag applies only to its top-ranked candidate, so only one holder of a joint
    account is kept. If the account has an undated flag or no history, every candidate is kept. Each
    candidate is therefore expanded into up to two rows: an account-level row with a null `claimant`, and
    a row with its own key as `claimant`. A single aggregation resolves both kinds.
    """
    stacked = candidates.selectExpr(
        "*",
        """stack(2,
            NULL, latest_breach,
            struct(person_root, product_code, contract_key, contactable), if(latest_breach IS NULL, 0, undated_breach)
        ) AS (claimant, vq_breach)""",
    )
    with_breach_flag = stacked.filter("vq_breach IS NOT NULL").drop(
        "latest_breach", "undated_breach"
    )
    return first_per_key(with_breach_flag, ["account_no", "claimant"], RANKING).drop(
        "claimant"
    )


def apply_person_caps(debts: DataFrame, person_breach_flags: DataFrame) -> DataFrame:
    """Select one debt per person, and add `npc_breach` and `has_history`.

    For people with a cap history, the top-ranked debt is selected. For everyone else, debts with a
    phone or email rank ahead of those without.
    """
    top_debts = (
        debts.filter("person_root IS NOT NULL")
        .select(
            "person_root",
            "contactable",
            sort_key_struct(debts.columns, RANKING).alias("debt"),
        )
        .groupBy("person_root")
        .agg(
            F.expr("min(debt) FILTER (WHERE contactable) AS reachable"),
            F.expr("min(debt) FILTER (WHERE NOT contactable) AS unreachable"),
        )
    )
    selected = top_debts.join(person_breach_flags, "person_root", "left").selectExpr(
        "*",
        "if(latest_breach IS NULL, coalesce(reachable, unreachable), least(reachable, unreachable)) AS debt",
    )
    return selected.selectExpr(
        *(f"debt.{name}" for name in debts.columns),
        "greatest(0, latest_breach, if(debt.contactable, undated_breach, 0)) AS npc_breach",
        "latest_breach IS NOT NULL AS has_history",
    )


def apply_contact_filter(people: DataFrame) -> DataFrame:
    """Keep people with a phone or email. Those with a person-level cap history are exempt from this filter."""
    return people.filter("contactable OR has_history")


def select_largest_debt_per_person(
    candidates: DataFrame, person_breach_flags: DataFrame
) -> DataFrame:
    """Select each person's largest debt, subject to the account caps, person caps and contact filter."""
    return apply_contact_filter(
        apply_person_caps(apply_account_caps(candidates), person_breach_flags)
    )


def is_cleared() -> Column:
    """Check whether a row of the analytic base table has a prior notice and breaches neither cap."""
    return F.expr("notified = 1 AND vq_breach = 0 AND npc_breach = 0")


def filter_cleared(base: DataFrame) -> DataFrame:
    """Keep people who satisfy `is_cleared`. There is no fallback to a smaller debt when the largest one fails."""
    return base.filter(is_cleared())
