"""Reports on contact coverage, and on contacts that could reach the wrong person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.ordering import ascending, descending, sort_key_struct
from dunwright.functions.text import (
    is_valid_email,
    is_valid_phone,
    phone_digits,
    plain_email,
)
from dunwright.operators.components import build_shared_value_edges, label_clusters
from dunwright.operators.contacts import PHONE_ORDER, get_phone_candidates
from dunwright.operators.contracts import filter_active_contracts
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.keyed import lookup, union_all
from dunwright.session import materialize

BEST_SCORE_ORDER = (descending("score"), ascending("ref_date"), ascending("phone"))


def audit_phone_choice(phones: DataFrame) -> DataFrame:
    """Find customers for whom the oldest-first rule does not select the highest-scoring phone number."""
    used_phone, top_phone = (
        F.min(sort_key_struct(["phone", "score"], order))
        for order in (PHONE_ORDER, BEST_SCORE_ORDER)
    )
    return (
        get_phone_candidates(phones)
        .groupBy("customer_key")
        .agg(used_phone.alias("used"), top_phone.alias("top"))
        .filter("used.phone <> top.phone")
        .selectExpr(
            "customer_key",
            "used.phone AS used_phone",
            "used.score AS used_score",
            "top.phone AS top_phone",
            "top.score AS top_score",
        )
    )


def normalize_contacts(phones: DataFrame, emails: DataFrame) -> DataFrame:
    """Return all phones and emails that have a customer key, in raw (`spelling`) and normalized (`contact`) form."""
    sources = {"phone": (phones, phone_digits), "email": (emails, plain_email)}
    contact_dfs = [
        df.withColumns(
            {
                "kind": F.lit(kind),
                "spelling": F.col(kind),
                "contact": normalize(F.col(kind)),
            }
        )
        for kind, (df, normalize) in sources.items()
    ]
    return (
        union_all(*contact_dfs)
        .filter("customer_key IS NOT NULL")
        .select("customer_key", "kind", "spelling", "contact")
    )


def find_shared_contacts(phones: DataFrame, emails: DataFrame) -> DataFrame:
    """Find phones and emails shared by two or more customers, including placeholders."""
    # Deduplicate customers and raw values in one shuffle. Values already in normalized form are encoded as null.
    unpivot_expr = "stack(2, true, customer_key, false, nullif(spelling, contact)) AS (is_customer, value)"
    return (
        normalize_contacts(phones, emails)
        .selectExpr("kind", "contact", unpivot_expr)
        .distinct()
        .groupBy("kind", "contact")
        .agg(
            F.expr("count_if(is_customer) AS customer_count"),
            F.expr("min(value) FILTER (WHERE is_customer) AS least_customer"),
            F.expr("count_if(NOT is_customer) AS spellings"),
        )
        .filter("contact <> '' AND customer_count > 1")
    )


def build_contact_clusters(phones: DataFrame, emails: DataFrame) -> DataFrame:
    """Label each customer with their connected component in the graph of shared phones and emails.

    Placeholders and invalid values do not create edges.
    """
    contact = F.col("contact")
    is_valid = F.when(F.col("kind") == "phone", is_valid_phone(contact)).otherwise(
        is_valid_email(contact)
    )
    cleaned_contacts = normalize_contacts(phones, emails).select(
        "customer_key", F.when(is_valid, contact).alias("contact")
    )
    # Materialize so that text cleaning runs once; it costs more than any of the three uses below.
    customer_contacts = materialize(cleaned_contacts.distinct(), "contacts")
    edges = build_shared_value_edges(
        customer_contacts.filter(contact.isNotNull()), "customer_key", "contact"
    )
    return label_clusters(
        customer_contacts.select("customer_key").distinct(), "customer_key", edges
    )


def compute_contact_coverage(
    contracts: DataFrame,
    phones: DataFrame,
    emails: DataFrame,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Compute phone and email coverage of customers with active contracts, per billing state and segment."""
    group_cols = ["billing_state", "segment_code"]
    active_contracts = filter_active_contracts(
        filter_snapshot(contracts, config.master_snapshot), config
    ).filter("customer_key IS NOT NULL")
    contact_flags = (
        union_all(phones.select("customer_key", "phone"), emails)
        .groupBy("customer_key")
        .agg(
            F.expr("count(phone) > 0 AS has_phone"),
            F.expr(
                "min(email_rank) = min(email_rank) FILTER (WHERE email IS NOT NULL) AS has_email"
            ),
        )
    )
    return (
        lookup(
            active_contracts.select(*group_cols, "customer_key").distinct(),
            contact_flags,
            ["customer_key"],
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS customer_count"),
            F.expr("count_if(has_phone) AS with_phone"),
            F.expr("count_if(has_email) AS with_email"),
            F.expr("count_if((has_phone OR has_email) IS NOT TRUE) AS with_neither"),
        )
        .selectExpr("*", "1 - with_neither / customer_count AS reach")
    )
