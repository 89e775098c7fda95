"""Join key coverage and balance reconciliation for the tables that the campaign joins."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.tax_ids import leading_root
from dunwright.operators.contracts import ACCOUNT_KEY, with_account_key
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.keyed import union_all
from dunwright.sources.tables import Tables


def compute_key_coverage(
    left_df: DataFrame, right_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute join key coverage of `left_df` against each of `right_dfs`. Each input has only a key column.

    The metrics are derived from per-key row counts in a single aggregation, without running the join, so a
    skewed key that would fan out to billions of rows produces only one row here.
    """
    inputs = {"left_side": left_df, **right_dfs}
    tagged_dfs = [
        keys_df.toDF("key").withColumn("side", F.lit(index))
        for index, keys_df in enumerate(inputs.values())
    ]
    key_counts_df = (
        union_all(*tagged_dfs)
        .filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            *(
                F.expr(f"count_if(side = {index}) AS {name}")
                for index, name in enumerate(inputs)
            )
        )
    )
    metrics = [F.expr(f"""struct(
                '{name}' AS link,
                count_if(left_side > 0) AS left_keys,
                count_if(left_side > 0 AND {name} > 0) AS matched_keys,
                count_if(left_side = 0 AND {name} > 0) AS orphan_keys,
                coalesce(max({name}) FILTER (WHERE left_side > 0), 0) AS max_fanout,
                coalesce(sum(left_side * {name}), 0) AS joined_rows
            )""") for name in right_dfs]
    return key_counts_df.agg(F.array(*metrics).alias("links")).select(F.inline("links"))


def compute_join_key_coverage(
    tables: Tables, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Compute key coverage for the campaign's six joins, each named after its right-hand table."""
    tables.open(
        ["portfolio", "contracts", "customers", "phones", "emails", "cap_vq", "cap_npc"]
    )
    portfolio_df = filter_snapshot(tables["portfolio"], config.portfolio_snapshot)
    contracts_df = filter_snapshot(tables["contracts"], config.master_snapshot)
    account_key_dfs = {
        "contracts": with_account_key(contracts_df, config).select("account_no"),
        "cap_vq": tables["cap_vq"].select("account_no"),
    }
    person_key_dfs = {
        "cap_npc": tables["cap_npc"].select(leading_root(F.col("tax_id")))
    }
    customer_key_dfs = {
        "customers": filter_snapshot(
            tables["customers"], config.master_snapshot
        ).select("customer_key"),
        "phones": tables["phones"].select("customer_key"),
        "emails": tables["emails"].select("customer_key"),
    }
    return union_all(
        compute_key_coverage(portfolio_df.select("account_no"), account_key_dfs),
        compute_key_coverage(portfolio_df.select("person_root"), person_key_dfs),
        compute_key_coverage(contracts_df.select("customer_key"), customer_key_dfs),
    )


def reconcile_balances(
    portfolio_df: DataFrame,
    contracts_df: DataFrame,
    config: CampaignConfig = DEFAULT,
    tolerance: Decimal = Decimal("0.05"),
) -> DataFrame:
    """Compare the book balance used for ranking with the contracts' current balance, per account and product.

    The balances agree when they differ by at most `tolerance` times the book balance.
    """
    book_balances_df = (
        filter_snapshot(portfolio_df, config.portfolio_snapshot)
        .dropna(subset=list(ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max("book_balance").alias("book_balance"),
            F.lit(True).alias("in_portfolio"),
        )
    )
    current_balances_df = (
        with_account_key(filter_snapshot(contracts_df, config.master_snapshot), config)
        .dropna(subset=list(ACCOUNT_KEY))
        .groupBy(*ACCOUNT_KEY, "contract_no")
        .agg(F.max("current_balance").alias("balance"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("balance").alias("current_balance"),
            F.count("*").alias("contract_count"),
        )
    )
    difference = F.col("current_balance") - F.col("book_balance")
    status = (
        F.when(F.col("contract_count").isNull(), "portfolio_only")
        .when(F.col("in_portfolio").isNull(), "contracts_only")
        .when(difference.isNull(), "unknown")
        .when(F.abs(difference) <= F.abs("book_balance") * tolerance, "agree")
        .otherwise("differ")
    )
    return book_balances_df.join(current_balances_df, list(ACCOUNT_KEY), "full").select(
        *ACCOUNT_KEY,
        "book_balance",
        "current_balance",
        F.coalesce("contract_count", F.lit(0)).alias("contract_count"),
        difference.alias("difference"),
        status.alias("verdict"),
    )
