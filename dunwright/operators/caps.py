"""Aggregation of interest-cap histories into breach flags. A debt that will exceed the cap gets no letter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import flag
from dunwright.functions.tax_ids import leading_root


def breach_flag(safe_text: str) -> Column:
    """Return 1 for any non-null status other than exactly `safe_text`, including an empty string; otherwise 0."""
    return flag(F.col("status") != safe_text)


def get_latest_cap_status(
    history: DataFrame, keys: Sequence[str], safe_text: str
) -> DataFrame:
    """Return the latest cap status per key, using plain `max` to allow partial aggregation before the shuffle.

    `breach` comes from the latest `load_date`, or from the undated rows if there are no others. A breach takes
    precedence over a safe row on the same date. `undated_breach` is null if there are no undated rows.
    """
    summary = (
        history.withColumn("breach", breach_flag(safe_text))
        .groupBy(*keys)
        .agg(
            F.expr("max(load_date) AS load_date"),
            F.expr("max(load_date) FILTER (WHERE breach = 1) AS last_breach"),
            F.expr("max(breach) FILTER (WHERE load_date IS NULL) AS undated_breach"),
            F.expr("count(*) AS history_rows"),
        )
    )
    breach_expr = "if(load_date IS NULL, undated_breach, int(last_breach <=> load_date)) AS breach"
    return summary.selectExpr(
        *keys, "load_date", breach_expr, "undated_breach", "history_rows"
    )


def get_latest_status_by_tax_id(
    cap_npc: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the latest cap status per tax id and client, with `person_root` as the join key to the portfolio."""
    statuses = get_latest_cap_status(
        cap_npc.filter("tax_id IS NOT NULL"),
        ["tax_id", "client_id"],
        config.npc_safe_text,
    )
    return statuses.withColumn("person_root", leading_root(F.col("tax_id")))


def account_verdicts(cap_vq: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Return the maximum latest and undated breach flags across clients for each account with a cap history."""
    history = cap_vq.filter("account_no IS NOT NULL")
    return _aggregate_breach_flags(
        get_latest_cap_status(
            history, ["account_no", "client_id"], config.vq_safe_text
        ),
        "account_no",
    )


def person_verdicts(cap_npc: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Return the maximum latest and undated breach flags across clients for each person with a cap history."""
    return _aggregate_breach_flags(
        get_latest_status_by_tax_id(cap_npc, config), "person_root"
    )


def _aggregate_breach_flags(statuses: DataFrame, key: str) -> DataFrame:
    return statuses.groupBy(key).agg(
        F.max("breach").alias("latest_breach"),
        F.max("undated_breach").alias("undated_breach"),
    )


def rank_loads_by_recency(
    cap_vq: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return one breach flag per account, client and load date. `recency` is 1 for the latest; null dates rank last."""
    keys = ["account_no", "client_id"]
    loads = cap_vq.filter("account_no IS NOT NULL").groupBy(*keys, "load_date")
    recency_window = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("load_date"))
    statuses = loads.agg(F.max(breach_flag(config.vq_safe_text)).alias("breach"))
    return statuses.withColumn("recency", F.row_number().over(recency_window))


def get_dated_cap_records(
    cap_vq: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the cap history rows that have a non-null account and load date, with their `breach` flag."""
    dated = cap_vq.filter("account_no IS NOT NULL AND load_date IS NOT NULL")
    return dated.select(
        "account_no", "load_date", breach_flag(config.vq_safe_text).alias("breach")
    )


def get_daily_cap_status(
    cap_vq: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return one row per account and load date, with `breach` set if any of that day's rows is a breach."""
    return (
        get_dated_cap_records(cap_vq, config)
        .groupBy("account_no", "load_date")
        .agg(F.max("breach").alias("breach"))
    )
