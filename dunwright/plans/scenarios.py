"""What-if analysis for evaluating configuration changes before they are adopted."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, WAIVABLE_TESTS, CampaignConfig
from dunwright.operators.eligibility import build_portfolio_rules
from dunwright.operators.keyed import union_all
from dunwright.plans.campaign import CAMPAIGN_TABLES, Campaign, Lookups
from dunwright.session import run_in_parallel, materialize
from dunwright.sources.tables import Tables

# Maps each scenario name to its setting overrides, in the same format as a configuration file.
Scenarios = Mapping[str, Mapping[str, Any]]

# Spark re-optimizes the plan after every stage, so driver work is quadratic in the number of runs per plan.
RUNS_PER_PLAN = 8


def build_waiver_scenarios(config: CampaignConfig = DEFAULT) -> Scenarios:
    """Build one scenario per waivable test."""
    return {
        test: {"waived_tests": [*config.waived_tests, test]} for test in WAIVABLE_TESTS
    }


def _prefilter_tables(tables: Tables, run_configs: Sequence[CampaignConfig]) -> Tables:
    """Return the tables with portfolio and contracts filtered, in one scan each, to rows that any run can use."""
    snapshot_day = F.col("snapshot_day")

    def is_eligible(run_config: CampaignConfig) -> Column:
        return reduce(
            operator.and_,
            build_portfolio_rules(run_config).values(),
            snapshot_day == run_config.portfolio_snapshot,
        )

    filters = {
        "portfolio": reduce(operator.or_, map(is_eligible, run_configs)),
        "contracts": reduce(
            operator.or_,
            (snapshot_day == run_config.master_snapshot for run_config in run_configs),
        ),
    }
    filtered_dfs = run_in_parallel(
        tables.spark,
        lambda name: materialize(tables[name].filter(filters[name]), name),
        filters,
    )
    source_dfs = {name: tables[name] for name in CAMPAIGN_TABLES}
    return Tables(
        tables.spark,
        locations=source_dfs | dict(zip(filters, filtered_dfs, strict=True)),
    )


def compare_scenario_audiences(
    tables: Tables, scenarios: Scenarios, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return, per scenario, the people who would enter the audience, leave it, or have another account selected.

    Each scenario reruns the full selection, because a newly eligible debt can displace the selected one and then
    fail a later rule. Runs share a query plan so that Spark reuses the scans and shuffles they have in common.
    Only scratch tables are written.
    """
    scenario_configs = [
        CampaignConfig.from_settings(config.as_settings() | dict(overrides))
        for overrides in scenarios.values()
    ]
    # The baseline run uses the current settings and is keyed by None.
    run_configs = {None: config} | dict(zip(scenarios, scenario_configs, strict=True))
    tables.open(CAMPAIGN_TABLES)
    shared_lookups = Lookups.of(tables, config).materialized()
    filtered_tables = _prefilter_tables(tables, list(run_configs.values()))

    def select_audience(name: str | None) -> DataFrame:
        run_config = run_configs[name]
        has_same_caps = (run_config.vq_safe_text, run_config.npc_safe_text) == (
            config.vq_safe_text,
            config.npc_safe_text,
        )
        audience_df = Campaign(
            filtered_tables, run_config, shared_lookups if has_same_caps else None
        ).selected()
        scenario = F.lit(name).cast("string").alias("scenario")
        return audience_df.select(
            scenario, "person_root", "account_no", "current_balance", "treated"
        )

    def materialize_batch(names: Sequence[str | None]) -> DataFrame:
        return materialize(union_all(*map(select_audience, names)), "scenario")

    def add_column_suffix(audience_df: DataFrame, suffix: str) -> DataFrame:
        return audience_df.toDF(
            "scenario",
            "person_root",
            f"account_{suffix}",
            f"debt_{suffix}",
            f"treated_{suffix}",
        )

    batches = [
        list(run_configs)[start : start + RUNS_PER_PLAN]
        for start in range(0, len(run_configs), RUNS_PER_PLAN)
    ]
    audiences_df = union_all(*run_in_parallel(tables.spark, materialize_batch, batches))
    before_df = add_column_suffix(
        audiences_df.filter("scenario IS NULL"), "before"
    ).withColumn("scenario", F.explode(F.lit(list(scenarios))))
    after_df = add_column_suffix(audiences_df.filter("scenario IS NOT NULL"), "after")
    change_kind = (
        F.when(F.isnull("account_before"), "entered")
        .when(F.isnull("account_after"), "left")
        .otherwise("switched")
    )
    return (
        before_df.join(after_df, ["scenario", "person_root"], "full")
        .filter("account_before IS DISTINCT FROM account_after")
        .select(
            "scenario",
            "person_root",
            change_kind.alias("change_kind"),
            "account_before",
            "account_after",
            "debt_before",
            "debt_after",
            F.coalesce("treated_after", "treated_before").alias("treated"),
        )
    )
