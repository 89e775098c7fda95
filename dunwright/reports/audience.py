"""Audience reports: funnel drop-off, skipped debts and changes between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.functions.cohorts import cohort_name
from dunwright.operators.contracts import ACCOUNT_KEY, get_open_contracts
from dunwright.operators.delivery import has_tax_id, with_cohort
from dunwright.operators.eligibility import filter_snapshot, filter_by_rules
from dunwright.operators.keyed import lookup, union_all
from dunwright.operators.numbering import number_by_class
from dunwright.operators.selection import apply_account_caps, is_cleared
from dunwright.operators.suppression import exclude_mailed_accounts
from dunwright.operators.timeline import pair_consecutive_periods
from dunwright.plans.campaign import Campaign
from dunwright.session import materialize

FUNNEL_STAGES = (
    "snapshot",
    "eligible",
    "ranked",
    "notified",
    "under_caps",
    "audience",
    "treatment",
)


def build_audience_funnel(campaign: Campaign) -> DataFrame:
    """Count the people retained and dropped at each stage of the campaign."""
    tables, config = campaign.tables, campaign.config
    candidates = materialize(campaign.candidates(flag_mailed=True), "candidates")
    base = campaign.chosen_debts(candidates)
    is_selected = is_cleared() & has_tax_id() & ~F.col("mailed")
    person_count = F.count_distinct("person_root")
    stage_counts = union_all(
        filter_snapshot(tables["portfolio"], config.portfolio_snapshot).agg(
            person_count.alias("snapshot")
        ),
        candidates.agg(person_count.alias("eligible")),
        with_cohort(base, F.lit(config.salt), config).agg(
            F.count("*").alias("ranked"),
            F.count_if(F.col("notified") == 1).alias("notified"),
            F.count_if(is_cleared()).alias("under_caps"),
            F.count_if(is_selected).alias("audience"),
            F.count_if(is_selected & (F.col("treated") == 1)).alias("treatment"),
        ),
    ).agg(*(F.max(stage).alias(stage) for stage in FUNNEL_STAGES))
    stage_structs = [
        f"struct({stage_no} AS stage_no, '{stage}' AS stage, {stage} AS people, {previous_stage} - {stage} AS lost)"
        for stage_no, (previous_stage, stage) in enumerate(
            zip(("NULL", *FUNNEL_STAGES), FUNNEL_STAGES), start=1
        )
    ]
    return stage_counts.selectExpr(f"inline(array({', '.join(stage_structs)}))")


def get_person_outcomes(campaign: Campaign) -> DataFrame:
    """Return the exclusion reason or assigned cohort for each person in the snapshot."""
    tables, config = campaign.tables, campaign.config
    candidates = materialize(campaign.candidates(flag_mailed=True), "candidates")
    snapshot = filter_snapshot(tables["portfolio"], config.portfolio_snapshot)
    base = campaign.chosen_debts(candidates)
    open_contract_keys = (
        get_open_contracts(tables["contracts"], config).select(*ACCOUNT_KEY).distinct()
    )
    post_ranking_outcome = (
        F.when(F.col("notified") == 0, "not_notified")
        .when(~is_cleared(), "over_interest_cap")
        .when(~has_tax_id(), "no_tax_id")
        .when(F.col("mailed"), "already_sent")
        .otherwise(cohort_name(F.col("treated")))
    )
    # Pair each stage's rows with the outcome that applies if it is the last stage a person reaches.
    stages = [
        (snapshot, F.lit("no_eligible_account")),
        (filter_by_rules(snapshot, config), F.lit("no_active_contract")),
        (
            lookup(campaign.holdings(), open_contract_keys, ACCOUNT_KEY, "left_semi"),
            F.lit("no_customer"),
        ),
        (candidates, F.lit("joint_holder_preferred")),
        (apply_account_caps(candidates), F.lit("no_contact")),
        (with_cohort(base, F.lit(config.salt), config), post_ranking_outcome),
    ]
    outcome_dfs = [
        df.select(
            "person_root", F.lit(stage_no).alias("stage"), outcome.alias("outcome")
        )
        for stage_no, (df, outcome) in enumerate(stages)
    ]
    grouped_by_person = (
        union_all(*outcome_dfs).filter("person_root IS NOT NULL").groupBy("person_root")
    )
    return grouped_by_person.agg(F.max_by("outcome", "stage").alias("outcome"))


def find_skipped_contracts(campaign: Campaign) -> DataFrame:
    """Find notified, unmailed accounts that are skipped only because their holder's largest debt was excluded."""
    sent_letters = campaign.tables["sent_letters"]
    candidates = materialize(campaign.candidates(flag_mailed=True), "candidates")
    reason = (
        F.when(F.col("notified") == 0, "not_notified")
        .when(F.col("vq_breach") == 1, "cap")
        .when(F.col("mailed"), "already_sent")
    )
    excluded_top_debts = (
        campaign.chosen_debts(candidates)
        .filter("npc_breach = 0")
        .select(
            "person_root",
            F.col("account_no").alias("top_account_no"),
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )
    notified_groups = (
        campaign.with_notified(candidates)
        .filter("notified = 1")
        .groupBy("person_root", "account_no")
    )
    unmailed_accounts = exclude_mailed_accounts(
        notified_groups.agg(F.max("book_balance").alias("book_balance")), sent_letters
    )
    return lookup(
        unmailed_accounts, excluded_top_debts, ["person_root"], "inner"
    ).filter("account_no <> top_account_no")


def count_audience_changes(members: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Count the people in each transition among treatment, control and absent states across consecutive runs."""

    def membership_state(suffix: str) -> Column:
        return F.when(
            F.col(f"present_{suffix}"), cohort_name(F.col(f"treated_{suffix}"))
        ).otherwise("absent")

    return (
        pair_consecutive_periods(
            members, "person_root", "run_id", sorted(run_ids), ["treated", "account_no"]
        )
        .groupBy(
            F.col("later").alias("run_id"),
            membership_state("before").alias("state_before"),
            membership_state("after").alias("state_after"),
        )
        .agg(
            F.expr("count(*) AS people"),
            F.expr(
                "count_if(account_no_before <> account_no_after) AS account_changed"
            ),
        )
    )


def build_notice_worklist(base: DataFrame) -> DataFrame:
    """Build a numbered worklist from the analytic base, starting with the people not yet notified."""
    worklist = base.select("person_root", "account_no", "book_balance", "notified")
    return number_by_class(
        worklist, "notified", key="person_root", position="list_position"
    )
