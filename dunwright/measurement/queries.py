"""Entry points for the measurements.

Experiments are measured on the cohorts stored at mailing time, because the source data changes and treated
accounts are suppressed afterwards. `cohorts` is the directory of that export. If it is omitted, the audience
is selected and exported first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.measurement import attribution, bootstrap, design, regression, uplift
from dunwright.measurement.members import select_members
from dunwright.operators.delivery import debtors
from dunwright.plans.mailing import load_cohorts
from dunwright.plans.runs import collect_salts
from dunwright.sources.tables import Source, read_table, read_tables, resolve_tables


def _load_members(
    spark: SparkSession, source: Source, config: CampaignConfig, cohorts: str | None
) -> tuple[DataFrame, CampaignConfig]:
    audience_df, config = load_cohorts(resolve_tables(spark, source), config, cohorts)
    return select_members(audience_df, config), config


def campaign_uplift(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Compare payment rate and amount recovered between treatment and control.

    Returns one row per metric, measured over the response period. An `uplift` of more than about twice its
    `std_error` is statistically significant.
    """
    members_df, config = _load_members(spark, source, config, cohorts)
    return uplift.campaign_uplift(
        members_df, read_table(spark, source, "payments"), config
    )


def uplift_by_segment(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Compute the uplift in payment rate by debt age and contact channel.

    Returns one row per non-empty segment, with `all` marking subtotals. Check sample sizes: small segments are noisy.
    """
    members_df, config = _load_members(spark, source, config, cohorts)
    return uplift.uplift_by_segment(
        members_df, read_table(spark, source, "payments"), config
    )


def recovery_curve(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Compute each cohort's cumulative payer count and amount recovered for each day since the mailing.

    If the control group catches up, the letter only accelerated payments.
    """
    members_df, config = _load_members(spark, source, config, cohorts)
    return uplift.recovery_curve(
        members_df, read_table(spark, source, "payments"), config
    )


def arrears_exit_uplift(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Compare arrears exit rates between treatment and control for each snapshot after the mailing."""
    members_df, config = _load_members(spark, source, config, cohorts)
    return uplift.arrears_exit_uplift(
        members_df, read_table(spark, source, "portfolio"), config
    )


def uplift_bootstrap(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Estimate the uplift in debt recovery rate with a 95% bootstrap confidence interval.

    A few large debts dominate this metric, so a standard error would be misleading. The interval is deterministic
    for a given input.
    """
    members_df, config = _load_members(spark, source, config, cohorts)
    return bootstrap.uplift_bootstrap(
        members_df, read_table(spark, source, "payments"), config
    )


def adjusted_letter_effect(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Estimate the letter's effect on payment, adjusted for debt size and prior payments.

    The coefficient of `treated` is the increase in payment probability. The other covariates control for chance
    imbalance between the cohorts.
    """
    members_df, config = _load_members(spark, source, config, cohorts)
    return regression.adjusted_letter_effect(
        members_df, read_table(spark, source, "payments"), config
    )


def cohort_balance(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Check covariate balance between treatment and control on debt, debt age and contact channels.

    Run before mailing. An absolute `std_difference` above about 0.1 indicates an imbalance that could be mistaken
    for a treatment effect.
    """
    members_df, _ = _load_members(spark, source, config, cohorts)
    return design.cohort_balance(members_df)


def experiment_power(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Compute the minimum detectable effect for a range of treatment group sizes.

    Returns one row per metric and treatment percentage, at 5% significance and 80% power. Run before mailing.
    Requires a portfolio snapshot from more than one response period earlier, and returns no rows without one.
    """
    members_df, config = _load_members(spark, source, config, cohorts)
    return design.experiment_power(
        members_df, *read_tables(spark, source, "portfolio", "payments"), config
    )


def control_contamination(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Find control members who could be exposed to a letter through a shared account, phone or email.

    Widespread contamination biases the measured uplift towards zero.
    """
    members_df, _ = _load_members(spark, source, config, cohorts)
    return design.control_contamination(members_df)


def bucket_uniformity(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Check that each run's salt distributes debtors uniformly across buckets and yields the intended treated share.

    For a good salt, `z_score` is within about 3 of zero and `chi_square` is close to the number of buckets.
    """
    portfolio_df, campaign_runs_df = read_tables(
        spark, source, "portfolio", "campaign_runs"
    )
    return design.bucket_uniformity(
        debtors(portfolio_df), collect_salts(campaign_runs_df), config
    )


def payment_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Attribute each payment to the latest letter sent to its account in the preceding 30 days.

    Returns one row per payment; `letter_date` is null if no letter matches. Attribution does not imply causation.
    """
    return attribution.payment_attribution(
        *read_tables(spark, source, "payments", "sent_letters")
    )
