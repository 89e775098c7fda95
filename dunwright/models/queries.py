"""Entry points for the models.

Each saves its fitted model under `output` and scores with the saved copy. With `score_only`, training is
skipped and the existing model is applied, for example to a later snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.measurement.members import select_members
from dunwright.models import accounts, linkage, segments, uplift
from dunwright.plans.mailing import load_cohorts
from dunwright.session import materialize, create_scratch_dir
from dunwright.sources.tables import Source, read_table, read_tables, resolve_tables


def payment_propensity(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Predict the probability that each overdue account pays within the response period.

    `score` ranks accounts for collection effort, and uses only data available before the mailing. `paid` is the
    observed outcome, and `held_out` accounts are excluded from training.
    """
    examples = accounts.build_payment_examples(
        *read_tables(spark, source, "portfolio", "payments"), config
    )
    return _fit_and_score(accounts.build_payment_model(), examples, output, score_only)


def cap_breach_risk(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Predict the probability that each account under the interest cap will exceed it.

    An account over the cap gets no letter, so those with a high `score` should be mailed first. `breached` is
    the observed outcome after the snapshot, or null if it is not known yet.
    """
    examples = accounts.build_breach_examples(
        *read_tables(spark, source, "portfolio", "cap_vq"), config
    )
    return _fit_and_score(accounts.build_breach_model(), examples, output, score_only)


def debtor_segments(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    score_only: bool = False,
) -> DataFrame:
    """Cluster debtors into six segments by debt amount, debt age and number of accounts.

    Returns one row per person, as a basis for separate collection strategies. Higher segment numbers generally
    indicate more severe cases.
    """
    profiles = segments.build_debtor_profiles(
        read_table(spark, source, "portfolio"), config
    )
    return _fit_and_score(segments.SegmentModel(), profiles, output, score_only)


def letter_uplift_model(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    score_only: bool = False,
    cohorts: str | None = None,
) -> DataFrame:
    """Estimate the letter's effect on each member's payment probability from the treatment and control cohorts.

    Returns one row per member. The next campaign gains most from people like those with the highest `uplift`.
    """
    tables = resolve_tables(spark, source)
    audience, config = load_cohorts(tables, config, cohorts)
    examples = uplift.build_uplift_examples(
        select_members(audience, config), tables["payments"], config
    )
    return _fit_and_score(uplift.UpliftModel(), examples, output, score_only)


def debtor_record_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Link the notice records of both feeds by debtor, tolerating misspelt names and wrong ids.

    Returns one row per distinct record, with a `debtor_id` and the most frequent root and name in that debtor's notices.
    """
    return linkage.link_debtors(
        *read_tables(spark, source, "notices_bpf", "notices_ncor")
    )


def _fit_and_score(
    model: accounts.AccountModel | segments.SegmentModel | uplift.UpliftModel,
    examples: DataFrame,
    output: str | None,
    score_only: bool,
) -> DataFrame:
    output = output or create_scratch_dir(examples.sparkSession, "model")
    if not score_only:
        examples = materialize(examples, "examples")
        model.fit(examples, output)
    return model.score(examples, output)
