"""Uplift model that estimates the letter's treatment effect for each member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import flag
from dunwright.measurement.members import with_payment_flags
from dunwright.models.logistic import (
    fit_and_save,
    is_holdout,
    load_weights,
    predict_probability,
)
from dunwright.sources.store import overwrite_table

QUALITY_TIERS = 4


def build_uplift_examples(
    members: DataFrame, payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the experiment's members with features as of the mailing, labelled by whether they `paid` after it."""
    outcomes = with_payment_flags(members.drop("phone", "email"), payments, config)
    return outcomes.withColumn("held_out", is_holdout(F.col("account_no")))


class UpliftModel:
    """A single logistic regression for both cohorts, with a treatment interaction term for every feature.

    Because cohorts are randomly assigned, scoring a person as both treated and untreated estimates their
    treatment effect (Lo, "The True Lift Model", 2002).
    """

    def fit(self, examples: DataFrame, output: str) -> None:
        """Train `<output>/model` on non-holdout members and write holdout metrics to `<output>/quality`."""
        fit_and_save(
            examples.filter("NOT held_out"),
            _build_features(F.col("treated")),
            "paid",
            f"{output}/model",
        )
        overwrite_table(
            compute_uplift_by_tier(self.score(examples.filter("held_out"), output)),
            f"{output}/quality",
        )

    def score(self, examples: DataFrame, output: str) -> DataFrame:
        """Return each member's payment probability with and without the letter, and the difference as `uplift`."""
        weights = load_weights(examples.sparkSession, f"{output}/model")
        return examples.select(
            "tax_id",
            "account_no",
            "treated",
            "paid",
            "held_out",
            predict_probability(weights, _build_features(F.lit(1))).alias(
                "chance_with_letter"
            ),
            predict_probability(weights, _build_features(F.lit(0))).alias(
                "chance_without"
            ),
        ).selectExpr("*", "chance_with_letter - chance_without AS uplift")


def _build_features(treated: Column) -> dict[str, Column]:
    debt = F.col("debt").cast("double")
    age = F.col("age_days")
    features = {
        "years_overdue": F.when(
            age.isNotNull(), F.least(F.greatest(age / 365, F.lit(0)), F.lit(2)) - 0.5
        ).otherwise(0),
        "age_unknown": flag(age.isNull()),
        "log_debt": F.when(debt > 0, F.log(debt / 100_000)).otherwise(0),
        "no_phone": 1 - F.col("has_phone"),
        "no_email": 1 - F.col("has_email"),
        "log_payments": F.log1p("known_payments"),
    }
    return {
        **features,
        "letter": treated,
        **{f"letter_by_{name}": treated * col for name, col in features.items()},
    }


def compute_uplift_by_tier(
    scored: DataFrame, n_tiers: int = QUALITY_TIERS
) -> DataFrame:
    """Compare predicted and observed uplift in approximate quantile tiers. Tier 1 has the highest predictions."""
    thresholds = scored.approxQuantile(
        "uplift", [i / n_tiers for i in range(1, n_tiers)], 0.001
    )
    tier = sum(
        (flag(F.col("uplift") <= threshold) for threshold in thresholds), F.lit(1)
    )
    return scored.groupBy(tier.alias("tier")).agg(
        F.expr("count_if(treated = 1) AS n_treatment"),
        F.expr("count_if(treated = 0) AS n_control"),
        F.expr("avg(uplift) AS predicted_uplift"),
        F.expr(
            "avg(paid) FILTER (WHERE treated = 1) - avg(paid) FILTER (WHERE treated = 0) AS observed_uplift"
        ),
    )
