"""Pre-mailing checks that the treatment/control split is balanced and has enough statistical power."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import BUCKETS, DEFAULT, CampaignConfig
from dunwright.functions.ordering import ascending, descending
from dunwright.functions.text import (
    is_valid_email,
    is_valid_phone,
    phone_digits,
    plain_email,
)
from dunwright.measurement.members import with_recovery
from dunwright.measurement.uplift import METRICS, compare_cohorts
from dunwright.operators.delivery import assign_cohorts
from dunwright.operators.eligibility import get_eligible_accounts
from dunwright.operators.keyed import first_per_key, lookup
from dunwright.operators.payments import is_before_mailing

BALANCE_FEATURES = ("debt", "age_days", "has_phone", "has_email")


def cohort_balance(members_df: DataFrame) -> DataFrame:
    """Compute each feature's standardised mean difference between cohorts. Investigate magnitudes above about 0.1."""
    return compare_cohorts(members_df, BALANCE_FEATURES, "feature").selectExpr(
        "feature",
        "n_treatment",
        "n_control",
        "mean_treatment",
        "mean_control",
        """try_divide(mean_treatment - mean_control, sqrt((variance_treatment + variance_control) / 2))
            AS std_difference""",
    )


def experiment_power(
    members_df: DataFrame,
    portfolio_df: DataFrame,
    payments_df: DataFrame,
    config: CampaignConfig = DEFAULT,
    treated_percents: Sequence[int] = (10, 20, 30, 40, 50),
    alpha: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the minimum detectable effect of a two-sided test for each metric and treatment percentage.

    If a plausible effect is below `detectable_uplift`, the experiment is underpowered and needs a larger
    treatment group.

    Current members still owe their debts, so their history excludes the settlements that drive most of the
    variance. The variance is instead estimated from previously eligible debts: each person's largest debt in the
    latest snapshot before a baseline response period ending the day before the mailing. Only payments booked
    before the mailing are used.
    """
    baseline_config = replace(
        config, mailing_date=config.mailing_date - timedelta(days=config.response_days)
    )
    prior_payments_df = payments_df.filter(is_before_mailing("booked_at", config))
    baselines_df = (
        with_recovery(
            _get_baseline_debts(portfolio_df, baseline_config),
            prior_payments_df,
            baseline_config,
        )
        .select(*(F.col(metric).cast("double") for metric in METRICS))
        .unpivot([], None, "metric", "value")
        .groupBy("metric")
        .agg(F.avg("value").alias("baseline"), F.var_samp("value").alias("variance"))
        .withColumn("members", F.lit(members_df.count()).cast("long"))
    )
    z_multiplier = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    treated_share = F.col("treated_pct") / 100
    mde = z_multiplier * F.sqrt(
        F.try_divide("variance", F.col("members") * treated_share * (1 - treated_share))
    )
    return baselines_df.withColumn(
        "treated_pct", F.explode(F.lit(list(treated_percents)))
    ).select(
        "metric", "treated_pct", "members", "baseline", mde.alias("detectable_uplift")
    )


def _get_baseline_debts(
    portfolio_df: DataFrame, baseline_config: CampaignConfig
) -> DataFrame:
    """Return each person's largest eligible debt in the latest snapshot before the baseline mailing date."""
    history_df = portfolio_df.filter(
        F.col("snapshot_day") < int(f"{baseline_config.mailing_date:%Y%m%d}")
    )
    latest_day = history_df.agg(F.max("snapshot_day")).first()[0]
    accounts_df = get_eligible_accounts(
        history_df, replace(baseline_config, portfolio_snapshot=latest_day)
    )
    debts_df = accounts_df.select("person_root", "account_no", "book_balance").dropna()
    return first_per_key(
        debts_df, ["person_root"], (descending("book_balance"), ascending("account_no"))
    )


def control_contamination(members_df: DataFrame) -> DataFrame:
    """Return control members who share an account, phone or email with treated members, with match counts.

    A letter can also reach these control members, which biases the measured uplift towards zero.
    """
    phone, email = F.col("phone"), F.col("email")
    channels_df = (
        members_df.withColumns(
            {"phone": phone_digits(phone), "email": plain_email(email)}
        )
        .select(
            "tax_id",
            "account_no",
            "treated",
            F.col("account_no").cast("string").alias("account"),
            F.when(is_valid_phone(phone), phone).alias("phone"),
            F.when(is_valid_email(email), email).alias("email"),
        )
        .unpivot(["tax_id", "account_no", "treated"], None, "shares", "value")
        .filter("value IS NOT NULL")
    )
    treated_df = (
        channels_df.filter("treated = 1")
        .groupBy("shares", "value")
        .agg(F.count("*").alias("treated_members"))
    )
    return lookup(
        channels_df.filter("treated = 0"), treated_df, ["shares", "value"], "inner"
    ).drop("treated", "value")


def bucket_uniformity(
    people_df: DataFrame, salts: Sequence[str], config: CampaignConfig = DEFAULT
) -> DataFrame:
    """For each salt, compute a z-score for the treated share and a chi-square statistic for bucket uniformity."""
    first_bucket, last_bucket = config.treated_buckets
    expected_share = (last_bucket - first_bucket + 1) / BUCKETS
    totals_df = (
        assign_cohorts(people_df, salts, config)
        .groupBy("salt", "bucket", "treated")
        .agg(F.count("*").alias("size"))
        .groupBy("salt")
        .agg(
            F.expr("sum(size) AS people"),
            F.expr("sum(size * treated) AS treated"),
            F.expr("count(*) AS filled_buckets"),
            F.expr("sum(double(size) * size) AS squares"),
        )
    )
    n = F.col("people")
    return totals_df.select(
        "salt",
        "people",
        "treated",
        F.try_divide(
            F.col("treated") - expected_share * n,
            F.sqrt(expected_share * (1 - expected_share) * n),
        ).alias("z_score"),
        (BUCKETS - F.col("filled_buckets")).cast("int").alias("empty_buckets"),
        (F.col("squares") * BUCKETS / n - n).alias("chi_square"),
    )
