"""Campaign uplift metrics: overall uplift, uplift by segment, cumulative daily recovery and arrears exits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.cohorts import CONTROL, TREATMENT, cohort_name
from dunwright.measurement.members import with_payment_flags, with_recovery
from dunwright.operators.payments import get_response_payments

# Outcome metrics of the experiment: whether a member paid, and the amount recovered.
METRICS = ("paid", "recovered")

# A debt is recent when its last overdue date is fewer than this many days before the mailing.
RECENT_DAYS = 180


def compare_cohorts(
    members: DataFrame, metric_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Return one row per metric, named in `name_col`, with each cohort's count, mean and sample variance.

    Nulls are ignored. The variance of a constant metric is forced to exactly 0 to avoid floating-point error.
    """
    metric_structs = []
    for metric in metric_cols:
        stat_exprs = [f"'{metric}' AS {name_col}"]
        for cohort, treated in ((TREATMENT, 1), (CONTROL, 0)):
            value = f"if(treated = {treated}, double({metric}), NULL)"
            stat_exprs += [
                f"count({value}) AS n_{cohort}",
                f"avg({value}) AS mean_{cohort}",
                f"var_samp({value}) * int(min({value}) < max({value})) AS variance_{cohort}",
            ]
        metric_structs.append(F.expr(f"struct({', '.join(stat_exprs)})"))
    return members.agg(F.array(*metric_structs).alias("lines")).select(
        F.inline("lines")
    )


def campaign_uplift(
    members: DataFrame, payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Compute the uplift over control in payment rate and amount recovered, with unpooled standard errors."""
    return compare_cohorts(
        with_recovery(members, payments, config), METRICS, "metric"
    ).selectExpr(
        "metric",
        "n_treatment",
        "n_control",
        "mean_treatment",
        "mean_control",
        "mean_treatment - mean_control AS uplift",
        "sqrt(try_divide(variance_treatment, n_treatment) + try_divide(variance_control, n_control)) AS std_error",
    )


def uplift_by_segment(
    members: DataFrame, payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Compute the payment rate uplift by debt age and contact channel. `all` marks a subtotal."""
    age = F.col("age_days")
    has_phone = F.col("has_phone") == 1
    has_email = F.col("has_email") == 1
    segments = {
        "debt_age": F.when(age.isNull(), "unknown")
        .when(age < RECENT_DAYS, "recent")
        .otherwise("old"),
        "contact": F.when(has_phone & has_email, "both")
        .when(has_phone, "phone")
        .when(has_email, "email")
        .otherwise("none"),
    }
    counts = (
        with_payment_flags(members, payments, config)
        .withColumns(segments)
        .cube(*segments)
        .agg(
            F.expr("count_if(treated = 1) AS n_treatment"),
            F.expr("count_if(treated = 0) AS n_control"),
            F.expr("count_if(treated = 1 AND paid = 1) AS payers_treatment"),
            F.expr("count_if(treated = 0 AND paid = 1) AS payers_control"),
        )
    )
    return counts.fillna("all", list(segments)).selectExpr(
        "*",
        "try_divide(payers_treatment, n_treatment) - try_divide(payers_control, n_control) AS uplift",
    )


def recovery_curve(
    members: DataFrame, payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the cumulative payer count and amount recovered per cohort and day of the response period.

    Members are aggregated per account before the join to payments, so a widely shared account causes no
    fan-out. `members` is read twice and should be materialized.
    """
    member_cohorts = members.select(
        "account_no", cohort_name(F.col("treated")).alias("cohort")
    )
    holder_counts = member_cohorts.groupBy("account_no", "cohort").agg(
        F.count("*").alias("holders")
    )
    first_pay_date = F.min(F.when(F.col("largest") > 0, F.col("pay_date"))).over(
        Window.partitionBy("account_no")
    )
    daily_account_payments = (
        get_response_payments(payments, config)
        .groupBy("account_no", "pay_date")
        .agg(F.max("amount").alias("largest"), F.sum("amount").alias("net"))
        .withColumn("first_paid", first_pay_date)
    )
    daily_totals = (
        daily_account_payments.join(holder_counts, "account_no")
        .groupBy("cohort", "pay_date")
        .agg(
            F.expr("sum(holders) FILTER (WHERE pay_date = first_paid) AS new_payers"),
            F.expr("sum(net * holders) AS net"),
        )
    )
    dates = F.explode(
        F.sequence(F.lit(config.mailing_date), F.lit(config.last_response_date))
    )
    date_spine = (
        member_cohorts.groupBy("cohort")
        .agg(F.count("*").alias("members"))
        .withColumn("pay_date", dates)
    )
    cumulative_window = Window.partitionBy("cohort").orderBy("pay_date")
    curve = date_spine.join(daily_totals, ["cohort", "pay_date"], "left").select(
        "cohort",
        "pay_date",
        "members",
        F.coalesce(F.sum("new_payers").over(cumulative_window), F.lit(0)).alias(
            "payers"
        ),
        F.coalesce(F.sum("net").over(cumulative_window), F.lit(0))
        .cast("decimal(38,2)")
        .alias("recovered"),
    )
    return curve.selectExpr("*", "payers / members AS payer_share")


def arrears_exit_uplift(
    members: DataFrame, portfolio: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Count each cohort's members whose account is no longer in arrears, per snapshot after the mailing.

    A payment may be only a token amount, so this measures whether the letter also gets debts settled. Accounts
    leave an extract for other reasons too, but equally in both cohorts. `members` is read twice and should be
    materialized.
    """
    count_exprs = [
        F.expr("count_if(treated = 1) AS n_treatment"),
        F.expr("count_if(treated = 0) AS n_control"),
    ]
    n_treatment, n_control = (
        F.lit(size).cast("long") for size in members.agg(*count_exprs).first()
    )
    post_mailing_snapshots = portfolio.filter(
        F.col("snapshot_day") > int(f"{config.mailing_date:%Y%m%d}")
    )
    still_in_arrears = (
        post_mailing_snapshots.select("account_no", "snapshot_day")
        .distinct()
        .join(members.groupBy("account_no").agg(*count_exprs), "account_no", "left")
        .fillna(0, ["n_treatment", "n_control"])
    )
    exits = still_in_arrears.groupBy("snapshot_day").agg(
        n_treatment.alias("n_treatment"),
        n_control.alias("n_control"),
        (n_treatment - F.sum("n_treatment")).alias("exits_treatment"),
        (n_control - F.sum("n_control")).alias("exits_control"),
    )
    return exits.withColumn(
        "uplift",
        F.try_divide("exits_treatment", "n_treatment")
        - F.try_divide("exits_control", "n_control"),
    )
