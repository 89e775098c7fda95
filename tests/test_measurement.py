"""Tests for campaign measurement against NumPy and hand-calculated results."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from dunwright import CampaignConfig, Tables
from dunwright.measurement import expected_sql, queries
from dunwright.measurement.bootstrap import uplift_bootstrap
from dunwright.measurement.design import cohort_balance, experiment_power
from dunwright.measurement.members import select_members
from dunwright.measurement.regression import fit_ols
from dunwright.measurement.uplift import arrears_exit_uplift
from dunwright.plans.mailing import open_cohort_export
from dunwright.plans.queries import export_cohorts
from dunwright.session import create_small_dataframe
from tests.building import make_dataframe, parse_utc_timestamp
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.test_campaign_rules import Case


@pytest.fixture(scope="module")
def cohorts(spark, sample, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("cohorts"))
    export_cohorts(spark, sample, output=folder)
    return folder


def load_outcomes(folder: str) -> np.ndarray:
    """Return the treated, debt, paid, paid_before and recovered columns for members with positive debt."""
    return np.array(
        fetch_sql_rows(folder, f"FROM ({expected_sql.MEMBER_OUTCOMES}) WHERE debt > 0"),
        dtype=float,
    ).T


def test_uplift_requires_only_exported_cohorts_and_payments(spark, sample, cohorts):
    payments_only = Tables(spark, locations={"payments": f"{sample}/payments.parquet"})
    assert_matches_sql(
        queries.campaign_uplift(spark, payments_only, cohorts=cohorts),
        sample,
        expected_sql.CAMPAIGN_UPLIFT,
    )


def test_uplift_rejects_missing_export_and_warns_on_mailing_date_mismatch(
    spark, sample, cohorts, output, caplog
):
    with pytest.raises(ValueError, match="no finished export"):
        queries.campaign_uplift(spark, sample, cohorts=output)
    queries.campaign_uplift(spark, sample, cohorts=cohorts)
    assert "mailing" not in caplog.text
    queries.campaign_uplift(
        spark, sample, CampaignConfig(mailing_date=date(2026, 2, 16)), cohorts
    )
    assert "a mailing on 2026-01-16, not 2026-02-16" in caplog.text


@pytest.mark.parametrize("metric", ["paid", "recovered"])
def test_minimum_detectable_effect_gives_80_percent_power(spark, metric):
    rng = np.random.default_rng(0)

    def sample_amounts(*shape: int) -> np.ndarray:
        """Sample the amount recovered per debt in a period: usually zero or an instalment, occasionally a settlement."""
        return rng.choice([0, 500, 60_000], shape, p=[0.6, 0.3, 0.1])

    # Current members have not settled, so outcome variance must be estimated from debts in an earlier snapshot.
    base_row = Case().rows["portfolio"][0] | {"snapshot_day": 20251109}
    portfolio = make_dataframe(
        spark,
        "portfolio",
        [base_row | {"person_root": n, "account_no": n} for n in range(20_000)],
    )
    paid_at = parse_utc_timestamp("2025-12-15")
    out_of_window_ts = parse_utc_timestamp("2026-01-16")
    payment_rows = [
        (n, n, int(amount), None, paid_at, paid_at)
        for n, amount in enumerate(sample_amounts(20_000))
        if amount
    ]
    payment_rows += [
        (-1, 0, 10**9, None, out_of_window_ts, out_of_window_ts),
        (-2, 0, 10**9, None, paid_at, out_of_window_ts),
    ]
    members = spark.range(-4000, 0).toDF("account_no")
    power_df = experiment_power(
        members,
        portfolio,
        make_dataframe(spark, "payments", payment_rows),
        treated_percents=[20],
    )
    uplift = power_df.filter(f"metric = '{metric}'").first().detectable_uplift

    outcomes = (
        sample_amounts(3000, 4000)
        if metric == "recovered"
        else sample_amounts(3000, 4000) > 0
    )
    treated = outcomes[:, :800] + uplift
    control = outcomes[:, 800:]
    std_errors = np.sqrt(treated.var(axis=1) / 800 + control.var(axis=1) / 3200)
    assert np.mean(
        treated.mean(axis=1) - control.mean(axis=1) > 1.96 * std_errors
    ) == pytest.approx(0.8, abs=0.02)


def test_arrears_exit_counts_every_holder_of_settled_account(spark):
    members = create_small_dataframe(
        spark, [(7, 1), (7, 0), (8, 1), (9, 0)], "account_no bigint, treated int"
    )
    rows = [
        (8, 20260116),
        (7, 20260209),
        (7, 20260209),
        (9, 20260209),
        (None, 20260309),
    ]
    portfolio = make_dataframe(
        spark,
        "portfolio",
        [{"account_no": account, "snapshot_day": day} for account, day in rows],
    )
    assert collect_sorted_rows(arrears_exit_uplift(members, portfolio)) == [
        (20260209, 2, 2, 1, 0, 0.5),
        (20260309, 2, 2, 2, 2, 0),
    ]


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_adjusted_effect_matches_numpy_ols(spark, request, tables):
    folder = request.getfixturevalue(tables)
    treated, debt, paid, paid_before, _ = load_outcomes(folder)
    design_matrix = np.column_stack(
        [np.ones_like(debt), treated, np.log(debt), paid_before]
    )
    coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, paid)
    std_errors = np.sqrt(
        rss / (len(paid) - 4) * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    expected = zip(
        ["intercept", "treated", "log_debt", "paid_before"],
        [len(paid)] * 4,
        coefficients,
        std_errors,
    )
    assert_same_rows(queries.adjusted_letter_effect(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    ("rows", "second_term"),
    [(0, "id * id"), (3, "id * id"), (50, "0.1D"), (50, "0.1D * id + 3")],
)
def test_ols_estimates_are_null_for_too_few_rows_or_collinear_terms(
    spark, rows, second_term
):
    df = spark.range(rows).selectExpr("id % 2 AS y", "id AS a", f"{second_term} AS b")
    fit = fit_ols(df, "y", ["a", "b"])
    assert collect_sorted_rows(fit) == [
        (term, rows, None, None) for term in ("a", "b", "intercept")
    ]


@pytest.mark.parametrize("members_per_shard", [50_000, 100])
def test_confidence_interval_matches_numpy_bootstrap(
    spark, sample, cohorts, members_per_shard
):
    members = select_members(open_cohort_export(spark, cohorts).read())
    payments = Tables(spark, sample)["payments"]
    result, repartitioned_result = (
        uplift_bootstrap(
            members.repartition(num_partitions),
            payments,
            members_per_shard=members_per_shard,
        ).first()
        for num_partitions in (1, 5)
    )
    assert result == repartitioned_result

    treated, debt, _, _, recovered = load_outcomes(sample)
    rng = np.random.default_rng(1)
    observed = []
    resampled = []
    for cohort_indices in (np.flatnonzero(treated == 1), np.flatnonzero(treated == 0)):
        sampled_indices = rng.choice(cohort_indices, size=(20_000, len(cohort_indices)))
        observed.append(recovered[cohort_indices].sum() / debt[cohort_indices].sum())
        resampled.append(
            recovered[sampled_indices].sum(axis=1) / debt[sampled_indices].sum(axis=1)
        )
    assert (result.members, result.uplift) == (
        len(debt),
        pytest.approx(observed[0] - observed[1]),
    )
    assert np.mean(resampled[0] - resampled[1] < result.ci_low) == pytest.approx(
        0.025, abs=0.01
    )
    assert np.mean(resampled[0] - resampled[1] < result.ci_high) == pytest.approx(
        0.975, abs=0.01
    )


def test_confidence_interval_is_null_when_a_cohort_is_missing(
    spark, sample, empty, cohorts
):
    control = select_members(open_cohort_export(spark, cohorts).read()).filter(
        "treated = 0 AND debt > 0"
    )
    control_only_result = uplift_bootstrap(control, Tables(spark, sample)["payments"])
    assert collect_sorted_rows(control_only_result) == [
        (control.count(), None, None, None)
    ]
    assert collect_sorted_rows(queries.uplift_bootstrap(spark, empty)) == [
        (0, None, None, None)
    ]


def test_standardised_difference_is_null_for_constant_feature(spark):
    rows = [
        (n % 2, Decimal("0.10") + n % 2, None if n > 2 else 5, 1, n % 3)
        for n in range(300)
    ]
    members = create_small_dataframe(
        spark,
        rows,
        "treated int, debt decimal(18,2), age_days int, has_phone int, has_email int",
    )
    assert_same_rows(
        cohort_balance(members.repartition(7))
        .select("feature", "n_treatment", "std_difference")
        .collect(),
        [
            ("debt", 150, None),
            ("age_days", 1, None),
            ("has_phone", 150, None),
            ("has_email", 150, 0.0),
        ],
    )
