"""Test edge cases of the reports and data quality checks against hand-computed results on small synthetic inputs."""

from datetime import date
from decimal import Decimal

import pytest

from dunwright.config import DEFAULT
from dunwright.measurement.attribution import payment_attribution
from dunwright.quality import identity, links
from dunwright.quality.snapshots import check_snapshot_readiness
from dunwright.reports import caps, migration, notices, portfolio
from tests.building import make_dataframe, parse_utc_timestamp
from tests.comparing import assert_same_rows, collect_sorted_rows

VQ_SAFE_TEXT = DEFAULT.vq_safe_text


@pytest.fixture
def holdings(spark):
    """Return a factory that builds a portfolio DataFrame from eligible defaults, overriding the given columns."""
    defaults = {
        "person_root": 1,
        "account_no": 1,
        "product_code": 1,
        "product": "CARTAO",
        "franchise": "INTERNOS",
        "channel": "CH0",
        "days_overdue": 100,
        "book_balance": 50_000,
        "person_type": "F",
        "managing_area": "CARTAO",
        "snapshot_day": 20260109,
    }

    def make_portfolio(columns: str, *rows: tuple):
        return make_dataframe(
            spark,
            "portfolio",
            [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows],
        )

    return make_portfolio


def test_joint_account_balance_is_counted_once(holdings):
    portfolio_df = holdings(
        "person_root account_no book_balance",
        (1, 1, 25_000),
        (2, 1, 50_000),
        (None, 2, 25_000),
    )
    report_df = portfolio.compute_threshold_sensitivity(
        portfolio_df, percents=(50, 100, 200)
    )
    expected = [(50, 2, 2, 75_000), (100, 1, 1, 50_000), (200, 0, 0, 0)]
    assert (
        collect_sorted_rows(report_df, "pct", "accounts", "people", "balance")
        == expected
    )


def test_account_reentering_arrears_keeps_its_vintage(holdings):
    rows = [
        (1, 109, 10),
        (1, 309, 90),
        (2, 109, 10),
        (2, 209, 40),
        (3, 208, 5),
        (3, 209, 6),
    ]
    report_df = migration.compute_arrears_vintages(
        holdings("account_no snapshot_day days_overdue", *rows * 2)
    )
    expected = [
        (109, 109, 2, 0, 1),
        (109, 209, 1, 0, 0.5),
        (109, 309, 1, 1, 0.5),
        (209, 209, 1, 0, 1),
    ]
    assert collect_sorted_rows(report_df.drop("balance")) == expected


def test_account_missing_from_snapshot_is_reported_as_left_then_entered(holdings):
    portfolio_df = holdings(
        "account_no snapshot_day days_overdue",
        (1, 1, 5),
        (1, 7, 5),
        (2, 1, None),
        (2, 3, 9),
        (2, 7, 8),
    )
    changes = collect_sorted_rows(
        portfolio.diff_snapshots(portfolio_df),
        "account_no",
        "snapshot_day",
        "change_kind",
    )
    assert changes == [(1, 3, "left"), (1, 7, "entered"), (2, 7, "improved")]


def test_rollup_distinguishes_null_channel_from_subtotal(holdings):
    rollup_df = portfolio.build_aging_rollup(
        holdings("account_no channel days_overdue", (1, None, None), (2, "CH0", 365))
    )
    assert collect_sorted_rows(
        rollup_df, "grain", "channel", "balance_late", "balance_unknown"
    ) == [
        ("channel", None, 0, 50_000),
        ("channel", "CH0", 50_000, 0),
        ("franchise", None, 50_000, 50_000),
        ("total", None, 50_000, 50_000),
    ]


def test_top_debtor_share_is_relative_to_total_debt(holdings):
    portfolio_df = holdings(
        "person_root account_no book_balance",
        (3, 1, 10),
        (3, 1, 30),
        (3, 2, 10),
        (2, 3, 40),
        (1, 4, 20),
    )
    top_debtors_df = portfolio.get_top_debtors(portfolio_df, places=2)
    assert collect_sorted_rows(
        top_debtors_df, "place", "person_root", "cumulative_share"
    ) == [(1, 2, 0.4), (2, 3, 0.8)]


def test_forecast_applies_observed_roll_rates(holdings):
    january = [(1, 20260109, 100), (2, 20260109, 100)]
    february = [(1, 20260209, 130), (3, 20260209, 400)]
    portfolio_df = holdings(
        "account_no snapshot_day days_overdue", *january, *february, (2, 20260210, 130)
    )
    assert collect_sorted_rows(
        migration.compute_roll_rates(portfolio_df), "band_to", "roll_rate"
    ) == [("campaign", 0.5), ("out", 0.5)]
    forecast_df = migration.forecast_arrears(portfolio_df).filter("months_ahead = 2")
    expected = {"early": 0, "campaign": 0.25, "late": 1, "out": 0.75}
    assert (
        dict(collect_sorted_rows(forecast_df, "band", "expected_accounts")) == expected
    )


def test_as_of_status_uses_loads_on_or_before_snapshot_day(spark, holdings):
    jan_9 = date(2026, 1, 9)
    jan_10 = date(2026, 1, 10)
    history_df = make_dataframe(
        spark,
        "cap_vq",
        [
            (1, 1, VQ_SAFE_TEXT, jan_9),
            (1, 2, "5", jan_9),
            (1, 1, VQ_SAFE_TEXT, jan_10),
            (1, 1, "5", None),
        ],
    )
    snapshots_df = holdings("snapshot_day", (20260108,), (20260109,), (20260132,))
    assert collect_sorted_rows(caps.get_status_as_of(snapshots_df, history_df)) == [
        (1, 20260108, None, 0, 0),
        (1, 20260109, jan_9, 1, 0),
    ]


def test_cooldown_expires_on_day_30(spark):
    issue_date = date(2025, 11, 20)
    day_29 = date(2025, 12, 19)
    day_30 = date(2025, 12, 20)
    letter_rows = [("1", day_29), ("2", day_30), ("03", issue_date), ("3", day_29)]
    notice_rows = [
        {"contract_key": key, "notice_month": 202511} for key in ("10000", "2", "3")
    ]
    violations_df = notices.find_cooldown_violations(
        make_dataframe(spark, "sent_letters", letter_rows),
        make_dataframe(spark, "notices_ncor", notice_rows),
    )
    assert collect_sorted_rows(violations_df) == [
        (1, day_29, issue_date, "notice", 29),
        (3, issue_date, issue_date, "notice", 0),
        (3, day_29, issue_date, "letter", 29),
    ]


def test_payment_is_attributed_to_latest_letter_within_window(spark):
    letters_df = make_dataframe(
        spark, "sent_letters", [("7", date(2026, 1, 1)), (" 07", date(2026, 1, 10))]
    )
    timestamps = [
        "2025-12-31T23:59",
        "2026-01-09T23:59",
        "2026-01-10",
        "2026-02-09T23:59",
        "2026-02-10",
    ]
    payments_df = make_dataframe(
        spark,
        "payments",
        [
            (n, 7, None, None, parse_utc_timestamp(ts), parse_utc_timestamp(ts))
            for n, ts in enumerate(timestamps)
        ],
    )
    attributed_rows = collect_sorted_rows(
        payment_attribution(payments_df, letters_df), "payment_id", "days_after"
    )
    assert attributed_rows == list(enumerate([None, 8, 0, 30, None]))


def test_portfolio_snapshot_days_are_compared_numerically(spark, holdings):
    runs_df = make_dataframe(
        spark,
        "campaign_runs",
        [{"run_id": day, "portfolio_snapshot": day} for day in (9, 10, 11)],
    )
    readiness_df = check_snapshot_readiness(
        runs_df, {"portfolio": holdings("snapshot_day", (9,), (9,), (10,), (None,))}
    )
    assert collect_sorted_rows(readiness_df.drop("run_id", "table_name")) == [
        ("10", 1, "9", 2, "10", "current"),
        ("11", 0, "10", 1, "10", "missing"),
        ("9", 2, None, None, "10", "stale"),
    ]


def test_key_coverage_computes_join_cardinality_without_full_join(spark):
    left_df = spark.range(300_000).selectExpr("id % 3")
    right_df = spark.range(200_000).selectExpr("id % 2 * 9")
    assert collect_sorted_rows(
        links.compute_key_coverage(left_df, {"other": right_df})
    ) == [("other", 3, 1, 1, 100_000, 10**10)]


def test_balances_reconcile_within_inclusive_five_percent_tolerance(spark, holdings):
    balances = [
        ("10000", "50000"),
        ("010000", "1"),
        ("10001", "2500"),
        ("20000", "52500.0001"),
        ("30000", None),
    ]
    contract_rows = [
        {
            "contract_no": contract_no,
            "product_code": "1",
            "current_balance": balance and Decimal(balance),
            "snapshot_day": "20260115",
        }
        for contract_no, balance in balances
    ]
    portfolio_df = holdings("account_no", (1,), (2,), (3,))
    report_df = links.reconcile_balances(
        portfolio_df, make_dataframe(spark, "contracts", contract_rows)
    )
    assert collect_sorted_rows(report_df, "account_no", "verdict") == [
        (1, "agree"),
        (2, "differ"),
        (3, "unknown"),
    ]


def test_names_are_compared_by_code_point_without_truncation(spark):
    long_name = "ANA " * 999 + "LIMA"
    pairs = [
        ("joa\u0303o\tluz", " JOÃO LUZ"),
        (long_name, f"{long_name[:-1]}O"),
        ("A\U0001f600", "AB"),
        ("ANA", " "),
    ]
    bpf_df, ncor_df = (
        make_dataframe(
            spark,
            table,
            [
                {"contract_key": str(key), "debtor_name": pair[side]}
                for key, pair in enumerate(pairs)
            ],
        )
        for side, table in enumerate(("notices_bpf", "notices_ncor"))
    )
    similarity_df = identity.compare_notice_names(bpf_df, ncor_df).select(
        "contract_key", "distance", "similarity"
    )
    assert_same_rows(
        similarity_df.collect(), [(0, 0, 1.0), (1, 1, 1 - 1 / 4000), (2, 1, 0.5)]
    )
