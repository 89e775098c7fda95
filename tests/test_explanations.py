"""Tests for audience reports, quality checks and scenarios. Expected values are hand-written; all data is synthetic."""

import tomllib
from collections import defaultdict
from collections.abc import Iterable
from decimal import Decimal
from math import log

import pytest

from dunwright import Campaign, CampaignConfig, Tables
from dunwright.measurement.design import control_contamination
from dunwright.plans import queries as plans
from dunwright.quality.drift import compute_portfolio_drift
from dunwright.quality.queries import mailing_preflight
from dunwright.reports import queries as reports
from dunwright.reports.migration import compute_arrears_vintages
from dunwright.reports.withdrawals import find_letter_withdrawals
from dunwright.session import run_in_parallel, create_small_dataframe
from tests.building import make_dataframe, write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.test_campaign_rules import BREACH, Case, make_debt_overrides


def write_case_tables(folder, cases: Iterable[Case]) -> str:
    rows_by_table = defaultdict(list)
    for case in cases:
        for table, case_rows in case.rows.items():
            rows_by_table[table] += case_rows
    return write_tables(folder, rows_by_table)


def make_partial_df(spark, table: str, columns: str, rows: list[tuple]):
    return make_dataframe(
        spark, table, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def make_case_with_root(root: int) -> Case:
    case = Case(portfolio={"person_root": root}, notices_ncor={})
    case.root = root
    return case


def test_person_outcomes_reports_every_outcome_type(spark, tmp_path):
    cases = {
        "treatment": Case(),
        "no_eligible_account": Case(portfolio={"days_overdue": 89}),
        "no_active_contract": Case(contracts={"in_litigation": "S"}),
        "no_customer": Case(customers=[]),
        "joint_holder_preferred": Case(cap_vq={}).and_also(
            "account", portfolio=make_debt_overrides(70_000)
        ),
        "no_contact": Case(phones=[]),
        "not_notified": Case(notices_bpf=[]),
        "over_interest_cap": Case(cap_npc={"status": BREACH}),
        "no_tax_id": make_case_with_root(-1),
        "already_sent": Case(sent_letters={}),
    }
    folder = write_case_tables(tmp_path, cases.values())
    outcomes = dict(
        reports.person_outcomes(
            spark, folder, CampaignConfig(treated_buckets=(0, 9999))
        ).collect()
    )
    assert [outcomes[case.root] for case in cases.values()] == list(cases)


def test_mailing_preflight_reports_all_problems_per_record(spark, tmp_path):
    cases = [
        (Case(emails={}), []),
        (Case(phones={"phone": "00000000000"}, emails={}), ["unusable_phone"]),
        (Case(emails={"email": "none@example.invalid"}), ["unusable_email"]),
        (Case(phones={"phone": ""}), ["no_real_contact", "unusable_phone"]),
        (Case(phones=[], cap_npc={}), ["no_real_contact"]),
        (make_case_with_root(999_999_999), ["placeholder_id"]),
        (make_case_with_root(1_234_567_890), ["id_was_cut"]),
        (Case(notices_bpf={"debtor_name": " "}), ["no_name"]),
        (Case(contracts={"current_balance": 0}), ["nothing_owed"]),
        (Case(contracts={"last_overdue_date": None}), ["no_overdue_date"]),
        (Case(sent_letters={"document_no": "00{}"}), ["mailed_under_padded_number"]),
    ]
    problems_df = mailing_preflight(
        spark, write_case_tables(tmp_path, (case for case, _ in cases))
    )
    assert_same_rows(
        collect_sorted_rows(problems_df, "person_root", "problem"),
        [(case.root, problem) for case, problems in cases for problem in problems],
    )


def test_control_contamination_matches_shared_accounts_and_valid_contacts(spark):
    members = [
        ("t1", 1, 1, "(01) 190000001", "Ana@example.test"),
        ("t2", 2, 1, "01190000001", "none@example.invalid"),
        ("t3", 3, 1, "00000000000", None),
        ("c1", 1, 0, "01190000001", None),
        ("c2", 4, 0, "00000000000", " ana@example.test"),
        ("c3", 4, 0, None, "none@example.invalid"),
    ]
    members_df = create_small_dataframe(
        spark,
        members,
        "tax_id string, account_no long, treated int, phone string, email string",
    )
    contaminated = collect_sorted_rows(control_contamination(members_df))
    assert contaminated == [
        ("c1", 1, "account", 1),
        ("c1", 1, "phone", 2),
        ("c2", 4, "email", 1),
    ]


def test_vintage_includes_accounts_with_null_days_overdue(spark):
    rows = [(1, 20251109, None), (1, 20251209, 100), (1, 20260109, None)]
    portfolio = make_partial_df(
        spark, "portfolio", "account_no snapshot_day days_overdue", rows
    )
    actual = collect_sorted_rows(
        compute_arrears_vintages(portfolio),
        "vintage",
        "snapshot_day",
        "in_campaign_range",
        "remaining_share",
    )
    assert actual == [
        (20251109, 20251109, 0, 1),
        (20251109, 20251209, 1, 1),
        (20251109, 20260109, 0, 1),
    ]


def test_waived_rules_report_entries_exits_and_account_switches(spark, tmp_path):
    entry_case = Case(contracts={"in_litigation": None})
    exit_case = Case().and_also(
        "person",
        portfolio=make_debt_overrides(90_000, days_overdue=None),
        notices_bpf=[],
    )
    switch_case = Case().and_also(
        "person", portfolio=make_debt_overrides(90_000, block_code="H")
    )
    changes = plans.rule_change_impact(
        spark, write_case_tables(tmp_path, [Case(), entry_case, exit_case, switch_case])
    )
    assert collect_sorted_rows(
        changes,
        "scenario",
        "person_root",
        "change_kind",
        "account_before",
        "account_after",
    ) == [
        (
            "block",
            switch_case.root,
            "switched",
            switch_case.account,
            switch_case.other.account,
        ),
        ("days", exit_case.root, "left", exit_case.account, None),
        ("litigation", entry_case.root, "entered", None, entry_case.account),
    ]


def test_codes_and_keys_are_configurable_via_toml(spark, tmp_path):
    scenarios = tomllib.loads("""
        court.out_of_court_codes = ["N", "P"]
        books.active_writeoff_codes = ["00", "07"]
        card.card_product = "COMPOSICAO"
        scale.contract_scale = 100
    """)
    default_case = Case()
    litigation_case = Case(contracts={"in_litigation": "P"})
    writeoff_case = Case(contracts={"writeoff_reason": "07"})
    changes = plans.rule_change_impact(
        spark,
        write_case_tables(tmp_path, [default_case, litigation_case, writeoff_case]),
        scenarios=scenarios,
    )
    assert collect_sorted_rows(changes, "scenario", "person_root", "change_kind") == [
        ("books", writeoff_case.root, "entered"),
        ("card", default_case.root, "left"),
        ("court", litigation_case.root, "entered"),
        ("scale", default_case.root, "left"),
    ]


def test_scenarios_match_standalone_runs_on_dirty_data(spark, messy, monkeypatch):
    monkeypatch.setattr("dunwright.plans.scenarios.RUNS_PER_PLAN", 2)
    scenarios = {
        "later": {"portfolio_snapshot": 20260209, "master_snapshot": "20260215"},
        "looser": {"waived_tests": ["days", "litigation"], "vq_safe_text": "1200.50"},
    }

    def get_selected_accounts(settings: dict) -> dict:
        campaign = Campaign(
            Tables(spark, messy), CampaignConfig.from_settings(settings)
        )
        return dict(
            collect_sorted_rows(campaign.selected(), "person_root", "account_no")
        )

    before, *scenario_results = run_in_parallel(
        spark, get_selected_accounts, [{}, *scenarios.values()]
    )
    expected = [
        (name, root, before.get(root), after.get(root))
        for name, after in zip(scenarios, scenario_results, strict=True)
        for root in sorted(before | after)
        if before.get(root) != after.get(root)
    ]
    changes = plans.rule_change_impact(spark, messy, scenarios=scenarios)
    assert {name for name, *_ in expected} == set(scenarios)
    assert (
        collect_sorted_rows(
            changes, "scenario", "person_root", "account_before", "account_after"
        )
        == expected
    )


def test_labels_are_configurable_via_toml(spark, tmp_path):
    settings = 'holder_types = {1 = "holder"}\nother_holder_type = "other"\nnotice_band = "1 - 10"\nvendor_group = 5'
    config = CampaignConfig.from_settings(tomllib.loads(settings))
    folder = write_case_tables(tmp_path, [Case(customers=[{}, {"holder_code": "2"}])])
    eligible, audience = (
        job(spark, folder, config)
        for job in (plans.eligible_contracts, plans.campaign_audience)
    )
    assert collect_sorted_rows(eligible, "holder_type") == [("holder",), ("other",)]
    assert collect_sorted_rows(audience, "NOTIFICA", "grupo_APROX_AVAP") == [
        ("1 - 10", 5)
    ]


def test_account_is_counted_once_at_billing_location_of_largest_contract(
    spark, tmp_path
):
    contract_rows = [
        {"billing_state": "AA", "current_balance": 5},
        {"billing_state": "BB", "current_balance": 7},
    ]
    joint_case = Case(contracts=contract_rows).and_also("account", contracts=[])
    folder = write_case_tables(
        tmp_path, [joint_case, Case(contracts={"current_balance": 1}, phones=[])]
    )
    all_treated_config = CampaignConfig(treated_buckets=(0, 9999))
    summary_df = reports.eligible_by_location(spark, folder, all_treated_config).filter(
        "grain IN ('state', 'total')"
    )
    actual = collect_sorted_rows(
        summary_df, "grain", "billing_state", "accounts", "debt", "n_treatment"
    )
    assert actual == [
        ("state", None, 1, 1, 0),
        ("state", "BB", 1, 7, 2),
        ("total", None, 2, 8, 2),
    ]


def test_withdrawal_reason_must_apply_to_all_account_rows_in_snapshot(spark):
    audience = create_small_dataframe(
        spark,
        [(1, 1), (1, 1), (2, 1), (3, 0)],
        "DOCUMENTO_DE_ORIGEM long, JA_RECEBEU int",
    )
    portfolio_rows = [
        (1, 20260116, "H"),
        (1, 20260209, "H"),
        (2, 20260309, "H"),
        (2, 20260309, None),
    ]
    contract_rows = [
        ("10001", "20260215", "S", "00"),
        ("10002", "20260215", "S", "03"),
        ("20001", " 20260315", None, "03"),
    ]
    portfolio = make_partial_df(
        spark, "portfolio", "account_no snapshot_day block_code", portfolio_rows
    )
    contracts = make_partial_df(
        spark,
        "contracts",
        "contract_no snapshot_day in_litigation writeoff_reason",
        contract_rows,
    )
    assert collect_sorted_rows(
        find_letter_withdrawals(audience, portfolio, contracts)
    ) == [
        (1, "blocked", 20260209, 20260209, False),
        (1, "left_arrears", 20260309, 20260309, True),
        (1, "litigation", 20260215, 20260215, False),
        (2, "closed", 20260315, 20260315, True),
        (2, "left_arrears", 20260209, 20260209, False),
    ]


def test_detects_drift_from_recoded_label_and_rescaled_balance(spark):
    snapshots = ((1, "F", 1), (2, "PF", 100))
    rows = [
        {
            "snapshot_day": day,
            "person_type": label,
            "book_balance": Decimal(scale * amount),
        }
        for day, label, scale in snapshots
        for amount in range(1, 11)
    ]
    drift = {
        row.column_name: row[2:]
        for row in compute_portfolio_drift(
            make_dataframe(spark, "portfolio", rows)
        ).collect()
    }
    assert drift["channel"] == drift["days_overdue"] == (1, 0, 0)
    assert drift["person_type"] == (2, pytest.approx(2 * 10 / 11 * log(21)), 10)
    assert drift["book_balance"] == (
        10,
        pytest.approx(9 / 15 * log(3) + 9 / 15 * log(7)),
        0,
    )
