"""Test the command-line interface and configuration file handling."""

import tomllib
from datetime import date
from pathlib import Path

import pytest

from dunwright import CampaignConfig, MinimumBalance, StoredTable
from dunwright.cli import build_parser, discover_jobs, main
from dunwright.config import DEFAULT
from dunwright.measurement.expected_sql import CAMPAIGN_UPLIFT
from dunwright.plans.expected_sql import CAMPAIGN_BACKFILL
from dunwright.session import create_small_dataframe
from tests.building import write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)

REPO_ROOT = Path(__file__).parents[1]


def test_all_jobs_are_listed_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (REPO_ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_example_config_matches_defaults():
    settings = tomllib.loads(
        (REPO_ROOT / "campaign.example.toml").read_text(encoding="utf-8")
    )
    assert set(settings) == set(vars(DEFAULT))
    assert CampaignConfig.from_settings(settings) == DEFAULT


def test_settings_are_converted_and_validated():
    settings = {
        "master_snapshot": 20260215,
        "mailing_date": "2026-02-16",
        "minimum_balances": [{"franchise": "NOVA", "amount": 1}],
    }
    config = CampaignConfig.from_settings(settings)
    assert (config.master_snapshot, config.last_response_date) == (
        "20260215",
        date(2026, 4, 16),
    )
    assert config.minimum_balances == (MinimumBalance("NOVA", 1),)
    with pytest.raises(ValueError, match="min_days_overdue"):
        CampaignConfig(min_days_overdue=400)


def test_mailing_dates_and_scenarios_are_parsed(tmp_path):
    (tmp_path / "trials.toml").write_text("[younger]\nmin_days_overdue = 60")
    waves_args = build_parser().parse_args(
        ["campaign-waves", "--mailing-dates", "2=2026-02-20"]
    )
    impact_args = build_parser().parse_args(
        ["rule-change-impact", "--scenarios", str(tmp_path / "trials.toml")]
    )
    assert (waves_args.mailing_dates, impact_args.scenarios) == (
        [(2, date(2026, 2, 20))],
        {"younger": {"min_days_overdue": 60}},
    )


def test_cli_options_override_config_file(spark, messy, output):
    run_options = "--portfolio-snapshot 20260209 --master-snapshot 20260215 --cooldown-month 202601 --notices-since 202504"
    config_args = [
        "--config",
        str(REPO_ROOT / "campaign.example.toml"),
        "--salt",
        "campaign_b",
        *run_options.split(),
    ]
    assert (
        main(["campaign-audience", "--data", messy, "--output", output, *config_args])
        == 0
    )
    assert_same_rows(
        collect_sorted_rows(
            StoredTable(spark, output).read(),
            "DOCUMENTO_DE_ORIGEM",
            "VALOR_DIVIDA",
            "JA_RECEBEU",
        ),
        fetch_sql_rows(
            messy,
            f"SELECT account_no, debt, treated FROM ({CAMPAIGN_BACKFILL}) WHERE run_id = 9",
        ),
    )


def test_uplift_is_computed_from_exported_cohorts(spark, messy, output):
    assert (
        main(["export-cohorts", "--data", messy, "--output", f"{output}/cohorts"]) == 0
    )
    payments_args = ["--table", "payments", f"{messy}/payments.parquet"]
    assert (
        main(
            [
                "campaign-uplift",
                *payments_args,
                "--cohorts",
                f"{output}/cohorts",
                "--result",
                f"{output}/uplift",
            ]
        )
        == 0
    )
    assert_matches_sql(
        StoredTable(spark, f"{output}/uplift").read(), messy, CAMPAIGN_UPLIFT
    )


def test_missing_input_column_reports_error(spark, messy, capsys):
    assert main(["best-phone", "--table", "phones", f"{messy}/emails.parquet"]) == 1
    assert "Table phones: phone is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("option", "content", "explanation"),
    [
        ("--config", "sallt = 'x'", "no setting called sallt"),
        ("--config", "treated_buckets = [1, 10000]", "from 0 to 9999"),
        ("--config", "salt = ", "given.toml cannot be read"),
        (
            "--tables",
            "portfolio.location = 'catalog:nowhere'",
            "Table portfolio cannot be read",
        ),
        ("--tables", "portfolio.columns.channel = 'no_such_column'", "no_such_column"),
    ],
)
def test_invalid_config_file_reports_error(
    spark, messy, tmp_path, capsys, option, content, explanation
):
    (tmp_path / "given.toml").write_text(content)
    assert (
        main(
            ["exclusion-reasons", "--data", messy, option, str(tmp_path / "given.toml")]
        )
        == 1
    )
    assert explanation in capsys.readouterr().err


def test_column_mapping_is_applied_to_source_table(spark, output):
    # Synthetic phone numbers.
    phone_rows = [
        ("K1", "11", "900000001", 9.5, date(2025, 6, 1)),
        ("K1", "11", "900000002", 2.0, date(2025, 1, 1)),
    ]
    schema = "client_ref string, area_code string, number string, rating double, scored_on date"
    spark.sql("CREATE DATABASE crm")
    create_small_dataframe(spark, phone_rows, schema).write.saveAsTable(
        "crm.scored_phones"
    )
    assert (
        main(
            [
                "best-phone",
                "--tables",
                str(REPO_ROOT / "tables.example.toml"),
                "--result",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(StoredTable(spark, output).read()) == [
        ("K1", "11900000002", 20250101, 2.0)
    ]


def test_incremental_run_skips_earlier_snapshots(spark, tmp_path):
    def write_portfolio(name: str, *holdings: tuple) -> str:
        rows = [
            {"snapshot_day": day, "account_no": account, "person_root": account}
            for day, account in holdings
        ]
        return write_tables(tmp_path / name, {"portfolio": rows})

    def run_job(job: str, *options: str):
        assert main([job, *options, "--result", str(tmp_path / "result")]) == 0
        return StoredTable(spark, str(tmp_path / "result")).read()

    yesterday_dir = write_portfolio("yesterday", (1, 7))
    today_dir = write_portfolio("today", (1, 5), (1, 6), (2, 8), (3, 8), (3, 9))
    for job, metric, expected in [
        ("portfolio-snapshot-load", "rows_loaded", [(2, 1), (3, 2)]),
        ("approx-distinct-debtors", "debtors_to_date", [(1, 1), (2, 2), (3, 3)]),
    ]:
        run_job(job, "--data", yesterday_dir, "--output", str(tmp_path / job))
        incremental_result = run_job(
            job, "--data", today_dir, "--output", str(tmp_path / job), "--since", "2"
        )
        assert (
            collect_sorted_rows(incremental_result, "snapshot_day", metric) == expected
        )
    changes = run_job("portfolio-snapshot-diff", "--data", today_dir, "--since", "2")
    assert collect_sorted_rows(changes, "account_no", "change_kind") == [(9, "entered")]
