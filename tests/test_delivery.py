"""Test storing, exporting and rerunning campaigns, including recovery from interrupted runs."""

from dataclasses import replace
from datetime import date

import pytest

from dunwright import Campaign, StoredTable, Tables
from dunwright.config import DEFAULT
from dunwright.measurement.attribution import payment_attribution
from dunwright.operators.delivery import VENDOR_LAYOUT
from dunwright.operators.notices import filter_sent_notices
from dunwright.plans import expected_sql, mailing, queries, runs
from dunwright.quality.numbers import (
    NumericParseError,
    find_unparseable_values,
    require_parseable_numbers,
)
from dunwright.session import materialize
from tests.building import (
    CAMPAIGN_RUNS,
    make_dataframe,
    parse_utc_timestamp,
    write_tables,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def audience(spark, messy):
    return materialize(Campaign(Tables(spark, messy)).audience(), "audience")


def test_rerun_after_interruption_writes_one_complete_audience(
    spark, messy, output, stopped_before_commit
):
    with stopped_before_commit("output"):
        queries.campaign_audience(spark, messy, output=output)
    queries.campaign_audience(spark, messy, output=output)
    [folder] = StoredTable(spark, output).folders()
    assert_matches_sql(
        spark.read.parquet(folder), messy, expected_sql.CAMPAIGN_AUDIENCE
    )


def test_strict_mode_fails_before_writing(spark, messy, output):
    with pytest.raises(
        NumericParseError, match=r"contracts\.contract_no in \d+ rows"
    ) as exc_info:
        queries.campaign_audience(spark, messy, output=output, strict=True)
    assert "notices_ncor" not in str(exc_info.value)
    assert not StoredTable(spark, output).exists()


def test_strict_mode_ignores_unused_values(spark, tmp_path):
    unused_data = {
        "notices_ncor": [
            {"contract_key": "n/a", "product_code": "1", "notice_month": 202511}
        ],
        "notices_bpf": [{"contract_key": "n/a", "actioned": 0, "notice_month": 202511}],
        "customers": [("K1", "X", "20251215")],
    }
    require_parseable_numbers(Tables(spark, write_tables(tmp_path, unused_data)))


def test_strict_mode_ignores_columns_that_do_not_affect_selection(spark, sample):
    assert not find_unparseable_values(
        filter_sent_notices(Tables(spark, sample)["notices_bpf"]), "notices_bpf"
    ).isEmpty()
    assert_matches_sql(
        queries.export_cohorts(spark, sample, strict=True),
        sample,
        expected_sql.EXPORTED_COHORTS,
    )


def test_export_is_partitioned_by_cohort(
    spark, audience, output, stopped_before_commit
):
    with stopped_before_commit("output"):
        mailing.export_cohorts(audience, output)
    mailing.export_cohorts(audience, output)
    control_dir, treatment_dir = mailing.export_cohorts(audience, output).folders()
    assert treatment_dir.endswith("cohort=treatment") and control_dir.endswith(
        "cohort=control"
    )
    for folder, treated in ((treatment_dir, 1), (control_dir, 0)):
        cohort = spark.read.parquet(folder)
        assert cohort.columns == list(VENDOR_LAYOUT)
        assert collect_sorted_rows(cohort) == collect_sorted_rows(
            audience.filter(f"JA_RECEBEU = {treated}")
        )


def test_export_handles_empty_cohort(audience, output):
    cohorts = mailing.export_cohorts(
        audience.filter("JA_RECEBEU = 0"), f"{output}/cohorts"
    ).read()
    assert collect_sorted_rows(cohorts.select("cohort").distinct()) == [("control",)]
    assert mailing.write_vendor_text(cohorts, f"{output}/text").read().isEmpty()


def test_record_mailing_recovers_from_interruption_and_is_idempotent(
    spark, audience, messy, output, stopped_before_commit
):
    sent_letters = Tables(spark, messy)["sent_letters"]
    with stopped_before_commit("output", after=1):
        mailing.record_mailing(audience, sent_letters, output)
    existing_letters_sql = f"FROM ({expected_sql.MERGED_SENT_LETTERS}) WHERE NOT added"
    assert_matches_sql(StoredTable(spark, output).read(), messy, existing_letters_sql)
    for _ in range(2):
        merged = mailing.record_mailing(audience, sent_letters, output)
        assert_matches_sql(merged, messy, expected_sql.MERGED_SENT_LETTERS)


def test_record_mailing_merges_new_external_letters(spark, audience, output):
    for entries in (
        [("1", date(2025, 10, 1))],
        [("1", date(2025, 12, 1)), ("2", None)],
    ):
        merged = mailing.record_mailing(
            audience.filter("JA_RECEBEU = 0"),
            make_dataframe(spark, "sent_letters", entries),
            output,
        )
    assert collect_sorted_rows(merged) == [
        ("1", date(2025, 10, 1), False),
        ("2", None, False),
    ]


def test_record_mailing_keeps_earliest_sent_date_across_merges(spark, audience, output):
    october = date(2025, 10, 1)
    december = date(2025, 12, 1)
    for entries in (
        [("1", None), ("2", december)],
        [("1", december), ("2", october)],
        [("1", None)],
    ):
        mailing.record_mailing(
            audience.filter("JA_RECEBEU = 0"),
            make_dataframe(spark, "sent_letters", entries),
            output,
        )
    assert collect_sorted_rows(StoredTable(spark, output).read()) == [
        ("1", december, False),
        ("2", october, False),
    ]


def test_sent_letters_merge_uses_mailing_date_from_export(
    spark, audience, messy, output
):
    mailing.export_cohorts(
        audience, f"{output}/cohorts", replace(DEFAULT, mailing_date=date(2026, 2, 16))
    )
    merged = queries.sent_letters_merge(spark, messy, cohorts=f"{output}/cohorts")
    assert collect_sorted_rows(
        merged.filter("added").select("sent_date").distinct()
    ) == [(date(2026, 2, 16),)]


def test_mailed_accounts_are_suppressed_in_next_run(spark, audience, messy, output):
    mailing.record_mailing(audience, Tables(spark, messy)["sent_letters"], output)
    tables = Tables(spark, messy, {"sent_letters": f"stored:{output}"})
    next_audience = materialize(Campaign(tables).audience(), "audience")
    assert collect_sorted_rows(next_audience.select("JA_RECEBEU").distinct()) == [(0,)]
    next_config = replace(DEFAULT, mailing_date=date(2026, 2, 16))
    assert (
        mailing.record_mailing(
            next_audience, tables["sent_letters"], output, next_config
        )
        .filter("added")
        .isEmpty()
    )


def test_backfill_recomputes_only_incomplete_requested_or_changed_runs(
    spark, messy, output, stopped_before_commit
):
    def get_run_folders() -> dict:
        return {
            run[0]: StoredTable(spark, f"{output}/run-{run[0]}").folders()
            for run in CAMPAIGN_RUNS
        }

    def find_changed_runs(previous_folders: dict) -> list[int]:
        return [
            run_id
            for run_id, folders in get_run_folders().items()
            if folders != previous_folders[run_id]
        ]

    with stopped_before_commit("run-2"):
        queries.campaign_backfill(spark, messy, output=output)
    folders_after_failure = get_run_folders()
    assert_matches_sql(
        queries.campaign_backfill(spark, messy, output=output),
        messy,
        expected_sql.CAMPAIGN_BACKFILL,
    )
    assert find_changed_runs(folders_after_failure) == [2]

    folders_after_success = get_run_folders()
    rerun_result = queries.campaign_backfill(spark, messy, output=output, redo=[9])
    assert_matches_sql(rerun_result, messy, expected_sql.CAMPAIGN_BACKFILL)
    assert find_changed_runs(folders_after_success) == [9]

    folders_after_success = get_run_folders()
    runs_with_new_salt = make_dataframe(
        spark,
        "campaign_runs",
        [(*CAMPAIGN_RUNS[0][:-1], "campaign_c"), *CAMPAIGN_RUNS[1:]],
    )
    runs.backfill(Tables(spark, messy, {"campaign_runs": runs_with_new_salt}), output)
    assert find_changed_runs(folders_after_success) == [1]


def test_waves_resume_from_first_incomplete_run(
    spark, messy, output, stopped_before_commit
):
    with stopped_before_commit("suppression_list", after=2):
        queries.campaign_waves(spark, messy, output=output)
    first_wave = StoredTable(spark, f"{output}/waves/run-1")
    folders = first_wave.folders()
    assert_matches_sql(
        queries.campaign_waves(spark, messy, output=output),
        messy,
        expected_sql.CAMPAIGN_WAVES,
    )
    assert first_wave.folders() == folders

    letters = (
        StoredTable(spark, f"{output}/suppression_list")
        .read()
        .filter("run_id IS NOT NULL")
    )
    sent_dates = dict(letters.select("run_id", "sent_date").collect())
    assert (sent_dates[1], sent_dates[9]) == (date(2026, 1, 16), date(2026, 2, 16))
    account = int(letters.filter("run_id = 9").first().document_no)
    paid_at = parse_utc_timestamp("2026-02-20")
    attributed_payments = payment_attribution(
        make_dataframe(spark, "payments", [(1, account, 5, None, paid_at, paid_at)]),
        letters,
    )
    assert collect_sorted_rows(attributed_payments, "letter_date") == [
        (date(2026, 2, 16),)
    ]

    out_of_order_runs = make_dataframe(
        spark, "campaign_runs", [*CAMPAIGN_RUNS, (3, *CAMPAIGN_RUNS[0][1:])]
    )
    with pytest.raises(ValueError, match="Run 3 cannot be added"):
        runs.run_waves(
            Tables(spark, messy, {"campaign_runs": out_of_order_runs}), output
        )


@pytest.mark.parametrize(
    "second_run", [CAMPAIGN_RUNS[0], (2, *CAMPAIGN_RUNS[0][1:-1], None)]
)
def test_duplicate_or_incomplete_run_configs_are_rejected(spark, second_run):
    with pytest.raises(ValueError, match="lacks a parameter or is listed twice"):
        runs.load_run_configs(
            make_dataframe(spark, "campaign_runs", [CAMPAIGN_RUNS[0], second_run])
        )
