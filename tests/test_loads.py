"""Tests that loads stay correct when rerun, interrupted or run incrementally."""

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunwright import Campaign, StoredTable, Tables
from dunwright.config import DEFAULT
from dunwright.loads import expected_sql, queries
from dunwright.loads.caps import open_verdict_table, upsert_verdicts
from dunwright.loads.contracts import merge_contract_snapshots
from dunwright.loads.notices import load_actioned_notices
from dunwright.loads.portfolio import load_portfolio
from dunwright.operators.upserts import KeyedTable
from dunwright.quality.numbers import NumericParseError
from dunwright.quality.queries import numeric_text_validation
from dunwright.sources.schemas import SchemaError
from tests.building import (
    make_dataframe,
    generate_dirty_tables,
    write_parquet_file,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_sorted_rows

# Synthetic feed file with deliberately malformed lines.
CSV_FEED = """\
70000;101;202511;"LIMA; ANA ""A""
FUNDOS";00000001406
contrato;codigoproduto;anomes;nome;cpf
n/a;101;202601;"";
n/a;101;202601;"";
8;;202511;RUI;1
8;101;;RUI;1
8;101;202512;RUI;1
8;101;soon;RUI;1
8;101;202511;RUI;DIAS;1
"""


def test_csv_feed_is_split_into_notices_and_rejected_rows(
    spark, tmp_path, output, stopped_before_commit
):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "november.txt").write_text(CSV_FEED)
    notices = [
        ("70000", "101", 202511, 'LIMA; ANA "A"\nFUNDOS', "00000001406", 70000),
        ("n/a", "101", 202601, "", None, None),
    ]
    with stopped_before_commit("notices"):
        queries.ncor_feed_load(spark, str(landing), output)
    assert (
        collect_sorted_rows(queries.ncor_feed_load(spark, str(landing), output))
        == notices
    )

    (landing / "december.txt").write_text(CSV_FEED + " 9 ;101;202511;;\n")
    reloaded = queries.ncor_feed_load(spark, str(landing), output)
    assert collect_sorted_rows(reloaded) == [
        (" 9 ", "101", 202511, None, None, 9),
        *notices,
    ]
    assert all("notice_month=" in path for path in reloaded.inputFiles())
    reasons = [
        reason
        for (reason,) in collect_sorted_rows(
            StoredTable(spark, f"{output}/set_aside").read(), "reason"
        )
    ]
    assert reasons == [
        "broken_line",
        "broken_line",
        "cooldown",
        "header_line",
        "no_month",
        "no_product",
    ]


def test_strict_notice_load_fails_on_malformed_row(spark, output):
    feed = make_dataframe(spark, "notices_bpf", [("007", "1", "n/a", None, 1, 202501)])
    with pytest.raises(NumericParseError, match="person_root in 1 rows, such as 'n/a'"):
        load_actioned_notices(feed, output, strict=True)
    with pytest.raises(SchemaError):
        load_actioned_notices(feed.drop("actioned"), output)
    assert not StoredTable(spark, output).exists()
    assert collect_sorted_rows(load_actioned_notices(feed, output)) == [
        (7, 1, None, None, 202501, True)
    ]


def test_reloading_a_day_overwrites_only_its_partition(
    spark, output, stopped_before_commit
):
    def make_extract(*rows):
        columns = ("snapshot_day", "account_no", "person_root", "book_balance")
        return make_dataframe(
            spark, "portfolio", [dict(zip(columns, (*row, Decimal(5)))) for row in rows]
        )

    def read_stored_rows(table: str, column: str):
        return collect_sorted_rows(
            StoredTable(spark, f"{output}/{table}").read(), "snapshot_day", column
        )

    totals = load_portfolio(
        make_extract((1, 10, 1), (1, 10, 1), (1, 11, None), (2, 20, 1), (None, 30, 1)),
        output,
    )
    assert collect_sorted_rows(totals) == [
        (None, 1, 0, 1, 0, 0),
        (1, 3, 1, 1, 1, 5),
        (2, 1, 0, 0, 1, 5),
    ]
    assert read_stored_rows("quarantine", "reason") == [
        (None, "no_snapshot_day"),
        (1, "no_person_root"),
    ]

    with stopped_before_commit("snapshots"):
        load_portfolio(make_extract((1, 12, 1)), output)
    assert read_stored_rows("snapshots", "account_no") == [(1, 10), (2, 20)]
    assert collect_sorted_rows(load_portfolio(make_extract((1, 12, 1)), output)) == [
        (1, 1, 0, 0, 1, 5)
    ]
    assert read_stored_rows("snapshots", "account_no") == [(1, 12), (2, 20)]
    assert read_stored_rows("quarantine", "reason") == [(None, "no_snapshot_day")]

    load_portfolio(make_extract((2, None, 1)), output)
    portfolio = Tables(spark, locations={"portfolio": f"stored:{output}/snapshots"})[
        "portfolio"
    ]
    assert collect_sorted_rows(portfolio, "account_no") == [(12,)]


def get_latest_rows(history) -> list[tuple]:
    rows = [
        (*row[:2], row[3], row[2], int(row[2] not in (None, DEFAULT.vq_safe_text)))
        for row in history
    ]
    rows.sort(
        key=lambda row: (
            -(row[2] or date.min).toordinal(),
            -row[4],
            row[3] is None,
            row[3],
        ),
        reverse=True,
    )
    return list({row[:2]: row for row in rows if row[0] is not None}.values())


def test_verdict_upsert_is_independent_of_batch_boundaries(
    spark, tmp_path, output, stopped_before_commit
):
    history = generate_dirty_tables(seed=3, people=30)["cap_vq"] * 3
    random.Random(0).shuffle(history)
    for batch_id, offset in zip((8, 9, 10, 11, 12), range(5)):
        write_parquet_file(
            tmp_path / "landing" / str(batch_id) / "load.parquet",
            "cap_vq",
            history[offset::5],
        )
    with stopped_before_commit("output", after=3):
        queries.cap_current_upsert(spark, str(tmp_path / "landing"), output)
    current = queries.cap_current_upsert(spark, str(tmp_path / "landing"), output)
    assert_same_rows(current.collect(), get_latest_rows(history))


def test_late_arriving_batch_is_applied(spark, tmp_path, output):
    for account, batch_name in enumerate(["20260112", "_20260119", "20260105"]):
        write_parquet_file(
            tmp_path / "landing" / batch_name / "load.parquet",
            "cap_vq",
            [{"account_no": account}],
        )
        current = queries.cap_current_upsert(spark, str(tmp_path / "landing"), output)
    assert collect_sorted_rows(current, "account_no") == [(0,), (2,)]


def test_current_verdicts_and_dated_history_give_same_analytic_base(
    spark, messy, output
):
    history = Tables(spark, messy)["cap_vq"].filter("load_date IS NOT NULL")
    batches = {
        1: history.filter("year(load_date) = 2026"),
        2: history.filter("year(load_date) < 2026"),
    }
    upsert_verdicts(open_verdict_table(spark, output), batches)
    history_tables, current_tables = (
        Tables(spark, messy, {"cap_vq": location})
        for location in (history, f"stored:{output}")
    )
    assert collect_sorted_rows(
        Campaign(current_tables).analytic_base()
    ) == collect_sorted_rows(Campaign(history_tables).analytic_base())


def test_completed_batches_are_not_read_again(spark, output):
    newer_df, older_df = (
        make_dataframe(spark, "cap_vq", [(1, None, None, date(2026, month, 1))])
        for month in (2, 1)
    )
    upsert_verdicts(open_verdict_table(spark, output), {1: newer_df})
    failing_df = newer_df.withColumn(
        "status", F.raise_error("read again").cast("string")
    )
    current = upsert_verdicts(
        open_verdict_table(spark, output), {1: failing_df, 2: older_df}
    )
    assert collect_sorted_rows(current, "load_date") == [(date(2026, 2, 1),)]


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    def make_batch(size: int, batch_id: int):
        return spark.range(size, numPartitions=1).withColumn("value", F.lit(batch_id))

    keyed_table = KeyedTable(spark, output, make_batch(0, 0).schema, ["id"])
    stored_table = StoredTable(spark, output)
    for batch_id, size in enumerate([20_000, 3, 2]):
        keyed_table.upsert(make_batch(size, batch_id), batch_id)
    assert len(stored_table.folders()) == 3
    assert collect_sorted_rows(keyed_table.read().groupBy("value").count()) == [
        (0, 19_997),
        (1, 1),
        (2, 2),
    ]
    initial_folder = stored_table.folders()[0]
    for batch_id, size in enumerate([15_000, 1, 1, 1, 1, 1], start=3):
        keyed_table.upsert(make_batch(size, batch_id), batch_id)
    assert stored_table.folders()[:-1] == [initial_folder]
    assert collect_sorted_rows(stored_table.read().groupBy("value").count()) == [
        (0, 5000),
        (3, 14_999),
        (8, 1),
    ]


def test_incremental_snapshot_merge_builds_full_history(
    spark, messy, output, stopped_before_commit
):
    contracts = Tables(spark, messy)["contracts"]
    *earlier_days, latest_day = [
        day
        for (day,) in collect_sorted_rows(
            contracts.select("snapshot_day").dropna().distinct()
        )
    ]
    for day in earlier_days:
        merge_contract_snapshots(contracts.filter(F.col("snapshot_day") == day), output)
    closed_folders = [
        folder
        for folder in StoredTable(spark, output).folders()
        if folder.endswith("closed")
    ]
    with stopped_before_commit("output"):
        merge_contract_snapshots(contracts, output)
    for _ in range(2):
        history = merge_contract_snapshots(
            contracts.filter(F.col("snapshot_day") == latest_day), output
        )
        assert_matches_sql(history, messy, expected_sql.CONTRACT_VERSIONS)
    assert closed_folders and set(closed_folders) < set(
        StoredTable(spark, output).folders()
    )


def test_out_of_order_snapshot_is_rejected(spark, output):
    merge_contract_snapshots(
        make_dataframe(
            spark, "contracts", [{"contract_no": "1", "snapshot_day": "20260115"}]
        ),
        output,
    )
    with pytest.raises(ValueError, match="20260114 is older than 20260115"):
        merge_contract_snapshots(
            make_dataframe(
                spark, "contracts", [{"contract_no": "1", "snapshot_day": "20260114"}]
            ),
            output,
        )


def test_each_unparseable_value_is_quarantined_with_source_row(spark, tmp_path, output):
    folder = write_tables(
        tmp_path / "in",
        {"phones": [("K1", None, "7,5", "soon"), ("K2", None, "7.5", None)]},
    )
    numeric_text_validation(spark, folder, output)
    row_json = '{"customer_key":"K1","phone":null,"score":"7,5","ref_date":"soon"}'
    quarantined = collect_sorted_rows(StoredTable(spark, output).read())
    assert quarantined == [
        ("phones", "ref_date", "soon", row_json),
        ("phones", "score", "7,5", row_json),
    ]


def test_feed_load_skips_processed_files_and_releases_rows_after_cooldown(
    spark, tmp_path, output
):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "november [1].txt").write_text(CSV_FEED)
    queries.ncor_feed_load(spark, str(landing), output)
    # Modify the processed file without changing its size; the new key would appear if the file were parsed again.
    (landing / "november [1].txt").write_text(CSV_FEED.replace("70000", "11111"))
    (landing / "december.txt").write_text("9;101;202510;;\n")
    assert collect_sorted_rows(
        queries.ncor_feed_load(spark, str(landing), output), "contract_id"
    ) == [(None,), (9,), (70000,)]
    after_cooldown_df = queries.ncor_feed_load(
        spark, str(landing), output, replace(DEFAULT, cooldown_month=202602)
    )
    assert collect_sorted_rows(after_cooldown_df, "contract_id") == [
        (None,),
        (8,),
        (9,),
        (70000,),
    ]


def test_daily_load_quarantines_rows_with_null_snapshot_day(spark, tmp_path, output):
    rows = [
        {"snapshot_day": day, "account_no": 1, "person_root": 1} for day in (1, 2, None)
    ]
    totals = queries.portfolio_snapshot_load(
        spark, write_tables(tmp_path / "in", {"portfolio": rows}), output, since=2
    )
    assert collect_sorted_rows(totals) == [(None, 1, 0, 1, 0, 0), (2, 1, 0, 0, 1, 0)]
    assert collect_sorted_rows(
        StoredTable(spark, f"{output}/quarantine").read(), "reason"
    ) == [("no_snapshot_day",)]


def test_small_snapshot_writes_one_file_regardless_of_shuffle_partitions(
    spark, sample, output, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    num_days = (
        queries.portfolio_snapshot_load(spark, sample, output)
        .filter("rows_loaded > 0")
        .count()
    )
    assert (
        len(StoredTable(spark, f"{output}/snapshots").read().inputFiles()) == num_days
    )


def test_strict_typed_load_is_atomic(spark, output, stopped_before_commit):
    def load_customers(day: str, *holder_codes: str):
        tables = Tables(
            spark,
            None,
            {
                "customers": make_dataframe(
                    spark, "customers", [("K1", code, day) for code in holder_codes]
                )
            },
        )
        return queries.strict_typed_load(
            spark, tables, DEFAULT, output, ["customers", day]
        )

    def read_stored_rows():
        return collect_sorted_rows(
            StoredTable(spark, f"{output}/customers").read(),
            "snapshot_day",
            "holder_code",
        )

    assert collect_sorted_rows(load_customers("007", " 01", "1", None)) == [
        ("customers", "007", 3, 0, "loaded", 3, 2)
    ]
    load_customers("a/b c", "2")
    rows_before = read_stored_rows()
    with pytest.raises(
        NumericParseError, match="customers.holder_code in 1 rows, such as 'X'"
    ):
        load_customers("007", "3", "X")
    with stopped_before_commit("customers"):
        load_customers("007", "3")
    assert read_stored_rows() == rows_before
    load_customers("007", "3")
    assert read_stored_rows() == [("007", 3), ("a/b c", 2)]
