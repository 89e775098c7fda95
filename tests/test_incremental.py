"""Tests that incremental jobs expose one row per key and that cost scales with batch size. All data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from dunwright import StoredTable, Tables
from dunwright.config import DEFAULT
from dunwright.loads.queries import cap_current_upsert
from dunwright.streaming import queries, runner
from tests.building import (
    make_arrow_table,
    parse_utc_timestamp,
    write_parquet_file,
    write_tables,
)
from tests.comparing import collect_sorted_rows

FIRST_DAY = date(2026, 1, 1)


def verdict(number: int) -> tuple:
    return (
        1,
        1,
        DEFAULT.vq_safe_text if number % 2 else "9.50",
        FIRST_DAY + timedelta(number),
    )


# job -> (input table, output subfolder, single-key row for batch n, column to check, expected value after batch n)
KEYED_JOBS = {
    cap_current_upsert: ("cap_vq", "", verdict, "breach", lambda n: 1 - n % 2),
    queries.stream_cap_breaches: (
        "cap_vq",
        "current",
        verdict,
        "still_over",
        lambda n: n % 2 == 0,
    ),
    queries.stream_best_phone: (
        "phones",
        "current",
        lambda n: ("K1", str(n), str(n), "1"),
        "phone",
        str,
    ),
    queries.stream_window_entries: (
        "portfolio",
        "current",
        lambda n: {
            "account_no": 1,
            "person_type": "F",
            "days_overdue": 100,
            "snapshot_day": n,
        },
        "snapshots",
        lambda n: n + 1,
    ),
}


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch, configure):
    monkeypatch.setattr(
        queries, "read_stream", partial(runner.read_stream, files_per_batch=1)
    )
    configure({"spark.sql.shuffle.partitions": 1})


@pytest.mark.parametrize("job", KEYED_JOBS, ids=lambda job: job.__name__)
def test_all_readers_return_one_row_per_key(spark, tmp_path, output, job):
    table, folder, make_row, column, get_expected_value = KEYED_JOBS[job]
    landing = tmp_path / table if job is cap_current_upsert else tmp_path
    for batch_id in range(40):
        write_parquet_file(
            tmp_path / table / f"{batch_id}.parquet", table, [make_row(batch_id)]
        )
        if batch_id + 1 in (1, 2, 3, 40):
            result = job(spark, str(landing), output)
            stored = StoredTable(spark, f"{output}/{folder}")
            assert collect_sorted_rows(result, column) == [
                (get_expected_value(batch_id),)
            ]
            assert (stored.read().columns, collect_sorted_rows(stored.read())) == (
                result.columns,
                collect_sorted_rows(result),
            )
            if job is cap_current_upsert:
                assert collect_sorted_rows(
                    Tables(spark, locations={table: f"stored:{output}"})[table]
                ) == [verdict(batch_id)]
    assert len(stored.folders()) == 1 + 4 + 7 and "commit=000002" in stored.folders()[0]


def payment(number: int) -> tuple:
    return (
        number,
        number,
        Decimal(1),
        "PIX",
        parse_utc_timestamp("2026-01-20"),
        parse_utc_timestamp("2026-01-20"),
    )


ROW_FACTORIES = {
    "payments": payment,
    "sent_letters": lambda number: (str(number), FIRST_DAY),
    "notices_bpf": lambda number: (str(number), "1", str(number), None, 1, 202601),
}


@pytest.mark.parametrize(
    ("job", "tables", "total"),
    [
        (queries.stream_daily_recovery, ["payments"], "sum(entries)"),
        (queries.stream_letter_payments, ["payments", "sent_letters"], "count(*)"),
        (queries.stream_unsent_notices, ["notices_bpf"], "count(*)"),
    ],
    ids=["daily recovery", "letter payments", "unsent notices"],
)
def test_micro_batch_does_not_rescan_history(
    spark, tmp_path, output, monkeypatch, job, tables, total
):
    for table in tables:
        for batch_id in range(20):
            rows = map(ROW_FACTORIES[table], range(10 * batch_id, 10 * batch_id + 10))
            write_parquet_file(tmp_path / table / f"{batch_id}.parquet", table, rows)
    if job is queries.stream_unsent_notices:
        portfolio_rows = [
            {"person_root": number, "account_no": number, "snapshot_day": 20260109}
            for number in range(200)
        ]
        job = partial(
            job, source=write_tables(tmp_path / "static", {"portfolio": portfolio_rows})
        )

    original_scan, scans = StoredTable._scan, []
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda *args: scans.append(args[2]) or original_scan(*args),
    )
    assert job(spark, str(tmp_path), output=output).selectExpr(total).first()[0] == 200
    # Apart from the final result, stored rows are read only to compact eight small folders at a time, each once.
    compacted_folders = [folder for folders in scans[:-1] for folder in folders]
    assert len(compacted_folders) == len(set(compacted_folders)) == 16


def test_account_holder_with_two_notice_keys_is_queued_once(spark, tmp_path, output):
    portfolio_rows = [
        {
            "person_root": 1,
            "account_no": 7,
            "product": product,
            "snapshot_day": 20260109,
        }
        for product in ("CARTAO", "X")
    ]
    for key in ("7", "70000"):
        write_parquet_file(
            tmp_path / "notices_bpf" / f"{key}.parquet",
            "notices_bpf",
            [(key, "1", "1", None, 1, 202601)],
        )
    static_source = write_tables(tmp_path / "static", {"portfolio": portfolio_rows})
    assert collect_sorted_rows(
        queries.stream_unsent_notices(spark, str(tmp_path), static_source, output)
    ) == [(1, 7, 202601)]


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (queries.stream_window_entries, "portfolio", "days_overdue"),
        (queries.stream_best_phone, "phones", "score"),
        (queries.stream_unsent_notices, "notices_bpf", "actioned"),
        (queries.stream_daily_recovery, "payments", "amount"),
        (queries.stream_daily_recovery, "payments", "booked_at"),
        (queries.stream_letter_payments, "payments", "account_no"),
        (queries.stream_letter_payments, "sent_letters", "sent_date"),
    ],
)
def test_stream_rejects_file_with_missing_column(
    spark, tmp_path, empty, output, job, table, column
):
    for name in {table, "payments", "sent_letters"}:
        (tmp_path / name).mkdir()
    pq.write_table(
        make_arrow_table(table, [{}]).drop_columns(column),
        tmp_path / table / "short.parquet",
    )
    source_kwargs = {"source": empty} if job is queries.stream_unsent_notices else {}
    with pytest.raises(
        Exception, match=f"Table {table}: {column} is missing in .*short.parquet"
    ):
        job(spark, str(tmp_path), output=output, **source_kwargs)


def test_rejected_file_is_processed_after_schema_fix(spark, tmp_path, output):
    path = tmp_path / "cap_vq" / "load.parquet"
    valid_table = make_arrow_table("cap_vq", [verdict(0)])
    path.parent.mkdir()
    pq.write_table(valid_table.rename_columns({"status": "statux"}), path)
    with pytest.raises(Exception, match="status is missing"):
        queries.stream_cap_breaches(spark, str(tmp_path), output)
    pq.write_table(valid_table, path)
    assert collect_sorted_rows(
        queries.stream_cap_breaches(spark, str(tmp_path), output), "still_over"
    ) == [(True,)]
