"""Test the streaming jobs with late and duplicate synthetic data and mid-batch failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

import pytest

from dunwright.config import DEFAULT
from dunwright.operators import upserts
from dunwright.streaming import queries, runner
from dunwright.streaming.payments import ACCOUNT_SALT_BUCKETS
from tests.building import parse_utc_timestamp, write_parquet_file, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["before its result is stored", "after its result is stored"])
def deliver(request, spark, tmp_path, output, stopped_before_commit, monkeypatch):
    """Provide a helper that runs a job once per batch of input files and returns the final rows.

    The second batch fails once and is retried. Folders are compacted as early as possible.
    """
    landing_dir = tmp_path / "landing"
    monkeypatch.setattr(upserts, "MAX_FOLDERS", 1)

    def fail_after_commit(job) -> None:
        def run_batches_with_failure(stream, apply_batch, *args):
            def apply_batch_and_fail(batch_df, batch_id):
                apply_batch(batch_df, batch_id)
                raise InterruptedError("the job was stopped")

            runner.run_batches(stream, apply_batch_and_fail, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="the job was stopped"
        ):
            for module in (queries.notices, queries.payments, queries.trackers):
                patch.setattr(module, "run_batches", run_batches_with_failure)
            job()

    def run(query, result_table: str, *batches: dict) -> list[tuple]:
        job = partial(query, spark, str(landing_dir), output=output)
        for batch_index, batch in enumerate(batches):
            for table, rows in batch.items():
                write_parquet_file(
                    landing_dir / table / f"{batch_index}.parquet", table, rows
                )
            if batch_index == 1 and request.param.startswith("before"):
                with stopped_before_commit(result_table):
                    job()
            elif batch_index == 1:
                fail_after_commit(job)
            result_df = job()
        return collect_sorted_rows(result_df)

    return run


def make_payment(payment_id, amount, paid_at, booked=None, method="PIX", account=7):
    return (
        payment_id,
        account,
        amount and Decimal(amount),
        method,
        parse_utc_timestamp(paid_at),
        parse_utc_timestamp(booked or paid_at),
    )


def test_late_snapshot_backdates_window_entry(deliver):
    def make_snapshot(day, balance, days_overdue=100, account=1):
        columns = (
            "snapshot_day",
            "book_balance",
            "days_overdue",
            "account_no",
            "person_type",
        )
        return dict(
            zip(
                columns, (day, balance and Decimal(balance), days_overdue, account, "F")
            )
        )

    result = deliver(
        queries.stream_window_entries,
        "current",
        {
            "portfolio": [
                make_snapshot(20260209, 9),
                make_snapshot(20260309, 9, days_overdue=365),
                make_snapshot(20260109, None, account=2),
            ]
        },
        {
            "portfolio": [
                make_snapshot(20260109, 3),
                make_snapshot(20260109, 4),
                make_snapshot(20260209, 9),
                make_snapshot(20260209, 5, account=2),
            ]
        },
    )
    assert result == [(1, 20260109, 20260209, 2, 4), (2, 20260109, 20260209, 2, None)]


def test_watch_list_tracks_cap_breaches_and_recoveries(deliver):
    safe_text = DEFAULT.vq_safe_text
    january = date(2026, 1, 5)
    february = date(2026, 2, 2)
    result = deliver(
        queries.stream_cap_breaches,
        "current",
        {
            "cap_vq": [
                (1, 1, "9.50", january),
                (2, 1, safe_text, february),
                (3, 1, None, january),
                (3, 1, "9.50", None),
            ]
        },
        {
            "cap_vq": [
                (1, 2, safe_text, february),
                (2, 1, "", february),
                (2, 1, "1", january),
            ]
        },
    )
    assert result == [
        (1, january, january, february, False),
        (2, january, february, february, True),
    ]


def test_late_arriving_older_record_replaces_best_phone(deliver):
    result = deliver(
        queries.stream_best_phone,
        "current",
        {
            "phones": [
                ("K1", "new", "99", "20250601"),
                ("K2", "", None, None),
                ("K3", None, "1", "1"),
            ]
        },
        {"phones": [("K1", "old", "1", "20250101"), ("K1", "new", "99", "20250601")]},
        {"phones": [("K1", "undated", "100", "soon")]},
    )
    assert result == [("K1", "old", 4), ("K2", "", 1)]


def test_notice_is_queued_exactly_once(deliver, tmp_path):
    def make_notice(key, month, root="001"):
        return key, "1", root, None, 1, month

    portfolio_rows = [
        {
            "person_root": 1,
            "account_no": account_no,
            "product": "CARTAO",
            "snapshot_day": 20260109,
        }
        for account_no in (7, 8)
    ]
    static_source = write_tables(
        tmp_path / "static",
        {"portfolio": portfolio_rows * 2, "sent_letters": [("8", None), ("07", None)]},
    )
    result = deliver(
        partial(queries.stream_unsent_notices, source=static_source),
        "queue",
        {
            "notices_bpf": [
                make_notice("70000", 202506),
                make_notice("80000", 202506),
                make_notice("70000", 202507, root="2"),
            ]
        },
        {
            "notices_bpf": [
                make_notice(" 70000", 202506),
                make_notice("70000", 202501),
                make_notice("70000", 202412),
            ]
        },
    )
    assert result == [(1, 7, 202501), (1, 7, 202506)]


def test_late_payments_update_totals_for_payment_date(deliver):
    first_payment = make_payment(1, "10.00", "2026-01-31T23:30")
    result = deliver(
        queries.stream_daily_recovery,
        "totals",
        {
            "payments": [
                first_payment,
                first_payment,
                make_payment(2, None, "2026-02-01", method=None),
            ]
        },
        {
            "payments": [
                first_payment,
                make_payment(3, "-4.00", "2026-01-31", booked="2026-02-20"),
            ]
        },
    )
    assert result == [
        (date(2026, 1, 31), "PIX", 2, 10, -4, 1),
        (date(2026, 2, 1), None, 1, 0, 0, 0),
    ]


def test_letters_and_payments_join_regardless_of_arrival_order(deliver):
    january = date(2026, 1, 31)
    march = date(2026, 3, 2)
    early_payment = make_payment(1, "5.00", "2026-03-02T23:59")
    result = deliver(
        queries.stream_letter_payments,
        "responses",
        {
            "payments": [early_payment, make_payment(2, "-5.00", "2026-03-02")],
            "sent_letters": [("7", march)],
        },
        {
            "payments": [early_payment],
            "sent_letters": [("007", january), ("7", march), ("7", None)],
        },
        {
            "payments": [
                make_payment(3, "6.00", "2026-03-03"),
                make_payment(4, "7.00", "2026-01-30"),
            ]
        },
    )
    assert result == [(1, january, 7, 5, 30), (1, march, 7, 5, 0), (3, march, 7, 6, 1)]


def test_skewed_account_join_is_complete_with_bounded_letter_replication(
    spark, tmp_path, output
):
    days = [date(1969, 8, 1) + timedelta(offset) for offset in range(248)]
    letters = [("7", day) for day in days]
    payments = [
        make_payment(payment_id, "1.00", day.isoformat())
        for payment_id, day in enumerate(days)
    ]
    invalid_payments = [
        make_payment(-1, None, "1970-01-01"),
        make_payment(-2, "1.00", "1970-01-01", account=None),
    ]
    write_parquet_file(
        tmp_path / "sent_letters" / "0.parquet",
        "sent_letters",
        letters * 2 + [(None, days[0]), ("7", None)],
    )
    write_parquet_file(
        tmp_path / "payments" / "0.parquet", "payments", payments * 2 + invalid_payments
    )

    matches = collect_sorted_rows(
        queries.stream_letter_payments(spark, str(tmp_path), output),
        "payment_id",
        "sent_date",
    )
    assert matches == [
        (payment_id, sent_date)
        for payment_id, day in enumerate(days)
        for sent_date in days
        if 0 <= (day - sent_date).days <= 30
    ]
    state_row_count = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{output}/checkpoint")
        .count()
    )
    assert (
        ACCOUNT_SALT_BUCKETS * len(days)
        <= state_row_count
        <= 1.25 * ACCOUNT_SALT_BUCKETS * len(days)
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, tmp_path, output
):
    (tmp_path / "phones").mkdir()
    write_parquet_file(
        tmp_path / "upload.parquet", "phones", [("K1", "first", None, None)]
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            queries.stream_best_phone,
            spark,
            str(tmp_path),
            output,
            every="100 milliseconds",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            (tmp_path / "phones" / "new.parquet").hardlink_to(
                tmp_path / "upload.parquet"
            )
            while query.isActive and not any(
                progress.numInputRows for progress in query.recentProgress
            ):
                time.sleep(0.05)
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [("K1", "first", 1)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, output):
    (tmp_path / "phones").mkdir()
    result_df = queries.stream_best_phone(spark, str(tmp_path), output)
    assert (result_df.columns, result_df.count()) == (
        ["customer_key", "phone", "rows_seen"],
        0,
    )
