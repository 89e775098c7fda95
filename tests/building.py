"""Builders for small test input tables. All names, IDs, phone numbers and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from dunwright.config import DEFAULT
from dunwright.sources.schemas import SCHEMAS

# Each row is either a mapping by column name (omitted columns are null) or a full sequence in schema order.
Rows = Iterable[Mapping | Sequence]

CAMPAIGN_RUNS = [
    (1, 20260109, "20260115", 202512, 202501, "campaign_a"),
    (9, 20260209, "20260215", 202601, 202504, "campaign_b"),
    (5, 20990109, "20260115", 202512, 202501, "campaign_a"),
    (2, 20260209, "20260115", 202511, 202501, "campaign_a"),
]


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from `rows` with the declared schema of `table`."""
    columns = SCHEMAS[table].names
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table]))


def make_dataframe(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from `rows` with the declared schema of `table`."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_parquet_file(path: Path, table: str, rows: Rows) -> None:
    """Write all or part of an input table to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all input tables to `folder` and return its path. Tables omitted from `tables` are written empty."""
    for table in SCHEMAS:
        write_parquet_file(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def parse_utc_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def generate_dirty_tables(seed: int, people: int = 120) -> dict[str, list]:
    """Generate random low-cardinality tables, so that ties, duplicates, key collisions and edge cases are common.

    The malformed numbers and names are intentional.
    """
    rng = random.Random(seed)

    def pick(common_values, edge_cases=(), rate=0.1):
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < rate
            else rng.choice(common_values)
        )

    def person_root():
        return pick(
            range(1, people), [0, -5, 999999999, 999999999, 1234567890, 123456789]
        )

    def account():
        return pick(range(1, people), [0, -3, 70000, 2**62, -(2**63)], 0.05)

    def customer():
        return pick(
            [f"K{number:010d}" for number in range(people)],
            ["", "k1", "K1 ", "\uffff", "\U0001f600"],
        )

    def dirty_str(number):
        if number is None:
            return None
        variants = [
            f"{number:012d}",
            f" {number} ",
            f"{number:+d}",
            f"{number}.0",
            f"{number}\n",
            f"\t{number}",
        ]
        return pick(
            [str(number)], [*variants, "", "n/a", "1e3", "9" * 24, "\u0663"], 0.2
        )

    def notice_key():
        account_no = account()
        return dirty_str(account_no and account_no * rng.choice([1, 10000, 10000]))

    def tax_id():
        digits = f"{abs(person_root() or 0):09d}{rng.choice(['00', '06', '91'])}"
        return pick(
            [digits],
            [digits.lstrip("0"), f"{digits[:9]}-{digits[9:]}", "", "cpf", f"{digits}1"],
            0.2,
        )

    def balance():
        common_values = [
            "50000",
            "200000",
            "500000",
            "500000.004",
            "500000.005",
            "750000.5",
        ]
        amount = pick(
            common_values,
            ["49999.996", "0", "-12.345", "99999999999999.9999", "100000"],
        )
        return amount and Decimal(amount)

    def debtor_name():
        dirty = [
            "",
            " ",
            'ANA; "LIMA" \\',
            "ANA\r\nLIMA",
            " ana\t lima ",
            "JOA\u0303O LIMA",
            "null",
            "\\N",
        ]
        return pick(["ANA LIMA", "JOÃO LIMA", "Joao Lima", "RUI DIAS"], dirty, 0.3)

    def day(*iso_dates):
        return pick([date.fromisoformat(iso_date) for iso_date in iso_dates])

    def notice_month():
        return pick([202412, 202501, 202504, 202511, 202512, 202601], [202513, 0, -1])

    def master_snapshot():
        return pick(
            ["20260115", "20260115", "20260215", "20251215"],
            ["20260114", "", "2026-01-15"],
            0.05,
        )

    def cap_status(safe_text):
        return pick(
            [safe_text] * 6 + ["1200.50"], ["", safe_text.upper(), f"{safe_text} "]
        )

    def load_date():
        return day("2025-12-08", "2026-01-05", "2026-01-09", "2026-02-02")

    def make_portfolio_row():
        return {
            "person_root": person_root(),
            "account_no": account(),
            "product_code": pick([101, 101, 201], rate=0.02),
            "product": pick(
                ["CARTAO", "CARTAO", "COMPOSICAO"], ["cartao", "LIMITE"], 0.05
            ),
            "channel": pick([f"CH{number}" for number in range(10)], ["", "ch0"], 0.05),
            "block_code": pick([None], [*"HTCYAh", ""]),
            "franchise": pick(
                ["INTERNOS", "EXTERNOS", "FINANCEIRAS"], ["OUTRA", "INTERNOS "], 0.05
            ),
            "days_overdue": pick(
                [90, 180, 364], [89, 365, 30, 0, -1, 9999, -(2**31)], 0.25
            ),
            "book_balance": balance(),
            "person_type": pick(["F"], ["J", "f"], 0.05),
            "managing_area": pick(["BANCO PF", "CARTAO"], ["OUTRA"], 0.05),
            "snapshot_day": pick(
                [20260109, 20260109, 20260209, 20251209], [20260108, 20260231, 909, 0]
            ),
        }

    def make_contract_row():
        account_no = account()
        return {
            "contract_no": dirty_str(
                account_no and account_no * 10000 + rng.choice([0, 1, 9999])
            ),
            "product_code": dirty_str(rng.choice([101, 101, 201])),
            "customer_key": customer(),
            "current_balance": balance(),
            "last_overdue_date": day("2025-07-20", "2025-07-21", "2025-10-01"),
            "in_litigation": pick(["N"], ["S", "n"]),
            "writeoff_reason": pick(["00"], ["01", "0"]),
            "snapshot_day": master_snapshot(),
            "billing_state": pick(["XA", "XB"], [""]),
            "segment_code": pick(["10", "11"]),
        }

    def make_phone_row():
        phone = pick(
            [f"119{number:08d}" for number in range(people)],
            ["", "00000000000", "(11) 90000-0001", "123"],
        )
        score = pick(
            ["9", "10", "10.0", " 9.5 ", "0"],
            ["7,5", "", "-1", "1e2", "NaN", "5.", ".5"],
            0.3,
        )
        return customer(), phone, score, dirty_str(rng.choice([20250101, 20250601]))

    def make_email_row():
        dirty = ["", " U1@Example.test ", "none@list.invalid", "no-at-sign"]
        return (
            customer(),
            pick([1, 2, 10], rate=0.2),
            pick([f"u{n}@example.test" for n in range(people)], dirty, 0.3),
        )

    def product_code():
        return pick(["101"], ["codigoproduto", "CODIGOPRODUTO", ""])

    def make_payment_row(payment_id):
        boundaries = [
            "2025-12-01",
            "2025-12-31T23:59:59",
            "2026-01-01",
            "2026-01-15T23:59:59.999999",
            "2026-01-16",
        ]
        paid_at = parse_utc_timestamp(
            rng.choice(
                [
                    *boundaries,
                    "2026-02-10T12:00",
                    "2026-03-16T23:59:59.999999",
                    "2026-03-17",
                ]
            )
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(20),
            ]
        )
        amount = pick(
            [Decimal("10.10"), Decimal("2500.00")], [Decimal("-10.10"), Decimal(0)], 0.3
        )
        return (
            payment_id,
            account(),
            amount,
            pick(["PIX", "BOLETO"], [""]),
            paid_at,
            paid_at + delay,
        )

    factories = {
        "portfolio": (8, make_portfolio_row),
        "contracts": (10, make_contract_row),
        "customers": (
            6,
            lambda: (
                customer(),
                pick(["1", "2", "3"], ["9", "01", "X"], 0.3),
                master_snapshot(),
            ),
        ),
        "phones": (1, make_phone_row),
        "emails": (1, make_email_row),
        "notices_ncor": (
            4,
            lambda: (
                notice_key(),
                product_code(),
                notice_month(),
                debtor_name(),
                tax_id(),
            ),
        ),
        "cap_vq": (
            1.5,
            lambda: (
                account(),
                pick([1, 2]),
                cap_status(DEFAULT.vq_safe_text),
                load_date(),
            ),
        ),
        "cap_npc": (
            1,
            lambda: (
                tax_id(),
                pick([1, 2]),
                cap_status(DEFAULT.npc_safe_text),
                load_date(),
            ),
        ),
        "sent_letters": (
            0.3,
            lambda: (
                dirty_str(account()),
                day("2025-11-20", "2025-12-01", "2025-12-20", "2026-01-16"),
            ),
        ),
    }
    tables = {
        table: [make_row() for _ in range(int(scale * people))]
        for table, (scale, make_row) in factories.items()
    }
    tables["payments"] = [
        make_payment_row(payment_id) for payment_id in range(3 * people)
    ]
    tables["notices_bpf"] = [
        (
            dirty_str(
                (row["account_no"] or 0) * (10000 if row["product"] == "CARTAO" else 1)
            ),
            dirty_str(101),
            dirty_str(row["person_root"]),
            debtor_name(),
            pick([1], [0, 2]),
            notice_month(),
        )
        for row in rng.choices(tables["portfolio"], k=8 * people)
    ]
    for rows in tables.values():
        rows.extend(rng.choices(rows, k=len(rows) // 10))
        rng.shuffle(rows)
    return {**tables, "campaign_runs": CAMPAIGN_RUNS}
