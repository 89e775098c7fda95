"""Declared schemas for all input tables.

Only `campaign_runs` has a primary key. In the other tables, any value may be null, rows may be
duplicated, and records for the same account may conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
BALANCE = DecimalType(18, 4)


class InputError(ValueError):
    """Raised when a job's input is invalid. The message tells the user what to fix."""


class SchemaError(InputError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS = {
    # Accounts in arrears, per holder and snapshot.
    "portfolio": _columns(
        person_root=LONG,
        account_no=LONG,
        product_code=LONG,
        product=TEXT,
        channel=TEXT,
        block_code=TEXT,
        franchise=TEXT,
        days_overdue=INT,
        book_balance=BALANCE,
        person_type=TEXT,
        managing_area=TEXT,
        snapshot_day=INT,
        product_detail=TEXT,
        executive_area=TEXT,
        sub_channel=TEXT,
        system_code=TEXT,
        overdue_band=TEXT,
        managed_balance=BALANCE,
    ),
    # Collection status per contract and snapshot.
    "contracts": _columns(
        contract_no=TEXT,
        product_code=TEXT,
        customer_key=TEXT,
        current_balance=BALANCE,
        last_overdue_date=DATE,
        in_litigation=TEXT,
        writeoff_reason=TEXT,
        snapshot_day=TEXT,
        billing_state=TEXT,
        billing_city=TEXT,
        segment_code=TEXT,
        check_digit=TEXT,
    ),
    # The customer master per snapshot, and each customer's scored phones and ranked e-mail addresses.
    "customers": _columns(customer_key=TEXT, holder_code=TEXT, snapshot_day=TEXT),
    "phones": _columns(customer_key=TEXT, phone=TEXT, score=TEXT, ref_date=TEXT),
    "emails": _columns(customer_key=TEXT, email_rank=INT, email=TEXT),
    # The two feeds of historical out-of-court notices.
    "notices_ncor": _columns(
        contract_key=TEXT,
        product_code=TEXT,
        notice_month=INT,
        debtor_name=TEXT,
        tax_id=TEXT,
    ),
    "notices_bpf": _columns(
        contract_key=TEXT,
        product_code=TEXT,
        person_root=TEXT,
        debtor_name=TEXT,
        actioned=INT,
        notice_month=INT,
    ),
    # Weekly interest-cap check results, per account and per person.
    "cap_vq": _columns(account_no=LONG, client_id=LONG, status=TEXT, load_date=DATE),
    "cap_npc": _columns(tax_id=TEXT, client_id=LONG, status=TEXT, load_date=DATE),
    # Suppression list of accounts that have already been mailed.
    "sent_letters": _columns(document_no=TEXT, sent_date=DATE),
    # Payment ledger. Rows that share a payment_id are redelivered duplicates.
    "payments": _columns(
        payment_id=LONG,
        account_no=LONG,
        amount=DecimalType(18, 2),
        pay_method=TEXT,
        paid_at=TimestampType(),
        booked_at=TimestampType(),
    ),
    # Manually configured parameters, one row per run.
    "campaign_runs": _columns(
        run_id=LONG,
        portfolio_snapshot=INT,
        master_snapshot=TEXT,
        cooldown_month=INT,
        notices_since=INT,
        salt=TEXT,
    ),
}


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of `table`, or raise a `SchemaError` that lists every mismatch."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType:
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}.")
    return (
        df if df.columns == SCHEMAS[table].names else df.select(*SCHEMAS[table].names)
    )
