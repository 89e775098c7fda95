"""Validation of the string columns that the campaign parses as numbers."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import read_decimal, read_integer
from dunwright.functions.ordering import ascending, descending, first_by
from dunwright.functions.tax_ids import leading_root
from dunwright.operators.contracts import filter_active_contracts
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.keyed import union_all
from dunwright.operators.notices import BPF_KEY, filter_sent_notices
from dunwright.session import collect_small
from dunwright.sources.schemas import InputError
from dunwright.sources.store import overwrite_table
from dunwright.sources.tables import Tables

# The parser for each string column that the campaign converts to a number, by table.
NUMERIC_TEXT_PARSERS: Mapping[str, Mapping[str, Callable[[Column], Column]]] = {
    "contracts": {"contract_no": read_integer, "product_code": read_integer},
    "customers": {"holder_code": read_integer},
    "phones": {"ref_date": read_integer, "score": read_decimal},
    "notices_bpf": {
        "contract_key": read_integer,
        "product_code": read_integer,
        "person_root": read_integer,
    },
    "notices_ncor": {"contract_key": read_integer},
    "cap_npc": {"tax_id": leading_root},
}

COLUMN_KEY = ["table_name", "column_name"]


class NumericParseError(InputError):
    """Raised in strict mode when a value cannot be parsed as a number."""


def find_unparseable_values(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per unparseable value in the columns present in `df`, with its table, column and row as JSON."""
    parsers = {
        name: parse
        for name, parse in NUMERIC_TEXT_PARSERS[table_name].items()
        if name in df.columns
    }
    failed_cols = [
        F.when(F.col(name).isNotNull() & parse(F.col(name)).isNull(), name)
        for name, parse in parsers.items()
    ]
    value = F.coalesce(
        *(F.when(F.col("column_name") == name, F.col(name)) for name in parsers)
    )
    return (
        df.filter(F.coalesce(*failed_cols).isNotNull())
        .withColumn("column_name", F.explode(F.array(*failed_cols)))
        .filter("column_name IS NOT NULL")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            value.alias("value"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                "source_row"
            ),
        )
    )


def _summarize_parse_errors(errors_df: DataFrame) -> DataFrame:
    value_counts_df = errors_df.groupBy(*COLUMN_KEY, "value").agg(
        F.count("*").alias("times")
    )
    return value_counts_df.groupBy(*COLUMN_KEY).agg(
        F.sum("times").alias("bad_rows"),
        first_by("value", (descending("times"), ascending("value"))).alias(
            "commonest_bad"
        ),
    )


def _count_rows_and_nulls(df: DataFrame, table_name: str) -> DataFrame:
    columns = list(NUMERIC_TEXT_PARSERS[table_name])
    null_counts = [F.count_if(F.col(name).isNull()).alias(name) for name in columns]
    counts_df = df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("total_rows"),
        *null_counts,
    )
    return counts_df.unpivot(
        ["table_name", "total_rows"], columns, "column_name", "null_rows"
    )


def validate_numeric_text(tables: Tables, quarantine_location: str) -> DataFrame:
    """Write rows with parse errors to `quarantine_location` and return one row of counts per checked column."""
    inputs = dict(
        zip(NUMERIC_TEXT_PARSERS, tables.open(NUMERIC_TEXT_PARSERS), strict=True)
    )
    errors_df = overwrite_table(
        union_all(
            *(
                find_unparseable_values(df, table_name)
                for table_name, df in inputs.items()
            )
        ),
        quarantine_location,
    )
    counts_df = union_all(
        *(_count_rows_and_nulls(df, table_name) for table_name, df in inputs.items())
    )
    return counts_df.join(
        _summarize_parse_errors(errors_df), COLUMN_KEY, "left"
    ).fillna(0, ["bad_rows"])


def require_parseable(inputs: Mapping[str, DataFrame]) -> None:
    """Raise `NumericParseError`, listing every affected column, if the inputs contain unparseable values."""
    errors_df = union_all(
        *(find_unparseable_values(df, table_name) for table_name, df in inputs.items())
    )
    messages = [
        f"{row.table_name}.{row.column_name} in {row.bad_rows} rows, such as {row.commonest_bad!r}"
        for row in sorted(
            collect_small(_summarize_parse_errors(errors_df), "checked columns")
        )
    ]
    if messages:
        raise NumericParseError(f"Unreadable numbers: {'; '.join(messages)}.")


def require_parseable_numbers(tables: Tables, config: CampaignConfig = DEFAULT) -> None:
    """Enforce strict mode, validating only the rows and columns that the campaign run parses as numbers.

    The NCOR notice feed is exempt because it routinely contains unparseable keys.
    """
    require_parseable(
        {
            "contracts": filter_active_contracts(
                filter_snapshot(tables["contracts"], config.master_snapshot), config
            ),
            "phones": tables["phones"].filter(
                "customer_key IS NOT NULL AND phone IS NOT NULL"
            ),
            "notices_bpf": filter_sent_notices(tables["notices_bpf"], config).select(
                *BPF_KEY
            ),
            "cap_npc": tables["cap_npc"],
        }
    )
