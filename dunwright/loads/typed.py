"""Load inputs with numeric string columns into typed tables. Each delivery is loaded atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import exact_sum, read_integer
from dunwright.operators.keyed import union_all
from dunwright.operators.notices import filter_sent_notices
from dunwright.quality.numbers import NUMERIC_TEXT_PARSERS, require_parseable
from dunwright.session import collect_small, run_in_parallel, create_small_dataframe
from dunwright.sources.schemas import InputError
from dunwright.sources.store import StoredTable
from dunwright.sources.tables import Tables

# SQL expression that identifies a delivery in each table. Phones arrive as a single full extract.
DELIVERY_KEY_EXPRESSIONS = {
    "contracts": "snapshot_day",
    "customers": "snapshot_day",
    "notices_bpf": "string(notice_month)",
    "phones": "'all'",
}


def load_all_deliveries(
    tables: Tables, output: str, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Load every delivery of every table. A rejected delivery does not block the others."""
    tables.open(DELIVERY_KEY_EXPRESSIONS)

    def load_table(table: str) -> DataFrame:
        return _overwrite_deliveries(
            _prepare_deliveries(tables[table], table, config), table, output
        )

    return union_all(
        *run_in_parallel(tables.spark, load_table, DELIVERY_KEY_EXPRESSIONS)
    )


def load_delivery(
    df: DataFrame,
    table: str,
    delivery: str | None,
    output: str,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Load one delivery of a table, or raise `NumericParseError` with the invalid column and a sample value."""
    if table not in DELIVERY_KEY_EXPRESSIONS:
        raise InputError(
            f"Only {', '.join(DELIVERY_KEY_EXPRESSIONS)} have typed tables."
        )
    delivery_df = _prepare_deliveries(df, table, config).filter(
        F.col("delivery").eqNullSafe(delivery)
    )
    if delivery_df.isEmpty():
        raise InputError(f"Table {table} has no delivery {delivery}.")
    require_parseable({table: delivery_df})
    return _overwrite_deliveries(delivery_df, table, output)


def _prepare_deliveries(df: DataFrame, table: str, config: CampaignConfig) -> DataFrame:
    """Filter to the rows to load and add the `delivery` key and a filesystem-safe `folder` partition value."""
    if table == "notices_bpf":
        df = filter_sent_notices(df, config)
    elif table == "phones":
        df = df.filter("phone IS NOT NULL")
    delivery = F.expr(DELIVERY_KEY_EXPRESSIONS[table])
    folder = F.when(delivery.rlike(r"^[0-9a-z]{1,40}\z"), delivery).otherwise(
        F.concat(F.lit("odd-"), F.md5(delivery))
    )
    return df.withColumns(
        {"delivery": delivery, "folder": F.coalesce(folder, F.lit("not-given"))}
    )


def _overwrite_deliveries(df: DataFrame, table: str, output: str) -> DataFrame:
    """Atomically overwrite the valid deliveries in `<output>/<table>` and return a summary of all deliveries."""
    parsed_cols = {
        name: parser(F.col(name))
        for name, parser in NUMERIC_TEXT_PARSERS[table].items()
    }
    is_invalid = F.array_contains(
        F.array(
            *(F.isnotnull(name) & col.isNull() for name, col in parsed_cols.items())
        ),
        True,
    )
    by_delivery = df.groupBy("delivery", "folder")
    counts_df = by_delivery.agg(
        F.count("*").alias("rows_read"), F.count_if(is_invalid).alias("bad_rows")
    )
    delivery_counts = collect_small(counts_df, f"deliveries of {table}")
    valid_partitions = [row.folder for row in delivery_counts if not row.bad_rows]

    typed_df = (
        df.filter(F.col("folder").isin(valid_partitions))
        .withColumns(parsed_cols)
        .drop("delivery")
    )
    target_table = StoredTable(
        df.sparkSession, f"{output}/{table}", partition_by="folder"
    )
    target_table.append(
        typed_df.hint("rebalance", "folder"), replacing=valid_partitions
    )

    integer_cols = [
        name
        for name, parser in NUMERIC_TEXT_PARSERS[table].items()
        if parser is read_integer
    ]
    row_sum = sum(
        F.coalesce(F.col(name), F.lit(0)).cast("decimal(28,0)") for name in integer_cols
    )
    loaded_df = target_table.read([row.folder for row in delivery_counts]).select(
        "folder", row_sum.alias("row_sum")
    )
    return (
        union_all(
            create_small_dataframe(df.sparkSession, delivery_counts, counts_df.schema),
            loaded_df,
        )
        .groupBy("folder")
        .agg(
            F.lit(table).alias("table_name"),
            *(
                F.max(name).alias(name)
                for name in ("delivery", "rows_read", "bad_rows")
            ),
            F.expr("if(max(bad_rows) = 0, 'loaded', 'refused') AS verdict"),
            F.count("row_sum").alias("rows_loaded"),
            exact_sum(F.col("row_sum"), "decimal(38,0)").alias("checksum"),
        )
        .drop("folder")
    )
