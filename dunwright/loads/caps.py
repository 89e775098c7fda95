"""Maintain the current interest-cap verdict for each account and client."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.ordering import ascending, descending, latest_first
from dunwright.operators.caps import breach_flag
from dunwright.operators.upserts import KeyedTable
from dunwright.sources.schemas import enforce_schema

VERDICT_SCHEMA = (
    "account_no bigint, client_id bigint, load_date date, status string, breach int"
)
VERDICT_KEY = ("account_no", "client_id")
VERDICT_ORDER = (latest_first("load_date"), descending("breach"), ascending("status"))


def open_verdict_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the current verdict table. It keeps the latest row per key, so late-arriving older rows have no effect."""
    return KeyedTable(spark, path, VERDICT_SCHEMA, VERDICT_KEY, VERDICT_ORDER)


def get_applied_batches(table: KeyedTable) -> list[int | str]:
    """Return the ids of the applied batches, in commit order."""
    return table.progress() or []


def upsert_verdicts(
    table: KeyedTable,
    batches: Mapping[int | str, DataFrame],
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Upsert account history batches, keyed by batch id and in any order, and return the table.

    Each batch id is committed with its rows, so applied batches are skipped and late-arriving ones are still loaded.
    """
    breach = breach_flag(config.vq_safe_text).alias("breach")
    for batch_id, batch_df in batches.items():
        applied_ids = get_applied_batches(table)
        if batch_id not in applied_ids:
            valid_df = enforce_schema(batch_df, "cap_vq").filter(
                "account_no IS NOT NULL"
            )
            table.upsert(
                valid_df.select(*VERDICT_KEY, "load_date", "status", breach),
                [*applied_ids, batch_id],
            )
    return table.read()
