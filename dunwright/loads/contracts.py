"""Merge full contract snapshots into a compact version history (a type 2 slowly changing dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.functions.numbers import read_integer
from dunwright.functions.ordering import ascending
from dunwright.operators.keyed import first_per_key, union_all
from dunwright.operators.timeline import collect_periods, collapse_consecutive_states
from dunwright.sources.schemas import InputError, enforce_schema
from dunwright.sources.store import StoredTable

TRACKED = ("customer_key", "in_litigation", "writeoff_reason")


def merge_contract_snapshots(contracts_df: DataFrame, output: str) -> DataFrame:
    """Merge unprocessed snapshots into the history table at `output`, and return the full history.

    A new version starts when a contract's holder, litigation flag or write-off reason changes. Only
    open versions are read and rewritten; closed versions are untouched. Snapshots must arrive in date order,
    because the history does not record the days on which a contract was missing.
    """
    history = StoredTable(contracts_df.sparkSession, output, partition_by="status")
    merged_days = history.progress() or []
    snapshots_df = enforce_schema(contracts_df, "contracts")
    new_days = [
        day
        for day in collect_periods(snapshots_df, "snapshot_day")
        if day not in merged_days
    ]
    if merged_days and new_days and new_days[0] < merged_days[-1]:
        raise InputError(
            f"Snapshot {new_days[0]} is older than {merged_days[-1]}. Build the history anew to include it."
        )

    if new_days or not history.exists():
        states_df = _get_daily_states(
            snapshots_df.filter(F.col("snapshot_day").isin(new_days))
        )
        if merged_days:
            open_versions_df = history.read().filter("status = 'open'")
            state_exprs = [
                "contract_no",
                "valid_from AS snapshot_day",
                *TRACKED,
                "version_no - 1 AS closed_versions",
            ]
            states_df = union_all(states_df, open_versions_df.selectExpr(*state_exprs))
        history.append(
            _build_versions(states_df),
            progress=merged_days + new_days,
            replacing=["open"],
        )
    return history.read().drop("status")


def _get_daily_states(contracts_df: DataFrame) -> DataFrame:
    parsed_df = contracts_df.select(
        read_integer(F.col("contract_no")).alias("contract_no"),
        "snapshot_day",
        *TRACKED,
    )
    order = [ascending(name) for name in TRACKED]
    states_df = first_per_key(
        parsed_df.filter("contract_no IS NOT NULL"),
        ["contract_no", "snapshot_day"],
        order,
    )
    return states_df.withColumn("closed_versions", F.lit(0))


def _build_versions(states_df: DataFrame) -> DataFrame:
    return collapse_consecutive_states(
        states_df, "contract_no", "snapshot_day", TRACKED
    ).selectExpr(
        "contract_no",
        "stretch_no + max(closed_versions) OVER (PARTITION BY contract_no) AS version_no",
        *TRACKED,
        "snapshot_day AS valid_from",
        "ended_on AS valid_to",
        "if(ended_on IS NULL, 'open', 'closed') AS status",
    )
