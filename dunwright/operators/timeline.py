"""Temporal operators for tables that span multiple snapshots, loads or runs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.operators.keyed import lookup
from dunwright.session import collect_small, create_small_dataframe


def collect_periods(df: DataFrame, period: str) -> list:
    """Collect the distinct non-null values of a day or month column into a sorted list."""
    periods = df.filter(F.col(period).isNotNull()).select(period).distinct()
    return sorted(row[0] for row in collect_small(periods, f"values of {period}"))


def pair_consecutive_periods(
    df: DataFrame,
    key: str,
    period: str,
    calendar: Sequence,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return one row per key and pair of consecutive periods in which the key appears at least once.

    The periods are `earlier` and `later`. `present_before` and `present_after` flag where the key appears,
    and `<value>_before` and `<value>_after` hold its maximum values there. Each row is replicated to the two
    pairs it belongs to, which takes one shuffle and avoids a self-join.
    """
    dtype = df.schema[period].dataType.simpleString()
    pair_rows = [
        (pair[side], *pair, bool(side))
        for pair in pairwise(calendar)
        for side in (0, 1)
    ]
    pairs = create_small_dataframe(
        df.sparkSession,
        pair_rows,
        f"{period} {dtype}, earlier {dtype}, later {dtype}, is_later boolean",
    )
    aggregations = []
    for side, side_filter in (("before", "NOT is_later"), ("after", "is_later")):
        aggregations.append(F.expr(f"bool_or({side_filter}) AS present_{side}"))
        aggregations.extend(
            F.expr(f"max({name}) FILTER (WHERE {side_filter}) AS {name}_{side}")
            for name in value_columns
        )
    # Safe to broadcast: two rows per period of a calendar that is already in memory.
    return (
        df.join(F.broadcast(pairs), period)
        .groupBy(key, "earlier", "later")
        .agg(*aggregations)
    )


def collapse_consecutive_states(
    df: DataFrame, key: str, period: str, state_columns: Sequence[str]
) -> DataFrame:
    """Keep the first row of each run of consecutive periods with the same state, per key (gaps and islands).

    Adds `stretch_no`, `last_seen`, `times_seen` and `ended_on`, the start of the next run.
    `df` must have one row per key and period, so that window partitions are bounded by the number of periods.
    """
    window = Window.partitionBy(key).orderBy(period)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_state = F.struct(*state_columns)
    run_starts = df.withColumns(
        {
            "_changed": ~current_state.eqNullSafe(F.lag(current_state).over(window)),
            "_previous": F.lag(period).over(window),
            "_final": F.last(period).over(unbounded_window),
            "_rows_before": F.row_number().over(window) - 1,
            "_rows": F.count("*").over(unbounded_window),
        }
    ).filter("_changed")
    return run_starts.select(
        *df.columns,
        F.row_number().over(window).alias("stretch_no"),
        F.coalesce(F.lead("_previous").over(window), "_final").alias("last_seen"),
        (
            F.coalesce(F.lead("_rows_before").over(window), "_rows")
            - F.col("_rows_before")
        ).alias("times_seen"),
        F.lead(period).over(window).alias("ended_on"),
    )


def join_in_period(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    date_column: str,
    bounds: tuple[str, str],
    bin_days: int,
    how: str,
) -> DataFrame:
    """Range-join each event to the periods of its key that contain its `date_column`. Both `bounds` are inclusive.

    Dates are grouped into bins of `bin_days`, roughly the length of a period, and the bin is part of the join
    key. Each event is therefore compared only with nearby periods, and a hot key is spread across its bins.
    """
    event_bin, start_bin, end_bin = (
        F.floor(F.unix_date(name) / bin_days) for name in (date_column, *bounds)
    )
    return lookup(
        events.withColumn("_slot", event_bin),
        periods.withColumn("_slot", F.explode(F.sequence(start_bin, end_bin))),
        [key, "_slot"],
        how,
        provided=F.col(date_column).between(F.col(bounds[0]), F.col(bounds[1])),
    ).drop("_slot")
