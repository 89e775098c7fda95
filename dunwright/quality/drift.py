"""Distribution drift of the eligibility columns between consecutive snapshots."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.operators.timeline import collect_periods
from dunwright.session import materialize, create_small_dataframe

TEXT_COLUMNS = (
    "person_type",
    "managing_area",
    "product",
    "franchise",
    "channel",
    "block_code",
)
NUMERIC_COLUMNS = ("days_overdue", "book_balance")

DAY_AND_COLUMN = ["snapshot_day", "column_name"]

# Values are first grouped into log-scale buckets about 0.1% wide. 18-digit numbers need at most 83,000 buckets.
BINS_PER_LOG_UNIT = 1000


def compute_portfolio_drift(portfolio_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per column and snapshot, relative to the previous snapshot.

    Text columns are binned by value and numeric columns by the previous snapshot's exact deciles. Nulls get their
    own bin. The portfolio is scanned once and aggregated to counts per day and value. The broadcast tables have
    only a few rows per snapshot.
    """
    counts_df = materialize(_count_values(portfolio_df), "value-counts")
    pair_rows = [
        (pair[i], *pair)
        for pair in pairwise(collect_periods(counts_df, "snapshot_day"))
        for i in (0, 1)
    ]
    pairs_df = create_small_dataframe(
        portfolio_df.sparkSession, pair_rows, "snapshot_day int, earlier int, later int"
    )
    deciles_df = compute_deciles(counts_df.dropna(subset="number")).withColumnRenamed(
        "snapshot_day", "earlier"
    )

    decile = F.expr(
        "if(number IS NULL, NULL, size(filter(coalesce(cuts, array()), cut -> cut < number)))"
    )
    bins_df = (
        counts_df.join(F.broadcast(pairs_df), "snapshot_day")
        .join(F.broadcast(deciles_df), ["earlier", "column_name"], "left")
        .groupBy("later", "column_name", "text", decile)
        .agg(
            *(
                F.expr(f"sum(if(snapshot_day = {day_col}, rows, 0)) AS on_{day_col}")
                for day_col in ("earlier", "later")
            )
        )
    )
    # Each day's proportions sum to 1, so the daily totals inside the logarithm cancel and one aggregation suffices.
    log_ratio = F.log((F.col("on_later") + 0.5) / (F.col("on_earlier") + 0.5))
    later_term, earlier_term = (
        F.sum((F.col(count_col) + 0.5) * log_ratio) / F.sum(F.col(count_col) + 0.5)
        for count_col in ("on_later", "on_earlier")
    )
    return bins_df.groupBy(F.col("later").alias("snapshot_day"), "column_name").agg(
        F.count("*").alias("bins"),
        F.greatest(later_term - earlier_term, F.lit(0.0)).alias("stability_index"),
        F.expr("sum(if(on_earlier = 0, on_later, 0)) AS unseen_rows"),
    )


def _count_values(portfolio_df: DataFrame) -> DataFrame:
    stack_args = [f"'{name}', {name}, NULL" for name in TEXT_COLUMNS]
    stack_args += [
        f"'{name}', NULL, cast({name} AS decimal(18,4))" for name in NUMERIC_COLUMNS
    ]
    unpivoted_df = portfolio_df.dropna(subset="snapshot_day").selectExpr(
        "snapshot_day",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)",
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(F.count("*").alias("rows"))


def compute_deciles(counts_df: DataFrame) -> DataFrame:
    """Compute the nine exact decile boundaries (`cuts`) per day and column from values (`number`) and counts (`rows`).

    To avoid sorting a whole snapshot, bucket counts locate each boundary and only those buckets are searched.
    """
    bucketed_df = counts_df.withColumn(
        "range",
        F.floor(F.signum("number") * F.log1p(F.abs("number")) * BINS_PER_LOG_UNIT),
    )
    day_window = Window.partitionBy(*DAY_AND_COLUMN)
    decile_buckets_df = (
        bucketed_df.groupBy(*DAY_AND_COLUMN, "range")
        .agg(F.sum("rows").alias("size"))
        .withColumns(
            {
                "through": F.sum("size").over(day_window.orderBy("range")),
                "total": F.sum("size").over(day_window),
            }
        )
        .withColumn("tenth", F.explode(F.sequence(F.lit(1), F.lit(9))))
        .withColumn("place", F.expr("(total * tenth + 9) div 10 - (through - size)"))
        .filter("place BETWEEN 1 AND size")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*DAY_AND_COLUMN, "tenth").orderBy("number")
    )
    candidates_df = bucketed_df.join(
        F.broadcast(decile_buckets_df), [*DAY_AND_COLUMN, "range"]
    ).withColumn("so_far", cumulative_count)
    boundaries_df = candidates_df.filter("so_far - rows < place AND place <= so_far")
    return boundaries_df.groupBy(*DAY_AND_COLUMN).agg(
        F.collect_list("number").alias("cuts")
    )
