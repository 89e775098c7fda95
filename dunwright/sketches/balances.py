"""Balance distribution estimates for tuning the minimum balance thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators.eligibility import in_overdue_range
from dunwright.operators.keyed import join_null_safe

GROUP_COLUMNS = ("snapshot_day", "franchise", "channel")

# A quantile's rank error is at most the group size divided by this value.
ACCURACY = 2000

# Below this limit, a balance with four decimal places has at most 15 digits and round-trips exactly through a double.
EXACT_DOUBLE_LIMIT = 10**11


def estimate_balance_quantiles(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate balance quantiles within the campaign's overdue range. Each estimate is an actual input balance.

    Spark's quantile summary stores doubles. The rare balances too large to round-trip exactly are recovered
    with a second scan, in which file statistics allow most data to be skipped.
    """
    balance = F.col("book_balance")
    overdue = portfolio.filter(in_overdue_range(config)).filter(
        "snapshot_day IS NOT NULL AND book_balance IS NOT NULL"
    )
    estimates = F.percentile_approx(
        balance.cast("double"), [pct / 100 for pct in percentiles], ACCURACY
    )
    quantiles = (
        overdue.groupBy(*GROUP_COLUMNS)
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            *GROUP_COLUMNS,
            "row_count",
            F.posexplode("estimates").alias("place", "estimate"),
        )
    )
    large_balances = (
        overdue.filter(
            (balance >= EXACT_DOUBLE_LIMIT) | (balance <= -EXACT_DOUBLE_LIMIT)
        )
        .groupBy(*GROUP_COLUMNS, balance.cast("double").alias("estimate"))
        .agg(F.min(balance).alias("exact"))
    )
    return join_null_safe(
        quantiles, large_balances, [*GROUP_COLUMNS, "estimate"], "left"
    ).select(
        *GROUP_COLUMNS,
        F.get(F.lit(list(percentiles)), "place").alias("pct"),
        "row_count",
        F.coalesce("exact", F.col("estimate").try_cast("decimal(18,4)")).alias(
            "balance"
        ),
    )
