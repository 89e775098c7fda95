"""Bootstrap confidence interval for the uplift in debt recovery rate.

A few large debts dominate the rate, so its sampling distribution is far from normal and a standard error
would be misleading.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.measurement.members import with_recovery
from dunwright.session import collect_small, materialize

MEMBERS_PER_SHARD = 50_000


def uplift_bootstrap(
    members_df: DataFrame,
    payments_df: DataFrame,
    config: CampaignConfig = DEFAULT,
    n_resamples: int = 4000,
    seed: int = 0,
    members_per_shard: int = MEMBERS_PER_SHARD,
) -> DataFrame:
    """Return one row with the difference in cohort recovery rates and its 95% percentile confidence interval."""
    debtors_df = with_recovery(members_df.where("debt > 0"), payments_df, config)
    outcomes_df = materialize(
        debtors_df.select("tax_id", "account_no", "treated", "debt", "recovered"),
        "bootstrap",
    )
    n_members, uplift = outcomes_df.agg(F.count("*"), _rate_difference()).first()

    shard = F.pmod(
        F.xxhash64("tax_id", "account_no"),
        F.lit(max(1, math.ceil(n_members / members_per_shard))),
    )
    totals_df = _resampled_totals(
        outcomes_df.select("treated", shard.alias("shard"), "debt", "recovered"),
        n_resamples,
        seed,
    )
    differences_df = totals_df.groupBy("resample").agg(
        _rate_difference().alias("difference")
    )
    return differences_df.agg(
        F.lit(n_members).cast("long").alias("members"),
        F.lit(uplift).cast("double").alias("uplift"),
        F.percentile("difference", 0.025).alias("ci_low"),
        F.percentile("difference", 0.975).alias("ci_high"),
    )


def _rate_difference() -> Column:
    """Return an aggregate expression for treatment minus control recovery rate, null if either cohort is empty."""

    def recovery_rate(treated: int) -> Column:
        recovered, debt = (
            F.sum(F.when(F.col("treated") == treated, F.col(name)))
            for name in ("recovered", "debt")
        )
        return recovered.cast("double") / debt.cast("double")

    return recovery_rate(1) - recovery_rate(0)


def _resampled_totals(sharded_df: DataFrame, n_resamples: int, seed: int) -> DataFrame:
    """Compute each shard's partial debt and recovery sums for every resample of its cohort.

    Sampling n members with replacement is equivalent to a multinomial allocation of n draws across shards,
    weighted by size, followed by sampling within each shard. All shards in a cohort derive the same allocation
    from a shared seed, so the bootstrap is exact even though each shard is processed independently. Partial
    sums are returned as decimals so that their total does not depend on aggregation order.
    """
    sizes_by_cohort: dict[int, dict[int, int]] = {}
    for treated, shard, size in sorted(
        collect_small(
            sharded_df.groupBy("treated", "shard").count(), "shards", 1_000_000
        )
    ):
        sizes_by_cohort.setdefault(treated, {})[shard] = size

    def resample_shard(key: tuple[int, int], pdf: pd.DataFrame) -> pd.DataFrame:
        treated, shard = map(int, key)
        shard_sizes = np.array(list(sizes_by_cohort[treated].values()))
        cohort_size = shard_sizes.sum()
        shard_index = list(sizes_by_cohort[treated]).index(shard)
        allocation_rng = np.random.default_rng([seed, treated, 0])
        sampling_rng = np.random.default_rng([seed, treated, shard + 1])
        sorted_pdf = pdf.sort_values(["debt", "recovered"])
        debt = sorted_pdf["debt"].to_numpy()
        recovered = sorted_pdf["recovered"].to_numpy()
        totals = []
        for resample_id in range(n_resamples):
            n_draws = allocation_rng.multinomial(
                cohort_size, shard_sizes / cohort_size
            )[shard_index]
            sample_indices = sampling_rng.integers(len(debt), size=n_draws)
            totals.append(
                (
                    resample_id,
                    treated,
                    debt[sample_indices].sum(),
                    recovered[sample_indices].sum(),
                )
            )
        return pd.DataFrame(
            totals, columns=["resample", "treated", "debt", "recovered"]
        )

    return (
        sharded_df.selectExpr(
            "treated", "shard", "double(debt) AS debt", "double(recovered) AS recovered"
        )
        .repartition(
            max(1, sum(map(len, sizes_by_cohort.values()))), "treated", "shard"
        )
        .groupBy("treated", "shard")
        .applyInPandas(
            resample_shard, "resample int, treated int, debt double, recovered double"
        )
        .withColumns(
            {name: F.col(name).cast("decimal(28,2)") for name in ("debt", "recovered")}
        )
    )
