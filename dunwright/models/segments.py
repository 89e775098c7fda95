"""K-means segmentation of debtors by debt amount, debt age and number of accounts."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators.eligibility import filter_snapshot
from dunwright.session import (
    collect_small,
    run_in_parallel,
    materialize,
    create_small_dataframe,
)
from dunwright.sources.store import StoredTable, overwrite_table

FEATURE_COLUMNS = ("accounts", "debt", "worst_days")

# Width, in standard deviations, of the grid cells that debtors are binned into before running k-means.
CELL_WIDTH = 0.05

MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, spreads array<double>"
)


def build_debtor_profiles(
    portfolio: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return one row per person with an overdue balance in the snapshot, with the three clustering features."""
    return (
        filter_snapshot(portfolio, config.portfolio_snapshot)
        .filter(
            "book_balance > 0 AND days_overdue > 0 AND person_root IS NOT NULL AND account_no IS NOT NULL"
        )
        .groupBy("person_root", "account_no")
        .agg(
            F.max("book_balance").alias("balance"), F.max("days_overdue").alias("days")
        )
        .groupBy("person_root")
        .agg(
            F.count("*").alias("accounts"),
            F.sum("balance").alias("debt"),
            F.max("days").alias("worst_days"),
        )
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means model on log-transformed, standardized features, keeping the lowest-cost of several runs."""

    segments: int = 6
    starts: int = 3

    def fit(self, profiles: DataFrame, output: str) -> None:
        """Fit the model and save its centroids and scaling parameters to `<output>/model`.

        K-means runs on the cell centroids of a fine grid, weighted by debtor count. The grid size depends on
        the feature ranges rather than the number of debtors, so an iteration costs the same at any scale.
        """
        log_cols = [F.log(feature) for feature in FEATURE_COLUMNS]
        means, stddevs = profiles.agg(
            F.array(*(F.coalesce(F.avg(value), F.lit(0.0)) for value in log_cols)),
            F.array(
                *(
                    F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(
                        0.0
                    )
                    for value in log_cols
                )
            ),
        ).first()
        scaled_cols = _standardize_features(means, stddevs)
        binned = profiles.groupBy(
            *(
                F.floor(col / CELL_WIDTH).alias(name)
                for col, name in zip(scaled_cols, FEATURE_COLUMNS)
            )
        )
        cells = binned.agg(
            F.array(*map(F.avg, scaled_cols)).alias("centre"),
            F.count("*").alias("people"),
        )
        centroids = sorted(self._centres(materialize(cells, "cells")), key=sum)
        model_rows = [
            (segment, centroid, means, stddevs)
            for segment, centroid in enumerate(centroids)
        ]
        overwrite_table(
            create_small_dataframe(
                profiles.sparkSession, model_rows, MODEL_SCHEMA
            ).coalesce(1),
            f"{output}/model",
        )

    def score(self, profiles: DataFrame, output: str) -> DataFrame:
        """Assign each profile to the `segment` with the nearest saved centroid."""
        model_rows = collect_small(
            StoredTable(profiles.sparkSession, f"{output}/model").read(), "segments"
        )
        scaled_cols = _standardize_features(model_rows[0].means, model_rows[0].spreads)
        distances = [
            F.struct(
                reduce(
                    operator.add,
                    ((col - coord) ** 2 for col, coord in zip(scaled_cols, row.centre)),
                ).alias("distance"),
                F.lit(row.segment).alias("segment"),
            )
            for row in model_rows
        ]
        return profiles.withColumn(
            "segment", F.array_min(F.array(*distances))["segment"]
        )

    def _centres(self, cells: DataFrame) -> list[list[float]]:
        cell_centroids = [row.centre for row in cells.take(self.segments + 1)]
        if len(cell_centroids) <= self.segments:
            return cell_centroids or [[0.0] * len(FEATURE_COLUMNS)]
        train_df = cells.select(array_to_vector("centre").alias("features"), "people")

        def fit_kmeans(seed: int) -> KMeansModel:
            return KMeans(
                k=self.segments, seed=seed, weightCol="people", maxIter=100, tol=0.005
            ).fit(train_df)

        runs = run_in_parallel(cells.sparkSession, fit_kmeans, range(self.starts))
        return [
            centroid.tolist()
            for centroid in min(
                runs, key=lambda run: run.summary.trainingCost
            ).clusterCenters()
        ]


def _standardize_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (F.log(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs, strict=True)
    ]
