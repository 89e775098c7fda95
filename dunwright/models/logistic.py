"""Training, persistence, scoring and evaluation of logistic regression models.

A model is stored as a table of terms and weights. Scoring is then a plain column expression, and an
auditor can read the model without Spark ML.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunwright.session import collect_small, create_small_dataframe
from dunwright.sources.store import StoredTable

# Feature expressions by name. Values must not be null.
Features = Mapping[str, Column]

INTERCEPT = "intercept"

# The L2 penalty is this value divided by the number of examples, so it only matters for small training sets.
PRIOR_STRENGTH = 5.0

# Weights are rounded to this many decimals to remove floating-point noise caused by task completion order.
WEIGHT_DECIMALS = 6

# Scores are rounded to this many decimals before ranking, which bounds the number of points on the ROC curve.
SCORE_DECIMALS = 4


def is_holdout(account_no: Column) -> Column:
    """Check whether an account is in the fixed 20% holdout set, which is scored but never used for training."""
    return account_no % 5 == 0


def fit_and_save(
    examples: DataFrame, features: Features, label_col: str, path: str
) -> None:
    """Fit and save a binary classifier. Fall back to the smoothed base rate if either class is missing."""
    count, positives = examples.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if 0 < positives < count:
        vector = array_to_vector(
            F.array(*(feature.cast("double") for feature in features.values()))
        )
        estimator = LogisticRegression(
            labelCol=label_col, regParam=PRIOR_STRENGTH / count, tol=1e-5
        )
        model = estimator.fit(examples.select(label_col, vector.alias("features")))
        weights = [model.intercept, *model.coefficients.toArray().tolist()]
    else:
        weights = [math.log((positives + 1) / (count - positives + 1))] + [0.0] * len(
            features
        )
    spark = examples.sparkSession
    terms = zip(
        [INTERCEPT, *features],
        (round(weight, WEIGHT_DECIMALS) for weight in weights),
        strict=True,
    )
    StoredTable(spark, path).replace(
        create_small_dataframe(spark, terms, "term string, weight double").coalesce(1)
    )


def load_weights(spark: SparkSession, path: str) -> dict[str, float]:
    """Load a saved model's weights, keyed by term."""
    return dict(collect_small(StoredTable(spark, path).read(), "model terms"))


def predict_probability(weights: Mapping[str, float], features: Features) -> Column:
    """Return the predicted probability as a column expression."""
    if set(weights) != {INTERCEPT, *features}:
        raise ValueError("The stored model was fitted on other features.")
    log_odds = (
        reduce(
            operator.add, (weights[name] * value for name, value in features.items())
        )
        + weights[INTERCEPT]
    )
    return 1 / (1 + F.exp(-log_odds))


def evaluate_holdout(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row of metrics for the labelled holdout accounts: count, mean label, mean score and ROC AUC."""
    score_bins = (
        scored.filter(F.col("held_out") & F.col(label_col).isNotNull())
        .groupBy(F.round("score", SCORE_DECIMALS).alias("level"))
        .agg(
            F.sum(label_col).alias("ones"),
            F.sum(1 - F.col(label_col)).alias("zeros"),
            F.sum("score").alias("scores"),
        )
    )
    negatives_below = F.sum("zeros").over(Window.orderBy("level")) - F.col("zeros") / 2
    return score_bins.withColumn("zeros_beaten", negatives_below).selectExpr(
        "coalesce(sum(ones + zeros), 0) AS accounts",
        "sum(ones) / sum(ones + zeros) AS mean_label",
        "sum(scores) / sum(ones + zeros) AS mean_score",
        "try_divide(sum(ones * zeros_beaten), double(sum(ones)) * sum(zeros)) AS auc",
    )
