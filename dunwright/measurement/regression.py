"""Covariate-adjusted estimate of the letter's effect on payment probability."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.measurement.members import with_payment_flags
from dunwright.session import create_small_dataframe

# Features are considered collinear when their correlation matrix has an eigenvalue below this threshold.
COLLINEARITY_TOLERANCE = 1e-12


def adjusted_letter_effect(
    members_df: DataFrame, payments_df: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Fit a linear probability model of payment on treatment, log debt and a pre-mailing payment flag."""
    df = with_payment_flags(
        members_df.filter("debt > 0"), payments_df, config
    ).withColumn("log_debt", F.log("debt"))
    return fit_ols(df, "paid", ["treated", "log_debt", "paid_before"])


def fit_ols(df: DataFrame, outcome_col: str, feature_cols: Sequence[str]) -> DataFrame:
    """Fit ordinary least squares with an intercept and return each term's coefficient and classical standard error.

    Means and covariances are computed in a single aggregation, so only summary statistics reach the driver.
    Estimates are null if there are too few rows or the solution is not unique.
    """
    variables = [*feature_cols, outcome_col]
    n, means, covariances, all_features_vary = df.agg(
        F.count("*"),
        F.array(*map(F.avg, variables)),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted((a, b))) for b in variables))
                for a in variables
            )
        ),
        F.array_min(F.array(*(F.min(name) < F.max(name) for name in feature_cols))),
    ).first()

    terms = ["intercept", *feature_cols]
    estimates = (
        _solve_ols(n, np.array(means), np.array(covariances))
        if n > len(terms) and all_features_vary
        else None
    )
    rows = [
        (term, n, *(estimates[i] if estimates else (None, None)))
        for i, term in enumerate(terms)
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "term string, members bigint, coefficient double, std_error double",
    )


def _solve_ols(
    n: int, means: np.ndarray, covariances: np.ndarray
) -> list[list[float]] | None:
    """Return the coefficient and standard error of the intercept and each feature, or None if features are collinear.

    The outcome must be the last variable in `means` and `covariances`.
    """
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    feature_means = means[:-1]
    std_devs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(std_devs, std_devs)).min()
        < COLLINEARITY_TOLERANCE
    ):
        return None
    cov_xx_inv = np.linalg.inv(cov_xx)
    slopes = cov_xx_inv @ cov_xy
    variance_scale = max(covariances[-1, -1] - slopes @ cov_xy, 0.0) / (n - len(means))
    coefficients = np.append(means[-1] - slopes @ feature_means, slopes)
    variances = variance_scale * np.append(
        1 + feature_means @ cov_xx_inv @ feature_means, np.diag(cov_xx_inv)
    )
    return np.column_stack([coefficients, np.sqrt(variances)]).tolist()
