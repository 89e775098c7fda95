"""Monthly account migration between delinquency bands: roll rates, vintage analysis and forecasts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import exact_sum
from dunwright.operators.eligibility import in_overdue_range
from dunwright.operators.timeline import collect_periods, pair_consecutive_periods
from dunwright.session import collect_small, create_small_dataframe

# Delinquency bands below, within and above the campaign's days-overdue range. `OUT` means no longer in arrears.
BANDS = ("early", "campaign", "late")
OUT = "out"
STATES = (*BANDS, OUT)

# The day of the month on which the monthly snapshot is taken.
MONTHLY_SNAPSHOT_DAY = 9


def overdue_band(days_overdue: Column, config: CampaignConfig = DEFAULT) -> Column:
    """Map days overdue to a delinquency band. Returns null for null input."""
    early, campaign, late = BANDS
    return (
        F.when(days_overdue < config.min_days_overdue, early)
        .when(days_overdue <= config.max_days_overdue, campaign)
        .when(days_overdue.isNotNull(), late)
    )


def _filter_monthly_snapshots(portfolio: DataFrame, day_of_month: int) -> DataFrame:
    return portfolio.filter(
        F.isnotnull("account_no") & (F.abs(F.col("snapshot_day") % 100) == day_of_month)
    )


def _aggregate_band_transitions(
    snapshots: DataFrame, months: list[int | None], config: CampaignConfig
) -> DataFrame:
    """Aggregate account counts and balances for each band transition between consecutive `months`."""
    snapshot_pairs = pair_consecutive_periods(
        snapshots,
        "account_no",
        "snapshot_day",
        months,
        ["days_overdue", "book_balance"],
    )
    return (
        snapshot_pairs.filter("present_before")
        .groupBy(
            F.col("earlier").alias("snapshot_day"),
            overdue_band(F.col("days_overdue_before"), config).alias("band_from"),
            F.coalesce(
                overdue_band(F.col("days_overdue_after"), config), F.lit(OUT)
            ).alias("band_to"),
        )
        .agg(
            F.count("*").alias("accounts"),
            exact_sum(F.col("book_balance_before"), "decimal(38,4)").alias("balance"),
        )
    )


def compute_roll_rates(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    day_of_month: int = MONTHLY_SNAPSHOT_DAY,
) -> DataFrame:
    """Compute, per monthly snapshot and band, the share of accounts in each band the following month."""
    snapshots = _filter_monthly_snapshots(portfolio, day_of_month).dropna(
        subset="days_overdue"
    )
    transitions = _aggregate_band_transitions(
        snapshots, collect_periods(snapshots, "snapshot_day"), config
    )
    band_total = F.sum("accounts").over(Window.partitionBy("snapshot_day", "band_from"))
    return transitions.withColumn("roll_rate", F.col("accounts") / band_total)


def compute_arrears_vintages(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    day_of_month: int = MONTHLY_SNAPSHOT_DAY,
) -> DataFrame:
    """Compute the count and balance of accounts that remain in or re-enter arrears, per vintage and monthly snapshot.

    An account's vintage is the first monthly snapshot it appears in, so the oldest vintage also includes all
    earlier debts. Comparing vintages at the same age shows whether new arrears are getting harder to collect.
    Accounts with null `days_overdue` are still counted.
    """
    account_months = (
        _filter_monthly_snapshots(portfolio, day_of_month)
        .groupBy("account_no", "snapshot_day")
        .agg(
            F.max("days_overdue").alias("days_overdue"),
            F.max("book_balance").alias("balance"),
        )
        .withColumn(
            "vintage", F.min("snapshot_day").over(Window.partitionBy("account_no"))
        )
    )
    vintage_months = account_months.groupBy("vintage", "snapshot_day").agg(
        F.count("*").alias("accounts"),
        F.count_if(in_overdue_range(config)).alias("in_campaign_range"),
        exact_sum(F.col("balance"), "decimal(38,4)").alias("balance"),
    )
    initial_count = F.first("accounts").over(
        Window.partitionBy("vintage").orderBy("snapshot_day")
    )
    return vintage_months.withColumn(
        "remaining_share", F.col("accounts") / initial_count
    )


def forecast_arrears(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    horizon_months: int = 12,
    day_of_month: int = MONTHLY_SNAPSHOT_DAY,
) -> DataFrame:
    """Forecast the expected number of existing accounts in each state per month, using pooled roll rates.

    The model is a Markov chain with no inflow of new accounts. Spark aggregates the transitions; only the 4x4
    count matrix and the initial state vector are collected to the driver.
    """
    snapshots = _filter_monthly_snapshots(portfolio, day_of_month).dropna(
        subset="days_overdue"
    )
    months = collect_periods(snapshots, "snapshot_day")
    # Append an empty sentinel month so that the same pass also computes the initial state vector.
    transitions = _aggregate_band_transitions(
        snapshots, [*months, None], config
    ).withColumn("is_start", F.col("snapshot_day").isin(months[-1:]))
    pooled_transitions = transitions.groupBy("is_start", "band_from", "band_to").agg(
        F.sum("accounts")
    )

    state_vector, transition_counts = np.zeros(len(STATES)), np.zeros(
        (len(STATES), len(STATES))
    )
    for is_start, band_from, band_to, account_count in collect_small(
        pooled_transitions, "kinds of move"
    ):
        if is_start:
            state_vector[STATES.index(band_from)] = account_count
        else:
            transition_counts[STATES.index(band_from), STATES.index(band_to)] = (
                account_count
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    forecast_rows = []
    for month in range(1, horizon_months + 1):
        state_vector = state_vector @ transition_matrix
        forecast_rows.extend(
            (month, state, account_count)
            for state, account_count in zip(STATES, state_vector.tolist(), strict=True)
        )
    return create_small_dataframe(
        portfolio.sparkSession,
        forecast_rows,
        "months_ahead int, band string, expected_accounts double",
    )
