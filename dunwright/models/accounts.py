"""Payment propensity and interest-cap breach risk models for accounts in arrears."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, RENEGOTIATED, CampaignConfig
from dunwright.functions.numbers import flag
from dunwright.models.logistic import (
    Features,
    fit_and_save,
    evaluate_holdout,
    is_holdout,
    load_weights,
    predict_probability,
)
from dunwright.operators.caps import get_dated_cap_records
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.payments import get_paying_accounts
from dunwright.sources.store import overwrite_table

# Days overdue that are negative or exceed ten years are sentinel values for an unknown debt age.
MAX_PLAUSIBLE_DAYS = 3650


@dataclass(frozen=True)
class AccountModel:
    """Logistic regression model for a binary account label. A null label means the outcome is not known yet."""

    label: str
    features: Features

    def fit(self, examples: DataFrame, output: str) -> None:
        """Train `<output>/model` on labelled non-holdout accounts and write holdout metrics to `<output>/quality`."""
        train_df = examples.filter(~F.col("held_out") & F.col(self.label).isNotNull())
        fit_and_save(train_df, self.features, self.label, f"{output}/model")
        overwrite_table(
            evaluate_holdout(self.score(examples, output), self.label),
            f"{output}/quality",
        )

    def score(self, examples: DataFrame, output: str) -> DataFrame:
        """Return each account's predicted probability from the saved model."""
        score = predict_probability(
            load_weights(examples.sparkSession, f"{output}/model"), self.features
        )
        return examples.select(
            "account_no", "held_out", self.label, score.alias("score")
        )


def build_payment_examples(
    portfolio: DataFrame, payments: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the snapshot's accounts with features as of the mailing, labelled by whether they `paid` after it."""
    payers = get_paying_accounts(payments, config).select(
        "account_no", "paid", "known_payments"
    )
    return (
        _get_snapshot_accounts(portfolio, config)
        .join(payers, "account_no", "left")
        .fillna(0, ["paid", "known_payments"])
    )


def build_payment_model() -> AccountModel:
    """Build the payment propensity model for the output of `build_payment_examples`."""
    history_features = {
        "renegotiated": F.col("renegotiated"),
        "log_payments": F.log1p("known_payments"),
    }
    return AccountModel("paid", _debt_features() | history_features)


def build_breach_examples(
    portfolio: DataFrame, cap_vq: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the accounts under the cap on the snapshot date, labelled by whether they `breached` it later."""
    known_at_snapshot = F.col("load_date") <= config.portfolio_date
    breach = F.col("breach")
    history = (
        get_dated_cap_records(cap_vq, config)
        .groupBy("account_no")
        .agg(
            F.max(F.when(known_at_snapshot, F.col("load_date"))).alias("last_load"),
            F.max(F.when(known_at_snapshot & (breach == 1), F.col("load_date"))).alias(
                "last_breach"
            ),
            F.max(F.when(~known_at_snapshot, breach)).alias("breached"),
        )
    )
    under_cap = history.filter(
        "last_load IS NOT NULL AND last_breach IS DISTINCT FROM last_load"
    )
    return _get_snapshot_accounts(portfolio, config).join(under_cap, "account_no")


def build_breach_model() -> AccountModel:
    """Build the breach risk model for the output of `build_breach_examples`."""
    debt_features = _debt_features()
    risk_features = {
        # Interest compounds, so the risk increases faster once a debt is older than half a year.
        "years_beyond_half": F.greatest(
            debt_features["years_overdue"] - 0.5, F.lit(0.0)
        ),
        "breached_before": flag(F.col("last_breach").isNotNull()),
    }
    return AccountModel("breached", debt_features | risk_features)


def _get_snapshot_accounts(portfolio: DataFrame, config: CampaignConfig) -> DataFrame:
    return (
        filter_snapshot(portfolio, config.portfolio_snapshot)
        .filter("account_no IS NOT NULL")
        .groupBy("account_no")
        .agg(
            F.max("days_overdue").alias("days_overdue"),
            F.max("book_balance").cast("double").alias("book_balance"),
            F.max(flag(F.col("product") == RENEGOTIATED)).alias("renegotiated"),
        )
        .withColumn("held_out", is_holdout(F.col("account_no")))
    )


def _debt_features() -> dict[str, Column]:
    days = F.col("days_overdue")
    balance = F.col("book_balance")
    age_known = days.between(0, MAX_PLAUSIBLE_DAYS)
    return {
        "age_known": flag(age_known),
        "years_overdue": F.when(age_known, days / 365).otherwise(0.0),
        "owes_money": flag(balance > 0),
        "log_balance": F.when(balance > 0, F.log(balance / 100_000)).otherwise(0.0),
    }
