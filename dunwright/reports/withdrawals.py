"""Post-mailing account tracking to identify notices that should be withdrawn."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import read_integer
from dunwright.operators.contracts import with_account_key
from dunwright.operators.timeline import collect_periods


def find_letter_withdrawals(
    audience: DataFrame,
    portfolio: DataFrame,
    contracts: DataFrame,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Return one row per mailed account and withdrawal `reason` that applied in any snapshot after the mailing.

    `left_arrears` applies on days when the account has no portfolio row. `blocked`, `litigation` and `closed` apply
    on days when all its rows match. Each table is aggregated to a few arrays of days per account before the join.
    """
    is_after_mailing = F.col("snapshot_day") > int(f"{config.mailing_date:%Y%m%d}")
    arrears = portfolio.filter(is_after_mailing)
    keyed_contracts = with_account_key(contracts, config).withColumn(
        "snapshot_day", read_integer(F.col("snapshot_day"))
    )
    keyed_contracts = keyed_contracts.filter(is_after_mailing)
    arrears_days, contract_days = (
        F.lit(collect_periods(df, "snapshot_day")).cast("array<long>")
        for df in (arrears, keyed_contracts)
    )

    arrears_matches = _aggregate_matching_days(
        arrears,
        present=F.lit(True),
        blocked=F.col("block_code").isin(*config.block_codes),
    )
    contract_matches = _aggregate_matching_days(
        keyed_contracts,
        litigation=F.col("in_litigation").isin(*config.in_court_codes),
        closed=~F.col("writeoff_reason").isin(*config.active_writeoff_codes),
    )
    mailed_accounts = (
        audience.filter("JA_RECEBEU = 1")
        .selectExpr("DOCUMENTO_DE_ORIGEM AS account_no")
        .distinct()
    )
    history = mailed_accounts.join(arrears_matches, "account_no", "left").join(
        contract_matches, "account_no", "left"
    )

    def build_reason(
        reason: str, matching_days: Column, snapshot_days: Column
    ) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.array_min(matching_days).alias("first_day"),
            F.array_max(matching_days).alias("last_day"),
            (F.array_max(matching_days) == F.array_max(snapshot_days)).alias(
                "still_holds"
            ),
        )

    reasons = F.array(
        build_reason(
            "left_arrears",
            F.coalesce(F.array_except(arrears_days, "present"), arrears_days),
            arrears_days,
        ),
        build_reason("blocked", F.col("blocked"), arrears_days),
        build_reason("litigation", F.col("litigation"), contract_days),
        build_reason("closed", F.col("closed"), contract_days),
    )
    return history.select("account_no", F.inline(reasons)).filter(
        "first_day IS NOT NULL"
    )


def _aggregate_matching_days(df: DataFrame, **predicates: Column) -> DataFrame:
    """Collect the days when all of an account's rows match each predicate. The snapshot count bounds array size."""
    grouped = df.groupBy("account_no", F.col("snapshot_day").cast("long").alias("day"))
    daily_flags = grouped.agg(
        *(
            F.bool_and(predicate.eqNullSafe(True)).alias(name)
            for name, predicate in predicates.items()
        )
    )
    matching_days = (
        F.collect_list(F.when(F.col(name), F.col("day"))).alias(name)
        for name in predicates
    )
    return daily_flags.groupBy("account_no").agg(*matching_days)
