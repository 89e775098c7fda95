"""Reports on the arrears portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import exact_sum
from dunwright.functions.ordering import ascending, descending, first_by
from dunwright.operators.eligibility import (
    minimum_balance,
    filter_snapshot,
    filter_by_rules,
    build_portfolio_rules,
)
from dunwright.operators.keyed import first_per_key, join_null_safe, top_n_per_key
from dunwright.operators.timeline import collect_periods, pair_consecutive_periods
from dunwright.reports.migration import BANDS, overdue_band

SEGMENT_COLUMNS = ("franchise", "channel")


def compute_threshold_sensitivity(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    percents: Sequence[int] = (50, 75, 100, 125, 150, 200),
) -> DataFrame:
    """Compute the accounts, people and debt that would qualify at each percentage of the minimum balances.

    An account or person qualifies if and only if their maximum balance does, so both are aggregated to
    that balance once, before the thresholds are applied.
    """
    non_balance_rules = [
        rule for rule in build_portfolio_rules(config) if rule != "balance"
    ]
    candidates = filter_by_rules(
        filter_snapshot(portfolio, config.portfolio_snapshot), config, non_balance_rules
    )
    max_balances = (
        candidates.filter("account_no IS NOT NULL")
        .selectExpr(
            *SEGMENT_COLUMNS,
            "book_balance",
            "stack(2, true, account_no, false, person_root) AS (is_account, id)",
        )
        .filter("id IS NOT NULL")
        .groupBy(*SEGMENT_COLUMNS, "is_account", "id")
        .agg(F.max("book_balance").alias("balance"))
    )
    meets_threshold = F.col("balance") * 100 >= minimum_balance(config).cast(
        "long"
    ) * F.col("pct")
    is_account = F.col("is_account")
    return (
        max_balances.withColumn("pct", F.explode(F.lit(list(percents))))
        .withColumn("balance", F.when(meets_threshold, F.col("balance")))
        .groupBy("pct", *SEGMENT_COLUMNS)
        .agg(
            F.count(F.when(is_account, F.col("balance"))).alias("accounts"),
            F.count(F.when(~is_account, F.col("balance"))).alias("people"),
            exact_sum(F.when(is_account, F.col("balance")), "decimal(38,4)").alias(
                "balance"
            ),
        )
    )


def diff_snapshots(portfolio: DataFrame) -> DataFrame:
    """Diff consecutive full snapshots into a change feed of accounts that entered arrears, left or improved."""
    snapshots = portfolio.filter("account_no IS NOT NULL").selectExpr(
        "account_no", "snapshot_day", "days_overdue AS days", "book_balance AS balance"
    )
    pairs = pair_consecutive_periods(
        snapshots,
        "account_no",
        "snapshot_day",
        collect_periods(snapshots, "snapshot_day"),
        ["days", "balance"],
    )
    change_kind = (
        F.when(~F.col("present_before"), "entered")
        .when(~F.col("present_after"), "left")
        .when(
            F.expr("days_after < days_before OR balance_after < balance_before"),
            "improved",
        )
    )
    return pairs.select(
        "account_no",
        F.col("later").alias("snapshot_day"),
        change_kind.alias("change_kind"),
        "days_before",
        "days_after",
        "balance_before",
        "balance_after",
    ).filter("change_kind IS NOT NULL")


def build_aging_rollup(
    portfolio: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Sum debt by aging band per snapshot, franchise and channel, with subtotals. Each account counts once."""
    snapshots = portfolio.filter(
        "account_no IS NOT NULL AND snapshot_day IS NOT NULL"
    ).selectExpr(
        "account_no",
        "snapshot_day",
        "book_balance",
        "bigint(days_overdue) AS days_overdue",
        *SEGMENT_COLUMNS,
    )
    dedup_order = (
        descending("book_balance"),
        descending("days_overdue"),
        *map(ascending, SEGMENT_COLUMNS),
    )
    band = F.coalesce(overdue_band(F.col("days_overdue"), config), F.lit("unknown"))
    band_totals = (
        first_per_key(snapshots, ["account_no", "snapshot_day"], dedup_order)
        .groupBy("snapshot_day", *SEGMENT_COLUMNS, band.alias("band"))
        .agg(F.count("*").alias("accounts"), F.sum("book_balance").alias("balance"))
    )
    grain = F.when(F.grouping("franchise") == 1, "total").when(
        F.grouping("channel") == 1, "franchise"
    )
    band_balances = {
        f"balance_{name}": exact_sum(
            F.when(F.col("band") == name, F.col("balance")), "decimal(38,4)"
        )
        for name in (*BANDS, "unknown")
    }
    grouping_sets = [
        ["snapshot_day", *SEGMENT_COLUMNS[:depth]]
        for depth in range(len(SEGMENT_COLUMNS) + 1)
    ]
    return (
        band_totals.groupingSets(grouping_sets, "snapshot_day", *SEGMENT_COLUMNS)
        .agg(
            grain.otherwise("channel").alias("grain"),
            F.sum("accounts").alias("accounts"),
            *(balance.alias(name) for name, balance in band_balances.items()),
        )
        .select("snapshot_day", "grain", *SEGMENT_COLUMNS, "accounts", *band_balances)
    )


def compute_person_exposure(portfolio: DataFrame) -> DataFrame:
    """Compute total debt and largest account per debtor and snapshot, and the change since their previous one."""
    group_keys = ["person_root", "snapshot_day"]
    accounts = (
        portfolio.filter(
            "person_root IS NOT NULL AND account_no IS NOT NULL AND snapshot_day IS NOT NULL"
        )
        .groupBy(*group_keys, "account_no")
        .agg(
            F.coalesce(F.max("book_balance"), F.lit(0)).alias("balance"),
            F.max("days_overdue").alias("days"),
        )
    )
    person_totals = accounts.groupBy(*group_keys).agg(
        F.count("*").alias("accounts"),
        F.sum("balance").alias("total_balance"),
        first_by("account_no", (descending("balance"), ascending("account_no"))).alias(
            "largest_account"
        ),
        F.max("days").alias("worst_days"),
    )
    previous_balance = F.lag("total_balance").over(
        Window.partitionBy("person_root").orderBy("snapshot_day")
    )
    return person_totals.withColumn(
        "balance_change", F.col("total_balance") - previous_balance
    )


def get_top_debtors(
    portfolio: DataFrame, config: CampaignConfig = DEFAULT, places: int = 100
) -> DataFrame:
    """Return the top individuals by debt in each franchise and channel, with their cumulative share of its debt."""
    person_debts = (
        filter_by_rules(
            filter_snapshot(portfolio, config.portfolio_snapshot),
            config,
            ["person_type"],
        )
        .filter(
            "book_balance > 0 AND person_root IS NOT NULL AND account_no IS NOT NULL"
        )
        .groupBy(*SEGMENT_COLUMNS, "person_root", "account_no")
        .agg(F.max("book_balance").alias("balance"))
        .groupBy(*SEGMENT_COLUMNS, "person_root")
        .agg(F.sum("balance").alias("debt"))
    )
    ranked = top_n_per_key(
        person_debts, SEGMENT_COLUMNS, [F.desc("debt"), F.asc("person_root")], places
    )
    cumulative = ranked.withColumn(
        "debt_so_far",
        F.sum("debt").over(Window.partitionBy(*SEGMENT_COLUMNS).orderBy("place")),
    )
    segment_totals = person_debts.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("debt").alias("all_debt")
    )
    return join_null_safe(cumulative, segment_totals, SEGMENT_COLUMNS).selectExpr(
        *SEGMENT_COLUMNS,
        "place",
        "person_root",
        "debt",
        "double(debt_so_far) / double(all_debt) AS cumulative_share",
    )


def draw_audit_sample(
    portfolio: DataFrame,
    config: CampaignConfig = DEFAULT,
    per_stratum: int = 25,
    salt: str = "audit",
) -> DataFrame:
    """Draw a deterministic sample stratified by franchise and channel. Weights sum to each stratum's account count."""
    snapshot = filter_snapshot(portfolio, config.portfolio_snapshot)
    accounts = (
        snapshot.filter("account_no IS NOT NULL")
        .select(*SEGMENT_COLUMNS, "account_no")
        .distinct()
    )
    account_hash = F.md5(F.concat(F.col("account_no").cast("string"), F.lit(salt)))
    sample = top_n_per_key(
        accounts.withColumn("lot", account_hash),
        SEGMENT_COLUMNS,
        [F.asc("lot"), F.asc("account_no")],
        per_stratum,
    )
    stratum_sizes = accounts.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias("stratum_accounts")
    )
    weight = F.col("stratum_accounts") / F.least("stratum_accounts", F.lit(per_stratum))
    return join_null_safe(sample, stratum_sizes, SEGMENT_COLUMNS).select(
        *SEGMENT_COLUMNS, "account_no", "stratum_accounts", weight.alias("weight")
    )
