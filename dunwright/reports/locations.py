"""Reports on eligible debt and audience size by billing location and segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.functions.numbers import exact_sum
from dunwright.functions.ordering import ascending, descending
from dunwright.operators.contacts import get_current_customers
from dunwright.operators.contracts import ACCOUNT_KEY, get_open_contracts
from dunwright.operators.eligibility import get_eligible_accounts
from dunwright.operators.keyed import first_per_key, lookup, union_all
from dunwright.plans.campaign import Campaign
from dunwright.session import create_small_dataframe

LOCATION_COLUMNS = ("billing_state", "billing_city", "segment_code")
# Grain labels, indexed by the number of `LOCATION_COLUMNS` that are rolled up.
GRAINS = ("segment", "city", "state", "total")


def get_accounts_with_location(campaign: Campaign) -> DataFrame:
    """Return one row per eligible account, with the balance, billing location and segment of its largest contract.

    Account holders are not needed here, so a semi join filters the contracts without fanning out per holder.
    """
    tables, config = campaign.tables, campaign.config
    contracts = (
        get_open_contracts(tables["contracts"], config, LOCATION_COLUMNS)
        .drop("last_overdue_date")
        .distinct()
    )
    account_keys = (
        get_eligible_accounts(tables["portfolio"], config)
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    eligible_contracts = lookup(contracts, account_keys, ACCOUNT_KEY, "left_semi")
    matched_contracts = lookup(
        eligible_contracts,
        get_current_customers(tables["customers"], config),
        ["customer_key"],
        "left_semi",
    )
    order = (descending("current_balance"), *map(ascending, LOCATION_COLUMNS))
    return first_per_key(
        matched_contracts.select("account_no", "current_balance", *LOCATION_COLUMNS),
        ["account_no"],
        order,
    )


def summarize_eligible_by_location(campaign: Campaign) -> DataFrame:
    """Roll up account counts, debt and cohort sizes by state, city and segment, always including a grand total."""
    cohort_aggs = [
        F.expr("count_if(treated = 1) AS n_treatment"),
        F.expr("count_if(treated = 0) AS n_control"),
    ]
    cohort_counts = campaign.selected().groupBy("account_no").agg(*cohort_aggs)
    accounts = get_accounts_with_location(campaign).join(
        cohort_counts, "account_no", "left"
    )
    rollup_df = accounts.rollup(*LOCATION_COLUMNS).agg(
        F.lit(list(GRAINS))[F.bit_count(F.grouping_id())].alias("grain"),
        F.count("*").alias("accounts"),
        *(
            F.sum(name).alias(name)
            for name in ("current_balance", "n_treatment", "n_control")
        ),
    )
    # A rollup of empty input returns no grand total, so add a placeholder row for it.
    rollup_with_total = union_all(
        rollup_df,
        create_small_dataframe(accounts.sparkSession, [GRAINS[-1:]], "grain string"),
    )
    accounts, n_treatment, n_control = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("accounts", "n_treatment", "n_control")
    )
    debt = exact_sum(F.col("current_balance"), "decimal(38,2)").alias("debt")
    return rollup_with_total.groupBy("grain", *LOCATION_COLUMNS).agg(
        accounts, debt, n_treatment, n_control
    )
