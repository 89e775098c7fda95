"""Individual campaign steps, each applied to its full input.

Use these to debug why an account did or did not get a letter: each shows one rule, key or join in
isolation. They reuse the campaign's operators, so they stay consistent with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions import keys
from dunwright.functions.numbers import read_integer, to_cents
from dunwright.functions.tax_ids import ROOT_DIGITS, leading_root, pad_root
from dunwright.operators import (
    caps,
    contacts,
    contracts,
    delivery,
    eligibility,
    notices,
    selection,
)
from dunwright.plans.campaign import Campaign
from dunwright.sources.tables import Source, read_table, read_tables, resolve_tables

HOLDING_COLUMNS = ("person_root", "account_no", "snapshot_day")


def input_table(
    spark: SparkSession, source: Source, name: str = "customers"
) -> DataFrame:
    """Read an input table's declared columns, validating their presence and types as the campaign does."""
    return read_table(spark, source, name)


def portfolio_snapshot(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the portfolio rows for the pinned snapshot."""
    return eligibility.filter_snapshot(
        read_table(spark, source, "portfolio"), config.portfolio_snapshot
    )


def target_population(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return holdings of individuals in the managed areas whose days overdue are within the campaign's range."""
    filtered_df = eligibility.filter_by_rules(
        read_table(spark, source, "portfolio"),
        config,
        ["person_type", "area", "days_overdue"],
    )
    return filtered_df.select(*HOLDING_COLUMNS, "managing_area", "days_overdue")


def unblocked_holdings(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return holdings with no contact block. A missing block code counts as unblocked."""
    filtered_df = eligibility.filter_by_rules(
        read_table(spark, source, "portfolio"), config, ["blocked"]
    )
    return filtered_df.select(*HOLDING_COLUMNS, "block_code")


def holdings_at_minimum(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return holdings that meet the minimum balance for their franchise and channel."""
    filtered_df = eligibility.filter_by_rules(
        read_table(spark, source, "portfolio"), config, ["balance"]
    )
    min_balance = eligibility.minimum_balance(config).alias("min_balance")
    return filtered_df.select(
        *HOLDING_COLUMNS, "franchise", "channel", "book_balance", min_balance
    )


def product_groups(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return holdings of eligible products, with each product's reporting group."""
    filtered_df = eligibility.filter_by_rules(
        read_table(spark, source, "portfolio"), config, ["product"]
    )
    return filtered_df.select(
        *HOLDING_COLUMNS,
        eligibility.product_group(F.col("product"), config).alias("product_group"),
    )


def eligible_accounts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the snapshot's eligible rows, projected to the columns that feed the campaign's joins."""
    return eligibility.get_eligible_accounts(
        read_table(spark, source, "portfolio"), config
    )


def rounded_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Return each holding's raw balance, used for the minimum check, and its rounding to cents, used for ranking."""
    rounded_balance = to_cents(F.col("book_balance")).alias("rounded_balance")
    return read_table(spark, source, "portfolio").select(
        *HOLDING_COLUMNS, "book_balance", rounded_balance
    )


def notice_keys(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each holding's join key for the notice feeds."""
    join_key = keys.contract_key(F.col("account_no"), F.col("product"), config).alias(
        "contract_key"
    )
    return read_table(spark, source, "portfolio").select(
        *HOLDING_COLUMNS, "product", join_key
    )


def contract_accounts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each contract's number and product code as integers, with the derived account number."""
    keyed_df = contracts.with_account_key(
        read_table(spark, source, "contracts"), config
    )
    return keyed_df.select("contract_no", *contracts.ACCOUNT_KEY, "snapshot_day")


def active_contracts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """The contracts that are neither in litigation nor written off."""
    active_df = contracts.filter_active_contracts(
        read_table(spark, source, "contracts"), config
    )
    return active_df.select(
        "contract_no", "customer_key", "current_balance", "snapshot_day"
    )


def holder_types(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Classify customers in the master snapshot by whether they have, lack or previously had a current account."""
    return contracts.holder_types(read_table(spark, source, "customers"), config)


def accounts_with_contracts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return distinct eligible accounts joined to their active contracts, before the customer join."""
    portfolio_df, contracts_df = read_tables(spark, source, "portfolio", "contracts")
    return contracts.join_contracts(
        eligibility.get_eligible_accounts(portfolio_df, config).distinct(),
        contracts_df,
        config,
    )


def contracts_with_customers(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return distinct active contracts that match a customer in the same snapshot, with the holder type."""
    contracts_df, customers_df = read_tables(spark, source, "contracts", "customers")
    return contracts.join_customers(
        contracts.get_open_contracts(contracts_df, config).distinct(),
        customers_df,
        config,
    )


def lowest_email_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum email rank for each customer."""
    return contacts.get_min_email_ranks(read_table(spark, source, "emails"))


def feed_without_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Drop embedded header rows from the NCOR notice feed."""
    return notices.drop_header_rows(read_table(spark, source, "notices_ncor"))


def feed_outside_cooldown(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the NCOR notice feed, excluding the month that is still in cooldown."""
    return notices.filter_outside_cooldown(
        read_table(spark, source, "notices_ncor"), config
    )


def feed_without_copies(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the NCOR notice feed."""
    return read_table(spark, source, "notices_ncor").distinct()


def feed_keys_as_integers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each NCOR contract key with its parsed integer value, or null if it cannot be parsed."""
    contract_id = read_integer(F.col("contract_key")).alias("contract_id")
    return read_table(spark, source, "notices_ncor").select(
        "contract_key", "notice_month", contract_id
    )


def strict_contract_keys(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Parse the keys of the master snapshot's active contracts as integers. An unparseable key fails the job."""
    snapshot_df = eligibility.filter_snapshot(
        read_table(spark, source, "contracts"), config.master_snapshot
    )
    keyed_df = contracts.with_account_key(
        contracts.filter_active_contracts(snapshot_df, config), config, strict=True
    )
    return keyed_df.select("contract_no", *contracts.ACCOUNT_KEY, "customer_key")


def bpf_matches(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Join eligible accounts to every notified name in the BPF feed, by person and contract."""
    tables = resolve_tables(spark, source)
    names_df = notices.get_bpf_names(tables["notices_bpf"], config)
    return notices.with_every_name(
        Campaign(tables, config).holdings(), names_df, notices.BPF_KEY
    )


def ncor_matches(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Join eligible accounts to every notified name in the NCOR feed, by contract."""
    tables = resolve_tables(spark, source)
    names_df = notices.get_ncor_names(tables["notices_ncor"], config)
    return notices.with_every_name(
        Campaign(tables, config).holdings(), names_df, notices.NCOR_KEY
    )


def notified_flags(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each eligible account's per-feed notice flags and whether any feed has notified it."""
    holdings_df = _get_holdings_with_notices(
        Campaign(resolve_tables(spark, source), config)
    )
    return holdings_df.select(
        "person_root", "account_no", "contract_key", "in_bpf", "in_ncor", "notified"
    )


def printed_names(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each eligible account's names from both feeds and the name to print on its letter."""
    names_df = delivery.with_debtor_name(
        _get_holdings_with_notices(Campaign(resolve_tables(spark, source), config))
    )
    return names_df.select(
        "person_root", "account_no", "bpf_name", "ncor_name", "debtor_name"
    )


def _get_holdings_with_notices(campaign: Campaign) -> DataFrame:
    holdings_df = notices.with_bpf_notice(
        campaign.holdings(), campaign.tables["notices_bpf"], campaign.config
    )
    return campaign.with_notified(holdings_df)


def breach_flags(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Flag each row of the account-level cap history as safe (0) or a breach (1), based on its status."""
    return read_table(spark, source, "cap_vq").withColumn(
        "breach", caps.breach_flag(config.vq_safe_text)
    )


def ranked_loads(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Rank the loads of each account and client by recency. The campaign uses the latest load's breach status."""
    return caps.rank_loads_by_recency(read_table(spark, source, "cap_vq"), config)


def recompleted_tax_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each tax ID in the person-level cap history to its root (the join key) and rebuild the full ID."""
    tax_ids_df = (
        read_table(spark, source, "cap_npc")
        .selectExpr("tax_id AS stated_id")
        .distinct()
    )
    return delivery.with_tax_id(
        tax_ids_df.withColumn("person_root", leading_root(F.col("stated_id")))
    )


def holdings_after_account_caps(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the holdings remaining after account-level caps are applied, each with its maximum breach flag."""
    debts_df = selection.apply_account_caps(
        Campaign(resolve_tables(spark, source), config).candidates()
    )
    return debts_df.groupBy("person_root", "account_no").agg(
        F.max("vq_breach").alias("vq_breach")
    )


def people_before_contact_gate(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each person's selected debt and person-level cap status, before the contact filter."""
    campaign = Campaign(resolve_tables(spark, source), config)
    debts_df = selection.apply_account_caps(campaign.candidates())
    people_df = selection.apply_person_caps(debts_df, campaign.lookups.person_verdicts)
    return people_df.select(
        "person_root",
        "account_no",
        "book_balance",
        "contactable",
        "has_history",
        "npc_breach",
    )


def people_after_contact_gate(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return people who pass the contact filter: those with contact details or a person-level cap history."""
    return selection.apply_contact_filter(
        people_before_contact_gate(spark, source, config)
    )


def cleared_people(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return people whose largest debt has a prior notice and is within both caps, before suppression."""
    return selection.filter_cleared(
        Campaign(resolve_tables(spark, source), config).analytic_base()
    )


def padded_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Pad or truncate each debtor's tax ID root to nine digits. `was_cut` flags truncated roots."""
    root = F.col("person_root")
    debtors_df = delivery.debtors(read_table(spark, source, "portfolio"))
    return debtors_df.select(
        root,
        pad_root(root).alias("padded_root"),
        (root >= 10**ROOT_DIGITS).alias("was_cut"),
    )


def holdings_with_tax_id(spark: SparkSession, source: Source) -> DataFrame:
    """Add the holder's full tax ID to each holding, dropping holdings whose holder has none."""
    holdings_df = (
        read_table(spark, source, "portfolio")
        .filter(delivery.has_tax_id())
        .select(*HOLDING_COLUMNS)
    )
    return delivery.with_tax_id(holdings_df).drop("padded_root")


def hash_buckets(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each debtor's hash bucket, computed with this run's salt."""
    debtors_df = delivery.debtors(read_table(spark, source, "portfolio"))
    return delivery.with_cohort(debtors_df, F.lit(config.salt), config).drop("treated")


def treatment_records(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Preview the vendor file by returning the treatment group's records without writing anything."""
    return delivery.format_vendor_records(
        Campaign(resolve_tables(spark, source), config).members().filter("treated = 1"),
        config,
    )
