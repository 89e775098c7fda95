"""Entry points for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators.eligibility import filter_since_snapshot
from dunwright.plans import mailing, runs
from dunwright.plans.campaign import Campaign
from dunwright.reports import (
    audience,
    caps,
    contacts,
    locations,
    migration,
    notices,
    portfolio,
    withdrawals,
)
from dunwright.session import create_scratch_dir
from dunwright.sources.tables import Source, read_table, read_tables, resolve_tables


def audience_funnel(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Count the people retained and dropped at each campaign stage.

    Returns one row per stage, from the snapshot to the treatment group. Start here when debugging an
    unexpected audience size.
    """
    return audience.build_audience_funnel(
        Campaign(resolve_tables(spark, source), config)
    )


def person_outcomes(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Report why each person in the snapshot does or does not receive a letter.

    Returns one row per person. `outcome` is either their cohort or the stage that excluded them.
    """
    return audience.get_person_outcomes(Campaign(resolve_tables(spark, source), config))


def passed_over_contracts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Find notified accounts that receive no letter only because their holder's largest debt failed a check.

    Shows the impact of never falling back to a smaller debt. `top_account_no` identifies the largest debt, and
    `reason` is the check it failed.
    """
    return audience.find_skipped_contracts(
        Campaign(resolve_tables(spark, source), config)
    )


def audience_changes(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Count audience entries, exits and cohort changes between runs, reusing any backfill at `output`.

    A move from control to treatment contaminates the earlier run's control group; this requires a salt change.
    """
    stored_runs = runs.backfill(
        resolve_tables(spark, source),
        output or create_scratch_dir(spark, "backfill"),
        config,
    )
    return audience.count_audience_changes(
        runs.read_run_members(spark, stored_runs), list(stored_runs)
    )


def order_by_flag(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the analytic base as a numbered worklist, with people not yet notified first.

    `list_position` is contiguous from 1, so ranges can be assigned to the teams that issue notices.
    """
    return audience.build_notice_worklist(
        Campaign(resolve_tables(spark, source), config).chosen_debts()
    )


def threshold_sensitivity(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Compute how many accounts and how much debt would qualify under lower or higher minimum balances.

    Returns one row per franchise, channel and percentage of the current minimum. Joint account debt counts once.
    """
    return portfolio.compute_threshold_sensitivity(
        read_table(spark, source, "portfolio"), config
    )


def portfolio_snapshot_diff(
    spark: SparkSession, source: Source, since: int | None = None
) -> DataFrame:
    """Return the accounts that entered arrears, left or improved between consecutive snapshots.

    An account has improved if its days overdue or balance decreased. Other accounts are omitted, so downstream
    systems can consume a change feed instead of comparing full extracts. If `since` is set, only changes after that
    snapshot are computed.
    """
    return portfolio.diff_snapshots(
        filter_since_snapshot(read_table(spark, source, "portfolio"), since)
    )


def arrears_aging_rollup(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Sum overdue debt by aging band per snapshot, franchise and channel, with subtotals.

    Debt is bucketed as below, within or above the campaign's overdue range. `grain` distinguishes subtotals from
    rows whose franchise or channel is null in the source data.
    """
    return portfolio.build_aging_rollup(read_table(spark, source, "portfolio"), config)


def person_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each debtor's total overdue debt and largest account per snapshot.

    Returns one row per person and snapshot, with the change since their previous snapshot. A joint account counts
    in full for each holder.
    """
    return portfolio.compute_person_exposure(read_table(spark, source, "portfolio"))


def top_debtors(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the top 100 individuals by debt in each franchise and channel.

    `cumulative_share` measures concentration: the fraction of the group's debt held by debtors up to and including
    each rank.
    """
    return portfolio.get_top_debtors(read_table(spark, source, "portfolio"), config)


def audit_sample(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Draw a deterministic, weighted sample of accounts for manual review, stratified by franchise and channel.

    Selects up to 25 accounts per stratum by account number hash. `weight` is the number of accounts each represents.
    """
    return portfolio.draw_audit_sample(read_table(spark, source, "portfolio"), config)


def roll_rates(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Compute monthly roll rates into, through and out of the campaign's overdue range.

    Returns one row per monthly snapshot, source band and next month's band. Rates for each source band sum to 1.
    """
    return migration.compute_roll_rates(read_table(spark, source, "portfolio"), config)


def arrears_vintages(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Count the accounts that entered arrears in a given month and are still in arrears in each later month.

    Returns one row per vintage and monthly snapshot in which any of its accounts is in arrears.
    """
    return migration.compute_arrears_vintages(
        read_table(spark, source, "portfolio"), config
    )


def arrears_forecast(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Forecast the band distribution of currently overdue accounts for each of the next twelve months.

    Applies the observed monthly transition rates iteratively, assuming no new accounts. The `campaign` band
    indicates the size of future campaign pools.
    """
    return migration.forecast_arrears(read_table(spark, source, "portfolio"), config)


def phone_choice_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers for whom the oldest-first rule does not select the best-scoring phone.

    Returns both phones and their scores, to help evaluate whether the rule should change.
    """
    return contacts.audit_phone_choice(read_table(spark, source, "phones"))


def shared_contacts(spark: SparkSession, source: Source) -> DataFrame:
    """Find phone numbers and email addresses shared by multiple customers.

    A debt message sent to a shared contact could reach the wrong person. Phone numbers are matched on digits only,
    and email addresses case-insensitively.
    """
    return contacts.find_shared_contacts(
        *read_tables(spark, source, "phones", "emails")
    )


def contact_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into connected components linked by shared phone numbers and email addresses.

    A cluster is typically a household or an office whose notices should be coordinated. Returns one row per
    customer; `cluster_key` is the minimum customer key in the cluster.
    """
    return contacts.build_contact_clusters(
        *read_tables(spark, source, "phones", "emails")
    )


def contact_coverage(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Count the active customers reachable by phone or email, per billing state and segment.

    A low `reach` shows where contact data is worth improving.
    """
    return contacts.compute_contact_coverage(
        *read_tables(spark, source, "contracts", "phones", "emails"), config
    )


def notice_feed_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Count the contracts notified each month by one feed only, by both feeds, and for the first time.

    Shows each feed's incremental coverage. `reached` is the cumulative count of distinct contracts notified.
    """
    return notices.compute_feed_overlap(
        *read_tables(spark, source, "notices_bpf", "notices_ncor")
    )


def cooldown_violations(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Find letters sent less than 30 days after another communication for the same account.

    Returns one row per violating letter, with the preceding notice or letter. The campaign only excludes one month
    of one feed, so it does not prevent these violations.
    """
    return notices.find_cooldown_violations(
        *read_tables(spark, source, "sent_letters", "notices_ncor"), config=config
    )


def cap_status_as_of(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each account's interest-cap status as of each snapshot, alongside its latest status.

    The campaign always uses the latest status. Where the two differ, rerunning a historical snapshot will not
    reproduce the original audience.
    """
    return caps.get_status_as_of(
        *read_tables(spark, source, "portfolio", "cap_vq"), config
    )


def cap_status_periods(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the periods during which each account was under or over the interest cap.

    Returns one row per consecutive run of the same status. A missing week does not end a period, and `ended_on` is
    null for the current period.
    """
    return caps.build_status_periods(read_table(spark, source, "cap_vq"), config)


def eligible_by_location(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Summarize eligible accounts, their debt and the audience by billing state, city and segment, with subtotals.

    Each account counts once, at its largest contract's billing location, so detail rows sum to the subtotals.
    """
    return locations.summarize_eligible_by_location(
        Campaign(resolve_tables(spark, source), config)
    )


def letter_withdrawals(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    cohorts: str | None = None,
) -> DataFrame:
    """Find mailed accounts that have since left arrears, closed, entered litigation or been blocked for contact.

    Returns one row per account and `reason`, with its first and last snapshot. Withdraw the notice if `still_holds`.
    """
    tables = resolve_tables(spark, source)
    cohort_members, config = mailing.load_cohorts(tables, config, cohorts)
    return withdrawals.find_letter_withdrawals(
        cohort_members, tables["portfolio"], tables["contracts"], config
    )
