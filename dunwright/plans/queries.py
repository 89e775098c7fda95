"""Entry points for the campaign and its main stages.

Each takes a SparkSession and the source of the input tables. Those that write data also take an
`output` directory, which defaults to a scratch directory that lasts for the application's lifetime. Those
that read an exported audience take its directory as `cohorts`, and create the export first if it is omitted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators import caps, contacts, delivery, eligibility, suppression
from dunwright.plans import mailing, runs
from dunwright.plans.campaign import Campaign
from dunwright.plans.scenarios import (
    Scenarios,
    compare_scenario_audiences,
    build_waiver_scenarios,
)
from dunwright.quality.numbers import require_parseable_numbers
from dunwright.session import create_scratch_dir
from dunwright.sources.formats import delimited_text
from dunwright.sources.store import overwrite_table
from dunwright.sources.tables import (
    Source,
    Tables,
    read_table,
    read_tables,
    resolve_tables,
)

WAVE_SCHEMA = "run_id bigint, person_root bigint, account_no bigint, debt decimal(18,2), treated int, earlier_letters int"


def campaign_audience(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Select the campaign audience and write it in the mailing vendor's schema.

    Returns one row per person across treatment and control; `JA_RECEBEU` is 1 for those who receive the letter.
    Unparseable numeric strings match nothing by default. With `strict`, they fail the run.
    """
    return overwrite_table(
        _build_audience(resolve_tables(spark, source), config, strict),
        output or create_scratch_dir(spark, "audience"),
    )


def export_cohorts(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the treatment cohort (for the vendor) and the control cohort to separate partitions, and read both back.

    Retain this export: the inputs change over time, so it is the only record of cohort membership. Both cohorts
    are committed atomically, and exporting again overwrites both.
    """
    audience = _build_audience(resolve_tables(spark, source), config, strict)
    return mailing.export_cohorts(
        audience, output or create_scratch_dir(spark, "cohorts"), config
    ).read()


def _build_audience(tables: Tables, config: CampaignConfig, strict: bool) -> DataFrame:
    audience = Campaign(tables, config).audience()
    if strict:
        require_parseable_numbers(tables, config)
    return audience


def vendor_text_export(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    cohorts: str | None = None,
    separator: str = ";",
) -> DataFrame:
    """Write the treatment cohort as delimited text in the vendor's schema, and read it back.

    Fields are quoted as needed to preserve names that contain separators, quotes or line breaks.
    """
    cohorts_df, _ = mailing.load_cohorts(resolve_tables(spark, source), config, cohorts)
    output = output or create_scratch_dir(spark, "vendor-text")
    return mailing.write_vendor_text(
        cohorts_df, output, delimited_text(separator)
    ).read()


def sent_letters_merge(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    cohorts: str | None = None,
) -> DataFrame:
    """Add the accounts that this run mails to a stored copy of the suppression list.

    Give the stored list to later runs as their `sent_letters`, so that no account is written to twice. Control
    members are not added. Returns one row per entry; `added` marks those of this mailing.
    """
    tables = resolve_tables(spark, source)
    audience, config = mailing.load_cohorts(tables, config, cohorts)
    return mailing.record_mailing(
        audience,
        tables["sent_letters"],
        output or create_scratch_dir(spark, "mailed"),
        config,
    )


def campaign_backfill(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    redo: Collection[int] = (),
) -> DataFrame:
    """Run the campaign for every row of the parameter table, skipping completed runs.

    Runs are independent, which is useful for comparing parameters or rebuilding past audiences. Returns one row
    per run and selected person. A run is recomputed if its settings have changed or its ID is in `redo`.
    """
    run_tables = runs.backfill(
        resolve_tables(spark, source),
        output or create_scratch_dir(spark, "backfill"),
        config,
        redo,
    )
    return runs.read_run_members(spark, run_tables)


def campaign_waves(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    mailing_dates: Mapping[int, date] | Iterable[tuple[int, date]] = (),
) -> DataFrame:
    """Run the campaigns in order, suppressing accounts mailed by earlier runs.

    Returns one row per run and selected person. A person can be selected again with a different account, so
    `earlier_letters` counts the letters sent to them in earlier waves. Runs missing from `mailing_dates` use the
    same offset between master snapshot and mailing date as `config`.
    """
    wave_tables = runs.run_waves(
        resolve_tables(spark, source),
        output or create_scratch_dir(spark, "waves"),
        config,
        dict(mailing_dates),
    )
    return runs.read_run_members(spark, wave_tables, WAVE_SCHEMA)


def rule_change_impact(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    scenarios: Scenarios | None = None,
) -> DataFrame:
    """Report who would enter the audience, leave it or switch accounts under different settings.

    Returns one row per scenario and affected person. A scenario can override any setting; by default there is one
    per waivable rule. This is a dry run: no audience or suppression list is written.
    """
    return compare_scenario_audiences(
        resolve_tables(spark, source),
        scenarios or build_waiver_scenarios(config),
        config,
    )


def eligible_contracts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return overdue card and renegotiated debts that meet their minimum balance and are in out-of-court collection.

    This is the campaign's candidate pool: one row per distinct combination of holder, account, active
    contract and holder type, with balances rounded to cents.
    """
    return Campaign(resolve_tables(spark, source), config).eligible_contracts()


def match_notices(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each eligible debt with its contact details and whether either feed has a prior notice for it.

    A letter may only be sent after such a notice, and this output provides the evidence. Each debt has one row per
    combination of its top-ranked emails (including ties) and the debtor names matched in the feeds.
    """
    return Campaign(resolve_tables(spark, source), config).notice_matches()


def largest_per_person(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the analytic base: each person's largest debt, with its notice and interest-cap flags.

    There is one row per person with a phone, an email or a person-level cap history. The audience is the subset
    that has been notified, breaches neither cap and has not been mailed.
    """
    return Campaign(resolve_tables(spark, source), config).analytic_base()


def exclusion_reasons(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the first portfolio rule that each row of the snapshot fails.

    `reason` is `eligible` if the row passes every rule. `min_balance` is the row's applicable minimum balance,
    regardless of the reason.
    """
    return eligibility.get_exclusion_reasons(
        read_table(spark, source, "portfolio"), config
    )


def best_phone(spark: SparkSession, source: Source) -> DataFrame:
    """Return the phone number that the campaign uses for each customer.

    Phones are ranked by earliest scoring date, then highest score. Unparseable dates and scores sort last.
    """
    return contacts.select_best_phone(read_table(spark, source, "phones"))


def best_email(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's top-ranked email addresses, including ties.

    Duplicate rows are preserved. A customer whose emails are all unranked gets one row with a null email.
    """
    return contacts.select_best_emails(read_table(spark, source, "emails"))


def enrich_contacts(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return one phone and one email for every current customer.

    These are the contact details used for a mailing. Customers with neither are kept, with `contactable` false.
    """
    customers, phones, emails = read_tables(
        spark, source, "customers", "phones", "emails"
    )
    contacts_df = contacts.contact_book(
        customers,
        contacts.get_preferred_phone(phones),
        contacts.get_preferred_email(emails),
        config,
    )
    return contacts.with_contactable(contacts_df)


def latest_cap_by_person(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return the latest person-level interest-cap status per tax ID and client.

    `breach` is 1 if any row in the latest load has a status other than the safe status. `person_root` is the
    join key to the portfolio.
    """
    statuses = caps.get_latest_status_by_tax_id(
        read_table(spark, source, "cap_npc"), config
    )
    return statuses.select(
        "tax_id", "client_id", "person_root", "load_date", "breach", "history_rows"
    )


def suppress_sent(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """The accounts that the suppression list lets through, flagging those whose entry is only padded.

    The list is compared as text, so an account with `near_miss` has probably had the letter and could get another.
    Correct its entry before the run.
    """
    return suppression.get_unsuppressed_accounts(
        *read_tables(spark, source, "portfolio", "sent_letters"), config
    )


def check_digits(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each debtor's eleven-digit tax ID by padding the root and appending check digits.

    The portfolio stores only roots, but the vendor requires full IDs. A negative root yields a null tax ID.
    """
    return delivery.with_tax_id(
        delivery.debtors(read_table(spark, source, "portfolio"))
    )


def assign_cohort(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Return each debtor's hash bucket and treatment flag for every distinct run salt.

    The bucket depends only on the root and the salt, so cohort assignment is stable while the salt is unchanged.
    """
    portfolio, campaign_runs = read_tables(spark, source, "portfolio", "campaign_runs")
    assignments = delivery.assign_cohorts(
        delivery.debtors(portfolio), runs.collect_salts(campaign_runs), config
    )
    return assignments.selectExpr(
        "person_root", "salt", "double(bucket) AS bucket", "treated"
    )
