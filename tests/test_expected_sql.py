"""Every query whose result SQL can state gives that result, on realistic, messy and empty tables."""

import pytest

from dunwright.loads import expected_sql as loads_sql
from dunwright.loads import queries as loads
from dunwright.measurement import expected_sql as measurement_sql
from dunwright.measurement import queries as measurement
from dunwright.plans import expected_sql as plans_sql
from dunwright.plans import queries as plans
from dunwright.plans import steps
from dunwright.quality import expected_sql as quality_sql
from dunwright.quality import queries as quality
from dunwright.reports import expected_sql as reports_sql
from dunwright.reports import queries as reports
from dunwright.session import run_in_parallel
from tests.building import generate_dirty_tables, write_tables
from tests.comparing import assert_matches_sql

EXPECTED_SQL = {
    plans.campaign_audience: plans_sql.CAMPAIGN_AUDIENCE,
    plans.eligible_contracts: plans_sql.ELIGIBLE_CONTRACTS,
    plans.match_notices: plans_sql.NOTICE_MATCHES,
    plans.largest_per_person: plans_sql.LARGEST_PER_PERSON,
    plans.exclusion_reasons: plans_sql.EXCLUSION_REASONS,
    plans.best_phone: plans_sql.BEST_PHONE,
    plans.best_email: plans_sql.BEST_EMAIL,
    plans.enrich_contacts: plans_sql.CONTACT_BOOK,
    plans.latest_cap_by_person: plans_sql.LATEST_CAP_BY_PERSON,
    plans.suppress_sent: plans_sql.UNSUPPRESSED_ACCOUNTS,
    plans.check_digits: plans_sql.COMPLETED_TAX_IDS,
    plans.assign_cohort: plans_sql.COHORT_ASSIGNMENTS,
    plans.export_cohorts: plans_sql.EXPORTED_COHORTS,
    plans.vendor_text_export: plans_sql.TREATMENT_RECORDS,
    plans.sent_letters_merge: plans_sql.MERGED_SENT_LETTERS,
    plans.campaign_backfill: plans_sql.CAMPAIGN_BACKFILL,
    plans.campaign_waves: plans_sql.CAMPAIGN_WAVES,
    steps.input_table: plans_sql.CUSTOMER_TABLE,
    steps.portfolio_snapshot: plans_sql.PORTFOLIO_SNAPSHOT,
    steps.target_population: plans_sql.TARGET_POPULATION,
    steps.unblocked_holdings: plans_sql.UNBLOCKED_HOLDINGS,
    steps.holdings_at_minimum: plans_sql.HOLDINGS_AT_MINIMUM,
    steps.product_groups: plans_sql.PRODUCT_GROUPS,
    steps.eligible_accounts: plans_sql.ELIGIBLE_ACCOUNTS,
    steps.rounded_balances: plans_sql.ROUNDED_BALANCES,
    steps.notice_keys: plans_sql.NOTICE_KEYS,
    steps.contract_accounts: plans_sql.CONTRACT_ACCOUNTS,
    steps.active_contracts: plans_sql.ACTIVE_CONTRACTS,
    steps.holder_types: plans_sql.HOLDER_TYPES,
    steps.accounts_with_contracts: plans_sql.ACCOUNTS_WITH_CONTRACTS,
    steps.contracts_with_customers: plans_sql.CONTRACTS_WITH_CUSTOMERS,
    steps.lowest_email_ranks: plans_sql.LOWEST_EMAIL_RANKS,
    steps.feed_without_headers: plans_sql.FEED_WITHOUT_HEADERS,
    steps.feed_outside_cooldown: plans_sql.FEED_OUTSIDE_COOLDOWN,
    steps.feed_without_copies: plans_sql.DEDUPLICATED_FEED,
    steps.feed_keys_as_integers: plans_sql.FEED_KEYS_AS_INTEGERS,
    steps.bpf_matches: plans_sql.BPF_MATCHES,
    steps.ncor_matches: plans_sql.NCOR_MATCHES,
    steps.notified_flags: plans_sql.NOTIFIED_FLAGS,
    steps.printed_names: plans_sql.PRINTED_NAMES,
    steps.breach_flags: plans_sql.BREACH_FLAGS,
    steps.ranked_loads: plans_sql.RANKED_LOADS,
    steps.recompleted_tax_ids: plans_sql.RECOMPLETED_TAX_IDS,
    steps.holdings_after_account_caps: plans_sql.HOLDINGS_AFTER_ACCOUNT_CAPS,
    steps.people_before_contact_gate: plans_sql.PEOPLE_BEFORE_CONTACT_FILTER,
    steps.people_after_contact_gate: plans_sql.PEOPLE_AFTER_CONTACT_FILTER,
    steps.cleared_people: plans_sql.CLEARED_PEOPLE,
    steps.padded_roots: plans_sql.PADDED_ROOTS,
    steps.holdings_with_tax_id: plans_sql.HOLDINGS_WITH_TAX_ID,
    steps.hash_buckets: plans_sql.HASH_BUCKETS,
    steps.treatment_records: plans_sql.TREATMENT_RECORDS,
    loads.actioned_notices: loads_sql.ACTIONED_NOTICES,
    loads.portfolio_snapshot_load: loads_sql.PORTFOLIO_CONTROL_TOTALS,
    loads.contract_versions: loads_sql.CONTRACT_VERSIONS,
    quality.numeric_text_validation: quality_sql.NUMERIC_TEXT_FINDINGS,
    quality.snapshot_readiness: quality_sql.SNAPSHOT_READINESS,
    quality.tax_id_validation: quality_sql.TAX_ID_VALIDATION_RESULTS,
    quality.join_key_coverage: quality_sql.JOIN_KEY_COVERAGE,
    quality.balance_reconciliation: quality_sql.BALANCE_RECONCILIATION,
    quality.notice_identity_mismatch: quality_sql.NOTICE_IDENTITY_MISMATCHES,
    quality.notice_name_agreement: quality_sql.NOTICE_NAME_AGREEMENT,
    quality.mailing_preflight: quality_sql.MAILING_PROBLEMS,
    reports.audience_funnel: reports_sql.AUDIENCE_FUNNEL,
    reports.person_outcomes: reports_sql.PERSON_OUTCOMES,
    reports.passed_over_contracts: reports_sql.PASSED_OVER_CONTRACTS,
    reports.audience_changes: reports_sql.AUDIENCE_CHANGES,
    reports.threshold_sensitivity: reports_sql.THRESHOLD_SENSITIVITY,
    reports.portfolio_snapshot_diff: reports_sql.SNAPSHOT_DIFF,
    reports.arrears_aging_rollup: reports_sql.AGING_ROLLUP,
    reports.person_exposure: reports_sql.PERSON_EXPOSURE,
    reports.top_debtors: reports_sql.TOP_DEBTORS,
    reports.audit_sample: reports_sql.AUDIT_SAMPLE,
    reports.roll_rates: reports_sql.ROLL_RATES,
    reports.arrears_vintages: reports_sql.ARREARS_VINTAGES,
    reports.arrears_forecast: reports_sql.ARREARS_FORECAST,
    reports.phone_choice_audit: reports_sql.PHONE_CHOICE_AUDIT,
    reports.shared_contacts: reports_sql.SHARED_CONTACTS,
    reports.contact_coverage: reports_sql.CONTACT_COVERAGE,
    reports.notice_feed_overlap: reports_sql.NOTICE_FEED_OVERLAP,
    reports.cooldown_violations: reports_sql.COOLDOWN_VIOLATIONS,
    reports.cap_status_as_of: reports_sql.CAP_STATUS_AS_OF,
    reports.cap_status_periods: reports_sql.CAP_STATUS_PERIODS,
    measurement.campaign_uplift: measurement_sql.CAMPAIGN_UPLIFT,
    measurement.uplift_by_segment: measurement_sql.UPLIFT_BY_SEGMENT,
    measurement.recovery_curve: measurement_sql.RECOVERY_CURVE,
    measurement.cohort_balance: measurement_sql.COHORT_BALANCE,
    measurement.arrears_exit_uplift: measurement_sql.ARREARS_EXIT_UPLIFT,
    measurement.experiment_power: measurement_sql.DETECTABLE_UPLIFT,
    measurement.control_contamination: measurement_sql.CONTROL_CONTAMINATION,
    measurement.bucket_uniformity: measurement_sql.BUCKET_UNIFORMITY,
    measurement.payment_attribution: measurement_sql.PAYMENT_ATTRIBUTION,
    plans.rule_change_impact: plans_sql.AUDIENCE_UNDER_WAIVERS,
    loads.strict_typed_load: loads_sql.DELIVERY_VERDICTS,
    quality.portfolio_drift: quality_sql.STABILITY_INDEXES,
    reports.eligible_by_location: reports_sql.ELIGIBLE_BY_LOCATION,
    reports.letter_withdrawals: reports_sql.LETTER_WITHDRAWALS,
}

# Queries that must refuse the messy tables.
STRICT_EXPECTED_SQL = {steps.strict_contract_keys: plans_sql.STRICT_CONTRACT_KEYS}


@pytest.mark.parametrize("query", STRICT_EXPECTED_SQL, ids=lambda query: query.__name__)
def test_strict_query_gives_what_its_statement_says_or_stops(
    spark, sample, messy, empty, query
):
    for folder in (sample, empty):
        assert_matches_sql(query(spark, folder), folder, STRICT_EXPECTED_SQL[query])
    with pytest.raises(Exception, match=r"Unreadable number in contracts\.\w+: '"):
        query(spark, messy).collect()


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_gives_what_its_statement_says(spark, sample, messy, empty, query):
    def compare(folder: str) -> None:
        assert_matches_sql(query(spark, folder), folder, EXPECTED_SQL[query])

    run_in_parallel(spark, compare, [sample, messy, empty])


@pytest.mark.parametrize("people", [6, 15, 40])
def test_the_choice_of_debt_holds_when_few_keys_are_shared_by_many_rows(
    spark, tmp_path, people
):
    draws = [generate_dirty_tables(seed, people) for seed in range(5)]
    crowded = ("portfolio", "contracts", "notices_bpf", "notices_ncor")
    folder = write_tables(
        tmp_path,
        draws[0]
        | {table: [row for d in draws for row in d[table]] for table in crowded},
    )

    def compare(query) -> None:
        assert_matches_sql(query(spark, folder), folder, EXPECTED_SQL[query])

    run_in_parallel(
        spark,
        compare,
        [plans.match_notices, plans.largest_per_person, reports.passed_over_contracts],
    )
