"""The pipeline for a single campaign run, from the ten input tables to the mailing audience."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators import (
    caps,
    contacts,
    contracts,
    delivery,
    eligibility,
    notices,
    selection,
    suppression,
)
from dunwright.operators.keyed import lookup
from dunwright.session import run_in_parallel, materialize
from dunwright.sources.tables import Tables

# Input tables required by the notice matches, the analytic base and the full campaign, respectively.
MATCH_TABLES = (
    "portfolio",
    "contracts",
    "customers",
    "phones",
    "emails",
    "notices_ncor",
    "notices_bpf",
)
BASE_TABLES = (*MATCH_TABLES, "cap_vq", "cap_npc")
CAMPAIGN_TABLES = (*BASE_TABLES, "sent_letters")


class Lookups(NamedTuple):
    """Contact and interest-cap lookup tables with one row per key, reusable across snapshots."""

    phones: DataFrame
    emails: DataFrame
    account_verdicts: DataFrame
    person_verdicts: DataFrame

    @classmethod
    def of(cls, tables: Tables, config: CampaignConfig = DEFAULT) -> Lookups:
        """Build the lookup DataFrames lazily."""
        return cls(
            contacts.get_preferred_phone(tables["phones"]),
            contacts.get_preferred_email(tables["emails"]),
            caps.account_verdicts(tables["cap_vq"], config),
            caps.person_verdicts(tables["cap_npc"], config),
        )

    def materialized(self) -> Lookups:
        """Materialize the lookups so that multiple runs can reuse them."""
        return Lookups(
            *run_in_parallel(
                self.phones.sparkSession, lambda df: materialize(df, "lookup"), self
            )
        )


class Campaign:
    """The stages of a campaign run, each a DataFrame built on the previous stage."""

    def __init__(
        self,
        tables: Tables,
        config: CampaignConfig = DEFAULT,
        lookups: Lookups | None = None,
    ):
        self.tables = tables
        self.config = config
        self._shared_lookups = lookups

    @cached_property
    def lookups(self) -> Lookups:
        """The shared lookups if provided, otherwise lookups built for this run."""
        return self._shared_lookups or Lookups.of(self.tables, self.config)

    @cached_property
    def contact_book(self) -> DataFrame:
        """The run's customers with their phone and email. Joined twice, reusing a single shuffle."""
        return contacts.contact_book(
            self.tables["customers"],
            self.lookups.phones,
            self.lookups.emails,
            self.config,
        )

    def eligible_contracts(self) -> DataFrame:
        """Return the debts that pass the portfolio rules and have an active contract and a known customer."""
        return contracts.eligible_contracts(
            *self.tables.open(["portfolio", "contracts", "customers"]), self.config
        )

    def notice_matches(self) -> DataFrame:
        """Return each eligible debt with every combination of its top-ranked emails and matching notice names."""
        tables, config = self.tables, self.config
        tables.open(MATCH_TABLES)
        accounts = eligibility.get_eligible_accounts(tables["portfolio"], config)
        current_customers = contacts.get_current_customers(tables["customers"], config)
        return (
            accounts.select(*selection.HOLDING_KEY, "book_balance")
            .distinct()
            .transform(contracts.join_contracts, tables["contracts"], config)
            # Few debts share a person and contract, so run this join before the ones that fan out on hot keys.
            .transform(
                notices.with_every_name,
                notices.get_bpf_names(tables["notices_bpf"], config),
                notices.BPF_KEY,
            )
            .transform(
                contacts.with_every_contact,
                current_customers,
                tables["phones"],
                tables["emails"],
            )
            .transform(
                notices.with_every_name,
                notices.get_ncor_names(tables["notices_ncor"], config),
                notices.NCOR_KEY,
            )
            .transform(notices.with_notified)
            .select(
                *contracts.DEBT_COLUMNS,
                "email",
                "phone",
                "bpf_name",
                "ncor_name",
                "in_bpf",
                "in_ncor",
                "notified",
            )
        )

    def holdings(self) -> DataFrame:
        """Return one row per holder and account that passes the portfolio rules."""
        return selection.deduplicate_accounts(
            eligibility.get_eligible_accounts(self.tables["portfolio"], self.config)
        )

    def candidates(self, flag_mailed: bool = False) -> DataFrame:
        """Return the candidate debts with their ranking columns, at most two per holder and account.

        Each input is reduced to its top-ranked rows before the join. Selecting from these candidates gives the
        same result as ranking all rows of `notice_matches`. Phones, emails and NCOR names do not affect the
        ranking, so they are left out of these shuffles and joined only to the selected debts.

        Account-level columns are joined to each account's top contracts, where there is no key skew and a plain
        join is enough. These are the cap statuses and, if `flag_mailed` is set, the `mailed` flag.
        """
        tables, config = self.tables, self.config
        tables.open(CAMPAIGN_TABLES if flag_mailed else BASE_TABLES)
        top_contracts = selection.select_top_contracts(
            contracts.get_open_contracts(tables["contracts"], config), self.contact_book
        )
        top_contracts = top_contracts.join(
            self.lookups.account_verdicts, "account_no", "left"
        )
        if flag_mailed:
            top_contracts = suppression.with_mailed_flag(
                top_contracts, tables["sent_letters"]
            )
        holdings = notices.with_bpf_notice(
            self.holdings(), tables["notices_bpf"], config
        )
        return lookup(holdings, top_contracts, contracts.ACCOUNT_KEY, "inner")

    def with_notified(self, debts: DataFrame) -> DataFrame:
        """Join NCOR notices to debts already matched against the BPF feed, and add the `notified` flag."""
        return notices.with_notified(
            notices.with_ncor_notice(debts, self.tables["notices_ncor"], self.config)
        )

    def chosen_debts(self, candidates: DataFrame | None = None) -> DataFrame:
        """Return each person's largest debt with its flags. Pass `candidates` to reuse a precomputed result."""
        if candidates is None:
            candidates = self.candidates()
        return self.with_notified(
            selection.select_largest_debt_per_person(
                candidates, self.lookups.person_verdicts
            )
        )

    def analytic_base(self) -> DataFrame:
        """Return the chosen debts enriched with phone and email."""
        return self._with_contacts(self.chosen_debts())

    def selected(self) -> DataFrame:
        """Return the chosen debts that pass every check, with the holder's hash bucket and cohort."""
        cleared = selection.filter_cleared(
            self.chosen_debts(self.candidates(flag_mailed=True))
        )
        unmailed = cleared.filter(delivery.has_tax_id() & ~F.col("mailed"))
        return delivery.with_cohort(unmailed, F.lit(self.config.salt), self.config)

    def members(self) -> DataFrame:
        """Return the analytic base rows for the selected people, with their hash bucket and cohort."""
        return self._with_contacts(self.selected(), "bucket", "treated")

    def audience(self) -> DataFrame:
        """Return the treatment and control cohorts in the mailing vendor's schema."""
        return delivery.format_vendor_records(self.members(), self.config)

    def _with_contacts(self, debts: DataFrame, *extra_cols: str) -> DataFrame:
        return lookup(debts, self.contact_book, ["customer_key"], "inner").select(
            *selection.BASE_COLUMNS, *extra_cols
        )
