"""Configuration for a campaign run."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields
from datetime import date, timedelta
from typing import Any

# Number of hash buckets for cohort assignment. Customers in the treated bucket range receive the letter.
BUCKETS = 10_000


@dataclass(frozen=True)
class MinimumBalance:
    """Minimum book balance required to be eligible for a letter within a franchise.

    A rule with no channels is the fallback for any of the franchise's channels not listed in another rule.
    """

    franchise: str
    amount: int
    channels: tuple[str, ...] = ()


# Minimum book balance by card franchise and sales channel. Other combinations are never eligible.
MINIMUM_BALANCES = (
    MinimumBalance("INTERNOS", 50_000, ("CH0",)),
    MinimumBalance("INTERNOS", 100_000, ("CH1", "CH2")),
    MinimumBalance("INTERNOS", 500_000, ("CH3", "CH4")),
    MinimumBalance("EXTERNOS", 200_000, ("CH5", "CH6")),
    MinimumBalance("EXTERNOS", 50_000),
    MinimumBalance("FINANCEIRAS", 50_000),
)

# Portfolio product names for card and renegotiated debts, and their reporting groups.
CARD = "CARTAO"
RENEGOTIATED = "COMPOSICAO"
PRODUCT_GROUPS = {CARD: "CARTAO", RENEGOTIATED: "RENEG"}

# Labels by holder code: checking account holder, non-holder and former holder.
HOLDER_TYPES = {1: "Correntista", 2: "Nao Correntista", 3: "Ex Correntista"}

# Eligibility checks a run can skip: days overdue, contact block, litigation, write-off and text feed cooldown month.
WAIVABLE_TESTS = ("days", "block", "litigation", "writeoff", "cooldown")


@dataclass(frozen=True)
class CampaignConfig:
    """Settings that determine who receives a letter. Defaults correspond to the January 2026 campaign.

    Snapshots are pinned explicitly instead of tracking the latest load, so runs are reproducible.
    """

    # Input snapshots and periods. Dates are yyyyMMdd and months are yyyyMM.
    portfolio_snapshot: int = 20260109
    master_snapshot: str = "20260115"
    cooldown_month: int = 202512
    notices_since: int = 202501

    # Debt eligibility criteria. The days-overdue range is inclusive at both ends.
    person_type: str = "F"
    managing_areas: tuple[str, ...] = ("BANCO PF", "CARTAO")
    min_days_overdue: int = 90
    max_days_overdue: int = 364
    block_codes: tuple[str, ...] = ("H", "T", "C", "Y")
    product_groups: Mapping[str, str] = field(
        default_factory=PRODUCT_GROUPS.copy, hash=False
    )
    minimum_balances: tuple[MinimumBalance, ...] = MINIMUM_BALANCES

    # Contract status codes: in out-of-court collection, in litigation, and not written off.
    out_of_court_codes: tuple[str, ...] = ("N",)
    in_court_codes: tuple[str, ...] = ("S",)
    active_writeoff_codes: tuple[str, ...] = ("00",)

    # Checks from WAIVABLE_TESTS to skip. A waived check accepts every value, including null.
    waived_tests: tuple[str, ...] = ()

    # Contract number = account number * contract_scale + remainder. Card keys in the feeds use the same format.
    card_product: str = CARD
    contract_scale: int = 10_000

    # Reporting labels for holder codes, and the notice band and group written to the vendor record.
    holder_types: Mapping[int, str] = field(
        default_factory=HOLDER_TYPES.copy, hash=False
    )
    other_holder_type: str = "Não Correntista"
    notice_band: str = "31 - 40"
    vendor_group: int = 2

    # Status values meaning "will stay under the interest cap", at account level (vq) and person level (npc).
    vq_safe_text: str = "Cliente nao atingira o CAP"
    npc_safe_text: str = "Cliente nao vai estourar o CAP"

    # Experiment settings: treatment assignment, mailing date and payment response window.
    salt: str = "campaign_a"
    treated_buckets: tuple[int, int] = (1, 2000)
    mailing_date: date = date(2026, 1, 16)
    response_days: int = 60

    def __post_init__(self) -> None:
        if self.min_days_overdue > self.max_days_overdue:
            raise ValueError("min_days_overdue is greater than max_days_overdue")
        if not 0 <= self.treated_buckets[0] <= self.treated_buckets[1] < BUCKETS:
            raise ValueError(
                f"treated_buckets must be given as (first, last), from 0 to {BUCKETS - 1}"
            )
        if not self.product_groups:
            raise ValueError("product_groups must name at least one product")
        if self.response_days < 1:
            raise ValueError("response_days must be at least 1")
        if self.contract_scale < 1:
            raise ValueError("contract_scale must be at least 1")
        if not set(self.waived_tests) <= set(WAIVABLE_TESTS):
            raise ValueError(f"waived_tests may name only {', '.join(WAIVABLE_TESTS)}")

    @property
    def last_response_date(self) -> date:
        """The inclusive end date of the payment response window, which starts on the mailing date."""
        return self.mailing_date + timedelta(days=self.response_days - 1)

    @property
    def portfolio_date(self) -> date:
        """The portfolio snapshot as a calendar date."""
        return date.fromisoformat(str(self.portfolio_snapshot))

    def as_settings(self) -> dict[str, Any]:
        """Serialize the configuration to a JSON-compatible dict that `from_settings` can load."""
        return json.loads(json.dumps(asdict(self), default=str))

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> CampaignConfig:
        """Build a configuration from parsed TOML or JSON. Omitted fields use their defaults."""
        if unknown_keys := sorted(
            set(settings) - {config_field.name for config_field in fields(cls)}
        ):
            raise ValueError(f"there is no setting called {', '.join(unknown_keys)}")
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if "minimum_balances" in values:
            values["minimum_balances"] = tuple(
                MinimumBalance(
                    rule["franchise"], rule["amount"], tuple(rule.get("channels", ()))
                )
                for rule in values["minimum_balances"]
            )
        if "holder_types" in values:
            values["holder_types"] = {
                int(code): label for code, label in values["holder_types"].items()
            }
        if "master_snapshot" in values:
            values["master_snapshot"] = str(values["master_snapshot"])
        if "mailing_date" in values:
            values["mailing_date"] = date.fromisoformat(str(values["mailing_date"]))
        return cls(**values)


DEFAULT = CampaignConfig()
