"""Test audience selection rules against hand-written expectations. All personal data is synthetic.

Each case changes one aspect of a baseline: one person with a phone and one eligible, active, notified card
debt. Cases use distinct keys so that they can share a single campaign run.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from dunwright import Campaign, MinimumBalance, Tables
from dunwright.config import DEFAULT
from dunwright.operators.delivery import VENDOR_LAYOUT
from dunwright.plans.queries import eligible_contracts
from tests.building import generate_dirty_tables, write_tables
from tests.comparing import collect_sorted_rows

OLD, NEW = date(2025, 12, 1), date(2026, 1, 5)
SAFE_ACCOUNT = DEFAULT.vq_safe_text
SAFE_PERSON = DEFAULT.npc_safe_text
BREACH = "1200.50"

_id_counter = count(100)


class Case:
    """Input rows for one debt. Each keyword maps a table to column overrides: a dict, or a list with one per row."""

    def __init__(
        self,
        base_case: Case | None = None,
        shared_entity: str = "",
        **overrides: dict | list[dict],
    ):
        case_id = next(_id_counter)
        self.root = base_case.root if shared_entity == "person" else case_id
        self.account = base_case.account if shared_entity == "account" else case_id
        customer_key = f"K{self.account}"
        contract_key = str(self.account * 10000)
        baseline_rows = {
            "portfolio": {
                "person_root": self.root,
                "account_no": self.account,
                "product_code": 101,
                "product": "CARTAO",
                "franchise": "INTERNOS",
                "channel": "CH0",
                "days_overdue": 120,
                "book_balance": Decimal(60_000),
                "person_type": "F",
                "managing_area": "CARTAO",
                "snapshot_day": 20260109,
            },
            "contracts": {
                "contract_no": f"{self.account}0003",
                "product_code": "00101",
                "customer_key": customer_key,
                "current_balance": Decimal("61000.005"),
                "last_overdue_date": date(2025, 9, 11),
                "in_litigation": "N",
                "writeoff_reason": "00",
                "snapshot_day": "20260115",
            },
            "customers": {
                "customer_key": customer_key,
                "holder_code": "1",
                "snapshot_day": "20260115",
            },
            "phones": {
                "customer_key": customer_key,
                "phone": "01190000001",
                "score": "50",
                "ref_date": "20250101",
            },
            "notices_bpf": {
                "contract_key": contract_key,
                "person_root": f"{self.root:09d}",
                "debtor_name": "ANA LIMA",
                "actioned": 1,
                "notice_month": 202506,
            },
        }
        optional_rows = {
            "emails": {
                "customer_key": customer_key,
                "email_rank": 1,
                "email": "ana@example.test",
            },
            "notices_ncor": {
                "contract_key": contract_key,
                "product_code": "1",
                "notice_month": 202511,
                "debtor_name": "RUI",
            },
            "cap_vq": {
                "account_no": self.account,
                "client_id": 1,
                "status": SAFE_ACCOUNT,
                "load_date": NEW,
            },
            "cap_npc": {
                "tax_id": f"{self.root:09d}00",
                "client_id": 1,
                "status": SAFE_PERSON,
                "load_date": NEW,
            },
            "sent_letters": {"document_no": "{}"},
        }
        self.rows = {}
        for table, row in (baseline_rows | optional_rows).items():
            row_overrides = overrides.get(table, {} if table in baseline_rows else [])
            self.rows[table] = [
                row | override
                for override in (
                    [row_overrides]
                    if isinstance(row_overrides, dict)
                    else row_overrides
                )
            ]
        for letter in self.rows["sent_letters"]:
            letter["document_no"] = letter["document_no"].format(self.account)

    def and_also(self, shared_entity: str, **overrides: dict | list[dict]) -> Case:
        """Add a second debt for the same `person`, or a second holder of the same `account`."""
        self.other = Case(self, shared_entity, **overrides)
        for table, rows in self.other.rows.items():
            self.rows[table] += rows
        return self


def make_debt_overrides(amount: int | str, **overrides) -> dict:
    return {"book_balance": Decimal(amount), **overrides}


INCLUDED_CASES = {
    "the plain case": Case(),
    "day 90": Case(portfolio={"days_overdue": 90}),
    "day 364": Case(portfolio={"days_overdue": 364}),
    "a harmless block code": Case(portfolio={"block_code": "A"}),
    "exactly the minimum": Case(portfolio=make_debt_overrides(50_000)),
    "an unlisted external channel": Case(
        portfolio=make_debt_overrides(100_000, franchise="EXTERNOS", channel="CH9")
    ),
    "a text notice before the cooldown": Case(notices_bpf=[], notices_ncor={}),
    "a text notice after the cooldown": Case(
        notices_bpf=[], notices_ncor={"notice_month": 202601}
    ),
    "an unreadable notice beside a good one": Case(
        notices_bpf=[{}, {"contract_key": "n/a"}]
    ),
    "an address but no phone": Case(phones=[], emails={}),
    "an old breach, now safe": Case(cap_vq=[{"status": BREACH, "load_date": OLD}, {}]),
    "a verdict without a status": Case(cap_vq={"status": None}),
    "no contact but a person history": Case(phones=[], cap_npc={}),
    "no contact, so an undated breach is not seen": Case(
        phones=[], cap_npc=[{}, {"status": "", "load_date": None}]
    ),
    "a padded entry in the suppression list": Case(
        sent_letters={"document_no": "00{}"}
    ),
    "a smaller debt was mailed": Case().and_also(
        "person", portfolio=make_debt_overrides(55_000), sent_letters={}
    ),
    "the larger debt has no contact": Case().and_also(
        "person", portfolio=make_debt_overrides(90_000), phones=[]
    ),
    "equal debts go to the lower account": Case().and_also("person"),
}

EXCLUDED_CASES = {
    "only on a newer snapshot": Case(portfolio={"snapshot_day": 20260110}),
    "a company": Case(portfolio={"person_type": "J"}),
    "another area": Case(portfolio={"managing_area": "OUTRA"}),
    "day 89": Case(portfolio={"days_overdue": 89}),
    "day 365": Case(portfolio={"days_overdue": 365}),
    "a contact block": Case(portfolio={"block_code": "H"}),
    "another product": Case(portfolio={"product": "LIMITE"}),
    "at the minimum only when rounded": Case(
        portfolio=make_debt_overrides("49999.996")
    ),
    "below a listed external channel's minimum": Case(
        portfolio=make_debt_overrides(100_000, franchise="EXTERNOS", channel="CH5")
    ),
    "no channel": Case(
        portfolio=make_debt_overrides(900_000, franchise="EXTERNOS", channel=None)
    ),
    "an unlisted internal channel": Case(
        portfolio=make_debt_overrides(900_000, channel="CH9")
    ),
    "no contract": Case(contracts=[]),
    "a contract of another product": Case(contracts={"product_code": "102"}),
    "in litigation": Case(contracts={"in_litigation": "S"}),
    "written off": Case(contracts={"writeoff_reason": "01"}),
    "no customer": Case(customers=[]),
    "never notified": Case(notices_bpf=[]),
    "a notice that did not go out": Case(notices_bpf={"actioned": 0}),
    "a notice that is too old": Case(notices_bpf={"notice_month": 202412}),
    "a notice to another person": Case(notices_bpf={"person_root": "1"}),
    "a text notice in the cooldown": Case(
        notices_bpf=[], notices_ncor={"notice_month": 202512}
    ),
    "a text notice without a month": Case(
        notices_bpf=[], notices_ncor={"notice_month": None}
    ),
    "a header line": Case(
        notices_bpf=[], notices_ncor={"product_code": "codigoproduto"}
    ),
    "no contact": Case(phones=[]),
    "an address at a worse rank only": Case(
        phones=[], emails=[{"email": None}, {"email_rank": 2}]
    ),
    "a new breach": Case(cap_vq=[{"load_date": OLD}, {"status": BREACH}]),
    "a breach and a safe verdict on one day": Case(cap_vq=[{}, {"status": BREACH}]),
    "another client's latest verdict": Case(
        cap_vq=[{}, {"client_id": None, "status": BREACH, "load_date": OLD}]
    ),
    "an undated breach": Case(cap_vq=[{}, {"status": BREACH, "load_date": None}]),
    "an empty status": Case(cap_vq={"status": ""}),
    "the other history's safe text": Case(cap_vq={"status": SAFE_PERSON}),
    "a breach of the person": Case(cap_npc={"status": BREACH}),
    "an undated breach of a reachable person": Case(
        cap_npc=[{}, {"status": BREACH, "load_date": None}]
    ),
    "already mailed": Case(sent_letters={}),
    "no root": Case(portfolio={"person_root": None}, notices_ncor={}),
    "a negative root": Case(portfolio={"person_root": -7}, notices_ncor={}),
    "the larger debt was not notified": Case().and_also(
        "person", portfolio=make_debt_overrides(90_000), notices_bpf=[]
    ),
    "the larger debt was mailed": Case().and_also(
        "person", portfolio=make_debt_overrides(90_000), sent_letters={}
    ),
    "a rootless co-holder ranks first": Case(cap_vq={}).and_also(
        "account", portfolio=make_debt_overrides(90_000, person_root=None)
    ),
}

OUTPUT_VALUE_CASES = {
    "the oldest phone beats the best": (
        Case(
            phones=[
                {"phone": "new", "score": "99"},
                {"phone": "old", "ref_date": "20240101"},
                {"ref_date": None},
            ]
        ),
        {"TELEFONE_COMPLET": "old"},
    ),
    "scores compare as numbers": (
        Case(phones=[{"phone": "nine", "score": "9"}, {"phone": "ten", "score": "10"}]),
        {"TELEFONE_COMPLET": "ten"},
    ),
    "tied addresses give one record": (
        Case(emails=[{"email": "b"}, {"email": "a"}]),
        {"EMAIL_CLIENTE": "a"},
    ),
    "the other name fills in": (
        Case(notices_bpf={"debtor_name": None}, notices_ncor={}),
        {"RAZAO_SOCIAL": "RUI"},
    ),
    "an empty name is a name": (
        Case(notices_bpf={"debtor_name": ""}, notices_ncor={}),
        {"NOME_COMPLETO": ""},
    ),
    "the current balance is printed, rounded": (
        Case(),
        {"VALOR_DIVIDA": Decimal("61000.01")},
    ),
    "a treated person": (
        Case(portfolio={"person_root": 12345}, notices_ncor={}),
        {"NUM_CPF": "00001234552", "HDG_APROX_AVAP": 1353.0, "JA_RECEBEU": 1},
    ),
    "bucket 0 is control": (
        Case(portfolio={"person_root": 3006}, notices_ncor={}),
        {"HDG_APROX_AVAP": 0.0, "JA_RECEBEU": 0},
    ),
}

JOINT_ACCOUNT_CASES = {
    "no history": (Case().and_also("account"), 2),
    "a dated verdict": (Case(cap_vq={}).and_also("account"), 1),
    "an undated verdict": (
        Case(cap_vq=[{}, {"load_date": None}]).and_also("account"),
        2,
    ),
}


def write_case_tables(data_dir, cases) -> str:
    tables = defaultdict(list)
    for case in cases:
        for table, rows in case.rows.items():
            tables[table] += rows
    return write_tables(data_dir, tables)


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    cases = [
        *INCLUDED_CASES.values(),
        *EXCLUDED_CASES.values(),
        *(case for case, _ in (OUTPUT_VALUE_CASES | JOINT_ACCOUNT_CASES).values()),
    ]
    audience = Campaign(
        Tables(spark, write_case_tables(tmp_path_factory.mktemp("cases"), cases))
    ).audience()
    assert audience.columns == list(VENDOR_LAYOUT)
    records_by_account = defaultdict(list)
    for record in audience.collect():
        records_by_account[record.DOCUMENTO_DE_ORIGEM].append(record)
    return records_by_account


@pytest.mark.parametrize("name", INCLUDED_CASES | EXCLUDED_CASES)
def test_audience_selection(records, name):
    case = (INCLUDED_CASES | EXCLUDED_CASES)[name]
    accounts = {row["account_no"] for row in case.rows["portfolio"]}
    selected_accounts = [account for account in accounts for _ in records[account]]
    assert selected_accounts == ([case.account] if name in INCLUDED_CASES else [])


@pytest.mark.parametrize("name", OUTPUT_VALUE_CASES)
def test_output_field_values(records, name):
    case, expected = OUTPUT_VALUE_CASES[name]
    assert [
        {field: record[field] for field in expected} for record in records[case.account]
    ] == [expected]


@pytest.mark.parametrize("name", JOINT_ACCOUNT_CASES)
def test_selected_holder_count_for_joint_accounts(records, name):
    case, expected_count = JOINT_ACCOUNT_CASES[name]
    assert len(records[case.account]) == expected_count


def test_eligibility_rules_use_custom_config(spark, tmp_path):
    portfolio_overrides = {
        "days_overdue": 30,
        "block_code": "H",
        "snapshot_day": 20260209,
        "franchise": "NOVA",
    }
    master_overrides = {"snapshot_day": "20260215"}
    at_minimum, below_minimum = (
        Case(
            portfolio=make_debt_overrides(
                10, channel=channel, product="LIMITE", **portfolio_overrides
            ),
            contracts=master_overrides,
            customers=master_overrides,
        )
        for channel in ("CH1", "CH2")
    )
    config = replace(
        DEFAULT,
        portfolio_snapshot=20260209,
        master_snapshot="20260215",
        min_days_overdue=30,
        block_codes=(),
        product_groups={"CARTAO": "CARTAO", "LIMITE": "OVERDRAFT"},
        minimum_balances=(
            MinimumBalance("NOVA", 10),
            MinimumBalance("NOVA", 11, ("CH2",)),
        ),
    )
    data_dir = write_case_tables(tmp_path, [at_minimum, below_minimum, Case()])
    eligible = eligible_contracts(spark, data_dir, config)
    assert collect_sorted_rows(eligible, "account_no", "product_group") == [
        (at_minimum.account, "OVERDRAFT")
    ]


def test_audience_is_unaffected_by_duplicates_and_row_order(spark, tmp_path):
    tables = generate_dirty_tables(seed=7)
    perturbed_tables = {name: rows[::-1] + rows[::2] for name, rows in tables.items()}
    expected, actual = (
        collect_sorted_rows(
            Campaign(Tables(spark, write_tables(tmp_path / name, rows))).audience()
        )
        for name, rows in (("plain", tables), ("jumbled", perturbed_tables))
    )
    assert expected and expected == actual
