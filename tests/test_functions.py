"""Tests for column expressions against known values and pure-Python equivalents. All IDs and names are synthetic."""

import hashlib
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunwright.functions import cohorts, dates, keys, numbers, tax_ids, text
from dunwright.session import create_small_dataframe
from tests.building import parse_utc_timestamp


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of `expected` to its value."""

    def check_values(expression, data_type: str, expected: dict) -> None:
        input_df = create_small_dataframe(
            spark, enumerate(expected), f"place int, value {data_type}"
        )
        results = dict(input_df.select("place", expression(F.col("value"))).collect())
        assert {
            value: results[index] for index, value in enumerate(expected)
        } == expected

    return check_values


def test_parses_integer_strings(check):
    valid = {
        " 007 ": 7,
        "+7": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid = [
        None,
        "",
        " ",
        "7.0",
        "1e3",
        "7\n",
        "\t7",
        "1 000",
        "- 7",
        "\u0663",
        str(2**63),
        "7L",
    ]
    check(numbers.read_integer, "string", valid | dict.fromkeys(invalid))


def test_parses_decimal_strings(check):
    valid = {"10": 10.0, " -9.50 ": -9.5, "9" * 30: 1e30}
    check(
        numbers.read_decimal,
        "string",
        valid | dict.fromkeys(["7,5", "5.", ".5", "1e2", "NaN", "", None]),
    )


def test_money_is_rounded_half_up(check):
    rounded = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.0049": "1.00",
        "99999999999999.9999": "100000000000000.00",
    }
    check(
        numbers.to_cents,
        "decimal(18,4)",
        {Decimal(amount): Decimal(expected) for amount, expected in rounded.items()},
    )


def test_account_of_contract_truncates_toward_zero(check):
    check(
        keys.account_of_contract,
        "bigint",
        {70003: 7, 9999: 0, -19999: -1, 2**63 - 1: 922337203685477},
    )


def test_only_card_keys_are_scaled(check):
    check(
        lambda account: keys.contract_key(account, F.lit("CARTAO")),
        "bigint",
        {7: 70000, 2**62: None},
    )
    check(
        lambda product: keys.contract_key(F.lit(7), product),
        "string",
        {"cartao": 7, "COMPOSICAO": 7, None: 7},
    )
    check(keys.accounts_of_key, "bigint", {70000: [70000, 7], 70001: [70001], None: []})


def test_check_digits_of_known_roots(check):
    expected = {
        111444777: "11144477735",
        123456789: "12345678909",
        1234567890: "12345678909",
        14: "00000001406",
        0: "00000000000",
        -1: None,
        None: None,
    }
    check(
        lambda root: tax_ids.complete_tax_id(tax_ids.pad_root(root)), "bigint", expected
    )


def test_check_digits_of_random_roots(check):
    def append_check_digits(digits: str) -> str:
        while len(digits) < 11:
            remainder = (
                sum(
                    int(digit) * (len(digits) + 1 - index)
                    for index, digit in enumerate(digits)
                )
                % 11
            )
            digits += str(0 if remainder < 2 else 11 - remainder)
        return digits

    roots = [f"{root:09d}" for root in random.Random(0).sample(range(10**9), 500)]
    check(
        tax_ids.complete_tax_id,
        "string",
        {root: append_check_digits(root) for root in roots},
    )


def test_tax_id_normalisation_and_root_extraction(check):
    check(
        tax_ids.normal_tax_id,
        "string",
        {"111.444.777-35": "11144477735", "1406": "00000001406", "1" * 12: None},
    )
    check(tax_ids.root_of_tax_id, "string", {"1406": 14, "-": None, "cpf": None})
    check(
        tax_ids.leading_root,
        "string",
        {"00000001406": 14, "1406": 1406, "111.444.777-35": None},
    )


def test_hash_buckets_of_known_roots(check):
    buckets = {3006: 0, 3895: 1, 917: 2000, 13126: 2001, 123456789: 3245, None: None}
    check(
        lambda root: cohorts.hash_bucket(root, F.lit("campaign_a")), "bigint", buckets
    )
    check(cohorts.treated_flag, "int", {0: 0, 1: 1, 2000: 1, 2001: 0})


def test_hash_bucket_encodes_salt_as_utf8(check):
    buckets = {
        root: int(hashlib.md5(f"{root}ação".encode()).hexdigest()[-8:], 16) % 10000
        for root in range(-5, 50)
    }
    check(lambda root: cohorts.hash_bucket(root, F.lit("ação")), "bigint", buckets)


def test_parses_yyyymmdd_integers_as_dates(check):
    invalid = dict.fromkeys(
        [20250229, 20261301, 20260100, 20260132, 260109, 0, -20260109, 2**31 - 1, None]
    )
    check(
        dates.date_of_day,
        "int",
        {20240229: date(2024, 2, 29), 20261231: date(2026, 12, 31), **invalid},
    )


def test_converts_timestamps_to_utc_dates(check):
    expected = {
        "2026-01-16T00:00": "2026-01-16",
        "2026-01-15T23:59:59.999999": "2026-01-15",
        "1969-12-31T12": "1969-12-31",
    }
    check(
        dates.utc_date,
        "timestamp",
        {
            parse_utc_timestamp(ts): date.fromisoformat(day)
            for ts, day in expected.items()
        },
    )


def test_normalises_name_case_accents_and_whitespace(check):
    expected = {
        " João\t\r\nda  Conceição ": "JOAO DA CONCEICAO",
        "JOA\u0303O": "JOAO",
        "\u0303 ": "",
        None: None,
    }
    check(text.plain_name, "string", expected)


def test_placeholder_and_malformed_contacts_are_invalid(check):
    phones = {
        "(11) 9000-0001": True,
        "00000000000": False,
        "123456789": False,
        "119000000012": False,
    }
    check(lambda phone: text.is_valid_phone(text.phone_digits(phone)), "string", phones)
    emails = {
        " A@Example.test ": True,
        "none@list.INVALID ": False,
        "no-at-sign": False,
    }
    check(lambda email: text.is_valid_email(text.plain_email(email)), "string", emails)
