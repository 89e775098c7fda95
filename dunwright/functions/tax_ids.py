"""Brazilian personal taxpayer ids (CPF): a nine-digit root and two modulo-11 check digits."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunwright.functions.numbers import integer_divide, read_integer

ROOT_DIGITS = 9
ID_DIGITS = 11

# Sentinel root used by source systems for unidentified holders.
PLACEHOLDER_ROOT = 999_999_999


def pad_root(root: Column) -> Column:
    """Zero-pad a root to nine digits. Longer roots are truncated and negative roots yield null."""
    return F.when(root >= 0, F.lpad(root.cast("string"), ROOT_DIGITS, "0"))


def complete_tax_id(nine_digits: Column) -> Column:
    """Append the two check digits to a padded root."""
    root = nine_digits.cast("long")
    digits = [
        integer_divide(root, 10**position) % 10 for position in range(ROOT_DIGITS)
    ]
    first_check_digit = _check_digit(digits)
    second_check_digit = _check_digit([first_check_digit, *digits])
    return F.concat(
        nine_digits, first_check_digit.cast("string"), second_check_digit.cast("string")
    )


def _check_digit(digits_from_right: list[Column]) -> Column:
    weighted_sum = reduce(
        operator.add,
        (digit * weight for weight, digit in enumerate(digits_from_right, start=2)),
    )
    return weighted_sum * 10 % 11 % 10


def normal_tax_id(text: Column) -> Column:
    """Normalize a full tax id by stripping separators and restoring leading zeros. Malformed ids yield null."""
    stripped = F.translate(text, ".- ", "")
    return F.when(
        stripped.rlike(rf"^[0-9]{{1,{ID_DIGITS}}}\z"), F.lpad(stripped, ID_DIGITS, "0")
    )


def root_of_tax_id(text: Column) -> Column:
    """Normalize a full tax id and extract its root."""
    return integer_divide(normal_tax_id(text).cast("long"), 100)


def leading_root(text: Column) -> Column:
    """Parse the first nine characters of a tax id as an integer, without normalizing it.

    This is the join key between the person-level cap history and the portfolio, so an id that has lost its
    leading zeros maps to a different root.
    """
    return read_integer(F.substring(text, 1, ROOT_DIGITS))
