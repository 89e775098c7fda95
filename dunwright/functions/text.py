"""Normalize names, phone numbers and email addresses for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no built-in Unicode decomposition, but it bundles ICU, which can be called in the JVM via reflection.
DECOMPOSE = ("com.ibm.icu.text.Normalizer", "decompose")


def phone_digits(phone: Column) -> Column:
    """Strip everything except ASCII digits from a phone number."""
    return F.regexp_replace(phone, "[^0-9]+", "")


def plain_email(email: Column) -> Column:
    """Trim and lowercase an email address."""
    return F.lower(F.trim(email))


def is_valid_phone(digits: Column) -> Column:
    """Check that a number normalized by `phone_digits` has 10 or 11 digits that are not all identical."""
    return F.length(digits).between(10, 11) & ~digits.rlike(r"^(.)\1*\z")


def is_valid_email(normalized_email: Column) -> Column:
    """Check that an address normalized by `plain_email` contains `@` and is not in the `.invalid` domain."""
    return normalized_email.contains("@") & ~normalized_email.endswith(".invalid")


def plain_name(name: Column) -> Column:
    """Normalize a name by removing accents, uppercasing, and collapsing and trimming whitespace."""
    decomposed = F.when(
        name.isNotNull(), F.reflect(*map(F.lit, DECOMPOSE), name, F.lit(False))
    )
    unaccented = F.regexp_replace(decomposed, r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(unaccented), r"[ \t\r\n]+", " "))
