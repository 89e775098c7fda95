"""Preflight validation of the audience before it is sent to the mailing vendor.

The campaign's rules treat every non-null value as valid, so placeholder IDs, phone numbers and email
addresses can get through. This check is read-only; it reports the records that need manual review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.functions.tax_ids import PLACEHOLDER_ROOT, ROOT_DIGITS
from dunwright.functions.text import (
    is_valid_email,
    is_valid_phone,
    phone_digits,
    plain_email,
)
from dunwright.operators.keyed import lookup
from dunwright.operators.suppression import get_listed_accounts


def validate_mailing_records(
    members_df: DataFrame, sent_letters_df: DataFrame
) -> DataFrame:
    """Return one row per selected person and failed check (`problem`) on their mailing record."""
    root = F.col("person_root")
    has_valid_phone = is_valid_phone(phone_digits(F.col("phone")))
    has_valid_email = is_valid_email(plain_email(F.col("email")))
    pass_conditions = {
        "placeholder_id": root != PLACEHOLDER_ROOT,
        "id_was_cut": root < 10**ROOT_DIGITS,
        "no_name": F.trim(F.coalesce("bpf_name", "ncor_name")) != "",
        "unusable_phone": F.isnull("phone") | has_valid_phone,
        "unusable_email": F.isnull("email") | has_valid_email,
        "no_real_contact": has_valid_phone | has_valid_email,
        "nothing_owed": F.col("current_balance") > 0,
        "no_overdue_date": F.col("last_overdue_date").isNotNull(),
        "mailed_under_padded_number": F.col("exact").isNull(),
    }
    failed_checks = F.array(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in pass_conditions.items()
        )
    )
    return (
        lookup(members_df, get_listed_accounts(sent_letters_df), ["account_no"])
        .select(
            "person_root",
            "account_no",
            "treated",
            F.explode(failed_checks).alias("problem"),
        )
        .filter("problem IS NOT NULL")
    )
