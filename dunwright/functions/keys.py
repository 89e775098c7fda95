"""Conversions between the account key formats used by the source systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import integer_divide


def contract_key(
    account_no: Column, product: Column, config: CampaignConfig = DEFAULT
) -> Column:
    """Build an account's join key for the notice feeds. Card account numbers are scaled up; overflow yields null."""
    scaled = F.try_multiply(account_no, F.lit(config.contract_scale))
    return F.when(product == config.card_product, scaled).otherwise(account_no)


def account_of_contract(
    contract_no: Column, config: CampaignConfig = DEFAULT
) -> Column:
    """Extract the account number from a full contract number."""
    return integer_divide(contract_no, config.contract_scale)


def accounts_of_key(key: Column, config: CampaignConfig = DEFAULT) -> Column:
    """Return the one or two candidate account numbers for a notice key whose product is unknown."""
    return F.array_compact(
        F.array(
            key,
            F.when(key % config.contract_scale == 0, account_of_contract(key, config)),
        )
    )
