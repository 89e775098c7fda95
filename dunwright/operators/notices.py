"""Match debts to the BPF and NCOR feeds of out-of-court notices. A letter requires a prior notice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import flag, read_integer
from dunwright.operators.eligibility import apply_waiver
from dunwright.operators.keyed import lookup, lookup_all

# The product column's header in the NCOR text feed, used to detect header lines loaded as data rows.
NCOR_HEADER = "codigoproduto"

BPF_NUMERIC_COLUMNS = ("contract_key", "product_code", "person_root")
BPF_KEY = ("person_root", "contract_key")
NCOR_KEY = ("contract_key",)


def drop_header_rows(ncor: DataFrame) -> DataFrame:
    """Drop header rows and rows with a null product code from the NCOR feed."""
    return ncor.filter(F.col("product_code") != NCOR_HEADER)


def filter_outside_cooldown(
    ncor: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Drop notices with a null month or from the cooldown month, which is too recent for a follow-up letter."""
    return ncor.filter(
        apply_waiver("cooldown", F.col("notice_month") != config.cooldown_month, config)
    )


def filter_sent_notices(bpf: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Keep BPF notices that were sent in or after the month `config.notices_since`."""
    return bpf.filter(
        (F.col("actioned") == 1) & (F.col("notice_month") >= config.notices_since)
    )


def get_actioned_notices(bpf: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Return sent notices with keys parsed as integers. `malformed` flags a non-null key that failed to parse."""
    parsed_columns = {name: read_integer(F.col(name)) for name in BPF_NUMERIC_COLUMNS}
    parse_failures = [
        F.col(name).isNotNull() & parsed.isNull()
        for name, parsed in parsed_columns.items()
    ]
    return filter_sent_notices(bpf, config).select(
        *(parsed.alias(name) for name, parsed in parsed_columns.items()),
        "debtor_name",
        "notice_month",
        F.greatest(*parse_failures).alias("malformed"),
    )


def get_bpf_names(bpf: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Return the debtor name on each qualifying BPF notice. The join key is person and contract."""
    keys = [read_integer(F.col(name)).alias(name) for name in BPF_KEY]
    return filter_sent_notices(bpf, config).select(
        *keys, F.col("debtor_name").alias("bpf_name"), F.lit(1).alias("in_bpf")
    )


def get_ncor_names(ncor: DataFrame, config: CampaignConfig = DEFAULT) -> DataFrame:
    """Return the debtor name on each qualifying NCOR notice. The join key is the contract, regardless of person."""
    keys = [read_integer(F.col(name)).alias(name) for name in NCOR_KEY]
    valid_notices = filter_outside_cooldown(drop_header_rows(ncor), config)
    return valid_notices.select(
        *keys, F.col("debtor_name").alias("ncor_name"), F.lit(1).alias("in_ncor")
    )


def with_bpf_notice(
    holdings: DataFrame, bpf: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Add `in_bpf` (1 if matched, otherwise null) and the lexicographically smallest matching BPF name.

    `holdings` must be deduplicated, so that each person and contract has at most one row per product and no key is hot.
    """
    return holdings.join(
        _get_min_names(get_bpf_names(bpf, config), BPF_KEY), list(BPF_KEY), "left"
    )


def with_ncor_notice(
    debts: DataFrame, ncor: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Add `in_ncor` (1 if matched, otherwise null) and the lexicographically smallest matching NCOR name."""
    return lookup(
        debts, _get_min_names(get_ncor_names(ncor, config), NCOR_KEY), NCOR_KEY
    )


def _get_min_names(names: DataFrame, keys: Sequence[str]) -> DataFrame:
    return names.groupBy(*keys).agg(
        *(F.min(column).alias(column) for column in names.columns if column not in keys)
    )


def with_every_name(
    debts: DataFrame, names: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per debt and distinct matching name. Unmatched debts get one row with a null name."""
    return lookup_all(debts, names.distinct(), keys, use_all_tasks=False)


def with_notified(debts: DataFrame) -> DataFrame:
    """Add `notified` to debts already joined to both feeds: 1 if either feed matched, otherwise 0."""
    return debts.withColumn("notified", flag(F.expr("in_bpf = 1 OR in_ncor = 1")))
