"""Entry points for the input data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.plans.campaign import Campaign
from dunwright.quality import drift, identity, links, numbers, preflight, snapshots
from dunwright.session import create_scratch_dir
from dunwright.sources.tables import Source, read_table, read_tables, resolve_tables


def numeric_text_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count and quarantine string values that should be numeric but cannot be parsed.

    Unparseable values never match in a join, so a broken feed would silently shrink the audience. Returns one row
    per checked column, with its most frequent invalid value.
    """
    return numbers.validate_numeric_text(
        resolve_tables(spark, source), output or create_scratch_dir(spark, "quarantine")
    )


def snapshot_readiness(spark: SparkSession, source: Source) -> DataFrame:
    """Check the existence, row count and freshness of each run's pinned snapshots.

    Snapshots are pinned manually, and a wrong date produces an empty audience instead of an error. Returns one row
    per run and table, with the verdict `missing`, `stale` or `current`.
    """
    campaign_runs, *snapshot_dfs = read_tables(
        spark, source, "campaign_runs", *snapshots.SNAPSHOT_CONFIG_FIELDS
    )
    return snapshots.check_snapshot_readiness(
        campaign_runs,
        dict(zip(snapshots.SNAPSHOT_CONFIG_FIELDS, snapshot_dfs, strict=True)),
    )


def tax_id_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize the full tax IDs in the feeds and verify their check digits.

    Returns one row per table and raw ID value, with the verdict `valid`, `wrong_digits` or `malformed`.
    """
    notices_ncor, cap_npc = read_tables(spark, source, "notices_ncor", "cap_npc")
    return identity.validate_tax_ids({"notices_ncor": notices_ncor, "cap_npc": cap_npc})


def join_key_coverage(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Compute key coverage and fan-out for each join between the campaign's tables.

    A low `matched_keys` count suggests a changed key format, and a high `max_fanout` suggests a placeholder key.
    """
    return links.compute_join_key_coverage(resolve_tables(spark, source), config)


def balance_reconciliation(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Reconcile the balance used to rank each account with the balance its letter would show.

    The balances come from different systems. Returns one row per account and product, indicating whether they
    `agree` within 5%, `differ`, are `unknown`, or exist on one side only.
    """
    return links.reconcile_balances(
        *read_tables(spark, source, "portfolio", "contracts"), config
    )


def notice_identity_mismatch(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Find notices that match a contract but identify a different taxpayer.

    The text feed is joined on the contract key only, so a letter could show the wrong person's name. Returns one
    row per contract and tax ID root on the notice.
    """
    return identity.find_notice_identity_mismatches(
        *read_tables(spark, source, "notices_ncor", "portfolio"), config
    )


def mailing_preflight(
    spark: SparkSession, source: Source, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Find audience members whose record has a placeholder, a missing value or evidence of an earlier letter.

    Returns one row per person and `problem`, for review before the files are sent to the vendor.
    """
    tables = resolve_tables(spark, source)
    return preflight.validate_mailing_records(
        Campaign(tables, config).members(), tables["sent_letters"]
    )


def notice_name_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the names that the two notice feeds report for the same contract.

    A letter may use either name, so a low `similarity` should be reviewed. Case, accents and whitespace are ignored.
    """
    return identity.compare_notice_names(
        *read_tables(spark, source, "notices_bpf", "notices_ncor")
    )


def portfolio_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the distribution drift of each eligibility column since the previous snapshot.

    A recoded label or a rescaled balance silently changes the audience. Review any `stability_index` above about
    0.1, as well as `unseen_rows`, which have values absent from the previous snapshot.
    """
    return drift.compute_portfolio_drift(read_table(spark, source, "portfolio"))
