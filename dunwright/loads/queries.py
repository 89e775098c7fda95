"""Entry points for the load jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.loads.caps import (
    get_applied_batches,
    open_verdict_table,
    upsert_verdicts,
)
from dunwright.loads.contracts import merge_contract_snapshots
from dunwright.loads.notices import load_actioned_notices, load_ncor_feed
from dunwright.loads.portfolio import load_portfolio
from dunwright.loads.typed import load_all_deliveries, load_delivery
from dunwright.session import create_scratch_dir
from dunwright.sources.files import Folder
from dunwright.sources.formats import delimited_text
from dunwright.sources.tables import Source, read_table, resolve_tables


def ncor_feed_load(
    spark: SparkSession,
    landing: str,
    output: str,
    config: CampaignConfig = DEFAULT,
    separator: str = ";",
) -> DataFrame:
    """Incrementally load the NCOR notice feed's text files, quarantining header lines and invalid rows.

    Returns the stored notices, deduplicated and with the key parsed into the integer `contract_id`. Previously
    loaded files are skipped. Notices from the cooldown month are deferred until the first load after it changes.
    """
    return load_ncor_feed(spark, landing, output, config, delimited_text(separator))


def cap_current_upsert(
    spark: SparkSession, landing: str, output: str, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Upsert pending batches into the table of current interest-cap verdicts.

    Each batch is a uniquely named directory of Parquet files under `landing`. Batches may arrive out of order.
    Directories starting with `_` or `.` are treated as still being copied and are skipped.
    """
    verdict_table = open_verdict_table(spark, output)
    pending = sorted(
        set(Folder(spark, landing).names("[!_.]*"))
        - set(get_applied_batches(verdict_table))
    )
    return upsert_verdicts(
        verdict_table,
        {name: spark.read.parquet(f"{landing}/{name}") for name in pending},
        config,
    )


def actioned_notices(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the sent notices from the BPF feed, parsing their keys as integers.

    An unparseable key becomes null and flags its row as `malformed`. With `strict`, it fails the load.
    """
    feed_df = read_table(spark, source, "notices_bpf")
    return load_actioned_notices(
        feed_df, output or create_scratch_dir(spark, "notices"), config, strict
    )


def portfolio_snapshot_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: int | None = None,
) -> DataFrame:
    """Load the portfolio into a table partitioned by snapshot day and return daily control totals.

    Partitioning lets a campaign read one day without scanning the full history. Reloading a day overwrites only
    that partition. The number of rows read must equal the sum of duplicate, rejected and loaded rows. Rows with a
    null snapshot day are quarantined and counted regardless of `since`.
    """
    extract_df = read_table(spark, source, "portfolio")
    if since is not None:
        extract_df = extract_df.filter(
            (F.col("snapshot_day") >= since) | F.isnull("snapshot_day")
        )
    return load_portfolio(extract_df, output or create_scratch_dir(spark, "portfolio"))


def contract_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 contract history, merging any backlog of earlier snapshots before the latest one.

    Each row records a contract's holder, litigation status and write-off status from `valid_from` (inclusive) to
    `valid_to` (exclusive). This supports point-in-time queries without retaining every snapshot.
    """
    contracts_df = read_table(spark, source, "contracts")
    output = output or create_scratch_dir(spark, "contract-history")
    latest_day = contracts_df.agg(F.max("snapshot_day")).first()[0]
    merge_contract_snapshots(
        contracts_df.filter(F.col("snapshot_day") < F.lit(latest_day)), output
    )
    return merge_contract_snapshots(
        contracts_df.filter(F.col("snapshot_day") == F.lit(latest_day)), output
    )


def strict_typed_load(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = DEFAULT,
    output: str | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Parse numeric string columns and write typed tables, rejecting any delivery with an unparseable value.

    A delivery is one master table snapshot, one month of the BPF notice feed, or the entire phones table. Returns
    one row per delivery, with a `checksum` of the stored data. Pass a (table, delivery) pair as `only` to load a
    single delivery and raise an error if it is rejected.
    """
    tables = resolve_tables(spark, source)
    output = output or create_scratch_dir(spark, "typed")
    if only is None:
        return load_all_deliveries(tables, output, config)
    table, delivery = only
    return load_delivery(tables[table], table, delivery, output, config)
