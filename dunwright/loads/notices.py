"""Loaders for the two notice feeds."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.numbers import read_integer
from dunwright.operators.notices import (
    NCOR_HEADER,
    get_actioned_notices,
    filter_sent_notices,
)
from dunwright.operators.upserts import append_new
from dunwright.quality.numbers import require_parseable
from dunwright.session import collect_small, materialize, create_small_dataframe
from dunwright.sources.files import Folder
from dunwright.sources.formats import FileFormat, delimited_text
from dunwright.sources.schemas import SCHEMAS, TEXT, InputError, enforce_schema
from dunwright.sources.store import StoredTable, overwrite_table

NCOR_COLUMNS = SCHEMAS["notices_ncor"].names


def read_ncor_feed(
    spark: SparkSession, paths: Sequence[str], file_format: FileFormat | None = None
) -> DataFrame:
    """Read NCOR text files, preserving the raw text of corrupt records in `broken_line`.

    Headers are read as data because concatenated files may contain them at any position, or not at all.
    """
    schema = StructType([*SCHEMAS["notices_ncor"], StructField("broken_line", TEXT)])
    if not paths:
        return create_small_dataframe(spark, [], schema)
    reader = (file_format or delimited_text()).reader(spark, schema)
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    return reader.options(header=False, columnNameOfCorruptRecord="broken_line").load(
        escaped_paths
    )


def load_ncor_feed(
    spark: SparkSession,
    landing: str,
    output: str,
    config: CampaignConfig = DEFAULT,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Append valid notices from new files in `landing` to `<output>/notices` and return that table.

    Rejected rows go to `<output>/set_aside` with a reason. Both tables are partitioned by month and skip existing
    rows, so input files may overlap. File names and sizes are checkpointed in the same commit as the notices, and a
    file is reprocessed only if its size changes. When the cooldown month changes, rows deferred for the previous
    cooldown month are reprocessed.
    """
    notices, quarantine = (
        StoredTable(spark, f"{output}/{name}", "notice_month")
        for name in ("notices", "set_aside")
    )
    checkpoint = notices.progress() or {
        "files": {},
        "cooldown_month": config.cooldown_month,
    }
    folder = Folder(spark, landing)
    if not folder.has(""):
        raise InputError(f"There is no folder {landing}.")
    file_sizes = folder.file_sizes("[!_.]*")
    new_paths = [
        f"{folder.path}/{name}"
        for name, size in file_sizes.items()
        if checkpoint["files"].get(name) != size
    ]
    raw_df = read_ncor_feed(spark, new_paths, file_format)
    if checkpoint["cooldown_month"] != config.cooldown_month:
        raw_df = raw_df.union(
            quarantine.read([checkpoint["cooldown_month"]])
            .filter("reason = 'cooldown'")
            .drop("reason")
        )
    elif notices.exists() and not new_paths:
        return notices.read()

    product = F.col("product_code")
    month = F.col("notice_month")
    reject_reason = (
        F.when(product == NCOR_HEADER, "header_line")
        .when(F.col("broken_line").isNotNull(), "broken_line")
        .when(product.isNull(), "no_product")
        .when(month.isNull(), "no_month")
        .when(month == config.cooldown_month, "cooldown")
    )
    classified_df = materialize(
        raw_df.withColumn("reason", reject_reason), "notice-feed"
    )
    months = [
        row[0]
        for row in collect_small(
            classified_df.select(month).distinct(), "notice months"
        )
    ]
    append_new(
        quarantine,
        classified_df.filter("reason IS NOT NULL"),
        classified_df.columns,
        months,
    )

    contract_id = read_integer(F.col("contract_key")).alias("contract_id")
    valid_df = classified_df.filter("reason IS NULL").select(*NCOR_COLUMNS, contract_id)
    append_new(
        notices,
        valid_df,
        NCOR_COLUMNS,
        months,
        {"files": file_sizes, "cooldown_month": config.cooldown_month},
    )
    return notices.read()


def load_actioned_notices(
    bpf_df: DataFrame,
    output: str,
    config: CampaignConfig = DEFAULT,
    strict: bool = False,
) -> DataFrame:
    """Overwrite `output` with the sent notices from the BPF feed, parsing their keys as integers.

    With `strict`, an unparseable key in a sent notice fails the load before anything is written.
    """
    feed_df = enforce_schema(bpf_df, "notices_bpf")
    if strict:
        require_parseable({"notices_bpf": filter_sent_notices(feed_df, config)})
    return overwrite_table(get_actioned_notices(feed_df, config), output)
