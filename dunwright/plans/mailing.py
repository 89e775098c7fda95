"""Export an audience's cohorts and record the mailed accounts in the suppression list."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.cohorts import TREATMENT, cohort_name
from dunwright.functions.ordering import ascending
from dunwright.operators.upserts import append_new
from dunwright.plans.campaign import Campaign
from dunwright.session import create_scratch_dir
from dunwright.sources.formats import FileFormat, delimited_text
from dunwright.sources.schemas import InputError
from dunwright.sources.store import StoredTable
from dunwright.sources.tables import Tables

log = logging.getLogger(__name__)


def open_cohort_export(spark: SparkSession, path: str) -> StoredTable:
    """An exported audience: a `cohort=treatment` folder for the vendor and a `cohort=control` folder to keep."""
    return StoredTable(spark, path, partition_by="cohort")


def export_cohorts(
    audience: DataFrame, path: str, config: CampaignConfig = DEFAULT
) -> StoredTable:
    """Write both cohorts in one pass and commit them atomically, overwriting any previous export.

    The files contain only the vendor's columns. An empty cohort has no partition directory. The settings used
    to select the audience are committed as the table's progress metadata.
    """
    export = open_cohort_export(audience.sparkSession, path)
    export.replace(
        audience.withColumn("cohort", cohort_name(F.col("JA_RECEBEU"))),
        config.as_settings(),
    )
    return export


def load_cohorts(
    tables: Tables, config: CampaignConfig = DEFAULT, path: str | None = None
) -> tuple[DataFrame, CampaignConfig]:
    """Return the export at `path`, and `config` with the effective mailing date.

    The date stored with the export applies unless `config` sets a non-default date, e.g. for a delayed mailing.
    If no path is given, the audience is selected and exported to a scratch directory.
    """
    if not path:
        audience = Campaign(tables, config).audience()
        return (
            export_cohorts(
                audience, create_scratch_dir(tables.spark, "cohorts"), config
            ).read(),
            config,
        )
    export = open_cohort_export(tables.spark, path)
    if not export.exists():
        raise InputError(f"There is no finished export at {path}.")
    planned_date = CampaignConfig.from_settings(export.progress() or {}).mailing_date
    if config.mailing_date in (planned_date, DEFAULT.mailing_date):
        return export.read(), replace(config, mailing_date=planned_date)
    log.warning(
        "The export at %s was made for a mailing on %s, not %s.",
        path,
        planned_date,
        config.mailing_date,
    )
    return export.read(), config


def write_vendor_text(
    cohorts: DataFrame, path: str, file_format: FileFormat | None = None
) -> StoredTable:
    """Write an export's treatment cohort as delimited text, for vendors that cannot read Parquet."""
    export = StoredTable(
        cohorts.sparkSession, path, file_format=file_format or delimited_text()
    )
    export.replace(cohorts.filter(F.col("cohort") == TREATMENT).drop("cohort"))
    return export


def record_mailing(
    audience: DataFrame,
    sent_letters: DataFrame,
    path: str,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Add the treated accounts to the suppression list at `path`, and return the stored list.

    The list first takes up what `sent_letters` has and it lacks. Every entry keeps the earliest date that it has
    ever been given, so recording a mailing again changes nothing. `added` marks the entries of this mailing.
    """
    target = StoredTable(
        audience.sparkSession,
        path,
        keys=["document_no"],
        order=[ascending("sent_date")],
    )
    sent_by_document = sent_letters.filter("document_no IS NOT NULL").groupBy(
        "document_no"
    )
    mailed = audience.filter("JA_RECEBEU = 1").select(
        F.col("DOCUMENTO_DE_ORIGEM").cast("string").alias("document_no"),
        F.lit(config.mailing_date).alias("sent_date"),
        F.lit(True).alias("added"),
    )
    for entries in (
        sent_by_document.agg(
            F.min("sent_date").alias("sent_date"), F.lit(False).alias("added")
        ),
        mailed,
    ):
        append_new(target, entries, ["document_no", "sent_date"])
    return target.read().withColumn(
        "added", F.col("added") & (F.col("sent_date") == config.mailing_date)
    )
