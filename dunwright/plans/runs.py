"""Run the campaign once for every row of the parameter table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.operators.keyed import lookup
from dunwright.operators.suppression import exclude_mailed_accounts
from dunwright.plans.campaign import CAMPAIGN_TABLES, Campaign, Lookups
from dunwright.session import collect_small, run_in_parallel, create_small_dataframe
from dunwright.sources.schemas import InputError
from dunwright.sources.store import StoredTable
from dunwright.sources.tables import Tables

MAX_RUNS = 10_000

RUN_SCHEMA = "run_id bigint, person_root bigint, account_no bigint, debt decimal(18,2), bucket int, treated int"


def load_run_configs(
    campaign_runs: DataFrame, base_config: CampaignConfig = DEFAULT
) -> dict[int, CampaignConfig]:
    """Return each run's config, ordered by `run_id`. Settings not in the table come from `base_config`."""
    configs = {}
    for row in collect_small(campaign_runs, "campaign runs", MAX_RUNS):
        parameters = row.asDict()
        run_id = parameters.pop("run_id")
        if None in (run_id, *parameters.values()) or run_id in configs:
            raise InputError(f"Run {run_id} lacks a parameter or is listed twice.")
        configs[run_id] = replace(base_config, **parameters)
    return dict(sorted(configs.items()))


def collect_salts(campaign_runs: DataFrame) -> list[str]:
    """Return the distinct salts across all runs, sorted."""
    return sorted({config.salt for config in load_run_configs(campaign_runs).values()})


def backfill(
    tables: Tables,
    output: str,
    base_config: CampaignConfig = DEFAULT,
    redo: Collection[int] = (),
    max_workers: int = 4,
) -> dict[int, StoredTable]:
    """Write the members of every run that has not completed with its current settings, or is listed in `redo`.

    Each run writes its own table under `output` and records its settings in the commit.
    Runs are independent, so they execute concurrently. The contact and cap lookups are
    materialized once and shared between them.
    """
    spark = tables.spark
    configs = load_run_configs(tables["campaign_runs"], base_config)
    run_tables = {
        run_id: StoredTable(spark, f"{output}/run-{run_id}") for run_id in configs
    }
    completed = {
        run_id
        for run_id, config in configs.items()
        if run_tables[run_id].progress() == config.as_settings()
    }
    pending = [
        run_id for run_id in configs if run_id in redo or run_id not in completed
    ]
    if pending:
        tables.open(CAMPAIGN_TABLES)
    lookups = (
        Lookups.of(tables, base_config).materialized() if len(pending) > 1 else None
    )

    def run_campaign(run_id: int) -> None:
        config = configs[run_id]
        members = Campaign(tables, config, lookups).members()
        run_tables[run_id].replace(
            members.select(F.lit(run_id).cast("long").alias("run_id"), "*"),
            config.as_settings(),
        )

    run_in_parallel(spark, run_campaign, pending, max_workers)
    return run_tables


def run_waves(
    tables: Tables,
    output: str,
    base_config: CampaignConfig = DEFAULT,
    mailing_dates: Mapping[int, date] | None = None,
) -> dict[int, StoredTable]:
    """Write the members of every run, suppressing accounts treated in an earlier run.

    Suppression is the last step of a run and never changes which debt is chosen for a person. The expensive
    work therefore runs as a regular backfill, and only suppression is sequential. The suppression list's commit
    records the last completed run, and a restart resumes after it.

    Each run's sent date comes from `mailing_dates`. Runs without an entry use the same offset between master
    snapshot and mailing date as `base_config`.
    """
    spark = tables.spark
    configs = load_run_configs(tables["campaign_runs"], base_config)
    suppression_list = StoredTable(spark, f"{output}/suppression_list")
    if not suppression_list.exists():
        entries = tables["sent_letters"].filter("document_no IS NOT NULL").distinct()
        suppression_list.replace(
            entries.selectExpr(
                "*", "bigint(NULL) AS person_root", "bigint(NULL) AS run_id"
            )
        )

    wave_tables = {}
    for run_id, run_table in backfill(
        tables, f"{output}/selected", base_config
    ).items():
        wave_table = wave_tables[run_id] = StoredTable(
            spark, f"{output}/waves/run-{run_id}"
        )
        last_run_id = suppression_list.progress()
        if last_run_id is None or run_id > last_run_id:
            sent_date = (mailing_dates or {}).get(run_id) or _derive_mailing_date(
                run_id, configs[run_id], base_config
            )
            wave_table.replace(
                _build_next_wave(run_table.read(), suppression_list.read())
            )
            entry_exprs = [
                "string(account_no) AS document_no",
                f"DATE '{sent_date}' AS sent_date",
                "person_root",
                "run_id",
            ]
            suppression_list.append(
                wave_table.read().filter("treated = 1").selectExpr(*entry_exprs), run_id
            )
        elif not wave_table.exists():
            raise InputError(
                f"Run {run_id} cannot be added, because the later run {last_run_id} has been mailed."
            )
    return wave_tables


def _derive_mailing_date(
    run_id: int, run_config: CampaignConfig, base_config: CampaignConfig
) -> date:
    try:
        return base_config.mailing_date + (
            date.fromisoformat(run_config.master_snapshot)
            - date.fromisoformat(base_config.master_snapshot)
        )
    except ValueError as exc:
        raise InputError(
            f"Run {run_id} needs a mailing date, as a master snapshot is not a date."
        ) from exc


def _build_next_wave(members: DataFrame, suppression_list: DataFrame) -> DataFrame:
    prior_mailings = suppression_list.filter("run_id IS NOT NULL")
    letter_counts = prior_mailings.groupBy("person_root").agg(
        F.count("*").cast("int").alias("earlier_letters")
    )
    wave = lookup(
        exclude_mailed_accounts(members, prior_mailings), letter_counts, ["person_root"]
    )
    return wave.withColumn("earlier_letters", F.coalesce("earlier_letters", F.lit(0)))


def read_run_members(
    spark: SparkSession, run_tables: dict[int, StoredTable], schema: str = RUN_SCHEMA
) -> DataFrame:
    """Read the stored members of all runs in a single scan, selecting the columns in `schema`."""
    empty_df = create_small_dataframe(spark, [], schema)
    paths = [path for table in run_tables.values() for path in table.folders()]
    if not paths:
        return empty_df
    return (
        spark.read.parquet(*paths)
        .withColumnRenamed("current_balance", "debt")
        .select(*empty_df.columns)
    )
