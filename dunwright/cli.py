"""Command-line interface. Each job is exposed as a subcommand, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dunwright.config import CampaignConfig
from dunwright.loads import queries as loads
from dunwright.measurement import queries as measurement
from dunwright.models import queries as models
from dunwright.plans import queries as plans
from dunwright.plans import steps
from dunwright.quality import queries as quality
from dunwright.reports import queries as reports
from dunwright.session import build_session
from dunwright.sketches import queries as sketches
from dunwright.sources.schemas import SCHEMAS, InputError
from dunwright.sources.store import overwrite_table
from dunwright.sources.tables import Tables
from dunwright.streaming import queries as streaming

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    plans,
    loads,
    quality,
    reports,
    measurement,
    sketches,
    models,
    streaming,
    steps,
)


def _dated_run(text: str) -> tuple[int, date]:
    run_id, _, date_str = text.partition("=")
    return int(run_id), date.fromisoformat(date_str)


def _scenarios_in(path: str) -> dict:
    try:
        return _read_toml(Path(path))
    except InputError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


# Options passed directly to the job parameter of the same name.
PLAIN_OPTIONS = {
    "output": {
        "metavar": "FOLDER",
        "help": "where the job keeps its tables; give it again to resume",
    },
    "cohorts": {"metavar": "FOLDER", "help": "the output of export-cohorts"},
    "landing": {"metavar": "FOLDER", "help": "where new files arrive"},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep watching, for example every '5 minutes'",
    },
    "strict": {
        "action": "store_true",
        "help": "stop on text that cannot be read as a number",
    },
    "score_only": {
        "action": "store_true",
        "help": "apply the model in the output folder instead of fitting one",
    },
    "separator": {
        "metavar": "CHARACTER",
        "help": "what stands between the fields of a line; ';' by default",
    },
    "since": {
        "type": int,
        "metavar": "yyyyMMdd",
        "help": "the first snapshot to read; all of them by default",
    },
    "redo": {
        "type": int,
        "nargs": "+",
        "metavar": "RUN_ID",
        "help": "finished runs to select again",
    },
    "name": {"choices": list(SCHEMAS), "help": "the table to read"},
    "only": {
        "nargs": 2,
        "metavar": ("TABLE", "DELIVERY"),
        "help": "load one delivery, and fail if it is refused",
    },
    "mailing_dates": {
        "type": _dated_run,
        "nargs": "+",
        "metavar": "RUN_ID=yyyy-MM-dd",
        "help": "when runs are mailed",
    },
    "scenarios": {
        "type": _scenarios_in,
        "metavar": "FILE",
        "help": "a TOML table of changed settings per scenario",
    },
}

# Per-run config fields. These options override the config file.
RUN_OPTIONS = {
    "portfolio_snapshot": {"type": int, "metavar": "yyyyMMdd"},
    "master_snapshot": {"metavar": "yyyyMMdd"},
    "cooldown_month": {"type": int, "metavar": "yyyyMM"},
    "notices_since": {"type": int, "metavar": "yyyyMM"},
    "mailing_date": {"metavar": "yyyy-MM-dd"},
    "salt": {"metavar": "TEXT"},
}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by subcommand name."""
    return {
        _to_kebab_case(name): job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all subcommands. Unspecified options are omitted from the parsed namespace."""
    parser = argparse.ArgumentParser(
        prog="dunwright", description="Debt-collection letter campaigns on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "source":
            subparser.add_argument(
                "--data", metavar="FOLDER", help="the folder that holds <table>.parquet"
            )
            subparser.add_argument(
                "--table",
                action="append",
                nargs=2,
                metavar=("NAME", "LOCATION"),
                help="a table that lies elsewhere",
            )
            subparser.add_argument(
                "--tables",
                type=Path,
                metavar="FILE",
                help="locations and column names in TOML",
            )
        elif name == "config":
            subparser.add_argument(
                "--config", type=Path, metavar="FILE", help="campaign settings in TOML"
            )
            for field, option in RUN_OPTIONS.items():
                subparser.add_argument(f"--{_to_kebab_case(field)}", **option)
        elif name != "spark":
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", required=required, **PLAIN_OPTIONS[name]
            )
    subparser.add_argument(
        "--result",
        metavar="FOLDER",
        help="store the returned rows instead of showing the first few",
    )


def _build_job_arguments(spark: SparkSession, job: Job, args: dict) -> dict:
    parameters = inspect.signature(job).parameters
    job_kwargs = {name: args[name] for name in PLAIN_OPTIONS if name in args}
    if "output" in parameters and "output" not in args:
        log.warning("Without --output, the job's tables are gone when it ends.")
    if "source" in parameters:
        job_kwargs["source"] = _build_tables(spark, args)
    if "config" in parameters:
        job_kwargs["config"] = _load_config(args)
    return job_kwargs


def _build_tables(spark: SparkSession, args: dict) -> Tables:
    table_configs = _read_toml(args.get("tables"))
    locations = {
        name: table["location"]
        for name, table in table_configs.items()
        if "location" in table
    }
    column_mappings = {
        name: table.get("columns", {}) for name, table in table_configs.items()
    }
    return Tables(
        spark,
        args.get("data"),
        locations | dict(args.get("table", ())),
        column_mappings,
    )


def _load_config(args: dict) -> CampaignConfig:
    settings = _read_toml(args.get("config")) | {
        name: args[name] for name in RUN_OPTIONS if name in args
    }
    try:
        return CampaignConfig.from_settings(settings)
    except ValueError as exc:
        raise InputError(f"The settings are wrong: {exc}.") from exc


def _read_toml(path: Path | None) -> dict:
    try:
        return tomllib.loads(path.read_text(encoding="utf-8")) if path else {}
    except (OSError, tomllib.TOMLDecodeError) as exc:
        raise InputError(f"{path} cannot be read: {exc}.") from exc


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if the input is invalid or missing."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("dunwright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result_df = args["job"](spark, **_build_job_arguments(spark, args["job"], args))
    except (InputError, FileNotFoundError) as exc:
        print(exc, file=sys.stderr)
        return 1
    if "result" in args:
        overwrite_table(result_df, args["result"])
    else:
        result_df.show()
    return 0
