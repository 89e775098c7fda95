"""Command-line interface: `python -m dunwright.llm JOB --data FOLDER --result FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dunwright.llm import queries
from dunwright.session import build_session

JOBS = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.document_languages,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.simhash_groups,
    queries.embedding_duplicates,
    queries.sentence_pieces,
    queries.stored_tokens,
    queries.packed_sequences,
)

# Directory options, added only to jobs that have a matching parameter.
FOLDER_OPTIONS = {
    "output": "where the token files are kept; without it they are gone when the job ends",
    "tokenizer_dir": "where the vocabulary files are; $TOKENIZER_DIR by default",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="dunwright.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            dest="folder",
            required=True,
            help="the folder that holds <table>.parquet",
        )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            required=True,
            help="a new folder for the result",
        )
        for name in sorted(FOLDER_OPTIONS.keys() & inspect.signature(job).parameters):
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                metavar="FOLDER",
                help=FOLDER_OPTIONS[name],
            )

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    job(SparkSession.getActiveSession() or build_session(), **args).write.parquet(
        result_path
    )


if __name__ == "__main__":
    main()
