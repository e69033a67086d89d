"""CLI for corpus jobs: `python -m rollbook.llm <job> --data <table directory> --output <new directory>`."""

import inspect
import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.errors import JobError
from rollbook.llm import queries
from rollbook.session import get_session
from rollbook.sources.storage import cleanup_intermediates, publish, fail_if_exists

JOBS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.shared_line_removal,
    queries.near_duplicate_components,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.packed_pieces,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its result as Parquet, and return the exit code."""
    parser = ArgumentParser(
        prog="rollbook.llm",
        description="Prepare a text corpus for training language models.",
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("--data", required=True, help="the folder of tables")
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or get_session()
    try:
        fail_if_exists(spark, args.output)
        publish(args.job(spark, args.data), args.output)
    except JobError as error:
        print(f"rollbook.llm: {error}", file=sys.stderr)
        return 1
    finally:
        cleanup_intermediates(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
