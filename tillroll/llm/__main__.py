"""Command-line interface for the corpus jobs: ``python -m tillroll.llm JOB --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.cli import run_action, build_common_parser
from tillroll.jobs import discover_jobs, get_job_description
from tillroll.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus job on a folder of tables and print or save its result."""
    parser = argparse.ArgumentParser(
        prog="python -m tillroll.llm", description=jobs.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(jobs).items():
        job_parser = subparsers.add_parser(
            name, parents=[build_common_parser()], help=get_job_description(job)
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.set_defaults(action=_run_job, job=job)
    run_action(parser.parse_args(argv))


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return arguments.job(spark, arguments.data)


if __name__ == "__main__":
    main()
