"""Command-line interface: list jobs, run a job, load a Bronze folder, or query Silver."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import all_jobs, get_job_description
from tillroll.plans.gold.full_run import run_medallion
from tillroll.plans.lookups.in_database import lookup_any, lookup_each, lookup_first
from tillroll.session import create_local_session
from tillroll.sources.database import SilverDatabase
from tillroll.sources.tables import SCHEMAS

LOOKUPS = {"any": lookup_any, "each": lookup_each, "first": lookup_first}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or save its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in all_jobs().items():
            print(f"{name:<30} {get_job_description(job)}")
    else:
        run_action(arguments)


def build_common_parser() -> argparse.ArgumentParser:
    """Build the parent parser with the session and output options shared by Spark commands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--cores", type=int, help="run on this many cores of this machine"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    return parser


def run_action(arguments: argparse.Namespace) -> None:
    """Run ``arguments.action`` with the session and output options from ``build_common_parser``."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result_df = arguments.action(_get_spark_session(arguments), arguments)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.show, truncate=False)


def _get_spark_session(arguments: argparse.Namespace) -> SparkSession:
    spark_conf = dict(arguments.conf)
    if arguments.cores:
        return create_local_session(arguments.cores, spark_conf)
    return SparkSession.builder.appName("tillroll").config(map=spark_conf).getOrCreate()


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return all_jobs()[arguments.job](spark, arguments.data)


def _run_medallion_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    reader = spark.read.schema(SCHEMAS["food_keywords"])
    return run_medallion(
        arguments.bronze,
        SilverDatabase.for_session(spark),
        arguments.gold,
        _build_filters(arguments),
        reader.parquet(arguments.keywords) if arguments.keywords else None,
        single_file=arguments.single_file,
    )


def _run_lookup(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return LOOKUPS[arguments.match](
        SilverDatabase.for_session(spark), _build_filters(arguments)
    )


def _build_filters(arguments: argparse.Namespace) -> list[dict[str, str]]:
    return [{"item": item, "loja": store} for item, store in arguments.filter]


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    common_parser = build_common_parser()
    filter_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    filter_parser.add_argument(
        "--filter",
        nargs=2,
        action="append",
        default=[],
        metavar=("ITEM", "STORE"),
        help="patterns for the description and the store; may be repeated",
    )

    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and what it is for")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a folder of tables"
    )
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.set_defaults(action=_run_job)

    medallion_parser = subparsers.add_parser(
        "medallion", parents=[filter_parser], help="Bronze to Silver to Gold"
    )
    medallion_parser.add_argument(
        "--bronze", required=True, help="the folder of receipt files"
    )
    medallion_parser.add_argument(
        "--gold", required=True, help="the folder to publish in"
    )
    medallion_parser.add_argument(
        "--keywords", help="a Parquet keyword table; default: the built-in words"
    )
    medallion_parser.add_argument(
        "--single-file", action="store_true", help="write Gold as one CSV file"
    )
    medallion_parser.set_defaults(action=_run_medallion_command)

    lookup_parser = subparsers.add_parser(
        "lookup", parents=[filter_parser], help="query the Silver database"
    )
    lookup_parser.add_argument(
        "--match",
        choices=LOOKUPS,
        default="any",
        help="give a row once, once for each filter it matches, or with its first filter",
    )
    lookup_parser.set_defaults(action=_run_lookup)
    return parser
