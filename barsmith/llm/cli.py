"""Run a text job on a folder of input tables, and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith.session import build_session


def main(
    jobs: Sequence[Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Register each job as a subcommand named after its function, and run the selected one."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.job(spark, args.data_dir).write.parquet(args.output)
