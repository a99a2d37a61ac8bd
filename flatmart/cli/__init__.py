"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flatmart.cli import batch, models, streams
from flatmart.cli.options import validate_output_path


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="flatmart", description="Analytics for flat resales."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (batch, models, streams):
        module.add_commands(subparsers)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command and print the first rows of each result table."""
    validate_output_path(spark, args)
    results = args.handler(spark, args)
    if args.show > 0:
        for name, df in results.items():
            print(name)
            df.show(args.show, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatmart").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"flatmart {args.command}")
    builder.config("spark.ui.enabled", "false")
    if args.master:
        builder.master(args.master)
    with builder.getOrCreate() as spark:
        run(spark, args)
