"""Options and I/O helpers shared by the CLI commands."""

import argparse
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatmart.runtime.scratch import materialize
from flatmart.runtime.storage import require_safe_overwrite
from flatmart.sources.tables import FILE_FORMATS, read_table
from flatmart.warehouse.star import Star, read_star

Tables = dict[str, DataFrame]
Handler = Callable[[SparkSession, argparse.Namespace], Tables]

_READ_PATHS = ("input", "star", "model", "checkpoint", "metrics_path", "quarantine")


def add_command(
    subparsers, name: str, handler: Handler, *path_options: str
) -> argparse.ArgumentParser:
    """Register a subcommand with required path options, using the handler's docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for option in path_options:
        parser.add_argument(f"--{option}", required=True, metavar="PATH")
    if "star" in path_options:
        add_format(parser, "star")
        parser.add_argument(
            "--star-suffix", default="", help="such as .csv for STAR/resale.csv"
        )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show", type=int, default=10, metavar="ROWS", help="rows to print"
    )
    return parser


def add_format(
    parser: argparse.ArgumentParser, path: str, default: str = "csv"
) -> None:
    """Add a file format option for one of the command's paths."""
    parser.add_argument(
        f"--{path}-format",
        choices=FILE_FORMATS,
        default=default,
        help="default: %(default)s",
    )
    if path == "input":
        parser.add_argument(
            "--multi-line",
            action=argparse.BooleanOptionalAction,
            help="whether quoted CSV values hold line breaks, so that files cannot be split",
        )


def read_command_input(
    spark: SparkSession,
    args: argparse.Namespace,
    schema: StructType | None = None,
    infer_types: bool = True,
    path: str | None = None,
) -> DataFrame:
    """Read the command's input, or the table at `path` using the same format."""
    path = path or args.input
    return read_table(
        spark, path, args.input_format, schema, infer_types, args.multi_line
    )


def read_staged_input(
    spark: SparkSession,
    args: argparse.Namespace,
    schema: StructType | None = None,
    infer_types: bool = True,
    path: str | None = None,
) -> DataFrame:
    """Read an input for repeated scans, staging CSV as Parquet so it is parsed only once."""
    df = read_command_input(spark, args, schema, infer_types, path)
    return materialize(df) if args.input_format == "csv" else df


def read_input_star(spark: SparkSession, args: argparse.Namespace) -> Star:
    """Read the star schema at `--star`, materializing a CSV fact table to avoid reparsing it."""
    star = read_star(spark, args.star, args.star_format, args.star_suffix)
    return (
        replace(star, resale=materialize(star.resale))
        if args.star_format == "csv"
        else star
    )


def validate_output_path(spark: SparkSession, args: argparse.Namespace) -> None:
    """Raise if overwriting the output path would delete one of the command's inputs."""
    if output_path := getattr(args, "output", None):
        require_safe_overwrite(
            spark, output_path, (getattr(args, option, None) for option in _READ_PATHS)
        )
