"""Commands for ingestion, profiling, warehouse maintenance and market reports."""

from argparse import Namespace, RawDescriptionHelpFormatter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flatmart.cli.options import (
    Tables,
    add_command,
    add_format,
    read_command_input,
    read_staged_input,
    read_input_star,
)
from flatmart.jobs.drift import report_drift
from flatmart.jobs.ingest import ingest_deliveries
from flatmart.jobs.market import market_insights, market_overview
from flatmart.jobs.profile import profile_table
from flatmart.jobs.publishing import publish
from flatmart.jobs.warehouse import (
    build_warehouse,
    merge_into_warehouse,
    repair_warehouse,
    restate_warehouse,
)
from flatmart.plans import named_queries
from flatmart.schemas import RAW_SALES
from flatmart.sources.csv_files import write_csv
from flatmart.sources.deliveries import infer_types, missing_columns, read_lines
from flatmart.sources.tables import write_table
from flatmart.streaming.warehouse import append_to_star
from flatmart.warehouse.audit import audit_star


def add_commands(subparsers) -> None:
    """Register the batch subcommands and their options."""
    check = add_command(
        subparsers, "check-delivery", _check_delivery, "input", "output"
    )
    check.add_argument(
        "--strict", action="store_true", help="fail if any column is missing"
    )

    add_command(subparsers, "ingest", _ingest, "input", "output")

    export = add_command(subparsers, "export", _export, "input", "output")
    add_format(export, "input", default="parquet")
    export.add_argument(
        "--single-file", action="store_true", help="for small tables only"
    )

    profile = add_command(subparsers, "profile", _profile, "input", "output")
    add_format(profile, "input")
    profile.add_argument(
        "--categories", nargs="+", help="columns to count; default: all texts"
    )

    build = add_command(subparsers, "build-star", _build_star, "input", "output")
    merge = add_command(
        subparsers, "merge-star", _merge_star, "star", "input", "output"
    )
    restate = add_command(
        subparsers, "restate-star", _restate_star, "star", "input", "output"
    )
    repair = add_command(subparsers, "repair-star", _repair_star, "star", "output")
    append = add_command(subparsers, "append-star", _append_star, "input", "output")
    drift = add_command(subparsers, "drift", _drift, "star", "input", "output")
    for parser in (build, merge, restate, append, drift):
        add_format(parser, "input")
    for parser in (build, merge, restate, repair):
        add_format(parser, "output")

    add_command(subparsers, "audit-star", _audit_star, "star")
    add_command(subparsers, "overview", _overview, "star", "output")
    add_command(subparsers, "insights", _insights, "star", "output")

    sql = add_command(subparsers, "sql", _sql, "star")
    sql.add_argument("file", type=Path, help="a local file with one SQL statement")
    query = add_command(subparsers, "query", _query, "input")
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of those below"
    )
    query.epilog = _query_catalog()
    query.formatter_class = RawDescriptionHelpFormatter
    for parser in (sql, query):
        parser.add_argument(
            "--output", metavar="PATH", help="where to write the whole result"
        )
        add_format(parser, "output")


def _check_delivery(spark: SparkSession, args: Namespace) -> Tables:
    """Report missing columns and inferred column types for each delivered CSV file."""
    lines = read_lines(spark, args.input)
    reports = {
        "missing_columns": missing_columns(lines, RAW_SALES.names, fail=args.strict),
        "column_types": infer_types(lines),
    }
    return publish(reports, args.output)


def _ingest(spark: SparkSession, args: Namespace) -> Tables:
    """Load delivered CSV files into a typed table, and quarantine invalid lines and files."""
    return ingest_deliveries(read_lines(spark, args.input), args.output)


def _export(spark: SparkSession, args: Namespace) -> Tables:
    """Export a table losslessly as CSV with a header row."""
    df = read_command_input(spark, args)
    write_csv(df, args.output, single_file=args.single_file)
    return {}


def _profile(spark: SparkSession, args: Namespace) -> Tables:
    """Profile a table of any schema."""
    return profile_table(read_staged_input(spark, args), args.output, args.categories)


def _build_star(spark: SparkSession, args: Namespace) -> Tables:
    """Build a fact table and four dimensions from a denormalized extract."""
    sales = read_staged_input(spark, args, RAW_SALES)
    return build_warehouse(sales, args.output, args.output_format)


def _merge_star(spark: SparkSession, args: Namespace) -> Tables:
    """Merge an extract's new sales into a star schema, writing the result to another directory."""
    sales = read_staged_input(spark, args, RAW_SALES)
    merged = merge_into_warehouse(
        read_input_star(spark, args), sales, args.output, args.output_format
    )
    return merged.tables()


def _append_star(spark: SparkSession, args: Namespace) -> Tables:
    """Append an extract's new sales to a Parquet star schema in place, without rewriting files."""
    append_to_star(read_staged_input(spark, args, RAW_SALES), args.output)
    return {}


def _restate_star(spark: SparkSession, args: Namespace) -> Tables:
    """Copy a star schema to another directory, restating the months covered by an extract."""
    sales = read_staged_input(spark, args, RAW_SALES)
    return restate_warehouse(
        read_input_star(spark, args), sales, args.output, args.output_format
    )


def _repair_star(spark: SparkSession, args: Namespace) -> Tables:
    """Copy a star schema, fixing duplicate dimension members, orphan keys and join fan-out."""
    return repair_warehouse(
        read_input_star(spark, args), args.output, args.output_format
    )


def _drift(spark: SparkSession, args: Namespace) -> Tables:
    """Profile an extract and the stored sales, and report distribution drift between them."""
    sales = read_staged_input(spark, args, RAW_SALES)
    return {
        "comparison": report_drift(sales, read_input_star(spark, args), args.output)
    }


def _audit_star(spark: SparkSession, args: Namespace) -> Tables:
    """Audit a star schema for orphan keys, unused dimension members and join fan-out."""
    return {"audit": audit_star(read_input_star(spark, args))}


def _overview(spark: SparkSession, args: Namespace) -> Tables:
    """Generate sixteen reports on prices, towns, flat types and floor areas."""
    return market_overview(read_input_star(spark, args), args.output)


def _insights(spark: SparkSession, args: Namespace) -> Tables:
    """Analyse revenue trend, market share, storey premium, depreciation and anomalies."""
    return market_insights(read_input_star(spark, args), args.output)


def _sql(spark: SparkSession, args: Namespace) -> Tables:
    """Run SQL against the resale, location, flat, lease and time views."""
    return _write_or_return_result(
        read_input_star(spark, args).sql(args.file.read_text("utf-8")), args
    )


def _query(spark: SparkSession, args: Namespace) -> Tables:
    """Run a named query against a directory of Parquet tables."""
    return _write_or_return_result(named_queries()[args.name](spark, args.input), args)


def _query_catalog() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in named_queries().items()
    )


def _write_or_return_result(rows: DataFrame, args: Namespace) -> Tables:
    return {
        "result": (
            write_table(rows, args.output, args.output_format) if args.output else rows
        )
    }
