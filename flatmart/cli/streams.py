"""Streaming commands that update Parquet tables as files arrive in a directory."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flatmart import schemas
from flatmart.cli.options import (
    Handler,
    Tables,
    add_command,
    add_format,
    read_input_star,
)
from flatmart.streaming.arrivals import FileStream, read_file_stream, start
from flatmart.streaming.market import raise_price_alerts, track_monthly_revenue
from flatmart.streaming.models import score_stream, track_error_metrics
from flatmart.streaming.sales import append_when_first_seen, compact_sales
from flatmart.streaming.versions import read_current
from flatmart.streaming.warehouse import compact_star, grow_star


def add_commands(subparsers) -> None:
    """Register the streaming subcommands and their options."""
    _add_stream_command(subparsers, "stream-sales", _stream_sales)
    _add_stream_command(subparsers, "stream-star", _stream_star)
    _add_stream_command(subparsers, "stream-revenue", _stream_revenue, "star")
    _add_stream_command(subparsers, "stream-alerts", _stream_alerts, "star")
    _add_stream_command(subparsers, "stream-scores", _scores, "model")
    _add_stream_command(subparsers, "stream-errors", _stream_errors)
    add_command(subparsers, "compact-sales", _compact_sales, "input", "output")
    add_command(subparsers, "compact-star", _compact_star, "input", "output")
    add_command(subparsers, "current", _show_latest_totals, "input")


def _add_stream_command(
    subparsers, name: str, handler: Handler, *path_options: str
) -> None:
    parser = add_command(
        subparsers, name, handler, *path_options, "input", "output", "checkpoint"
    )
    add_format(parser, "input")
    parser.add_argument("--files-per-batch", type=int, metavar="N")
    parser.add_argument(
        "--quarantine", metavar="PATH", help="default: CHECKPOINT/quarantine"
    )
    parser.add_argument(
        "--every", help='keep running, such as "1 minute"; default: catch up'
    )


def _stream_sales(spark: SparkSession, args: Namespace) -> Tables:
    """Stream sales into a deduplicated table."""
    sales = _read_input_stream(spark, args, schemas.RAW_SALES)
    return _run_stream(
        append_when_first_seen(sales, args.output, args.checkpoint), args
    )


def _stream_star(spark: SparkSession, args: Namespace) -> Tables:
    """Incrementally load incoming extracts into a star schema."""
    sales = _read_input_stream(spark, args, schemas.RAW_SALES)
    return _run_stream(grow_star(sales, args.output, args.checkpoint), args)


def _stream_revenue(spark: SparkSession, args: Namespace) -> Tables:
    """Update sales counts and revenue per town and month as fact rows arrive."""
    facts = _read_input_stream(spark, args, schemas.RESALE_FACT)
    star = read_input_star(spark, args)
    return _run_stream(
        track_monthly_revenue(facts, star, args.output, args.checkpoint), args
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> Tables:
    """Raise an alert for each incoming sale priced far above the star schema's baseline."""
    sales = _read_input_stream(spark, args, schemas.RAW_SALES)
    star = read_input_star(spark, args)
    return _run_stream(
        raise_price_alerts(sales, star, args.output, args.checkpoint), args
    )


def _scores(spark: SparkSession, args: Namespace) -> Tables:
    """Score incoming feature rows with a saved model."""
    features = _read_input_stream(spark, args, schemas.SCORING_ROWS)
    return _run_stream(
        score_stream(features, args.model, args.output, args.checkpoint), args
    )


def _stream_errors(spark: SparkSession, args: Namespace) -> Tables:
    """Update each model's running error metrics as predicted and actual prices arrive."""
    predictions = _read_input_stream(spark, args, schemas.PRICE_ESTIMATES)
    return _run_stream(
        track_error_metrics(predictions, args.output, args.checkpoint), args
    )


def _compact_sales(spark: SparkSession, args: Namespace) -> Tables:
    """Compact a streamed sales or alerts table into fewer files in another directory."""
    compact_sales(spark, args.input, args.output)
    return {}


def _compact_star(spark: SparkSession, args: Namespace) -> Tables:
    """Compact a streamed star schema into fewer files in another directory."""
    compact_star(spark, args.input, args.output)
    return {}


def _show_latest_totals(spark: SparkSession, args: Namespace) -> Tables:
    """Show the latest totals from stream-revenue or stream-errors."""
    return {"totals": read_current(spark, args.input)}


def _read_input_stream(
    spark: SparkSession, args: Namespace, schema: StructType
) -> FileStream:
    options = (
        args.input_format,
        args.files_per_batch,
        args.quarantine,
        bool(args.multi_line),
    )
    return read_file_stream(spark, args.input, schema, *options)


def _run_stream(writer: DataStreamWriter, args: Namespace) -> Tables:
    start(writer, args.every).awaitTermination()
    return {}
