"""Queries for CSV ingestion of the source files in `resale_csv_lines`, and for CSV export."""

from pyspark.sql import DataFrame, SparkSession

from flatmart.jobs.ingest import ingest_deliveries
from flatmart.runtime.scratch import scratch_path
from flatmart.schemas import RAW_SALES
from flatmart.sources.csv_files import read_export, write_csv
from flatmart.sources.deliveries import (
    infer_types,
    missing_columns,
    parse_lines,
    rejection_summary,
)
from flatmart.sources.tables import load_table


def resale_csv_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files, returning valid lines as typed sales and quarantining the rest."""
    return ingest_deliveries(
        _load_csv_lines(spark, data_dir), scratch_path(spark, "ingest")
    )["sales"]


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that a load would quarantine, by source file and rejection reason."""
    return rejection_summary(parse_lines(_load_csv_lines(spark, data_dir), RAW_SALES))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file to detect schema drift."""
    return infer_types(_load_csv_lines(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required sales columns missing from each source file."""
    return missing_columns(_load_csv_lines(spark, data_dir), RAW_SALES.names)


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the bookings through CSV. The only change is that empty strings become null."""
    bookings = load_table(spark, data_dir, "hotel_bookings")
    export_dir = scratch_path(spark, "export")
    write_csv(bookings, export_dir)
    return read_export(spark, export_dir, bookings.schema, keep_empty_text=False)


def _load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "resale_csv_lines")
