"""Streaming queries that process all available files of a table and return the written output."""

from pyspark.sql import DataFrame, SparkSession

from flatmart import schemas
from flatmart.modeling.features import prepare_training_data
from flatmart.modeling.regressors import RIDGE, fit_and_save
from flatmart.runtime.scratch import scratch_path
from flatmart.sources.tables import load_table, table_path
from flatmart.streaming.arrivals import (
    FileStream,
    process_available_files,
    read_file_stream,
)
from flatmart.streaming.loads import read_loads
from flatmart.streaming.market import raise_price_alerts, track_monthly_revenue
from flatmart.streaming.models import score_stream, track_error_metrics
from flatmart.streaming.sales import append_when_first_seen
from flatmart.streaming.versions import read_current
from flatmart.streaming.warehouse import grow_star, read_grown_star
from flatmart.warehouse.star import load_star


def stream_dedup_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the sales stream, regardless of how often or how late duplicates arrive."""
    output, checkpoint = _output_and_checkpoint_paths(spark)
    process_available_files(
        append_when_first_seen(_read_sales_stream(spark, data_dir), output, checkpoint)
    )
    return read_loads(spark, output, schemas.RAW_SALES)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales into a new star schema and return it denormalized, with its five ids."""
    output, checkpoint = _output_and_checkpoint_paths(spark)
    process_available_files(
        grow_star(_read_sales_stream(spark, data_dir), output, checkpoint)
    )
    star = read_grown_star(spark, output)
    id_cols = star.resale.drop("resale_price").columns
    return star.denormalize().select(*id_cols, *schemas.RAW_SALES.names)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate sales and revenue by town and month as fact rows arrive."""
    output, checkpoint = _output_and_checkpoint_paths(spark)
    facts = read_file_stream(
        spark, table_path(data_dir, "resale_fact"), schemas.RESALE_FACT
    )
    process_available_files(
        track_monthly_revenue(facts, load_star(spark, data_dir), output, checkpoint)
    )
    return read_current(spark, output)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per incoming sale priced far above its baseline in the stored star schema."""
    output, checkpoint = _output_and_checkpoint_paths(spark)
    sales = _read_sales_stream(spark, data_dir)
    star = load_star(spark, data_dir)
    process_available_files(raise_price_alerts(sales, star, output, checkpoint))
    return read_loads(spark, output, schemas.PRICE_ALERTS)


def stream_price_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ridge model, then use it to score each incoming test row."""
    train = prepare_training_data(load_table(spark, data_dir, "model_train"))
    model_path = fit_and_save(train, RIDGE, scratch_path(spark, "models"))
    output, checkpoint = _output_and_checkpoint_paths(spark)
    test_stream = read_file_stream(
        spark, table_path(data_dir, "model_test"), schemas.SCORING_ROWS
    )
    process_available_files(score_stream(test_stream, model_path, output, checkpoint))
    return spark.read.parquet(output).drop("batch")


def stream_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's cumulative error metrics as its predictions arrive."""
    output, checkpoint = _output_and_checkpoint_paths(spark)
    source = table_path(data_dir, "price_estimates")
    predictions = read_file_stream(spark, source, schemas.PRICE_ESTIMATES)
    process_available_files(track_error_metrics(predictions, output, checkpoint))
    return read_current(spark, output)


def _read_sales_stream(spark: SparkSession, data_dir: str) -> FileStream:
    return read_file_stream(
        spark, table_path(data_dir, "raw_resales"), schemas.RAW_SALES
    )


def _output_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    root = scratch_path(spark, "stream")
    return f"{root}/output", f"{root}/checkpoint"
