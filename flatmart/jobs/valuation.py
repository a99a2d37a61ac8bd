"""Estimate each sale's price from comparable sales, as a baseline for the price models."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flatmart.jobs.evaluation import evaluate_and_log
from flatmart.market.comparables import value_by_comparables
from flatmart.operators.validation import conform_to_schema
from flatmart.runtime.scratch import scratch_scope
from flatmart.schemas import RAW_SALES
from flatmart.sources.tables import write_table

MODEL_NAME = "Comparable Sales"


def estimate_prices_and_log(
    sales: DataFrame,
    output: str,
    metrics_path: str,
    file_format: str = "parquet",
    run_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Overwrite `output` with price estimates for the deduplicated sales and log their metrics.

    Returns the written table as `valued` and the rows appended to the log as `metrics`.
    """
    with scratch_scope(sales.sparkSession):
        valuations = value_by_comparables(
            conform_to_schema(sales, RAW_SALES), drop_repeats=True
        )
        written_df = write_table(valuations, output, file_format)
    estimates = written_df.withColumn("model", lit(MODEL_NAME))
    metrics = evaluate_and_log(
        estimates, metrics_path, run_at, "resale_price", "estimate"
    )
    return {"valued": written_df, "metrics": metrics}
