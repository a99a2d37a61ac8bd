"""Streaming inference and cumulative error metrics for price models."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flatmart.modeling.evaluation import add_error_sums, error_sums, metrics_of_sums
from flatmart.modeling.features import PRICE_FEATURES
from flatmart.modeling.regressors import predict
from flatmart.sources.tables import write_table
from flatmart.streaming.arrivals import FileStream
from flatmart.streaming.versions import maintain_running_totals


def score_stream(
    stream: FileStream, model_path: str, output: str, checkpoint: str
) -> DataStreamWriter:
    """Score rows with no missing features and write their `row_id` and `prediction` to `output`.

    Each batch writes its own `batch=ID` partition, which is overwritten on replay.
    """
    model = PipelineModel.load(model_path)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = predict(model, batch_df.dropna(subset=PRICE_FEATURES.inputs))
        write_table(
            predictions.select("row_id", "prediction"),
            f"{output}/batch={batch_id}",
            "parquet",
        )

    return stream.for_each_batch(score_batch, checkpoint)


def track_error_metrics(
    predictions: FileStream, output: str, checkpoint: str
) -> DataStreamWriter:
    """Maintain cumulative error metrics per model at `output`.

    Read the results with `versions.read_current`.
    """
    steps = (error_sums, add_error_sums, metrics_of_sums)
    aggregate, merge, finalize = (partial(step, by=["model"]) for step in steps)
    return maintain_running_totals(
        predictions, aggregate, merge, output, checkpoint, finalize
    )
