"""Profile and clean a wide extract, derive the model features and write training and test sets."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flatmart.jobs.publishing import publish
from flatmart.modeling.encoding import fit_standardizer
from flatmart.modeling.features import (
    PRICE_FEATURES,
    model_table,
    prepare_training_data,
)
from flatmart.operators.duplicates import drop_duplicates
from flatmart.operators.profiling import (
    column_summaries,
    preview,
    summary_row_count,
    table_shape,
)
from flatmart.operators.reshaping import union_with_label
from flatmart.operators.splitting import SEED, TRAIN_SHARE, train_test_split
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize, scratch_scope

RAW_MEASURES = ("resale_price", "floor_area_sqm", "lease_commence_date")
DERIVED_MEASURES = ("remaining_lease_months", "flat_age", "storey_avg")

EXTRACT_PREVIEW_ROWS = 10
FEATURE_PREVIEW_ROWS = 5

_log = logging.getLogger(__name__)


def preprocess_and_split(
    sales: DataFrame, output: str, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> dict[str, DataFrame]:
    """Deduplicate the sales, derive their features and write the train/test split.

    The CSV datasets `train` and `test` include incomplete rows. Their complete rows are also
    written to Parquet as `train_encoded` and `test_encoded`, with feature vectors standardised by
    the saved `encoder`, which is fitted on the training set only. Returns the four written
    datasets, plus `set_sizes` and the `report_quality` reports, which go under `reports/`.
    """
    spark = sales.sparkSession
    reports_path = f"{output}/reports"
    with scratch_scope(spark):
        split_df = train_test_split(
            drop_duplicates(sales), sales.columns, train_fraction, seed
        )
        table = materialize(model_table(split_df), partition_by="split")
        sets = {
            name: table.where(table.split == name).drop("split")
            for name in ("train", "test")
        }
        sizes = union_with_label(
            {name: table_shape(df) for name, df in sets.items()}, "split"
        )
        steps = {
            "encoded": partial(_encode, sets, output),
            "sets": partial(publish, sets, output),
            "quality": partial(
                report_quality, sales, table.drop("split"), reports_path
            ),
            "sizes": partial(publish, {"set_sizes": sizes}, reports_path),
        }
        results = run_concurrently(spark, steps)
    return results["sets"] | results["encoded"] | results["quality"] | results["sizes"]


def report_quality(
    sales: DataFrame, features: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write and return quality reports for an extract and its feature table, scanning each once.

    `extract_columns` and `feature_columns` contain each column's type and null count, and the
    quartiles of the measures. `extract_preview` and `feature_preview` contain sample rows, and
    `shape` contains the extract's row, column and duplicate counts.
    """
    reports = {
        "extract_columns": column_summaries(sales, RAW_MEASURES),
        "extract_preview": preview(sales, EXTRACT_PREVIEW_ROWS),
        "feature_columns": column_summaries(features, DERIVED_MEASURES),
        "feature_preview": preview(features, FEATURE_PREVIEW_ROWS),
    }
    published = publish(reports, folder)
    row_count = summary_row_count(published["extract_columns"])
    shape = sales.sparkSession.range(1, numPartitions=1).select(
        row_count.alias("row_count"),
        lit(len(sales.columns)).alias("column_count"),
        (row_count - summary_row_count(published["feature_columns"])).alias(
            "duplicate_rows"
        ),
    )
    return publish({"shape": shape}, folder) | published


def _encode(sets: dict[str, DataFrame], output: str) -> dict[str, DataFrame]:
    complete_sets = {name: prepare_training_data(df) for name, df in sets.items()}
    if complete_sets["train"].isEmpty():
        _log.warning("The training set has no complete row, so no encoding was fitted")
        return {}
    encoder = fit_standardizer(complete_sets["train"])
    encoded_sets = {
        f"{name}_encoded": encoder.transform(df).select(
            PRICE_FEATURES.label, "features"
        )
        for name, df in complete_sets.items()
    }
    writes = {
        "encoder": partial(encoder.write().overwrite().save, f"{output}/encoder"),
        "sets": partial(publish, encoded_sets, output, "parquet"),
    }
    return run_concurrently(sets["train"].sparkSession, writes)["sets"]
