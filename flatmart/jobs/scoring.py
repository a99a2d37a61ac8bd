"""Score the sales in a wide extract with a saved model, without retraining."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from flatmart.modeling.features import with_features
from flatmart.modeling.regressors import predict
from flatmart.operators.duplicates import drop_duplicates
from flatmart.sources.tables import write_table


def score_sales(
    sales: DataFrame, model_path: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite `output` with the deduplicated sales and their `prediction`, and return the table.

    The sale price is not required. The prediction is null if any feature cannot be derived.
    """
    scored = predict(
        PipelineModel.load(model_path), with_features(drop_duplicates(sales))
    )
    return write_table(scored.select(*sales.columns, "prediction"), output, file_format)
