"""Feature importances for saved tree-based models."""

from collections.abc import Mapping
from itertools import islice

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flatmart.modeling.encoding import vector_widths
from flatmart.operators.reshaping import create_literal_df


def feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's importance, summed over the one-hot slots of categorical features."""
    tree_model = model.stages[-1]
    if not hasattr(tree_model, "featureImportances"):
        raise ValueError("Only a model of trees has feature importances")
    importances = iter(tree_model.featureImportances.toArray().tolist())
    return {
        name: sum(islice(importances, width))
        for name, width in vector_widths(model).items()
    }


def importance_report(spark: SparkSession, model_paths: Mapping[str, str]) -> DataFrame:
    """Load the saved models and report `importance` and `rank` per `model` and `feature`."""
    rows = []
    for name, path in model_paths.items():
        importances = feature_importances(PipelineModel.load(path))
        ranked = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        rows += [
            (name, feature, importances[feature], rank)
            for rank, feature in enumerate(ranked, 1)
        ]
    return create_literal_df(
        spark, rows, "model string, feature string, importance double, rank int"
    )
