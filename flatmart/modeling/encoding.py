"""Spark ML stages that encode feature columns as vectors, fitted on training data only."""

from collections.abc import Sequence
from dataclasses import replace
from math import sqrt

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, struct

from flatmart.modeling.features import PRICE_FEATURES, FeatureSpec
from flatmart.operators.profiling import value_counts
from flatmart.operators.reshaping import create_literal_df

Stages = list[Estimator | Transformer]

# The lease year can be derived from the sale year and the flat's age. Standardised vectors exclude
# it so that they also work with methods that cannot handle collinear features.
INDEPENDENT_FEATURES = replace(
    PRICE_FEATURES,
    numbers=tuple(
        name for name in PRICE_FEATURES.numbers if name != "lease_commence_date"
    ),
)


def fit_stages(stages: Stages, train: DataFrame) -> PipelineModel:
    """Fit the stages in order on the training data."""
    return Pipeline(stages=stages).fit(train)


def index_stages(categorical_cols: Sequence[str]) -> Stages:
    """Build stages that add `NAME_idx`, a zero-based index by descending frequency, then code point.

    With n known values, null and unseen values get index n.
    """
    # Prefix the values because Spark ML uses them as attribute names, which must not be empty.
    label_exprs = ", ".join(
        f"concat('=', `{name}`) AS `{name}_label`" for name in categorical_cols
    )
    return [
        SQLTransformer(statement=f"SELECT *, {label_exprs} FROM __THIS__"),
        StringIndexer(
            inputCols=_add_suffix(categorical_cols, "label"),
            outputCols=_add_suffix(categorical_cols, "idx"),
            handleInvalid="keep",
        ),
    ]


def one_hot_stages(categorical_cols: Sequence[str], unseen_slot: bool) -> Stages:
    """Build stages that add one-hot `NAME_vec`. `unseen_slot` adds a slot for null/unseen values."""
    encoder = OneHotEncoder(
        inputCols=_add_suffix(categorical_cols, "idx"),
        outputCols=_add_suffix(categorical_cols, "vec"),
        dropLast=not unseen_slot,
    )
    return [*index_stages(categorical_cols), encoder]


def regression_stages(
    spec: FeatureSpec = PRICE_FEATURES, scale: bool = False
) -> Stages:
    """Build stages that add `features`: numeric columns, then one-hot vectors with unseen slots.

    If `scale` is set, that vector is named `features_raw`, and `features` holds each entry divided
    by its training standard deviation. Values are not centred, so the vectors stay sparse.
    """
    assembler = VectorAssembler(
        inputCols=[*spec.numbers, *_add_suffix(spec.categories, "vec")],
        outputCol="features_raw" if scale else "features",
        handleInvalid="keep",
    )
    stages = [*one_hot_stages(spec.categories, unseen_slot=True), assembler]
    return [*stages, _build_scaler(center=False)] if scale else stages


def vector_widths(model: PipelineModel) -> dict[str, int]:
    """Return the number of slots per input of fitted `regression_stages`, in vector order."""
    _, _, encoder, assembler, *_ = model.stages
    one_hot_sizes = dict(zip(encoder.getOutputCols(), encoder.categorySizes))
    return {
        name.removesuffix("_vec") if name in one_hot_sizes else name: one_hot_sizes.get(
            name, 1
        )
        for name in assembler.getInputCols()
    }


def standardizing_stages(spec: FeatureSpec = INDEPENDENT_FEATURES) -> Stages:
    """Build stages that add `features`: one-hot then numeric values, with mean 0 and variance 1."""
    assembler = VectorAssembler(
        inputCols=[*_add_suffix(spec.categories, "vec"), *spec.numbers],
        outputCol="features_raw",
    )
    return [
        *one_hot_stages(spec.categories, unseen_slot=False),
        assembler,
        _build_scaler(center=True),
    ]


def fit_standardizer(
    train: DataFrame, spec: FeatureSpec = INDEPENDENT_FEATURES
) -> PipelineModel:
    """Fit `standardizing_stages` on `prepare_training_data` output without building per-row vectors.

    Means and standard deviations come from plain aggregations over all rows. Spark ML has no setter
    for them, so the scaler is fitted on two synthetic vectors with the same statistics.
    """
    *stages, scaler = standardizing_stages(spec)
    encoder = fit_stages(stages, train)
    _, indexer, *_ = encoder.stages
    mean, stddev = np.array(_compute_moments(train, indexer.labelsArray, spec)).T
    synthetic_rows = [((mean + sign * stddev / sqrt(2)).tolist(),) for sign in (-1, 1)]
    vector_col = array_to_vector(col("slots")).alias(scaler.getInputCol())
    synthetic_df = create_literal_df(
        train.sparkSession, synthetic_rows, "slots array<double>"
    ).select(vector_col)
    return PipelineModel([*encoder.stages, scaler.fit(synthetic_df)])


def _compute_moments(
    train: DataFrame, labels: Sequence[Sequence[str]], spec: FeatureSpec
) -> list[tuple[float, float]]:
    """Return (mean, sample stddev) for each one-hot slot in `labels`, then each numeric column."""
    moment_aggs = (
        struct(avg(name), coalesce(stddev_samp(name), lit(0.0)))
        for name in spec.numbers
    )
    row_count, *numeric_moments = train.agg(F.count("*"), *moment_aggs).first()
    frequency_rows = value_counts(train, spec.categories).collect()
    counts = {(name, value): count for name, value, count in frequency_rows}
    proportions = [
        counts[name, label.removeprefix("=")] / row_count
        for name, column_labels in zip(spec.categories, labels)
        for label in column_labels
    ]
    bessel_correction = row_count / max(row_count - 1, 1)
    one_hot_moments = [(p, sqrt(p * (1 - p) * bessel_correction)) for p in proportions]
    return [*one_hot_moments, *map(tuple, numeric_moments)]


def _build_scaler(center: bool) -> StandardScaler:
    return StandardScaler(
        inputCol="features_raw", outputCol="features", withMean=center
    )


def _add_suffix(names: Sequence[str], suffix: str) -> list[str]:
    return [f"{name}_{suffix}" for name in names]
