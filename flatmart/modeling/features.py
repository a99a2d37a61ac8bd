"""Feature definitions and feature engineering for the price models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_subtract

from flatmart.functions import housing
from flatmart.functions.calendar import calendar_parts
from flatmart.functions.numbers import is_number
from flatmart.operators.duplicates import aggregate_duplicates
from flatmart.operators.joins import join_lookup
from flatmart.operators.reshaping import union_all
from flatmart.operators.validation import cast_columns, require_columns
from flatmart.runtime.sizing import materialize_for_join


@dataclass(frozen=True)
class FeatureSpec:
    """A model's categorical features, numeric features and label column."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]
    label: str

    @property
    def inputs(self) -> list[str]:
        return [*self.categories, *self.numbers]

    @property
    def columns(self) -> list[str]:
        return [*self.inputs, self.label]

    def has_all_inputs(self) -> Column:
        """Return a predicate that is true when no feature is null or NaN."""
        not_null_checks = [col(name).isNotNull() for name in self.categories]
        return reduce(
            and_, not_null_checks + [is_number(col(name)) for name in self.numbers]
        )


PRICE_FEATURES = FeatureSpec(
    categories=("town", "flat_type", "flat_model"),
    numbers=(
        "floor_area_sqm",
        "lease_commence_date",
        "transaction_year",
        "transaction_month",
        "remaining_lease_months",
        "flat_age",
        "storey_avg",
    ),
    label="resale_price",
)

# Raw sales columns that are replaced by derived features or unused by any model.
_RAW_STRING_COLUMNS = (
    "month",
    "block",
    "street_name",
    "storey_range",
    "remaining_lease",
)


def with_features(sales: DataFrame) -> DataFrame:
    """Add transaction year and month, remaining lease in months, flat age and storey midpoint."""
    date_parts = calendar_parts(col("month"))
    return sales.withColumns(
        {
            "transaction_year": date_parts["year"],
            "transaction_month": date_parts["month_num"],
            "remaining_lease_months": housing.remaining_lease_months(
                col("remaining_lease")
            ),
            "flat_age": try_subtract(date_parts["year"], "lease_commence_date"),
            "storey_avg": housing.storey_midpoint(col("storey_range")),
        }
    )


def model_table(distinct_sales: DataFrame) -> DataFrame:
    """Replace the raw string columns with derived features, keeping any resulting duplicates."""
    return with_features(distinct_sales).drop(*_RAW_STRING_COLUMNS)


def prepare_training_data(
    df: DataFrame, spec: FeatureSpec = PRICE_FEATURES, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the model columns, cast the numeric ones to double and drop incomplete rows.

    Passthrough columns in `carry` come first. A numeric value counts as missing if it is null, NaN
    or an unparseable string.
    """
    selected_df = require_columns(df, [*carry, *spec.columns]).select(
        *carry, *spec.columns
    )
    typed_df = cast_columns(selected_df, [*spec.numbers, spec.label], "double")
    return typed_df.dropna(subset=spec.columns)


def train_test_overlap(
    train: DataFrame, test: DataFrame, spec: FeatureSpec = PRICE_FEATURES
) -> DataFrame:
    """Find complete test rows that match training rows, since this leakage understates the error.

    Returns the test `row_id`, `train_matches` and `first_train_row_id`. The sets are unioned and
    aggregated so that duplicates collapse early, and only the overlap is joined back.
    """
    train, test = (
        prepare_training_data(df, spec, carry=["row_id"]) for df in (train, test)
    )
    overlap = aggregate_duplicates(
        union_all([train.withColumnRenamed("row_id", "train_row_id"), test]),
        spec.columns,
        test_rows=count("row_id"),
        train_matches=count("train_row_id"),
        first_train_row_id=F.min("train_row_id"),
    ).where((col("test_rows") > 0) & (col("train_matches") > 0))
    return join_lookup(test, materialize_for_join(overlap), spec.columns).drop(
        *spec.columns, "test_rows"
    )


def lease_parsing_report(sales: DataFrame) -> DataFrame:
    """Report each lease string's row count and how the models and market reports parse it."""
    raw_lease = col("remaining_lease")
    return sales.groupBy(raw_lease).agg(
        count("*").alias("row_count"),
        housing.lease_years(raw_lease).alias("lease_years"),
        housing.lease_months(raw_lease).alias("lease_months"),
        housing.remaining_lease_months(raw_lease).alias("remaining_lease_months"),
        housing.leading_lease_years(raw_lease).alias("leading_years"),
    )


def storey_parsing_report(sales: DataFrame) -> DataFrame:
    """Report each storey range's row count, plus its bounds and midpoint (null if unparseable)."""
    storey_range = col("storey_range")
    lower, upper = housing.storey_bounds(storey_range)
    return sales.groupBy(storey_range).agg(
        count("*").alias("row_count"),
        lower.alias("storey_lower"),
        upper.alias("storey_upper"),
        housing.storey_midpoint(storey_range).alias("storey_avg"),
    )
