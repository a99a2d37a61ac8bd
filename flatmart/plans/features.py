"""Queries that derive, split, validate and encode the features of the price models."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from flatmart.jobs.preprocess import DERIVED_MEASURES, preprocess_and_split
from flatmart.modeling import encoding, features
from flatmart.operators import splitting
from flatmart.operators.duplicates import drop_duplicates
from flatmart.operators.profiling import five_number_summary
from flatmart.operators.reshaping import union_with_label
from flatmart.runtime.scratch import scratch_path
from flatmart.sources.tables import load_train_test, load_table

_CATEGORIES = features.PRICE_FEATURES.categories


def preprocess_and_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training and test sets from the extract and read them back from CSV."""
    outputs = preprocess_and_split(
        _load_sales(spark, data_dir), scratch_path(spark, "sets")
    )
    return union_with_label(
        {name: outputs[name] for name in ("train", "test")}, "split"
    )


def parse_remaining_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lease string in the extract with both methods to show where they disagree."""
    return features.lease_parsing_report(_load_sales(spark, data_dir))


def parse_storey_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each storey range in the extract into its bounds and midpoint."""
    return features.storey_parsing_report(_load_sales(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the deduplicated extract."""
    return features.model_table(drop_duplicates(_load_sales(spark, data_dir)))


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null count, min, max and approximate quartiles of lease months, flat age and storey."""
    return five_number_summary(model_table(spark, data_dir), DERIVED_MEASURES).drop(
        "value_count"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored sales 80/20, assigning each transaction to the same split on every run."""
    fact = load_table(spark, data_dir, "resale_fact")
    sales = fact.select("transaction_id", "flat_id", "resale_price")
    return splitting.train_test_split(sales, ["transaction_id"])


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training rows with no missing values, with numeric columns cast to double."""
    return features.prepare_training_data(load_table(spark, data_dir, "model_train"))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the test rows that also occur in the training set."""
    return features.train_test_overlap(*load_train_test(spark, data_dir))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the test set's categorical values by their frequency in the full training set."""
    train, test = load_train_test(spark, data_dir)
    indexer = encoding.fit_stages(encoding.index_stages(_CATEGORIES), train)
    index_cols = [col(f"{name}_idx").cast("int") for name in _CATEGORIES]
    return indexer.transform(test).select("row_id", *_CATEGORIES, *index_cols)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the test set's categorical columns; the last index marks unseen values."""
    train, test = load_train_test(spark, data_dir)
    encoder = encoding.fit_stages(
        encoding.one_hot_stages(_CATEGORIES, unseen_slot=True), train
    )
    vectors = [_as_array(f"{name}_vec") for name in _CATEGORIES]
    return encoder.transform(test).select("row_id", *vectors)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize both splits using only the training set's mean and standard deviation."""
    train, test = _load_prepared_train_test(spark, data_dir)
    encoder = encoding.fit_stages(encoding.standardizing_stages(), train)
    combined = union_with_label({"train": train, "test": test}, "split")
    return encoder.transform(combined).select(
        "split", "row_id", "resale_price", _as_array("features")
    )


def regression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test feature vectors: unscaled for trees, scaled but uncentred for linear models."""
    train, test = _load_prepared_train_test(spark, data_dir)
    encoder = encoding.fit_stages(encoding.regression_stages(scale=True), train)
    vectors = [_as_array("features_raw"), _as_array("features")]
    return encoder.transform(test).select("row_id", *vectors)


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_resales")


def _load_prepared_train_test(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    splits = load_train_test(spark, data_dir)
    return [features.prepare_training_data(df, carry=["row_id"]) for df in splits]


def _as_array(vector: str) -> Column:
    return vector_to_array(col(vector)).alias(vector)
