"""Tests for feature engineering, train/test splitting and encoding for the price models."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from flatmart.jobs.preprocess import preprocess_and_split
from flatmart.modeling import encoding
from flatmart.modeling.features import (
    FeatureSpec,
    model_table,
    train_test_overlap,
    prepare_training_data,
)
from flatmart.plans import equivalent_sql
from flatmart.plans import features as queries
from flatmart.sources.tables import load_table
from tests import matrices
from tests.helpers import (
    NULL_SALE,
    assert_rows_equal,
    connect_duckdb,
    read_report,
    collect_rows,
    make_sale,
    make_sales_df,
    table,
)

NAN = float("nan")
SPEC = FeatureSpec(categories=("town",), numbers=("area",), label="price")


def assert_vectors(result, column_name: str, rows, expected: np.ndarray):
    vectors_by_id = dict(result.select("row_id", column_name).collect())
    assert sorted(vectors_by_id) == list(rows.index)
    np.testing.assert_allclose(
        [vectors_by_id[row_id] for row_id in rows.index], expected, atol=1e-9
    )


def test_feature_table_handles_malformed_sales(spark):
    malformed_sale = make_sale(month="2020-13", storey_range="7", remaining_lease="70")
    sales_df = make_sales_df(
        spark,
        [make_sale(), make_sale(lease_commence_date=2022), malformed_sale, NULL_SALE],
    )
    expected = [
        (2020, 1, 828, 30, 2.0),
        (2020, 1, 828, -2, 2.0),
        (None, None, 0, None, None),
        (None, None, 0, None, None),
    ]
    assert_rows_equal(
        [row[-5:] for row in collect_rows(model_table(sales_df))], expected
    )


def test_training_data_drops_incomplete_rows_and_casts_numeric_strings(spark):
    rows = [
        ("", "-1", 0),
        ("a", "67 sqm", 1),
        ("a", "NaN", 1),
        (None, "1", 1),
        ("a", "1", None),
    ]
    train_df = prepare_training_data(
        table(spark, rows * 2, "town string, area string, price int"), SPEC
    )
    assert train_df.dtypes == [
        ("town", "string"),
        ("area", "double"),
        ("price", "double"),
    ]
    assert_rows_equal(train_df, [("", -1.0, 0.0)] * 2)


def test_train_test_overlap_does_not_fan_out_on_duplicates(spark, either_join):
    schema = "row_id bigint, town string, area double, price double"
    train = [
        (5, "a", 0.0, 1.0),
        (3, "a", 0.0, 1.0),
        (7, "b", NAN, 1.0),
        (8, None, 1.0, 1.0),
    ]
    test = [(1, "a", 0.0, 1.0), (2, "a", -0.0, 1.0), (3, "A", 0.0, 1.0), *train[2:]]
    overlap_df = train_test_overlap(
        table(spark, train, schema), table(spark, test, schema), SPEC
    )
    assert_rows_equal(overlap_df, [(1, 2, 3), (2, 2, 3)])


def test_rows_with_same_transaction_id_get_same_split(spark, messy_dir):
    rows = collect_rows(queries.train_test_split(spark, messy_dir))
    fact_table = connect_duckdb(messy_dir).table("resale_fact")
    expected = fact_table.select("transaction_id", "flat_id", "resale_price")
    assert_rows_equal([row[:3] for row in rows], expected.fetchall())

    assignments = sorted({(row[0], row[3]) for row in rows})
    assert len(dict(assignments)) == len(assignments) < len(rows)
    for subset in (
        assignments,
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        train_count = sum(split == "train" for _, split in subset)
        assert train_count == pytest.approx(
            0.8 * len(subset), abs=2 * len(subset) ** 0.5
        )


def test_categories_are_indexed_by_frequency_then_code_point(spark):
    ordered_towns = ["z", "", "A", "__unknown", "a", "Ａ", "😀"]
    train_df = table(
        spark,
        [(town,) for town in [None, None, None, "z", *ordered_towns]],
        "town string",
    )
    test_df = table(
        spark, [(town,) for town in [*ordered_towns, "unseen", None]], "town string"
    )

    encoder = encoding.fit_stages(
        encoding.one_hot_stages(["town"], unseen_slot=True), train_df
    )
    encoded_rows = encoder.transform(test_df).collect()

    expected_indices = [0, 1, 2, 3, 4, 5, 6, 7, 7]
    assert [row.town_idx for row in encoded_rows] == expected_indices
    np.testing.assert_array_equal(
        [row.town_vec.toArray() for row in encoded_rows], np.eye(8)[expected_indices]
    )


def test_all_null_categorical_column_has_only_unseen_slot(spark):
    df = table(spark, [(None,)], "town string")
    encoder = encoding.fit_stages(
        encoding.one_hot_stages(["town"], unseen_slot=True), df
    )
    assert list(encoder.transform(df).first().town_vec) == [1.0]


def test_one_hot_vectors(spark, messy_dir):
    train, test = matrices.load_train_test_sets(messy_dir)
    result = queries.one_hot_categories(spark, messy_dir)
    for name in ("town", "flat_type", "flat_model"):
        expected = matrices.one_hot_encode(train[name], test[name], unseen_slot=True)
        assert_vectors(result, f"{name}_vec", test, expected)


def test_regression_vectors(spark, messy_dir):
    train, test = (rows.dropna() for rows in matrices.load_train_test_sets(messy_dir))
    raw_features = matrices.build_regression_features(train, test)
    stddevs = matrices.build_regression_features(train, train).std(axis=0, ddof=1)
    result = queries.regression_features(spark, messy_dir)
    assert_vectors(result, "features_raw", test, raw_features)
    assert_vectors(
        result, "features", test, matrices.scale_by_std(raw_features, stddevs)
    )


def test_standardized_vectors(spark, messy_dir):
    train, test = (rows.dropna() for rows in matrices.load_train_test_sets(messy_dir))
    result = queries.standardized_features(spark, messy_dir)
    for split, rows in (("train", train), ("test", test)):
        expected = matrices.build_standardized_features(train, rows)
        assert_vectors(result.where(col("split") == split), "features", rows, expected)


def test_saved_splits_contain_each_distinct_sale_once(spark, messy_dir):
    expected = connect_duckdb(messy_dir).sql(equivalent_sql()["model_table"]).fetchall()
    saved_rows = collect_rows(queries.preprocess_and_split_job(spark, messy_dir))
    assert_rows_equal([row[1:] for row in saved_rows], expected)
    train_count = sum(row[0] == "train" for row in saved_rows)
    assert train_count == pytest.approx(
        0.8 * len(expected), abs=2 * len(expected) ** 0.5
    )


@pytest.fixture(scope="module")
def preprocessed(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sets")
    return output_dir, preprocess_and_split(
        load_table(spark, small_dir, "raw_resales"), str(output_dir)
    )


@pytest.mark.parametrize("split", ["train", "test"])
def test_complete_rows_are_encoded_with_training_stats_and_saved(
    spark, preprocessed, split
):
    output_dir, results = preprocessed
    train, rows = (
        results[name].toArrow().to_pandas().dropna() for name in ("train", split)
    )
    expected = np.column_stack(
        [rows.resale_price, matrices.build_standardized_features(train, rows)]
    )

    saved_df = spark.read.parquet(str(output_dir / f"{split}_encoded"))
    reencoded_df = PipelineModel.load(str(output_dir / "encoder")).transform(
        prepare_training_data(results[split])
    )
    for encoded_df in (saved_df, reencoded_df.select(saved_df.columns)):
        vectors = sorted([price, *features] for price, features in encoded_df.collect())
        np.testing.assert_allclose(vectors, sorted(expected.tolist()), atol=1e-9)


@pytest.mark.parametrize(
    ("name", "source", "previewed"),
    [
        ("extract", "FROM raw_resales", 10),
        ("feature", equivalent_sql()["model_table"], 5),
    ],
    ids=["extract", "features"],
)
def test_preprocessing_previews_and_profiles_each_table(
    preprocessed, small_dir, name, source, previewed
):
    output_dir, results = preprocessed
    relation = connect_duckdb(small_dir).sql(source)
    preview_rows = read_report(output_dir / "reports" / f"{name}_preview")
    assert [list(row) for row in preview_rows] == [relation.columns] * previewed

    column_stats = results[f"{name}_columns"].collect()
    assert [(row.position, row.column_name) for row in column_stats] == list(
        enumerate(relation.columns, 1)
    )
    assert {row.column_name: row.data_type for row in column_stats}[
        "resale_price"
    ] == "double"
    assert sum(row.median is not None for row in column_stats) == 3
    for row in column_stats:
        values = sorted(
            v for (v,) in relation.select(row.column_name).fetchall() if v is not None
        )
        assert (row.value_count, row.null_count) == (
            len(values),
            len(relation) - len(values),
        )
        if row.median is not None:
            assert (row.min_value, row.max_value) == (values[0], values[-1])
            assert row.median in values[len(values) // 2 - 2 : len(values) // 2 + 2]


def test_rerun_overwrites_splits_deterministically(spark, tmp_path):
    rows = [make_sale(floor_area_sqm=float(area)) for area in range(100)] + [
        NULL_SALE
    ] * 2
    initial_test_rows = collect_rows(
        preprocess_and_split(make_sales_df(spark, rows), str(tmp_path))["test"]
    )
    results = preprocess_and_split(
        make_sales_df(spark, rows[::-1]).repartition(3), str(tmp_path)
    )

    assert_rows_equal(results["test"], initial_test_rows)
    assert_rows_equal(results["shape"], [(102, 11, 1)])
    assert_rows_equal(
        results["set_sizes"],
        [
            ("train", 101 - len(initial_test_rows), 11),
            ("test", len(initial_test_rows), 11),
        ],
    )
    vectors = [row.features.toArray() for row in results["train_encoded"].collect()]
    np.testing.assert_allclose(np.mean(vectors, axis=0), 0, atol=1e-12)
