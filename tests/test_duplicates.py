"""Tests for counting, sampling and removing duplicate rows."""

import pytest

from flatmart.operators import duplicates
from flatmart.operators.duplicates import (
    count_duplicates,
    drop_duplicates,
    duplicate_count,
    duplicate_examples,
    find_new_rows,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    make_sales_df,
    table,
    make_random_sales,
)

NAN = float("nan")
SCHEMA = "name string, amount double"
THRICE = ("a", 1.0)
TWICE = (None, 2.0)
ONCE = ("", 2.0)


@pytest.fixture
def counted(spark):
    return count_duplicates(
        table(spark, [THRICE, TWICE, THRICE, ONCE, TWICE, THRICE], SCHEMA)
    )


def test_counts_duplicate_rows(counted):
    assert_rows_equal(duplicate_count(counted), [(6, 3, 3)])


def test_empty_table_has_no_duplicates(counted):
    assert_rows_equal(duplicate_count(counted.limit(0)), [(0, 0, 0)])


def test_duplicate_examples_include_rows_with_nulls(counted):
    assert_rows_equal(duplicate_examples(counted), [THRICE, THRICE, TWICE, TWICE])
    assert_rows_equal(duplicate_examples(counted, copies=5), [THRICE] * 3 + [TWICE] * 2)


def test_deduplication_compares_strings_exactly_and_numbers_by_value(spark):
    string_variants = [(text, 1.0) for text in ("é", "e\u0301", "É", "é ")]
    duplicate_rows = [
        ("x", NAN),
        ("x", NAN),
        ("y", 0.0),
        ("y", -0.0),
        (None, None),
        (None, None),
    ]
    deduplicated_df = drop_duplicates(
        table(spark, string_variants + duplicate_rows, SCHEMA)
    )
    assert_rows_equal(deduplicated_df, string_variants + duplicate_rows[::2])


def test_find_new_rows_returns_set_difference(spark, either_join):
    incoming = make_random_sales(600, seed=1)
    existing = make_random_sales(600, seed=2)
    assert set(incoming) & set(existing)
    new_df = find_new_rows(
        make_sales_df(spark, incoming), make_sales_df(spark, existing)
    )
    assert_rows_equal(new_df, set(incoming) - set(existing))


def test_fingerprints_are_broadcast_only_within_limit(spark, no_broadcast, monkeypatch):
    incoming_df = table(spark, [THRICE, TWICE], SCHEMA)
    existing_df = table(spark, [TWICE, ONCE], SCHEMA)
    assert "BroadcastExchange" in get_executed_plan(
        find_new_rows(incoming_df, existing_df)
    )

    monkeypatch.setattr(duplicates, "MAX_BROADCAST_FINGERPRINTS", 1)
    assert "BroadcastExchange" not in get_executed_plan(
        find_new_rows(incoming_df, existing_df)
    )
    assert_rows_equal(find_new_rows(incoming_df, existing_df), [THRICE])


@pytest.mark.parametrize("bound", [1, duplicates.MAX_BROADCAST_FINGERPRINTS])
@pytest.mark.parametrize("number_type", ["int", "bigint", "decimal(12, 2)"])
def test_find_new_rows_matches_across_numeric_types(
    spark, either_join, monkeypatch, number_type, bound
):
    monkeypatch.setattr(duplicates, "MAX_BROADCAST_FINGERPRINTS", bound)
    double_df = table(spark, [THRICE, TWICE], SCHEMA)
    cast_df = table(spark, [THRICE, TWICE, ONCE], SCHEMA)
    cast_df = cast_df.withColumn("amount", cast_df.amount.cast(number_type))
    assert_rows_equal(find_new_rows(cast_df, double_df), [ONCE])
    assert_rows_equal(find_new_rows(double_df, cast_df), [])
