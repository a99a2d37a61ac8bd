"""Test consecutive row numbers and dense ranks against Python's sort order."""

import random

import pytest
from pyspark.sql.functions import col, desc, java_method, lit, when

from flatmart.operators.numbering import add_row_numbers, assign_surrogate_keys
from flatmart.operators.ranking import (
    best_per_group,
    rank_all_rows,
    top_n_by_score,
    top_n_per_group,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    largest_partition_share,
    nulls_first,
    collect_rows,
    make_sales_df,
    settings,
    table,
    make_random_sales,
)


@pytest.mark.parametrize("partitions", [1, 13])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(spark, partitions):
    rows = make_random_sales(1500)
    keyed_df = assign_surrogate_keys(
        make_sales_df(spark, rows).repartition(partitions), "id"
    )
    sorted_rows = sorted(set(rows), key=nulls_first)
    assert_rows_equal(
        keyed_df, [(key, *row) for key, row in enumerate(sorted_rows, start=1)]
    )


def test_row_numbers_are_consecutive_across_empty_partitions(spark):
    df = spark.range(0, 100, numPartitions=10).where("id between 25 and 31 or id > 95")
    numbered_df = add_row_numbers(df, "n", first=2**40, keep_order=True)
    assert_rows_equal(
        numbered_df, enumerate([*range(25, 32), *range(96, 100)], 2**40), ordered=True
    )


def test_row_numbers_are_stable_for_nondeterministic_input(spark):
    random_expr = java_method(lit("java.lang.Math"), lit("random"))
    numbered_df = add_row_numbers(
        spark.range(1000).withColumn("lot", random_expr).orderBy("lot"), "n"
    )
    first_result = dict(numbered_df.select("n", "id").collect())
    assert sorted(first_result) == list(range(1, 1001))
    assert dict(numbered_df.select("n", "id").collect()) == first_result


def test_assign_surrogate_keys_handles_empty_table(spark):
    assert_rows_equal(assign_surrogate_keys(make_sales_df(spark, []), "id"), [])


def test_ranking_spreads_skewed_value_across_partitions(spark, either_join):
    choice = random.Random(3).choice
    rows = [
        (row_id, 50.0 if row_id % 3 == 0 else choice([None, *range(99)]))
        for row_id in range(3000)
    ]
    ranked_df = rank_all_rows(
        table(spark, rows, "id int, price double"), "price", ["id"], "rank"
    )

    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    distinct_prices = list(dict.fromkeys(price for _, price in sorted_rows))
    expected = [
        (n, distinct_prices.index(row[1]) + 1, *row)
        for n, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows_equal(ranked_df, expected, ordered=True)
    assert largest_partition_share(ranked_df) < 0.25


def test_non_finite_values_are_ranked_in_spark_sort_order(spark):
    prices = [float("nan"), float("inf"), 0.0, float("-inf"), None]
    rows = [(row_id, prices[row_id // 400]) for row_id in range(2000)]
    ranked_df = rank_all_rows(
        table(spark, rows, "id int, price double"), "price", ["id"], "rank"
    )
    expected = [
        (row_id + 1, row_id // 400 + 1, row_id, price) for row_id, price in rows
    ]
    assert_rows_equal(ranked_df, expected, ordered=True)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", when(col("id") % 2 == 0, "even"))
    top_df = top_n_per_group(df, ["group"], [desc("id")], 2)
    assert_rows_equal(
        top_df, [(999, None, 1), (997, None, 2), (998, "even", 1), (996, "even", 2)]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_sample_based_prefilter_preserves_top_n_results(spark):
    choice = random.Random(6).choice
    rows = [
        (choice(["a", None]), choice([None, *range(500)]), row_id)
        for row_id in range(20_000)
    ]
    rows += [
        ("rare", None, 1),
        ("rare", 3, 2),
        *(("unscored", None, row_id) for row_id in range(900)),
    ]
    scores_df = table(spark, rows, "key string, score int, id int")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        top_df = top_n_by_score(scores_df, ["key"], "score", ["id"], 3)
        assert "_bar" in get_executed_plan(top_df)
    assert_rows_equal(
        top_df,
        collect_rows(top_n_per_group(scores_df, ["key"], [desc("score"), "id"], 3)),
    )


def test_best_per_group_breaks_ties_by_ascending_item(spark):
    rows = [("x", "b", 2), ("x", "a", 2), ("x", "0", 1), ("y", None, 5), ("y", "a", 5)]
    scores_df = table(spark, rows, "key string, item string, score int")
    assert_rows_equal(
        best_per_group(scores_df, ["key"], "item", "score"),
        [("x", "a", 2), ("y", None, 5)],
    )
