"""Tests for joins on null keys and on hot keys that account for a third of the rows."""

import pytest
from pyspark.sql.functions import avg, col, when

from flatmart.operators.joins import (
    find_hot_keys,
    join_fanout,
    join_group_stats,
    join_lookup,
    join_null_safe,
)
from tests.helpers import (
    assert_rows_equal,
    get_executed_plan,
    largest_partition_share,
    settings,
    table,
)

ROW_COUNT = 30_000
NAMES = {key: f"name {key}" for key in [None, *range(900)]}


def make_skewed_keys(hot_key: int | None) -> list[int | None]:
    """Return join keys where a third are `hot_key` and a tenth of the rest are not in `NAMES`."""
    return [hot_key if i % 3 == 0 else i % 1000 for i in range(ROW_COUNT)]


def run_lookup_join(spark, keys, key_type="bigint", **options):
    df = table(spark, [(key,) for key in keys], f"key {key_type}").repartition(32)
    lookup_df = table(spark, NAMES.items(), "key bigint, name string")
    return join_lookup(df, lookup_df, ["key"], **options)


def test_null_safe_join_matches_null_only_to_null(spark):
    left_df = table(spark, [(None, 0), ("", None), ("a", 1)], "text string, number int")
    right_df = table(
        spark, [(None, 0, "x"), ("", 0, "y")], "text string, number int, found string"
    )
    joined_df = join_null_safe(left_df, right_df, ["text", "number"], "left")
    assert_rows_equal(joined_df, [(None, 0, "x"), ("", None, None), ("a", 1, None)])


@pytest.mark.parametrize("hot", [7, None, -1], ids=["known", "null", "unknown"])
def test_skewed_join_balances_partitions_and_preserves_rows(spark, no_broadcast, hot):
    keys = make_skewed_keys(hot)
    joined_df = run_lookup_join(spark, keys, how="left", null_safe=True)
    assert_rows_equal(joined_df, [(key, NAMES.get(key)) for key in keys])
    assert largest_partition_share(joined_df) < 0.25


def test_hot_key_matches_across_integer_types(spark, no_broadcast):
    keys = make_skewed_keys(7)
    assert_rows_equal(
        run_lookup_join(spark, keys, "int"),
        [(key, NAMES[key]) for key in keys if key in NAMES],
    )


def test_small_lookup_table_is_broadcast_without_salting(spark):
    plan = get_executed_plan(run_lookup_join(spark, make_skewed_keys(7)))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_hot_keys_are_detected_only_in_skewed_data(spark):
    uniform_df = spark.range(ROW_COUNT).withColumn("key", col("id") % 1000)
    skewed_df = uniform_df.withColumn("key", when(col("id") % 3 > 0, col("key")))
    assert [
        len(find_hot_keys(df, ["key"]))
        for df in (skewed_df, uniform_df, uniform_df.limit(0))
    ] == [1, 0, 0]


def test_less_frequent_hot_keys_are_detected_with_many_partitions(spark):
    row_id = col("id")
    key = when(row_id % 200 == 1, -2).when(row_id % 3 == 0, -1).otherwise(row_id)
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, many_partitions_conf):
        shares = find_hot_keys(
            spark.range(3_000_000).withColumn("key", key), ["key"]
        ).values()
    assert sorted(shares) == pytest.approx([0.005, 1 / 3], rel=0.3)


def test_group_stats_are_joined_to_rows_with_non_null_keys(spark, either_join):
    df = table(
        spark, [("a", 1), ("a", 3), ("b", None), (None, 9)], "key string, value int"
    )
    joined_df = join_group_stats(df, ["key"], [avg("value").alias("mean")])
    assert_rows_equal(joined_df, [("a", 1, 2.0), ("a", 3, 2.0), ("b", None, None)])


def test_fanout_matches_left_join_row_count(spark):
    left_df = table(spark, [("a",), ("a",), (None,), ("lonely",)], "key string")
    right_df = table(
        spark, [("a",), ("a",), ("a",), (None,), (None,), ("unused",)], "key string"
    )
    fanout_df = join_fanout(left_df, right_df, ["key"])
    assert_rows_equal(fanout_df, [("a", 2, 3, 6), (None, 1, 2, 2), ("lonely", 1, 0, 1)])
    assert join_null_safe(left_df, right_df, ["key"], "left").count() == 6 + 2 + 1
