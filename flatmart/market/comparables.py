"""Comparable-sales valuation based on recent nearby sales of the same flat type."""

from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, struct, when

from flatmart.functions.calendar import calendar_parts
from flatmart.functions.columns import hash_columns
from flatmart.operators.distributions import trailing_medians
from flatmart.operators.duplicates import drop_duplicates
from flatmart.operators.joins import find_hot_keys, join_lookup
from flatmart.operators.reshaping import union_all
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import tasks_for

LOOK_BACK_MONTHS = 12
MIN_STREET_SALES = 5

_AREAS = {"street": ["town", "flat_type", "street_name"], "town": ["town", "flat_type"]}


def value_by_comparables(
    sales: DataFrame,
    months: int = LOOK_BACK_MONTHS,
    min_street_sales: int = MIN_STREET_SALES,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add `basis`, `comparable_count` and `estimate` columns to each sale.

    Comparables are sales with the same town and flat type, and a finite positive price and area,
    from the `months` months before the sale's month. If at least `min_street_sales` are on the same
    street, only those are used. The estimate is the sale's area times their median price per square
    metre, so later prices never affect it. A sale missing a town, type or valid month has no
    comparables and is not used as one. If `drop_repeats` is set, identical rows are deduplicated.

    Sales on non-skewed streets are shuffled once and valued with a window function. A town or a
    skewed street is too large for one task, so its medians are computed in slices and joined back.
    """
    spark = sales.sparkSession
    street_keys = _AREAS["street"]
    price = _finite_positive_or_null(col("resale_price"))
    area = _finite_positive_or_null(col("floor_area_sqm"))
    calendar = calendar_parts(col("month"))
    month_index = 12 * calendar["year"] + calendar["month_num"]
    num_partitions = tasks_for(spark, sales.count())
    hot_keys = list(find_hot_keys(sales, street_keys, partitions=num_partitions))
    is_hot_key = hash_columns(street_keys).isin(hot_keys)

    regular_df, skewed_df = sales.where(~is_hot_key).repartition(
        num_partitions, *street_keys
    ), sales.where(is_hot_key)
    if drop_repeats:
        regular_df, skewed_df = drop_duplicates(
            regular_df, dealt_by=street_keys
        ), drop_duplicates(skewed_df)
    regular_df, skewed_df = (
        df.withColumn("_month", month_index) for df in (regular_df, skewed_df)
    )
    window_baseline = _street_baseline(price / area, months, min_street_sales)
    prepared_df = materialize(
        union_all([regular_df.withColumn("_street", window_baseline), skewed_df])
    )
    sales_by_basis = {
        "street": prepared_df.where(is_hot_key).drop("_street"),
        "town": prepared_df.drop("_street"),
    }

    def compute_baselines(basis: str, min_count: int) -> DataFrame:
        unit_price_df = sales_by_basis[basis].withColumn("_unit_price", price / area)
        baseline = _baseline_struct(basis, col("value_count"), col("median"))
        return materialize(
            trailing_medians(
                unit_price_df, _AREAS[basis], "_month", "_unit_price", months
            )
            .where(col("value_count") >= min_count)
            .select(*_AREAS[basis], "_month", baseline.alias(f"_{basis}"))
        )

    actions = {"town": partial(compute_baselines, "town", 1)}
    if hot_keys:
        actions["street"] = partial(compute_baselines, "street", min_street_sales)
    baselines = run_concurrently(spark, actions)

    def join_baselines(df: DataFrame, basis: str) -> DataFrame:
        join_keys = [*_AREAS[basis], "_month"]
        return join_lookup(
            df, baselines[basis], join_keys, "left", keys_from=sales_by_basis[basis]
        )

    enriched_df = prepared_df.where(~is_hot_key)
    if hot_keys:
        enriched_df = enriched_df.unionByName(
            join_baselines(sales_by_basis["street"], "street")
        )
    enriched_df = join_baselines(enriched_df, "town")
    selected_baseline = coalesce("_street", "_town")
    return enriched_df.select(
        *sales.columns,
        selected_baseline["basis"].alias("basis"),
        coalesce(selected_baseline["value_count"], lit(0)).alias("comparable_count"),
        (area * selected_baseline["median"]).alias("estimate"),
    )


def _street_baseline(unit_price: Column, months: int, min_count: int) -> Column:
    """Return the trailing-window street baseline, or null with fewer than `min_count` comparables."""
    window = (
        Window.partitionBy(*_AREAS["street"])
        .orderBy("_month")
        .rangeBetween(-months, -1)
    )
    for name in (*_AREAS["street"], "_month"):
        unit_price = when(col(name).isNotNull(), unit_price)
    count = F.count(unit_price).over(window)
    median = percentile(unit_price, 0.5).over(window)
    return when(count >= max(min_count, 1), _baseline_struct("street", count, median))


def _baseline_struct(basis: str, count: Column, median: Column) -> Column:
    return struct(
        lit(basis).alias("basis"), count.alias("value_count"), median.alias("median")
    )


def _finite_positive_or_null(value: Column) -> Column:
    return when((value > 0) & (value < inf), value)
