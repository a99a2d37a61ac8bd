"""Build a star schema from denormalized sales. Joins are null-safe, so every sale gets all keys."""

from collections.abc import Mapping
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping

from flatmart.functions.calendar import calendar_parts
from flatmart.functions.columns import text_sort_key
from flatmart.operators.joins import join_lookup
from flatmart.operators.numbering import assign_surrogate_keys
from flatmart.operators.profiling import approx_distinct_rows
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize
from flatmart.schemas import RAW_SALES, RESALE_FACT
from flatmart.warehouse.star import (
    DIMENSION_KEYS,
    DIMENSIONS,
    LOCATION,
    TIME,
    Dimension,
    Star,
)


def number_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate sales and assign a `transaction_id` from 1, ordered ascending by all columns."""
    return assign_surrogate_keys(sales.select(RAW_SALES.names), "transaction_id")


def build_dimension(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension table from `sales`, with surrogate keys from 1 in natural key order."""
    members = assign_surrogate_keys(sales.select(*dimension.natural_key), dimension.key)
    return with_derived_columns(members, dimension)


def extract_dimension_members(sales: DataFrame) -> dict[str, DataFrame]:
    """Return each dimension's distinct natural keys and their `sale_count`, in a single scan."""
    natural_keys = {dim.name: dim.natural_key for dim in DIMENSIONS}
    key_counts = sales.groupingSets(
        list(natural_keys.values()), *chain(*natural_keys.values())
    ).agg(
        count("*").alias("sale_count"),
        *(
            (grouping(key[0]) == 0).alias(f"is_{name}")
            for name, key in natural_keys.items()
        ),
    )
    members = materialize(key_counts)
    return {
        name: members.where(f"is_{name}").select(*natural_keys[name], "sale_count")
        for name in natural_keys
    }


def with_derived_columns(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add year, month number and quarter to the time dimension. Other dimensions are unchanged."""
    return (
        members.withColumns(calendar_parts(col("month")))
        if dimension is TIME
        else members
    )


def build_star(sales: DataFrame) -> Star:
    """Build a star schema with one fact row per distinct sale and deterministic surrogate keys."""
    spark = sales.sparkSession

    def build_dimensions() -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        extracted = extract_dimension_members(sales)
        jobs = {
            dim.name: partial(build_dimension, extracted[dim.name], dim)
            for dim in DIMENSIONS
        }
        return run_concurrently(spark, jobs), extracted

    results = run_concurrently(
        spark, {"sales": partial(number_sales, sales), "members": build_dimensions}
    )
    dimensions, member_counts = results["members"]
    fact = attach_keys(results["sales"], dimensions, member_counts).select(
        RESALE_FACT.names
    )
    return Star(resale=fact, **dimensions)


def attach_keys(
    sales: DataFrame,
    dimensions: Mapping[str, DataFrame],
    member_counts: Mapping[str, DataFrame] | None = None,
    texts_stay: bool = False,
) -> DataFrame:
    """Add the four surrogate keys, null if unmatched. Dimensions must have unique natural keys.

    Pass `member_counts` from `extract_dimension_members` to avoid a scan for hot keys. Set
    `texts_stay` if the natural key columns are kept downstream; it only affects the join order.
    """
    keyed = sales
    # The location join may shuffle, so run it where the rows are narrowest: last if the other joins
    # replace natural keys with surrogate keys, and first if they only add columns.
    for dimension in DIMENSIONS if texts_stay else reversed(DIMENSIONS):
        join_keys = dimension.natural_key
        lookup = dimensions[dimension.name].select(dimension.key, *join_keys)
        key_source, count_col = (
            (member_counts[dimension.name], "sale_count")
            if member_counts
            else (sales, None)
        )
        if dimension is LOCATION and not texts_stay:
            # A single string join key is cheaper to shuffle and compare than three.
            address = text_sort_key(join_keys).alias("_address")
            keyed = keyed.select("*", address)
            key_source = key_source.select("*", address)
            lookup = lookup.select(dimension.key, address)
            join_keys = ("_address",)
        keyed = join_lookup(
            keyed,
            lookup,
            join_keys,
            "left",
            null_safe=True,
            keys_from=key_source,
            counted_in=count_col,
        )
    return keyed.drop("_address")


def min_id_per_natural_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the lowest surrogate key per natural key, as stored dimensions may have duplicates."""
    return members.groupBy(*dimension.natural_key).agg(
        F.min(dimension.key).alias(dimension.key)
    )


def lookup_keys(sales: DataFrame, star: Star) -> DataFrame:
    """Add each sale's surrogate keys from `star` without dropping or duplicating rows."""
    lookups = {
        dim.name: min_id_per_natural_key(star.members(dim), dim) for dim in DIMENSIONS
    }
    return attach_keys(sales, lookups, texts_stay=True).select(
        *sales.columns, *DIMENSION_KEYS
    )


def estimate_star_size(sales: DataFrame) -> DataFrame:
    """Return `estimated_rows` for each table that `build_star` would produce, in a single scan."""
    table_keys = {"resale": RAW_SALES.names} | {
        dim.name: dim.natural_key for dim in DIMENSIONS
    }
    return (
        approx_distinct_rows(sales, table_keys)
        .unpivot("input_rows", list(table_keys), "table_name", "estimated_rows")
        .select("table_name", "estimated_rows", "input_rows")
    )
