"""Sales aggregates by dimension attributes, shared by most market queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from flatmart.functions.housing import (
    area_band,
    floor_band,
    lease_band,
    storey_price_band,
)
from flatmart.operators.joins import join_lookup
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import fits_broadcast
from flatmart.warehouse.star import (
    DIMENSIONS,
    FLAT,
    LEASE,
    LOCATION,
    SCHEMAS,
    Dimension,
    Star,
)

# Derived attributes, mapped to their dimension, source column and banding function.
_BANDS = {
    "area_group": (FLAT, "floor_area_sqm", area_band),
    "floor_group": (FLAT, "storey_range", floor_band),
    "storey_band": (FLAT, "storey_range", storey_price_band),
    "lease_status": (LEASE, "remaining_lease", lease_band),
}

_DIMENSION_BY_ATTRIBUTE = {
    name: dim for dim in DIMENSIONS for name in SCHEMAS[dim.name].names
} | {name: dimension for name, (dimension, _, _) in _BANDS.items()}

_KEYS = {dim.key for dim in DIMENSIONS}

# Measure columns and the functions that merge their partial aggregates.
_AGGREGATIONS = {
    "sale_count": F.sum,
    "priced_count": F.sum,
    "revenue": F.sum,
    "min_price": F.min,
    "max_price": F.max,
    "unit_priced_count": F.sum,
    "unit_price_sum": F.sum,
}


def mean_price() -> Column:
    """Return the mean of the non-null prices from a row of totals."""
    return try_divide("revenue", "priced_count")


def mean_unit_price() -> Column:
    """Return the mean of per-sale prices per square metre. Requires totals joined to `FLAT`."""
    return try_divide("unit_price_sum", "unit_priced_count")


def price_range() -> Column:
    """Return the maximum price minus the minimum price from a row of totals."""
    return col("max_price") - col("min_price")


@dataclass(frozen=True)
class Market:
    """A star schema with optional precomputed rollups."""

    star: Star
    rollups: tuple[tuple[tuple[str, ...], DataFrame], ...] = ()

    def totals(self, *by: str, matching: Sequence[Dimension] = ()) -> DataFrame:
        """Return sales totals grouped by the attributes in `by`.

        Only sales with a match in those attributes' dimensions and in `matching` are included.
        """
        dimensions = _required_dimensions(by) | set(matching)
        for attributes, rollup in self.rollups:
            if set(attributes) <= _KEYS:
                if dimensions <= _required_dimensions(attributes):
                    return _aggregate_by_attributes(rollup, self.star, by, dimensions)
            elif (
                set(by) <= set(attributes)
                and _required_dimensions(attributes) == dimensions
            ):
                return _aggregate_totals(rollup, by)
        return _aggregate_by_attributes(
            _as_totals(self.star.resale), self.star, by, dimensions
        )

    def with_rollups(self, groupings: Mapping[str, Sequence[str]]) -> "Market":
        """Return a copy with materialized rollups so that coarser queries skip the fact table.

        A grouping with only dimension keys is aggregated before any join, so it can serve queries
        on any of those dimensions.
        """

        def build_rollup(by: Sequence[str]) -> tuple[tuple[str, ...], DataFrame]:
            keys_only = set(by) <= _KEYS
            totals = (
                _aggregate_totals(_as_totals(self.star.resale), by)
                if keys_only
                else self.totals(*by)
            )
            return tuple(by), materialize(totals)

        actions = {name: partial(build_rollup, by) for name, by in groupings.items()}
        new_rollups = run_concurrently(self.star.resale.sparkSession, actions)
        return replace(self, rollups=(*self.rollups, *new_rollups.values()))


def _required_dimensions(attributes: Sequence[str]) -> set[Dimension]:
    return {_DIMENSION_BY_ATTRIBUTE[name] for name in attributes}


def _aggregate_by_attributes(
    keyed_totals: DataFrame, star: Star, by: Sequence[str], dimensions: set[Dimension]
) -> DataFrame:
    df = keyed_totals
    for dimension in DIMENSIONS:
        if dimension in dimensions and dimension is not LOCATION:
            dimension_df = _dimension_with_bands(star, dimension, by)
            df = join_lookup(df, dimension_df, [dimension.key], keys_from=keyed_totals)
    if FLAT in dimensions:
        df = _with_unit_prices(df)
    if LOCATION in dimensions:
        locations = star.members(LOCATION, by)
        if not fits_broadcast(locations):
            # Pre-aggregate before the shuffle join so that even hot location keys have few rows.
            non_location_cols = [
                name for name in by if _DIMENSION_BY_ATTRIBUTE[name] is not LOCATION
            ]
            df = _aggregate_totals(df, [LOCATION.key, *non_location_cols])
        df = df.join(locations, LOCATION.key)
    return _aggregate_totals(df, by)


def _dimension_with_bands(
    star: Star, dimension: Dimension, by: Sequence[str]
) -> DataFrame:
    """Add band columns to a dimension, computing them once per dimension row instead of per sale."""
    bands = {
        name: band_fn(col(source_col))
        for name, (source_dimension, source_col, band_fn) in _BANDS.items()
        if source_dimension is dimension and name in by
    }
    return star.members(dimension).withColumns(bands)


def _as_totals(fact_df: DataFrame) -> DataFrame:
    price = col("resale_price")
    return fact_df.withColumns(
        {
            "sale_count": lit(1),
            "priced_count": price.isNotNull().cast("int"),
            "revenue": price,
            "min_price": price,
            "max_price": price,
        }
    )


def _with_unit_prices(flat_totals: DataFrame) -> DataFrame:
    unit_price_sum = try_divide("revenue", "floor_area_sqm")
    valid_count = when(unit_price_sum.isNotNull(), col("priced_count")).otherwise(0)
    return flat_totals.withColumns(
        {"unit_priced_count": valid_count, "unit_price_sum": unit_price_sum}
    )


def _aggregate_totals(df: DataFrame, by: Sequence[str]) -> DataFrame:
    measure_cols = [name for name in df.columns if name in _AGGREGATIONS]
    return df.groupBy(*by).agg(
        *(_AGGREGATIONS[name](name).alias(name) for name in measure_cols)
    )
