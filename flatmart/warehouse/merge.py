"""Compute the inserts for an incremental load of an extract into an existing star schema."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set

from flatmart.operators.duplicates import (
    DUPLICATE_COUNT,
    count_duplicates,
    find_new_rows,
    find_candidate_matches,
)
from flatmart.operators.joins import join_lookup, join_null_safe
from flatmart.operators.numbering import add_row_numbers
from flatmart.operators.reshaping import union_with_label, union_all
from flatmart.operators.validation import conform_to_schema
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import materialize_for_join
from flatmart.schemas import RAW_SALES
from flatmart.warehouse.build import (
    attach_keys,
    min_id_per_natural_key,
    extract_dimension_members,
    with_derived_columns,
)
from flatmart.warehouse.star import DIMENSION_KEYS, DIMENSIONS, TIME, Dimension, Star

# An extract with more distinct month values than this is compared with the full fact table.
MAX_LISTED_MONTHS = 1000


@dataclass(frozen=True)
class KeyedExtract:
    """An extract reduced to four surrogate keys and a price, far cheaper to shuffle than strings.

    Per dimension, `known` holds at least the existing rows for the members in the extract, and
    `new` holds the remaining members with newly assigned ids. `months` has `sale_count` per month.
    """

    sales: DataFrame
    months: DataFrame
    known: dict[str, DataFrame]
    new: dict[str, DataFrame]


def compute_star_inserts(star: Star, sales: DataFrame) -> Star:
    """Return the rows to insert into each table so that `star` holds every distinct row of `sales`.

    New ids are greater than any in use, so existing references stay valid and orphaned fact rows
    stay unmatched. After a partial write, dimensions first, a rerun returns exactly the remaining
    rows. This makes every load restartable.
    """
    return compute_incremental_inserts(
        star.tables(), lambda _: star.resale, get_next_ids(star), sales
    )


def compute_incremental_inserts(
    dimensions: Mapping[str, DataFrame],
    read_facts: Callable[[Sequence[int] | None], DataFrame],
    next_ids: Mapping[str, int],
    sales: DataFrame,
) -> Star:
    """Compute inserts like `compute_star_inserts`, using known next ids and a pruned fact read.

    `read_facts` must return at least the fact rows with the given time ids, or all rows for None.
    """
    extract = assign_extract_keys(dimensions, next_ids, sales)
    jobs = {
        "months": partial(_get_time_ids_and_row_count, extract),
        "twins": partial(_dimensions_with_duplicates, extract.known),
    }
    (time_ids, sale_count), dims_with_duplicates = run_concurrently(
        sales.sparkSession, jobs
    ).values()

    existing_facts = read_facts(time_ids)
    if time_ids is not None:
        existing_facts = existing_facts.where(col(TIME.key).isin(time_ids))
    new_facts = find_new_rows(
        extract.sales,
        _remap_to_canonical_ids(existing_facts, extract.known, dims_with_duplicates),
        sale_count,
    )
    return Star(
        add_row_numbers(new_facts, "transaction_id", next_ids["transaction_id"]),
        **extract.new
    )


def get_next_ids(star: Star) -> dict[str, int]:
    """Return the next id for each key column: its maximum across all tables of `star`, plus one."""
    keys = ["transaction_id", *DIMENSION_KEYS]
    max_ids = union_all(star.tables().values()).agg(*map(F.max, keys)).first()
    return {key: (value or 0) + 1 for key, value in zip(keys, max_ids)}


def assign_extract_keys(
    dimensions: Mapping[str, DataFrame], next_ids: Mapping[str, int], sales: DataFrame
) -> KeyedExtract:
    """Assign each sale its four surrogate keys: each member's lowest existing id, or a new one."""
    sales = conform_to_schema(sales, RAW_SALES)
    member_counts = extract_dimension_members(sales)

    def split_existing_and_new(dimension: Dimension) -> tuple[DataFrame, DataFrame]:
        incoming = member_counts[dimension.name].select(*dimension.natural_key)
        existing = materialize_for_join(
            find_candidate_matches(dimensions[dimension.name], incoming)
        )
        new_members = add_row_numbers(
            find_new_rows(incoming, existing), dimension.key, next_ids[dimension.key]
        )
        return existing, with_derived_columns(new_members, dimension)

    jobs = {dim.name: partial(split_existing_and_new, dim) for dim in DIMENSIONS}
    splits = run_concurrently(sales.sparkSession, jobs)
    lookups = {
        dim.name: min_id_per_natural_key(union_all(splits[dim.name]), dim)
        for dim in DIMENSIONS
    }
    keyed = attach_keys(sales, lookups, member_counts).select(
        *DIMENSION_KEYS, "resale_price"
    )
    return KeyedExtract(
        sales=materialize(keyed),
        months=member_counts[TIME.name],
        known={name: known for name, (known, _) in splits.items()},
        new={name: new for name, (_, new) in splits.items()},
    )


def canonical_id_mapping(
    members: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Map each dimension id to the `lowest_id` among rows with the same `attributes`."""
    canonical_ids = members.groupBy(*attributes).agg(F.min(key).alias("lowest_id"))
    return join_lookup(members, canonical_ids, attributes, null_safe=True).select(
        key, "lowest_id"
    )


def _get_time_ids_and_row_count(
    extract: KeyedExtract,
) -> tuple[list[int] | None, int | None]:
    """Return the extract's existing time ids and row count, or (None, None) for too many months."""
    months = join_null_safe(extract.months, extract.known[TIME.name], ["month"], "left")
    month_rows = months.limit(MAX_LISTED_MONTHS + 1).collect()
    if len(month_rows) > MAX_LISTED_MONTHS:
        return None, None
    sale_counts = {row.month: row.sale_count for row in month_rows}
    return [row.time_id for row in month_rows if row.time_id is not None], sum(
        sale_counts.values()
    )


def _dimensions_with_duplicates(dimensions: Mapping[str, DataFrame]) -> list[Dimension]:
    """Return the dimensions that contain duplicate natural keys."""
    duplicate_counts = {
        dim.name: count_duplicates(
            dimensions[dim.name].select(*dim.natural_key)
        ).select(DUPLICATE_COUNT)
        for dim in DIMENSIONS
    }
    affected = (
        union_with_label(duplicate_counts, "name")
        .where(col(DUPLICATE_COUNT) > 1)
        .agg(collect_set("name"))
    )
    (names,) = affected.first()
    return [dim for dim in DIMENSIONS if dim.name in names]


def _remap_to_canonical_ids(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    dims_with_duplicates: Sequence[Dimension],
) -> DataFrame:
    """Replace foreign keys to duplicate members with the canonical ids a lookup would return."""
    remapped = facts
    for dim in dims_with_duplicates:
        id_mapping = canonical_id_mapping(
            dimensions[dim.name], dim.key, dim.natural_key
        )
        duplicate_ids = materialize_for_join(
            id_mapping.where(col(dim.key) != col("lowest_id"))
        )
        remapped = (
            join_lookup(remapped, duplicate_ids, [dim.key], "left", keys_from=facts)
            .withColumn(dim.key, coalesce("lowest_id", dim.key))
            .select(facts.columns)
        )
    return remapped
