"""Reconcile an existing star schema with an extract that restates whole months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from flatmart.functions.columns import hash_columns
from flatmart.operators.duplicates import aggregate_duplicates
from flatmart.operators.joins import find_hot_keys, join_lookup
from flatmart.operators.numbering import add_row_numbers
from flatmart.operators.reshaping import union_all
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import fits_broadcast, tasks_for, materialize_for_join
from flatmart.schemas import RAW_SALES, RESALE_FACT
from flatmart.warehouse.merge import (
    get_next_ids,
    assign_extract_keys,
    canonical_id_mapping,
)
from flatmart.warehouse.star import DIMENSION_KEYS, DIMENSIONS, TIME, Star

_PRICE = "resale_price"
_IDS = ["transaction_id", *DIMENSION_KEYS]

# The columns that identify a sale apart from its price: the lowest id of each dimension member.
_CANONICAL_KEYS = [f"lowest_{key}" for key in DIMENSION_KEYS]


def restate(star: Star, sales: DataFrame) -> tuple[Star, DataFrame]:
    """Replace the sales of each month in `sales`, returning the restated star and a change log.

    Every sale must have a valid month. Existing sales missing from the extract are withdrawn, and
    new sales are added with new ids. If exactly one of each match on everything but price, the
    existing sale is corrected instead. Fact rows that do not match all four dimensions are kept.

    The log holds the `change`, the fact row and its previous `stored_price` (null if added).
    """
    next_ids = get_next_ids(star)
    extract = assign_extract_keys(star.tables(), next_ids, sales)
    # Valid months have four-digit years, which bounds the size of the collected list.
    time_ids = [
        row.time_id for row in star.time.join(extract.months, "month", "semi").collect()
    ]
    is_restated = coalesce(col(TIME.key).isin(time_ids), lit(False))

    existing = materialize(_with_canonical_keys(star.resale.where(is_restated), star))
    incoming = extract.sales.toDF(*_CANONICAL_KEYS, _PRICE)
    diff = _diff_sales(existing.dropna(subset=_CANONICAL_KEYS), incoming)
    new_sales = diff.where("change = 'added'").select(*_CANONICAL_KEYS, _PRICE)
    added = add_row_numbers(
        new_sales.toDF(*DIMENSION_KEYS, _PRICE),
        "transaction_id",
        next_ids["transaction_id"],
    )

    existing_diff = materialize_for_join(diff.where("stored > 0"))
    is_corrected = col("change") == "corrected"
    classified = (
        join_lookup(
            existing, existing_diff, [*_CANONICAL_KEYS, _PRICE], "left", null_safe=True
        )
        .withColumn("stored_price", col(_PRICE))
        .withColumn(_PRICE, when(is_corrected, col("new_price")).otherwise(col(_PRICE)))
        .select("change", *RESALE_FACT.names, "stored_price")
        .transform(materialize)
    )
    retained = classified.where("change IS DISTINCT FROM 'withdrawn'").select(
        RESALE_FACT.names
    )
    unaffected = Star.among(star.tables() | {"resale": star.resale.where(~is_restated)})
    changes = [
        classified.dropna(subset="change"),
        added.withColumn("change", lit("added")),
    ]
    return unaffected.union(
        Star(retained.unionByName(added), **extract.new)
    ), union_all(changes)


def sales_with_changes(star: Star, changes: DataFrame) -> DataFrame:
    """Return a restated star's current and withdrawn sales, with change type and previous values.

    `restate` gives added sales a contiguous range of new ids, so only corrections need a join.
    """
    change = col("change")
    transaction_id = col("transaction_id")
    min_id, max_id = (
        changes.where(change == "added")
        .agg(F.min(transaction_id), F.max(transaction_id))
        .first()
    )
    is_added = transaction_id.between(lit(min_id), lit(max_id))
    corrected = materialize_for_join(changes.where(change == "corrected").drop(_PRICE))
    facts = (
        join_lookup(star.resale, corrected, _IDS, "left")
        .withColumn(
            "change", coalesce(change, when(is_added, "added"), lit("unchanged"))
        )
        .withColumn("transaction_id", when(change != "added", transaction_id))
        .unionByName(changes.where(change == "withdrawn"))
    )
    if not fits_broadcast(corrected):
        # Materialize so that hot key detection does not repeat the shuffle join above.
        facts = materialize(facts)
    previous_price = when(change == "unchanged", col(_PRICE)).otherwise(
        col("stored_price")
    )
    return (
        Star.among(star.tables() | {"resale": facts})
        .denormalize()
        .select(
            change,
            transaction_id.alias("stored_transaction_id"),
            previous_price.alias("stored_price"),
            *RAW_SALES.names,
        )
    )


def _with_canonical_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Add the `_CANONICAL_KEYS` columns, null where a foreign key has no match."""
    result = facts
    for dim in DIMENSIONS:
        id_mapping = materialize_for_join(
            canonical_id_mapping(star.members(dim), dim.key, dim.natural_key)
        )
        lookup = id_mapping.toDF(dim.key, f"lowest_{dim.key}")
        result = join_lookup(result, lookup, [dim.key], "left", keys_from=facts)
    return result


def _diff_sales(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the sales found on only one side, with their `stored` count, `change` and `new_price`.

    A single shuffle co-locates sales that match on everything but price. Hot keys that would
    overload a task use aggregations instead of a window, so duplicates cannot cause skew.
    """
    sides = [
        existing.select(*_CANONICAL_KEYS, _PRICE, lit(True).alias("stored")),
        incoming.withColumn("reported", lit(True)),
    ]
    combined = union_all(sides)
    num_partitions = tasks_for(combined.sparkSession, combined.count())
    hot_keys = list(find_hot_keys(combined, _CANONICAL_KEYS, partitions=num_partitions))
    is_hot_key = hash_columns(_CANONICAL_KEYS).isin(hot_keys)

    def find_unmatched(df: DataFrame, *partition_cols: str) -> DataFrame:
        side_aggs = {"stored": count("stored"), "reported": F.max("reported")}
        aggregated = aggregate_duplicates(
            df, incoming.columns, dealt_by=partition_cols, **side_aggs
        )
        return aggregated.where("stored = 0 OR reported IS NULL")

    key_aggs = {
        "all_stored": F.sum("stored"),
        "all_reported": count("reported"),
        "new_price": F.max(when(col("reported"), col(_PRICE))),
    }
    key_window = Window.partitionBy(_CANONICAL_KEYS)
    diff = find_unmatched(
        combined.where(~is_hot_key).repartition(num_partitions, *_CANONICAL_KEYS),
        *_CANONICAL_KEYS,
    )
    diff = diff.withColumns(
        {name: agg.over(key_window) for name, agg in key_aggs.items()}
    )
    if hot_keys:
        hot_diff = materialize(find_unmatched(combined.where(is_hot_key)))
        hot_totals = hot_diff.groupBy(_CANONICAL_KEYS).agg(
            *(agg.alias(name) for name, agg in key_aggs.items())
        )
        diff = diff.unionByName(
            join_lookup(
                hot_diff, materialize_for_join(hot_totals), _CANONICAL_KEYS, "left"
            )
        )

    is_corrected = (col("all_stored") == 1) & (col("all_reported") == 1)
    change = (
        when(is_corrected, "corrected")
        .when(col("reported"), "added")
        .otherwise("withdrawn")
    )
    new_price = when(is_corrected, col("new_price")).alias("new_price")
    return materialize(
        diff.select(*incoming.columns, "stored", new_price, change.alias("change"))
    )
