"""Repair the integrity issues found by a star schema audit, so that no sale is double-counted."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from flatmart.operators.joins import join_lookup
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import materialize_for_join
from flatmart.schemas import RESALE_FACT
from flatmart.warehouse.merge import canonical_id_mapping
from flatmart.warehouse.star import DIMENSION_KEYS, DIMENSIONS, Star


def repair_star(star: Star) -> tuple[Star, DataFrame]:
    """Return the repaired star and the quarantined fact rows, unmodified and with a `reason`.

    Dimension rows that differ only by id are deduplicated to the lowest id. A fact row with an
    unmatched foreign key is an `orphan`. Among a transaction's other rows, which differ in
    `flat_id`, the one with the lowest is kept and the rest are marked `multiplied`. Kept rows get
    the canonical ids and a `stored_flat_id` that traces them back to the original row.
    """
    dimensions, facts = {}, star.resale
    for dim in DIMENSIONS:
        members = star.members(dim)
        attributes = members.drop(dim.key).columns
        deduplicated = members.groupBy(attributes).agg(F.min(dim.key).alias(dim.key))
        dimensions[dim.name] = deduplicated.select(members.columns)
        id_mapping = materialize_for_join(
            canonical_id_mapping(members, dim.key, attributes)
        )
        lookup = id_mapping.toDF(dim.key, f"merged_{dim.key}")
        facts = join_lookup(facts, lookup, [dim.key], "left", keys_from=star.resale)

    canonical_ids = {key: col(f"merged_{key}") for key in DIMENSION_KEYS}
    is_orphan = reduce(or_, (column.isNull() for column in canonical_ids.values()))
    facts = materialize(facts)
    duplicate_transactions = (
        facts.where(~is_orphan)
        .groupBy("transaction_id")
        .agg(F.min("flat_id").alias("first_flat_id"), count("*").alias("listings"))
        .where("listings > 1")
    )
    is_duplicate = col("flat_id") > col("first_flat_id")
    reason = when(is_orphan, "orphan").when(is_duplicate, "multiplied")
    joined = join_lookup(
        facts, materialize_for_join(duplicate_transactions), ["transaction_id"], "left"
    )

    valid_facts = joined.where(reason.isNull()).withColumn(
        "stored_flat_id", col("flat_id")
    )
    repaired = valid_facts.withColumns(canonical_ids).select(
        *RESALE_FACT.names, "stored_flat_id"
    )
    quarantine = joined.where(reason.isNotNull()).select(
        *RESALE_FACT.names, reason.alias("reason")
    )
    return Star(resale=repaired, **dimensions), quarantine
