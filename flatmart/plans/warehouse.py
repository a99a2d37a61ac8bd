"""Queries that build a star schema from the extract, or inspect and update the stored one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from flatmart.jobs.market import PREVIEW_ROWS
from flatmart.jobs.warehouse import (
    build_warehouse,
    merge_into_warehouse,
    repair_warehouse,
    restate_warehouse,
)
from flatmart.operators.duplicates import drop_duplicates
from flatmart.operators.joins import join_fanout
from flatmart.operators.profiling import preview, schema_report
from flatmart.operators.reshaping import union_with_label
from flatmart.runtime.scratch import scratch_path
from flatmart.schemas import RAW_SALES
from flatmart.sources.tables import load_table, table_path
from flatmart.warehouse.audit import audit_star
from flatmart.warehouse.build import (
    build_dimension,
    estimate_star_size,
    lookup_keys,
    number_sales,
)
from flatmart.warehouse.restatement import sales_with_changes
from flatmart.warehouse.star import (
    DIMENSION_KEYS,
    FLAT,
    LEASE,
    LOCATION,
    STORED_NAMES,
    TIME,
    Star,
    load_star,
)

# An example ad hoc query. It reads all five views and also runs in DuckDB.
# Sales are pre-aggregated by address, so a hot key cannot skew the join to the growing dimension.
LEADING_TYPES_SQL = """
WITH per_address AS (
    SELECT location_id, year, flat_type, count(*) AS sales, sum(resale_price) AS prices,
           sum(year - lease_commence_date) AS ages, count(year - lease_commence_date) AS aged
    FROM resale
    JOIN flat USING (flat_id)
    JOIN lease USING (lease_id)
    JOIN time USING (time_id)
    GROUP BY location_id, year, flat_type
), per_type AS (
    SELECT town, year, flat_type, CAST(sum(sales) AS BIGINT) AS sale_count, sum(prices) AS revenue,
           sum(ages) / nullif(sum(aged), 0) AS mean_flat_age
    FROM per_address
    JOIN location USING (location_id)
    GROUP BY town, year, flat_type
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY town, year ORDER BY revenue DESC NULLS LAST, flat_type NULLS FIRST
           ) AS place
    FROM per_type
)
SELECT town, year, flat_type, sale_count, revenue, mean_flat_age
FROM ranked
WHERE place = 1
ORDER BY town NULLS FIRST, year NULLS FIRST
"""


def star_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the extract and read its fact table back from CSV."""
    return build_warehouse(_load_sales(spark, data_dir), scratch_path(spark, "star"))[
        "resale"
    ]


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract with the stored star schema and return all sales, flagging new ones."""
    existing = load_star(spark, data_dir)
    merged = merge_into_warehouse(
        existing, _load_sales(spark, data_dir), scratch_path(spark, "star")
    )
    max_existing_id = existing.resale.agg(F.max("transaction_id")).scalar()
    is_new = coalesce(col("transaction_id") > max_existing_id, lit(True))
    return merged.denormalize().select(
        "transaction_id", is_new.alias("is_new"), *RAW_SALES.names
    )


def star_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the months covered by the extract and return the sales with their change type."""
    existing = load_star(spark, data_dir)
    output_dir = scratch_path(spark, "star")
    outputs = restate_warehouse(existing, _load_sales(spark, data_dir), output_dir)
    return sales_with_changes(Star.among(outputs), outputs["changes"])


def star_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the star schema and return all fact rows, marked as kept or quarantined."""
    outputs = repair_warehouse(load_star(spark, data_dir), scratch_path(spark, "star"))
    valid = outputs["resale"].withColumn("status", lit("kept"))
    quarantined = outputs["quarantine"].withColumns(
        {"status": col("reason"), "stored_flat_id": col("flat_id")}
    )
    columns = [
        "transaction_id",
        "stored_flat_id",
        "status",
        *DIMENSION_KEYS,
        "resale_price",
    ]
    return valid.select(columns).union(quarantined.select(columns))


def number_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic ids to the distinct sales in the extract."""
    return number_sales(_load_sales(spark, data_dir))


def build_location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct addresses with surrogate keys."""
    return build_dimension(_load_sales(spark, data_dir), LOCATION)


def build_flat_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct flat configurations with surrogate keys."""
    return build_dimension(_load_sales(spark, data_dir), FLAT)


def build_lease_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct leases with surrogate keys."""
    return build_dimension(_load_sales(spark, data_dir), LEASE)


def build_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's distinct months with surrogate key, year, month number and quarter."""
    return build_dimension(_load_sales(spark, data_dir), TIME)


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate the size of each table in a star schema built from the extract."""
    return estimate_star_size(_load_sales(spark, data_dir))


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each extract row's keys in the stored dimensions; unmatched members get null."""
    return lookup_keys(_load_sales(spark, data_dir), load_star(spark, data_dir))


def join_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fan-out of joining sales to the flat dimension on type and model only."""
    sales = drop_duplicates(_load_sales(spark, data_dir))
    flats = load_table(spark, data_dir, "dim_flat")
    return join_fanout(sales, flats, ["flat_type", "flat_model"]).withColumnsRenamed(
        {"left_rows": "sale_count", "right_rows": "flat_variants"}
    )


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the stored star schema into one wide sales table."""
    return load_star(spark, data_dir).denormalize()


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored star schema for orphan keys, unused members and duplicated sales."""
    return audit_star(load_star(spark, data_dir))


def star_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actual columns, types and sizes of the five tables, ignoring declared schemas."""
    reports = {
        name: schema_report(spark.read.parquet(table_path(data_dir, name)))
        for name in STORED_NAMES.values()
    }
    return union_with_label(reports, "table_name")


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the stored fact table."""
    fact = load_table(spark, data_dir, "resale_fact")
    return preview(fact, PREVIEW_ROWS, order_by=["transaction_id", "flat_id"])


def star_adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = LEADING_TYPES_SQL
) -> DataFrame:
    """Run SQL on the star schema; defaults to the top flat type by revenue per town and year."""
    return load_star(spark, data_dir).sql(statement)


def _load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "raw_resales")
