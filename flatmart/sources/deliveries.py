"""Parse and validate untrusted CSV deliveries as a DataFrame of raw lines.

The DataFrame has the columns `file_name`, `line_no` and `line_text`. Line 1 is a file's header and
each subsequent line is one record. Lines are processed in any partition, so one large file
parallelizes as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    split,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from flatmart.functions.columns import column
from flatmart.functions.records import split_record
from flatmart.functions.text import is_plain_number
from flatmart.operators.joins import join_lookup
from flatmart.runtime.scratch import materialize
from flatmart.runtime.sizing import materialize_for_join

# Ordered narrowest to widest: each type holds all values of the preceding ones.
_INFERRED_TYPES = ("int", "bigint", "double", "string")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines at `path`, numbered per file. Large files are split across tasks."""
    return add_line_numbers(with_file_metadata(spark.read.text(path)))


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text source with its file path and `block` offset."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add per-file line numbers to `with_file_metadata` output, which must not be shuffled first."""
    lines = materialize(df.withColumn("place", monotonically_increasing_id()))
    # IDs are consecutive within a block, so one offset per block converts them to line numbers.
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = lines.groupBy("file_name", "block").agg(
        (last_line_no - F.max("place")).alias("shift")
    )
    return lines.join(materialize_for_join(offsets), ["file_name", "block"]).select(
        "file_name", (col("place") + col("shift")).alias("line_no"), "line_text"
    )


def missing_columns(
    lines: DataFrame, required: Sequence[str], fail: bool = False
) -> DataFrame:
    """Return one row per `file_name` and `missing_column`. Header names must match exactly.

    If `fail` is set and any columns are missing, raise a single `ValueError` listing them all.
    """
    expected = array(*map(lit, required))
    missing_names = coalesce(
        array_except(expected, split_record(col("header"))), expected
    )
    missing_df = (
        lines.select("file_name")
        .distinct()
        .join(_extract_headers(lines), "file_name", "left")
        .select("file_name", explode(missing_names).alias("missing_column"))
    )
    if fail:
        _raise_if_missing_columns(missing_df)
    return missing_df


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, from lines with the header's field count.

    Output columns: `file_name`, `position` (1-based), `column_name`, `data_type` and `value_count`
    (the number of non-empty values). Columns with no values default to string.
    """
    join_keys = ["file_name", "width", "position"]
    headers = _explode_fields(
        _extract_headers(lines).where(col("header") != ""), "header"
    )
    # Aggregate by field count first, so headers join to the aggregates instead of every line.
    column_stats = (
        _explode_fields(lines.where(col("line_no") > 1), "line_text")
        .where(col("field") != "")
        .groupBy(join_keys)
        .agg(
            F.max(_type_index(col("field"))).alias("widest"), count("*").alias("values")
        )
    )
    data_type = get(array(*map(lit, _INFERRED_TYPES)), col("widest"))
    return headers.join(column_stats, join_keys, "left").select(
        "file_name",
        (col("position") + 1).alias("position"),
        col("field").alias("column_name"),
        coalesce(data_type, lit("string")).alias("data_type"),
        coalesce("values", lit(0)).alias("value_count"),
    )


def parse_lines(
    lines: DataFrame, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Parse each line against `schema`, recording a rejection reason for invalid lines.

    Output columns: `file_name`, `line_no`, the schema's columns, `reason` and `line_text`. Valid
    lines have parsed values, with empty fields as null. Rejected lines have a reason and their raw
    text instead. If a header does not exactly match the schema's names, every line in that file is
    rejected. Valid headers are dropped.

    `lenient` also accepts quoted header names and any number that Spark can parse, such as
    `1.0E7` or `NaN`.
    """
    header = col("header")
    header_matches = (split_record(header) if lenient else split(header, ",")) == lit(
        schema.names
    )
    header_checks = materialize_for_join(
        _extract_headers(lines).select("file_name", header_matches.alias("_accepted"))
    )
    records = (
        join_lookup(lines, header_checks, ["file_name"], "left")
        .where((col("line_no") != 1) | ~col("_accepted"))
        .withColumn("_fields", split_record(col("line_text")))
    )
    raw_values = {
        field.name: get("_fields", index) for index, field in enumerate(schema)
    }
    parsed_df = records.withColumns(
        {
            field.name: _try_cast_field(raw_values[field.name], field, lenient)
            for field in schema
        }
    ).withColumn("reason", _rejection_reason(schema, raw_values))
    is_valid = col("reason").isNull()
    return parsed_df.select(
        "file_name",
        "line_no",
        *(when(is_valid, column(name)).alias(name) for name in schema.names),
        "reason",
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def rejection_summary(parsed_df: DataFrame) -> DataFrame:
    """Return `line_count` and `first_line_no` of rejected lines per `file_name` and `reason`."""
    return (
        parsed_df.groupBy("file_name", "reason").agg(
            count("reason").alias("line_count"), F.min("line_no").alias("first_line_no")
        )
        # Filtering on `reason` would trigger predicate pushdown and parse each line again.
        .where(col("line_count") > 0)
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.where(col("line_no") == 1)
    return first_lines.select("file_name", col("line_text").alias("header"))


def _explode_fields(lines: DataFrame, text_col: str) -> DataFrame:
    """Explode validly quoted lines into one row per field, with `position` and line `width`."""
    return (
        lines.select("file_name", split_record(col(text_col)).alias("fields"))
        .withColumn("width", size("fields"))
        # posexplode_outer avoids an inferred non-empty filter that would split each line again.
        .select(
            "file_name", "width", posexplode_outer("fields").alias("position", "field")
        )
        .where(col("field").isNotNull())
    )


def _type_index(value: Column) -> Column:
    """Return the index in `_INFERRED_TYPES` of the narrowest type that can represent `value`."""
    index = _INFERRED_TYPES.index
    return (
        when(~is_plain_number(value), index("string"))
        .when(value.contains("."), index("double"))
        .when(value.try_cast("int").isNotNull(), index("int"))
        .when(value.try_cast("bigint").isNotNull(), index("bigint"))
        .otherwise(index("double"))
    )


def _try_cast_field(value: Column, field: StructField, lenient: bool) -> Column:
    strict_numeric = isinstance(field.dataType, NumericType) and not lenient
    should_cast = is_plain_number(value) if strict_numeric else value != ""
    return when(should_cast, value.try_cast(field.dataType))


def _rejection_reason(schema: StructType, raw_values: dict[str, Column]) -> Column:
    """Return a line's first validation error, or null if the line is valid."""
    field_count = size("_fields")
    reason = (
        when(col("_accepted").isNull(), "file refused: no header")
        .when(~col("_accepted"), "file refused: unexpected header")
        .when(col("line_no") < 1, "line precedes the header")
        .when(col("_fields").isNull(), "malformed quoting")
        .when(
            field_count != len(schema),
            format_string(f"%d fields instead of {len(schema)}", field_count),
        )
    )
    for field in schema:
        if not isinstance(field.dataType, StringType):
            cast_failed = (raw_values[field.name] != "") & column(field.name).isNull()
            reason = reason.when(cast_failed, f"unreadable {field.name}")
    return reason


def _raise_if_missing_columns(missing_df: DataFrame) -> None:
    summary_df = missing_df.groupBy("missing_column").agg(
        count("*"), F.min("file_name")
    )
    errors = [
        f"{name} (in {file_count} of the files, such as {example_file})"
        for name, file_count, example_file in sorted(summary_df.collect())
    ]
    if errors:
        raise ValueError(f"The delivery lacks required columns: {', '.join(errors)}")
