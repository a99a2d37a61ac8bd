"""Read and write CSV with a header row, doubling embedded quotes and preserving whitespace.

An unquoted empty field is null, and a quoted one is an empty string.
"""

from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from flatmart.functions.columns import column
from flatmart.operators.validation import require_columns

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# U+FFFF is a Unicode noncharacter, so it is safe as a sentinel. It replaces Spark's defaults for
# two options (the empty string and NUL), which would otherwise be lost from the data.
READ_OPTIONS = _DIALECT | {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "nullValue": "\uffffnull\uffff",
    "charToEscapeQuoteEscaping": "\uffff",
}

_EXPORT_FORMAT = {
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Candidate types for schema inference, narrowest first. A double holds 15 digits exactly.
_TYPE_PATTERNS = {
    "int": "0|-?[1-9][0-9]*",
    "bigint": "0|-?[1-9][0-9]*",
    "double": r"-?(?:0|[1-9][0-9]{0,14})(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?)?|NaN|-?Infinity",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}

# Multiline CSV files cannot be split across tasks, so limit the size of exported files.
_MAX_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, append: bool = False, single_file: bool = False
) -> None:
    """Write a directory of CSV files with headers, overwriting it unless `append` is set.

    `single_file` repartitions to one partition and is intended for small tables.
    """
    writer = (df.repartition(1) if single_file else df).write.options(
        **_DIALECT, **_EXPORT_FORMAT
    )
    writer.option("maxRecordsPerFile", 0 if single_file else _MAX_ROWS_PER_FILE)
    # In a single-column table, an unquoted null would be a blank line, which readers skip.
    writer.option("quoteAll", len(df.columns) == 1)
    writer.csv(path, mode="append" if append else "overwrite")


def read_export(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = True
) -> DataFrame:
    """Read the output of `write_csv` losslessly.

    Empty strings become null if `keep_empty_text` is false or the table has only one column.
    """
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.options(**READ_OPTIONS, **_EXPORT_FORMAT, multiLine=has_strings)
    if not keep_empty_text or len(schema) == 1:
        reader.option("nullValue", "")
    return reader.schema(schema).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    infer_types: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory from any producer. Files must have a header row.

    Columns in `schema` are matched by name, and a missing column or malformed record is an error.
    Without a schema, types are inferred, or left as strings if `infer_types` is false.

    Files are splittable only if they have no multiline records. If `multi_line` is None, an extra
    scan checks for them.
    """
    if multi_line is None:
        multi_line = _has_multi_line_records(spark, path)
    raw_df = spark.read.options(**READ_OPTIONS, multiLine=multi_line).csv(path)
    if schema is None and infer_types:
        schema = infer_schema(raw_df)
    return raw_df if schema is None else parse_string_columns(raw_df, schema)


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type matching all values of each string column, in a single scan.

    Spark's built-in inference reads `10D`, `10F` and `10` as the same number, `007` as 7 and
    `2020-01` as a timestamp. Here such columns remain strings, as do columns with no values.
    """

    def match_types(value: Column) -> Column:
        matches = (
            when(
                value != "",
                value.rlike(rf"\A(?:{pattern})\z") & value.try_cast(dtype).isNotNull(),
            )
            for dtype, pattern in _TYPE_PATTERNS.items()
        )
        return array(*map(bool_and, matches))

    type_matches = df.agg(*(match_types(column(name)) for name in df.columns)).first()
    types = (
        next(compress(_TYPE_PATTERNS, matches), "string") for matches in type_matches
    )
    return StructType(list(map(StructField, df.columns, map(DataType.fromDDL, types))))


def parse_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in `schema`. A failed cast raises with the invalid value."""
    return require_columns(df, schema.names).select(
        [_parse_field(field) for field in schema]
    )


def _parse_field(field: StructField) -> Column:
    raw_value = column(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    cast_error = raise_error(concat(lit(f"Unreadable {field.name}: "), raw_value))
    parsed_value = coalesce(raw_value.try_cast(field.dataType), cast_error)
    return when(raw_value != "", parsed_value).alias(field.name)


def _has_multi_line_records(spark: SparkSession, path: str) -> bool:
    """Detect multiline records by checking for lines with unbalanced quotes."""
    quoted_lines = spark.read.text(path).where(col("value").contains('"'))
    return not quoted_lines.where(regexp_count("value", lit('"')) % 2 == 1).isEmpty()
