"""Helpers to union and unpivot DataFrames, and to build them from literals."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, NumericType, StructType

from flatmart.functions.columns import column


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals, so that executors do not need to run Python."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    structs = [struct(*map(lit, row)).cast(struct_type) for row in rows]
    inlined = inline(array(*structs).cast(ArrayType(struct_type)))
    return spark.range(1, numPartitions=1).select(inlined).limit(len(structs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending each row's source name as `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unpivot_to_cells(df: DataFrame, row_key: str) -> DataFrame:
    """Unpivot to one row per cell: `row_key`, `column_name`, and `text_value` or `number_value`.

    This long format lets tables with different schemas be unioned.
    """
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    cells = []
    for field in df.drop(row_key).schema:
        value = column(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        cells.append(
            struct(
                lit(field.name).alias("column_name"),
                (null_string if is_numeric else value.cast("string")).alias(
                    "text_value"
                ),
                (value.cast("double") if is_numeric else null_double).alias(
                    "number_value"
                ),
            )
        )
    return df.select(row_key, inline(array(*cells)))
