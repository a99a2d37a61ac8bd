"""Read and write tables by path, and load them by name from a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flatmart import schemas
from flatmart.operators.validation import conform_to_schema
from flatmart.sources.csv_files import read_csv, read_export, write_csv

FILE_FORMATS = ("csv", "parquet")

_DECLARED_SCHEMAS = {
    "raw_resales": schemas.RAW_SALES,
    "resale_csv_lines": schemas.DELIVERED_LINES,
    "resale_fact": schemas.RESALE_FACT,
    "dim_location": schemas.DIM_LOCATION,
    "dim_flat": schemas.DIM_FLAT,
    "dim_lease": schemas.DIM_LEASE,
    "dim_time": schemas.DIM_TIME,
    "price_estimates": schemas.PRICE_ESTIMATES,
    "metrics_log": schemas.METRICS_LOG,
}

_log = logging.getLogger(__name__)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's `NAME.parquet` file or directory under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from `data_dir` with its declared schema, falling back to the stored schema."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the training and test sets from `data_dir`."""
    return load_table(spark, data_dir, "model_train"), load_table(
        spark, data_dir, "model_test"
    )


def read_table(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | None = None,
    infer_types: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read Parquet or CSV with a header. If `schema` is given, missing columns raise an error."""
    if _is_csv(file_format):
        return read_csv(spark, path, schema, infer_types, multi_line)
    df = spark.read.parquet(path)
    return df if schema is None else conform_to_schema(df, schema)


def write_table(df: DataFrame, path: str, file_format: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the written files."""
    _log.info("Writing %s to %s", file_format, path)
    if _is_csv(file_format):
        write_csv(df, path)
        return read_export(df.sparkSession, path, df.schema)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_csv(file_format: str) -> bool:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {FILE_FORMATS}"
        )
    return file_format == "csv"
