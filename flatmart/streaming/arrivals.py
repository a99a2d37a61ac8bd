"""Read incoming files as typed micro-batches and run streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from flatmart.runtime.scratch import materialize, scratch_scope
from flatmart.runtime.storage import is_file
from flatmart.sources.csv_files import READ_OPTIONS, parse_string_columns
from flatmart.sources.deliveries import (
    with_file_metadata,
    add_line_numbers,
    parse_lines,
)
from flatmart.sources.tables import write_table

# By default Spark ignores files a week older than the newest, which could drop late deliveries.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStream:
    """A stream of rows matching `schema`, or of raw CSV lines to parse if `unparsed` is set."""

    stream: DataFrame
    schema: StructType
    unparsed: bool = False
    quarantine: str | None = None

    def for_each_batch(
        self, handler: Callable[[DataFrame, int], None], checkpoint: str
    ) -> DataStreamWriter:
        """Return a writer that calls `handler` with each batch's valid rows and batch ID.

        A batch may be replayed after a restart. Rejected lines are written to `batch=ID` in the
        quarantine directory, which defaults to a subdirectory of the checkpoint.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                if self.unparsed:
                    quarantine_dir = self.quarantine or f"{checkpoint}/quarantine"
                    batch_df = self._good_rows(
                        batch_df, f"{quarantine_dir}/batch={batch_id}"
                    )
                handler(batch_df, batch_id)

        return self.stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )

    def _good_rows(self, lines: DataFrame, quarantine_path: str) -> DataFrame:
        parsed_df = materialize(
            parse_lines(add_line_numbers(lines), self.schema, lenient=True)
        )
        rejected_df = parsed_df.dropna(subset="reason").select(
            "file_name", "line_no", "reason", "line_text"
        )
        if not rejected_df.isEmpty():
            write_table(rejected_df, quarantine_path, "parquet")
        return parsed_df.where(parsed_df.reason.isNull()).select(self.schema.names)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    quarantine_dir: str | None = None,
    multi_line: bool = False,
) -> FileStream:
    """Stream Parquet or CSV with a header from `path`, which may be a directory or a single file.

    CSV is read line by line, so large files are splittable. Invalid lines and files with a
    mismatched header are quarantined. With `multi_line`, quoted values may contain line breaks,
    but each file is read by a single task and a malformed record fails the query.
    """
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is not None:
        reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, path):
        # The file source only accepts a directory or glob, so convert the file name to a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    if file_format != "csv":
        return FileStream(reader.schema(schema).load(path, file_format), schema)
    if not multi_line:
        return FileStream(
            with_file_metadata(reader.text(path)), schema, True, quarantine_dir
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        reader.options(**READ_OPTIONS, multiLine=True).schema(string_schema).csv(path)
    )
    return FileStream(parse_string_columns(raw_df, schema), schema)


def start(writer: DataStreamWriter, interval: str | None = None) -> StreamingQuery:
    """Start a query that triggers at `interval`, such as "1 minute".

    Without an interval, the query processes the available files and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def process_available_files(writer: DataStreamWriter) -> None:
    """Process all available files and block until the query terminates."""
    start(writer).awaitTermination()
