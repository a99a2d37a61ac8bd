"""File system utilities for local, HDFS and object store paths."""

from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class TemporaryFolder:
    """A temporary directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/flatmart-{uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names directly under `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on any file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def input_folders(df: DataFrame) -> set[str]:
    """Return the parent directories of the input files of `df`."""
    return {unquote(uri).rpartition("/")[0] for uri in df.inputFiles()}


def require_safe_overwrite(
    spark: SparkSession, output: str, paths: Iterable[str | None]
) -> None:
    """Raise `ValueError` if overwriting `output` would delete any of `paths`.

    Paths are compared in fully qualified form.
    """

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = _get_fs_and_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    output_prefix = qualify_path(output)
    for path in paths:
        if path and qualify_path(path).startswith(output_prefix):
            raise ValueError(f"Writing to {output} would replace {path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
