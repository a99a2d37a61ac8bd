"""Intermediate results in the cluster's shared storage, where they survive executor loss."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from uuid import uuid4

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from flatmart.runtime.storage import TemporaryFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_STATES_PER_CHECKPOINT = 10

_LOCAL_MASTER = re.compile(r"local(-cluster)?(\[.*\])?")
_lock = threading.Lock()
_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_scoped_checkpoints: ContextVar[list[int] | None] = ContextVar(
    "scoped_checkpoints", default=None
)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The application's checkpoint folder, which lies under `spark.checkpoint.dir`.

    Only a session on one machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
            if not shared_dir and not _LOCAL_MASTER.fullmatch(sc.master):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
                )
            folder = (
                shared_dir
                or TemporaryFolder(spark, f"file:{tempfile.gettempdir()}").path
            )
            sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory.

    Its contents are deleted when the enclosing `scratch_scope` exits, or otherwise at process exit.
    """
    folder = _scoped_folder.get() or _application_folder(spark)
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables and checkpoints created in the block on exit.

    Results used after the block must not depend on them.
    """
    folder = TemporaryFolder(spark, ensure_checkpoint_folder(spark))
    checkpoint_ids: list[int] = []
    folder_token = _scoped_folder.set(folder)
    checkpoints_token = _scoped_checkpoints.set(checkpoint_ids)
    try:
        yield
    finally:
        _scoped_folder.reset(folder_token)
        _scoped_checkpoints.reset(checkpoints_token)
        folder.remove()
        for rdd_id in checkpoint_ids:
            _free_checkpoint(spark, rdd_id)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to Parquet and read it back, giving later plans pruning and size statistics."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint, preserving its partitioning and row order."""
    ensure_checkpoint_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if (checkpoint_ids := _scoped_checkpoints.get()) is not None:
        checkpoint_ids.append(checkpointed._jdf.queryExecution().logical().rdd().id())
    return checkpointed


@contextmanager
def successive_states(spark: SparkSession) -> Iterator[Callable[[RDD], RDD]]:
    """Yield a function that persists the state RDD of each iteration.

    The caller must compute each state before passing the next. Every tenth state is also reliably
    checkpointed, so only a few iterations are recomputed after executor loss. States are released
    once no later state depends on them, and all are released on exit.
    """
    ensure_checkpoint_folder(spark)
    cached_rdds: list[RDD] = []
    checkpoint_ids: list[int] = []
    iterations = count(1)

    def persist_state(state: RDD) -> RDD:
        release_states(keep_last=1)
        cached_rdds.append(state.persist(StorageLevel.MEMORY_AND_DISK))
        if next(iterations) % _STATES_PER_CHECKPOINT == 0:
            state.checkpoint()
            checkpoint_ids.append(state.id())
        return state

    def release_states(keep_last: int) -> None:
        while len(cached_rdds) > keep_last:
            cached_rdds.pop(0).unpersist()
        while len(checkpoint_ids) > keep_last:
            _free_checkpoint(spark, checkpoint_ids.pop(0))

    try:
        yield persist_state
    finally:
        release_states(keep_last=0)


def _free_checkpoint(spark: SparkSession, rdd_id: int) -> None:
    """Delete an RDD's checkpoint as Spark's ContextCleaner does, but without waiting for GC."""
    checkpoint_data = spark._jvm.org.apache.spark.rdd.ReliableRDDCheckpointData
    checkpoint_data.cleanCheckpoint(spark.sparkContext._jsc.sc(), rdd_id)


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = ensure_checkpoint_folder(spark)
    with _lock:
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(spark, parent)
        return _application_folders[parent]
