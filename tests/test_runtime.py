"""Tests for shared scratch storage and concurrent Spark actions."""

import re
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

import flatmart
from flatmart.runtime.concurrency import run_concurrently
from flatmart.runtime.scratch import (
    checkpoint,
    ensure_checkpoint_folder,
    materialize,
    scratch_scope,
)
from flatmart.runtime.sizing import fits_broadcast, materialize_for_join
from flatmart.runtime.storage import require_safe_overwrite
from tests.helpers import list_checkpoints


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def mock_cluster_session(**conf: str) -> Mock:
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
    ensure_checkpoint_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        ensure_checkpoint_folder(mock_cluster_session())


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    unscoped_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        results = run_concurrently(
            spark, {"table": lambda: materialize(spark.range(3))}
        )
        scoped_dir = get_input_dir(results["table"])
        assert scoped_dir.is_relative_to(urlparse(ensure_checkpoint_folder(spark)).path)
        assert scoped_dir.exists()
    assert not scoped_dir.exists()
    assert unscoped_dir.exists()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    actions = {
        "fails": lambda: 1 / 0,
        "counts": lambda: counts.append(spark.range(5).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, actions)
    assert counts == [5]


def test_small_aggregate_of_large_table_is_broadcastable_once_materialized(spark):
    df = spark.range(5_000_000)
    counts_df = df.groupBy((df.id % 3).alias("key")).count()
    assert not fits_broadcast(counts_df)
    assert fits_broadcast(materialize_for_join(counts_df))


def test_scratch_scope_cleans_up_only_its_own_checkpoints(spark):
    unscoped_df = checkpoint(spark.range(3))
    initial_checkpoints = list_checkpoints(spark)
    with scratch_scope(spark):
        run_concurrently(spark, {"rows": lambda: checkpoint(spark.range(3))})
        assert list_checkpoints(spark) > initial_checkpoints
    assert list_checkpoints(spark) == initial_checkpoints
    assert unscoped_df.count() == 3


def test_library_code_does_not_modify_session_config():
    sources = Path(flatmart.__file__).parent.rglob("*.py")
    assert [
        path for path in sources if re.search(r"conf\.(un)?set\(", path.read_text())
    ] == []


def test_overwrite_check_normalizes_paths(spark, tmp_path):
    require_safe_overwrite(spark, f"{tmp_path}/star", [f"{tmp_path}/star-old", None])
    with pytest.raises(ValueError, match="would replace"):
        require_safe_overwrite(
            spark, f"{tmp_path}/star/", [f"file:{tmp_path}/other/../star/flat"]
        )
