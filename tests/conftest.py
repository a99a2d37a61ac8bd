import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.helpers import get_physical_plan, settings

JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flatmart-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.buffer.pageSize", "1m")
        .config("spark.broadcast.blockSize", "256k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        # AQE would otherwise coalesce small inputs into one partition and hide partitioning bugs.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(data_root, medium_dir) -> str:
    """Return the dataset with extra nulls and duplicate rows and members, or else `medium_dir`."""
    messy_path = data_root / "odd"
    return str(messy_path) if messy_path.is_dir() else medium_dir


@pytest.fixture(scope="session")
def empty_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory of empty tables with the same schemas as those in `small_dir`."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(small_dir).glob("*.parquet"):
        pq.write_table(
            pq.ParquetDataset(path).schema.empty_table(), output_dir / path.name
        )
    return str(output_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    """Treat every table as too large for one task, and target a few hundred rows per task."""
    monkeypatch.setattr("flatmart.runtime.sizing.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("flatmart.runtime.sizing.ROWS_PER_TASK", 500)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a test writes as Parquet or CSV."""
    plans = []

    def capture_plan(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_plan(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request):
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffle":
        request.getfixturevalue("no_broadcast")
