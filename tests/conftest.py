import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lateclock.operators.hot_groups import MAX_GROUP_ROWS
from tests.odd_tables import write_edge_case_tables
from tests.support import settings

# Tests plan many queries over small inputs, so they run fastest with only the C1 JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "5")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory containing the edge-case tables from `tests.odd_tables`."""
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(folder)
    return folder


@pytest.fixture
def data_dir(tmp_path: Path) -> str:
    """Create an empty data directory for the test's input tables."""
    folder = tmp_path / "data"
    folder.mkdir()
    return str(folder)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold so that groups with more than 12 rows are treated as hot."""
    with settings(spark, {MAX_GROUP_ROWS: 12}):
        yield
