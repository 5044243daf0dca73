"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lateclock.catalog import JOBS
from lateclock.sources.batch_log import Batch, BatchLog

Rows = DataFrame | pa.Table


def _find_sql_statement(job_name: str) -> str | None:
    module = JOBS[job_name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module), job_name.upper(), None)
        if find_spec(module)
        else None
    )


# DuckDB statements by job name, for jobs that define one in their sibling `sql` module.
STATEMENTS = {
    name: statement for name in JOBS if (statement := _find_sql_statement(name))
}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_row_tuples(table: Rows) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    non_numeric_key = [
        "" if isinstance(value, int | float) else repr(value) for value in row
    ]
    return non_numeric_key, [
        float(f"{value:.6f}") for value in row if isinstance(value, int | float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: Rows, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates. Any NaN fails the comparison."""
    actual_rows = sorted(to_row_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            is_match
        ), f"columns  {actual.schema.names}\nfound    {actual_row}\nexpected {tuple(expected_row)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: Rows, statement: str, data_dir: str | Path) -> None:
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names
    assert_rows_equal(actual, to_row_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping(at_batch: int, committed: bool = False) -> Iterator[None]:
    """Simulate a crash just before batch `at_batch` commits, or just after if `committed`."""
    original_commit = BatchLog.commit

    def commit_or_stop(log: BatchLog, batch: Batch) -> None:
        if committed or batch.number != at_batch:
            original_commit(log, batch)
        if batch.number == at_batch:
            raise Stopped

    with patch.object(BatchLog, "commit", commit_or_stop):
        yield


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.collect()
        return physical_plan(df).partition("+- == Initial Plan ==")[0]


def count_files_read(df: DataFrame) -> int:
    """Run the query and return the number of files scanned after partition pruning."""
    df.collect()

    def count_files(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return node.metrics().apply("numFiles").value()
        if node_type == "AdaptiveSparkPlanExec":
            return count_files(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_files(node.plan())
        return sum(
            count_files(node.children().apply(i)) for i in range(node.children().size())
        )

    return count_files(df._jdf.queryExecution().executedPlan())


def max_task_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the maximum shuffle records read by a single task in any job run by `action`."""
    return max(
        task.shuffleReadMetrics().recordsRead()
        for task in _collect_task_metrics(spark, action)
    )


def total_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle bytes written across all jobs run by `action`."""
    return sum(
        task.shuffleWriteMetrics().bytesWritten()
        for task in _collect_task_metrics(spark, action)
    )


def _collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_lists = [
        store.taskList(stage, 0, 1000) for job in jobs for stage in job.stageIds
    ]
    metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return [option.get() for option in metrics if option.isDefined()]
