"""Tests common to all jobs: parity with the reference SQL and handling of empty tables."""

import inspect
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from lateclock.catalog import JOBS
from lateclock.sources import inputs
from tests.builders import add_rows
from tests.support import STATEMENTS, assert_matches_sql, physical_plan

JOBS_REQUIRING_FILES = {"read_drifted_files", "compact_file_tree", "file_tree_report"}

# Expected row counts for jobs that have no reference SQL and return rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "file_coverage": 1,
    "required_column_check": 8,
    "distinct_coverage_approx": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("empty"))
    for _, table in inspect.getmembers(
        inputs, lambda member: isinstance(member, inputs.InputTable)
    ):
        add_rows(input_dir, table, [])
    return input_dir


@pytest.fixture(scope="module")
def finished_runs() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def run_job(spark, request, finished_runs, monkeypatch):
    """Provide a function that returns a job's rows and the physical plans of its result and writes.

    Query planning dominates runtime on small tables, so a test's first case runs the jobs for
    all selected cases concurrently. Each case then retrieves its own result or exception.
    """
    plans = defaultdict(str)
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        # Local properties also propagate to the job's streaming query threads.
        plans[spark.sparkContext.getLocalProperty("test.job")] += physical_plan(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)

    def execute_job(name: str, data_dir: str) -> tuple[pa.Table, str]:
        spark.sparkContext.setLocalProperty("test.job", name)
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), plans[name] + physical_plan(result_df)

    def get_result(name: str, data_dir: str) -> tuple[pa.Table, str]:
        if (name, data_dir) not in finished_runs:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            with ThreadPoolExecutor(4) as pool:
                for job_name in (case.callspec.params["name"] for case in cases):
                    finished_runs[job_name, data_dir] = pool.submit(
                        execute_job, job_name, data_dir
                    )
        return finished_runs.pop((name, data_dir)).result()

    return get_result


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in JOBS.items():
        assert f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |" in readme


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(run_job, data_root, name):
    data_dir = str(data_root / "sf0.01")
    rows, plan = run_job(name, data_dir)
    assert_matches_sql(rows, STATEMENTS[name], data_dir)
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_skew(run_job, odd_dir, hot_groups, name):
    rows, _ = run_job(name, odd_dir)
    assert_matches_sql(rows, STATEMENTS[name], odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_REQUIRING_FILES]
)
def test_handles_empty_tables(run_job, empty_dir, name):
    rows, _ = run_job(name, empty_dir)
    if name in STATEMENTS:
        assert_matches_sql(rows, STATEMENTS[name], empty_dir)
    else:
        assert rows.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", sorted(JOBS_REQUIRING_FILES))
def test_empty_file_tree_raises(spark, empty_dir, name):
    with pytest.raises(FileNotFoundError, match="no readable Parquet file"):
        JOBS[name](spark, empty_dir)
