"""Manage scratch directories and intermediate tables on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lateclock.session import limit_codegen_method_size
from lateclock.sources import paths

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return Path(_get_local_temp_dir().name).as_uri()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lateclock-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the active `scratch_space`, or in the shared directory if there is none."""
    if scratch_dir := _scratch_folder.get():
        return paths.join(scratch_dir, f"{purpose}-{uuid.uuid4().hex}")
    return new_persistent_folder(spark, purpose)


def new_persistent_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory that is unaffected by `scratch_space` cleanup."""
    return paths.join(
        shared_folder(spark), "lateclock", f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, purpose: str, **write_options: int) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, this preserves column pruning, filter pushdown and size statistics.
    """
    spark = df.sparkSession
    folder = new_folder(spark, purpose)
    with limit_codegen_method_size(spark):
        df.write.options(**write_options).parquet(folder, compression="zstd")
    table = spark.read.schema(df.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def get_materialized_uri(table: DataFrame) -> str:
    """Return the directory URI of a table created by `materialize`."""
    return paths.to_uri(table.sparkSession, _table_folders[table])


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables created by `materialize`. Call only after all actions that read them have run."""
    for table in tables:
        _delete_folder(table.sparkSession, _table_folders.pop(table))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Provide a scratch directory for intermediate tables and delete it on exit.

    DataFrames created inside the block must be consumed before it exits. Output written to a
    caller-specified path is not affected.
    """
    folder = new_folder(spark, "scratch")
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    filesystem, path = paths.resolve(spark, own_folder)
    filesystem.delete(path, True)
