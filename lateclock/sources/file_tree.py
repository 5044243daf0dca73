"""Read a directory tree of per-game Parquet files, such as `Season=2019/Game_ID=0060000123/...`.

Listing, probing and decoding all run as Spark jobs, so paths are never collected in one process
and the query plan does not grow with the file count. Returned paths are relative to the root.
"""

import posixpath
import re
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_replace,
    sequence,
    substring_index,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from lateclock.operators.labeling import replace_nan_with_null
from lateclock.schemas import (
    BOOLEAN,
    LONG,
    PLAYS_SCHEMA,
    STRING,
    select_fields,
    require_columns,
    schema,
)
from lateclock.sources import parquet_files, paths
from lateclock.workspace import materialize

# A game too large for one task to write gets continuation files: `part-0.parquet.continued-1` and
# so on. They are treated as part of their base file and are ignored until it exists.
CONTINUED = ".continued-"
SHARE_BYTES = 16 << 20

_ENTRY = schema(file_path=STRING, n_bytes=LONG, is_folder=BOOLEAN)
_STATUS = schema(
    file_path=STRING,
    n_bytes=LONG,
    readable=BOOLEAN,
    problem=STRING,
    columns=ArrayType(STRING),
)

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_LEVELS_PER_JOB = 4
_BYTES_PER_TASK = 128 << 20
_ROWS_PER_BATCH = 20_000


def open_folder(uri: str) -> fs.SubTreeFileSystem:
    """Return a PyArrow file system rooted at `uri`, for use on executors."""
    filesystem, base_dir = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return fs.SubTreeFileSystem(base_dir, filesystem)


def can_open(uri: str) -> bool:
    """Check whether `uri` is a directory PyArrow can open. Spark supports more file systems."""
    try:
        return open_folder(uri).get_file_info("").type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _create_tree_root(spark: SparkSession, root: str) -> str:
    if paths.exists(spark, root):
        raise FileExistsError(f"{root} exists already")
    return paths.to_uri(spark, root)


def for_each_row(df: DataFrame, action: Callable[[Iterable[tuple]], None]) -> None:
    """Call `action` on each partition's rows, transferring them in Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        columns = (batch.to_pydict().values() for batch in batches)
        action(row for values in columns for row in zip(*values, strict=True))
        yield from ()

    df.mapInArrow(process_partition, "done boolean").collect()


def unpack_archive(archive_df: DataFrame, root: str) -> str:
    """Extract `file_path` and `file_bytes` rows into the new directory `root` and return it."""
    uri = _create_tree_root(archive_df.sparkSession, root)

    def write_files(files: Iterable[tuple[str, bytes]]) -> None:
        filesystem = open_folder(uri)
        for path, content in files:
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"archived path leads out of the tree: {path}")
            filesystem.create_dir(posixpath.dirname(path) or ".")
            with filesystem.open_output_stream(path, compression=None) as file:
                file.write(content)

    for_each_row(archive_df.select("file_path", "file_bytes"), write_files)
    return root


def copy_tree(spark: SparkSession, source: str, root: str) -> str:
    """Copy all files under `source` byte for byte into the new directory `root` and return it."""
    source_uri = paths.to_uri(spark, source)
    uri = _create_tree_root(spark, root)

    def copy_files(files: Iterable[tuple[str]]) -> None:
        src_fs = open_folder(source_uri)
        dst_fs = open_folder(uri)
        for (path,) in files:
            dst_fs.create_dir(posixpath.dirname(path) or ".")
            with src_fs.open_input_file(path) as src, dst_fs.open_output_stream(
                path, None
            ) as dst:
                shutil.copyfileobj(src, dst)

    for_each_row(list_files(spark, source).select("file_path"), copy_files)
    return root


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list `file_path` and `n_bytes` of all files, including empty and hidden ones."""
    files_df, n_tasks, _ = _walk(spark, root)
    return files_df.repartition(n_tasks, "file_path")


def _walk(spark: SparkSession, root: str) -> tuple[DataFrame, int, bool]:
    """Return all files, the task count to process them, and whether any has multiple splits.

    Directories are repartitioned at every level, and each task lists them one at a time.
    """
    expand = partial(_expand_folders, paths.to_uri(spark, root))
    dirs_df = spark.range(1, numPartitions=1).select(
        lit("").alias("file_path"),
        lit(None).cast(LONG).alias("n_bytes"),
        lit(True).alias("is_folder"),
    )
    n_cores = spark.sparkContext.defaultParallelism
    file_dfs = []
    n_dirs = 1
    n_bytes = 0
    any_split = False
    while n_dirs:
        entries_df = dirs_df.repartition(n_cores, "file_path") if file_dfs else dirs_df
        for _ in range(_LEVELS_PER_JOB - 1):
            entries_df = entries_df.mapInArrow(expand, _ENTRY).repartition(
                n_cores, "file_path"
            )
        entries_df = materialize(entries_df.mapInArrow(expand, _ENTRY), "tree-entries")
        is_split = (col("n_bytes") > SHARE_BYTES) | (
            base_file_path() != col("file_path")
        )
        totals = count_if("is_folder"), zeroifnull(F.sum("n_bytes")), count_if(is_split)
        n_dirs, listed_bytes, n_split_files = entries_df.agg(*totals).first()
        n_bytes = n_bytes + listed_bytes
        any_split = any_split or n_split_files > 0
        file_dfs.append(entries_df.where(~col("is_folder")).drop("is_folder"))
        dirs_df = entries_df.where("is_folder")
    return (
        reduce(DataFrame.union, file_dfs),
        max(n_cores, n_bytes // _BYTES_PER_TASK),
        any_split,
    )


def _expand_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory with its immediate children and pass files through unchanged."""
    filesystem = open_folder(uri)

    def iter_entries() -> Iterator[tuple[str, int | None, bool]]:
        for batch in batches:
            for path, n_bytes, is_folder in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if is_folder:
                    children = filesystem.get_file_info(
                        fs.FileSelector(path, allow_not_found=True)
                    )
                    yield from (
                        (i.path, i.size, i.type == fs.FileType.Directory)
                        for i in children
                    )
                else:
                    yield path, n_bytes, False

    for chunk in batched(iter_entries(), _ROWS_PER_BATCH):
        columns = [list(column) for column in zip(*chunk, strict=True)]
        yield pa.record_batch(columns, schema=to_arrow_schema(_ENTRY))


def read_partitions(
    spark: SparkSession, root: str, folders: Sequence[str], layout: StructType
) -> DataFrame:
    """Read the given top-level partitions of a Parquet table written by Spark, file by file.

    Spark's built-in reader would first collect the whole file listing on the driver.
    """
    uri = paths.to_uri(spark, root)
    arrow_schema = to_arrow_schema(layout)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        filesystem = open_folder(uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            spec = dict(map(unquote, part.split("=")) for part in path.split("/")[:-1])
            with filesystem.open_input_file(path) as source:
                for records in pq.ParquetFile(source).iter_batches(use_threads=False):
                    columns = dict(
                        zip(records.column_names, records.columns, strict=True)
                    )
                    for name in set(arrow_schema.names) - columns.keys():
                        value = (
                            None
                            if spec.get(name) == _NULL_PARTITION
                            else spec.get(name)
                        )
                        columns[name] = pa.repeat(
                            pa.scalar(value, pa.string()), len(records)
                        )
                    yield pa.table(columns).select(arrow_schema.names).cast(
                        arrow_schema
                    )

    in_partitions = substring_index("file_path", "/", 1).isin(*folders)
    files_df = list_files(spark, root).where(
        in_partitions & parquet_files.is_parquet_path()
    )
    # Spark estimates output size from input size, so it would broadcast a whole table with few
    # paths. Going through an RDD drops that estimate, so joins use runtime statistics instead.
    files_df = spark.createDataFrame(files_df.rdd, files_df.schema)
    return files_df.mapInArrow(
        lambda batches: _rebatch_tables(read_files(batches)), layout
    )


def base_file_path() -> Column:
    """Return `file_path` with any continuation suffix removed."""
    return regexp_replace(
        "file_path", rf"(?<=\.parquet){re.escape(CONTINUED)}\d+\z", ""
    )


def probe_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add the `PROBE` columns to a listing, reading only each footer and one column chunk."""
    uri = paths.to_uri(files_df.sparkSession, root)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_folder(uri)
        for batch in batches:
            results = []
            for path in batch["file_path"].to_pylist():
                with filesystem.open_input_file(path) as source:
                    results.append(parquet_files.probe_file(source, path))
            yield parquet_files.with_probe_results(batch, results)

    return files_df.mapInArrow(
        probe_batches, schema(files_df.schema, parquet_files.PROBE)
    )


@dataclass(frozen=True)
class TreeScan:
    """Scan result whose `rows` hold the plays plus a status row per file with only `file` set.

    The result is not cached, so each action opens every file once.
    """

    rows: DataFrame

    @property
    def plays(self) -> DataFrame:
        """The plays from readable files, with their `file_path`."""
        return self.rows.where(col("file").isNull()).drop("file")

    @property
    def files(self) -> DataFrame:
        """The status of each file: its path, size, `readable` flag, `problem` and `columns`."""
        return self.rows.where(col("file").isNotNull()).select("file.*")


class GameFileTree:
    """The game files under a directory, listed once and divided into splits of row groups.

    A file is either read in full or skipped with a warning. Most files are a single split, which
    one task can validate. Larger files span several tasks, so all their splits are validated up
    front. The `share` column holds the split index.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._uri = paths.to_uri(spark, root)
        files_df, self._n_tasks, any_split = _walk(spark, root)
        n_splits = greatest(ceil(col("n_bytes") / SHARE_BYTES), lit(1))
        self._shares = files_df.select(
            base_file_path().alias("file_path"),
            col("file_path").alias("stored_path"),
            "n_bytes",
            explode(sequence(lit(0), n_splits - 1)).alias("share"),
            n_splits.alias("n_shares"),
            lit(None).cast(STRING).alias("problem"),
        ).where(parquet_files.is_parquet_path())
        if any_split:
            split_df = self._shares.where("share > 0 OR stored_path != file_path")
            status_df = self._scan(
                self._shares.join(split_df, "file_path", "left_semi"), ()
            ).files
            errors_df = (
                status_df.groupBy("file_path")
                .agg(F.min("problem").alias("problem"))
                .dropna()
            )
            errors_df = materialize(errors_df, "damaged-files")
            self._shares = self._shares.drop("problem").join(
                errors_df, "file_path", "left"
            )

    def read(self, columns: Sequence[str] = tuple(PLAYS_SCHEMA.names)) -> TreeScan:
        """Read all files as one table, resolving schema drift in column names and types."""
        return self._scan(self._shares, columns)

    def files_other_than(self, known_df: DataFrame) -> DataFrame:
        """Return the status of files whose `file_path` is not in `known_df`, opening only those."""
        return self._scan(
            self._shares.join(known_df, "file_path", "left_anti"), ()
        ).files

    def _scan(self, splits_df: DataFrame, columns: Sequence[str]) -> TreeScan:
        row_schema = schema(
            schema(file=_STATUS, file_path=STRING), select_fields(PLAYS_SCHEMA, columns)
        )
        decode = partial(_decode_splits, self._uri, to_arrow_schema(row_schema))
        partitioned_df = splits_df.repartition(self._n_tasks, "stored_path", "share")
        df = partitioned_df.mapInArrow(
            lambda batches: _rebatch_tables(decode(batches)), row_schema
        )
        return TreeScan(replace_nan_with_null(df))


def _decode_splits(
    uri: str, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Yield each split's plays, plus a status row for a file's first split or a new read error."""
    filesystem = open_folder(uri)
    target_schema = pa.schema(list(layout)[2:])

    def to_play_rows(path: str, row_group: pa.Table) -> pa.Table:
        metadata_cols = pa.nulls(len(row_group), layout[0].type), pa.repeat(
            path, len(row_group)
        )
        data_cols = parquet_files.align_to_schema(row_group, target_schema).values()
        return pa.table([*metadata_cols, *data_cols], schema=layout)

    for batch in batches:
        statuses = []
        for split in batch.to_pylist():
            path, is_continuation = (
                split["file_path"],
                split["stored_path"] != split["file_path"],
            )
            is_first = split["share"] == 0 and not is_continuation
            if split["problem"] is not None:
                statuses += [split | {"readable": False}] * is_first
            elif not is_continuation or filesystem.get_file_info(path).is_file:
                with filesystem.open_input_file(split["stored_path"]) as source:
                    decoded = parquet_files.decode(
                        source, path, split["share"], split["n_shares"]
                    )
                    yield from (
                        to_play_rows(path, row_group)
                        for row_group in decoded.row_groups
                    )
                if is_first or decoded.problem is not None:
                    details = {"problem": decoded.problem, "columns": decoded.columns}
                    statuses.append(
                        split | details | {"readable": decoded.problem is None}
                    )
        yield pa.Table.from_pylist([{"file": status} for status in statuses], layout)


def _rebatch_tables(tables: Iterable[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Combine small tables and split large ones, as each batch sent to Spark has fixed overhead."""
    buffer, n_rows = [], 0
    for table in tables:
        for batch in table.to_batches(_ROWS_PER_BATCH):
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def validate_tree_files(
    files_df: DataFrame, root: str, required: Sequence[str] = ()
) -> None:
    """Raise if no file is readable or a `required` column is missing from every readable file."""
    is_readable = col("readable")
    n_files, n_readable, *presence_flags = files_df.agg(
        count("*"),
        count_if(is_readable),
        *(bool_or(is_readable & array_contains("columns", name)) for name in required),
    ).first()
    if n_readable == 0:
        raise FileNotFoundError(
            f"no readable Parquet file under {root} ({n_files} unreadable)"
        )
    found_cols = [
        name for name, present in zip(required, presence_flags, strict=True) if present
    ]
    require_columns(found_cols, required, f"all files under {root}")
