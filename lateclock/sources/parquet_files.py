"""Validate and decode individual Parquet files on executors.

Spark's built-in reader cannot handle this mix of schema drift and corrupt files. It cannot merge
INT64 with DOUBLE, it skips empty files, and `ignoreCorruptFiles` silently drops valid files whose
types differ, or returns partial data from a corrupt one.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from lateclock.functions.identifiers import GAME_ID_DIGITS
from lateclock.schemas import BOOLEAN, INT, LONG, STRING, schema

logger = logging.getLogger(__name__)

ROWS_HELD = 1_000_000

PROBE = schema(
    readable=BOOLEAN,
    n_rows=LONG,
    n_row_groups=INT,
    columns=ArrayType(schema(column_name=STRING, stored_type=STRING)),
    problem=STRING,
)

# Historical names of each column, in order of preference.
_STORED_NAMES = {"game_id": ("game_id", "Game_ID"), "season": ("Season", "season")}


def is_parquet_path() -> Column:
    """Match completed data files, excluding `.partial` and marker files."""
    return col("file_path").endswith(".parquet")


def probe_archive(archive_df: DataFrame) -> DataFrame:
    """Probe the Parquet files in a batch or streaming DataFrame of `file_path` and `file_bytes`.

    Replaces `file_bytes` with `n_bytes` and the `PROBE` columns.
    """
    files_df = archive_df.where(is_parquet_path())
    files_df = files_df.withColumn("n_bytes", octet_length("file_bytes").cast("long"))

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                probe_file(pa.BufferReader(content.as_buffer()), path.as_py())
                for path, content in zip(
                    batch["file_path"], batch["file_bytes"], strict=True
                )
            ]
            yield with_probe_results(batch.drop_columns("file_bytes"), results)

    return files_df.mapInArrow(
        probe_batches, schema(files_df.drop("file_bytes").schema, PROBE)
    )


def with_probe_results(batch: pa.RecordBatch, results: list[dict]) -> pa.RecordBatch:
    """Append the `probe_file` results to a batch as columns, one result per row."""
    probes = pa.RecordBatch.from_pylist(results, to_arrow_schema(PROBE))
    return pa.record_batch(
        batch.columns + probes.columns, batch.schema.names + PROBE.names
    )


def probe_file(source: pa.NativeFile, path: str) -> dict:
    """Check that a file's footer and first column chunk decode; return its metadata or error."""
    try:
        file = _open(source)
        names = file.schema_arrow.names
        file.read_row_group(0, columns=names[:1], use_threads=False)
    except (pa.ArrowException, OSError, ValueError) as error:
        return {"readable": False, "problem": _report_corrupt_file(path, error)}
    physical_types = {column.path: column.physical_type for column in file.schema}
    return {
        "readable": True,
        "n_rows": file.metadata.num_rows,
        "n_row_groups": file.num_row_groups,
        "columns": [
            (name, physical_types.get(name, "GROUP")) for name in dict.fromkeys(names)
        ],
    }


@dataclass(frozen=True)
class DecodedRowGroups:
    """Row groups in the file's original schema, or the error in `problem` if decoding failed."""

    problem: str | None = None
    columns: list[str] | None = None
    row_groups: Iterable[pa.Table] = ()


def decode(
    source: pa.NativeFile, path: str, share: int, n_splits: int
) -> DecodedRowGroups:
    """Decode every `n_splits`-th row group from index `share`, validating all before returning.

    Row groups are buffered in memory during validation. Splits with too many rows to buffer are
    decoded a second time instead.
    """
    try:
        file = _open(source)
        read_group = partial(file.read_row_group, use_threads=False)
        indices = range(share, file.num_row_groups, n_splits)
        if file.metadata.num_rows <= ROWS_HELD * n_splits:
            return DecodedRowGroups(
                None, file.schema_arrow.names, list(map(read_group, indices))
            )
        for index in indices:
            read_group(index)
        return DecodedRowGroups(None, file.schema_arrow.names, map(read_group, indices))
    except (pa.ArrowException, OSError, ValueError) as error:
        return DecodedRowGroups(_report_corrupt_file(path, error))


def _open(source: pa.NativeFile) -> pq.ParquetFile:
    file = pq.ParquetFile(source)
    if file.num_row_groups == 0 or not file.schema_arrow.names:
        raise ValueError("the file has no row group or no column")
    return file


def align_to_schema(
    table: pa.Table, target_schema: pa.Schema
) -> dict[str, pa.ChunkedArray]:
    """Select and cast the columns of `target_schema`, filling missing ones with null."""
    columns = {}
    raw_cols = dict(zip(table.column_names, table.columns, strict=True))
    for field in target_schema:
        names = [
            name
            for name in _STORED_NAMES.get(field.name, [field.name])
            if name in raw_cols
        ]
        if not names:
            columns[field.name] = pa.nulls(table.num_rows, field.type)
        elif field.name == "game_id" and pa.types.is_primitive(raw_cols[names[0]].type):
            digits = _cast_values(raw_cols[names[0]], pa.int64()).cast(field.type)
            columns[field.name] = pc.utf8_lpad(digits, GAME_ID_DIGITS, "0")
        else:
            columns[field.name] = _cast_values(raw_cols[names[0]], field.type)
    return columns


def _cast_values(values: pa.ChunkedArray, target_type: pa.DataType) -> pa.ChunkedArray:
    """Cast to string, double or bigint. Integer casts truncate; invalid numbers become null."""
    if values.type == target_type or pa.types.is_string(target_type):
        return values.cast(target_type)
    if not pa.types.is_primitive(values.type):
        text = pc.ascii_trim_whitespace(values.cast(pa.string()))
        is_numeric = pc.match_substring_regex(
            text, r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
        )
        values = pc.if_else(is_numeric, text, None).cast(pa.float64())
    if pa.types.is_floating(values.type) and pa.types.is_integer(target_type):
        values = pc.if_else(pc.less(pc.abs(values), 2.0**63), values, None)
    return values.cast(target_type, safe=False)


def _report_corrupt_file(path: str, error: Exception) -> str:
    """Log a corrupt file and return the message. Re-raise I/O and memory errors for task retry."""
    if isinstance(error, MemoryError) or getattr(error, "errno", None):
        raise error
    message = " ".join(str(error).split())
    logger.warning("unreadable file %s: %s", path, message)
    return message
