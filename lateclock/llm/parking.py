"""Offload a large column to keep it out of shuffles that only need the other columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from lateclock.sources.file_tree import can_open, open_folder
from lateclock.workspace import get_materialized_uri, materialize

ROWS_PER_FILE = 50_000

# A writer buffers a full row group, on top of the memory its task needs to compute the rows.
_ROW_GROUP_BYTES = 2 << 20
_ROWS_AT_ONCE = 1024
_ADDRESS = ["task", "file_name", "row_index"]

Batches = Iterator[pa.RecordBatch]


class OffloadedColumn:
    """A column stored in a materialized `table` while the other columns (`rest`) are shuffled.

    `rest` includes each row's address in the table. Each of the `n_files` files holds at most
    `ROWS_PER_FILE` rows, regardless of the input's values or partitioning.
    """

    def __init__(self, df: DataFrame, column: str):
        # The lower 33 bits of this id are the row number within the partition.
        file_no = floor(monotonically_increasing_id() % 2**33 / ROWS_PER_FILE)
        tagged_df = df.withColumns({"writer": spark_partition_id(), "file_no": file_no})
        write_options = {
            "maxRecordsPerFile": ROWS_PER_FILE,
            "parquet.block.size": _ROW_GROUP_BYTES,
        }
        self.table = materialize(tagged_df, column, **write_options)
        self._column, self.n_files = column, len(self.table.inputFiles())
        # Assigning the writers' files round-robin balances tasks better than hashing file names.
        task = pmod(col("writer") + F.hash("file_no").cast("long"), self.n_files).cast(
            "int"
        )
        address_cols = [
            task.alias("task"),
            "_metadata.file_name",
            "_metadata.row_index",
        ]
        self._addressed = self.table.select(*df.columns, *address_cols)
        self.rest = self._addressed.drop(column)

    def map_rejoined(
        self,
        df: DataFrame,
        func: Callable[[Batches], Batches],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `func` as in `df.mapInArrow`, with the offloaded column restored.

        `df` must contain every row exactly once. Rows are routed to the task that reads their file.
        A join would also shuffle the column, so it is only used when PyArrow can't open the table.
        """
        folder = get_materialized_uri(self.table)
        column = self._column
        if not can_open(folder):
            rejoined_df = df.join(self._addressed.select(*_ADDRESS, column), _ADDRESS)
            return rejoined_df.mapInArrow(func, schema)

        def process_file(batches: Batches) -> Batches:
            return func(_rejoin_column(pa.Table.from_batches(batches), folder, column))

        by_file = df.repartitionById(self.n_files, "task").groupBy("task", "file_name")
        return by_file.applyInArrow(process_file, schema)


def _rejoin_column(rows: pa.Table, folder: str, column: str) -> Batches:
    """Yield one file's rows with `column` appended, loading the column one batch at a time."""
    rows, name = rows.sort_by("row_index"), rows["file_name"][0].as_py()
    with open_folder(folder).open_input_file(name) as source:
        file = pq.ParquetFile(source)
        if rows["row_index"].to_pylist() != list(range(file.metadata.num_rows)):
            raise ValueError(f"the rows of {name} did not come back once each")
        for row_group in range(file.num_row_groups):
            for batch in file.iter_batches(
                _ROWS_AT_ONCE, [row_group], [column], use_threads=False
            ):
                batch_rows, rows = rows[: len(batch)], rows[len(batch) :]
                yield from batch_rows.append_column(column, batch[column]).to_batches()
