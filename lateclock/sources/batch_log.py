"""An append-only log of numbered batches, each committed atomically.

    <root>/<table>/batch=0000000003-5f1c9a2e/...    standard Spark output
    <root>/_commits/0000000003                      manifest of each table's folders; written last

Readers only open folders listed in the latest commit. Each batch attempt writes to its own
folders, so an interrupted run needs no cleanup and nothing is overwritten. This also works on
object stores, since it doesn't rely on folder renames. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring_index
from pyspark.sql.types import StructType

from lateclock.operators.joins import LookupKeys, lookup_join
from lateclock.schemas import LONG, STRING, empty, select_fields, schema
from lateclock.session import limit_codegen_method_size, limit_listing_parallelism
from lateclock.sources import paths
from lateclock.sources.file_tree import read_partitions

FOLDED_AT_ONCE = 8


@dataclass(frozen=True)
class Table:
    """A table in a batch log. An upsert replaces all stored rows that have the same `key`.

    Compaction sorts rows by `key` and by the lookup columns in `sought_by`. Set `many_files` when
    a Parquet table has too many files for Spark's file index, so that tasks list and read them.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    sought_by: tuple[str, ...] = ()
    many_files: bool = False

    @property
    def replacements(self) -> "Table":
        """The tombstone table that lists the keys each batch replaced."""
        return Table(
            f"{self.name}_replaced",
            select_fields(self.schema, self.key),
            sought_by=self.key,
        )


@dataclass(frozen=True)
class Commit:
    """A manifest of each table's folders, oldest first, and the last processed micro-batch ID."""

    number: int = -1
    folders: dict[str, list[str]] = field(default_factory=dict)
    micro_batch: int = -1


class BatchLog:
    """A set of tables under one root folder that are committed together.

    Set `folding` to enable compaction when writing many small batches. Every eight folders at the
    same level are then merged into one, sorted and without replaced rows. After a million batches,
    a read opens fewer than fifty folders and each row has been rewritten at most six times.
    """

    def __init__(self, spark: SparkSession, root: str, folding: bool = False):
        self.spark = spark
        self.root = root
        self.folding = folding
        self._newest = Commit()
        self._own_folders: list[tuple[str, str]] = []

    def newest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid a directory listing."""
        number, step = self._newest.number, 1
        while step:
            if paths.exists(self.spark, self._commit_file(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        if number != self._newest.number:
            commit_json = paths.read_text(self.spark, self._commit_file(number))
            self._newest = Commit(**json.loads(commit_json))
        return self._newest

    def numbers(self) -> range:
        """Return the committed batch numbers."""
        return range(self.newest().number + 1)

    def folders(self, table: Table) -> list[str]:
        """Return the names of the table's committed folders, oldest first."""
        return self.newest().folders.get(table.name, [])

    @contextmanager
    def batch(self, micro_batch_id: int = -1) -> Iterator["Batch"]:
        """Open the next batch and commit it on exit, unless the block raises."""
        batch = Batch(self, self.newest(), micro_batch_id)
        yield batch
        self.commit(batch)

    def commit(self, batch: "Batch") -> None:
        commit_json = json.dumps(
            asdict(Commit(batch.number, batch.folders, batch.micro_batch))
        )
        if not paths.create_text_file_atomically(
            self.spark, self._commit_file(batch.number), commit_json
        ):
            raise RuntimeError(
                f"batch {batch.number} of {self.root} is already committed"
            )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""
        return self.read_with_history(table).select(table.schema.names)

    def read_with_history(
        self, table: Table, key_filter: Column | None = None, after: str = ""
    ) -> DataFrame:
        """Read current rows with the `batch` that wrote them and whether they `replaced` others.

        `key_filter` is a predicate on the key columns. Folders up to and including `after` are
        skipped.
        """
        folders = self.newest().folders

        def scan_filtered(source: Table) -> DataFrame:
            df = self.scan(
                source, [name for name in folders.get(source.name, []) if name > after]
            )
            return df if key_filter is None else df.filter(key_filter)

        df = scan_filtered(table)
        if table.replacements.name not in folders:
            return df.withColumn("replaced", lit(False))
        tombstones_df = (
            scan_filtered(table.replacements)
            .groupBy(*table.key)
            .agg(F.max("batch").alias("newest"))
        )
        has_tombstone = col("newest").isNotNull()
        return (
            lookup_join(df, tombstones_df, table.key, "left")
            .filter(~has_tombstone | (col("batch") >= col("newest")))
            .select(*df.columns, has_tombstone.alias("replaced"))
        )

    def read_matching(
        self, table: Table, wanted: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Read the current rows that match a row of `wanted` on `join_keys`."""
        if not self.folders(table):
            return self.read(table)
        keys = LookupKeys(wanted, join_keys)
        return keys.matching(
            self.read_with_history(table, keys.nearby).select(table.schema.names)
        )

    def read_last(self, table: Table) -> DataFrame:
        """Read only the latest batch, for small tables where each batch is a full snapshot."""
        return self.scan(table, self.folders(table)[-1:]).drop("batch")

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read all rows in the given folders of a table, with their `batch` number."""
        if not folders:
            return empty(self.spark, schema(table.schema, batch=LONG))
        base_path = paths.join(self.root, table.name)
        batch_dirs = [f"batch={name}" for name in folders]
        read_schema = schema(table.schema, folded_from=LONG, batch=STRING)
        if table.many_files:
            df = read_partitions(self.spark, base_path, batch_dirs, read_schema)
        else:
            with limit_listing_parallelism(self.spark):
                batch_paths = [paths.join(base_path, name) for name in batch_dirs]
                df = self.spark.read.load(
                    batch_paths, table.file_format, read_schema, basePath=base_path
                )
        batch_number = coalesce(
            "folded_from", substring_index("batch", "-", 1).cast("long")
        )
        return df.select(*table.schema.names, batch_number.alias("batch"))

    def write(self, table: Table, folder: str, df: DataFrame) -> None:
        """Write a new table folder, which stays invisible to readers until it is committed."""
        with limit_codegen_method_size(df.sparkSession):
            writer = df.write.partitionBy(*table.partition_by)
            writer.save(self._path(table.name, folder), table.file_format)
        self._own_folders.append((table.name, folder))

    def own_partitions(self, table: Table) -> list[str]:
        """Return the table's top-level partition paths in the folders written by this instance."""
        written_paths = (
            self._path(*folder)
            for folder in self._own_folders
            if folder[0] == table.name
        )
        prefix = f"{table.partition_by[0]}="
        return [
            paths.join(folder, name)
            for folder in written_paths
            for name in paths.list_names(self.spark, folder)
            if name.startswith(prefix)
        ]

    def _path(self, table_name: str, folder: str) -> str:
        return paths.join(self.root, table_name, f"batch={folder}")

    def _commit_file(self, number: int) -> str:
        return paths.join(self.root, "_commits", f"{number:010d}")


class Batch:
    """A single attempt at writing a batch. Each table can be written at most once."""

    def __init__(self, log: BatchLog, previous_commit: Commit, micro_batch_id: int):
        self.log = log
        self.number = previous_commit.number + 1
        self.folders = dict(previous_commit.folders)
        self.micro_batch = max(previous_commit.micro_batch, micro_batch_id)
        self._attempt = uuid.uuid4().hex[:8]
        self._name = f"{self.number:010d}-{self._attempt}"

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self.log.write(table, self._name, df.select(table.schema.names))
        prior_folders = (
            self._fold(table) if self.log.folding else self.folders.get(table.name, [])
        )
        self.folders[table.name] = [*prior_folders, self._name]

    def written(self, table: Table) -> DataFrame:
        """Read back the rows that this batch has written to a table."""
        return self.log.scan(table, [self._name]).drop("batch")

    def retire(self, table: Table, keys_df: DataFrame) -> None:
        """Write tombstones that hide rows from earlier batches with these keys."""
        if self.log.folders(table):
            self.append(table.replacements, keys_df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.append(table, df)
        if self.log.folders(table):
            stale_df = self.log.read_matching(table, self.written(table), table.key)
            self.retire(table, stale_df.select(*table.key).distinct())

    def _fold(self, table: Table) -> list[str]:
        """Compact earlier folders while the last eight share a level; return the resulting list."""
        folders = original_folders = self.folders.get(table.name, [])
        # Each compaction level adds a suffix to the name, which still sorts by its latest batch.
        while len(folders) >= FOLDED_AT_ONCE and (
            folders[-FOLDED_AT_ONCE].count("-") == folders[-1].count("-")
        ):
            folders = [*folders[:-FOLDED_AT_ONCE], f"{folders[-1]}-{self._attempt}"]
        if folders == original_folders:
            return folders
        *older_folders, compacted_folder = folders
        df = self.log.read_with_history(table, after=max(older_folders, default=""))
        df = df.select(*table.schema.names, col("batch").alias("folded_from"))
        sort_keys = [*table.partition_by, *table.key, *table.sought_by, "folded_from"]
        self.log.write(
            table,
            compacted_folder,
            df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        )
        return folders
