"""Running aggregates over ordered groups, with skew handling for very large groups.

A window sends each group to one task. That works well for games of a few hundred plays, but fails
when a stuck feed assigns a third of all rows to one game. `OrderedGroups` uses a plain window
for small groups. It range-partitions hot groups into consecutive chunks, runs the window on each
chunk, and combines the result with the aggregate of the preceding chunks. Both paths give the
same results, regardless of the chunk boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from lateclock.operators.hot_groups import HotGroups, max_group_rows
from lateclock.workspace import materialize

ROWS_PER_TASK_CONF = "spark.lateclock.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

_SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate within a group: a cumulative sum or the nearest non-null value."""

    value: Column
    summed: bool = False
    with_own_row: bool = True
    backward: bool = False

    def over(self, partition_by: Sequence[str], order_by: Sequence[Column]) -> Column:
        sort_cols = [
            column.desc() if self.backward else column.asc() for column in order_by
        ]
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, 0 if self.with_own_row else -1)
        )
        aggregate = (
            F.sum(self.value) if self.summed else last(self.value, ignorenulls=True)
        )
        return aggregate.over(window)

    def of_piece(self, sort_key: Column) -> Column:
        """Return the partial aggregate of a whole chunk, to carry into subsequent chunks."""
        if self.summed:
            return F.sum(self.value)
        agg_func = min_by if self.backward else max_by
        return agg_func(self.value, when(self.value.isNotNull(), sort_key))

    def combine(self, local: Column, carry_in: Column) -> Column:
        if self.summed:
            return coalesce(local + carry_in, local, carry_in)
        return coalesce(local, carry_in)


def latest(value: Column) -> RunningAggregate:
    """Forward fill: take the last non-null value up to and including the current row."""
    return RunningAggregate(value)


def previous(value: Column) -> RunningAggregate:
    """Take the last non-null value before the current row. Equivalent to `lag` for a struct."""
    return RunningAggregate(value, with_own_row=False)


def upcoming(value: Column) -> RunningAggregate:
    """Backward fill: take the first non-null value at or after the current row."""
    return RunningAggregate(value, backward=True)


def running_total(value: Column) -> RunningAggregate:
    """Sum up to and including the current row. Equivalent to `row_number` for a literal 1."""
    return RunningAggregate(value, summed=True)


def nulls_last(value: Column) -> list[Column]:
    """Return sort columns that order by the value with nulls last."""
    return [value.isNull(), value]


# Called as `scan(df, name=aggregate, ...)`; adds one column per running aggregate.
Scan = Callable[..., DataFrame]


class OrderedGroups:
    """Rows grouped by `keys` and sorted within each group by `order_by` (ascending, nulls first).

    If `hot_groups` is not given, hot groups are detected by sampling the keys. Scans require an
    ordering with no ties.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        hot_groups: HotGroups | None = None,
    ):
        self._keys = list(keys)
        self._order = [
            col(column) if isinstance(column, str) else column for column in order_by
        ]
        self._hot = HotGroups.sampled(df, keys) if hot_groups is None else hot_groups
        self._hot_rows = self._hot.members(df)
        self._other_rows = self._hot.others(df)

    def scan(self, **aggs: RunningAggregate) -> DataFrame:
        """Add one column per running aggregate."""
        small_df = self._scan_whole(self._other_rows, **aggs)
        if not self._hot:
            return small_df
        return small_df.unionByName(
            self._scan_in_pieces(self._hot_rows, **aggs).drop("_piece")
        )

    def transform(self, func: Callable[[DataFrame, Scan], DataFrame]) -> DataFrame:
        """Apply `func(df, scan)`, which processes groups independently and may scan repeatedly.

        Small groups need a single shuffle for all steps, including aggregations.
        """
        small_df = func(self._deal_small_groups(), self._scan_whole)
        if not self._hot:
            return small_df
        return small_df.unionByName(
            func(self._hot_rows, self._scan_in_pieces).drop("_piece")
        )

    def trailing_sums(self, span: int, **values: Column) -> DataFrame:
        """Add each value's rolling sum over the current row and the `span - 1` preceding rows."""

        def build_sums(window: WindowSpec) -> dict[str, Column]:
            frame = window.orderBy(*self._order).rowsBetween(1 - span, 0)
            return {name: F.sum(value).over(frame) for name, value in values.items()}

        if not self._hot:
            return self._other_rows.withColumns(
                build_sums(Window.partitionBy(*self._keys))
            )
        # A chunk can be shorter than the span, so number the rows and split them into equal blocks.
        # Replicate the last rows of each block into the next, whose first sums include them.
        block_size = max(span, max_group_rows(self._hot_rows.sparkSession))
        own_block, last_block = (
            floor((col("_place") + n) / block_size) for n in (0, span - 1)
        )
        return (
            self.scan(_place=running_total(lit(1)))
            .withColumn("_block", explode(sequence(own_block, last_block)))
            .withColumns(build_sums(Window.partitionBy(*self._keys, "_block")))
            .filter(col("_block") == own_block)
            .drop("_place", "_block")
        )

    def _deal_small_groups(self) -> DataFrame:
        """Repartition the small groups, using `ROWS_PER_TASK_CONF` as a soft limit per task.

        Adaptive execution sizes tasks by compressed bytes and never adds tasks, but a play that
        takes 20 bytes in the shuffle takes 1,000 in the downstream sorts and hash tables.
        """
        df = self._other_rows
        spark = self._other_rows.sparkSession
        n_rows = (
            df.count() if self._hot.n_other_rows is None else self._hot.n_other_rows
        )
        target_tasks = n_rows / int(
            spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))
        )
        if target_tasks <= 1:
            return df.repartition(*self._keys)
        cores = spark.sparkContext.defaultParallelism
        return df.repartition(math.ceil(target_tasks / cores) * cores, *self._keys)

    def _scan_whole(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        return df.withColumns(
            {name: agg.over(self._keys, self._order) for name, agg in aggs.items()}
        )

    def _scan_in_pieces(self, df: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        chunks = df if "_piece" in df.columns else self._cut(df)
        sort_key = struct(*self._order)
        partials = chunks.groupBy("_piece").agg(
            *(agg.of_piece(sort_key).alias(name) for name, agg in aggs.items())
        )
        carry_in_cols = (
            replace(agg, value=col(name), with_own_row=False)
            .over([f"_piece.{key}" for key in self._keys], [col("_piece._number")])
            .alias(name)
            for name, agg in aggs.items()
        )
        # One row per chunk: at most one per hot group plus four per shuffle partition.
        carry_in = partials.select("_piece", struct(*carry_in_cols).alias("_inherited"))
        local_cols = {
            name: agg.over(["_piece"], self._order) for name, agg in aggs.items()
        }
        combined_cols = {
            name: agg.combine(col(name), col("_inherited")[name])
            for name, agg in aggs.items()
        }
        joined = chunks.withColumns(local_cols).join(
            self._hot.broadcast_if_few(carry_in), "_piece"
        )
        return joined.withColumns(combined_cols).drop("_inherited")

    def _cut(self, df: DataFrame) -> DataFrame:
        """Split rows into chunks identified by `_piece`: the range partition ID and group keys."""
        spark = df.sparkSession
        target_tasks = math.ceil(self._hot.n_rows / max_group_rows(spark))
        n_tasks = min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        partitioned = df.repartitionByRange(
            n_tasks * _SPLITS_PER_TASK, *self._keys, *self._order
        )
        chunk_id = struct(spark_partition_id().alias("_number"), *self._keys)
        # Range bounds are sampled, so materialize the chunks to keep them stable in later passes.
        return materialize(partitioned.withColumn("_piece", chunk_id), "pieces")
