"""Detect hot (skewed) groups that are too large for a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    when,
    xxhash64,
    zeroifnull,
)

from lateclock.workspace import materialize

MAX_GROUP_ROWS = "spark.lateclock.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

# Broadcast threshold, in groups, for a table with one narrow row per group.
BROADCAST_GROUPS = 1_000_000

_SAMPLES_PER_FULL_GROUP = 100


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered hot."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class HotGroups:
    """All hot groups, stored as a materialized table of hashed `keys`. Falsy if there are none.

    `n_rows` is their total row count. `n_other_rows` is that of the remaining groups, if known.
    """

    keys: Sequence[str]
    hashes: DataFrame | None = None
    n_groups: int = 0
    n_rows: float = 0
    n_other_rows: float | None = None

    @classmethod
    def counted(cls, groups: DataFrame, keys: Sequence[str], size: str) -> Self:
        """Find hot groups in a table with one row per group and its row count in column `size`."""
        is_hot = col(size) > max_group_rows(groups.sparkSession)
        row_counts = (
            zeroifnull(F.sum(when(cond, col(size)))) for cond in (is_hot, ~is_hot)
        )
        n_groups, n_rows, n_other_rows = groups.agg(
            count_if(is_hot), *row_counts
        ).first()
        if not n_groups:
            return cls(keys, n_other_rows=n_other_rows)
        hashes = groups.filter(is_hot).select(xxhash64(*keys).alias("hot_hash"))
        return cls(
            keys, materialize(hashes, "hot-groups"), n_groups, n_rows, n_other_rows
        )

    @classmethod
    def sampled(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Estimate hot groups by sampling keys. Groups near the threshold may be misclassified."""
        fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / max_group_rows(df.sparkSession))
        sample = df.select(*keys).sample(fraction, seed=0)
        groups = sample.groupBy(*keys).agg((count("*") / fraction).alias("estimate"))
        return cls.counted(groups, keys, "estimate")

    def __bool__(self) -> bool:
        return self.n_groups > 0

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        return self._join(df, "left_semi") if self else df.limit(0)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        return self._join(df, "left_anti") if self else df

    def broadcast_if_few(self, per_group_df: DataFrame) -> DataFrame:
        """Broadcast a table with about one row per hot group, if within `BROADCAST_GROUPS`.

        Larger tables are left to a shuffle join.
        """
        return (
            broadcast(per_group_df)
            if self.n_groups <= BROADCAST_GROUPS
            else per_group_df
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        is_hot = xxhash64(*self.keys) == col("hot_hash")
        return df.join(self.broadcast_if_few(self.hashes), is_hot, how)
