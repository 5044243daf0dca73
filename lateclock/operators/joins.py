"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, width_bucket, xxhash64

from lateclock.operators.hot_groups import HotGroups
from lateclock.workspace import materialize

_KEY_RANGES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table in a way that lets adaptive execution handle skew.

    Adaptive execution broadcasts the lookup table if it is small, and otherwise splits a hot key's
    rows across tasks. However, it only splits joins where both sides read directly from a shuffle,
    and an aggregate on the join key would reuse its own partitioning instead. Also joining on the
    key's hash forces that shuffle on the lookup side and gives the sort a cheap prefix.
    """
    key_hash = xxhash64(*on)
    left, right = (side.withColumn("key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, ["key_hash", *on], how).drop("key_hash")


def join_group_totals(
    df: DataFrame, totals: DataFrame, on: Sequence[str], size: str
) -> DataFrame:
    """Join each row to its group's single row of totals, using column `size` to find hot groups.

    Adaptive execution measures skew in bytes, so it underestimates large runs of identical rows.
    If there are few hot groups, their totals are broadcast and their rows are not shuffled at all.
    """
    totals = materialize(totals, "group-totals")
    hot_groups = HotGroups.counted(totals, on, size)
    totals = totals.drop(size)
    non_hot_df = lookup_join(hot_groups.others(df), totals, on)
    if not hot_groups:
        return non_hot_df
    hot_totals = hot_groups.broadcast_if_few(hot_groups.members(totals))
    return non_hot_df.unionByName(hot_groups.members(df).join(hot_totals, list(on)))


class LookupKeys:
    """A set of distinct keys to look up in a much larger table.

    The keys are materialized first so that Spark knows their size and can broadcast a small set
    instead of shuffling the table. `nearby` is a pushdown predicate on the requested seasons and a
    few narrow ranges of the first non-season key column. Looking up one old game along with recent
    ones therefore adds only that game's files to the scan, not all the files in between.
    """

    def __init__(self, wanted: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._keys = materialize(wanted.select(*on).distinct(), "wanted-keys")
        self.nearby = self._ranges(next(name for name in on if name != "season"))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return lookup_join(df, self._keys, self._on, "left_semi").select(df.columns)

    def _ranges(self, key_col: str) -> Column:
        numeric_key = col(key_col).try_cast("double")
        min_key, max_key = (
            self._keys.select(agg(numeric_key)).scalar() for agg in (F.min, F.max)
        )
        keys = self._keys.withColumn(
            "stretch", width_bucket(numeric_key, min_key, max_key, _KEY_RANGES)
        )
        seasons = collect_set(
            "season" if "season" in self._on else lit(None).cast("long")
        )
        buckets = (
            keys.groupBy("stretch")
            .agg(F.min(key_col), F.max(key_col), seasons)
            .collect()
        )
        ranges = (
            col(key_col).between(lit(low), lit(high)) for _, low, high, _ in buckets
        )
        predicate = reduce(or_, ranges, lit(False))
        if "season" in self._on:
            predicate &= col("season").isin(
                sorted({s for *_, season_set in buckets for s in season_set})
            )
        return predicate


def filter_by_keys(df: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that match a row of `wanted` on the `on` columns."""
    keys = LookupKeys(wanted, on)
    return keys.matching(df.filter(keys.nearby))
