"""Cluster bootstrap confidence interval for the gap, allowing for correlation within games."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from lateclock.functions.shots import in_window
from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import total_of
from lateclock.schemas import DOUBLE, LONG, empty, schema
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.workspace import materialize

INTERVAL = schema(n_games=LONG, gap=DOUBLE, ci_low=DOUBLE, ci_high=DOUBLE)

GAME_GROUPS_PER_BLOCK = 2_000
MAX_BLOCKS = 4_096

_TOTAL_COLUMNS = ("window_shots", "window_points", "patient_shots", "patient_points")


def _weighted_gap(times: Column | int = 1) -> Column:
    totals = (F.sum(col(name) * times) for name in _TOTAL_COLUMNS)
    window_shots, window_points, patient_shots, patient_points = totals
    return try_divide(window_points, window_shots) - try_divide(
        patient_points, patient_shots
    )


def game_kinds(shots: DataFrame) -> DataFrame:
    """Group games by their shot count and total `net` per bucket, and count them as `n_games`."""
    bucket_aggs = [
        zeroifnull(total_of(value, bucket))
        for bucket in (in_window(), ~in_window())
        for value in (lit(1.0), col("net"))
    ]
    game_totals = (
        shots.groupBy("game_id").agg(*bucket_aggs).toDF("game_id", *_TOTAL_COLUMNS)
    )
    return game_totals.groupBy(*_TOTAL_COLUMNS).agg(count("*").alias("n_games"))


def resample_games(
    groups: DataFrame,
    n_resamples: int,
    seed: int,
    kinds_per_block: int = GAME_GROUPS_PER_BLOCK,
) -> DataFrame:
    """Draw full-size resamples of games with replacement; return totals per block and resample.

    Games in a group have identical totals, so a resample only needs a draw count per group, and
    its cost levels off as games are added. Draws are first allocated to hash-partitioned blocks
    of groups, then sampled within each block in a task. This is equivalent to sampling from all
    games, but processes one block at a time and collects only the block sizes (at most 4,096).
    """
    n_blocks = min(MAX_BLOCKS, math.ceil(groups.count() / kinds_per_block))
    blocks = groups.withColumn("block", pmod(xxhash64(*_TOTAL_COLUMNS), lit(n_blocks)))
    sizes = np.zeros(n_blocks, dtype=np.int64)
    for block, size in blocks.groupBy("block").sum("n_games").collect():
        sizes[block] = size
    draws = np.random.default_rng(seed).multinomial(
        sizes.sum(), sizes / sizes.sum(), n_resamples
    )

    def resample_block(key: tuple[pa.Scalar, ...], block_groups: pa.Table) -> pa.Table:
        block = key[0].as_py()
        sorted_groups = block_groups.sort_by(
            [(name, "ascending") for name in _TOTAL_COLUMNS]
        )
        probs = sorted_groups["n_games"].to_numpy() / sizes[block]
        draw_counts = np.random.default_rng([seed, block + 1]).multinomial(
            draws[:, block], probs
        )
        sums = (draw_counts @ sorted_groups[name].to_numpy() for name in _TOTAL_COLUMNS)
        return pa.table([np.arange(n_resamples), *sums], ["resample", *_TOTAL_COLUMNS])

    out_schema = schema(resample=LONG, **dict.fromkeys(_TOTAL_COLUMNS, DOUBLE))
    return (
        blocks.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(resample_block, out_schema)
    )


def bootstrap_gap_interval(
    spark: SparkSession,
    data_dir: str,
    rules: ClockRules = DEFAULT_RULES,
    n_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute a 95% percentile confidence interval for the gap by resampling whole games."""
    shots = late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules)
    groups = materialize(game_kinds(shots), "game-kinds")
    n_games, gap = groups.agg(
        F.sum("n_games"), _weighted_gap(times=col("n_games"))
    ).first()
    if gap is None:
        return empty(spark, INTERVAL)
    return (
        resample_games(groups, n_resamples, seed)
        .groupBy("resample")
        .agg(_weighted_gap().alias("gap"))
        .agg(
            lit(n_games).cast("long").alias("n_games"),
            lit(gap).alias("gap"),
            percentile("gap", 0.025).alias("ci_low"),
            percentile("gap", 0.975).alias("ci_high"),
        )
    )
