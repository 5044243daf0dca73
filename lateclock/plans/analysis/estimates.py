"""Approximate statistics computed from sketches and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from lateclock.functions.shots import is_player, is_shot
from lateclock.operators.hot_groups import HotGroups
from lateclock.operators.joins import lookup_join
from lateclock.operators.labeling import usable_shots
from lateclock.operators.ordered import OrderedGroups, running_total
from lateclock.schemas import BINARY, GAME_KEY, LONG, schema
from lateclock.sources.batch_log import BatchLog, Table
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.sources.play_store import open_store
from lateclock.workspace import materialize, new_folder

PERCENTILES = (5, 25, 50, 75, 95)

# 2**14 registers take about 8 kB and give a standard error of 0.8 percent.
SKETCH_BITS = 14
SKETCHED = ("games", "players", "plays")
SEASON_SKETCHES = Table(
    "season_sketches",
    schema(season=LONG, n_rows=LONG, **dict.fromkeys(SKETCHED, BINARY)),
)

# Tracking this many items keeps each count's error below 0.04 percent of all shots.
TRACKED_SHOOTERS = 10_000
COUNT_ERROR = 0.0005


def net_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the net margin change for each minute of the quarter."""
    quantiles = percentile_approx(
        "net", [percent / 100 for percent in PERCENTILES], 1000
    )
    return (
        usable_shots(LANDED_PLAYS.read(spark, data_dir))
        .groupBy(floor(col("seconds_remaining") / 60).alias("minutes_left"))
        .agg(
            count("*").alias("fga_count"),
            *(
                quantiles[i].alias(f"p{percent:02d}")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def distinct_coverage_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct games, players and plays per season using HyperLogLog sketches.

    The overall row (null season) merges the persisted sketches without rescanning the plays.
    """
    has_action_key = col("period").isNotNull() & col("action_number").isNotNull()
    sketch_cols = {
        "games": col("game_id"),
        "players": when(is_player(), col("person_id")),
        "plays": when(has_action_key, xxhash64("game_id", "period", "action_number")),
    }
    sketches = (
        LANDED_PLAYS.read(spark, data_dir)
        .groupBy("season")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(sketch_cols[name], SKETCH_BITS).alias(name)
                for name in SKETCHED
            ),
        )
    )
    with BatchLog(spark, output or new_folder(spark, "sketches")).batch() as batch:
        batch.append(SEASON_SKETCHES, sketches)
    season_sketches = batch.written(SEASON_SKETCHES)
    merged_sketches = season_sketches.agg(
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        *(hll_union_agg(name, True).alias(name) for name in SKETCHED),
    )
    return season_sketches.unionByName(
        merged_sketches, allowMissingColumns=True
    ).select(
        "season",
        "n_rows",
        *(hll_sketch_estimate(name).alias(f"approx_{name}") for name in SKETCHED),
    )


def frequent_shooters_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find players with at least `min_share` of all shots via a one-pass frequent-items sketch."""
    if min_share <= 2 * COUNT_ERROR:
        raise ValueError(
            f"min_share must exceed {2 * COUNT_ERROR}, or people could be missed"
        )
    cutoff = min_share - COUNT_ERROR
    top_shooters = call_function(
        "approx_top_k", col("person_id"), lit(int(2 / cutoff)), lit(TRACKED_SHOOTERS)
    )
    return (
        LANDED_PLAYS.read(spark, data_dir)
        .filter(is_shot() & is_player())
        .agg(top_shooters.alias("leaders"), count("*").alias("total_shots"))
        .select(inline("leaders").alias("person_id", "approx_shots"), "total_shots")
        .filter(col("approx_shots") >= cutoff * col("total_shots"))
    )


def sample_games(plays: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample one in every `one_in` games per season (at least one) and add a sampling `weight`.

    Games are ranked by a seeded hash of their key, so the sample is independent of row order and
    game size.
    """
    games = materialize(
        plays.groupBy(*GAME_KEY).agg(count("*").alias("n_plays")), "games"
    )
    season_counts = games.groupBy("season").agg(count("*").alias("n_games"))
    sort_keys = [xxhash64(lit(seed), *GAME_KEY), "game_id"]
    hot_groups = HotGroups.counted(season_counts, ["season"], "n_games")
    by_season = OrderedGroups(games, ["season"], sort_keys, hot_groups)
    sample_size = ceil(col("n_games") / one_in)
    return (
        lookup_join(
            by_season.scan(place=running_total(lit(1))), season_counts, ["season"]
        )
        .filter(col("place") <= sample_size)
        .select(*GAME_KEY, "n_plays", (col("n_games") / sample_size).alias("weight"))
    )


def sample_games_by_season(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Reproducibly sample games per season (10% by default) and write their plays to a store."""
    plays = LANDED_PLAYS.read(spark, data_dir)
    sampled_games = materialize(sample_games(plays, one_in, seed), "drawn-games")
    sampled_plays = plays.join(sampled_games, list(GAME_KEY), "left_semi")
    open_store(spark, output).import_plays(sampled_plays.hint("rebalance", "season"))
    return sampled_games
