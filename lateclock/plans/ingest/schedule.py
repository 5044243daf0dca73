"""Report the listed playoff games and their ingestion status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from lateclock.functions.identifiers import in_seasons, season_label
from lateclock.operators.listing import (
    build_season_spine,
    count_rows_per_game,
    playoff_games,
)
from lateclock.settings import DEFAULT_SEASONS, SeasonRange
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS, PLAY_FEED


def playoff_game_ids(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = DEFAULT_SEASONS
) -> DataFrame:
    """Return each season's distinct playoff games with ten-digit IDs."""
    return playoff_games(GAME_LISTING.read(spark, data_dir), seasons)


def season_ingest_status(
    spark: SparkSession, data_dir: str, seasons: SeasonRange = DEFAULT_SEASONS
) -> DataFrame:
    """Count the listed games that are landed, pending in the feed or unavailable, per season."""
    games = count_rows_per_game(
        n_listed=playoff_game_ids(spark, data_dir, seasons),
        n_landed=LANDED_PLAYS.read(spark, data_dir),
        n_fed=PLAY_FEED.read(spark, data_dir),
    ).filter(in_seasons(seasons))
    is_listed = col("n_listed") > 0
    is_landed = col("n_landed") > 0
    in_feed = col("n_fed") > 0
    return (
        games.unionByName(build_season_spine(spark, seasons), allowMissingColumns=True)
        .groupBy("season", season_label(col("season")).alias("season_label"))
        .agg(
            count_if(is_listed).alias("n_listed"),
            count_if(is_listed & is_landed).alias("n_landed"),
            count_if(is_listed & ~is_landed & in_feed).alias("n_pending"),
            count_if(is_listed & ~is_landed & ~in_feed).alias("n_unavailable"),
            count_if(~is_listed & is_landed).alias("n_unlisted"),
        )
    )
