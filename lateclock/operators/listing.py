"""Derive tables from the game listing, which has a row per game and team and may have duplicates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from lateclock.functions.identifiers import (
    canonical_game_id,
    in_seasons,
    season_of_label,
)
from lateclock.functions.shots import is_home
from lateclock.schemas import GAME_KEY
from lateclock.settings import DEFAULT_SEASONS, SeasonRange


def with_canonical_ids(listing: DataFrame) -> DataFrame:
    """Normalize game ids to ten digits, dropping rows with a non-numeric id."""
    return listing.withColumn("game_id", canonical_game_id(col("game_id"))).filter(
        col("game_id").isNotNull()
    )


def playoff_games(
    listing: DataFrame, seasons: SeasonRange = DEFAULT_SEASONS
) -> DataFrame:
    """Return one row per playoff game in the given seasons, with its earliest listed date."""
    return (
        with_canonical_ids(listing.filter(col("season_type") == "Playoffs"))
        .withColumn("season", season_of_label(col("season_label")))
        .filter(in_seasons(seasons))
        .groupBy("season", "game_id", "season_label")
        .agg(count("*").alias("n_listing_rows"), F.min("game_date").alias("game_date"))
    )


def get_latest_games(games: DataFrame, limit: int | None) -> DataFrame:
    """Return the first `limit` games, newest season first, or all if `limit` is None or <= 0."""
    return (
        games.orderBy(desc("season"), "game_id").limit(limit)
        if (limit or 0) > 0
        else games
    )


def home_margins(listing: DataFrame) -> DataFrame:
    """Return each game's final `home_margin` where listed, taking the maximum if it was amended."""
    return (
        with_canonical_ids(listing.filter(is_home() & col("plus_minus").isNotNull()))
        .groupBy("game_id")
        .agg(F.max("plus_minus").alias("home_margin"))
    )


def game_dates(listing: DataFrame) -> DataFrame:
    """Return the earliest `game_date` for each game that has one."""
    return (
        with_canonical_ids(listing.filter(col("game_date").isNotNull()))
        .groupBy("game_id")
        .agg(F.min("game_date").alias("game_date"))
    )


def team_results(listing: DataFrame) -> DataFrame:
    """Return one row per game and team with its opponent and `margin`, where all are non-null."""
    return (
        with_canonical_ids(
            listing.dropna(subset=["team_id", "opponent_id", "plus_minus"])
        )
        .groupBy("season_label", "game_id", "team_id", "opponent_id")
        .agg(F.max("plus_minus").alias("margin"))
    )


def count_rows_per_game(**tables: DataFrame) -> DataFrame:
    """Return one row per game in any table, with a row count column named after each keyword.

    Aggregates once over the union of all tables, avoiding per-table aggregations and chained joins.
    """
    tagged_dfs = (
        df.select(*GAME_KEY, lit(index).alias("table"))
        for index, df in enumerate(tables.values())
    )
    counts = (
        count_if(col("table") == index).alias(name) for index, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(*GAME_KEY).agg(*counts)


def build_season_spine(spark: SparkSession, seasons: SeasonRange) -> DataFrame:
    """Return one row per season in the range, so that seasons without data can be reported too."""
    return spark.range(seasons.first, seasons.last + 1, numPartitions=1).toDF("season")
