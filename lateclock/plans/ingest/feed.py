"""Inspect the raw feed before loading: game clocks, running scores and data quality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from lateclock.functions.parsing import clock_seconds, is_blank, is_clock, is_number
from lateclock.functions.shots import has_side, is_shot_type
from lateclock.operators.normalize import parse_raw_plays, with_running_scores
from lateclock.schemas import FEED_SCHEMA, GAME_KEY, STRING, schema
from lateclock.sources.batch_log import BatchLog, Table
from lateclock.sources.inputs import PLAY_FEED
from lateclock.workspace import new_folder

PARSED_COLUMNS = (
    "actionnumber",
    "period",
    "isfieldgoal",
    "scorehome",
    "scoreaway",
    "shotdistance",
    "clock",
)

CHECKED_FEED = Table(
    "checked_feed",
    schema(FEED_SCHEMA, reasons=STRING, result=STRING),
    partition_by=("result",),
)


def parse_game_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's clock string into seconds remaining in the period."""
    seconds = clock_seconds(col("clock")).alias("seconds_remaining")
    return PLAY_FEED.read(spark, data_dir).select("feed_row", "clock", seconds)


def _compute_running_scores(feed: DataFrame) -> DataFrame:
    scores = parse_raw_plays(feed).select(
        "feed_row", *GAME_KEY, "period", "action_number", "score_home", "score_away"
    )
    return with_running_scores(scores, arrival="feed_row")


def forward_fill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the feed's scores within each period."""
    return _compute_running_scores(PLAY_FEED.read(spark, data_dir)).select(
        "feed_row",
        "game_id",
        "period",
        "action_number",
        "score_home_ff",
        "score_away_ff",
    )


def carry_scores_across_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill scores from earlier periods for plays before their period's first score."""
    is_score_missing = col("score_home_ff").isNull() | col("score_away_ff").isNull()
    return (
        _compute_running_scores(PLAY_FEED.read(spark, data_dir))
        .filter(col("period").isNotNull() & is_score_missing)
        .select("feed_row", "game_id", "period", "home_carried", "away_carried")
    )


def feed_coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that loading would silently coerce to null, per season and column."""
    value, count = col("value"), col("count")
    is_valid = when(col("column_name") == "clock", is_clock(value)).otherwise(
        is_number(value)
    )
    parse_status = (
        when(value.isNull(), "null")
        .when(is_blank(value), "blank")
        .when(is_valid, "parsed")
        .otherwise("rejected")
    )
    # Aggregate first so each distinct value is parsed only once.
    value_counts = (
        PLAY_FEED.read(spark, data_dir)
        .unpivot("season", list(PARSED_COLUMNS), "column_name", "value")
        .groupBy("season", "column_name", "value")
        .count()
        .withColumn("fate", parse_status)
    )
    top_rejected = F.min(when(col("fate") == "rejected", struct(-count, value)))
    return value_counts.groupBy("season", "column_name").agg(
        *(
            F.sum(when(col("fate") == status, count).otherwise(0)).alias(f"n_{status}")
            for status in ("null", "blank", "parsed", "rejected")
        ),
        top_rejected["value"].alias("top_rejected"),
    )


def failed_checks() -> Column:
    """Return the comma-separated names of a feed row's failed checks; empty if the row is valid."""

    def is_malformed(score: Column) -> Column:
        return ~is_blank(score) & ~is_number(score)

    failures = {
        "action_number": ~is_number(col("actionnumber")),
        "period": ~is_number(col("period")),
        "clock": ~is_clock(col("clock")),
        "score": is_malformed(col("scorehome")) | is_malformed(col("scoreaway")),
        "location": is_shot_type("actiontype") & ~has_side().eqNullSafe(True),
    }
    return concat_ws(",", *(when(failed, name) for name, failed in failures.items()))


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the feed into `passed` and `quarantined` rows, and return the latter with reasons.

    Both partitions come from a single write, so each row lands in exactly one of them.
    """
    result = when(col("reasons") == "", "passed").otherwise("quarantined")
    feed = PLAY_FEED.read(spark, data_dir).withColumn("reasons", failed_checks())
    with BatchLog(spark, output or new_folder(spark, "quarantine")).batch() as batch:
        batch.append(CHECKED_FEED, feed.withColumn("result", result))
    quarantined = batch.written(CHECKED_FEED).filter(col("result") == "quarantined")
    return quarantined.select("feed_row", *GAME_KEY, "reasons")
