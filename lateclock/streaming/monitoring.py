"""Streaming jobs that monitor the live feed and incoming files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lag,
    least,
    struct,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from lateclock.functions.identifiers import season_of_path
from lateclock.functions.parsing import is_clock
from lateclock.functions.shots import is_shot_type
from lateclock.operators.normalize import parse_raw_plays
from lateclock.schemas import (
    SEASON_PARTITION_COLUMNS,
    DOUBLE,
    GAME_KEY,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)
from lateclock.sources.batch_log import Batch, Table
from lateclock.sources.inputs import GAME_FILES, PLAY_FEED
from lateclock.sources.parquet_files import probe_archive
from lateclock.streaming.runner import (
    CATCH_UP_TRIGGER,
    Pace,
    upsert_stream_aggregates,
    run_stream,
)
from lateclock.workspace import materialize

SESSION_GAP_SECONDS = 600

SCOREBOARD = Table(
    "scoreboard",
    schema(
        season=LONG,
        game_id=STRING,
        period=LONG,
        n_rows=LONG,
        last_scored_action=LONG,
        end_home=DOUBLE,
        end_away=DOUBLE,
    ),
    key=(*GAME_KEY, "period"),
    partition_by=SEASON_PARTITION_COLUMNS,
)

# The key is epoch seconds because Spark's Parquet timestamps don't support min/max data skipping.
FEED_HEALTH = Table(
    "feed_health",
    schema(
        start_second=LONG,
        window_start=TIMESTAMP,
        n_rows=LONG,
        n_shots=LONG,
        n_bad_clock=LONG,
        bad_clock_share=DOUBLE,
    ),
    key=("start_second",),
)

ACTIVITY = Table(
    "activity",
    schema(
        season=LONG,
        game_id=STRING,
        slot=LONG,
        first_logged_at=TIMESTAMP,
        last_logged_at=TIMESTAMP,
        n_rows=LONG,
    ),
    key=(*GAME_KEY, "slot"),
    partition_by=SEASON_PARTITION_COLUMNS,
)

FILE_COVERAGE = Table(
    "file_coverage",
    schema(
        season=INT,
        n_readable=LONG,
        n_unreadable=LONG,
        n_rows=LONG,
        last_modified_at=TIMESTAMP,
    ),
)

UNREADABLE_FILES = Table(
    "unreadable_files", schema(file_path=STRING, modified_at=TIMESTAMP, problem=STRING)
)


def stream_period_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain a scoreboard with the latest recorded score in each period."""
    score_cols = ["action_number", "score_home", "score_away"]
    has_score = least(*(col(name).isNotNull() for name in score_cols))
    latest_score = F.max(when(has_score, struct(*score_cols)))
    scoreboard_df = (
        parse_raw_plays(PLAY_FEED.stream(spark, data_dir, pace.files_per_batch))
        .filter(col("period").isNotNull())
        .groupBy(*SCOREBOARD.key)
        .agg(
            count("*").alias("n_rows"),
            latest_score["action_number"].alias("last_scored_action"),
            latest_score["score_home"].alias("end_home"),
            latest_score["score_away"].alias("end_away"),
        )
    )
    return upsert_stream_aggregates(scoreboard_df, SCOREBOARD, output, pace)


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Count rows, shots and invalid clocks in 30-minute windows that slide every 15 minutes."""
    health_df = (
        PLAY_FEED.stream(spark, data_dir, pace.files_per_batch)
        .withColumn("bad_clock", ~is_clock(col("clock")))
        .groupBy(F.window("logged_at", "30 minutes", "15 minutes"))
        .agg(
            count("*").alias("n_rows"),
            count_if(is_shot_type("actiontype")).alias("n_shots"),
            count_if("bad_clock").alias("n_bad_clock"),
        )
        .withColumn("window_start", col("window.start"))
        .withColumn("start_second", unix_seconds("window_start"))
        .withColumn("bad_clock_share", col("n_bad_clock") / col("n_rows"))
    )
    return upsert_stream_aggregates(health_df, FEED_HEALTH, output, pace).drop(
        "start_second"
    )


def sessionize_activity(activity_df: DataFrame) -> DataFrame:
    """Merge each game's activity slots into sessions.

    A game has at most six slots per hour of logging, regardless of its row count.
    """
    window = Window.partitionBy(*GAME_KEY).orderBy("slot")
    gap = unix_micros("first_logged_at") - unix_micros(
        lag("last_logged_at").over(window)
    )
    return (
        activity_df.withColumn("after_break", gap > SESSION_GAP_SECONDS * 1_000_000)
        .withColumn("session", count_if("after_break").over(window))
        .groupBy(*GAME_KEY, "session")
        .agg(
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
            F.sum("n_rows").alias("n_rows"),
        )
        .drop("session")
    )


def stream_game_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sessionize each game's events, starting a new session after a gap of over ten minutes.

    Rows are counted in tumbling windows (slots) the size of that gap, so no slot spans two
    sessions. A late row updates only one slot, even if it merges two sessions. Spark's session
    windows would need a watermark for this, or else rewrite all sessions in every micro-batch.
    """
    slot = floor(unix_seconds("logged_at") / SESSION_GAP_SECONDS).alias("slot")
    activity_df = (
        PLAY_FEED.stream(spark, data_dir, pace.files_per_batch)
        .filter(col("logged_at").isNotNull())
        .groupBy(*GAME_KEY, slot)
        .agg(
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
            count("*").alias("n_rows"),
        )
    )
    return sessionize_activity(
        upsert_stream_aggregates(activity_df, ACTIVITY, output, pace)
    )


def _update_coverage(batch: Batch, probed: DataFrame) -> None:
    probed = materialize(probed, "probed-files")
    batch.append(UNREADABLE_FILES, probed.filter(~col("readable")))
    new_files_df = probed.select(
        season_of_path(col("file_path")).alias("season"),
        col("readable").cast("long").alias("n_readable"),
        (~col("readable")).cast("long").alias("n_unreadable"),
        zeroifnull("n_rows").alias("n_rows"),
        col("modified_at").alias("last_modified_at"),
    )
    coverage_df = (
        new_files_df.unionByName(batch.log.read_last(FILE_COVERAGE))
        .groupBy("season")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_readable", "n_unreadable", "n_rows")
            ),
            F.max("last_modified_at").alias("last_modified_at"),
        )
    )
    batch.append(FILE_COVERAGE, coverage_df)


def stream_file_coverage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Probe files as they land, recording the unreadable ones and each season's coverage."""
    probed_df = probe_archive(GAME_FILES.stream(spark, data_dir, pace.files_per_batch))
    log = run_stream(probed_df.drop("columns"), _update_coverage, output, pace)
    return log.read_last(FILE_COVERAGE)
