"""Maintain a table with the latest version of every play."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from lateclock.operators.versions import PLAY_KEY, merge_versions, write_changes
from lateclock.schemas import (
    BOOLEAN,
    SEASON_PARTITION_COLUMNS,
    FEED_SCHEMA,
    GAME_KEY,
    LONG,
    select_fields,
    schema,
)
from lateclock.sources.batch_log import BatchLog, Table
from lateclock.sources.inputs import PLAY_FEED
from lateclock.workspace import new_folder, scratch_space

_CONTENT_COLUMNS = (
    "logged_at",
    "clock",
    "actiontype",
    "scorehome",
    "scoreaway",
    "shotdistance",
)
_VERSION_SCHEMA = select_fields(FEED_SCHEMA, [*PLAY_KEY, "feed_row", *_CONTENT_COLUMNS])

CURRENT_PLAYS = Table(
    "current_plays",
    schema(_VERSION_SCHEMA, first_feed_row=LONG, is_update=BOOLEAN),
    key=PLAY_KEY,
    partition_by=SEASON_PARTITION_COLUMNS,
)


def upsert_plays(log: BatchLog, incoming: DataFrame) -> None:
    """Insert new plays and update stored plays that have a newer version in `incoming`.

    Only stored plays for the incoming games are read, and only changed plays are written, so
    reapplying the same load writes no rows.
    """
    stored = log.read_matching(CURRENT_PLAYS, incoming, GAME_KEY)
    merged = merge_versions(
        incoming.select(_VERSION_SCHEMA.names), stored, ["feed_row", "first_feed_row"]
    )
    first_feed_row = least("first_arrived", "before.first_feed_row")
    with log.batch() as batch:
        write_changes(
            batch, CURRENT_PLAYS, merged.withColumn("first_feed_row", first_feed_row)
        )


def split_by_arrival(feed: DataFrame, n_loads: int) -> list[DataFrame]:
    """Split the feed into contiguous `feed_row` ranges that together cover every row."""
    min_row, max_row = feed.agg(F.min("feed_row"), F.max("feed_row")).first()
    if min_row is None:
        return []
    range_size = (max_row - min_row) // n_loads + 1
    return [
        feed.filter(
            col("feed_row").between(start, min(start + range_size - 1, max_row))
        )
        for start in range(min_row, max_row + 1, range_size)
    ]


def merge_play_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the feed into the current plays table in incremental loads."""
    log = BatchLog(spark, output or new_folder(spark, "current-plays"), folding=True)
    for incoming in split_by_arrival(PLAY_FEED.read(spark, data_dir), n_loads):
        with scratch_space(spark):
            upsert_plays(log, incoming)
    return log.read(CURRENT_PLAYS).select(
        *PLAY_KEY, "feed_row", "first_feed_row", *_CONTENT_COLUMNS
    )
