"""Streaming ingestion of fetched game documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lateclock.operators.hot_groups import HotGroups
from lateclock.plans.ingest.documents import DocumentGames
from lateclock.schemas import GAME_KEY
from lateclock.session import use_small_reader_batches
from lateclock.sources.batch_log import Batch
from lateclock.sources.inputs import FEED_RESPONSES
from lateclock.sources.play_store import PlayStore
from lateclock.sources.responses import (
    FAILED_RESPONSES,
    FETCHED_PLAYS_SCHEMA,
    parse_response_plays,
)
from lateclock.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from lateclock.workspace import materialize


def _upsert_newer_games(batch: Batch, arrived: DataFrame) -> None:
    source = DocumentGames(arrived)
    store = PlayStore(batch.log, columns=FETCHED_PLAYS_SCHEMA)
    batch.append(FAILED_RESPONSES, source.assessed.filter(col("failure").isNotNull()))

    candidates = source.offers(force=True)
    stored = store.games(among=candidates)
    stored = stored.select(
        *GAME_KEY, "last_batch", col("response_id").alias("stored_id")
    )
    is_newer = col("stored_id").isNull() | (col("response_id") > col("stored_id"))
    updates = materialize(
        candidates.join(stored, list(GAME_KEY), "left").filter(is_newer), "newer-games"
    )
    plays = parse_response_plays(
        arrived, updates, HotGroups.counted(updates, GAME_KEY, "n_plays")
    )
    store.write_games(
        batch, plays, updates, replaced=updates.dropna(subset="last_batch")
    )


def stream_ingest_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each game's latest complete document and return summary statistics per stored game."""
    responses = FEED_RESPONSES.stream(spark, data_dir, pace.files_per_batch)
    with use_small_reader_batches(spark):
        log = run_stream(responses, _upsert_newer_games, output, pace)
    return (
        PlayStore(log, columns=FETCHED_PLAYS_SCHEMA)
        .read()
        .groupBy(*GAME_KEY, "response_id")
        .agg(
            count("*").alias("n_plays"),
            count_if(col("is_field_goal") == 1).alias("n_field_goals"),
            F.max("score_home").alias("max_home"),
            F.max("score_away").alias("max_away"),
        )
    )
