"""Load games from the JSON documents in the fetch response log."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, max_by, min_by, when

from lateclock.functions.identifiers import in_seasons
from lateclock.notices import write_row_warnings
from lateclock.operators.hot_groups import HotGroups
from lateclock.operators.joins import lookup_join
from lateclock.operators.listing import playoff_games
from lateclock.operators.loading import LoadOptions, load_games
from lateclock.schemas import GAME_KEY, PLAYS_SCHEMA
from lateclock.session import use_small_reader_batches
from lateclock.settings import ALL_SEASONS, SeasonRange
from lateclock.sources.inputs import FEED_RESPONSES, GAME_LISTING
from lateclock.sources.play_store import AUDIT, PlayStore, open_store
from lateclock.sources.responses import (
    FAILED_RESPONSES,
    FETCHED_PLAYS_SCHEMA,
    assess_responses,
    parse_response_plays,
)
from lateclock.workspace import scratch_space

logger = logging.getLogger(__name__)

ALL_GAMES_OPTIONS = LoadOptions(ALL_SEASONS)

# A ten-game trial, the remaining games, a forced refresh of eight seasons, and a final no-op run.
SYNC_RUNS = (
    LoadOptions(max_games=10, audit=True),
    LoadOptions(audit=True),
    LoadOptions(SeasonRange(2016, 2023), force=True, audit=True),
    LoadOptions(audit=True),
)


def get_fetch_outcomes(assessed: DataFrame) -> DataFrame:
    """Return each game's fetch outcome and the ID of its first response containing plays."""
    has_plays = col("n_plays") > 0
    nonempty_response_id = when(has_plays, col("response_id"))
    outcome = (
        when(bool_or(has_plays), "fetched")
        .when(count("n_plays") > 0, "empty")
        .otherwise("skipped")
    )
    return assessed.groupBy(*GAME_KEY).agg(
        outcome.alias("outcome"),
        count("*").alias("n_responses"),
        count("failure").alias("n_failed"),
        F.min(nonempty_response_id).alias("response_id"),
        min_by("n_plays", nonempty_response_id).alias("n_plays"),
    )


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each game as fetched, empty, or skipped after all attempts failed."""
    with use_small_reader_batches(spark):
        return get_fetch_outcomes(
            assess_responses(FEED_RESPONSES.read(spark, data_dir))
        )


class DocumentGames:
    """A source that reads each game's first non-empty response, or its latest on a forced load.

    Each response body is parsed once for validation, regardless of how many loads follow.
    """

    def __init__(self, responses: DataFrame):
        self._responses = responses
        self.assessed = assess_responses(responses)

    def offers(self, force: bool) -> DataFrame:
        agg_fn = max_by if force else min_by
        return (
            self.assessed.filter(col("n_plays") > 0)
            .groupBy(*GAME_KEY)
            .agg(
                *(
                    agg_fn(name, "response_id").alias(name)
                    for name in ("response_id", "n_plays")
                )
            )
        )

    def plays(
        self, games: DataFrame, predicate: Column, hot_groups: HotGroups
    ) -> DataFrame:
        return parse_response_plays(
            self._responses.filter(predicate), games, hot_groups
        )


def load_documents(
    store: PlayStore,
    source: DocumentGames,
    listing: DataFrame | None,
    options: LoadOptions,
) -> int:
    """Warn about skipped games, quarantine new failed responses, then run `load_games`."""
    with scratch_space(store.log.spark):
        assessed = source.assessed.filter(in_seasons(options.seasons))
        skipped = get_fetch_outcomes(assessed).filter(col("outcome") == "skipped")
        if listing is not None:
            skipped = skipped.join(
                playoff_games(listing, options.seasons), list(GAME_KEY), "semi"
            )
        write_row_warnings(
            skipped.select("game_id", "season", "n_failed"),
            "game %s of season %s skipped after %s failed attempts",
        )
        failed = assessed.filter(col("failure").isNotNull())
        known_failures = store.log.read_matching(
            FAILED_RESPONSES, failed, ["response_id"]
        )
        if not (
            new_failures := failed.join(known_failures, "response_id", "left_anti")
        ).isEmpty():
            with store.log.batch() as batch:
                batch.append(FAILED_RESPONSES, new_failures)
    return load_games(store, source, listing, options)


def ingest_json_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: LoadOptions = ALL_GAMES_OPTIONS,
) -> DataFrame:
    """Load plays from each game's first non-empty response and quarantine failed responses."""
    store = open_store(
        spark, output, folder_per_game=True, columns=FETCHED_PLAYS_SCHEMA
    )
    with use_small_reader_batches(spark), scratch_space(spark):
        load_documents(
            store, DocumentGames(FEED_RESPONSES.read(spark, data_dir)), None, options
        )
    return store.read().select("play_no", *PLAYS_SCHEMA.names)


def sync_fetched_games(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    runs: Sequence[LoadOptions] = SYNC_RUNS,
) -> DataFrame:
    """Sync a store with the listed games' documents and report which run wrote each play."""
    store = open_store(
        spark, output, folder_per_game=True, columns=FETCHED_PLAYS_SCHEMA
    )
    start_batches = []
    with use_small_reader_batches(spark), scratch_space(spark):
        source = DocumentGames(FEED_RESPONSES.read(spark, data_dir))
        listing = GAME_LISTING.read(spark, data_dir)
        for run_number, options in enumerate(runs, 1):
            start_batches.append(len(store.log.numbers()))
            n_written = load_documents(store, source, listing, options)
            logger.info("run %d wrote %d games", run_number, n_written)

    def batch_to_run(batch_col: str) -> Column:
        return sum(
            ((col(batch_col) >= start).cast("int") for start in start_batches), lit(0)
        )

    audit = store.log.read(AUDIT).toDF(*GAME_KEY, "audit_rows")
    games = store.games().join(audit, list(GAME_KEY), "left")
    run_columns = [
        batch_to_run("first_batch").alias("first_run"),
        batch_to_run("last_batch").alias("last_run"),
    ]
    content_columns = [name for name in PLAYS_SCHEMA.names if name not in GAME_KEY]
    plays = store.read().select(*GAME_KEY, "play_no", *content_columns, "response_id")
    return lookup_join(
        plays, games.select(*GAME_KEY, *run_columns, "audit_rows"), GAME_KEY
    )
