"""Download the listed playoff games into the response log."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from lateclock.notices import write_row_warnings
from lateclock.operators.listing import get_latest_games, playoff_games
from lateclock.schemas import GAME_KEY
from lateclock.session import use_small_reader_batches
from lateclock.settings import DEFAULT_SEASONS, SeasonRange
from lateclock.sources import paths
from lateclock.sources.fetching import Service, send_requests
from lateclock.sources.inputs import FEED_RESPONSES
from lateclock.sources.play_store import PlayStore
from lateclock.sources.responses import MAX_ATTEMPTS, assess_responses
from lateclock.workspace import materialize

logger = logging.getLogger(__name__)


def select_games_to_fetch(
    listing: DataFrame,
    store: PlayStore | None = None,
    seasons: SeasonRange = DEFAULT_SEASONS,
    max_games: int | None = None,
) -> DataFrame:
    """Return listed playoff games not yet stored, up to `max_games`, preferring recent seasons."""
    games = playoff_games(listing, seasons).select(*GAME_KEY)
    if store:
        games = games.join(store.games(), list(GAME_KEY), "left_anti")
    return get_latest_games(games, max_games)


def fetch_games(games: DataFrame, service: Service, folder: str) -> int:
    """Fetch games, append every response to `folder`, and return the number of games fetched.

    Retries run in rounds. Each round requests all games without a valid response yet, so a failing
    game does not block the others and the backoff delay applies only once per round.
    """
    spark = games.sparkSession
    n_fetched = 0
    with use_small_reader_batches(spark):
        for attempt in range(1, MAX_ATTEMPTS + 1):
            response_id = (
                _get_max_response_id(spark, folder) + 1 + monotonically_increasing_id()
            )
            numbered = games.withColumns(
                {"response_id": response_id, "attempt": lit(attempt)}
            )
            requests = materialize(numbered, "requests")
            if requests.isEmpty():
                break
            if attempt > 1:
                time.sleep(service.backoff ** (attempt - 2))
            responses = materialize(send_requests(requests, service), "responses")
            responses.write.parquet(folder, mode="append")
            assessed = assess_responses(responses)
            n_fetched += assessed.filter(col("failure").isNull()).count()
            games = assessed.filter(col("failure").isNotNull()).select(*GAME_KEY)
    write_row_warnings(
        games.select("game_id", "season"), "game %s of season %s got no sound answer"
    )
    logger.info("%d games fetched into %s", n_fetched, folder)
    return n_fetched


def _get_max_response_id(spark: SparkSession, folder: str) -> int:
    if not any(name.endswith(".parquet") for name in paths.list_names(spark, folder)):
        return 0
    return (
        FEED_RESPONSES.read_path(spark, folder).agg(F.max("response_id")).first()[0]
        or 0
    )
