"""Per-game player box scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when, zeroifnull

from lateclock.functions.numeric import nan_to_null
from lateclock.functions.shots import (
    value_for_side,
    has_side,
    is_made,
    is_player,
    is_shot_type,
)
from lateclock.operators.ordered import OrderedGroups, Scan, nulls_last, previous
from lateclock.schemas import GAME_KEY
from lateclock.settings import FOUL, FREE_THROW, MADE_SHOT, REBOUND, TURNOVER
from lateclock.sources.inputs import LANDED_PLAYS, PLAYERS

MAX_POINTS_PER_PLAY = 3

_SIDE_KEY = (*GAME_KEY, "location")
_COUNTED_ACTIONS = {
    "free_throws": FREE_THROW,
    "rebounds": REBOUND,
    "turnovers": TURNOVER,
    "fouls": FOUL,
}


def box_scores(plays: DataFrame) -> DataFrame:
    """Aggregate deduplicated plays into one row per game, side and player.

    The log records cumulative scores, so the points for a basket or free throw are the change in
    its side's score since that side's previous one. A delta outside 1 to 3 indicates a mistyped or
    missing score. It adds no points and is counted in `n_doubtful`, as is a basket with no score.
    """
    score = value_for_side(nan_to_null("score_home"), nan_to_null("score_away")).alias(
        "score"
    )
    sequence_cols = ["period", "action_number"]
    valid_plays = plays.filter(has_side()).dropna(subset=sequence_cols)
    valid_plays = valid_plays.select(
        *_SIDE_KEY, *sequence_cols, score, "action_type", "person_id"
    )
    order_by = [*sequence_cols, "score", "action_type", *nulls_last(col("person_id"))]
    return OrderedGroups(valid_plays, _SIDE_KEY, order_by).transform(_count_per_person)


def _count_per_person(plays: DataFrame, scan: Scan) -> DataFrame:
    action = col("action_type")
    reported_score = when(action.isin(MADE_SHOT, FREE_THROW), col("score"))
    score_delta = reported_score - zeroifnull("shown_before")
    is_valid_delta = score_delta.between(1, MAX_POINTS_PER_PLAY)
    return (
        scan(plays.distinct(), shown_before=previous(reported_score))
        .filter(is_player())
        .groupBy(*_SIDE_KEY, "person_id")
        .agg(
            F.sum(when(is_valid_delta, score_delta).otherwise(0)).alias("points"),
            count_if(coalesce(~is_valid_delta, is_made())).alias("n_doubtful"),
            count_if(is_shot_type()).alias("fga_count"),
            count_if(is_made()).alias("made_count"),
            *(
                count_if(action == kind).alias(name)
                for name, kind in _COUNTED_ACTIONS.items()
            ),
        )
    )


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's points, shots, rebounds, turnovers and fouls for every game."""
    stats = box_scores(LANDED_PLAYS.read(spark, data_dir))
    stat_cols = stats.drop(*_SIDE_KEY, "person_id").columns
    enriched = stats.join(PLAYERS.read(spark, data_dir), "person_id", "left")
    return enriched.select(*_SIDE_KEY, "person_id", "player_name", *stat_cols)
