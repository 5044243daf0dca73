"""Normalize raw feed rows into typed plays with running scores."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructField

from lateclock.functions.parsing import clock_seconds, decimal_number, whole_number
from lateclock.operators.hot_groups import HotGroups
from lateclock.operators.ordered import OrderedGroups, latest, nulls_last
from lateclock.schemas import DOUBLE, GAME_KEY, LONG, PLAYS_SCHEMA, require_columns

_DERIVED = ("seconds_remaining", "score_home_ff", "score_away_ff")
_SIDES = ("home", "away")

# Shuffle compression exploits byte sequences repeated from earlier rows. These are longest when
# columns that change together are adjacent and variable-length strings come last.
_SHUFFLE_ORDER = (
    *("is_field_goal", "shot_distance", "score_home", "score_away"),
    *("action_number", "feed_row", "period", "person_id", "team_id", "season"),
    *(
        "clock",
        "game_id",
        "team_tricode",
        "location",
        "shot_result",
        "action_type",
        "description",
    ),
)


def normalize_plays(
    feed: DataFrame, hot_groups: HotGroups | None = None, games: DataFrame | None = None
) -> DataFrame:
    """Convert feed rows to the stored plays schema, without adding or dropping rows within a game.

    If `games` (one row per game) is given, only those games are kept. This option is intended for
    feeds without hot games.
    """
    typed_df = parse_raw_plays(feed)
    # Parse numbers before the shuffle. The clock string is shuffled anyway, so parse it afterwards.
    plays = typed_df.select(
        *_SHUFFLE_ORDER, *typed_df.drop(*_SHUFFLE_ORDER, *_DERIVED).columns
    )
    if games is not None:
        # Avoid a semi join: Spark would push it below the parsing and shuffle the raw strings.
        matched_df = plays.join(games.select(*GAME_KEY), list(GAME_KEY))
        plays = matched_df.select(plays.columns).repartition(*GAME_KEY)
    plays = with_running_scores(plays, "feed_row", hot_groups)
    plays = plays.withColumn("seconds_remaining", clock_seconds(col("clock")))
    return plays.select(*typed_df.columns, *plays.drop(*typed_df.columns).columns)


def parse_raw_plays(raw_df: DataFrame) -> DataFrame:
    """Rename and parse raw columns, e.g. `actionNumber` or `actionnumber` to `action_number`.

    Unparseable numbers and missing columns become null. The exception is the field-goal flag: it
    is required, since a load without it would appear to have no shots, and unparseable values
    default to 0. Columns outside the plays schema pass through.
    """
    require_columns(raw_df.columns, (*GAME_KEY, "isfieldgoal"), "the raw plays")
    return raw_df.select(*_typed_columns(tuple(raw_df.schema)))


@cache
def _typed_columns(raw_fields: tuple[StructField, ...]) -> tuple[Column | str, ...]:
    unmatched_fields = {
        field.name.lower().replace("_", ""): field for field in raw_fields
    }
    columns: dict[str, Column] = {}
    for target in PLAYS_SCHEMA:
        if target.name in _DERIVED:
            continue
        source = unmatched_fields.pop(target.name.replace("_", ""), None)
        if source is None:
            columns[target.name] = lit(None).cast(target.dataType)
        elif target.dataType == DOUBLE:
            columns[target.name] = decimal_number(col(source.name).cast("string"))
        elif target.dataType == LONG and source.dataType != LONG:
            columns[target.name] = whole_number(col(source.name).cast("string"))
        else:
            columns[target.name] = col(source.name).cast(target.dataType)
    columns["is_field_goal"] = coalesce(columns["is_field_goal"], lit(0))
    columns["seconds_remaining"] = clock_seconds(columns["clock"])
    passthrough_cols = (field.name for field in unmatched_fields.values())
    return (
        *passthrough_cols,
        *(column.alias(name) for name, column in columns.items()),
    )


def with_running_scores(
    plays: DataFrame,
    arrival: str,
    hot_groups: HotGroups | None = None,
    game_key: Sequence[str] = GAME_KEY,
) -> DataFrame:
    """Forward-fill the home and away scores in a single pass over each game.

    `home_carried` and `away_carried` are filled across the whole game. `score_home_ff` and
    `score_away_ff` reset each period, and are null for plays without a period.

    The `arrival` column is unique within a game and breaks ties between plays with the same action
    number. Passing `hot_groups` skips hot game detection.
    """
    period = col("period")
    order_by = [period, *nulls_last(col("action_number")), arrival]
    running_aggs = {}
    for side in _SIDES:
        score = when(period.isNotNull(), col(f"score_{side}"))
        running_aggs[f"{side}_carried"] = latest(score)
        running_aggs[f"{side}_shown_in"] = latest(when(score.isNotNull(), period))
    filled_df = OrderedGroups(plays, game_key, order_by, hot_groups).scan(
        **running_aggs
    )
    period_scores = {
        f"score_{side}_ff": when(
            col(f"{side}_shown_in") == period, col(f"{side}_carried")
        )
        for side in _SIDES
    }
    return filled_df.withColumns(period_scores).drop(
        *(f"{side}_shown_in" for side in _SIDES)
    )
