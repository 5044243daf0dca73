"""Reconstruct possessions, their start times and the shot clock from play-by-play data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
)

from lateclock.functions.numeric import nan_to_null
from lateclock.functions.shots import value_for_side, in_regulation, is_shot_type
from lateclock.operators.ordered import (
    OrderedGroups,
    Scan,
    latest,
    nulls_last,
    previous,
    running_total,
)
from lateclock.schemas import PERIOD_KEY, ACTION_KEY
from lateclock.settings import (
    AWAY,
    FREE_THROW,
    HOME,
    MADE_SHOT,
    MISSED_SHOT,
    OVERTIME_SECONDS,
    QUARTER_SECONDS,
    REBOUND,
    TURNOVER,
)

# Action types that indicate which side has possession.
BALL_ACTIONS = (MADE_SHOT, MISSED_SHOT, FREE_THROW, REBOUND, TURNOVER)

# Since the 2018-19 season an offensive rebound resets the shot clock to 14 seconds, not 24.
SHOT_CLOCK_SECONDS = 24
SHORT_RESET_SECONDS = 14
SHORT_RESET_SINCE = 2019


def possessions(plays: DataFrame) -> DataFrame:
    """Return one row per possession, numbered from 1 in each period.

    Plays are sessionized in action number order. A possession continues through offensive rebounds
    and the free throw after a basket. `gained_at` is the game clock at its start: the time of its
    opening rebound, or else of the play that ended the previous possession. `lead` is the side's
    lead at that point. If `attempted` is true, `attempt_at` and `attempt_shot_clock` are the game
    clock and shot clock at the first shot or free throw.

    A clock value is null if the source play's clock is missing or negative. A negative derived shot
    clock sets `shot_clock_overrun`: the log is missing a reset or a change of possession. Rows are
    deduplicated, and text matching ignores case and padding. Plays without a period, action number
    or side are dropped.
    """
    seconds = nan_to_null("seconds_remaining")
    logged = plays.select(
        "season",
        *ACTION_KEY,
        when(seconds >= 0, seconds).alias("seconds_remaining"),
        (nan_to_null("score_home_ff") - nan_to_null("score_away_ff")).alias(
            "home_lead"
        ),
        _normalize_spelling("action_type", BALL_ACTIONS),
        _normalize_spelling("location", (HOME, AWAY)),
    ).dropna(subset=[*ACTION_KEY, "action_type", "location"])
    return OrderedGroups(logged, PERIOD_KEY, _play_order()).transform(
        _group_into_possessions
    )


def _normalize_spelling(name: str, spellings: Sequence[str]) -> Column:
    """Map a column to its canonical spelling, ignoring case and padding; null if unmatched."""
    text = col(name)
    lookup = create_map(
        *(lit(form) for word in spellings for form in (word.lower(), word))
    )
    return (
        when(text.isin(*spellings), text)
        .otherwise(lookup[lower(trim(text))])
        .alias(name)
    )


def _play_order() -> list[Column]:
    action_number = col("action_number")
    seconds = col("seconds_remaining")
    return [action_number, *nulls_last(-seconds), col("location"), col("action_type")]


def _group_into_possessions(logged: DataFrame, scan: Scan) -> DataFrame:
    seconds = col("seconds_remaining")
    action = col("action_type")
    events = logged.groupBy(*ACTION_KEY, seconds, "location", action).agg(
        F.max("season").alias("season"), F.max("home_lead").alias("home_lead")
    )
    events = scan(
        events, before=previous(struct("location", action, seconds, "home_lead"))
    )

    prev_play = col("before")
    possession_ended = prev_play["action_type"].isin(MADE_SHOT, TURNOVER) & (
        action != FREE_THROW
    )
    is_new = (
        prev_play.isNull()
        | (prev_play["location"] != col("location"))
        | possession_ended
    )
    period_start = when(in_regulation(), QUARTER_SECONDS).otherwise(OVERTIME_SECONDS)
    lost_at = when(prev_play.isNull(), period_start).otherwise(
        prev_play["seconds_remaining"]
    )
    gained_at = when((action == REBOUND) | (seconds > lost_at), seconds).otherwise(
        lost_at
    )
    short_reset = when(col("season") >= SHORT_RESET_SINCE, SHORT_RESET_SECONDS)
    expires_at = when(is_new, gained_at - SHOT_CLOCK_SECONDS).when(
        action == REBOUND, seconds - short_reset.otherwise(SHOT_CLOCK_SECONDS)
    )
    lead = value_for_side(prev_play["home_lead"], 0 - prev_play["home_lead"])
    events = scan(
        events.withColumns(
            {"gained_at": when(is_new, gained_at), "lead": when(is_new, lead)}
        ),
        possession_no=running_total(is_new.cast("int")),
        # Wrap in a struct so a reset with a null time is not forward-filled from the previous one.
        reset=latest(
            when(is_new | (action == REBOUND), struct(expires_at.alias("until")))
        ),
    )

    shot_clock = (seconds - col("reset.until")).alias("shot_clock")
    is_attempt = is_shot_type() | (action == FREE_THROW)
    sort_key = struct(*_play_order())
    first_attempt = F.min(when(is_attempt, struct(sort_key, seconds, shot_clock)))
    return events.groupBy(*PERIOD_KEY, "possession_no", "location").agg(
        F.max("season").alias("season"),
        F.max("gained_at").alias("gained_at"),
        F.max("lead").alias("lead"),
        first_attempt.isNotNull().alias("attempted"),
        first_attempt["seconds_remaining"].alias("attempt_at"),
        first_attempt["shot_clock"].alias("attempt_shot_clock"),
        (first_attempt["shot_clock"] < 0).eqNullSafe(True).alias("shot_clock_overrun"),
        F.min(seconds).alias("last_play_at"),
        max_by(action, sort_key).alias("last_action"),
        count_if(is_shot_type()).alias("n_shots"),
    )
