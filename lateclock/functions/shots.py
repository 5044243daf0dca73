"""Column expressions that classify plays by shot type, home/away side and shot bucket."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from lateclock.functions.numeric import is_known, nan_to_null
from lateclock.settings import (
    AWAY,
    HOME,
    MADE_SHOT,
    MISSED_SHOT,
    PATIENT_BUCKET,
    QUARTERS,
    WINDOW_BUCKET,
    ClockRules,
)

CLOSE_GAME_POINTS = 5


@cache
def in_regulation() -> Column:
    return col("period") <= QUARTERS


def in_scope(rules: ClockRules) -> Column:
    """Return true for plays in the periods covered by the rules."""
    return in_regulation() if rules.regulation_only else col("period").isNotNull()


@cache
def is_shot_type(action_type: str = "action_type") -> Column:
    return col(action_type).isin(MADE_SHOT, MISSED_SHOT)


@cache
def is_shot() -> Column:
    """Return true if both `is_field_goal` and `action_type` indicate a field-goal attempt."""
    return (col("is_field_goal") == 1) & is_shot_type()


@cache
def is_made() -> Column:
    return col("action_type") == MADE_SHOT


@cache
def is_player() -> Column:
    """Return true for player actions. The feed uses id 0 for team or unattributed plays."""
    return col("person_id") != 0


@cache
def has_side() -> Column:
    return col("location").isin(HOME, AWAY)


@cache
def is_home() -> Column:
    return col("location") == HOME


@cache
def in_window() -> Column:
    return col("shot_bucket") == WINDOW_BUCKET


@cache
def has_running_score() -> Column:
    return is_known("score_home_ff") & is_known("score_away_ff")


@cache
def is_timed_shot() -> Column:
    """Return true for shots with a known side, clock value and running score."""
    return is_shot() & has_side() & is_known("seconds_remaining") & has_running_score()


def in_last_minute() -> Column:
    """Return true if 0 to 60 whole seconds remain."""
    return (col("seconds_remaining") >= 0) & (col("seconds_remaining") < 61)


def clock_second() -> Column:
    return floor("seconds_remaining").cast("int").alias("clock_second")


def value_for_side(home_value: Column, away_value: Column) -> Column:
    """Select the home or away value based on the row's side."""
    return when(is_home(), home_value).otherwise(away_value)


def lead(home_score: Column, away_score: Column) -> Column:
    """Return the score margin from the perspective of the row's side."""
    return value_for_side(home_score - away_score, away_score - home_score)


@cache
def running_lead() -> Column:
    """Return the lead at the row's running score, including any points from the current shot."""
    return lead(col("score_home_ff"), col("score_away_ff")).cast("double")


def lead_band(margin: Column) -> Column:
    """Classify a score margin as `behind`, `close` (within five points) or `ahead`."""
    return (
        when(margin < -CLOSE_GAME_POINTS, "behind")
        .when(margin > CLOSE_GAME_POINTS, "ahead")
        .otherwise("close")
    )


@cache
def score_state() -> Column:
    """Build a (number, home, away) struct whose maximum identifies the latest play.

    Nulls sort first and ties on action number are broken by the higher score, so the result is
    deterministic regardless of row order.
    """
    return struct(
        col("action_number").alias("number"),
        nan_to_null("score_home_ff").alias("home"),
        nan_to_null("score_away_ff").alias("away"),
    )


@cache
def shot_bucket(rules: ClockRules) -> Column:
    """Return a shot's bucket, or null if it is too early, is a heave, or has no valid clock."""
    return shot_bucket_from_limits(asdict(rules))


def shot_bucket_from_limits(limits: Mapping[str, float] | Column) -> Column:
    """Like `shot_bucket`, but take a mapping or, for per-row limits, a struct of rule fields."""
    seconds = col("seconds_remaining")
    is_heave_range = coalesce(
        nan_to_null("shot_distance") > limits["heave_ft"], lit(False)
    )
    return (
        when(
            seconds.between(limits["window_low"], limits["window_high"]), WINDOW_BUCKET
        )
        .when(
            seconds >= limits["min_late"],
            when(seconds < limits["window_low"], PATIENT_BUCKET),
        )
        .when((seconds >= 0) & ~is_heave_range, PATIENT_BUCKET)
    )
