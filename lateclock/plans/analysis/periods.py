"""Period-level scoring: end scores, leads at fixed clock marks, and line scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from lateclock.functions.numeric import is_known
from lateclock.functions.shots import has_running_score, in_regulation, score_state
from lateclock.operators.labeling import (
    period_ends,
    with_period_end,
    replace_nan_with_null,
)
from lateclock.operators.last_plays import last_play_candidates
from lateclock.schemas import PERIOD_KEY
from lateclock.settings import AWAY, DEFAULT_RULES, HOME, QUARTERS, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS


def period_end_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score at the end of every period, including overtime."""
    return period_ends(LANDED_PLAYS.read(spark, data_dir))


def plays_with_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the period-end score to every regulation play."""
    plays = LANDED_PLAYS.read(spark, data_dir).filter(in_regulation())
    return with_period_end(replace_nan_with_null(plays), plays).select(
        "game_id",
        "season",
        "period",
        "action_number",
        "action_type",
        "description",
        "seconds_remaining",
        "score_home_ff",
        "score_away_ff",
        "end_home",
        "end_away",
    )


def lead_at_clock_marks(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Return the home lead with 60 seconds left, at each bucket boundary, and at period end.

    This as-of lookup avoids a range join. Each interval between two clock marks is reduced to its
    last play, and each mark then selects the latest of those plays at or before the mark.
    """
    marks = sorted(
        {60, rules.window_high, rules.window_low, rules.min_late, 0}, reverse=True
    )
    seconds = col("seconds_remaining")
    is_valid = has_running_score() & is_known("seconds_remaining")
    next_mark = when(
        is_valid, coalesce(*(when(seconds >= mark, mark) for mark in marks))
    )
    recency_key = struct(-seconds, score_state().alias("score"), seconds)

    def get_lead_as_of(mark: int) -> Column:
        last_play = F.max(when(col("next_mark") >= mark, col("last")))
        return struct(
            lit(mark).alias("clock_mark"),
            last_play["seconds_remaining"].alias("as_of_seconds"),
            (last_play["score"]["home"] - last_play["score"]["away"]).alias(
                "home_lead"
            ),
        )

    return (
        LANDED_PLAYS.read(spark, data_dir)
        .filter(col("period").isNotNull())
        .groupBy(*PERIOD_KEY, next_mark.alias("next_mark"))
        .agg(F.max(recency_key).alias("last"))
        .groupBy(*PERIOD_KEY)
        .agg(array(*map(get_lead_as_of, marks)).alias("marks"))
        .select(*PERIOD_KEY, inline("marks"))
    )


def period_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each side's points per quarter and in overtime."""
    period = col("period")

    def build_line_score(location: str, side: str) -> Column:
        def get_end_score(period_filter: Column) -> Column:
            return F.max(when(period_filter, struct(period, "last")))["last"][side]

        totals = [lit(0), *(get_end_score(period == q) for q in range(1, QUARTERS + 1))]
        return struct(
            lit(location).alias("location"),
            *(
                (totals[q] - totals[q - 1]).alias(f"q{q}")
                for q in range(1, QUARTERS + 1)
            ),
            (get_end_score(period > QUARTERS) - totals[QUARTERS]).alias("overtime"),
        )

    return (
        last_play_candidates(LANDED_PLAYS.read(spark, data_dir), PERIOD_KEY)
        .groupBy("game_id")
        .agg(
            array(build_line_score(HOME, "home"), build_line_score(AWAY, "away")).alias(
                "lines"
            )
        )
        .select("game_id", inline("lines"))
    )
