"""Predict the home team's win probability from the lead and the time remaining."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, rint, sqrt, when

from lateclock.functions.numeric import clamp, is_known, logistic
from lateclock.functions.shots import value_for_side, has_running_score
from lateclock.operators.joins import lookup_join
from lateclock.operators.labeling import late_shots
from lateclock.operators.listing import home_margins
from lateclock.operators.regression import fit_logistic
from lateclock.operators.summary import mean_of
from lateclock.plans.models.validation import LAST_TRAINING_SEASON, report_holdout_loss
from lateclock.schemas import GAME_KEY
from lateclock.settings import (
    DEFAULT_RULES,
    OVERTIME_SECONDS,
    QUARTER_SECONDS,
    QUARTERS,
    ClockRules,
)
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS
from lateclock.workspace import materialize

# Larger leads add no predictive value and are more likely to be data entry errors.
MAX_LEAD = 40
TRAINING_STEP_SECONDS = 15
GAME_MINUTES = QUARTERS * QUARTER_SECONDS / 60


def _minutes_left(seconds: Column) -> Column:
    """Return the minutes left in regulation, plus 0.25 to allow for end-of-game uncertainty."""
    later_period_seconds = (QUARTERS - col("period")) * QUARTER_SECONDS
    return (later_period_seconds + clamp(seconds, 0, QUARTER_SECONDS)) / 60 + 0.25


def _features(home_lead: Column, seconds: Column) -> dict[str, Column]:
    """Build features scaled by the square root of time left, as margins follow a random walk."""
    minutes = _minutes_left(seconds)
    return {
        "safety": clamp(home_lead, -MAX_LEAD, MAX_LEAD) / sqrt(minutes),
        "home_court": sqrt(minutes / GAME_MINUTES),
    }


@dataclass(frozen=True)
class WinProbabilityModel:
    """A logistic model that is monotonic in the lead, as `safety` is non-negative."""

    intercept: float
    safety: float
    home_court: float
    win_rate: float

    def chance(self, home_lead: Column, seconds: Column) -> Column:
        """Return the home win probability given the lead and seconds left in the row's period."""
        features = _features(home_lead, seconds)
        advantage = (
            self.safety * features["safety"] + self.home_court * features["home_court"]
        )
        return logistic(self.intercept + advantage)

    def chance_at_buzzer(self, home_lead: Column) -> Column:
        """Return the home win probability at the end of the period.

        At the end of regulation, the leading team wins and a tie goes to overtime.
        """
        overtime = self.chance(home_lead, lit(OVERTIME_SECONDS))
        final = when(home_lead > 0, 1.0).when(home_lead < 0, 0.0).otherwise(overtime)
        return when(col("period") < QUARTERS, self.chance(home_lead, lit(0))).otherwise(
            final
        )


def build_game_states(plays: DataFrame, listing: DataFrame) -> DataFrame:
    """Return distinct regulation states of games with a listed result, labeled with `home_won`."""
    has_clock_and_score = is_known("seconds_remaining") & has_running_score()
    home_lead = col("score_home_ff") - col("score_away_ff")
    states = plays.filter(
        col("period").between(1, QUARTERS) & has_clock_and_score
    ).select(*GAME_KEY, "period", "seconds_remaining", home_lead.alias("home_lead"))
    results = home_margins(listing).select(
        "game_id", (col("home_margin") > 0).alias("home_won")
    )
    return lookup_join(states.distinct(), results, ["game_id"]).select(
        *states.columns, "home_won"
    )


def fit_win_probability(states: DataFrame) -> WinProbabilityModel:
    """Fit on win and loss counts per 15-second bin and rounded lead (at most 16,000 cells)."""
    time_bin = floor(
        clamp(col("seconds_remaining"), 0, QUARTER_SECONDS) / TRAINING_STEP_SECONDS
    )
    cells = materialize(
        states.groupBy(
            "period",
            ((time_bin + 0.5) * TRAINING_STEP_SECONDS).alias("seconds"),
            rint(clamp(col("home_lead"), -MAX_LEAD, MAX_LEAD)).alias("lead"),
        ).agg(
            count_if("home_won").alias("successes"),
            count_if(~col("home_won")).alias("failures"),
        ),
        "state-cells",
    )
    fitted = fit_logistic(cells, _features(col("lead"), col("seconds")), penalty=1.0)
    wins = cells.agg(F.sum("successes")).first()[0]
    return WinProbabilityModel(
        fitted.intercept,
        max(0.0, fitted.coefficients["safety"]),
        fitted.coefficients["home_court"],
        wins / fitted.n_rows if fitted.n_rows else 0.5,
    )


def _squared_error(prob: Column) -> Column:
    return (prob - col("home_won").cast("double")) ** 2


def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Train on earlier seasons, score each holdout game state and report the Brier score."""
    states = build_game_states(
        LANDED_PLAYS.read(spark, data_dir), GAME_LISTING.read(spark, data_dir)
    )
    model = fit_win_probability(states.filter(col("season") <= last_training_season))
    win_prob = model.chance(col("home_lead"), col("seconds_remaining"))
    holdout = states.filter(col("season") > last_training_season)
    predictions = materialize(
        holdout.withColumn("p_home_win", win_prob), "win-predictions"
    )
    errors = _squared_error(col("p_home_win")), _squared_error(lit(model.win_rate))
    report_holdout_loss(predictions, "squared error", *errors, output)
    return predictions


def late_shot_win_value(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Express `net` as the shooting team's win probability added from the shot to period end."""
    plays = LANDED_PLAYS.read(spark, data_dir)
    model = fit_win_probability(
        build_game_states(plays, GAME_LISTING.read(spark, data_dir))
    )
    sign = value_for_side(lit(1), lit(-1))
    prob_at_shot = model.chance(sign * col("lead"), col("seconds_remaining"))
    prob_at_buzzer = model.chance_at_buzzer(sign * col("end_lead"))
    return (
        late_shots(plays, rules)
        .filter(col("period").between(1, QUARTERS))
        .groupBy("period", "shot_bucket")
        .agg(
            F.sum("fga_count").alias("fga_count"),
            mean_of(col("net")).alias("mean_net"),
            mean_of(sign * (prob_at_buzzer - prob_at_shot)).alias(
                "mean_win_chance_gain"
            ),
        )
    )
