"""Predict a shot's make probability from features known before release."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    when,
    zeroifnull,
)

from lateclock.functions.numeric import clamp, logistic, nan_to_null
from lateclock.functions.shots import is_home, is_made, is_player, is_shot
from lateclock.operators.joins import lookup_join
from lateclock.operators.regression import LinearModel, fit_logistic
from lateclock.plans.models.validation import LAST_TRAINING_SEASON, report_holdout_loss
from lateclock.settings import DEFAULT_RULES
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.workspace import materialize

# The log odds are piecewise linear in distance, with knots at the edge of the paint, near the
# three-point line, and at the limit of normal shooting range.
DISTANCE_KNOTS_FT = (0, 6, 22, 28)
MAX_DISTANCE_FT = 50

# The prior on shooter effects has a standard deviation of 0.15 in log odds.
SHOOTER_PRECISION = 1 / 0.15**2
MIN_PROBABILITY = 0.001


def _situation_features() -> dict[str, Column]:
    """Return all model features other than the shooter. Any input column may be null."""
    return {
        "feet": floor(clamp(nan_to_null("shot_distance"), 0, MAX_DISTANCE_FT)),
        "at_buzzer": (col("seconds_remaining") < DEFAULT_RULES.min_late).eqNullSafe(
            True
        ),
        "at_home": is_home().eqNullSafe(True),
    }


@dataclass(frozen=True)
class ShotQualityModel:
    """A logistic model of situation features, with a `skill` offset per training-set shooter."""

    curve: LinearModel
    shooters: DataFrame
    make_rate: float

    def predict(self, shots: DataFrame) -> DataFrame:
        """Add `p_make`, the predicted make probability, strictly between 0 and 1."""
        prob = logistic(self.curve.score() + zeroifnull("skill"))
        return lookup_join(
            shots.withColumns(_situation_features()),
            self.shooters,
            ["person_id"],
            "left",
        ).select(
            *shots.columns,
            (MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * prob).alias("p_make"),
        )


def fit_shot_quality(shots: DataFrame) -> ShotQualityModel:
    """Fit the model on counts per shooter and situation, scanning the shots only once."""
    cells = materialize(
        shots.withColumns(_situation_features())
        .groupBy("person_id", *_situation_features())
        .agg(
            count_if(is_made()).alias("successes"),
            count_if(~is_made()).alias("failures"),
        ),
        "shot-cells",
    )
    feet = col("feet")
    features = {
        **{
            f"beyond_{knot}": greatest(feet - knot, lit(0)) / 10
            for knot in DISTANCE_KNOTS_FT
        },
        "unmeasured": feet.isNull(),
        "at_buzzer": col("at_buzzer"),
        "at_home": col("at_home"),
    }
    model = fit_logistic(cells, features, penalty=1.0)

    attempts = col("successes") + col("failures")
    prob = logistic(model.score())
    residual_sum = F.sum(col("successes") - attempts * prob)
    fisher_information = F.sum(attempts * prob * (1 - prob))
    skill = (residual_sum / (fisher_information + SHOOTER_PRECISION)).alias("skill")
    n_made = cells.agg(zeroifnull(F.sum("successes"))).first()[0]
    make_rate = (
        n_made / model.n_rows
        if 0 < n_made < model.n_rows
        else (n_made + 1) / (model.n_rows + 2)
    )
    return ShotQualityModel(
        model, cells.filter(is_player()).groupBy("person_id").agg(skill), make_rate
    )


def _log_loss(prob: Column) -> Column:
    return -log(when(col("made"), prob).otherwise(1 - prob))


def shot_quality_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Train on earlier seasons, predict each shot in the holdout seasons and report log loss."""
    shots = LANDED_PLAYS.read(spark, data_dir).filter(is_shot())
    model = fit_shot_quality(shots.filter(col("season") <= last_training_season))
    predictions = model.predict(
        shots.filter(col("season") > last_training_season)
    ).select(
        "game_id",
        "period",
        "action_number",
        nan_to_null("shot_distance").alias("shot_distance"),
        is_made().alias("made"),
        "p_make",
    )
    predictions = materialize(predictions, "shot-predictions")
    losses = _log_loss(col("p_make")), _log_loss(lit(model.make_rate))
    report_holdout_loss(predictions, "log loss", *losses, output)
    return predictions
