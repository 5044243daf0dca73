"""Estimate the effect of shooting early by team, lead band and matchup."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    sqrt,
    stack,
    struct,
    try_divide,
    var_pop,
    when,
)

from lateclock.functions.identifiers import season_of_label
from lateclock.functions.numeric import clamp
from lateclock.functions.shots import in_window, lead_band
from lateclock.operators.joins import lookup_join
from lateclock.operators.labeling import late_shots_with_prior_lead
from lateclock.operators.least_squares import Effects, effect, fit_effects
from lateclock.operators.listing import team_results
from lateclock.operators.summary import bucket_comparison_aggs
from lateclock.plans.models.ratings import rate_teams
from lateclock.plans.models.validation import LAST_TRAINING_SEASON, report_holdout_loss
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS
from lateclock.workspace import materialize, drop_materialized

SITUATION_COLUMNS = ("team_id", "lead_band", "matchup")

EVEN_MATCHUP_POINTS = 3

# A difference is significant if it exceeds this many standard errors.
Z_SCORE_THRESHOLD = 2

# Bounds on the estimated prior strength, expressed as a pseudo-count of shots with zero effect.
MIN_PRIOR_SHOTS = 10
MAX_PRIOR_SHOTS = 10_000


def classify_matchups(listing: DataFrame) -> DataFrame:
    """Classify each team in each game as `favorite`, `underdog` or `even`.

    Uses the previous season's ratings to avoid leaking the game's own result.
    """
    season = season_of_label(col("season_label"))
    ratings = rate_teams(listing).select(
        (season + 1).alias("season"), "team_id", "rating"
    )
    results = team_results(listing).withColumn("season", season)
    games = lookup_join(results, ratings, ["season", "team_id"])
    opponent_ratings = ratings.toDF("season", "opponent_id", "opposing")
    rating_diff = avg(col("rating") - col("opposing"))
    matchup = (
        when(rating_diff > EVEN_MATCHUP_POINTS, "favorite")
        .when(rating_diff < -EVEN_MATCHUP_POINTS, "underdog")
        .otherwise("even")
    )
    return (
        lookup_join(games, opponent_ratings, ["season", "opponent_id"])
        .groupBy("game_id", "team_id")
        .agg(matchup.alias("matchup"))
    )


def situated_shots(
    plays: DataFrame, listing: DataFrame, rules: ClockRules
) -> DataFrame:
    """Return late shots with the pre-shot situation and `swing`, the lead change to period end."""
    shots = late_shots_with_prior_lead(plays, rules).filter(col("team_id") != 0)
    return lookup_join(
        shots, classify_matchups(listing), ["game_id", "team_id"], "left"
    ).select(
        "season",
        "team_id",
        lead_band(col("prior_lead")).alias("lead_band"),
        coalesce("matchup", lit("unrated")).alias("matchup"),
        "shot_bucket",
        "fga_count",
        (col("end_lead") - col("prior_lead")).alias("swing"),
    )


@dataclass(frozen=True)
class Shrinkage:
    """The `noise` variance of `swing` and the prior pseudo-counts per effect kind and factor.

    The `usual` effects apply to every shot; the `early` effects are added for window shots.
    """

    noise: float
    prior_shots: Mapping[tuple[str, str], float]

    def effects(self, kind: str) -> Column:
        """Return an array of the overall effect and one effect per situation factor."""
        overall = effect(kind, penalty=MIN_PRIOR_SHOTS if kind == "early" else 0)
        priors = {
            factor: self.prior_shots.get((kind, factor), MAX_PRIOR_SHOTS)
            for factor in SITUATION_COLUMNS
        }
        factor_effects = (
            effect(kind, factor, col(factor), penalty=prior)
            for factor, prior in priors.items()
        )
        return array(overall, *factor_effects)

    def effects_of_shot(self) -> Column:
        baseline = self.effects("usual")
        return when(in_window(), concat(baseline, self.effects("early"))).otherwise(
            baseline
        )


def estimate_shrinkage(shots: DataFrame) -> Shrinkage:
    """Estimate shrinkage priors from the variance between teams, lead bands and matchups.

    Uses a random-effects method-of-moments estimate, minus a margin for sampling error. A factor
    whose levels don't vary significantly more than noise is shrunk to nearly zero.
    """
    noise_var = shots.agg(var_pop("swing")).first()[0] or 1.0
    levels = (
        shots.withColumn("team_id", col("team_id").cast("string"))
        .unpivot(
            ["shot_bucket", "fga_count", "swing"],
            list(SITUATION_COLUMNS),
            "part",
            "level",
        )
        .groupBy("part", "level")
        .agg(*bucket_comparison_aggs("swing"))
    )
    n_window = col("n_window")
    n_patient = col("n_patient").cast("double")
    baseline = lit("usual"), col("mean_net_patient"), n_patient
    early = lit("early"), col("gap"), n_window * n_patient / (n_window + n_patient)
    estimates = levels.select(
        "part", stack(lit(2), *baseline, *early).alias("kind", "x", "n")
    )

    x, n = col("x"), col("n")
    dof = count("*") - 1
    noise_threshold = (dof + Z_SCORE_THRESHOLD * sqrt(2 * dof)) * noise_var
    excess_sum_squares = (
        F.sum(n * x**2) - F.sum(n * x) ** 2 / F.sum(n) - noise_threshold
    )
    between_var = try_divide(excess_sum_squares, F.sum(n) - F.sum(n**2) / F.sum(n))
    prior = clamp(
        try_divide(lit(noise_var), between_var), MIN_PRIOR_SHOTS, MAX_PRIOR_SHOTS
    )
    priors = (
        estimates.filter(n > 0)
        .groupBy("kind", "part")
        .agg(when((count("*") > 1) & (between_var > 0), prior).alias("prior"))
        .dropna()
    )
    return Shrinkage(
        noise_var, {(row.kind, row.part): row.prior for row in priors.collect()}
    )


def _fit_effects(shots: DataFrame, shrinkage: Shrinkage) -> Effects:
    cells = shots.groupBy(*SITUATION_COLUMNS, "shot_bucket").agg(
        count("*").alias("n_shots"), avg("swing").alias("mean")
    )
    cells = materialize(cells, "situation-cells")
    fitted = fit_effects(cells.withColumn("effects", shrinkage.effects_of_shot()))
    drop_materialized(cells)
    return fitted


def recommend_shot_timing(shots: DataFrame) -> DataFrame:
    """Return the `early_effect` in points and a shot timing recommendation for each situation.

    `own_effect` is an overall gap plus regularized team, lead and matchup effects, so sparse
    situations are partially pooled with those that share a factor level. It is the `basis` of the
    recommendation only if it differs significantly from the pooled gap of all shots; otherwise the
    pooled gap is used. `is_clear` is true if the selected effect differs significantly from zero.
    """
    situations = (
        shots.groupBy(*SITUATION_COLUMNS)
        .agg(*bucket_comparison_aggs("swing"))
        .select(
            *SITUATION_COLUMNS, "n_window", "n_patient", col("gap").alias("raw_gap")
        )
    )
    shrinkage = estimate_shrinkage(shots)
    overall = shots.agg(*bucket_comparison_aggs("swing")).first()
    unscaled_var = (
        None if overall.gap is None else 1 / overall.n_window + 1 / overall.n_patient
    )
    pooled = struct(
        lit(overall.gap or 0.0).alias("total"),
        lit(unscaled_var).cast("double").alias("variance"),
    )

    def std_error(variance: Column) -> Column:
        return sqrt(variance * shrinkage.noise)

    def is_significant(difference: Column, variance: Column) -> Column:
        return (F.abs(difference) > Z_SCORE_THRESHOLD * std_error(variance)).eqNullSafe(
            True
        )

    situational = col("own")
    differs_from_pooled = is_significant(
        situational["total"] - pooled["total"],
        situational["variance"] + pooled["variance"],
    )
    selected = when(differs_from_pooled, situational).otherwise(pooled)
    situational_effects = _fit_effects(shots, shrinkage).add_up(
        shrinkage.effects("early")
    )
    return situations.withColumn("own", situational_effects).select(
        *situations.columns,
        situational["total"].alias("own_effect"),
        when(differs_from_pooled, "situation").otherwise("pooled").alias("basis"),
        selected["total"].alias("early_effect"),
        std_error(selected["variance"]).alias("std_error"),
        when(selected["total"] > 0, "early")
        .otherwise("patient")
        .alias("recommendation"),
        is_significant(selected["total"], selected["variance"]).alias("is_clear"),
    )


def _validate(shots: DataFrame, last_training_season: int, output: str | None) -> None:
    train = shots.filter(col("season") <= last_training_season)
    holdout = shots.filter(col("season") > last_training_season)
    shrinkage = estimate_shrinkage(train)
    cells = holdout.select(*SITUATION_COLUMNS, "shot_bucket").distinct()
    predicted_swing = _fit_effects(train, shrinkage).add_up(
        shrinkage.effects_of_shot()
    )["total"]
    predictions = lookup_join(
        holdout, cells.withColumn("total", predicted_swing), cells.columns
    )
    train_mean = train.agg(avg("swing")).first()[0] or 0.0
    errors = (
        (col("swing") - prediction) ** 2 for prediction in (col("total"), train_mean)
    )
    report_holdout_loss(predictions, "squared error", *errors, output)


def situational_window_effect(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ClockRules = DEFAULT_RULES,
    last_training_season: int = LAST_TRAINING_SEASON,
) -> DataFrame:
    """Recommend shooting early or waiting for each team, lead band and matchup.

    Recommendations use all seasons. The holdout report measures their reliability by fitting the
    same model on the training seasons only.
    """
    plays = LANDED_PLAYS.read(spark, data_dir)
    listing = GAME_LISTING.read(spark, data_dir)
    shots = materialize(situated_shots(plays, listing, rules), "situated-shots")
    _validate(shots, last_training_season, output)
    return recommend_shot_timing(shots)
