"""Estimate the window effect, controlling for home court, quarter, lead, distance or shooter."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    exp,
    get,
    lit,
    split,
    when,
)

from lateclock.functions.numeric import logistic
from lateclock.functions.shots import in_window, is_home
from lateclock.operators.labeling import late_shots
from lateclock.operators.least_squares import absorbed_effects, effect, fit_effects
from lateclock.operators.regression import fit_logistic, fit_ridge
from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import mean_of, count_shots_where, total_of
from lateclock.settings import DEFAULT_RULES, QUARTERS, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.workspace import materialize, scratch_space

MIDDLE_SEASON = 2018


def net_regression(
    spark: SparkSession,
    data_dir: str,
    rules: ClockRules = DEFAULT_RULES,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of `net` on window, home court, fourth quarter, lead and distance."""
    features = {
        "is_window": in_window(),
        "is_home": is_home(),
        "is_fourth": col("period") == QUARTERS,
        "lead": col("lead"),
        "distance": col("shot_distance"),
    }
    with scratch_space(spark):
        shots = late_shots(LANDED_PLAYS.read(spark, data_dir), rules).dropna(
            subset="shot_distance"
        )
        model = fit_ridge(shots, features, col("net"), col("fga_count"), penalty)
    terms = {"intercept": model.intercept, **model.coefficients}
    return (
        spark.createDataFrame(
            pa.table({"term": list(terms), "coefficient": list(terms.values())})
        )
        .withColumn("n_shots", lit(model.n_rows).cast("long"))
        .filter(col("n_shots") > 0)
    )


def shooter_adjusted_gap(
    spark: SparkSession,
    data_dir: str,
    rules: ClockRules = DEFAULT_RULES,
    penalty: float = 10.0,
) -> DataFrame:
    """Estimate the gap jointly with regularized shooter and team effects."""
    effects = array(
        effect("base", penalty=0),
        when(in_window(), effect("gap", penalty=penalty)),
        effect("team", col("team_id"), penalty=penalty),
    )
    cells = (
        late_shot_counts(
            LANDED_PLAYS.read(spark, data_dir), rules, ["person_id", "team_id"]
        )
        .dropna(subset=["person_id", "team_id"])
        .groupBy("person_id", "team_id", "shot_bucket")
        .agg(F.sum("fga_count").alias("n_shots"), mean_of(col("net")).alias("mean"))
    )
    cells = materialize(cells, "shooter-cells").withColumn(
        "effects", array_compact(effects)
    )
    fitted = fit_effects(cells, "person_id", penalty)
    shooters = absorbed_effects(cells, fitted, "person_id", penalty).select(
        lit("person"), "*"
    )
    name_parts = split("unknown", ":")
    term_cols = name_parts[0].alias("term"), get(name_parts, 1).cast("long").alias(
        "term_id"
    )
    return fitted.table(spark).select(*term_cols, "n_shots", "estimate").union(shooters)


def propensity_weighted_gap(
    spark: SparkSession,
    data_dir: str,
    rules: ClockRules = DEFAULT_RULES,
    penalty: float = 1.0,
) -> DataFrame:
    """Model the propensity to shoot in the window and inverse-propensity weight both buckets."""
    cells = materialize(
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules, ["season"])
        .groupBy("shot_bucket", "location", "period", "lead", "season")
        .agg(
            count_shots_where(in_window()).alias("successes"),
            count_shots_where(~in_window()).alias("failures"),
            total_of(col("net")).alias("points"),
        ),
        "situations",
    )
    features = {
        "is_home": is_home(),
        "is_fourth": col("period") == QUARTERS,
        "lead": col("lead") / 10,
        "era": (col("season") - MIDDLE_SEASON) / 10,
    }
    log_odds = fit_logistic(cells, features, penalty).score()

    n_shots = col("successes") + col("failures")
    weight = 1 + exp(when(in_window(), -log_odds).otherwise(log_odds))
    n_buckets = cells.agg(count_distinct("shot_bucket")).scalar()
    return (
        cells.filter(n_buckets == 2)
        .groupBy("shot_bucket")
        .agg(
            F.sum(n_shots).alias("fga_count"),
            (F.sum(n_shots * logistic(log_odds)) / F.sum(n_shots)).alias(
                "mean_propensity"
            ),
            F.sum(n_shots * weight).alias("weight_sum"),
            (F.sum(col("points") * weight) / F.sum(n_shots * weight)).alias(
                "weighted_mean_net"
            ),
        )
    )
