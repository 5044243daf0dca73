"""Expected value of a shot at each clock second, modeled as a Markov chain of shots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    inline,
    lag,
    map_concat,
    sort_array,
    struct,
    when,
)

from lateclock.functions.shots import clock_second, in_last_minute, score_state
from lateclock.operators.labeling import timed_shots, with_net, with_period_end
from lateclock.schemas import PERIOD_KEY
from lateclock.sources.inputs import LANDED_PLAYS


def count_shot_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions from a shot at each second to the next shot or the end of the period.

    Shots are deduplicated to one per second, so at most 61 per period. `points` is the shooting
    team's net gain; `balance` is transitions to its own shot minus those to the opponent's.
    """
    deduplicated_shots = (
        timed_shots(plays)
        .filter(in_last_minute())
        .groupBy(*PERIOD_KEY, clock_second())
        .agg(F.max(struct(score_state(), "location", "lead")).alias("shot"))
        .select(*PERIOD_KEY, "clock_second", "shot.location", "shot.lead")
    )
    period_window = Window.partitionBy(*PERIOD_KEY).orderBy("clock_second")
    next_shot = lag(struct("clock_second", "location", "lead")).over(period_window)
    sign = when(col("next.location") == col("location"), 1).otherwise(-1)
    gain = coalesce(sign * col("next.lead"), col("end_lead")) - col("lead")
    return (
        with_net(with_period_end(deduplicated_shots, plays))
        .withColumn("next", next_shot)
        .groupBy("clock_second", col("next.clock_second").alias("next_second"))
        .agg(
            count("*").alias("n_shots"),
            F.sum(gain).alias("points"),
            F.sum(sign).alias("balance"),
        )
    )


def _add_state_value(known: Column, second: Column) -> Column:
    """Compute the state value of `second` and add it to `known`, the map for lower seconds."""
    points = aggregate(
        second["steps"],
        second["points"],
        lambda acc, transition: acc
        + transition["balance"] * known[transition["next_second"]],
    )
    return map_concat(
        known, create_map(second["clock_second"], points / second["n_shots"])
    )


def clock_state_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a shot's value at each second of the last minute: immediate gain plus future value.

    The clock only decreases, so one backward induction pass from 0 to 60 seconds solves the chain.
    """
    transition = when(col("next_second").isNotNull(), struct("next_second", "balance"))
    states = (
        count_shot_transitions(LANDED_PLAYS.read(spark, data_dir))
        .groupBy("clock_second")
        .agg(
            F.sum("n_shots").alias("n_shots"),
            F.sum("points").alias("points"),
            collect_list(transition).alias("steps"),
        )
    )
    state_values = aggregate(
        "chain", create_map().cast("map<int, double>"), _add_state_value
    )
    return (
        states.agg(sort_array(collect_list(struct("*"))).alias("chain"))
        .withColumn("values", state_values)
        .select(inline("chain"), "values")
        .withColumn("state_value", col("values")[col("clock_second")])
        .select("clock_second", "n_shots", "state_value")
    )
