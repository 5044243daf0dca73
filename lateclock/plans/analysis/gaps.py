"""Significance test, stratified estimate and matched estimate of the buckets' mean net gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, sqrt, struct, try_divide, when

from lateclock.functions.shots import in_window, lead_band
from lateclock.operators.labeling import late_shots
from lateclock.operators.ordered import OrderedGroups, previous, upcoming
from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import (
    add_rollup_rows,
    count_shots_where,
    bucket_comparison_aggs,
    summarize_histogram,
    build_net_histogram,
    total_of,
)
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.workspace import materialize


def bucket_gap_test(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compute Welch's t-statistic for the bucket gap, per season and overall (null season)."""
    keys = ["season", "shot_bucket"]
    histogram = build_net_histogram(
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules, ["season"]), keys
    )
    variance_of_mean = try_divide(
        col("std_net_margin_delta") ** 2, col("fga_count") - 1
    )
    std_error = sqrt(F.sum(variance_of_mean))
    return (
        summarize_histogram(add_rollup_rows(histogram, "season", None), keys)
        .groupBy("season")
        .agg(
            *bucket_comparison_aggs("mean_net_margin_delta"),
            std_error.alias("std_error")
        )
        .filter(least("n_window", "n_patient") >= 2)
        .select("season", "n_window", "n_patient", "gap", "std_error")
        .withColumn("t_value", try_divide("gap", "std_error"))
    )


def game_script_adjusted_gap(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the gap per quarter and lead band, plus the average gap weighted by shot count."""
    weight = col("n_window") + col("n_patient")
    # There are only three strata per quarter, so a single-partition window is safe.
    all_strata = Window.partitionBy()
    adjusted_gap = F.sum(col("gap") * weight).over(all_strata) / F.sum(weight).over(
        all_strata
    )
    return (
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules)
        .groupBy("period", lead_band(col("lead")).alias("lead_band"))
        .agg(*bucket_comparison_aggs())
        .filter(col("gap").isNotNull())
        .select("period", "lead_band", "n_window", "n_patient", "gap")
        .withColumn("adjusted_gap", adjusted_gap)
    )


def matched_shot_gap(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compare window shots with patient shots using nearest-neighbor matching on shot distance.

    Matches must share the same quarter, side and lead. To avoid a pairwise join, shots are
    aggregated by those keys and distance, and each group looks up the nearest patient group at a
    shorter and at a longer distance.
    """
    match_keys = ["period", "location", "lead"]
    distance = col("shot_distance")
    net = col("net")
    n_patient = count_shots_where(~in_window())
    patient_totals = struct(
        distance, n_patient.alias("shots"), total_of(net, ~in_window()).alias("points")
    )
    totals_by_distance = materialize(
        late_shots(LANDED_PLAYS.read(spark, data_dir), rules)
        .filter(distance.isNotNull())
        .groupBy(*match_keys, distance)
        .agg(
            count_shots_where(in_window()).alias("n_window"),
            total_of(net, in_window()).alias("window_points"),
            when(n_patient > 0, patient_totals).alias("patient"),
        ),
        "distance-cells",
    )
    neighbors = OrderedGroups(totals_by_distance, match_keys, [distance]).scan(
        shorter=previous(col("patient")), longer=upcoming(col("patient"))
    )

    offsets = {
        name: F.abs(col(name)["shot_distance"] - distance)
        for name in ("shorter", "longer")
    }

    def sum_nearest(field: str) -> Column:
        return sum(
            when(offset == least(*offsets.values()), col(name)[field]).otherwise(0)
            for name, offset in offsets.items()
        )

    match_mean = col("match_mean")
    n_matched = F.sum(when(match_mean.isNotNull(), col("n_window")).otherwise(0))
    total_difference = F.sum(col("window_points") - col("n_window") * match_mean)
    return (
        neighbors.filter(col("n_window") > 0)
        .withColumn(
            "match_mean", try_divide(sum_nearest("points"), sum_nearest("shots"))
        )
        .groupBy("period")
        .agg(
            F.sum("n_window").alias("n_window"),
            n_matched.alias("n_matched"),
            try_divide(total_difference, n_matched).alias("mean_difference"),
        )
    )
