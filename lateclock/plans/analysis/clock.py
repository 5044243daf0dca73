"""Sensitivity analysis of the clock and distance thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from lateclock.functions.numeric import clamp, nan_to_null
from lateclock.functions.shots import (
    shot_bucket_from_limits,
    clock_second,
    in_last_minute,
    in_regulation,
    in_scope,
    in_window,
    is_made,
    is_shot,
)
from lateclock.operators.joins import lookup_join
from lateclock.operators.shot_counts import shot_counts
from lateclock.operators.summary import (
    mean_of,
    summarize_histogram,
    build_net_histogram,
    total_of,
)
from lateclock.settings import DEFAULT_RULES, QUARTER_SECONDS, ClockRules
from lateclock.sources.inputs import CLOCK_SETTINGS, LANDED_PLAYS

SMOOTHING_SECONDS = 2
BAND_FEET = 5

# Grid search bounds for the window, and the minimum sample size for each bucket.
WINDOW_LOWS = (20, 45)
WINDOW_WIDTHS = (4, 15)
MIN_SHOTS_PER_BUCKET = 10


def _build_coarse_histogram(
    plays: DataFrame,
    rules: ClockRules,
    condition: Column,
    heave_limits: Sequence[float],
) -> DataFrame:
    """Count shots in bins that are lossless for rules using whole seconds and these heave limits.

    Fractional times map to the half second. Distances are kept only for times below `min_late`,
    rounded up to the next limit. Rules can then be evaluated per bin instead of per shot.
    """
    seconds = col("seconds_remaining")
    time_bin = ((floor(seconds) + ceil(seconds)) / 2).alias("seconds_remaining")
    limits = [*heave_limits, float("inf")]
    rounded = array_min(array(*(when(col("shot_distance") <= ft, ft) for ft in limits)))
    distance_bin = when(seconds < rules.min_late, rounded).alias("shot_distance")
    counts = shot_counts(plays, rules, condition, [time_bin, distance_bin])
    return build_net_histogram(
        counts, [seconds, "shot_distance", in_regulation().alias("in_regulation")]
    )


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the buckets for every row of `clock_settings`, labeling the plays only once."""
    settings = CLOCK_SETTINGS.read(spark, data_dir)
    lower_bound = least("window_low", "min_late", lit(0))
    upper_bound = greatest("window_low", "window_high", "min_late")
    low, high, min_late, heave_limits = settings.agg(
        F.min(lower_bound),
        F.max(upper_bound),
        F.max("min_late"),
        collect_set("heave_ft"),
    ).first()

    rules = ClockRules(min_late=max(min_late or 0, 0), regulation_only=False)
    in_range = col("seconds_remaining").between(low, high)
    bins = _build_coarse_histogram(
        LANDED_PLAYS.read(spark, data_dir), rules, in_range, heave_limits
    )

    # Binned range join: explode each setting into one row per whole second that it covers.
    def bin_time(time: Column) -> Column:
        return clamp(floor(time), 0, QUARTER_SECONDS)

    settings_by_second = settings.select(
        "setting_id",
        struct(*settings.columns).alias("rules"),
        explode(sequence(bin_time(lower_bound), bin_time(upper_bound))).alias("second"),
    )
    bins = bins.withColumn("second", bin_time(col("seconds_remaining")))
    counts = (
        lookup_join(bins, settings_by_second, ["second"])
        .filter(col("in_regulation") | ~col("rules.regulation_only"))
        .withColumn("shot_bucket", shot_bucket_from_limits(col("rules")))
        .dropna(subset="shot_bucket")
    )
    return summarize_histogram(counts, ["setting_id", "shot_bucket"])


def best_window_search(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES, top: int = 20
) -> DataFrame:
    """Rank candidate windows by their advantage over patient shots and return the `top` results."""
    max_seconds = max(WINDOW_LOWS[1] + WINDOW_WIDTHS[1], rules.min_late)
    in_range = col("seconds_remaining").between(0, max_seconds)
    bins = _build_coarse_histogram(
        LANDED_PLAYS.read(spark, data_dir), rules, in_range, [rules.heave_ft]
    )
    bin_totals = bins.groupBy("seconds_remaining", "shot_distance").agg(
        F.sum("fga_count").alias("shots"), total_of(col("net")).alias("points")
    )
    low = col("window_low")
    candidate = struct(
        "window_low",
        "window_high",
        lit(rules.min_late).alias("min_late"),
        lit(rules.heave_ft).alias("heave_ft"),
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)))

    n_window = sum_if("shots", in_window())
    n_patient = sum_if("shots", ~in_window())
    gap = (
        sum_if("points", in_window()) / n_window
        - sum_if("points", ~in_window()) / n_patient
    )
    # There are only 312 candidates, so ranking them in a single partition is safe.
    order_by = [F.round("gap", 9).desc(), low, col("window_high")]
    return (
        bin_totals.withColumn("window_low", explode(sequence(*map(lit, WINDOW_LOWS))))
        .withColumn(
            "window_high", explode(sequence(*(low + width for width in WINDOW_WIDTHS)))
        )
        .withColumn("shot_bucket", shot_bucket_from_limits(candidate))
        .groupBy("window_low", "window_high")
        .agg(n_window.alias("n_window"), n_patient.alias("n_patient"), gap.alias("gap"))
        .filter(col("n_window") >= MIN_SHOTS_PER_BUCKET)
        .filter(col("n_patient") >= MIN_SHOTS_PER_BUCKET)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
        .filter(col("place") <= top)
        .select("window_low", "window_high", "place", "n_window", "n_patient", "gap")
    )


def net_by_clock_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw and smoothed mean net change for each second of the last minute."""
    plays = LANDED_PLAYS.read(spark, data_dir)
    by = [clock_second(), "action_type"]
    # The unpartitioned smoothing window processes one row per second, so at most 61 rows.
    window = Window.orderBy("clock_second").rangeBetween(
        -SMOOTHING_SECONDS, SMOOTHING_SECONDS
    )
    return (
        shot_counts(plays, DEFAULT_RULES, in_last_minute(), by)
        .groupBy("clock_second")
        .agg(
            F.sum("fga_count").alias("fga_count"),
            mean_of(is_made().cast("int")).alias("make_rate"),
            mean_of(col("net")).alias("mean_net"),
            total_of(col("net")).alias("points"),
        )
        .withColumn(
            "smoothed_net",
            F.sum("points").over(window) / F.sum("fga_count").over(window),
        )
        .drop("points")
    )


def heave_distance_profile(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the make rate of last-second shots per distance band, to validate the heave limit."""
    seconds = col("seconds_remaining")
    band_top = ceil(nan_to_null("shot_distance") / BAND_FEET).cast("double") * BAND_FEET
    return (
        LANDED_PLAYS.read(spark, data_dir)
        .filter(
            is_shot() & in_scope(rules) & (seconds >= 0) & (seconds < rules.min_late)
        )
        .groupBy(band_top.alias("band_top"))
        .agg(count("*").alias("fga_count"), count_if(is_made()).alias("made_count"))
        .withColumn("make_rate", col("made_count") / col("fga_count"))
        .withColumn("excluded", (col("band_top") > rules.heave_ft).eqNullSafe(True))
    )
