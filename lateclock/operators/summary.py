"""Summary statistics of the net margin change, per bucket or any other grouping.

All functions expect pre-aggregated rows, each representing `fga_count` shots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sqrt, when

from lateclock.functions.shots import in_window
from lateclock.schemas import DOUBLE, LONG, STRING, schema

BUCKET = ("shot_bucket",)

TALLY = schema(shot_bucket=STRING, net=DOUBLE, fga_count=LONG)

SUMMARY = schema(
    shot_bucket=STRING,
    fga_count=LONG,
    mean_net_margin_delta=DOUBLE,
    std_net_margin_delta=DOUBLE,
    median_net_margin_delta=DOUBLE,
)


def count_shots_where(condition: Column) -> Column:
    """Return an aggregate that counts the shots matching a condition."""
    return F.sum(when(condition, col("fga_count")).otherwise(0))


def total_of(value: Column, condition: Column | None = None) -> Column:
    """Return the shot-weighted sum of a value, optionally filtered; null if no shots match."""
    weighted = value * col("fga_count")
    return F.sum(weighted if condition is None else when(condition, weighted))


def mean_of(value: Column, condition: Column | None = None) -> Column:
    """Return the shot-weighted mean of a value, optionally filtered; null if no shots match."""
    return total_of(value, condition) / total_of(lit(1), condition)


def build_net_histogram(
    shots: DataFrame, by: Sequence[str | Column] = BUCKET
) -> DataFrame:
    """Count the shots in each group per `net` value.

    `net` is a difference of basketball scores, so a group's histogram has about as many rows for a
    billion shots as for a thousand. Histograms are additive and retain everything a summary needs,
    which allows exact medians without shuffling all of a group's shots to one task.
    """
    return shots.groupBy(*by, "net").agg(F.sum("fga_count").alias("fga_count"))


def add_rollup_rows(
    counts: DataFrame, column: str, total_label: str | None
) -> DataFrame:
    """Add a copy of each histogram row with `column` set to `total_label`, for rollup totals."""
    return counts.withColumn(column, explode(array(column, lit(total_label))))


def summarize_histogram(
    counts: DataFrame, by: Sequence[str] = BUCKET, lower_median: bool = False
) -> DataFrame:
    """Compute the same statistics as `summarize` from one or more histograms."""
    net, count = col("net"), col("fga_count")
    window = Window.partitionBy(*by)
    running_window = window.orderBy("net").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = counts.withColumns(
        {
            "total": F.sum(count).over(window),
            "mean": F.sum(net * count).over(window) / F.sum(count).over(window),
            "reached": F.sum(count).over(running_window),
        }
    )
    midpoint_offset = 2 * col("reached") - col("total")
    median_low = F.min(when(midpoint_offset >= 0, net))
    median_high = F.min(when(midpoint_offset > 0, net))
    median = median_low if lower_median else (median_low + median_high) / 2
    # Identical values must have zero standard deviation, even if the mean has rounding error.
    stddev = when(F.min(net) < F.max(net), sqrt(mean_of((net - col("mean")) ** 2)))
    return cumulative_counts.groupBy(*by).agg(
        F.sum(count).alias("fga_count"),
        F.max("mean").alias("mean_net_margin_delta"),
        stddev.otherwise(0.0).alias("std_net_margin_delta"),
        median.alias("median_net_margin_delta"),
    )


def summarize(
    shots: DataFrame, by: Sequence[str] = BUCKET, lower_median: bool = False
) -> DataFrame:
    """Compute the count, mean, population standard deviation and exact median of `net` per group.

    The median averages the two middle values. With `lower_median` it takes the lower one, which is
    an observed value and the one that `percentile_approx` estimates.
    """
    return summarize_histogram(build_net_histogram(shots, by), by, lower_median)


def bucket_comparison_aggs(outcome_col: str = "net") -> list[Column]:
    """Return aggregates for each bucket's count and mean, and the difference in means (`gap`)."""
    window_mean = mean_of(col(outcome_col), in_window())
    patient_mean = mean_of(col(outcome_col), ~in_window())
    return [
        count_shots_where(in_window()).alias("n_window"),
        count_shots_where(~in_window()).alias("n_patient"),
        window_mean.alias("mean_net_window"),
        patient_mean.alias("mean_net_patient"),
        (window_mean - patient_mean).alias("gap"),
    ]
