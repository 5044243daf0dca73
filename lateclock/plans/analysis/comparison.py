"""Jobs that label shots and summarize them across several dimensions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from lateclock.functions.shots import in_regulation
from lateclock.operators.labeling import (
    late_shots,
    late_shots_with_prior_lead,
    usable_shots,
)
from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import (
    add_rollup_rows,
    summarize_histogram,
    build_net_histogram,
)
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS

# Output column names for the lead at the shot, the lead at period end, and their difference.
_MARGIN_NAMES = {
    "lead": "margin_at_fga",
    "end_lead": "margin_end_of_period",
    "net": "net_pts_rest_of_quarter",
}


def shot_margins(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Return the shooter's lead at each usable shot and at period end, and the net change."""
    shots = usable_shots(LANDED_PLAYS.read(spark, data_dir), rules)
    return shots.select(
        "game_id",
        "period",
        "action_number",
        "location",
        "seconds_remaining",
        *_MARGIN_NAMES,
    ).withColumnsRenamed(_MARGIN_NAMES)


def label_late_shots(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Return the late shots with their bucket, margins and net change."""
    shots = late_shots(LANDED_PLAYS.read(spark, data_dir), rules)
    return shots.select(
        "game_id",
        "season",
        "period",
        "action_number",
        "team_id",
        "person_id",
        "location",
        "action_type",
        "seconds_remaining",
        "shot_distance",
        "end_home",
        "end_away",
        *_MARGIN_NAMES,
        "shot_bucket",
    ).withColumnsRenamed(_MARGIN_NAMES)


def bucket_summary_exact(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the net change per bucket and overall (`all`), with exact medians."""
    counts = build_net_histogram(
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules)
    )
    return summarize_histogram(add_rollup_rows(counts, "shot_bucket", "all"))


def bucket_summary_with_overtime(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the buckets for regulation, for overtime, and for `all` periods."""
    plays = LANDED_PLAYS.read(spark, data_dir)
    shots = late_shot_counts(plays, replace(rules, regulation_only=False))
    scope = when(in_regulation(), "regulation").otherwise("overtime")
    by = ["period_scope", "shot_bucket"]
    counts = build_net_histogram(shots.withColumn("period_scope", scope), by)
    return summarize_histogram(add_rollup_rows(counts, "period_scope", "all"), by)


def season_period_cube(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the buckets by season and quarter. A null marks the rollup over that dimension."""
    by = ["shot_bucket", "season", "period"]
    counts = build_net_histogram(
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules, ["season"]), by
    )
    return summarize_histogram(
        add_rollup_rows(add_rollup_rows(counts, "season", None), "period", None), by
    )


def net_distribution(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the relative and cumulative frequency of each `net` value per bucket."""
    window = Window.partitionBy("shot_bucket")
    total = F.sum("fga_count").over(window)
    return build_net_histogram(
        late_shot_counts(LANDED_PLAYS.read(spark, data_dir), rules)
    ).withColumns(
        {
            "share": col("fga_count") / total,
            "cumulative_share": F.sum("fga_count").over(window.orderBy("net")) / total,
        }
    )


def net_including_shot(
    spark: SparkSession, data_dir: str, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the mean net change both excluding and including the shot's own points."""
    return (
        late_shots_with_prior_lead(LANDED_PLAYS.read(spark, data_dir), rules)
        .groupBy("shot_bucket", "action_type")
        .agg(
            count("*").alias("fga_count"),
            avg("net").alias("mean_net"),
            avg(col("end_lead") - col("prior_lead")).alias("mean_net_with_shot"),
        )
    )
