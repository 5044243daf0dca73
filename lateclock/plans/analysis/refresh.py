"""Refresh the summary incrementally as seasons are loaded, without rereading earlier loads.

The state is one histogram per season: late-shot counts by bucket and net. Histograms merge into an
exact summary, including medians, and have a few dozen rows each regardless of season size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import (
    SUMMARY,
    TALLY,
    summarize_histogram,
    build_net_histogram,
)
from lateclock.schemas import ANALYSIS_COLUMNS, LONG, schema
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.batch_log import BatchLog, Table
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.workspace import new_folder, scratch_space

# Each load writes a full snapshot of the season histograms, plus the updated summary.
SEASON_SHARES = Table("season_shares", schema(TALLY, season=LONG))
SUMMARIES = Table("summaries", schema(schema(season=LONG), SUMMARY))


def upsert_season(
    state: BatchLog, plays: DataFrame, season: int, rules: ClockRules = DEFAULT_RULES
) -> None:
    """Upsert one season's histogram and commit the updated summary in the same batch."""
    season_lit = lit(season).cast(LONG)
    updates = build_net_histogram(
        late_shot_counts(plays.filter(col("season") == season), rules)
    )
    unchanged = state.read_last(SEASON_SHARES).filter(col("season") != season)
    with state.batch() as batch:
        batch.append(
            SEASON_SHARES,
            updates.withColumn("season", season_lit).union(unchanged).coalesce(1),
        )
        summary = summarize_histogram(batch.written(SEASON_SHARES).coalesce(1))
        batch.append(SUMMARIES, summary.withColumn("season", season_lit))


def read_current_summary(state: BatchLog) -> DataFrame:
    """Return the summary of all seasons loaded so far."""
    return state.read_last(SUMMARIES).drop("season")


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the stored seasons newest first and return the summary snapshot after each load."""
    state = BatchLog(spark, output or new_folder(spark, "summary-state"))
    first_batch = len(state.numbers())
    columns = ["season", "game_id", *ANALYSIS_COLUMNS, "shot_distance"]
    plays = LANDED_PLAYS.read(spark, data_dir).select(columns)
    with scratch_space(spark):
        # The source is unsorted, so partition by season to avoid a full scan on every load.
        staging_dir = new_folder(spark, "plays-by-season")
        plays.write.partitionBy("season").parquet(staging_dir)
        staged_plays = spark.read.schema(plays.schema).parquet(staging_dir)
        for season in sorted(
            staged_plays.agg(collect_set("season")).first()[0], reverse=True
        ):
            upsert_season(state, staged_plays, season, rules)
    summaries = state.read_with_history(SUMMARIES).filter(col("batch") >= first_batch)
    return summaries.select(SUMMARIES.schema.names)
