"""Incrementally update the late-shot summary as plays arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lateclock.functions.shots import in_scope
from lateclock.operators.last_plays import SCORE_STATE
from lateclock.operators.shot_counts import late_shot_cells, resolve_cell_nets
from lateclock.operators.summary import (
    SUMMARY,
    TALLY,
    summarize_histogram,
    build_net_histogram,
)
from lateclock.schemas import ANALYSIS_COLUMNS, DOUBLE, LONG, PERIOD_KEY, STRING, schema
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources.batch_log import Batch, Table
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream

# Partial aggregates per period and micro-batch: late-shot counts and the last plays.
PERIOD_CELLS = Table(
    "period_cells",
    schema(
        game_id=STRING,
        period=LONG,
        location=STRING,
        lead=DOUBLE,
        shot_bucket=STRING,
        n_plays=LONG,
        last=SCORE_STATE,
    ),
    sought_by=PERIOD_KEY,
)

NET_TALLY = Table("net_tally", TALLY)
BUCKET_SUMMARY = Table("bucket_summary", SUMMARY)


def update_summary(
    batch: Batch, plays: DataFrame, rules: ClockRules = DEFAULT_RULES
) -> None:
    """Replace the affected periods' counts in the net points histogram and write the new summary."""
    batch.append(PERIOD_CELLS, late_shot_cells(plays, rules))
    new_cells = batch.written(PERIOD_CELLS)
    old_cells = batch.log.read_matching(PERIOD_CELLS, new_cells, PERIOD_KEY)

    retractions = resolve_cell_nets(old_cells).withColumn(
        "fga_count", -col("fga_count")
    )
    deltas = (
        resolve_cell_nets(new_cells.union(old_cells))
        .union(retractions)
        .select(TALLY.names)
    )
    histogram = build_net_histogram(deltas.union(batch.log.read_last(NET_TALLY)))
    batch.append(NET_TALLY, histogram.filter(col("fga_count") > 0))
    batch.append(BUCKET_SUMMARY, summarize_histogram(batch.written(NET_TALLY)))


def stream_bucket_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the summary after each micro-batch, recomputing net points when a period's end changes."""
    plays = (
        LANDED_PLAYS.stream(spark, data_dir, pace.files_per_batch)
        .filter(in_scope(rules))
        .select("game_id", *ANALYSIS_COLUMNS, "shot_distance")
    )
    log = run_stream(plays, partial(update_summary, rules=rules), output, pace)
    return log.read_last(BUCKET_SUMMARY)
