"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from lateclock.catalog import JOBS
from lateclock.operators import hot_groups
from lateclock.operators.hot_groups import MAX_GROUP_ROWS, HotGroups
from lateclock.operators.joins import (
    LookupKeys,
    join_group_totals,
    lookup_join,
    filter_by_keys,
)
from lateclock.schemas import GAME_KEY, PLAYS_SCHEMA
from lateclock.sources.inputs import (
    CLOCK_SETTINGS,
    GAME_LISTING,
    LANDED_PLAYS,
    PLAY_FEED,
)
from tests.builders import make_df, game_id, shot
from tests.odd_tables import HOT_GAME
from tests.support import final_plan, max_task_shuffle_rows, settings

# These settings make Spark plan small test tables as if they were very large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        yield lambda name: final_plan(JOBS[name](spark, odd_dir))


def test_bucket_summary_uses_single_pruned_scan_without_join(plan_of):
    plan = plan_of("bucket_summary_exact")
    assert plan.count("FileScan") == plan.count("LessThanOrEqual(period,4)") == 1
    assert re.search(r"Exchange.*\n.*HashAggregate.*partial_max", plan)
    assert not re.search("description|team_id|Join|Python|Arrow", plan)


def test_labeling_pushes_down_shot_filters(plan_of):
    plan = plan_of("label_late_shots")
    assert "LessThanOrEqual(period,4)" in plan
    assert "EqualTo(is_field_goal,1)" in plan
    assert "LessThanOrEqual(seconds_remaining,38.0)" in plan
    assert not re.search("description|Broadcast|Python|Arrow", plan)


def test_periods_are_partially_aggregated_before_shuffle(plan_of):
    assert re.search(
        r"Exchange.*\n.*HashAggregate.*partial_max", plan_of("period_end_scores")
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_game_clock", 0),
        ("forward_fill_scores", 1),
        ("carry_scores_across_periods", 1),
        ("play_sequence_anomalies", 1),
        ("doubtful_period_ends", 1),
        ("possession_spells", 1),
        ("true_possessions", 1),
    ],
)
def test_job_has_single_scan_and_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "description" not in plan


@pytest.mark.parametrize("broadcast_groups", [10**6, 10])
def test_hot_groups_scale_beyond_broadcast_limit(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr(hot_groups, "BROADCAST_GROUPS", broadcast_groups)
    df = spark.range(50_000).select((col("id") % 30_000).alias("key"))
    with settings(spark, LARGE_DATA_CONF | {MAX_GROUP_ROWS: 1}):
        hot = HotGroups.sampled(df, ["key"])
        assert (hot.n_groups, hot.members(df).count()) == (20_000, 40_000)
        assert ("Broadcast" in final_plan(hot.others(df))) == (
            broadcast_groups > 20_000
        )


@pytest.mark.parametrize(
    "name",
    "matched_shot_gap net_regression late_shot_win_value settings_sweep best_window_search".split(),
)
def test_hot_period_with_fractional_values_does_not_skew_shuffle(
    spark, odd_dir, data_dir, name
):
    base = make_df(spark, LANDED_PLAYS, [shot(1, 0, 0, 0)]).first().asDict()
    overrides = {
        "shot_distance": col("id") / 1000.1,
        "seconds_remaining": col("id") / 20_000.1,
    }
    columns = {
        field.name: lit(base[field.name]).cast(field.dataType) for field in PLAYS_SCHEMA
    }
    plays = spark.range(60_000, numPartitions=8).withColumns(columns | overrides)
    plays.write.parquet(LANDED_PLAYS.path(data_dir))
    for table in (CLOCK_SETTINGS, GAME_LISTING):
        table.read(spark, odd_dir).write.parquet(table.path(data_dir))
    conf = {
        MAX_GROUP_ROWS: 2_000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        assert (
            max_task_shuffle_rows(spark, lambda: JOBS[name](spark, data_dir).collect())
            < 20_000
        )


def test_join_group_totals_does_not_shuffle_hot_group_rows(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key)
    totals = df.groupBy("key").agg(
        count("*").alias("size"), F.sum("key").alias("total")
    )
    with settings(
        spark, {MAX_GROUP_ROWS: 1000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined = join_group_totals(df, totals, ["key"], "size")
        result = joined.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    hot_rows = result[result.key == -1]
    assert len(result) == 60_000 and set(hot_rows.total) == {-20_000}
    assert list(hot_rows.task.value_counts()) == [2_500] * 8


def test_lookup_join_allows_aqe_skew_join(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    with settings(spark, LARGE_DATA_CONF):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in final_plan(joined)
        assert joined.count() == 60_000


def test_filter_by_keys_pushes_down_key_range(spark, odd_dir):
    keys_df = spark.createDataFrame([HOT_GAME], list(GAME_KEY))
    plan = final_plan(
        filter_by_keys(LANDED_PLAYS.read(spark, odd_dir), keys_df, GAME_KEY)
    )
    assert f"GreaterThanOrEqual(game_id,{HOT_GAME[1]})" in plan
    assert "Exchange hashpartitioning" not in plan


def test_outlier_key_does_not_widen_range_filter(spark):
    games = spark.createDataFrame(
        [(2000 + n // 100, game_id(n)) for n in range(2000)], GAME_KEY
    )
    keys_df = games.where(f"game_id = '{game_id(3)}' OR game_id >= '{game_id(1950)}'")
    assert games.where(LookupKeys(keys_df, GAME_KEY).nearby).count() == 51
