"""Test raw feed validation and the merging of corrections. Malformed values are synthetic."""

from pyspark.sql.functions import col

from lateclock.plans.ingest.corrections import (
    CURRENT_PLAYS,
    upsert_plays,
    merge_play_corrections,
    split_by_arrival,
)
from lateclock.plans.ingest.feed import CHECKED_FEED, feed_quarantine
from lateclock.plans.ingest.sql import MERGE_PLAY_CORRECTIONS
from lateclock.schemas import FEED_SCHEMA
from lateclock.sources.batch_log import BatchLog
from lateclock.sources.inputs import PLAY_FEED
from tests.builders import TIP_OFF, add_rows, raw, to_arrow
from tests.support import assert_rows_equal, to_row_tuples, run_sql


def test_quarantine_routes_each_row_unchanged_to_one_output(spark, data_dir, output):
    valid_rows = [
        raw(1),
        raw(2, scorehome=" ", scoreaway=None, actiontype="Foul", location=None),
    ]
    invalid_rows = [
        raw(
            3,
            actionnumber=None,
            period="OT",
            clock="0:31",
            scoreaway="NaN",
            location=None,
        ),
        raw(4, location="H"),
    ]
    add_rows(data_dir, PLAY_FEED, valid_rows + invalid_rows)
    assert_rows_equal(
        feed_quarantine(spark, data_dir, output)["feed_row", "reasons"],
        [(3, "action_number,period,clock,score,location"), (4, "location")],
    )
    written_df = BatchLog(spark, output).read(CHECKED_FEED)
    for result, rows in {"passed": valid_rows, "quarantined": invalid_rows}.items():
        actual_df = written_df.filter(col("result") == result).select(FEED_SCHEMA.names)
        assert_rows_equal(actual_df, to_row_tuples(to_arrow(FEED_SCHEMA, rows)))


def test_late_duplicate_does_not_overwrite_correction(spark, data_dir):
    original = {"actionid": 1, "logged_at": TIP_OFF, "scorehome": "20"}
    rows = [
        raw(1, **original),
        raw(50, actionid=1, scorehome=None),
        raw(99, **original),
    ]
    add_rows(data_dir, PLAY_FEED, rows)
    merged_df = merge_play_corrections(spark, data_dir)
    assert_rows_equal(
        merged_df["feed_row", "first_feed_row", "scorehome"], [(50, 1, None)]
    )


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, output):
    log = BatchLog(spark, output)
    first_df, second_df, third_df = split_by_arrival(PLAY_FEED.read(spark, odd_dir), 3)
    for batch_df in (third_df, first_df, second_df, first_df):
        upsert_plays(log, batch_df)
    expected = run_sql(MERGE_PLAY_CORRECTIONS, odd_dir)
    assert_rows_equal(
        log.read(CURRENT_PLAYS).select(expected.column_names), to_row_tuples(expected)
    )
    assert log.read_last(CURRENT_PLAYS).isEmpty()
