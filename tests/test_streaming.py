"""Streaming jobs produce the same tables regardless of input batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from lateclock.catalog import JOBS
from lateclock.settings import DEFAULT_RULES, WINDOW_BUCKET
from lateclock.sources.batch_log import BatchLog
from lateclock.sources.inputs import FEED_RESPONSES, LANDED_PLAYS, PLAY_FEED
from lateclock.sources.responses import FAILED_RESPONSES
from lateclock.streaming import monitoring, plays, responses, summary
from lateclock.streaming.runner import Pace, run_stream
from tests import odd_tables
from tests.builders import (
    TIP_OFF,
    add_files,
    add_rows,
    document,
    game_id,
    game_path,
    parquet_bytes,
    play,
    raw,
    response,
    shot,
)
from tests.support import (
    STATEMENTS,
    assert_matches_sql,
    assert_rows_equal,
    count_files_read,
    stopping,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

INPUTS_BY_JOB = {
    "stream_bucket_summary": LANDED_PLAYS,
    "stream_feed_health": PLAY_FEED,
    "stream_game_sessions": PLAY_FEED,
    "stream_ingest_responses": FEED_RESPONSES,
    "stream_period_scoreboard": PLAY_FEED,
    "stream_running_scores": PLAY_FEED,
    "stream_shot_replies": PLAY_FEED,
}


def run_with_restarts(job, spark, data_dir, output):
    """Fail the job just before and just after its second batch commits, then run it to completion."""
    for committed in (False, True):
        with pytest.raises(StreamingQueryException, match="Stopped"), stopping(
            1, committed
        ):
            job(spark, data_dir, output, ONE_FILE_PER_BATCH)
    return job(spark, data_dir, output, ONE_FILE_PER_BATCH)


def logged_after_tip_off(**offset) -> dict:
    return {"logged_at": TIP_OFF + timedelta(**offset)}


@pytest.mark.parametrize("name", INPUTS_BY_JOB)
def test_result_matches_sql_with_out_of_order_input_and_restarts(
    spark, data_dir, output, name
):
    table = INPUTS_BY_JOB[name]
    rows = getattr(odd_tables, table.name)()
    Random(0).shuffle(rows)
    for batch_index in range(3):
        add_rows(data_dir, table, rows[batch_index::3])
    result_df = run_with_restarts(JOBS[name], spark, data_dir, output)
    assert len(BatchLog(spark, output).numbers()) == 3
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)


def test_dedup_drops_late_duplicates_and_keeps_corrections(spark, data_dir, output):
    original = {"actionid": 1, **logged_after_tip_off()}
    correction = {"actionid": 1, **logged_after_tip_off(days=400)}
    add_rows(data_dir, PLAY_FEED, [raw(1, **original), raw(2, **original)])
    add_rows(data_dir, PLAY_FEED, [raw(3, **correction), raw(4, logged_at=None)])
    add_rows(
        data_dir,
        PLAY_FEED,
        [raw(5, **original), raw(6, **correction), raw(7, **logged_after_tip_off())],
    )
    deduplicated_df = run_with_restarts(
        plays.stream_dedup_plays, spark, data_dir, output
    )
    assert_rows_equal(deduplicated_df.select("feed_row"), [(1,), (3,), (7,)])
    assert_rows_equal(
        BatchLog(spark, output).read(plays.UNDATED_ROWS).select("feed_row"), [(4,)]
    )


def test_file_coverage_survives_restarts_and_records_unreadable_files(
    spark, data_dir, output
):
    valid_parquet = parquet_bytes([{"period": 1}] * 3)
    next_day = TIP_OFF + timedelta(days=1)
    add_files(data_dir, {game_path(1): valid_parquet, "loose.parquet": b""})
    add_files(data_dir, {game_path(2): valid_parquet[:9], "_SUCCESS": b""}, next_day)
    add_files(data_dir, {game_path(3): valid_parquet})
    coverage_df = run_with_restarts(
        monitoring.stream_file_coverage, spark, data_dir, output
    )
    assert_rows_equal(
        coverage_df, [(2020, 2, 1, 6, next_day), (None, 0, 1, 0, TIP_OFF)]
    )
    unreadable_df = BatchLog(spark, output).read(monitoring.UNREADABLE_FILES)
    assert_rows_equal(
        unreadable_df.select("file_path"), [("loose.parquet",), (game_path(2),)]
    )


def test_late_row_in_file_with_old_mtime_merges_sessions(spark, data_dir, output):
    add_rows(
        data_dir,
        PLAY_FEED,
        [raw(1, **logged_after_tip_off()), raw(2, **logged_after_tip_off(minutes=20))],
    )
    assert monitoring.stream_game_sessions(spark, data_dir, output).count() == 2
    old_mtime = (TIP_OFF - timedelta(days=365)).timestamp()
    os.utime(
        add_rows(data_dir, PLAY_FEED, [raw(3, **logged_after_tip_off(minutes=10))]),
        (old_mtime,) * 2,
    )
    sessions_df = monitoring.stream_game_sessions(spark, data_dir, output)
    assert_rows_equal(sessions_df["first_logged_at", "n_rows"], [(TIP_OFF, 3)])


def test_summary_updates_are_published_per_batch(spark, data_dir, output):
    for row in (
        shot(1, 30, 0, 0),
        play(3, 5, 3, 0),
        play(4, 1, None, 0),
        play(5, 0, 3, 2),
    ):
        add_rows(data_dir, LANDED_PLAYS, [row])
    summary.stream_bucket_summary(spark, data_dir, output, ONE_FILE_PER_BATCH)
    history_df = BatchLog(spark, output).read_with_history(summary.BUCKET_SUMMARY)
    assert_rows_equal(
        history_df["batch", "shot_bucket", "fga_count", "mean_net_margin_delta"],
        [(0, WINDOW_BUCKET, 1, 0), (1, WINDOW_BUCKET, 1, 3), (3, WINDOW_BUCKET, 1, 1)],
    )


def test_only_newer_non_empty_document_replaces_game(spark, data_dir, output):
    add_rows(data_dir, FEED_RESPONSES, [response(2, document({}, {}, {}))])
    add_rows(data_dir, FEED_RESPONSES, [response(3, document({"scoreHome": 7}))])
    ignored_responses = [
        response(1, document({}, {})),
        response(4, document()),
        response(5, None),
    ]
    add_rows(data_dir, FEED_RESPONSES, ignored_responses)
    games_df = responses.stream_ingest_responses(
        spark, data_dir, output, ONE_FILE_PER_BATCH
    )
    assert_rows_equal(games_df["response_id", "n_plays", "max_home"], [(3, 1, 7)])
    assert_rows_equal(
        BatchLog(spark, output).read(FAILED_RESPONSES).select("response_id"), [(5,)]
    )


def test_replies_are_opponent_shots_within_three_minutes(spark, data_dir):
    reply_fields = {"location": "v", "clock": "PT5S"}
    rows = [
        raw(1, **logged_after_tip_off(seconds=170)),
        raw(2, **reply_fields, **logged_after_tip_off(seconds=170)),
        raw(3, **reply_fields, **logged_after_tip_off(seconds=170, microseconds=1)),
        raw(4, **reply_fields, **logged_after_tip_off(seconds=350)),
        raw(5, **reply_fields, **logged_after_tip_off(seconds=350, microseconds=1)),
        raw(6, **reply_fields, **logged_after_tip_off(seconds=200), period="2"),
        raw(7, clock="PT5S", **logged_after_tip_off(seconds=200)),
    ]
    add_rows(data_dir, PLAY_FEED, rows)
    pairs_df = plays.stream_shot_replies(spark, data_dir)
    assert_rows_equal(pairs_df["shot_row", "reply_row"], [(1, 3), (1, 4)])


def generate_shots(spark, count: int, micros_expr: str):
    """Generate window shots for alternating teams, timestamped by a SQL expression over `id`."""
    return spark.range(count).selectExpr(
        "2020L AS season",
        "'1' AS game_id",
        "1L AS period",
        "id AS feed_row",
        f"timestamp_micros({micros_expr}) AS logged_at",
        "if(id % 2 = 0, 'h', 'v') AS location",
        "30d AS seconds_remaining",
        "true AS is_new",
    )


def test_reply_pairing_avoids_quadratic_join_on_identical_timestamps(spark):
    start_time = time.monotonic()
    assert (
        plays.pair_with_replies(
            generate_shots(spark, 1_000_000, "0"), DEFAULT_RULES
        ).count()
        == 0
    )
    assert time.monotonic() - start_time < 60


def test_splitting_skewed_time_bin_preserves_pairs(spark, monkeypatch):
    monkeypatch.setattr(plays, "INSTANTS_PER_SHARE", 3)
    pairs_df = plays.pair_with_replies(
        generate_shots(spark, 90, "(id div 3 - 9) * 9000000"), DEFAULT_RULES
    )
    candidate_pairs = product(range(90), repeat=2)
    expected = [
        (a, b) for a, b in candidate_pairs if (a + b) % 2 and 0 < b // 3 - a // 3 <= 20
    ]
    assert_rows_equal(pairs_df["shot_row", "reply_row"], expected)


def test_files_read_stay_bounded_as_batches_accumulate(spark, data_dir, output):
    def make_game_key(game_number: int) -> dict:
        return {"game_id": game_id(game_number), "season": 2000 + game_number // 3}

    for game_number in range(20):
        add_rows(
            data_dir,
            PLAY_FEED,
            [
                raw(game_number, **make_game_key(game_number)),
                raw(99 + game_number, **make_game_key(0)),
            ],
        )
    scoreboard_df = monitoring.stream_period_scoreboard(
        spark, data_dir, output, ONE_FILE_PER_BATCH
    )
    assert_rows_equal(scoreboard_df.select("n_rows"), [(21,)] + [(1,)] * 19)

    batch_log = BatchLog(spark, output)
    keys_df = spark.createDataFrame([make_game_key(0), make_game_key(19)])
    matched_df = batch_log.read_matching(
        monitoring.SCOREBOARD, keys_df, ["season", "game_id"]
    )
    assert len(batch_log.folders(monitoring.SCOREBOARD)) == 6
    assert count_files_read(matched_df) <= 15 and matched_df.count() == 2


def test_processing_time_trigger_ingests_new_files(spark, data_dir, output):
    batch_log = BatchLog(spark, output)
    trigger = Pace(interval="200 milliseconds")

    def wait_for_batches(count: int) -> None:
        deadline = time.monotonic() + 120
        while len(batch_log.numbers()) < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    add_rows(data_dir, PLAY_FEED, [raw(1)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(plays.stream_dedup_plays, spark, data_dir, output, trigger)
        try:
            wait_for_batches(1)
            add_rows(data_dir, PLAY_FEED, [raw(2)])
            wait_for_batches(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows_equal(future.result().select("feed_row"), [(1,), (2,)])


def test_micro_batches_enable_aqe_for_skew_joins(spark, data_dir):
    add_rows(data_dir, PLAY_FEED, [raw(1)])
    aqe_settings = []

    def record_aqe_setting(_, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    run_stream(
        PLAY_FEED.stream(spark, data_dir, 1),
        record_aqe_setting,
        None,
        ONE_FILE_PER_BATCH,
    )
    assert aqe_settings == ["true"]


def test_commit_by_another_writer_does_not_skip_micro_batch(spark, data_dir, output):
    add_rows(data_dir, PLAY_FEED, [raw(1)])
    with BatchLog(spark, output).batch():
        pass
    assert plays.stream_dedup_plays(spark, data_dir, output).count() == 1
