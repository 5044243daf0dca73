"""Tests for report generation."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lateclock.plans.reports import publishing
from lateclock.settings import PATIENT_BUCKET, WINDOW_BUCKET, ClockRules
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS, PLAY_FEED
from tests.builders import (
    add_files,
    add_rows,
    game_id,
    game_path,
    listed,
    parquet_bytes,
    play,
    raw,
    shot,
)
from tests.support import Stopped, assert_rows_equal, stopping

# One window shot with a net of 2, and two patient shots with nets of -1 and 0.
PLAYS = [
    shot(1, 30, 10, 10),
    shot(2, 20, 13, 10),
    shot(3, 1, 13, 11),
    shot(4, 99, 13, 11),
]

EXPECTED_RESULTS_TABLE = """\
| Bucket                           | Shots | Mean net | Deviation |  Median |
| :------------------------------- | ----: | -------: | --------: | ------: |
| patient_late (0-3 ≤ 35 ft, 3-27) |     2 |  -0.5000 |    0.5000 | -0.5000 |
| two_for_one_window (28-38)       |     1 |   2.0000 |    0.0000 |  2.0000 |
"""


def read_output_text(output_dir: str, filename: str = publishing.REPORT_FILE) -> str:
    return Path(output_dir, filename).read_text(encoding="utf-8")


def build_plays_without_column(column: str) -> pa.Table:
    return pa.Table.from_pylist(PLAYS).drop_columns(column)


def test_report_includes_coverage_parameters_and_results(spark, data_dir, output):
    overtime_only = play(1, 0, 0, 0, game_id=game_id(2), season=2012, period=5)
    add_rows(data_dir, LANDED_PLAYS, [*PLAYS, overtime_only])
    coverage = (3, 2, 2012, 2020, 2)
    assert_rows_equal(
        publishing.late_shot_report(spark, data_dir, output, ClockRules(window_low=25)),
        [
            (PATIENT_BUCKET, 2, -0.5, 0.5, -1, *coverage),
            (WINDOW_BUCKET, 1, 2, 0, 2, *coverage),
        ],
    )
    report = read_output_text(output)
    for snippet in (
        "Games: 2",
        "2012 to 2020 (2 distinct)",
        "25 to 38 seconds",
        "compared: 3",
    ):
        assert snippet in report
    assert report.index("patient_late (0-3 ≤ 35 ft, 3-24)") < report.index(
        "window (25-38)"
    )
    assert "+2.50 points" in report


def test_report_table_writes_standalone_markdown_table(spark, data_dir, output):
    add_rows(data_dir, LANDED_PLAYS, PLAYS)
    publishing.report_table(spark, data_dir, output)
    assert read_output_text(output, publishing.TABLE_FILE) == EXPECTED_RESULTS_TABLE


def test_report_notes_when_there_are_no_late_shots(spark, data_dir, output):
    add_rows(data_dir, LANDED_PLAYS, PLAYS[-1:])
    assert publishing.late_shot_report(spark, data_dir, output).isEmpty()
    assert "nothing to compare" in read_output_text(output)


def test_report_accepts_missing_distance_column_and_integer_scores(spark, data_dir):
    pq.write_table(
        build_plays_without_column("shot_distance"), LANDED_PLAYS.path(data_dir)
    )
    assert publishing.late_shot_report(spark, data_dir).first().total_fga == 3


def test_missing_required_column_raises_before_writing_report(spark, data_dir, output):
    pq.write_table(build_plays_without_column("location"), LANDED_PLAYS.path(data_dir))
    with pytest.raises(ValueError, match="location"):
        publishing.late_shot_report(spark, data_dir, output)
    assert not Path(output).exists()


def test_file_tree_report_merges_game_files_and_lists_unreadable_files(
    spark, data_dir, output
):
    early_plays = build_plays_without_column("shot_distance")[:2].rename_columns(
        {"game_id": "Game_ID"}
    )
    late_plays = [row | {"score_home_ff": 13.0, "period": 1.0} for row in PLAYS[2:]]
    files = {
        game_path(1): parquet_bytes(early_plays),
        "rest.parquet": parquet_bytes(late_plays),
    }
    add_files(data_dir, files | {game_path(2): b""})
    assert_rows_equal(
        publishing.file_tree_report(spark, data_dir, output),
        [(PATIENT_BUCKET, 2, -0.5, 0.5, -0.5, 2, 1), (WINDOW_BUCKET, 1, 2, 0, 2, 2, 1)],
    )
    assert f"- Unreadable files skipped: 1\n  - `{game_path(2)}`" in read_output_text(
        output
    )
    assert EXPECTED_RESULTS_TABLE in read_output_text(output)


def test_report_is_written_only_after_successful_load(spark, data_dir, output):
    add_rows(data_dir, LANDED_PLAYS, PLAYS)
    add_rows(data_dir, PLAY_FEED, [raw(1, game_id=game_id(2))])
    add_rows(data_dir, GAME_LISTING, [listed(game_id(2))])
    with pytest.raises(Stopped), stopping(at_batch=1):
        publishing.feed_to_report(spark, data_dir, output)
    assert not Path(output, publishing.REPORT_FILE).exists()

    report = publishing.feed_to_report(spark, data_dir, output)
    assert_rows_equal(report["fga_count", "games_written", "n_games"], [(2, 1, 2)] * 2)
    assert "Shots compared: 4" in read_output_text(output)
