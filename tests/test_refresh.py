"""Tests for incrementally refreshing the summary by season."""

from lateclock.plans.analysis.refresh import (
    read_current_summary,
    incremental_summary_refresh,
    upsert_season,
)
from lateclock.settings import PATIENT_BUCKET, WINDOW_BUCKET
from lateclock.sources.batch_log import BatchLog
from lateclock.sources.inputs import LANDED_PLAYS
from tests.builders import add_rows, make_df, play, shot
from tests.support import assert_rows_equal


def test_upsert_replaces_season_using_only_persisted_state(spark, output):
    def upsert(season: int, *shots: tuple[float, int]) -> BatchLog:
        plays = [shot(1, seconds, 10 - net, 0, season=season) for seconds, net in shots]
        plays.append(play(2, 0, 10, 0, season=season))
        upsert_season(
            BatchLog(spark, output), make_df(spark, LANDED_PLAYS, plays), season
        )
        return BatchLog(spark, output)

    upsert(2021, (30, 1), (10, 5))
    state = upsert(2020, (30, 3))
    assert_rows_equal(
        read_current_summary(state),
        [(WINDOW_BUCKET, 2, 2, 1, 2), (PATIENT_BUCKET, 1, 5, 0, 5)],
    )
    assert_rows_equal(
        read_current_summary(upsert(2021, (30, 7))), [(WINDOW_BUCKET, 2, 5, 2, 5)]
    )
    assert_rows_equal(read_current_summary(upsert(2021)), [(WINDOW_BUCKET, 1, 3, 0, 3)])


def test_refresh_commits_one_batch_per_season(spark, data_dir, output):
    shots = [shot(1, 30, 0, 0, season=season) for season in range(2010, 2021)]
    add_rows(data_dir, LANDED_PLAYS, [*shots, play(1, 0, 0, 0, season=2009)])
    summaries = incremental_summary_refresh(spark, data_dir, output)
    expected = [(season, min(2021 - season, 11)) for season in range(2009, 2021)]
    assert_rows_equal(summaries["season", "fga_count"], expected)
    assert len(BatchLog(spark, output).numbers()) == 12
