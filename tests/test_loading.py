"""Tests for reading and normalizing the play feed."""

import csv
import json
import logging

import pytest
from lateclock.operators.normalize import normalize_plays
from lateclock.settings import SeasonRange
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS, PLAY_FEED
from tests.builders import make_df, game_id, raw
from tests.support import assert_rows_equal

# Games 1 to 4 are listed and in the feed. Game 5 is only listed, and game 6 only in the feed.
SEASON_BY_GAME = {1: 2019, 2: 2020, 3: 2020, 4: 2021, 5: 2021, 6: 2021}
SEASONS = SeasonRange(2018, 2021)


@pytest.fixture
def feed(spark):
    rows = [
        raw(10 * game + index, game_id=game_id(game), season=SEASON_BY_GAME[game])
        for game in (1, 2, 3, 4, 6)
        for index in range(game)
    ]
    return make_df(spark, PLAY_FEED, rows)


def test_field_goal_flag_is_required_but_clock_and_score_are_optional(feed):
    with pytest.raises(ValueError, match="isfieldgoal"):
        normalize_plays(feed.drop("isfieldgoal"))
    plays = normalize_plays(feed.drop("clock", "scoreaway"))
    assert_rows_equal(
        plays["seconds_remaining", "score_away_ff"].distinct(), [(None, None)]
    )


def test_scores_are_forward_filled_by_action_number_within_period(spark):
    rows = [
        raw(1, actionnumber="n/a", scorehome="", scoreaway=""),
        raw(2, actionnumber="10", scorehome="1", scoreaway="NaN"),
        raw(3, actionnumber="9.0", scorehome="5", scoreaway=" 3 "),
        raw(4, actionnumber="2", scorehome="", scoreaway="-"),
        raw(5, period="2", scorehome="", scoreaway="4"),
        raw(6, period="OT", scorehome="7", scoreaway="7"),
    ]
    plays = normalize_plays(make_df(spark, PLAY_FEED, rows))
    assert_rows_equal(
        plays["feed_row", "score_home_ff", "score_away_ff"],
        [
            (1, 1, 3),
            (2, 1, 3),
            (3, 5, 3),
            (4, None, None),
            (5, None, 4),
            (6, None, None),
        ],
    )


def test_reads_feed_from_json_and_csv(spark, tmp_path):
    row = {
        "feed_row": 1,
        "game_id": game_id(1),
        "season": 2020,
        "isFieldGoal": 1,
        "teamId": "17.0",
        "period": "4",
        "scoreHome": 12.0,
        "description": 'a "long"\nshot, été',
    }
    (tmp_path / "feed.json").write_text(json.dumps(row))
    with open(tmp_path / "feed.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([row.keys(), row.values()])
    for name in ("feed.json", "feed.csv"):
        plays = normalize_plays(PLAY_FEED.read_path(spark, str(tmp_path / name)))
        assert_rows_equal(
            plays[
                "game_id", "is_field_goal", "team_id", "score_home_ff", "description"
            ],
            [(game_id(1), 1, 17, 12, row["description"])],
        )
    (tmp_path / "bare.json").write_text(
        json.dumps({"feed_row": 1, "game_id": "1", "season": 2020})
    )
    with pytest.raises(ValueError, match=": isfieldgoal$"):
        PLAY_FEED.read_path(spark, str(tmp_path / "bare.json"))
