"""Test jobs on small synthetic datasets against manually calculated results."""

from datetime import date, timedelta
from itertools import product

import pytest

from lateclock.catalog import JOBS
from lateclock.settings import (
    FOUL,
    FREE_THROW,
    MADE_SHOT,
    PATIENT_BUCKET,
    REBOUND,
    TURNOVER,
    WINDOW_BUCKET,
)
from lateclock.sources.inputs import (
    CLOCK_SETTINGS,
    GAME_LISTING,
    LANDED_PLAYS,
    PLAY_FEED,
    PLAYERS,
    TEAMS,
)
from tests.builders import NAN, TIP_OFF, add_rows, game_id, listed, play, raw, shot
from tests.support import assert_rows_equal

ONE, TWO = game_id(1), game_id(2)
MADE = {"action_type": MADE_SHOT}
VISITOR = {"location": "v", "team_id": 2, "person_id": 2}

# Net points are 2 and -1 for the window shots, -4, 2 and -1 for the patient shots, and 1 for the heave.
PLAYS_WITH_TWO_END_SCORES = [
    shot(1, 35, 10, 10),
    shot(2, 20, 10, 12, **MADE, **VISITOR),
    shot(3, 5, 12, 12, **MADE, person_id=3, shot_distance=12),
    play(4, 0, 14, 12),
    shot(1, 34, 20, 20, **MADE, shot_distance=20, game_id=TWO),
    shot(2, 20, 20, 20, person_id=3, shot_distance=8, game_id=TWO),
    shot(3, 1, 20, 20, **VISITOR, shot_distance=50, game_id=TWO),
    play(4, 0, 20, 21, game_id=TWO),
]
OF_WINDOW = (2, 0.5, 1.5, 0.5)
OF_PATIENT = (3, -1, 6**0.5, -1)
MAY_1, MAY_2 = date(2020, 5, 1), date(2020, 5, 2)

EXPECTED = {
    "settings_sweep": [
        (1, WINDOW_BUCKET, *OF_WINDOW),
        (1, PATIENT_BUCKET, *OF_PATIENT),
        (2, WINDOW_BUCKET, 3, -2, 2**0.5, -1),
        (2, PATIENT_BUCKET, 2, 1.5, 0.5, 1.5),
    ],
    "ball_back_rate": [
        (WINDOW_BUCKET, "ball_back", 1, 1 / 2, 2),
        (WINDOW_BUCKET, "reply_only", 1, 1 / 2, -1),
        (PATIENT_BUCKET, "reply_only", 2, 2 / 3, -2.5),
        (PATIENT_BUCKET, "no_reply", 1, 1 / 3, 2),
    ],
    "matched_shot_gap": [(1, 2, 2, ((2 - 0.5) + (-1 - 2)) / 2)],
    "clock_state_values": [
        (1, 1, 1),
        (5, 1, 2),
        (20, 2, -2.5),
        (34, 1, -2.5),
        (35, 1, 0.5),
    ],
    "bucket_gap_test": [
        (season, 2, 3, 1.5, 5.25**0.5, 1.5 / 5.25**0.5) for season in (2020, None)
    ],
    "game_script_adjusted_gap": [(1, "close", 2, 3, 1.5, 1.5)],
    "season_period_cube": [
        (bucket, season, period, *metrics)
        for bucket, metrics in [
            (WINDOW_BUCKET, OF_WINDOW),
            (PATIENT_BUCKET, OF_PATIENT),
        ]
        for season, period in product((2020, None), (1, None))
    ],
    "net_by_clock_second": [
        (1, 1, 0, 1, 1),
        (5, 1, 1, 2, 2),
        (20, 2, 0.5, -2.5, -2.5),
        (34, 1, 1, -1, 0.5),
        (35, 1, 0, 2, 0.5),
    ],
    "net_distribution": [
        (WINDOW_BUCKET, -1, 1, 1 / 2, 1 / 2),
        (WINDOW_BUCKET, 2, 1, 1 / 2, 1),
        (PATIENT_BUCKET, -4, 1, 1 / 3, 1 / 3),
        (PATIENT_BUCKET, -1, 1, 1 / 3, 2 / 3),
        (PATIENT_BUCKET, 2, 1, 1 / 3, 1),
    ],
    "heave_distance_profile": [(50, 1, 0, 0, True)],
    "lead_at_clock_marks": [
        *((game, 1, mark, None, None) for game, mark in product((ONE, TWO), (60, 38))),
        *((ONE, 1, *state) for state in [(28, 35, 0), (3, 5, 0), (0, 0, 2)]),
        *((TWO, 1, *state) for state in [(28, 34, 0), (3, 20, 0), (0, 0, -1)]),
    ],
    "possession_spells": [
        (ONE, 1, 1, "h", 1, 1, 1, 1, 35, 35),
        (ONE, 1, 2, "v", 2, 2, 1, 1, 20, 20),
        (ONE, 1, 3, "h", 3, 3, 1, 1, 5, 5),
        (TWO, 1, 1, "h", 1, 2, 2, 2, 34, 20),
        (TWO, 1, 2, "v", 3, 3, 1, 1, 1, 1),
    ],
    "shot_filter_funnel": [
        (2020, outcome, n_plays, n_plays / 8)
        for outcome, n_plays in {
            "not_field_goal": 2,
            WINDOW_BUCKET: 2,
            PATIENT_BUCKET: 3,
            "heave": 1,
        }.items()
    ],
    "final_score_reconciliation": [
        (ONE, 14, 12, 14, 12, "match"),
        (TWO, 20, 21, 20, 25, "mismatch"),
    ],
    "team_window_usage": [
        (2020, 1, "Herons", 2, 2, 0.5, 0.5, 0.5),
        (2020, 2, None, 0, 1, 0, None, -4),
    ],
    "top_late_shooters": [
        (2020, WINDOW_BUCKET, 1, 1, "Sam Reed", 2, 1, 0.5),
        (2020, PATIENT_BUCKET, 1, 3, "Sam Reed", 2, 1, 0.5),
        (2020, PATIENT_BUCKET, 2, 2, None, 1, 1, -4),
    ],
    "team_rolling_window_use": [
        (1, TWO, MAY_1, 2, 1, 0.5),
        (1, ONE, MAY_2, 2, 1, 0.5),
        (2, ONE, MAY_2, 1, 0, 0),
    ],
    "win_rate_by_window_use": [(1, 2, 1, 0.5, -1.5)],
    # The two teams only play each other, so rating = margin - 0.9 x rating.
    "team_strength_ratings": [
        ("2019-20", 1, 2, -1.5, 1.5 / 1.9, -1.5 / 1.9),
        ("2019-20", 2, 2, 1.5, -1.5 / 1.9, 1.5 / 1.9),
    ],
}


@pytest.fixture(scope="module")
def two_endings(tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("two-endings"))
    listing_rows = [
        listed(
            game,
            game_date=game_date,
            location=location,
            team_id=team,
            opponent_id=3 - team,
        )
        | {"pts": points, "plus_minus": points - opponent_points}
        for game, game_date, home, away in [(ONE, MAY_2, 14, 12), (TWO, MAY_1, 20, 25)]
        for location, team, points, opponent_points in [
            ("h", 1, home, away),
            ("v", 2, away, home),
        ]
    ]
    settings_rows = [(1, 28, 38, 3, 35, True), (2, 18, 34, 3, 50, True)]
    columns = CLOCK_SETTINGS.schema.names
    add_rows(input_dir, LANDED_PLAYS, PLAYS_WITH_TWO_END_SCORES)
    add_rows(input_dir, GAME_LISTING, listing_rows)
    add_rows(
        input_dir,
        CLOCK_SETTINGS,
        [dict(zip(columns, row, strict=True)) for row in settings_rows],
    )
    add_rows(input_dir, TEAMS, [{"team_id": 1, "team_name": "Herons"}])
    add_rows(
        input_dir,
        PLAYERS,
        [{"person_id": person_id, "player_name": "Sam Reed"} for person_id in (1, 3)],
    )
    return input_dir


@pytest.fixture
def run(spark, data_dir):
    def run_job(name: str, landed=(), feed=(), listing=()):
        tables = [
            (LANDED_PLAYS, landed),
            (PLAY_FEED, feed),
            (GAME_LISTING, listing),
            (PLAYERS, []),
        ]
        for table, rows in tables:
            add_rows(data_dir, table, rows)
        return JOBS[name](spark, data_dir)

    return run_job


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_expected_rows(spark, two_endings, name):
    assert_rows_equal(JOBS[name](spark, two_endings), EXPECTED[name])


def test_top_ranked_windows_contain_only_best_shot(run):
    one_shot = [(35, high, 10, 40, 3) for high in range(39, 51)]
    two_shots = [
        (low, high, 20, 30, 1.5) for low in (21, 22, 23) for high in range(35, low + 16)
    ]
    expected = [
        (*row[:2], rank, *row[2:])
        for rank, row in enumerate((one_shot + two_shots)[:20], 1)
    ]
    assert_rows_equal(
        run("best_window_search", PLAYS_WITH_TWO_END_SCORES * 10), expected
    )


def test_line_scores_require_previous_period(run):
    end_scores = {1: (20, 18), 2: (45, 17), 4: (90, 90), 5: (99, 99), 6: (110, 104)}
    plays = [play(1, 0, *score, period=period) for period, score in end_scores.items()]
    expected = [(ONE, "h", 20, 25, None, None, 20), (ONE, "v", 18, -1, None, None, 14)]
    assert_rows_equal(run("period_line_scores", plays), expected)


def test_counts_each_anomaly_type(run):
    plays = [
        play(1, 50, 4, 4),
        play(1, 40, 2, 2),
        play(4, 45, 3, 4),
        play(5, NAN, 3, 2),
    ]
    assert_rows_equal(run("play_sequence_anomalies", plays), [(ONE, 1, 3, 1, 2, 1, 2)])


def test_flags_each_type_of_unreliable_period_end(run):
    periods = [
        [play(1, 5, 2, 2), play(2, 0, NAN, 2)],
        [play(1, 0, 2, 2), play(1, 0, 4, 2)],
        [play(1, 0, 2, 2), play(None, 0, 2, 2)],
        [play(1, 5, 9, 2), play(2, 0, 4, 2)],
        [play(1, 0, 2, 2), play(1, 0, 2, 2)],
    ]
    plays = [
        row | {"period": period}
        for period, rows in enumerate(periods, 1)
        for row in rows
    ]
    assert_rows_equal(
        run("doubtful_period_ends", plays).drop("game_id"),
        [
            (1, None, 2, True, False, False, False),
            (2, 4, 2, False, True, False, False),
            (3, 2, 2, False, False, True, False),
            (4, 4, 2, False, False, False, True),
        ],
    )


def test_each_listed_game_has_one_status(run):
    landed = [play(1, 0, 0, 0, game_id=game_id(game)) for game in (1, 9)]
    feed = [raw(game, game_id=game_id(game)) for game in (1, 2, 3, 8)]
    status_df = run(
        "season_ingest_status", landed, feed, [listed(game_id(g)) for g in range(1, 7)]
    )
    expected = [(2020, "2019-20", 6, 1, 2, 3, 1), (2021, "2020-21", 0, 0, 0, 0, 0)]
    assert_rows_equal(status_df.filter("season IN (2020, 2021)"), expected)


def test_each_raw_value_is_null_blank_parsed_or_rejected(run):
    values = [None, " ", "", " 12.0 ", "NaN", "24 ft", "24 ft", "n/a", "n/a"]
    feed = [raw(feed_row, shotdistance=value) for feed_row, value in enumerate(values)]
    profile_df = run("feed_coercion_profile", feed=feed).filter(
        "column_name = 'shotdistance'"
    )
    assert_rows_equal(profile_df, [(2020, "shotdistance", 1, 2, 1, 5, "24 ft")])


def test_feed_health_counts_each_row_in_two_sliding_windows(run):
    slide = timedelta(minutes=15)
    feed = [raw(0), raw(900, clock="12:00", actiontype=FOUL), raw(1, logged_at=None)]
    assert_rows_equal(
        run("stream_feed_health", feed=feed),
        [
            (TIP_OFF - slide, 1, 1, 0, 0),
            (TIP_OFF, 2, 1, 1, 0.5),
            (TIP_OFF + slide, 1, 0, 1, 1),
        ],
    )


def test_scoreboard_uses_latest_play_with_both_scores(run):
    feed = [raw(10, scorehome="5"), raw(9, scorehome="7"), raw(11, scoreaway="")]
    feed += [raw(12, period="2", scorehome=""), raw(13, period="")]
    expected = [(2020, ONE, 1, 3, 10, 5, 0), (2020, ONE, 2, 1, None, None, None)]
    assert_rows_equal(run("stream_period_scoreboard", feed=feed), expected)


def test_corrected_score_is_forward_filled_despite_late_duplicate(run):
    first_play = {"actionid": 1, "actionnumber": "1"}
    feed = [
        raw(1),
        raw(2, scorehome="", scoreaway="1"),
        raw(3, **first_play, scorehome="3"),
    ]
    feed.append(raw(4, **first_play, logged_at=feed[0]["logged_at"]))
    expected = [(2020, ONE, 1, 1, 1, 3, 0), (2020, ONE, 2, 1, 2, 3, 1)]
    assert_rows_equal(run("stream_running_scores", feed=feed), expected)


def test_player_points_sum_valid_team_score_deltas(run):
    events = [
        (1, MADE_SHOT, 3),
        (0, FREE_THROW, 4),
        (1, FREE_THROW, 5),
        (2, MADE_SHOT, 70),
        (2, MADE_SHOT, 9),
        (2, MADE_SHOT, NAN),
        (2, REBOUND, 10),
        (2, FREE_THROW, None),
        (1, MADE_SHOT, 11),
        (1, TURNOVER, None),
        (1, FOUL, None),
    ]
    plays = [
        shot(
            action_number,
            0,
            0,
            0,
            person_id=person_id,
            action_type=action_type,
            score_home=score,
        )
        for action_number, (person_id, action_type, score) in enumerate(events)
    ]
    assert_rows_equal(
        run("player_box_scores", plays * 2).drop(
            "season", "game_id", "location", "player_name"
        ),
        [(1, 6, 0, 2, 2, 1, 0, 1, 1), (2, 0, 3, 3, 3, 1, 1, 0, 0)],
    )


def test_diff_reports_added_removed_and_changed_plays(run):
    feed_defaults = {
        "clock": "PT00M30.00S",
        "is_field_goal": 1,
        "location": "h",
        "shot_distance": NAN,
    }
    feed_defaults |= {**MADE, "score_home": 2, "score_away": 0}
    landed = [
        play(action_number, 0, 0, 0, **feed_defaults)
        for action_number in (1, 1, 2, 3, None)
    ]
    feed = [raw(1), raw(3, scorehome="3", description=""), raw(4), raw(5, game_id=TWO)]
    feed += [raw(6, actionnumber=""), raw(7, actionnumber="n/a", location="H")]
    assert_rows_equal(
        run("store_feed_diff", landed, feed).drop("season", "game_id", "period"),
        [
            (2, "removed", 1, 0, 0, []),
            (3, "changed", 1, 1, 0, ["score_home", "description"]),
            (4, "added", 0, 1, 0, []),
            (None, "changed", 1, 2, 1, ["location"]),
        ],
    )
