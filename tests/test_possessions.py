"""Tests for possessions, shot clocks and the early-shot audit on synthetic end-of-quarter plays."""

from collections import Counter

import pytest

from lateclock.catalog import JOBS
from lateclock.operators.hot_groups import MAX_GROUP_ROWS
from lateclock.operators.ordered import ROWS_PER_TASK_CONF
from lateclock.operators.possessions import possessions
from lateclock.plans.analysis.possessions import (
    audit_early_shots,
    true_possessions,
    two_for_one_payoff,
)
from lateclock.settings import FREE_THROW, MADE_SHOT, MISSED_SHOT, REBOUND, TURNOVER
from lateclock.sources.inputs import LANDED_PLAYS
from tests.builders import NAN, add_rows, make_df, play
from tests.support import (
    assert_rows_equal,
    max_task_shuffle_rows,
    to_row_tuples,
    settings,
)


def log(*events: tuple[float, str, str], **overrides) -> list[dict]:
    """Build sequentially numbered plays from (seconds remaining, side, action type) tuples."""
    return [
        play(number, seconds, 0, 0, location=side, action_type=action, **overrides)
        for number, (seconds, side, action) in enumerate(events)
    ]


def alternating_baskets(*seconds: float) -> list[tuple[float, str, str]]:
    """Return made-shot events that alternate between teams, starting with the away team."""
    return [(time, "vh"[i % 2], MADE_SHOT) for i, time in enumerate(seconds)]


def test_possession_continues_through_offensive_rebounds_and_free_throws(spark):
    plays = log(
        (705, "h", MISSED_SHOT),
        (703, "h", REBOUND),
        (695, "h", MADE_SHOT),
        (695, "v", "Foul"),
        (695, "h", FREE_THROW),
        (680, " V", "missed shot"),
        (678, "h", REBOUND),
        (670, "h", TURNOVER),
    )
    result = possessions(make_df(spark, LANDED_PLAYS, plays * 2))
    assert_rows_equal(
        result.drop("game_id", "period", "season", "lead"),
        [
            (1, "h", 720, True, 705, 9, False, 695, FREE_THROW, 2),
            (2, "v", 695, True, 680, 9, False, 680, MISSED_SHOT, 1),
            (3, "h", 678, False, None, None, False, 670, TURNOVER, 0),
        ],
    )


def test_plays_without_valid_clock_still_change_possession(spark):
    plays = log(
        (705, "h", MISSED_SHOT),
        (NAN, "v", REBOUND),
        (-1, "v", MADE_SHOT),
        (670, "h", MADE_SHOT),
    )
    result = possessions(make_df(spark, LANDED_PLAYS, plays))
    assert_rows_equal(
        result[
            "possession_no", "location", "gained_at", "attempt_at", "attempt_shot_clock"
        ],
        [(1, "h", 720, 705, 9), (2, "v", None, None, None), (3, "h", None, 670, None)],
    )


def test_shot_clock_overrun_is_flagged(spark):
    result = possessions(
        make_df(spark, LANDED_PLAYS, log(*alternating_baskets(696, 666)))
    )
    assert_rows_equal(
        result["attempt_shot_clock", "shot_clock_overrun"], [(0, False), (-6, True)]
    )


def test_splitting_hot_periods_preserves_possessions(spark, odd_dir):
    expected = to_row_tuples(true_possessions(spark, odd_dir))
    with settings(spark, {MAX_GROUP_ROWS: 12}):
        assert_rows_equal(true_possessions(spark, odd_dir), expected)


def test_audit_classifies_home_team_two_for_one_outcomes(spark):
    cases = {
        ("last shot", "completed"): alternating_baskets(42, 33, 12, 2),
        ("only a heave in reply", "completed"): alternating_baskets(42, 33, 12, 2, 0),
        ("opponent shoots last", "denied"): alternating_baskets(42, 33, 26, 15, 1),
        ("opponent keeps the ball", "denied"): [
            *alternating_baskets(42, 33),
            (12, "v", MISSED_SHOT),
            (10, "v", REBOUND),
            (1, "v", MADE_SHOT),
        ],
        ("even before the window", "completed"): alternating_baskets(50, 41, 20, 2),
        ("shoots at an unknown time", "unclocked"): alternating_baskets(42, NAN, 12),
        ("waits", "not_sought"): alternating_baskets(42, 21, 1),
        ("in the window by chance", "not_sought"): alternating_baskets(51, 29, 9, 1),
        ("loses the ball", "no_shot"): [
            *alternating_baskets(42),
            (35, "h", TURNOVER),
            (14, "v", MADE_SHOT),
        ],
        ("gets the ball too late", "no_chance"): alternating_baskets(25, 3),
    }
    plays = [
        row for (name, _), events in cases.items() for row in log(*events, game_id=name)
    ]
    audit = audit_early_shots(possessions(make_df(spark, LANDED_PLAYS, plays)))
    assert_rows_equal(audit.filter("location = 'h'")["game_id", "finding"], cases)


def test_payoff_is_measured_from_possession_start_to_period_end(spark, data_dir):
    def build_plays(game: str, *seconds: float) -> list[dict]:
        return [
            row
            | {"score_home_ff": 2 * ((i + 1) // 2), "score_away_ff": 2 * (i // 2 + 1)}
            for i, row in enumerate(log(*alternating_baskets(*seconds), game_id=game))
        ]

    nan_score_plays = [
        row | {"score_home_ff": NAN} for row in build_plays("no score", 42, 20, 1)
    ]
    plays = (
        build_plays("early", 42, 29, 12, 2)
        + build_plays("waits", 42, 27.9, 1)
        + nan_score_plays
    )
    plays += build_plays("unhurried", 51, 28, 9) + build_plays("even earlier", 51, 39)
    add_rows(data_dir, LANDED_PLAYS, plays)
    assert_rows_equal(
        two_for_one_payoff(spark, data_dir),
        [
            ("early", 1, 0, 1, 2, None),
            ("waited", 2, 1, 0, 0, None),
            ("unhurried_in_window", 1, 0, 0, 0, None),
            ("before_window", 1, 0, 0, 2, None),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "true_possessions",
        "deliberate_early_shot_audit",
        "two_for_one_payoff",
        "possession_spells",
    ],
)
def test_rows_per_task_stay_bounded_on_large_input(spark, data_dir, name):
    quarter = alternating_baskets(*range(700, 0, -14))
    add_rows(
        data_dir,
        LANDED_PLAYS,
        (p for g in range(400) for p in log(*quarter, game_id=str(g))),
    )
    expected = to_row_tuples(JOBS[name](spark, data_dir))
    with settings(
        spark, {ROWS_PER_TASK_CONF: 1_000, "spark.sql.shuffle.partitions": 2}
    ):
        max_rows = max_task_shuffle_rows(
            spark, lambda: assert_rows_equal(JOBS[name](spark, data_dir), expected)
        )
    assert max_rows < 2_000


def test_each_audit_stage_implies_previous_stage(spark, data_root):
    audit = audit_early_shots(
        true_possessions(spark, str(data_root / "sf0.01"))
    ).collect()
    assert len({(row.game_id, row.period, row.location) for row in audit}) == len(audit)
    assert all(row.had_chance >= row.sought >= row.completed for row in audit)
    assert all(row.attempt_at >= 28 for row in audit if row.sought)
    assert all(row.attempt_at < 28 for row in audit if row.choice == "waited")
    payoff = two_for_one_payoff(spark, str(data_root / "sf0.01"))["choice", "n_chances"]
    assert_rows_equal(
        payoff, Counter(row.choice for row in audit if row.had_chance).items()
    )
    assert {"no_chance", "not_sought", "denied", "completed"} <= {
        row.finding for row in audit
    }
