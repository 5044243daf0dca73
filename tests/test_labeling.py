"""Tests for period-end scores, late-shot labeling and summary statistics."""

import statistics
from random import Random

import pytest
from pyspark.sql.functions import col, lit, translate

from lateclock.operators.labeling import (
    late_shots,
    late_shots_with_prior_lead,
    period_ends,
)
from lateclock.operators.shot_counts import late_shot_counts
from lateclock.operators.summary import TALLY, summarize
from lateclock.settings import PATIENT_BUCKET, WINDOW_BUCKET, ClockRules
from lateclock.sources.inputs import LANDED_PLAYS
from tests.builders import GAME_ID, NAN, make_df, play, shot
from tests.odd_tables import GAMES, landed_plays
from tests.support import assert_rows_equal, to_row_tuples

LABEL_COLUMNS = (
    "game_id",
    "period",
    "action_number",
    "shot_bucket",
    "lead",
    "end_lead",
    "net",
)


def test_period_end_score_comes_from_last_play(spark):
    plays = [
        *(play(9, 0, 10, away, period=1) for away in (8, 9, None)),
        *(
            play(number, 0, home, home, period=2)
            for number, home in [(None, 99), (3, 20)]
        ),
        *(play(number, 0, home, 30, period=3) for number, home in [(1, 30), (2, NAN)]),
        *(play(5, 0, home, 40, period=4) for home in (NAN, 41)),
        play(50, 0, 77, 77, period=None),
    ]
    assert_rows_equal(
        period_ends(make_df(spark, LANDED_PLAYS, plays)),
        [
            (GAME_ID, 1, 9, 10, 9, 3),
            (GAME_ID, 2, 3, 20, 20, 2),
            (GAME_ID, 3, 2, None, 30, 2),
            (GAME_ID, 4, 5, 41, 40, 2),
        ],
    )


def test_period_ends_ranks_extreme_action_numbers_and_scores_exactly(spark):
    rng = Random(0)
    numbers = [None, -(2**63), -1, 0, 1, 2**31 - 2, 2**31 - 1, 2**63 - 1]
    scores = [None, -1.0, 0.0, 0.5, 1.0, 65534.0, 65535.0, 1e300]
    periods = [
        [
            (rng.choice(numbers), rng.choice(scores), rng.choice(scores))
            for _ in range(3)
        ]
        for _ in range(2000)
    ]
    plays = [
        play(number, 0, home, away, period=period)
        for period, states in enumerate(periods)
        for number, home, away in states
    ]
    expected = [
        (
            GAME_ID,
            period,
            *max(states, key=lambda state: [(x is not None, x) for x in state]),
            3,
        )
        for period, states in enumerate(periods)
    ]
    assert_rows_equal(period_ends(make_df(spark, LANDED_PLAYS, plays)), expected)


def test_net_is_relative_to_shooting_team(spark):
    plays = [shot(1, 30, 10, 8), shot(2, 10, 10, 11, location="v"), play(3, 0, 15, 11)]
    assert_rows_equal(
        late_shots(make_df(spark, LANDED_PLAYS, plays)).select(*LABEL_COLUMNS),
        [
            (GAME_ID, 1, 1, WINDOW_BUCKET, 2, 4, 2),
            (GAME_ID, 1, 2, PATIENT_BUCKET, 1, -4, -5),
        ],
    )


def test_late_shots_drops_invalid_shots_and_keeps_duplicates(spark):
    plays = [
        *[shot(1, 30, 2, 0)] * 2,
        shot(2, 30, 2, 0, is_field_goal=0),
        shot(3, 30, 2, 0, action_type="made shot"),
        shot(4, 30, 2, 0, location="H"),
        shot(5, 30, NAN, 0),
        shot(6, NAN, 2, 0),
        shot(7, 30, 2, 0, period=5),
        shot(8, 30, 2, 0, period=None),
        shot(9, 30, 2, 0, period=2),
        play(10, 0, None, None, period=2),
    ]
    plays = make_df(spark, LANDED_PLAYS, plays)
    assert_rows_equal(late_shots(plays).select("action_number"), [(1,), (1,)])
    with_overtime = late_shots(plays, ClockRules(regulation_only=False))
    assert_rows_equal(with_overtime.select("action_number"), [(1,), (1,), (7,)])


def test_heave_filter_is_skipped_without_distance_column(spark):
    plays = make_df(spark, LANDED_PLAYS, [shot(1, 1, 0, 0, shot_distance=80)])
    assert late_shots(plays).isEmpty()
    assert late_shots(plays.drop("shot_distance")).count() == 1


def test_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="score_home_ff, location"):
        late_shots(make_df(spark, LANDED_PLAYS, []).drop("location", "score_home_ff"))


def test_prior_lead_excludes_points_from_current_shot(spark):
    plays = [
        shot(1, 35, 4, 4),
        play(1, 35, 5, 4),
        shot(7, 30, 8, 4),
        shot(None, 9, 8, 4),
    ]
    shots = late_shots_with_prior_lead(make_df(spark, LANDED_PLAYS, plays))
    assert_rows_equal(shots.select("action_number", "prior_lead", "lead"), [(7, 1, 4)])


def test_labels_are_invariant_to_swapping_home_and_away(spark):
    # Ties on action number are broken by home score first, so action numbers must be unique here.
    renumbered = (
        row | {"action_number": index} for index, row in enumerate(landed_plays())
    )
    plays = make_df(spark, LANDED_PLAYS, renumbered)
    swapped = plays.withColumns(
        {
            "location": translate("location", "hv", "vh"),
            "score_home_ff": col("score_away_ff"),
            "score_away_ff": col("score_home_ff"),
        }
    )
    expected = to_row_tuples(late_shots(plays).select(*LABEL_COLUMNS))
    assert len(expected) > 200
    assert_rows_equal(
        late_shots(swapped.repartition(5)).select(*LABEL_COLUMNS), expected
    )


def test_labels_are_independent_of_other_games(spark, odd_dir):
    plays = LANDED_PLAYS.read(spark, odd_dir)
    all_labels = to_row_tuples(late_shots(plays).select(*LABEL_COLUMNS))
    for _, game in GAMES[1:4]:
        game_labels = late_shots(plays.filter(col("game_id") == game)).select(
            *LABEL_COLUMNS
        )
        assert_rows_equal(game_labels, [row for row in all_labels if row[0] == game])


def test_late_shot_counts_match_aggregated_late_shots(spark, odd_dir):
    plays = LANDED_PLAYS.read(spark, odd_dir)
    plays = plays.union(plays.withColumn("game_id", lit(None)))
    keys = ["game_id", "period", "location", "lead", "shot_bucket", "team_id", "net"]
    expected = to_row_tuples(late_shots(plays).groupBy(keys).count())
    assert_rows_equal(
        late_shot_counts(plays, by=["team_id"]).select(*keys, "fga_count"), expected
    )


def test_summarize_matches_statistics_module(spark):
    rng = Random(0)
    nets = {
        str(n): [float(rng.randrange(-6, 7)) for _ in range(n)] for n in range(1, 30)
    }
    nets |= {"pair": [-1.0, 0.0], "far from zero": [1e9 + 1, 1e9 + 2, 1e9 + 6]}
    rows = [(name, net, 1) for name, values in nets.items() for net in values]
    shots = spark.createDataFrame(rows, TALLY)
    for lower_median, median in [
        (False, statistics.median),
        (True, statistics.median_low),
    ]:
        expected = [
            (
                name,
                len(values),
                statistics.mean(values),
                statistics.pstdev(values),
                median(values),
            )
            for name, values in nets.items()
        ]
        assert_rows_equal(summarize(shots, lower_median=lower_median), expected)
