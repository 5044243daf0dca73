"""Tests for models against dense reference solutions, held-out seasons and synthetic effects."""

import json
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest

from lateclock.operators.sql import HOME_MARGINS, IS_SHOT, LATE_SHOTS, PLAYS
from lateclock.plans.models import adjustment, bootstrap, situations, win_probability
from lateclock.plans.models.shot_quality import shot_quality_model
from lateclock.plans.models.win_probability import (
    WinProbabilityModel,
    late_shot_win_value,
    win_probability_model,
)
from lateclock.settings import MADE_SHOT, MISSED_SHOT, PATIENT_BUCKET, WINDOW_BUCKET
from lateclock.sources.inputs import GAME_LISTING, LANDED_PLAYS
from tests import odd_tables
from tests.builders import add_rows, make_df, game_id, listed, play, shot
from tests.support import assert_matches_sql, assert_rows_equal, to_row_tuples, run_sql


def load_late_shots(data_dir: str) -> pd.DataFrame:
    shots = run_sql(f"WITH {LATE_SHOTS} FROM late", data_dir).to_pandas()
    return shots.assign(at_home=shots.location == "h", in_fourth=shots.period == 4)


def design_matrix(*features: pd.Series) -> np.ndarray:
    return np.column_stack([np.ones(len(features[0])), *features]).astype(float)


def penalties(x: np.ndarray, strength: float) -> np.ndarray:
    """Return a uniform L2 penalty matrix that leaves the intercept (first column) unpenalized."""
    return np.diag([0.0] + [strength] * (x.shape[1] - 1))


def held_out(output_dir: str) -> dict:
    return json.loads(Path(output_dir, "held_out.json").read_text())


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd_dir, sample_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir


def test_net_regression_matches_closed_form_ridge(spark, tables):
    shots = load_late_shots(tables).dropna(subset="shot_distance")
    x = design_matrix(
        shots.early, shots.at_home, shots.in_fourth, shots.lead, shots.shot_distance
    )
    coefs = np.linalg.solve(x.T @ x + penalties(x, 1), x.T @ shots.net)
    terms = ["intercept", "is_window", "is_home", "is_fourth", "lead", "distance"]
    expected = [
        (term, value, len(shots)) for term, value in zip(terms, coefs, strict=True)
    ]
    assert_rows_equal(adjustment.net_regression(spark, tables), expected)


def test_shooter_effects_match_closed_form_ridge(spark, tables):
    shots = load_late_shots(tables).dropna(subset=["person_id", "team_id"])
    indicators = {("gap", None): shots.early}
    for entity in ("person", "team"):
        ids = shots[f"{entity}_id"]
        indicators |= {
            (entity, int(entity_id)): ids == entity_id for entity_id in ids.unique()
        }
    x = design_matrix(*indicators.values())
    coefs = np.linalg.solve(x.T @ x + penalties(x, 10), x.T @ shots.net)
    terms = zip([("base", None), *indicators], x.sum(axis=0), coefs, strict=True)
    expected = [(*term, n_shots, value) for term, n_shots, value in terms]
    assert_rows_equal(
        adjustment.shooter_adjusted_gap(spark, tables), expected, tolerance=1e-7
    )


def test_propensity_weights_match_reference_logistic_regression(spark, tables):
    shots = load_late_shots(tables)
    x = design_matrix(
        shots.at_home, shots.in_fourth, shots.lead / 10, (shots.season - 2018) / 10
    )
    coefs = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ coefs))
        gradient = x.T @ (p - shots.early) + penalties(x, 1) @ coefs
        coefs -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalties(x, 1), gradient)
    shots = shots.assign(p=p, weight=1 / np.where(shots.early, p, 1 - p))
    expected = [
        (
            bucket,
            len(pdf),
            pdf.p.mean(),
            pdf.weight.sum(),
            np.average(pdf.net, weights=pdf.weight),
        )
        for bucket, pdf in shots.groupby("shot_bucket")
    ]
    assert_rows_equal(
        adjustment.propensity_weighted_gap(spark, tables), expected, tolerance=1e-7
    )


def test_gap_estimates_are_empty_with_single_bucket(spark, data_dir):
    add_rows(data_dir, LANDED_PLAYS, [shot(1, 30, 0, 0), shot(2, 29, 2, 0)])
    assert adjustment.propensity_weighted_gap(spark, data_dir).isEmpty()
    assert bootstrap.bootstrap_gap_interval(spark, data_dir).isEmpty()


def test_bootstrap_interval_approximates_cluster_robust_normal_interval(
    spark, sample_dir
):
    shots = load_late_shots(sample_dir)
    buckets = shots.groupby("early").net
    influence = (shots.net - buckets.transform("mean")) / buckets.transform("size")
    per_game = influence.where(shots.early, -influence).groupby(shots.game_id).sum()
    gap = buckets.mean()[True] - buckets.mean()[False]
    se = np.linalg.norm(per_game)

    interval = bootstrap.bootstrap_gap_interval(spark, sample_dir).first()
    assert interval[:2] == pytest.approx((len(per_game), gap))
    assert interval[2:] == pytest.approx(
        (gap - 1.96 * se, gap + 1.96 * se), abs=0.6 * se
    )


def test_blockwise_resampling_is_equivalent_to_sampling_all_games(spark):
    profiles = spark.range(100).selectExpr(
        "1 + id % 2 * 2 AS n_games",
        "1d AS window_shots",
        "double(id) AS window_points",
        "0d AS patient_shots",
        "0d AS patient_points",
    )
    game_points = np.repeat(np.arange(100), [1, 3] * 50)

    def collect_resample_totals(df) -> np.ndarray:
        partials = bootstrap.resample_games(
            df, n_resamples=2000, seed=3, kinds_per_block=15
        )
        sums = partials.groupBy("resample").sum("window_shots", "window_points")
        return np.array(sorted(sums.collect()))

    _, sample_sizes, points = collect_resample_totals(profiles).T
    assert set(sample_sizes) == {len(game_points)}
    assert points.mean() == pytest.approx(game_points.sum(), rel=0.003)
    assert points.std() == pytest.approx(
        game_points.std() * len(game_points) ** 0.5, rel=0.05
    )
    assert (collect_resample_totals(profiles.repartition(3))[:, 2] == points).all()


def test_shot_quality_beats_constant_baseline_on_held_out_seasons(
    spark, sample_dir, output
):
    shots = shot_quality_model(spark, sample_dir, output).toPandas()
    query = f"""
        SELECT avg((action_type = 'Made Shot')::INT) FROM landed_plays
        WHERE {IS_SHOT} AND season <= 2021"""
    ((make_rate,),) = to_row_tuples(run_sql(query, sample_dir))
    loss, baseline_loss = (
        -np.log(np.where(shots.made, p, 1 - p)).mean()
        for p in (shots.p_make, make_rate)
    )
    assert loss < 0.99 * baseline_loss
    metrics = held_out(output)
    assert (metrics["model"], metrics["constant_baseline"]) == pytest.approx(
        (loss, baseline_loss)
    )


def test_shot_quality_scores_edge_cases_without_label_leakage(spark, odd_dir, data_dir):
    predicted = shot_quality_model(spark, odd_dir)
    query = f"""
        WITH {PLAYS}
        SELECT game_id, period, action_number, shot_distance, action_type = 'Made Shot' AS made
        FROM plays WHERE {IS_SHOT} AND season > 2021"""
    valid_predictions = predicted.where("0 < p_make AND p_make < 1")
    assert_matches_sql(valid_predictions.drop("p_make"), query, odd_dir)

    def relabel_held_out_miss(row: dict) -> dict:
        is_held_out_miss = row["season"] > 2021 and row["action_type"] == MISSED_SHOT
        return row | {"action_type": MADE_SHOT} if is_held_out_miss else row

    add_rows(
        data_dir, LANDED_PLAYS, map(relabel_held_out_miss, odd_tables.landed_plays())
    )
    rescored = shot_quality_model(spark, data_dir)
    assert_rows_equal(
        rescored.drop("made"), to_row_tuples(predicted.drop("made")), tolerance=1e-6
    )


def test_win_probability_beats_baseline_and_is_monotonic_in_lead(
    spark, sample_dir, output
):
    states = win_probability_model(spark, sample_dir, output).toPandas()
    brier_score = ((states.p_home_win - states.home_won) ** 2).mean()
    assert brier_score == pytest.approx(held_out(output)["model"])
    assert brier_score < 0.9 * held_out(output)["constant_baseline"]
    by_game_clock = states.sort_values("home_lead").groupby(
        ["period", "seconds_remaining"]
    )
    assert by_game_clock.p_home_win.diff().min() >= 0


def test_win_probability_scores_each_held_out_state_once(spark, odd_dir):
    query = f"""
        WITH {PLAYS}, {HOME_MARGINS}
        SELECT DISTINCT season, game_id, period, seconds_remaining,
            score_home_ff - score_away_ff AS home_lead, home_margin > 0 AS home_won
        FROM plays JOIN home_margins USING (game_id)
        WHERE season > 2021 AND period BETWEEN 1 AND 4
            AND seconds_remaining + home_lead IS NOT NULL"""
    states = win_probability_model(spark, odd_dir).where("p_home_win BETWEEN 0 AND 1")
    assert_matches_sql(states.drop("p_home_win"), query, odd_dir)


def test_same_points_shift_win_probability_more_in_fourth_quarter(spark, data_dir):
    plays, listing = [], []
    for game, margin in enumerate([-9, -6, -3, 3, 6, 9] * 5):
        listing.append(listed(game_id(game), location="h", plus_minus=margin))
        for period in (1, 4):
            keys = {"game_id": game_id(game), "period": period}
            plays.append(shot(1, 30 if margin > 0 else 10, 50, 50, **keys))
            plays.append(play(2, 0, 50 + margin, 50, **keys))
    add_rows(data_dir, LANDED_PLAYS, plays)
    add_rows(data_dir, GAME_LISTING, listing)
    values = late_shot_win_value(spark, data_dir).collect()
    gain = {(row.period, row.shot_bucket): row.mean_win_chance_gain for row in values}
    assert (
        gain[4, PATIENT_BUCKET]
        < gain[1, PATIENT_BUCKET]
        < 0
        < gain[1, WINDOW_BUCKET]
        < gain[4, WINDOW_BUCKET]
    )


def test_win_value_uses_actual_outcome_at_end_of_regulation(
    spark, data_dir, monkeypatch
):
    """Every shot is taken with the score tied, where the stub model's win probability is 0.5."""
    model = WinProbabilityModel(intercept=0, safety=0.5, home_court=0, win_rate=0.5)
    monkeypatch.setattr(win_probability, "fit_win_probability", lambda _: model)
    cases = [(4, 30, "h", 1), (4, 10, "v", 1), (4, 10, "h", 0), (3, 30, "h", 7)]
    plays = []
    for game, (period, seconds, side, margin) in enumerate(cases):
        keys = {"game_id": game_id(game), "period": period}
        plays += [
            shot(1, seconds, 0, 0, location=side, **keys),
            play(2, 0, margin, 0, **keys),
        ]
    add_rows(data_dir, LANDED_PLAYS, plays)
    add_rows(data_dir, GAME_LISTING, [])
    assert_rows_equal(
        late_shot_win_value(spark, data_dir)[
            "period", "shot_bucket", "mean_win_chance_gain"
        ],
        [
            (4, WINDOW_BUCKET, 0.5),
            (4, PATIENT_BUCKET, -0.25),
            (3, WINDOW_BUCKET, 1 / (1 + np.exp(-1)) - 0.5),
        ],
    )


def test_matchups_are_classified_from_previous_season(spark):
    listing = [
        listed(
            game_id(year),
            year,
            team_id=team,
            opponent_id=3 - team,
            plus_minus=margin * sign,
        )
        for year, margin in [(2019, 20), (2020, -30)]
        for team, sign in [(1, 1), (2, -1)]
    ]
    assert_rows_equal(
        situations.classify_matchups(make_df(spark, GAME_LISTING, listing)),
        [(game_id(2020), 1, "favorite"), (game_id(2020), 2, "underdog")],
    )


def test_recovers_synthetic_effect_for_each_team(spark, data_dir, output):
    rng = Random(0)
    plays = []
    true_effects = {1: 2, 2: -2}
    cases = product(range(200), (2020, 2023), true_effects, (30, 10))
    for game, (_, season, team, seconds) in enumerate(cases):
        swing = rng.randint(-2, 2) + (true_effects[team] if seconds == 30 else 0)
        home = rng.choice((40, 50, 60))
        keys = {"game_id": game_id(game), "season": season}
        plays += [
            play(1, 45, home, 50, **keys),
            shot(2, seconds, home, 50, team_id=team, **keys),
            play(3, 0, home + swing, 50, **keys),
        ]
    add_rows(data_dir, LANDED_PLAYS, plays)
    add_rows(data_dir, GAME_LISTING, odd_tables.game_listing())

    result = situations.situational_window_effect(spark, data_dir, output).collect()
    assert {(row.team_id, row.recommendation) for row in result} == {
        (1, "early"),
        (2, "patient"),
    }
    assert all(
        abs(row.early_effect - true_effects[row.team_id]) < 0.4 for row in result
    )
    assert all(row.is_clear and row.basis == "situation" for row in result)
    assert held_out(output)["model"] < 0.8 * held_out(output)["constant_baseline"]


def test_recommendations_fall_back_to_pooled_estimate_on_pure_noise(spark):
    rng = Random(0)
    groups = product(
        range(30), ("behind", "ahead"), ("even",), (WINDOW_BUCKET, PATIENT_BUCKET)
    )
    rows = [
        (*group, 1, float(rng.randint(-3, 3))) for group in groups for _ in range(30)
    ]
    columns = [*situations.SITUATION_COLUMNS, "shot_bucket", "fga_count", "swing"]
    result = situations.recommend_shot_timing(
        spark.createDataFrame(rows, columns)
    ).toPandas()
    assert result.own_effect.std() < result.raw_gap.std() / 5
    assert set(result.basis) == {"pooled"} and not result.is_clear.any()
    assert list(result.early_effect) == pytest.approx([result.raw_gap.mean()] * 60)


def test_large_swing_is_not_clipped(spark, data_dir):
    plays = [play(1, 45, 0, 0), shot(2, 30, 25, 0), shot(3, 10, 25, 0)]
    add_rows(data_dir, LANDED_PLAYS, plays)
    add_rows(data_dir, GAME_LISTING, [])
    result = situations.situational_window_effect(spark, data_dir)
    assert_rows_equal(result["basis", "early_effect"].distinct(), [("pooled", 25)])
