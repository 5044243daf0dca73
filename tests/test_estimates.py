"""Test that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from lateclock.operators.sql import IS_SHOT, USABLE_SHOTS
from lateclock.plans.analysis import estimates
from lateclock.schemas import GAME_KEY
from lateclock.sources.inputs import LANDED_PLAYS
from tests.builders import make_df, game_id, play
from tests.support import to_row_tuples, run_sql


@pytest.fixture(params=["odd", "sample"])
def tables(request, odd_dir, data_root) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tables):
    query = f"""
        WITH {USABLE_SHOTS}
        SELECT floor(seconds_remaining / 60), list(net) FROM usable GROUP BY ALL"""
    nets_by_minute = dict(to_row_tuples(run_sql(query, tables)))
    for minute, count, *quantiles in estimates.net_quantiles_approx(
        spark, tables
    ).collect():
        nets = nets_by_minute.pop(minute)
        assert count == len(nets) and quantiles == sorted(quantiles)
        for percentile, value in zip(estimates.PERCENTILES, quantiles, strict=True):
            n_below = sum(net < value for net in nets)
            max_rank = sum(net <= value for net in nets)
            tolerance = 0.01 * count + 1
            assert (
                n_below < max_rank
                and n_below + 1 - tolerance
                <= percentile / 100 * count
                <= max_rank + tolerance
            )
    assert not nets_by_minute


def test_distinct_counts_are_within_five_percent(spark, tables):
    query = """
        SELECT season, count(*), count(DISTINCT game_id), count(DISTINCT nullif(person_id, 0)),
            count(DISTINCT game_id || '/' || period || '/' || action_number)
        FROM landed_plays GROUP BY ROLLUP (season)"""
    exact_counts = {
        season: counts for season, *counts in to_row_tuples(run_sql(query, tables))
    }
    for season, n_rows, *approx_counts in estimates.distinct_coverage_approx(
        spark, tables
    ).collect():
        expected_n_rows, *counts = exact_counts.pop(season)
        assert n_rows == expected_n_rows and approx_counts == pytest.approx(
            counts, rel=0.05, abs=2
        )
    assert not exact_counts


def test_finds_all_frequent_shooters(spark, tables):
    query = f"SELECT person_id FROM landed_plays WHERE {IS_SHOT} AND person_id <> 0"
    exact_counts = Counter(run_sql(query, tables)[0].to_pylist())
    total = exact_counts.total()
    shooters = estimates.frequent_shooters_approx(spark, tables).collect()
    assert {
        person_id for person_id, n in exact_counts.items() if n >= 0.005 * total
    } <= {r[0] for r in shooters}
    for person_id, n_shots, total_shots in shooters:
        assert total_shots == total and exact_counts[person_id] >= 0.004 * total
        assert abs(n_shots - exact_counts[person_id]) <= 0.001 * total


def test_sampling_depends_on_seed_not_row_order_or_count(spark, hot_groups):
    def sample_game_ids(plays: list[dict], seed: int) -> set[str]:
        games_df = estimates.sample_games(
            make_df(spark, LANDED_PLAYS, plays), one_in=10, seed=seed
        )
        return {row.game_id for row in games_df.collect()}

    plays = [play(1, 0, 0, 0, game_id=game_id(game)) for game in range(95)]
    sampled_ids = sample_game_ids(plays, seed=1)
    assert len(sampled_ids) == 10
    assert (
        sample_game_ids(plays[::-1] + plays[:40] * 5, seed=1)
        == sampled_ids
        != sample_game_ids(plays, seed=2)
    )
