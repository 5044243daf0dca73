"""DuckDB SQL reference queries for the models with a closed-form or fixed-point solution."""

from lateclock.operators.sql import LAST_PLAY_FIRST, LISTING, USABLE_SHOTS

# Each iteration scales the error by 0.9, so it is negligible after 250 iterations.
TEAM_STRENGTH_RATINGS = f"""
WITH RECURSIVE {LISTING},
results AS MATERIALIZED (
    SELECT season_label, team_id, opponent_id, max(plus_minus) AS margin
    FROM listing
    WHERE team_id IS NOT NULL AND opponent_id IS NOT NULL AND plus_minus IS NOT NULL
    GROUP BY season_label, game_id, team_id, opponent_id
),
passes AS (
    SELECT 0 AS pass, season_label, team_id, count(*) AS n_results, avg(margin) AS mean_margin,
        0::DOUBLE AS schedule_strength, avg(margin) AS rating
    FROM results GROUP BY season_label, team_id
    UNION ALL
    SELECT own.pass + 1, own.season_label, own.team_id, own.n_results, own.mean_margin,
        avg(coalesce(other.rating, 0)), own.mean_margin + 0.9 * avg(coalesce(other.rating, 0))
    FROM passes own
    JOIN results r ON r.season_label = own.season_label AND r.team_id = own.team_id
    LEFT JOIN passes other ON other.season_label = r.season_label AND other.team_id = r.opponent_id
    WHERE own.pass < 250
    GROUP BY own.pass, own.season_label, own.team_id, own.n_results, own.mean_margin
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 250
"""

# A chain has at most 61 transitions, so every state value converges within 61 iterations.
CLOCK_STATE_VALUES = f"""
WITH RECURSIVE {USABLE_SHOTS},
kept AS (
    SELECT *, floor(seconds_remaining)::INT AS clock_second
    FROM usable
    WHERE floor(seconds_remaining) BETWEEN 0 AND 60
    QUALIFY row_number() OVER (
        PARTITION BY game_id, period, clock_second ORDER BY {LAST_PLAY_FIRST}, location DESC
    ) = 1
),
steps AS MATERIALIZED (
    SELECT clock_second, lag(clock_second) OVER down AS next_second,
        if(lag(location) OVER down = location, 1, -1) AS sign,
        if(location = 'h', 1, -1) * coalesce(
            lag(score_home_ff - score_away_ff) OVER down, end_home - end_away
        ) - lead AS gain
    FROM kept
    WINDOW down AS (PARTITION BY game_id, period ORDER BY clock_second)
),
passes AS (
    SELECT 0 AS pass, clock_second, count(*) AS n_shots, 0::DOUBLE AS state_value
    FROM steps GROUP BY clock_second
    UNION ALL
    SELECT own.pass + 1, own.clock_second, count(*),
        avg(gain + sign * coalesce(successor.state_value, 0))
    FROM passes own
    JOIN steps ON steps.clock_second = own.clock_second
    LEFT JOIN passes successor ON successor.clock_second = steps.next_second
    WHERE own.pass < 61
    GROUP BY own.pass, own.clock_second
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 61
"""
