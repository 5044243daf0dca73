"""DuckDB SQL reference queries for the analysis jobs."""

from lateclock.operators.sql import (
    BUCKET_COUNTS,
    ENDS,
    GAP,
    HOME_MARGINS,
    IS_SHOT,
    LANDED,
    LAST_PLAY_FIRST,
    LATE,
    LATE_SHOTS,
    LISTING,
    NET_SUMMARY,
    PLAYS,
    USABLE_SHOTS,
    bucket,
    usable_shots,
)

PERIOD_END_SCORES = f"""
WITH {PLAYS}, {ENDS}
SELECT ends.*, count(*) AS n_plays FROM ends JOIN plays USING (game_id, period) GROUP BY ALL
"""

PLAYS_WITH_PERIOD_END = f"""
WITH {PLAYS}, {ENDS}
SELECT game_id, season, period, action_number, action_type, description, seconds_remaining,
    score_home_ff, score_away_ff, end_home, end_away
FROM plays JOIN ends USING (game_id, period)
WHERE period <= 4
"""

LEAD_AT_CLOCK_MARKS = f"""
WITH {PLAYS}, {ENDS},
marks AS (SELECT game_id, period, unnest([60, 38, 28, 3, 0]) AS clock_mark FROM ends)
SELECT m.*, seconds_remaining AS as_of_seconds, score_home_ff - score_away_ff AS home_lead
FROM marks m LEFT JOIN plays p
    ON p.game_id = m.game_id AND p.period = m.period AND seconds_remaining >= clock_mark
    AND score_home_ff + score_away_ff IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY m.game_id, m.period, clock_mark ORDER BY seconds_remaining, {LAST_PLAY_FIRST}
) = 1
"""

PERIOD_LINE_SCORES = f"""
WITH {PLAYS}, {ENDS},
scores AS (
    SELECT game_id, period, unnest(['h', 'v']) AS location, unnest([end_home, end_away]) AS score
    FROM (SELECT DISTINCT game_id FROM plays) LEFT JOIN ends USING (game_id)
)
SELECT game_id, location,
    max(score) FILTER (period = 1) AS q1,
    max(score) FILTER (period = 2) - max(score) FILTER (period = 1) AS q2,
    max(score) FILTER (period = 3) - max(score) FILTER (period = 2) AS q3,
    max(score) FILTER (period = 4) - max(score) FILTER (period = 3) AS q4,
    last(score ORDER BY period) FILTER (period > 4) - max(score) FILTER (period = 4) AS overtime
FROM scores
GROUP BY ALL
"""

SHOT_FILTER_FUNNEL = f"""
WITH {PLAYS}, {ENDS}
SELECT season,
    CASE
        WHEN period IS NULL OR period > 4 THEN 'not_regulation'
        WHEN is_field_goal <> 1 THEN 'not_field_goal'
        WHEN coalesce(action_type, '') NOT IN ('Made Shot', 'Missed Shot') THEN 'other_action'
        WHEN seconds_remaining IS NULL THEN 'no_clock'
        WHEN coalesce(location, '') NOT IN ('h', 'v') THEN 'no_side'
        WHEN score_home_ff + score_away_ff IS NULL THEN 'no_running_score'
        WHEN end_home + end_away IS NULL THEN 'no_end_score'
        WHEN seconds_remaining NOT BETWEEN 0 AND 38 THEN 'outside_clock'
        WHEN seconds_remaining >= 28 THEN 'two_for_one_window'
        WHEN seconds_remaining < 3 AND shot_distance > 35 THEN 'heave'
        ELSE 'patient_late'
    END AS outcome,
    count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
FROM plays LEFT JOIN ends USING (game_id, period)
GROUP BY season, outcome
"""

PLAY_SEQUENCE_ANOMALIES = f"""
WITH {PLAYS},
steps AS (
    SELECT game_id, period, count(*) AS n_rows,
        action_number - lag(action_number) OVER in_order - 1 AS skipped,
        min(seconds_remaining) > lag(min(seconds_remaining)) OVER in_order AS rose,
        max(score_home_ff) < lag(max(score_home_ff)) OVER in_order
            OR max(score_away_ff) < lag(max(score_away_ff)) OVER in_order AS dropped
    FROM plays
    WHERE period IS NOT NULL AND action_number IS NOT NULL
    GROUP BY game_id, period, action_number
    WINDOW in_order AS (PARTITION BY game_id, period ORDER BY action_number)
)
SELECT game_id, period, count(*) AS n_steps, count(*) FILTER (n_rows > 1) AS n_shared,
    coalesce(sum(skipped), 0)::BIGINT AS n_skipped,
    count(*) FILTER (rose) AS n_clock_rises, count(*) FILTER (dropped) AS n_score_drops
FROM steps
GROUP BY ALL
"""

SUSPECT_PERIOD_ENDS = f"""
WITH {PLAYS}, {ENDS}
SELECT game_id, period, end_home, end_away,
    end_home + end_away IS NULL AS missing_end,
    count(DISTINCT (score_home_ff, score_away_ff)) FILTER (action_number = last_action_number) > 1
        AS tied_end,
    bool_or(action_number IS NULL) AS has_unnumbered,
    count(*) FILTER (end_home < score_home_ff OR end_away < score_away_ff) > 0 AS below_peak
FROM plays JOIN ends USING (game_id, period)
GROUP BY game_id, period, end_home, end_away
HAVING missing_end OR tied_end OR has_unnumbered OR below_peak
"""

FINAL_SCORE_RECONCILIATION = f"""
WITH {PLAYS}, {LISTING},
finals AS (
    SELECT game_id, score_home_ff AS final_home, score_away_ff AS final_away
    FROM plays
    QUALIFY row_number() OVER (
        PARTITION BY game_id ORDER BY period DESC NULLS LAST, {LAST_PLAY_FIRST}
    ) = 1
)
SELECT finals.*,
    max(pts) FILTER (location = 'h') AS listed_home,
    max(pts) FILTER (location = 'v') AS listed_away,
    CASE
        WHEN count(listing.game_id) = 0 THEN 'unlisted'
        WHEN final_home + final_away + listed_home + listed_away IS NULL THEN 'incomplete'
        WHEN final_home = listed_home AND final_away = listed_away THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM finals LEFT JOIN listing ON listing.game_id = finals.game_id
GROUP BY finals.game_id, final_home, final_away
"""

_MARGINS = "lead AS margin_at_fga, end_lead AS margin_end_of_period, net AS net_pts_rest_of_quarter"

SHOT_MARGINS = f"""
WITH {USABLE_SHOTS}
SELECT game_id, period, action_number, location, seconds_remaining, {_MARGINS} FROM usable
"""

LABEL_LATE_SHOTS = f"""
WITH {LATE_SHOTS}
SELECT game_id, season, period, action_number, team_id, person_id, location, action_type,
    seconds_remaining, shot_distance, end_home, end_away, {_MARGINS}, shot_bucket
FROM late
"""

BUCKET_SUMMARY_EXACT = f"""
WITH {LATE_SHOTS}
SELECT coalesce(late.shot_bucket, 'all') AS shot_bucket, {NET_SUMMARY}
FROM late
GROUP BY ROLLUP (late.shot_bucket)
HAVING count(*) > 0
"""

BUCKET_SUMMARY_WITH_OVERTIME = f"""
WITH {PLAYS}, {ENDS}, {usable_shots("period IS NOT NULL")}, {LATE}
SELECT coalesce(part, 'all') AS period_scope, shot_bucket, {NET_SUMMARY}
FROM (SELECT *, if(period <= 4, 'regulation', 'overtime') AS part FROM late)
GROUP BY shot_bucket, ROLLUP (part)
"""

SEASON_PERIOD_CUBE = f"""
WITH {LATE_SHOTS}
SELECT shot_bucket, season, period, {NET_SUMMARY}
FROM late
GROUP BY shot_bucket, CUBE (season, period)
"""

NET_DISTRIBUTION = f"""
WITH {LATE_SHOTS}
SELECT DISTINCT shot_bucket, net,
    count(*) OVER (PARTITION BY shot_bucket, net) AS fga_count,
    fga_count / count(*) OVER (PARTITION BY shot_bucket) AS share,
    cume_dist() OVER (PARTITION BY shot_bucket ORDER BY net) AS cumulative_share
FROM late
"""

NET_INCLUDING_SHOT = f"""
WITH {LATE_SHOTS},
steps AS (
    SELECT game_id, period, action_number, score_home_ff - score_away_ff AS home_lead
    FROM plays
    WHERE action_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_id, period, action_number ORDER BY {LAST_PLAY_FIRST}
    ) = 1
)
SELECT shot_bucket, action_type, count(*) AS fga_count, avg(net) AS mean_net,
    avg(end_lead - if(location = 'h', home_lead, -home_lead)) AS mean_net_with_shot
FROM late ASOF JOIN steps
    ON late.game_id = steps.game_id AND late.period = steps.period
    AND late.action_number > steps.action_number
WHERE home_lead IS NOT NULL
GROUP BY ALL
"""

INCREMENTAL_SUMMARY_REFRESH = f"""
WITH {LANDED},
plays AS (SELECT * REPLACE (season || '/' || game_id AS game_id) FROM landed),
{ENDS}, {usable_shots()}, {LATE}
SELECT loads.season, shot_bucket, {NET_SUMMARY}
FROM (SELECT DISTINCT season FROM plays) loads JOIN late ON late.season >= loads.season
GROUP BY ALL
"""

SETTINGS_SWEEP = f"""
WITH {PLAYS}, {ENDS}, {usable_shots("period IS NOT NULL")}
SELECT setting_id, {bucket("window_low", "window_high", "min_late", "heave_ft")} AS shot_bucket,
    {NET_SUMMARY}
FROM usable JOIN clock_settings ON period <= 4 OR NOT regulation_only
WHERE shot_bucket IS NOT NULL
GROUP BY ALL
"""

BEST_WINDOW_SEARCH = f"""
WITH {USABLE_SHOTS},
candidates AS (
    SELECT low::INT AS window_low, unnest(generate_series(low + 4, low + 15))::INT AS window_high
    FROM generate_series(20, 45) lows(low)
),
tried AS (
    SELECT window_low, window_high, net,
        {bucket("window_low", "window_high")} = 'two_for_one_window' AS early
    FROM candidates JOIN usable ON seconds_remaining <= window_high
),
gaps AS (SELECT window_low, window_high, {BUCKET_COUNTS}, {GAP} FROM tried GROUP BY ALL)
SELECT window_low, window_high,
    (row_number() OVER (ORDER BY round(gap, 9) DESC, window_low, window_high))::INT AS place,
    n_window, n_patient, gap
FROM gaps
WHERE n_window >= 10 AND n_patient >= 10
QUALIFY place <= 20
"""

NET_BY_CLOCK_SECOND = f"""
WITH {USABLE_SHOTS},
shots AS (
    SELECT *, floor(seconds_remaining)::INT AS clock_second
    FROM usable WHERE floor(seconds_remaining) BETWEEN 0 AND 60
)
SELECT clock_second, count(*) AS fga_count, avg((action_type = 'Made Shot')::INT) AS make_rate,
    avg(net) AS mean_net,
    (SELECT avg(net) FROM shots near WHERE abs(near.clock_second - shots.clock_second) <= 2)
        AS smoothed_net
FROM shots
GROUP BY clock_second
"""

HEAVE_DISTANCE_PROFILE = f"""
WITH {PLAYS}
SELECT ceil(shot_distance / 5) * 5 AS band_top, count(*) AS fga_count,
    count(*) FILTER (action_type = 'Made Shot') AS made_count, made_count / fga_count AS make_rate,
    coalesce(band_top > 35, false) AS excluded
FROM plays
WHERE {IS_SHOT} AND period <= 4 AND seconds_remaining >= 0 AND seconds_remaining < 3
GROUP BY band_top
"""

BUCKET_GAP_TEST = f"""
WITH {LATE_SHOTS}
SELECT season, {BUCKET_COUNTS}, {GAP},
    sqrt(var_samp(net) FILTER (early) / n_window + var_samp(net) FILTER (NOT early) / n_patient)
        AS std_error,
    gap / nullif(std_error, 0) AS t_value
FROM late
GROUP BY ROLLUP (season)
HAVING n_window >= 2 AND n_patient >= 2
"""

GAME_SCRIPT_ADJUSTED_GAP = f"""
WITH {LATE_SHOTS},
strata AS (
    SELECT period, CASE WHEN lead < -5 THEN 'behind' WHEN lead > 5 THEN 'ahead' ELSE 'close' END
        AS lead_band, {BUCKET_COUNTS}, {GAP}
    FROM late
    GROUP BY period, lead_band
    HAVING n_window > 0 AND n_patient > 0
)
SELECT *, (SELECT weighted_avg(gap, n_window + n_patient) FROM strata) AS adjusted_gap FROM strata
"""

MATCHED_SHOT_GAP = f"""
WITH {LATE_SHOTS},
shots AS MATERIALIZED (
    SELECT *, row_number() OVER () AS shot FROM late WHERE shot_distance IS NOT NULL
),
matches AS (
    SELECT w.period, w.shot, w.net - p.net AS difference
    FROM shots w LEFT JOIN shots p
        ON NOT p.early AND p.period = w.period AND p.location = w.location AND p.lead = w.lead
    WHERE w.early
    QUALIFY rank() OVER (PARTITION BY w.shot ORDER BY abs(p.shot_distance - w.shot_distance)) = 1
)
SELECT period, count(*) AS n_window, count(difference) AS n_matched,
    avg(difference) AS mean_difference
FROM (SELECT period, avg(difference) AS difference FROM matches GROUP BY period, shot)
GROUP BY period
"""

TEAM_WINDOW_USAGE = f"""
WITH {LATE_SHOTS}
SELECT season, team_id, team_name, {BUCKET_COUNTS}, avg(early::INT) AS window_share,
    avg(net) FILTER (early) AS mean_net_window, avg(net) FILTER (NOT early) AS mean_net_patient
FROM late LEFT JOIN teams USING (team_id)
GROUP BY ALL
"""

TOP_LATE_SHOOTERS = f"""
WITH {LATE_SHOTS},
shooters AS (
    SELECT season, shot_bucket, person_id, count(*) AS fga_count,
        count(*) FILTER (action_type = 'Made Shot') AS made_count, avg(net) AS mean_net
    FROM late WHERE person_id <> 0 GROUP BY ALL
)
SELECT season, shot_bucket,
    (row_number() OVER (
        PARTITION BY season, shot_bucket ORDER BY fga_count DESC, made_count DESC, person_id
    ))::INT AS place,
    person_id, player_name, fga_count, made_count, mean_net
FROM shooters LEFT JOIN players USING (person_id)
QUALIFY place <= 5
"""

TEAM_ROLLING_WINDOW_USE = f"""
WITH {LATE_SHOTS}, {LISTING},
dates AS (SELECT game_id, min(game_date) AS game_date FROM listing GROUP BY game_id)
SELECT team_id, game_id, game_date, count(*) AS n_late, count(*) FILTER (early) AS n_window,
    sum(n_window) OVER last_ten / sum(n_late) OVER last_ten AS rolling_share
FROM late JOIN dates USING (game_id)
WHERE team_id IS NOT NULL AND game_date IS NOT NULL
GROUP BY team_id, game_id, game_date
WINDOW last_ten AS (PARTITION BY team_id ORDER BY game_date, game_id ROWS 9 PRECEDING)
"""

WIN_RATE_BY_WINDOW_USE = f"""
WITH {LATE_SHOTS}, {HOME_MARGINS},
games AS (
    SELECT home_margin,
        count(*) FILTER (early AND location = 'h') - count(*) FILTER (early AND location = 'v')
            AS edge
    FROM (FROM home_margins SEMI JOIN plays USING (game_id)) LEFT JOIN late USING (game_id)
    GROUP BY game_id, home_margin
)
SELECT greatest(-3, least(3, edge))::INT AS window_edge, count(*) AS n_games,
    count(*) FILTER (home_margin > 0) AS home_wins, home_wins / n_games AS home_win_rate,
    avg(home_margin) AS mean_home_margin
FROM games
GROUP BY window_edge
"""

BALL_BACK_RATE = f"""
WITH {LATE_SHOTS},
attempts AS (FROM plays WHERE is_field_goal = 1 AND location IN ('h', 'v')),
replied AS (
    SELECT *, (
        SELECT min(a.action_number) FROM attempts a
        WHERE a.game_id = s.game_id AND a.period = s.period
            AND a.location <> s.location AND a.action_number > s.action_number
    ) AS reply
    FROM late s
    WHERE action_number IS NOT NULL
),
outcomes AS (
    SELECT shot_bucket, net,
        CASE
            WHEN reply IS NULL THEN 'no_reply'
            WHEN EXISTS (
                FROM attempts a
                WHERE a.game_id = s.game_id AND a.period = s.period
                    AND a.location = s.location AND a.action_number > s.reply
            ) THEN 'ball_back'
            ELSE 'reply_only'
        END AS outcome
    FROM replied s
)
SELECT shot_bucket, outcome, count(*) AS fga_count,
    count(*) / sum(count(*)) OVER (PARTITION BY shot_bucket) AS share, avg(net) AS mean_net
FROM outcomes
GROUP BY shot_bucket, outcome
"""

POSSESSION_SPELLS = f"""
WITH {PLAYS},
runs AS (
    SELECT *,
        dense_rank() OVER (
            PARTITION BY game_id, period
            ORDER BY action_number, seconds_remaining DESC NULLS LAST, location
        ) AS moment,
        moment - dense_rank() OVER (
            PARTITION BY game_id, period, location
            ORDER BY action_number, seconds_remaining DESC NULLS LAST
        ) AS run
    FROM plays
    WHERE period IS NOT NULL AND action_number IS NOT NULL AND location IN ('h', 'v')
        AND action_type IN ('Made Shot', 'Missed Shot', 'Free Throw', 'Rebound', 'Turnover')
)
SELECT game_id, period,
    (row_number() OVER (PARTITION BY game_id, period ORDER BY min(moment)))::INT AS spell_no,
    location, min(action_number) AS first_action, max(action_number) AS last_action,
    count(*) AS n_plays, count(*) FILTER (action_type LIKE '% Shot') AS n_shots,
    max(seconds_remaining) AS start_seconds, min(seconds_remaining) AS end_seconds
FROM runs
GROUP BY game_id, period, location, run
"""

PLAYER_BOX_SCORES = f"""
WITH {PLAYS},
sided AS (
    SELECT DISTINCT season, game_id, location, period, action_number,
        if(location = 'h', score_home, score_away) AS score, action_type, person_id,
        coalesce(score IS NOT NULL AND action_type IN ('Made Shot', 'Free Throw'), false) AS scoring
    FROM plays
    WHERE location IN ('h', 'v') AND period IS NOT NULL AND action_number IS NOT NULL
),
gains AS (
    SELECT *, if(scoring, score - lag(score, 1, 0) OVER (
        PARTITION BY season, game_id, location, scoring
        ORDER BY period, action_number, score, action_type, person_id NULLS LAST
    ), NULL) AS gain
    FROM sided
)
SELECT season, game_id, location, person_id, player_name,
    coalesce(sum(gain) FILTER (gain BETWEEN 1 AND 3), 0) AS points,
    count(*) FILTER (gain NOT BETWEEN 1 AND 3)
        + count(*) FILTER (action_type = 'Made Shot' AND score IS NULL) AS n_doubtful,
    count(*) FILTER (action_type IN ('Made Shot', 'Missed Shot')) AS fga_count,
    count(*) FILTER (action_type = 'Made Shot') AS made_count,
    count(*) FILTER (action_type = 'Free Throw') AS free_throws,
    count(*) FILTER (action_type = 'Rebound') AS rebounds,
    count(*) FILTER (action_type = 'Turnover') AS turnovers,
    count(*) FILTER (action_type = 'Foul') AS fouls
FROM gains LEFT JOIN players USING (person_id)
WHERE person_id <> 0
GROUP BY ALL
"""
