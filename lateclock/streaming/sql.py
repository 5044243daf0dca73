"""DuckDB reference queries for the streaming jobs' output after all input has been processed."""

from lateclock.operators.sql import (
    LATE_SHOTS,
    NET_SUMMARY,
    normalized_plays_query,
    number,
    seconds,
    whole,
)
from lateclock.plans.ingest.sql import CURRENT_VERSIONS, DOCUMENTS, FED

STREAM_INGEST_RESPONSES = f"""
WITH {DOCUMENTS}
SELECT season, game_id, response_id, count(*) AS n_plays,
    count(*) FILTER ({whole("isfieldgoal")} = 1) AS n_field_goals,
    max({number("scorehome")}) AS max_home, max({number("scoreaway")}) AS max_away
FROM actions
GROUP BY season, game_id, response_id
QUALIFY response_id = max(response_id) OVER (PARTITION BY season, game_id)
"""

# Any duplicate of a play version is a valid result. The job keeps the first to arrive.
STREAM_DEDUP_PLAYS = """
SELECT season, game_id, actionid, logged_at, feed_row, clock, actiontype
FROM play_feed
WHERE logged_at IS NOT NULL
QUALIFY feed_row = min(feed_row) OVER (PARTITION BY season, game_id, actionid, logged_at)
"""

STREAM_RUNNING_SCORES = f"""
WITH {CURRENT_VERSIONS}
SELECT season, game_id, actionid, period, action_number, score_home_ff, score_away_ff
FROM ({normalized_plays_query("current_versions", "actionid")})
"""

STREAM_PERIOD_SCOREBOARD = f"""
WITH {FED},
periods AS (SELECT season, game_id, period, count(*) AS n_rows FROM fed GROUP BY ALL),
scored AS (
    SELECT season, game_id, period,
        action_number AS last_scored_action, score_home AS end_home, score_away AS end_away
    FROM fed
    WHERE action_number + score_home + score_away IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY season, game_id, period
        ORDER BY action_number DESC, score_home DESC, score_away DESC
    ) = 1
)
FROM periods LEFT JOIN scored USING (season, game_id, period)
WHERE period IS NOT NULL
"""

STREAM_BUCKET_SUMMARY = f"""
WITH {LATE_SHOTS}
SELECT shot_bucket, {NET_SUMMARY} FROM late GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""
WITH windowed AS (
    SELECT clock, actiontype, unnest([quarter, quarter - INTERVAL 15 MINUTE]) AS window_start
    FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, logged_at) AS quarter FROM play_feed)
    WHERE logged_at IS NOT NULL
)
SELECT window_start, count(*) AS n_rows,
    count(*) FILTER (actiontype IN ('Made Shot', 'Missed Shot')) AS n_shots,
    count(*) FILTER ({seconds("clock")} IS NULL) AS n_bad_clock,
    n_bad_clock / n_rows AS bad_clock_share
FROM windowed
GROUP BY window_start
"""

STREAM_GAME_SESSIONS = """
WITH moments AS (
    SELECT season, game_id, logged_at, count(*) AS n_rows,
        logged_at > lag(logged_at) OVER game + INTERVAL 10 MINUTE AS after_break
    FROM play_feed
    WHERE logged_at IS NOT NULL
    GROUP BY season, game_id, logged_at
    WINDOW game AS (PARTITION BY season, game_id ORDER BY logged_at)
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_break) OVER (PARTITION BY season, game_id ORDER BY logged_at) AS part
    FROM moments
)
SELECT season, game_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    sum(n_rows)::BIGINT AS n_rows
FROM numbered
GROUP BY season, game_id, part
"""

STREAM_SHOT_REPLIES = f"""
WITH shots AS (
    SELECT feed_row, season, game_id, location, logged_at,
        {whole("play_feed.period")} AS period, {seconds("clock")} AS seconds_left
    FROM play_feed
    WHERE actiontype IN ('Made Shot', 'Missed Shot') AND location IN ('h', 'v')
)
SELECT shot.feed_row AS shot_row, reply.feed_row AS reply_row, game_id, period,
    shot.seconds_left AS shot_seconds, reply.seconds_left AS reply_seconds
FROM shots shot JOIN shots reply USING (season, game_id, period)
WHERE shot.seconds_left BETWEEN 28 AND 38 AND reply.location <> shot.location
    AND reply.logged_at > shot.logged_at AND reply.logged_at <= shot.logged_at + INTERVAL 180 SECOND
"""
