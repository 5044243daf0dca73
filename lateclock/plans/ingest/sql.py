"""DuckDB SQL reference queries for the ingest jobs."""

from lateclock.operators.sql import (
    LANDED,
    LISTING,
    normalized_plays_query,
    number,
    seconds,
)
from lateclock.plans.ingest.differences import VERSION_COLUMNS

LISTED = f"""{LISTING},
seasons AS (
    SELECT season, printf('%d-%02d', season - 1, season - 2000) AS season_label
    FROM generate_series(2010, 2025) years(season)
),
listed AS (
    SELECT season, game_id, season_label, count(*) AS n_listing_rows, min(game_date) AS game_date
    FROM listing JOIN seasons USING (season_label)
    WHERE season_type = 'Playoffs'
    GROUP BY ALL
)"""

FED = f"fed AS ({normalized_plays_query('play_feed', 'feed_row')})"

LOADED = f"""{LISTED}, {FED},
loaded AS (SELECT * EXCLUDE (feed_row) FROM fed SEMI JOIN listed USING (season, game_id))"""

DOCUMENTS = """
documents AS (
    SELECT season, game_id, response_id,
        if(json_type(actions) = 'ARRAY', actions::JSON[], NULL) AS plays
    FROM (
        SELECT *,
            json_extract(
                if(attempt <= 5 AND http_status = 200 AND json_valid(body), body, NULL),
                '$.game.actions'
            ) AS actions
        FROM feed_responses
    )
),
actions AS (
    SELECT season, game_id, response_id, play_no::INT AS play_no,
        play ->> 'actionNumber' AS actionnumber, play ->> 'period' AS period,
        play ->> 'clock' AS clock, play ->> 'teamId' AS teamid,
        play ->> 'teamTricode' AS teamtricode, play ->> 'personId' AS personid,
        play ->> 'isFieldGoal' AS isfieldgoal, play ->> 'actionType' AS actiontype,
        play ->> 'shotResult' AS shotresult, play ->> 'scoreHome' AS scorehome,
        play ->> 'scoreAway' AS scoreaway, play ->> 'location' AS location,
        play ->> 'description' AS description, play ->> 'shotDistance' AS shotdistance
    FROM (
        SELECT season, game_id, response_id,
            unnest(plays) AS play, generate_subscripts(plays, 1) AS play_no
        FROM documents
    )
)"""

CURRENT_VERSIONS = """
current_versions AS (
    SELECT *, min(feed_row) OVER (PARTITION BY season, game_id, actionid) AS first_feed_row
    FROM play_feed
    QUALIFY row_number() OVER (
        PARTITION BY season, game_id, actionid ORDER BY logged_at DESC NULLS LAST, feed_row DESC
    ) = 1
)"""

INGEST_PLAYOFFS = f"WITH {LOADED} FROM loaded"

INGEST_INCREMENTAL = f"""
WITH {LOADED}, {LANDED}
SELECT *, 'kept' AS origin FROM landed
UNION ALL
SELECT *, 'new' FROM loaded ANTI JOIN landed USING (season, game_id)
"""

INGEST_FORCED_REFRESH = f"""
WITH {LOADED}, {LANDED}
SELECT *, 'kept' AS origin FROM landed ANTI JOIN loaded USING (season, game_id)
UNION ALL
SELECT *, 'replaced' FROM loaded SEMI JOIN landed USING (season, game_id)
UNION ALL
SELECT *, 'new' FROM loaded ANTI JOIN landed USING (season, game_id)
"""

INGEST_CAPPED_BACKFILL = f"""
WITH {LISTED},
queue AS (
    SELECT season, game_id, count(*) AS n_plays,
        row_number() OVER (ORDER BY season DESC, game_id) AS turn
    FROM play_feed
    SEMI JOIN listed USING (season, game_id)
    ANTI JOIN landed_plays USING (season, game_id)
    GROUP BY season, game_id
)
SELECT season, game_id, if(turn <= 25, 1, 2) AS run_no,
    if(turn <= 25, turn, turn - 25)::INT AS place, n_plays
FROM queue
WHERE turn <= 50
"""

RESUME_LOAD = f"""
WITH {LOADED}
SELECT season, game_id, count(*) AS n_plays, count(*) FILTER (is_field_goal = 1) AS n_field_goals,
    count(seconds_remaining) AS n_timed
FROM loaded
GROUP BY ALL
"""

INGEST_AUDIT_RECORDS = f"""
WITH {LISTED}
SELECT season, game_id, count(*) AS row_count
FROM play_feed SEMI JOIN listed USING (season, game_id)
GROUP BY ALL
"""

NARROW_SEASON_RANGE = """
SELECT season, season BETWEEN 2018 AND 2025 AS in_range,
    count(DISTINCT game_id) AS games_before, count(game_id) AS plays_before,
    if(in_range, plays_before, 0) AS plays_after, if(in_range, min(game_id), NULL) AS first_game_id
FROM landed_plays FULL JOIN generate_series(2018, 2025) years(season) USING (season)
GROUP BY season
"""

PLAYOFF_GAME_IDS = f"WITH {LISTED} FROM listed"

SEASON_INGEST_STATUS = f"""
WITH {LISTED},
stored AS (SELECT DISTINCT season, game_id FROM landed_plays),
absent AS (FROM listed ANTI JOIN stored USING (season, game_id)),
pending AS (FROM absent SEMI JOIN play_feed USING (season, game_id)),
unlisted AS (FROM stored ANTI JOIN listed USING (season, game_id))
SELECT season, season_label,
    (SELECT count(*) FROM listed WHERE season = s.season) AS n_listed,
    (SELECT count(*) FROM listed JOIN stored USING (season, game_id) WHERE season = s.season)
        AS n_landed,
    (SELECT count(*) FROM pending WHERE season = s.season) AS n_pending,
    (SELECT count(*) FROM (FROM absent EXCEPT FROM pending) WHERE season = s.season)
        AS n_unavailable,
    (SELECT count(*) FROM unlisted WHERE season = s.season) AS n_unlisted
FROM seasons s
"""

FETCH_OUTCOMES = f"""
WITH {DOCUMENTS}
SELECT season, game_id,
    CASE sign(max(len(plays))) WHEN 1 THEN 'fetched' WHEN 0 THEN 'empty' ELSE 'skipped' END
        AS outcome,
    count(*) AS n_responses, count(*) FILTER (plays IS NULL) AS n_failed,
    min(response_id) FILTER (len(plays) > 0) AS response_id,
    arg_min(len(plays), response_id) FILTER (len(plays) > 0) AS n_plays
FROM documents
GROUP BY season, game_id
"""

INGEST_JSON_RESPONSES = f"""
WITH {DOCUMENTS},
earliest AS (
    FROM actions QUALIFY response_id = min(response_id) OVER (PARTITION BY season, game_id)
)
{normalized_plays_query("earliest", "play_no")}
"""

PARSE_GAME_CLOCK = (
    f"SELECT feed_row, clock, {seconds('clock')} AS seconds_remaining FROM play_feed"
)

FORWARD_FILL_SCORES = f"""
WITH {FED}
SELECT feed_row, game_id, period, action_number, score_home_ff, score_away_ff FROM fed
"""

CARRY_SCORES_ACROSS_PERIODS = f"""
WITH {FED}
SELECT feed_row, game_id, period,
    last_value(score_home IGNORE NULLS) OVER game AS home_carried,
    last_value(score_away IGNORE NULLS) OVER game AS away_carried
FROM fed
WHERE period IS NOT NULL
WINDOW game AS (
    PARTITION BY season, game_id ORDER BY period, action_number NULLS LAST, feed_row
    ROWS UNBOUNDED PRECEDING
)
QUALIFY score_home_ff IS NULL OR score_away_ff IS NULL
"""

FEED_COERCION_PROFILE = f"""
WITH cells AS (
    SELECT season, column_name, raw, count(*) AS n,
        if(column_name = 'clock', {seconds("raw")}, {number("raw")}) IS NOT NULL AS parsed
    FROM play_feed UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (
            actionnumber, period, isfieldgoal, scorehome, scoreaway, shotdistance, clock
        )
    )
    GROUP BY season, column_name, raw
)
SELECT season, column_name,
    sum(if(raw IS NULL, n, 0))::BIGINT AS n_null,
    sum(if(trim(raw) = '', n, 0))::BIGINT AS n_blank,
    sum(if(parsed, n, 0))::BIGINT AS n_parsed,
    sum(if(trim(raw) <> '' AND NOT parsed, n, 0))::BIGINT AS n_rejected,
    first(raw ORDER BY n DESC, raw) FILTER (trim(raw) <> '' AND NOT parsed) AS top_rejected
FROM cells
GROUP BY ALL
"""

FEED_QUARANTINE = f"""
SELECT feed_row, season, game_id,
    concat_ws(
        ',',
        if({number("actionnumber")} IS NULL, 'action_number', NULL),
        if({number("period")} IS NULL, 'period', NULL),
        if({seconds("clock")} IS NULL, 'clock', NULL),
        if(trim(scorehome) <> '' AND {number("scorehome")} IS NULL
            OR trim(scoreaway) <> '' AND {number("scoreaway")} IS NULL, 'score', NULL),
        if(actiontype IN ('Made Shot', 'Missed Shot')
            AND coalesce(location, '') NOT IN ('h', 'v'), 'location', NULL)
    ) AS reasons
FROM play_feed
WHERE reasons <> ''
"""

MERGE_PLAY_CORRECTIONS = f"""
WITH {CURRENT_VERSIONS}
SELECT season, game_id, actionid, feed_row, first_feed_row, logged_at,
    clock, actiontype, scorehome, scoreaway, shotdistance
FROM current_versions
"""

SYNC_FETCHED_GAMES = f"""
WITH {LISTED}, {DOCUMENTS},
games AS (
    SELECT season, game_id, season BETWEEN 2016 AND 2023 AS forced,
        if(forced, max(response_id), min(response_id)) AS response_id,
        if(row_number() OVER (ORDER BY season DESC, game_id) <= 10, 1, 2) AS first_run
    FROM documents SEMI JOIN listed USING (season, game_id)
    WHERE len(plays) > 0
    GROUP BY season, game_id
),
stored AS (FROM actions SEMI JOIN games USING (response_id)),
plays AS ({normalized_plays_query("stored", "play_no")})
SELECT season, game_id, plays.* EXCLUDE (season, game_id), response_id, first_run,
    if(forced, 3, first_run) AS last_run, count(*) OVER (PARTITION BY response_id) AS audit_rows
FROM plays JOIN games USING (season, game_id)
"""

_CHANGED_COLUMNS = ", ".join(
    f"""if(list_sort(list(DISTINCT [{name}]) FILTER (stored))
        <> list_sort(list(DISTINCT [{name}]) FILTER (fresh)), '{name}', NULL)"""
    for name in VERSION_COLUMNS
)

STORE_FEED_DIFF = f"""
WITH {LANDED}, {FED},
versions AS (
    SELECT season, game_id, period, action_number, {", ".join(VERSION_COLUMNS)},
        bool_or(is_stored) AS stored, bool_or(NOT is_stored) AS fresh
    FROM (
        SELECT *, true AS is_stored FROM landed SEMI JOIN fed USING (season, game_id)
        UNION ALL BY NAME
        SELECT *, false AS is_stored FROM fed SEMI JOIN landed USING (season, game_id)
    )
    GROUP BY ALL
),
steps AS (
    SELECT season, game_id, period, action_number,
        count(*) FILTER (stored) AS n_stored, count(*) FILTER (fresh) AS n_fresh,
        count(*) FILTER (stored AND fresh) AS n_common, [{_CHANGED_COLUMNS}] AS names
    FROM versions
    GROUP BY ALL
    HAVING n_common < count(*)
)
SELECT season, game_id, period, action_number,
    CASE 0 WHEN n_stored THEN 'added' WHEN n_fresh THEN 'removed' ELSE 'changed' END AS change_type,
    n_stored, n_fresh, n_common, [name FOR name IN names IF name IS NOT NULL] AS changed_columns
FROM steps
"""
