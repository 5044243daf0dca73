"""DuckDB SQL equivalents of the operators, used to build reference queries for the jobs.

The queries favor clarity over performance. Tests compare each job with its reference query; no
job runs them.
"""


def number(expr: str) -> str:
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match(trim({expr}), '{pattern}') THEN trim({expr})::DOUBLE END"


def whole(expr: str) -> str:
    return f"trunc({number(expr)})::BIGINT"


def seconds(expr: str) -> str:
    parts = f"regexp_extract(trim({expr}), '^PT(?:([0-9]+)M)?([0-9.]+)S', ['m', 's'])"
    return f"(60 * coalesce(try_cast({parts}.m AS DOUBLE), 0) + try_cast({parts}.s AS DOUBLE))"


def normalized_plays_query(raw_table: str, arrival_col: str) -> str:
    """Build a query that normalizes raw rows to the stored play schema, keeping `arrival_col`."""
    return f"""
    SELECT *,
        CASE WHEN period IS NOT NULL
            THEN last_value(score_home IGNORE NULLS) OVER so_far END AS score_home_ff,
        CASE WHEN period IS NOT NULL
            THEN last_value(score_away IGNORE NULLS) OVER so_far END AS score_away_ff
    FROM (
        SELECT {arrival_col}, game_id, season,
            {whole("r.actionnumber")} AS action_number, {whole("r.period")} AS period, clock,
            {whole("r.teamid::VARCHAR")} AS team_id, teamtricode AS team_tricode,
            {whole("r.personid::VARCHAR")} AS person_id,
            coalesce({whole("r.isfieldgoal")}, 0) AS is_field_goal,
            actiontype AS action_type, shotresult AS shot_result,
            {number("r.scorehome")} AS score_home, {number("r.scoreaway")} AS score_away,
            location, description, {number("r.shotdistance")} AS shot_distance,
            {seconds("r.clock")} AS seconds_remaining
        FROM {raw_table} r
    )
    WINDOW so_far AS (
        PARTITION BY season, game_id, period ORDER BY action_number NULLS LAST, {arrival_col}
        ROWS UNBOUNDED PRECEDING
    )"""


def usable_shots(period_filter: str = "period <= 4") -> str:
    """Build the `usable` CTE from `plays` and `ends`."""
    return f"""
usable AS (
    SELECT *,
        if(location = 'h', score_home_ff - score_away_ff, score_away_ff - score_home_ff) AS lead,
        if(location = 'h', end_home - end_away, end_away - end_home) AS end_lead,
        end_lead - lead AS net
    FROM plays JOIN ends USING (game_id, period)
    WHERE {period_filter} AND {IS_SHOT} AND location IN ('h', 'v')
        AND seconds_remaining + score_home_ff + score_away_ff + end_home + end_away IS NOT NULL
)"""


def bucket(
    low: str = "28", high: str = "38", min_late: str = "3", heave_ft: str = "35"
) -> str:
    return f"""
    CASE
        WHEN seconds_remaining BETWEEN {low} AND {high} THEN 'two_for_one_window'
        WHEN seconds_remaining >= {min_late} AND seconds_remaining < {low} THEN 'patient_late'
        WHEN seconds_remaining >= 0 AND seconds_remaining < {min_late}
            AND (shot_distance IS NULL OR shot_distance <= {heave_ft}) THEN 'patient_late'
    END"""


IS_SHOT = "is_field_goal = 1 AND action_type IN ('Made Shot', 'Missed Shot')"

LAST_PLAY_FIRST = "action_number DESC NULLS LAST, score_home_ff DESC NULLS LAST, score_away_ff DESC NULLS LAST"

LISTING = """
listing AS (
    SELECT * REPLACE (printf('%010d', trim(game_id)::BIGINT) AS game_id)
    FROM game_listing
    WHERE regexp_full_match(trim(game_listing.game_id), '[0-9]+')
)"""

HOME_MARGINS = f"""{LISTING},
home_margins AS (
    SELECT game_id, max(plus_minus) AS home_margin
    FROM listing WHERE location = 'h' AND plus_minus IS NOT NULL GROUP BY game_id
)"""

LANDED = """
landed AS (
    SELECT * REPLACE (
        if(isnan(score_home), NULL, score_home) AS score_home,
        if(isnan(score_away), NULL, score_away) AS score_away,
        if(isnan(shot_distance), NULL, shot_distance) AS shot_distance,
        if(isnan(seconds_remaining), NULL, seconds_remaining) AS seconds_remaining,
        if(isnan(score_home_ff), NULL, score_home_ff) AS score_home_ff,
        if(isnan(score_away_ff), NULL, score_away_ff) AS score_away_ff
    )
    FROM landed_plays
)"""

PLAYS = f"{LANDED}, plays AS (FROM landed)"

ENDS = f"""
ends AS (
    SELECT game_id, period, action_number AS last_action_number,
        score_home_ff AS end_home, score_away_ff AS end_away
    FROM plays
    WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, period ORDER BY {LAST_PLAY_FIRST}) = 1
)"""

LATE = f"""
late AS (
    SELECT *, {bucket()} AS shot_bucket, shot_bucket = 'two_for_one_window' AS early
    FROM usable
    WHERE shot_bucket IS NOT NULL
)"""

USABLE_SHOTS = f"{PLAYS}, {ENDS}, {usable_shots()}"

LATE_SHOTS = f"{USABLE_SHOTS}, {LATE}"

NET_SUMMARY = """
    count(*) AS fga_count, avg(net) AS mean_net_margin_delta,
    stddev_pop(net) AS std_net_margin_delta, median(net) AS median_net_margin_delta"""

BUCKET_COUNTS = (
    "count(*) FILTER (early) AS n_window, count(*) FILTER (NOT early) AS n_patient"
)

GAP = "avg(net) FILTER (early) - avg(net) FILTER (NOT early) AS gap"
