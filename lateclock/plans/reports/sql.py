"""DuckDB reference queries for the results of the report jobs."""

from lateclock.operators.sql import ENDS, LATE, LATE_SHOTS, NET_SUMMARY, usable_shots
from lateclock.plans.ingest.sql import INGEST_INCREMENTAL

LATE_SHOT_REPORT = f"""
WITH {LATE_SHOTS}
SELECT shot_bucket, count(*) AS fga_count, avg(net) AS mean_net_margin_delta,
    stddev_pop(net) AS std_net_margin_delta, quantile_disc(net, 0.5) AS median_net_margin_delta,
    (SELECT count(*) FROM late) AS total_fga,
    (SELECT count(DISTINCT (season, game_id)) FROM plays) AS n_games,
    (SELECT min(season)::INT FROM plays) AS season_from,
    (SELECT max(season)::INT FROM plays) AS season_to,
    (SELECT count(DISTINCT season) FROM plays) AS n_seasons
FROM late
GROUP BY shot_bucket
"""

FEED_TO_REPORT = f"""
WITH plays AS ({INGEST_INCREMENTAL}), {ENDS}, {usable_shots()}, {LATE}
SELECT shot_bucket, {NET_SUMMARY},
    (SELECT count(DISTINCT (season, game_id)) FROM plays WHERE origin = 'new') AS games_written,
    (SELECT count(DISTINCT (season, game_id)) FROM plays) AS n_games
FROM late
GROUP BY shot_bucket
"""

REPORT_TABLE = f"""
WITH {LATE_SHOTS}
SELECT shot_bucket,
    if(early, 'two_for_one_window (28-38)', 'patient_late (0-3 ≤ 35 ft, 3-27)') AS bucket_label,
    count(*) AS fga_count, printf('%.4f', avg(net)) AS mean_text,
    printf('%.4f', stddev_pop(net)) AS std_text, printf('%.4f', median(net)) AS median_text
FROM late
GROUP BY shot_bucket, early
"""
