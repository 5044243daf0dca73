"""Registry of jobs by name, used by the CLI and schedulers."""

from lateclock.plans.analysis import (
    box_scores,
    clock,
    comparison,
    estimates,
    gaps,
    periods,
    possessions,
    quality,
    refresh,
    teams,
)
from lateclock.plans.files import inspection, repair, rewriting
from lateclock.plans.ingest import (
    corrections,
    differences,
    documents,
    feed,
    playoffs,
    schedule,
)
from lateclock.plans.models import (
    adjustment,
    bootstrap,
    clock_values,
    ratings,
    shot_quality,
    situations,
    styles,
    win_probability,
)
from lateclock.plans.reports import publishing, recovery
from lateclock.streaming import monitoring, plays, responses, summary

JOBS = {
    job.__name__: job
    for job in (
        corrections.merge_play_corrections,
        differences.store_feed_diff,
        documents.fetch_outcomes,
        documents.ingest_json_responses,
        documents.sync_fetched_games,
        feed.parse_game_clock,
        feed.forward_fill_scores,
        feed.carry_scores_across_periods,
        feed.feed_coercion_profile,
        feed.feed_quarantine,
        playoffs.ingest_playoffs,
        playoffs.ingest_incremental,
        playoffs.ingest_forced_refresh,
        playoffs.ingest_capped_backfill,
        playoffs.resume_load,
        playoffs.ingest_audit_records,
        playoffs.narrow_season_range,
        schedule.playoff_game_ids,
        schedule.season_ingest_status,
        inspection.probe_game_files,
        inspection.file_schema_drift,
        inspection.required_column_check,
        inspection.file_coverage,
        repair.repair_unreadable_games,
        rewriting.read_drifted_files,
        rewriting.compact_file_tree,
        publishing.late_shot_report,
        publishing.file_tree_report,
        publishing.feed_to_report,
        publishing.report_table,
        recovery.repair_to_report,
        box_scores.player_box_scores,
        clock.settings_sweep,
        clock.best_window_search,
        clock.net_by_clock_second,
        clock.heave_distance_profile,
        comparison.shot_margins,
        comparison.label_late_shots,
        comparison.bucket_summary_exact,
        comparison.bucket_summary_with_overtime,
        comparison.season_period_cube,
        comparison.net_distribution,
        comparison.net_including_shot,
        estimates.net_quantiles_approx,
        estimates.distinct_coverage_approx,
        estimates.frequent_shooters_approx,
        estimates.sample_games_by_season,
        gaps.bucket_gap_test,
        gaps.game_script_adjusted_gap,
        gaps.matched_shot_gap,
        periods.period_end_scores,
        periods.plays_with_period_end,
        periods.lead_at_clock_marks,
        periods.period_line_scores,
        possessions.ball_back_rate,
        possessions.possession_spells,
        possessions.true_possessions,
        possessions.deliberate_early_shot_audit,
        possessions.two_for_one_payoff,
        quality.shot_filter_funnel,
        quality.play_sequence_anomalies,
        quality.doubtful_period_ends,
        quality.final_score_reconciliation,
        refresh.incremental_summary_refresh,
        teams.team_window_usage,
        teams.top_late_shooters,
        teams.team_rolling_window_use,
        teams.win_rate_by_window_use,
        adjustment.net_regression,
        adjustment.shooter_adjusted_gap,
        adjustment.propensity_weighted_gap,
        bootstrap.bootstrap_gap_interval,
        clock_values.clock_state_values,
        ratings.team_strength_ratings,
        shot_quality.shot_quality_model,
        situations.situational_window_effect,
        styles.shooter_style_clusters,
        styles.gap_by_shooter_style,
        win_probability.win_probability_model,
        win_probability.late_shot_win_value,
        monitoring.stream_period_scoreboard,
        monitoring.stream_feed_health,
        monitoring.stream_game_sessions,
        monitoring.stream_file_coverage,
        plays.stream_dedup_plays,
        plays.stream_running_scores,
        plays.stream_shot_replies,
        responses.stream_ingest_responses,
        summary.stream_bucket_summary,
    )
}
