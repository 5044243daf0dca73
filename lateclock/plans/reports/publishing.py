"""Run the late-shot comparison on stored plays or a file tree, and write the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from lateclock.functions.display import bucket_label, four_decimals
from lateclock.operators.loading import DEFAULT_LOAD, LoadOptions
from lateclock.operators.shot_counts import (
    late_shot_cells,
    late_shot_counts,
    resolve_cell_nets,
)
from lateclock.operators.summary import SUMMARY, summarize
from lateclock.plans.files.inspection import summarize_file_coverage
from lateclock.plans.files.rewriting import restore_tree
from lateclock.plans.ingest.playoffs import load_feed, open_landed_store
from lateclock.plans.reports.markdown import (
    Coverage,
    render_report,
    render_results_table,
)
from lateclock.schemas import ANALYSIS_COLUMNS, GAME_KEY, PERIOD_KEY
from lateclock.settings import DEFAULT_RULES, DEFAULT_SEASONS, ClockRules, SeasonRange
from lateclock.sources import paths
from lateclock.sources.file_tree import GameFileTree, TreeScan, validate_tree_files
from lateclock.sources.inputs import LANDED_PLAYS
from lateclock.sources.play_store import PlayStore
from lateclock.workspace import materialize, new_folder, drop_materialized

REPORT_FILE = "report.md"
TABLE_FILE = "results.md"


def build_display_table(
    summary_df: DataFrame, rules: ClockRules = DEFAULT_RULES
) -> DataFrame:
    """Format a summary for display: sort by bucket, add labels and round to four decimals."""
    return summary_df.select(
        "shot_bucket",
        bucket_label(col("shot_bucket"), rules).alias("bucket_label"),
        "fga_count",
        four_decimals(col("mean_net_margin_delta")).alias("mean_text"),
        four_decimals(zeroifnull("std_net_margin_delta")).alias("std_text"),
        four_decimals(col("median_net_margin_delta")).alias("median_text"),
    ).orderBy("shot_bucket")


def summarize_game_coverage(games_df: DataFrame) -> DataFrame:
    """Return one row with the game count, season range and season count."""
    season_counts_df = games_df.groupBy("season").count()
    return season_counts_df.agg(
        zeroifnull(F.sum("count")).alias("n_games"),
        F.min("season").alias("season_from"),
        F.max("season").alias("season_to"),
        count("season").alias("n_seasons"),
    )


def write_plays_report(
    plays_df: DataFrame,
    path: str,
    rules: ClockRules = DEFAULT_RULES,
    seasons: SeasonRange = DEFAULT_SEASONS,
    lower_median: bool = False,
) -> DataFrame:
    """Write a report on all given plays to `path` and return the summary with coverage columns.

    `seasons` is not a filter. The report lists it next to the seasons found to highlight gaps.
    """
    summary_df = _compare_buckets(plays_df, rules, lower_median)
    coverage_df = summarize_game_coverage(plays_df.select(*GAME_KEY).distinct())
    return _publish_report(summary_df, coverage_df, path, rules, seasons)


def write_store_report(
    store: PlayStore,
    path: str,
    rules: ClockRules = DEFAULT_RULES,
    seasons: SeasonRange = DEFAULT_SEASONS,
    lower_median: bool = False,
) -> DataFrame:
    """Like `write_plays_report` for a store, using its games table to avoid a second scan."""
    summary_df = _compare_buckets(store.read(), rules, lower_median)
    return _publish_report(
        summary_df, summarize_game_coverage(store.games()), path, rules, seasons
    )


def write_tree_report(
    spark: SparkSession,
    root: str,
    path: str,
    rules: ClockRules = DEFAULT_RULES,
    seasons: SeasonRange = DEFAULT_SEASONS,
    lower_median: bool = False,
) -> DataFrame:
    """Like `write_plays_report` for a game file tree, counting each readable file as one game."""
    tree_agg = aggregate_tree(spark, root, rules)
    validate_tree_files(tree_agg.files, root, required=ANALYSIS_COLUMNS)
    return write_aggregate_report(tree_agg, path, rules, seasons, lower_median)


def aggregate_tree(spark: SparkSession, root: str, rules: ClockRules) -> TreeScan:
    """Scan a file tree once and materialize only file statuses and per-period aggregates."""
    df = (
        GameFileTree(spark, root)
        .read(("game_id", *ANALYSIS_COLUMNS, "shot_distance"))
        .rows
    )
    # Placeholder keys let each status row pass through the play aggregation as its own period.
    is_status = col("file").isNotNull()
    placeholders = {"game_id": "", "period": 0}
    keys = {
        name: when(is_status, value).otherwise(col(name))
        for name, value in placeholders.items()
    }
    cells_df = late_shot_cells(
        df.withColumns(keys), rules, period_key=("file", *PERIOD_KEY)
    )
    return TreeScan(materialize(cells_df, "tree-cells"))


def write_aggregate_report(
    tree_agg: TreeScan,
    path: str,
    rules: ClockRules,
    seasons: SeasonRange = DEFAULT_SEASONS,
    lower_median: bool = False,
) -> DataFrame:
    """Write a report from the result of `aggregate_tree`, then drop its materialized data."""
    summary_df = summarize(resolve_cell_nets(tree_agg.plays), lower_median=lower_median)
    coverage_df = summarize_file_coverage(tree_agg.files)
    report_df = _publish_report(
        materialize(summary_df, "summary"), coverage_df, path, rules, seasons
    )
    drop_materialized(tree_agg.rows)
    return report_df


def _compare_buckets(
    plays_df: DataFrame, rules: ClockRules, lower_median: bool = False
) -> DataFrame:
    """Summarize both buckets and materialize the result for reuse by the report and the caller."""
    summary_df = summarize(late_shot_counts(plays_df, rules), lower_median=lower_median)
    return materialize(summary_df, "summary")


def _publish_report(
    summary_df: DataFrame,
    coverage_df: DataFrame,
    path: str,
    rules: ClockRules,
    seasons: SeasonRange,
) -> DataFrame:
    """Write a report from a precomputed summary and return the summary with coverage columns."""
    results = build_display_table(summary_df, rules).collect()
    coverage = Coverage(**coverage_df.first().asDict())
    paths.write_text(
        summary_df.sparkSession, path, render_report(results, coverage, rules, seasons)
    )
    return summary_df.withColumns(
        {
            "total_fga": lit(sum(row["fga_count"] for row in results)).cast("long"),
            "n_games": lit(coverage.n_games).cast("long"),
            "season_from": lit(coverage.season_from).cast("int"),
            "season_to": lit(coverage.season_to).cast("int"),
            "n_seasons": lit(coverage.n_seasons).cast("long"),
            "skipped_corrupt_parquet": lit(coverage.skipped_corrupt_parquet).cast(
                "long"
            ),
        }
    )


def _resolve_output_path(spark: SparkSession, output: str | None, filename: str) -> str:
    return paths.join(output or new_folder(spark, "report"), filename)


def late_shot_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Compare window and patient shots by the change in score margin until the period ends."""
    plays_df = LANDED_PLAYS.read(spark, data_dir)
    path = _resolve_output_path(spark, output, REPORT_FILE)
    return write_plays_report(plays_df, path, rules, lower_median=True).drop(
        "skipped_corrupt_parquet"
    )


def file_tree_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the comparison directly on the game file tree, skipping unreadable files."""
    path = _resolve_output_path(spark, output, REPORT_FILE)
    report_df = write_tree_report(spark, restore_tree(spark, data_dir), path, rules)
    return report_df.select(*SUMMARY.names, "n_games", "skipped_corrupt_parquet")


def feed_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: LoadOptions = DEFAULT_LOAD,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Load the missing playoff games and, only if that succeeds, report on the whole store."""
    output = output or new_folder(spark, "run")
    store = open_landed_store(spark, data_dir, paths.join(output, "store"))
    written_count = load_feed(store, data_dir, options)
    report_df = write_store_report(
        store, paths.join(output, REPORT_FILE), rules, options.seasons
    )
    games_written = lit(written_count).cast("long").alias("games_written")
    return report_df.select(*SUMMARY.names, games_written, "n_games")


def report_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Write only the results table, with display labels and values rounded to four decimals."""
    display_df = build_display_table(
        _compare_buckets(LANDED_PLAYS.read(spark, data_dir), rules), rules
    )
    paths.write_text(
        spark,
        _resolve_output_path(spark, output, TABLE_FILE),
        render_results_table(display_df.collect()),
    )
    return display_df
