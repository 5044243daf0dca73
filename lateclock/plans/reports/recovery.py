"""Compare report results before and after repairing a corrupt game file tree."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lateclock.operators.summary import SUMMARY
from lateclock.plans.files.repair import WritableTree
from lateclock.plans.files.rewriting import restore_tree
from lateclock.plans.reports.publishing import aggregate_tree, write_aggregate_report
from lateclock.settings import DEFAULT_RULES, ClockRules
from lateclock.sources import paths
from lateclock.sources.inputs import PLAY_FEED
from lateclock.workspace import new_folder


def repair_to_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Report on the archived tree, repair only its corrupt games in place, and report again.

    Writes `before.md` and `after.md` to `output`. A stage with no readable files writes a report
    but returns no rows. Files that don't belong to a corrupt game are kept, even if unreadable.
    """
    feed_df = PLAY_FEED.read(spark, data_dir)
    tree = WritableTree(
        output or new_folder(spark, "recovery"), partial(restore_tree, spark, data_dir)
    )

    def write_stage_report(stage: str) -> DataFrame:
        tree_agg = aggregate_tree(spark, tree.root, rules)
        path = paths.join(tree.output, f"{stage}.md")
        columns = [
            lit(stage).alias("stage"),
            *SUMMARY.names,
            "n_games",
            "skipped_corrupt_parquet",
        ]
        return write_aggregate_report(tree_agg, path, rules).select(columns)

    def add_game_counts(df: DataFrame, n_reloaded: int, n_missing: int) -> DataFrame:
        counts = {"games_reloaded": n_reloaded, "games_missing": n_missing}
        return df.withColumns({name: lit(n).cast("long") for name, n in counts.items()})

    before_df = write_stage_report("before")
    status_counts = dict(
        tree.mend(feed_df, tidy=False).groupBy("status").count().collect()
    )
    n_reloaded = status_counts.get("repaired", 0)
    n_missing = status_counts.get("missing", 0)
    after_df = add_game_counts(write_stage_report("after"), n_reloaded, n_missing)
    return add_game_counts(before_df, 0, n_reloaded + n_missing).union(after_df)
