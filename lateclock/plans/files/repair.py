"""Repair a directory tree of per-game files after interrupted writes.

Only corrupt or incomplete games are rewritten. A tree is repaired in place only if the same run
created it, at `<output>/tree`; removed files are kept for inspection in `<output>/quarantine`. Any
other tree is treated as read-only, and its reloaded games are written as a patch to copy over it.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    regexp_extract,
    when,
    zeroifnull,
)

from lateclock.operators.hot_groups import HotGroups
from lateclock.operators.joins import filter_by_keys
from lateclock.operators.normalize import normalize_plays
from lateclock.plans.files.rewriting import restore_tree
from lateclock.schemas import GAME_KEY, PLAYS_SCHEMA
from lateclock.session import limit_codegen_method_size, use_smaller_partitions
from lateclock.sources import paths
from lateclock.sources.file_tree import (
    CONTINUED,
    copy_tree,
    for_each_row,
    list_files,
    open_folder,
    probe_files,
    base_file_path,
)
from lateclock.sources.inputs import PLAY_FEED
from lateclock.workspace import (
    materialize,
    new_folder,
    drop_materialized,
    scratch_space,
)

TREE = "tree"
STAGED = "staged"
QUARANTINE = "quarantine"

# A game counts as landed once this file is readable.
MAIN_FILE = "part-0.parquet"
UNFINISHED = ".partial"

_DATA_FILE = (
    r"\A(Season=(\d+)/Game_ID=(\d+))/"
    rf"([^/]*(?:\.parquet|{re.escape(UNFINISHED)})|{re.escape(MAIN_FILE + CONTINUED)}\d+)\z"
)


class WritableTree:
    """A tree that this run created in a new directory and can therefore safely modify."""

    def __init__(self, output: str, create_tree: Callable[[str], str]):
        self.output = output
        self.root = create_tree(paths.join(output, TREE))

    def mend(self, feed: DataFrame, tidy: bool) -> DataFrame:
        """Rewrite corrupt or incomplete games from the feed and return each game's status.

        If `tidy` is set, also quarantine all other unreadable or partially written files in the
        game directories. A readable Parquet file is never moved.
        """
        files, games = _assess_games(self.root, feed)
        should_quarantine = col("is_game_file") & (col("status") != "kept")
        if tidy:
            should_quarantine |= ~col("sound")
        to_quarantine = files.join(games.drop("folder"), list(GAME_KEY)).filter(
            should_quarantine
        )
        uri = paths.to_uri(feed.sparkSession, self.output)
        for_each_row(to_quarantine.select("file_path"), partial(_quarantine_files, uri))
        _reload_games(feed, games, self.output)
        drop_materialized(files)
        return games.drop("folder")


def repair_unreadable_games(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived game files and reload corrupt or incomplete games from the feed."""
    feed = PLAY_FEED.read(spark, data_dir)
    tree = WritableTree(
        output or new_folder(spark, "repair"), partial(restore_tree, spark, data_dir)
    )
    return tree.mend(feed, tidy=True)


def repair_tree(
    source_root: str, feed: DataFrame, output: str, whole: bool = False
) -> DataFrame:
    """Reload the corrupt or incomplete games under `source_root` into `<output>/tree`.

    If `whole` is set, also copy the valid files there. Return each game's status.
    """
    spark = feed.sparkSession
    if not paths.exists(spark, source_root):
        raise FileNotFoundError(f"there is no tree at {source_root}")
    if whole:
        return WritableTree(output, partial(copy_tree, spark, source_root)).mend(
            feed, tidy=True
        )
    if paths.exists(spark, patch_dir := paths.join(output, TREE)):
        raise FileExistsError(f"{patch_dir} exists already")
    files, games = _assess_games(source_root, feed)
    drop_materialized(files)
    _reload_games(feed, games, output)
    return games.drop("folder")


def _assess_games(root: str, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the games' data files, and each game's `folder`, `status` and `n_plays`."""
    folder, season, game_id, file_name = (
        regexp_extract("file_path", _DATA_FILE, group) for group in (1, 2, 3, 4)
    )
    has_main_file_name = file_name.isin(MAIN_FILE, MAIN_FILE + UNFINISHED)
    listed_files = list_files(feed.sparkSession, root).filter(
        col("file_path").rlike(_DATA_FILE)
    )
    files = probe_files(listed_files, root).select(
        "file_path",
        when(has_main_file_name, folder).alias("folder"),
        season.try_cast("long").alias("season"),
        game_id.alias("game_id"),
        (file_name == MAIN_FILE).alias("is_main"),
        (has_main_file_name | (base_file_path() != col("file_path"))).alias(
            "is_game_file"
        ),
        (col("readable") & ~file_name.endswith(UNFINISHED)).alias("sound"),
        "n_rows",
    )
    files = materialize(files, "game-files")
    games = files.groupBy(*GAME_KEY).agg(
        F.min("folder").alias("folder"),
        bool_or(col("sound") & col("is_main")).alias("landed"),
        F.sum(when(col("sound") & col("is_game_file"), col("n_rows"))).alias(
            "n_stored"
        ),
    )
    feed_counts = feed.groupBy(*GAME_KEY).agg(count("*").alias("n_fed"))
    is_landed = col("landed")
    in_feed = col("n_fed").isNotNull()
    games = games.dropna(subset="folder").join(feed_counts, list(GAME_KEY), "left")
    games = games.select(
        *GAME_KEY,
        "folder",
        when(is_landed, "kept")
        .when(in_feed, "repaired")
        .otherwise("missing")
        .alias("status"),
        when(is_landed, col("n_stored"))
        .otherwise(zeroifnull("n_fed"))
        .alias("n_plays"),
    )
    return files, materialize(games, "game-status")


def _reload_games(feed: DataFrame, games: DataFrame, output: str) -> None:
    """Write the games that need repair to a staging directory, then move each into the tree."""
    spark = feed.sparkSession
    games = games.filter(col("status") == "repaired")
    staging = f"{STAGED}/{uuid.uuid4().hex}"
    with scratch_space(spark), limit_codegen_method_size(spark), use_smaller_partitions(
        spark
    ):
        raw_plays = filter_by_keys(feed, games, GAME_KEY)
        plays = normalize_plays(
            raw_plays, HotGroups.counted(games, GAME_KEY, "n_plays")
        )
        # Partition by a derived column so the key columns stay in the file, as in all game files.
        staged = plays.select(
            *PLAYS_SCHEMA.names, concat_ws("-", *GAME_KEY).alias("game")
        )
        writer = staged.withColumnRenamed("season", "Season").write.partitionBy("game")
        writer.parquet(paths.join(output, staging))
    publish = partial(_publish_staged_games, paths.to_uri(spark, output), staging)
    for_each_row(games.select("folder", *GAME_KEY), publish)


def _quarantine_files(uri: str, files: Iterable[tuple[str]]) -> None:
    """Move files from the tree to quarantine. A retried task skips files already moved."""
    output_fs = open_folder(uri)
    for (path,) in files:
        target = posixpath.join(QUARANTINE, path)
        if not output_fs.get_file_info(target).is_file:
            output_fs.create_dir(posixpath.dirname(target))
            output_fs.move(posixpath.join(TREE, path), target)


def _publish_staged_games(
    uri: str, staging: str, games: Iterable[tuple[str, int, str]]
) -> None:
    """Move staged games into the tree, main file last. A retried task moves any remaining files."""
    output_fs = open_folder(uri)
    for folder, season, game_id in games:
        output_fs.create_dir(posixpath.join(TREE, folder))
        staged = output_fs.get_file_info(
            fs.FileSelector(f"{staging}/game={season}-{game_id}")
        )
        part_paths = sorted(info.path for info in staged if info.extension == "parquet")
        for index, part_path in reversed(list(enumerate(part_paths))):
            file_name = f"{MAIN_FILE}{CONTINUED}{index}" if index else MAIN_FILE
            output_fs.move(part_path, posixpath.join(TREE, folder, file_name))
