"""Read game files with schema drift as one table, and compact plays into a few large files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from lateclock.functions.identifiers import season_of_path
from lateclock.schemas import GAME_KEY, LONG, PLAYS_SCHEMA, STRING, schema
from lateclock.sources.batch_log import Table
from lateclock.sources.file_tree import (
    GameFileTree,
    validate_tree_files,
    unpack_archive,
)
from lateclock.sources.inputs import GAME_FILES
from lateclock.sources.play_store import PlayStore, open_store
from lateclock.workspace import new_folder, scratch_space

SKIPPED_FILES = Table(
    "skipped_files", schema(file_path=STRING, n_bytes=LONG, problem=STRING)
)


def restore_tree(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Extract the files archived in `game_files` into a new directory tree and return its root."""
    return unpack_archive(
        GAME_FILES.read(spark, data_dir), root or new_folder(spark, "tree")
    )


def read_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all readable game files with a unified schema."""
    return read_tree_plays(GameFileTree(spark, restore_tree(spark, data_dir)))


def read_tree_plays(tree: GameFileTree) -> DataFrame:
    """Return a tree's plays with their `file_path`. Raise an error if no file is readable."""
    content = tree.read()
    # isEmpty() stops at the first row, so this usually opens only a few files.
    if content.plays.isEmpty():
        validate_tree_files(content.files, tree.root)
    return content.plays


def compact_tree(root: str, target: PlayStore) -> None:
    """Compact a tree's readable files into a new store and record the skipped files.

    The source tree is not modified. Each row is stored with its file path, which also supplies the
    season when it is null.
    """
    _require_new_store(target)
    spark = target.log.spark
    season = coalesce("season", season_of_path(col("file_path")))
    store = PlayStore(target.log, columns=schema(PLAYS_SCHEMA, file_path=STRING))
    with scratch_space(spark), store.log.batch() as batch:
        tree = GameFileTree(spark, root)
        store.write_plays(
            batch,
            _repartition_for_write(read_tree_plays(tree).withColumn("season", season)),
        )
        skipped = tree.files_other_than(
            batch.written(store.table).select("file_path").distinct()
        )
        batch.append(SKIPPED_FILES, skipped.filter(~col("readable")).hint("rebalance"))


def compact_store(source: PlayStore, target: PlayStore) -> None:
    """Compact a store's current plays into a new store, dropping superseded and pruned rows."""
    _require_new_store(target)
    target.import_plays(_repartition_for_write(source.read()))


def _require_new_store(store: PlayStore) -> None:
    if store.log.numbers():
        raise FileExistsError(f"there is a store at {store.log.root} already")


def _repartition_for_write(plays: DataFrame) -> DataFrame:
    """Rebalance by season and sort within partitions to produce well-sized, sorted files.

    Spark splits large seasons and coalesces small ones.
    """
    rebalanced = plays.hint("rebalance", "season")
    return rebalanced.sortWithinPartitions(*GAME_KEY, "period", "action_number")


def compact_file_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small game files into a few with a unified schema, and summarize each stored game."""
    store = open_store(spark, output)
    compact_tree(restore_tree(spark, data_dir), store)
    return (
        store.read()
        .groupBy(*GAME_KEY)
        .agg(
            count("*").alias("n_plays"),
            count("shot_distance").alias("n_with_distance"),
            F.max("score_home_ff").alias("max_home"),
            F.max("score_away_ff").alias("max_away"),
        )
    )
