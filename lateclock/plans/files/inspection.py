"""Check game files for readability, schema drift and coverage using their Parquet footers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lateclock.functions.identifiers import season_of_path
from lateclock.schemas import ANALYSIS_COLUMNS
from lateclock.sources.inputs import GAME_FILES
from lateclock.sources.parquet_files import probe_archive
from lateclock.workspace import materialize

MAX_SKIPPED_PATHS_SHOWN = 8


def probe_game_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each Parquet file is readable without fully decoding it, and warn if it is not."""
    season = season_of_path(col("file_path")).alias("season")
    probed = probe_archive(GAME_FILES.read(spark, data_dir))
    return probed.select("file_path", season, "readable", "n_rows", "n_bytes")


def _count_schema_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readable files and their rows per distinct schema (`columns`)."""
    return (
        probe_archive(GAME_FILES.read(spark, data_dir))
        .filter("readable")
        .groupBy("columns")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_rows").alias("n_rows"),
            F.min("file_path").alias("first_path"),
        )
    )


def file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files by column name and stored type to find schema drift that needs a rewrite."""
    variants = materialize(_count_schema_variants(spark, data_dir), "schema-variants")
    total_files = variants.agg(F.sum("n_files")).scalar()
    column_window = Window.partitionBy("column_name")
    return (
        variants.select(inline("columns"), "n_files", "n_rows")
        .groupBy("column_name", "stored_type")
        .agg(F.sum("n_files").alias("n_files"), F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "n_files_without", total_files - F.sum("n_files").over(column_window)
        )
        .withColumn("drifted", count("*").over(column_window) > 1)
    )


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files missing each required analysis column; set `fatal` if no file has it."""
    variants = _count_schema_variants(spark, data_dir)
    column_checks = []
    for name in ANALYSIS_COLUMNS:
        is_missing = ~array_contains("columns.column_name", name)
        column_checks.append(
            struct(
                lit(name).alias("column_name"),
                zeroifnull(F.sum(when(is_missing, col("n_files")))).alias(
                    "n_files_missing"
                ),
                zeroifnull(F.sum(when(is_missing, col("n_rows")))).alias(
                    "n_rows_affected"
                ),
                F.min(when(is_missing, col("first_path"))).alias("first_path"),
                (count_if(~is_missing) == 0).alias("fatal"),
            )
        )
    return variants.agg(array(*column_checks).alias("findings")).select(
        inline("findings")
    )


def summarize_file_coverage(files: DataFrame) -> DataFrame:
    """Summarize probed files in one row: readable games, seasons covered and skipped files."""
    readable = col("readable")
    season = when(readable, season_of_path(col("file_path")))
    skipped_sample = (
        files.filter(~readable).orderBy("file_path").limit(MAX_SKIPPED_PATHS_SHOWN)
    )
    sample_paths = skipped_sample.agg(sort_array(collect_list("file_path"))).scalar()
    return files.agg(
        count_if(readable).alias("n_games"),
        F.min(season).alias("season_from"),
        F.max(season).alias("season_to"),
        count_distinct(season).alias("n_seasons"),
        count_if(~readable).alias("skipped_corrupt_parquet"),
    ).withColumn("skipped_corrupt_sample", sample_paths)


def file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the games and seasons in readable files, and list the first few unreadable paths."""
    probed = probe_archive(GAME_FILES.read(spark, data_dir)).select(
        "file_path", "readable"
    )
    return summarize_file_coverage(materialize(probed, "probed-files"))
