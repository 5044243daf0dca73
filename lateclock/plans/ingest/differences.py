"""Preview the changes a forced refresh would make to stored games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from lateclock.operators.joins import LookupKeys, lookup_join
from lateclock.operators.labeling import replace_nan_with_null
from lateclock.operators.listing import count_rows_per_game
from lateclock.operators.normalize import parse_raw_plays
from lateclock.schemas import GAME_KEY
from lateclock.sources.inputs import LANDED_PLAYS, PLAY_FEED
from lateclock.workspace import materialize

# A play's content columns, excluding its key and derived columns.
VERSION_COLUMNS = (
    "clock",
    "team_id",
    "team_tricode",
    "person_id",
    "is_field_goal",
    "action_type",
    "shot_result",
    "score_home",
    "score_away",
    "location",
    "description",
    "shot_distance",
)


def compare_plays(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per play key whose distinct versions differ between the two DataFrames.

    Comparisons are null-safe, including on keys. Sets are compared by counting, first versions and
    then individual values, so a key with many versions is never collected into a single row.
    """
    # Use a struct as the join key so plays with a null period or action number still match.
    play_key = struct(*GAME_KEY, "period", "action_number").alias("step")
    in_store = col("in_store")
    in_feed = col("in_feed")
    flag_aggs = [bool_or(flag).alias(flag) for flag in ("in_store", "in_feed")]

    def tag_source(plays: DataFrame, is_stored: bool) -> DataFrame:
        source_flags = lit(is_stored).alias("in_store"), lit(not is_stored).alias(
            "in_feed"
        )
        return plays.select(play_key, *VERSION_COLUMNS, *source_flags)

    tagged = tag_source(stored, True).union(tag_source(incoming, False))
    versions = materialize(
        tagged.groupBy("step", *VERSION_COLUMNS).agg(*flag_aggs), "play-versions"
    )
    n_stored = col("n_stored")
    n_fresh = col("n_fresh")
    n_common = col("n_common")
    change = (
        when(n_stored == 0, "added").when(n_fresh == 0, "removed").otherwise("changed")
    )
    diffs = versions.groupBy("step").agg(
        count_if(in_store).alias("n_stored"),
        count_if(in_feed).alias("n_fresh"),
        count_if(in_store & in_feed).alias("n_common"),
    )
    diffs = diffs.filter(n_common < greatest(n_stored, n_fresh)).withColumn(
        "change_type", change
    )

    values = posexplode(array(*(col(name).cast("string") for name in VERSION_COLUMNS)))
    names = (
        when(bool_or(col("pos") == pos), name)
        for pos, name in enumerate(VERSION_COLUMNS)
    )
    column_diffs = (
        lookup_join(
            versions, diffs.filter("change_type = 'changed'"), ["step"], "left_semi"
        )
        .select("step", in_store, in_feed, values)
        .groupBy("step", "pos", "col")
        .agg(*flag_aggs)
        .filter(in_store != in_feed)
        .groupBy("step")
        .agg(array_compact(array(*names)).alias("names"))
    )
    changed_columns = coalesce("names", array()).alias("changed_columns")
    diff_report = diffs.join(column_diffs, "step", "left")
    return diff_report.select(
        "step.*", "change_type", n_stored, n_fresh, n_common, changed_columns
    )


def store_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that the feed would add, remove or change in the landed games."""
    landed = LANDED_PLAYS.read(spark, data_dir)
    feed = PLAY_FEED.read(spark, data_dir)
    common_games = count_rows_per_game(n_landed=landed, n_fed=feed).filter(
        "n_landed > 0 AND n_fed > 0"
    )
    game_keys = LookupKeys(common_games, GAME_KEY)
    stored, raw = (
        game_keys.matching(df.filter(game_keys.nearby)) for df in (landed, feed)
    )
    return compare_plays(replace_nan_with_null(stored), parse_raw_plays(raw))
