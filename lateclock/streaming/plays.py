"""Play-level tables, updated incrementally from the live feed.

These jobs need the full play history, so they use their output tables as state. Each micro-batch
reads back only the affected games.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from lateclock.functions.shots import value_for_side, has_side, is_shot_type
from lateclock.operators.joins import lookup_join
from lateclock.operators.normalize import parse_raw_plays, with_running_scores
from lateclock.operators.versions import PLAY_KEY, merge_versions, write_changes
from lateclock.schemas import (
    BOOLEAN,
    SEASON_PARTITION_COLUMNS,
    DOUBLE,
    FEED_SCHEMA,
    GAME_KEY,
    LONG,
    PLAYS_SCHEMA,
    STRING,
    select_fields,
    schema,
)
from lateclock.settings import AWAY, DEFAULT_RULES, HOME, ClockRules
from lateclock.sources.batch_log import Batch, Table
from lateclock.sources.inputs import PLAY_FEED
from lateclock.streaming.runner import CATCH_UP_TRIGGER, Pace, run_stream
from lateclock.workspace import materialize

REPLY_SECONDS = 180
INSTANTS_PER_SHARE = 1_000

# Join key for shots and replies: game, period and the replying side.
_EXCHANGE = (*GAME_KEY, "period", "location")
_VERSION_KEY = [*PLAY_KEY, "logged_at"]
_COPY = ("feed_row", "clock", "actiontype")

PLAY_VERSIONS = Table(
    "play_versions",
    select_fields(FEED_SCHEMA, [*_VERSION_KEY, *_COPY]),
    partition_by=SEASON_PARTITION_COLUMNS,
    sought_by=GAME_KEY,
)
UNDATED_ROWS = Table("undated_rows", FEED_SCHEMA)

_SCORED_VERSION = schema(
    select_fields(FEED_SCHEMA, [*PLAY_KEY, "logged_at", "feed_row"]),
    select_fields(
        PLAYS_SCHEMA, ["period", "action_number", "score_home", "score_away"]
    ),
)
_RUNNING = ["score_home_ff", "score_away_ff"]
RUNNING_SCORES = Table(
    "running_scores",
    schema(_SCORED_VERSION, select_fields(PLAYS_SCHEMA, _RUNNING), is_update=BOOLEAN),
    key=PLAY_KEY,
    partition_by=SEASON_PARTITION_COLUMNS,
)

SHOTS = Table(
    "shots",
    schema(
        select_fields(FEED_SCHEMA, [*GAME_KEY, "feed_row", "logged_at", "location"]),
        select_fields(PLAYS_SCHEMA, ["period", "seconds_remaining"]),
    ),
    partition_by=SEASON_PARTITION_COLUMNS,
    sought_by=GAME_KEY,
)
SHOT_REPLIES = Table(
    "shot_replies",
    schema(
        shot_row=LONG,
        reply_row=LONG,
        game_id=STRING,
        period=LONG,
        shot_seconds=DOUBLE,
        reply_seconds=DOUBLE,
    ),
)


def _append_new_versions(batch: Batch, arrived: DataFrame) -> None:
    batch.append(UNDATED_ROWS, arrived.filter(col("logged_at").isNull()))
    # Unlike a streaming dropDuplicates, this partially aggregates duplicates before the shuffle.
    versions_df = (
        arrived.filter(col("logged_at").isNotNull())
        .groupBy(*_VERSION_KEY)
        .agg(F.min(struct(*_COPY)).alias("copy"))
        .select(*_VERSION_KEY, "copy.*")
    )
    existing_df = batch.log.read_matching(PLAY_VERSIONS, arrived, GAME_KEY)
    batch.append(
        PLAY_VERSIONS, versions_df.join(existing_df, _VERSION_KEY, "left_anti")
    )


def stream_dedup_plays(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Deduplicate the feed by play version, dropping resends and keeping corrections."""
    feed_df = PLAY_FEED.stream(spark, data_dir, pace.files_per_batch)
    return run_stream(feed_df, _append_new_versions, output, pace).read(PLAY_VERSIONS)


def _update_running_scores(batch: Batch, arrived: DataFrame) -> None:
    existing_df = batch.log.read_matching(RUNNING_SCORES, arrived, GAME_KEY)
    plays_df = materialize(
        merge_versions(arrived, existing_df, ["feed_row", *_RUNNING]), "versions"
    )
    write_changes(
        batch, RUNNING_SCORES, with_running_scores(plays_df, arrival="actionid")
    )


def stream_running_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Maintain each play's running score, recomputing it after late or corrected earlier plays."""
    plays_df = parse_raw_plays(PLAY_FEED.stream(spark, data_dir, pace.files_per_batch))
    log = run_stream(
        plays_df.select(_SCORED_VERSION.names), _update_running_scores, output, pace
    )
    return log.read(RUNNING_SCORES).select(
        *PLAY_KEY, "period", "action_number", *_RUNNING
    )


def pair_with_replies(df: DataFrame, rules: ClockRules) -> DataFrame:
    """Pair each shot in the clock window with opponent shots logged in the next three minutes.

    Only pairs with at least one `is_new` shot are returned. Distinct timestamps are joined first
    and then expanded to rows, so shots sharing a timestamp cost no more than their output pairs.
    """

    def select_for_role(
        source_df: DataFrame, role: str, replying_side: Column
    ) -> DataFrame:
        return source_df.select(
            *_EXCHANGE[:-1],
            replying_side.alias("location"),
            unix_micros("logged_at").alias(f"{role}_at"),
            col("is_new").alias(f"{role}_is_new"),
            col("feed_row").alias(f"{role}_row"),
            col("seconds_remaining").alias(f"{role}_seconds"),
        )

    shots_df = df.filter(
        col("seconds_remaining").between(rules.window_low, rules.window_high)
    )
    shots_df = select_for_role(shots_df, "shot", value_for_side(lit(AWAY), lit(HOME)))
    replies_df = select_for_role(df, "reply", col("location"))
    shot_key, reply_key = (
        [*_EXCHANGE, f"{r}_at", f"{r}_is_new"] for r in ("shot", "reply")
    )
    timestamps_df = _range_join_timestamps(
        shots_df[shot_key].distinct(), replies_df[reply_key].distinct()
    )
    pairs_df = lookup_join(
        lookup_join(shots_df, timestamps_df, shot_key), replies_df, reply_key
    )
    return pairs_df.select(SHOT_REPLIES.schema.names)


def _range_join_timestamps(shots_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Range join each shot to the replies in its own three-minute bin and the next one.

    To handle skew, replies in large bins are salted and shots are replicated for each salt value.
    """
    bin_micros = REPLY_SECONDS * 1_000_000
    bin_key = [*_EXCHANGE, "bin"]
    shot_at = col("shot_at")
    reply_at = col("reply_at")
    n_salts = col("n_shares")
    replies_df = replies_df.withColumn(
        "bin", reply_at - pmod(reply_at, lit(bin_micros))
    )
    bins_df = replies_df.groupBy(bin_key).agg(
        ceil(count("*") / INSTANTS_PER_SHARE).alias("n_shares"),
        F.min(reply_at).alias("first_at"),
        F.max(reply_at).alias("last_at"),
    )
    shot_bin = shot_at - pmod(shot_at, lit(bin_micros))
    shots_df = shots_df.withColumn(
        "bin", explode(array(shot_bin, shot_bin + bin_micros))
    )
    replicated_df = (
        lookup_join(shots_df, bins_df, bin_key)
        .filter((col("last_at") > shot_at) & (col("first_at") <= shot_at + bin_micros))
        .withColumn("share", explode(sequence(lit(0), n_salts - 1)))
    )
    salt = pmod(xxhash64(reply_at), n_salts).alias("share")
    salted_df = lookup_join(replies_df, bins_df, bin_key).select(
        *replies_df.columns, salt
    )
    is_new = col("shot_is_new") | col("reply_is_new")
    pairs_df = replicated_df.join(salted_df.hint("shuffle_hash"), [*bin_key, "share"])
    return pairs_df.filter((reply_at - shot_at).between(1, bin_micros) & is_new)


def stream_shot_replies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = CATCH_UP_TRIGGER,
    rules: ClockRules = DEFAULT_RULES,
) -> DataFrame:
    """Pair shots in the clock window with replies, appending each pair once both have arrived."""

    def append_pairs(batch: Batch, arrived: DataFrame) -> None:
        batch.append(SHOTS, arrived)
        new_df = batch.written(SHOTS)
        existing_df = batch.log.read_matching(SHOTS, new_df, GAME_KEY)
        df = new_df.withColumn("is_new", lit(True)).union(
            existing_df.withColumn("is_new", lit(False))
        )
        batch.append(SHOT_REPLIES, pair_with_replies(df, rules))

    shots_df = (
        parse_raw_plays(PLAY_FEED.stream(spark, data_dir, pace.files_per_batch))
        .filter(is_shot_type() & has_side())
        .dropna(subset=["logged_at", "period"])
        .select(SHOTS.schema.names)
    )
    return run_stream(shots_df, append_pairs, output, pace).read(SHOT_REPLIES)
