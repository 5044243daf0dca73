"""Deduplicate and upsert plays from a feed that resends and corrects them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lateclock.sources.batch_log import Batch, Table

PLAY_KEY = ("season", "game_id", "actionid")

_RECENCY_COLUMNS = ("logged_at", "feed_row")


def merge_versions(
    incoming: DataFrame, stored: DataFrame, tracked: Sequence[str]
) -> DataFrame:
    """Return the latest version of each play by `logged_at`, breaking ties by latest arrival.

    `first_arrived` is the play's minimum `feed_row` among the incoming rows. `before` holds the
    stored values of the `tracked` columns, and is null for a new play. Versions are selected with
    `max`, so the result is independent of batching and load order, and needs one shuffle and no
    join.
    """
    value_cols = [
        name for name in incoming.columns if name not in (*PLAY_KEY, *_RECENCY_COLUMNS)
    ]
    version = struct(*_RECENCY_COLUMNS, *value_cols).alias("version")
    new_versions = incoming.select(
        *PLAY_KEY, version, col("feed_row").alias("first_arrived")
    )
    stored_versions = stored.select(
        *PLAY_KEY, version, struct(*tracked).alias("before")
    )
    return (
        new_versions.unionByName(stored_versions, allowMissingColumns=True)
        .groupBy(*PLAY_KEY)
        .agg(
            F.max("version").alias("version"),
            F.min("first_arrived").alias("first_arrived"),
            F.max("before").alias("before"),
        )
        .select(*PLAY_KEY, "version.*", "first_arrived", "before")
    )


def write_changes(batch: Batch, table: Table, merged: DataFrame) -> None:
    """Upsert plays that are new or whose tracked columns differ from `before`.

    The table's `is_update` column distinguishes updates from inserts.
    """
    before = col("before")
    after = struct(*merged.schema["before"].dataType.names)
    changed = merged.filter(~before.eqNullSafe(after))
    batch.append(table, changed.withColumn("is_update", before.isNotNull()))
    batch.retire(table, batch.written(table).filter("is_update"))
