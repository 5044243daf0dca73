"""Write a stream to a batch log with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lateclock.session import use_rocksdb_state_store
from lateclock.sources import paths
from lateclock.sources.batch_log import Batch, BatchLog, Table
from lateclock.workspace import new_folder, scratch_space


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings: process available input and stop, or keep running if `interval` is set."""

    files_per_batch: int = 10_000
    interval: str | None = None


CATCH_UP_TRIGGER = Pace()


def run_stream(
    stream_df: DataFrame,
    batch_fn: Callable[[Batch, DataFrame], object],
    output: str | None,
    options: Pace,
) -> BatchLog:
    """Call `batch_fn` on each micro-batch and commit its writes together with the micro-batch ID.

    Spark replays the last micro-batch after a restart, so it is skipped if already committed.
    """
    spark = stream_df.sparkSession
    log = BatchLog(spark, output or new_folder(spark, "stream"), folding=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= log.newest().micro_batch:
            # Spark commits its state store only if the micro-batch is consumed.
            batch_df.write.save(format="noop", mode="append")
            return
        with scratch_space(spark), log.batch(batch_id) as batch:
            batch_fn(batch, batch_df)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with use_rocksdb_state_store(spark):
        query = writer.start(checkpointLocation=paths.join(log.root, "_checkpoint"))
    query.awaitTermination()
    return log


def upsert_stream_aggregates(
    aggregates: DataFrame, table: Table, output: str | None, options: Pace
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into a table, and return the table."""
    log = run_stream(
        aggregates, lambda batch, updates: batch.upsert(table, updates), output, options
    )
    return log.read(table)
