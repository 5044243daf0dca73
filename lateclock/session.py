"""Temporary Spark configs for individual steps. User-set values take precedence or are scaled.

These configs affect execution only, never results. Jobs that share a session also share its
configs, so each is reference-counted and restored only when the last step using it exits.
"""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
CHANGELOG_CHECKPOINTING_CONF = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[str, str]] = Counter()
_previous_conf_values: dict[tuple[str, str], str | None] = {}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB when starting streams, since state without a watermark outgrows the heap."""
    return _temporary_conf_defaults(
        spark,
        {
            STATE_STORE_PROVIDER_CONF: ROCKSDB_PROVIDER,
            CHANGELOG_CHECKPOINTING_CONF: "true",
        },
    )


def use_small_reader_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Read whole documents in small batches, since Spark's default of 4,096 takes about 500 MB."""
    return _temporary_conf_defaults(spark, {READER_BATCH_SIZE_CONF: "64"})


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism to avoid one task per single-file game directory."""
    return _temporary_conf_defaults(
        spark, {LISTING_PARALLELISM_CONF: str(spark.sparkContext.defaultParallelism)}
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap generated method size in wide stages: parsing fused with a join exceeds the JIT limit.

    An oversized method would be interpreted for every row. With this cap, Spark splits it instead.
    """
    return _temporary_conf_defaults(spark, {HUGE_METHOD_LIMIT_CONF: "8000"})


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each write commits. Use for a series of large writes."""
    return _temporary_conf_defaults(spark, {SHUFFLE_CLEANUP_CONF: "true"})


def use_smaller_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use two thirds of the session's advisory partition size when sorting parsed plays.

    AQE sizes partitions by compressed bytes. Plays compress well but are no smaller in memory.
    """
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_bytes = math.ceil(
        to_bytes(spark.conf.get(ADVISORY_PARTITION_SIZE_CONF)) * 2 / 3
    )
    return _temporary_conf(
        spark, {ADVISORY_PARTITION_SIZE_CONF: str(size_bytes)}, overriding=True
    )


def _temporary_conf_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> AbstractContextManager[None]:
    return _temporary_conf(spark, values, overriding=False)


@contextmanager
def _temporary_conf(
    spark: SparkSession, values: Mapping[str, str], overriding: bool
) -> Iterator[None]:
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        current_values = {key: spark.conf.get(key, None) for key in values}
        managed_keys = [
            k
            for k in values
            if overriding or _conf_ref_counts[session_id, k] or not current_values[k]
        ]
        for key in managed_keys:
            if not _conf_ref_counts[session_id, key]:
                _previous_conf_values[session_id, key] = current_values[key]
                spark.conf.set(key, values[key])
            _conf_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _conf_ref_counts[session_id, key] -= 1
                if not _conf_ref_counts[session_id, key]:
                    del _conf_ref_counts[session_id, key]
                    if previous_value := _previous_conf_values.pop((session_id, key)):
                        spark.conf.set(key, previous_value)
                    else:
                        spark.conf.unset(key)
