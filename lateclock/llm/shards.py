"""Write token ids to binary shards in training order, for resumable sequential reads.

Documents are concatenated and split into fixed-length sequences. A seeded permutation assigns each
sequence a slot (its position in training order). Each shard stores a range of slots at a fixed
stride, so the slot alone determines the file and byte offset to resume from.

    manifest.json         the `ShardSet`; written last, so a folder without it is incomplete
    shard-00000000.bin    raw little-endian token ids
    index/                Parquet: the source documents and checksum of each sequence
"""

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from lateclock.llm.feistel import FeistelPermutation
from lateclock.llm.texts import (
    sizes_to_offsets,
    from_bytes,
    concat_ranges,
    chunk_rows,
    to_bytes,
)
from lateclock.llm.tokens import Encoder, order_documents, tokenize
from lateclock.session import enable_shuffle_cleanup
from lateclock.sources import paths
from lateclock.sources.file_tree import open_folder
from lateclock.workspace import drop_materialized

MANIFEST = "manifest.json"

_FRAGMENT_SCHEMA = "slot long, offset long, doc_id long, start long, ids binary"
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence_id": pa.int64(),
        "file_name": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "crc32": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class ShardSet:
    """Shard metadata needed to locate any slot. Only the last sequence is padded."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    pad_id: int
    seed: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps sequence ids to slots."""
        return FeistelPermutation(self.n_sequences, self.seed)

    def slots(self, shard_id: int) -> range:
        first_slot = shard_id * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def write_shards(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    seed: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    waves: int = 4,
) -> ShardSet:
    """Write tokenized documents to `folder`, which must be new and accessible to all executors.

    The output is deterministic for the same rows and seed. Every row is written, including
    duplicates and rows with a null id. Null or empty text yields only the end-of-document token,
    and empty input yields no shards.

    Shards are written in `waves` passes to limit how much token data is shuffled at once. Each
    task streams its shard to a unique temporary file and then renames it; task retries are
    idempotent.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive"
        )
    spark = docs.sparkSession
    if paths.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    ordered_docs = order_documents(tokenize(docs, encoder), [col("n_tokens")])
    layout = (
        sequence_length,
        sequences_per_shard,
        encoder.dtype.str,
        encoder.end_id,
        seed,
    )
    shards = ShardSet(int(ordered_docs.totals[0]), *layout)
    write_fn = partial(
        _write_shard_files, shards=shards, folder=paths.to_uri(spark, folder)
    )

    wave_bounds = sorted({shards.n_shards * wave // waves for wave in range(waves + 1)})
    for start, end in pairwise(wave_bounds):
        split_fn = partial(
            _split_into_fragments, shards=shards, wanted=range(start, end)
        )
        partition_id = (expr(f"slot div {sequences_per_shard}") - start).cast("int")
        index_df = (
            ordered_docs.ids.map_rejoined(ordered_docs.rows, split_fn, _FRAGMENT_SCHEMA)
            .repartitionById(end - start, partition_id)
            .sortWithinPartitions("slot", "offset")
            .mapInArrow(write_fn, from_arrow_schema(_INDEX_SCHEMA))
        )
        with enable_shuffle_cleanup(spark):
            index_df.write.parquet(paths.join(folder, "index", f"from-{start:08d}"))
    paths.write_text(spark, paths.join(folder, MANIFEST), json.dumps(asdict(shards)))
    drop_materialized(ordered_docs.table, ordered_docs.ids.table)
    return shards


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per sequence with its `slot`, `sequence_id`, `file_name` and `byte_offset`.

    `n_tokens` excludes padding, while `crc32` covers the full stride. Document `doc_ids[i]` starts
    at `offsets[i]` in the sequence, which is token offset `doc_starts[i]` in that document.
    """
    shards = ShardSet(
        **json.loads(paths.read_text(spark, paths.join(folder, MANIFEST)))
    )
    if not shards.n_sequences:
        return spark.createDataFrame([], from_arrow_schema(_INDEX_SCHEMA))
    reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
    return reader.parquet(paths.join(folder, "index"), recursiveFileLookup=True)


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from `first_slot`, without Spark, as a trainer would.

    `folder` must be a URI or an absolute path.
    """
    fs = open_folder(folder)
    with fs.open_input_stream(MANIFEST) as manifest:
        shards = ShardSet(**json.loads(manifest.read()))
    for shard_id in range(first_slot // shards.sequences_per_shard, shards.n_shards):
        slots = shards.slots(shard_id)
        with fs.open_input_file(_shard_file_name(shard_id)) as file:
            for slot in range(max(first_slot, slots.start), slots.stop):
                sequence_bytes = file.read_at(
                    shards.stride, (slot - slots.start) * shards.stride
                )
                yield np.frombuffer(
                    sequence_bytes, shards.dtype, shards.sequence_length
                )


def _shard_file_name(shard_id: int) -> str:
    return f"shard-{shard_id:08d}.bin"


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], shards: ShardSet, wanted: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the fragments for the `wanted` shards."""
    seq_len = shards.sequence_length
    itemsize = np.dtype(shards.dtype).itemsize
    for batch in chunk_rows(batches, "ids"):
        doc_start = batch["before"].flatten().to_numpy()
        doc_end = doc_start + batch["n_tokens"].to_numpy()
        counts = (doc_end - 1) // seq_len - doc_start // seq_len + 1
        doc_idx = np.repeat(np.arange(len(batch)), counts)
        seq_id = concat_ranges(doc_start // seq_len, counts)
        start = np.maximum(seq_id * seq_len, doc_start[doc_idx])
        end = np.minimum((seq_id + 1) * seq_len, doc_end[doc_idx])
        slot = shards.order.forward(seq_id)
        fragments = {
            "slot": slot,
            "offset": start % seq_len,
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": start - doc_start[doc_idx],
            "ids": from_bytes(
                to_bytes(batch["ids"])[0], sizes_to_offsets(end - start) * itemsize
            ),
        }
        shard_id = slot // shards.sequences_per_shard
        yield pa.record_batch(fragments).filter(
            (shard_id >= wanted.start) & (shard_id < wanted.stop)
        )


def _write_shard_files(
    batches: Iterator[pa.RecordBatch], shards: ShardSet, folder: str
) -> Iterator[pa.RecordBatch]:
    """Write shard files and yield their index rows. Input must be sorted by slot and offset."""
    fs = open_folder(folder)
    fragments = (
        row for batch in chunk_rows(batches, "ids") for row in batch.to_pylist()
    )
    for shard_id, group in groupby(
        fragments, lambda row: row["slot"] // shards.sequences_per_shard
    ):
        temp_name = f".{_shard_file_name(shard_id)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_name, None, buffer_size=1 << 20) as file:
            for entries in batched(
                _write_sequences(group, file, shards, shard_id), 1024
            ):
                yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)
        fs.move(temp_name, _shard_file_name(shard_id))


def _write_sequences(
    fragments: Iterable[dict], file: pa.NativeFile, shards: ShardSet, shard_id: int
) -> Iterator[dict]:
    slots = shards.slots(shard_id)
    sequence_ids = shards.order.inverse(np.array(slots)).tolist()
    padding = np.full(shards.sequence_length, shards.pad_id, shards.dtype)
    by_slot = groupby(fragments, itemgetter("slot"))
    for sequence_id, (slot, group) in zip(sequence_ids, by_slot, strict=True):
        slot_fragments = list(group)
        token_bytes = b"".join(fragment["ids"] for fragment in slot_fragments)
        n_tokens = len(token_bytes) // padding.itemsize
        sequence_bytes = token_bytes + padding[n_tokens:].tobytes()
        file.write(sequence_bytes)
        yield {
            "slot": slot,
            "sequence_id": sequence_id,
            "file_name": _shard_file_name(shard_id),
            "byte_offset": (slot - slots.start) * shards.stride,
            "n_tokens": n_tokens,
            "crc32": zlib.crc32(sequence_bytes),
            "doc_ids": [fragment["doc_id"] for fragment in slot_fragments],
            "doc_starts": [fragment["start"] for fragment in slot_fragments],
            "offsets": [fragment["offset"] for fragment in slot_fragments],
        }
