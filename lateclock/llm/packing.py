"""Sequence packing by power-of-two decomposition, without padding or cross-document sequences.

Each document is split by the binary representation of its token count, longest chunk first. Each
chunk is a training sequence, and sequences are bucketed by length so that batches drawn from a
bucket have the same shape (Pouransari et al., "Dataset Decomposition").
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from lateclock.llm.texts import (
    sizes_to_offsets,
    from_bytes,
    concat_ranges,
    chunk_rows,
    to_bytes,
)
from lateclock.llm.tokens import Encoder, order_documents, tokenize

MAX_LENGTH = 2048

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
    "bucket_index long, ids binary"
)


def pack_documents(
    docs: DataFrame, encoder: Encoder, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Return one row per sequence, with a power-of-two `length` of at most `max_length`.

    `ids` holds the token ids (little-endian uint32) from offset `start` of document `doc_id`, which
    has `doc_tokens` tokens. `bucket_index` numbers sequences of the same length from 0, in
    pseudo-random document order. `sequence_id` numbers all sequences, longest bucket first. Both
    are contiguous and independent of the input partitioning.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    one sequence containing only the end token. A long text yields as many full sequences as fit.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    powers = range(max_length.bit_length() - 1, -1, -1)
    lengths = np.array([1 << power for power in powers])
    quotient_cols = [shiftright("n_tokens", power) for power in powers]
    count_cols = [quotient_cols[0], *(quotient % 2 for quotient in quotient_cols[1:])]
    ordered_docs = order_documents(tokenize(docs, encoder), count_cols)
    bucket_offsets = sizes_to_offsets(ordered_docs.totals)
    dtype = encoder.dtype

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_rows(batches, "ids"):
            n_tokens = batch["n_tokens"].to_numpy()
            start_indices = batch["before"].flatten().to_numpy()
            quotients = n_tokens[:, None] // lengths
            counts = np.column_stack([quotients[:, 0], quotients[:, 1:] % 2]).ravel()
            doc_index, bucket = np.divmod(
                np.repeat(np.arange(len(counts)), counts), len(lengths)
            )
            bucket_index = concat_ranges(start_indices, counts)
            token_offsets = sizes_to_offsets(lengths[bucket])
            ids = to_bytes(batch["ids"])[0].view(dtype).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "start": token_offsets[:-1] - sizes_to_offsets(n_tokens)[doc_index],
                    "length": lengths[bucket],
                    "doc_tokens": n_tokens[doc_index],
                    "sequence_id": bucket_offsets[bucket] + bucket_index,
                    "bucket_index": bucket_index,
                    "ids": from_bytes(ids, token_offsets * ids.itemsize),
                }
            )

    return ordered_docs.ids.map_rejoined(
        ordered_docs.rows, split_documents, _PIECE_SCHEMA
    )
