"""Utilities for vectorized text processing on Arrow arrays, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

CHUNK_BYTES = 8 << 20
CACHE_BYTES = 24 << 20


def sanitize_text(column: str = "text") -> Column:
    """Coerce the column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive row slices, each exceeding a total size of `limit` by at most one row."""
    splits = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return (
        slice(a, b) for a, b in pairwise([0, *splits.tolist(), len(sizes)]) if a < b
    )


def chunk_texts(
    arrays: Iterable[pa.Array], limit: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split text arrays into chunks of about `limit` bytes. Individual texts are never split."""
    for texts in arrays:
        yield from (
            texts[rows]
            for rows in chunk_slices(pc.binary_length(texts).to_numpy(), limit)
        )


def chunk_rows(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about `limit` bytes in the given string or binary column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from (batch[rows] for rows in chunk_slices(sizes, limit))


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and zero-based value offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert value sizes to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def split_words(texts: pa.Array, can_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts between adjacent bytes a, b where `can_split[a, b]`, preserving every byte.

    Returns a flat array of words and each text's offsets into that array.
    """
    data, offsets = to_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = can_split.ravel()[(data[:-1].astype(np.uint16) << 8) | data[1:]]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_bytes(data, starts), np.searchsorted(starts, offsets)


class WordCache:
    """A size-bounded cache that memoizes a vectorized function per distinct word.

    When full, it evicts the newest entries, since frequent words tend to appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        values = pa.concat_arrays(
            [self._values, self._compute(encoded.dictionary[n_cached:])]
        )
        capacity = (
            len(values)
            * self._max_bytes
            // max(encoded.dictionary.nbytes + values.nbytes, 1)
        )
        self._words, self._values = encoded.dictionary[:capacity], values[:capacity]
        return values.take(encoded.indices[n_cached:])
