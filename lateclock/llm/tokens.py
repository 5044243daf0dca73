"""Document tokenization and deterministic global ordering."""

import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, shiftright, xxhash64

from lateclock.llm.parking import OffloadedColumn
from lateclock.llm.texts import (
    WordCache,
    sizes_to_offsets,
    split_words,
    from_bytes,
    chunk_rows,
    to_lists,
    sanitize_text,
)
from lateclock.session import enable_shuffle_cleanup
from lateclock.workspace import materialize

MAX_SLICE_BITS = 18

_TEXTS_AT_ONCE, _WORDS_PER_RUN = 128, 64
# Latin letters after an optional space or newline. The pre-tokenizer splits off only the newline.
_PLAIN_WORD = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# A byte-level vocabulary represents NUL as U+0100 and newline as U+010A. `_JOINING_TOKEN` matches
# tokens that would merge NUL with any byte, or a newline with a Latin letter.
_NUL_TOKEN = "\u0100"
_JOINING_TOKEN = re.compile(".\u0100|\u0100.|\u010a[A-Za-z\xc3-\xc9]")
# Final UTF-8 bytes of the non-ASCII whitespace characters, the highest of which is U+3000.
_WIDE_SPACE_ENDS = sorted(
    {c.encode()[-1] for c in map(chr, range(128, 0x3001)) if c.isspace()}
)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A serialized `tokenizers` definition shipped with tasks, and the end-of-document token id."""

    definition: str
    end_id: int
    dtype: np.dtype

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "Encoder":
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(
            end_id, *tokenizers.Tokenizer.from_str(definition).get_vocab().values()
        )
        return cls(definition, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4"))

    def load(self) -> tokenizers.Tokenizer:
        """Load the tokenizer without truncation or padding, treating special tokens as text."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer


def tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens` and `ids` (binary, in the encoder's `dtype`).

    The ids match the tokenizer's output for the full text, followed by the end-of-document token.
    Null or empty text yields only that token. Each task caches the token ids of distinct words.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder = WordEncoder(encoder)
        cached_encoder = WordCache(word_encoder)
        for batch in chunk_rows(batches, "text"):
            words, word_offsets = split_words(batch["text"], word_encoder.may_cut)
            encoded = cached_encoder(words)
            token_offsets = encoded.offsets.to_numpy()[word_offsets].astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy(), token_offsets[1:], encoder.end_id
            )
            offsets = token_offsets + np.arange(len(token_offsets))
            columns = {
                "n_tokens": np.diff(offsets),
                "ids": from_bytes(ids, offsets * ids.itemsize),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


@dataclass(frozen=True)
class OrderedDocuments:
    """Ordered, tokenized documents: `rows` with running totals, backed by a materialized `table`.

    The `ids` column is offloaded from `rows`; use `ids.map_rejoined` to reattach it.
    """

    rows: DataFrame
    totals: np.ndarray
    table: DataFrame
    ids: OffloadedColumn


def order_documents(tokens: DataFrame, sum_cols: Sequence[Column]) -> OrderedDocuments:
    """Order documents by a hash of id and tokens, and compute prefix sums of `sum_cols`.

    The added `before` array holds each column's exclusive prefix sum. Rows are bucketed into
    slices by the leading hash bits. Sums are computed within each slice, and only the slice totals
    (at most 2^18) are collected and broadcast. The result is independent of the number of slices
    and the partitioning. Token ids are not shuffled.
    """
    spark = tokens.sparkSession
    bits = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 6,
        MAX_SLICE_BITS,
    )
    ids = OffloadedColumn(tokens.withColumn("draw", xxhash64("doc_id", "ids")), "ids")
    bucketed = ids.rest.withColumn("slice", shiftright("draw", 64 - bits))
    # AQE sizes partitions by compressed bytes and would give one task millions of these rows.
    bucketed = bucketed.repartition(ids.n_files, "slice")
    window = Window.partitionBy("slice").orderBy("draw", "doc_id")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_offsets = array(*(F.sum(col).over(window) - col for col in sum_cols))
    with enable_shuffle_cleanup(spark):
        table = materialize(
            bucketed.withColumn("within", local_offsets).drop("draw"), "places"
        )

    slices = sorted(table.groupBy("slice").agg(*map(F.sum, sum_cols)).collect())
    slices = np.array(slices, np.int64).reshape(-1, 1 + len(sum_cols))
    sums = slices[:, 1:]
    slice_offsets = pa.array(list(np.cumsum(sums, axis=0) - sums), pa.list_(pa.int64()))
    offsets_df = spark.createDataFrame(
        pa.table({"slice": slices[:, 0], "earlier": slice_offsets})
    )
    prefix_sums = array(
        *(F.col("earlier")[i] + F.col("within")[i] for i in range(len(sum_cols)))
    )
    rows = table.join(broadcast(offsets_df), "slice").withColumn("before", prefix_sums)
    return OrderedDocuments(
        rows.drop("slice", "earlier", "within"), sums.sum(axis=0), table, ids
    )


class WordEncoder:
    """Defines split points that leave token ids unchanged, and encodes the resulting words.

    The byte-level pre-tokenizer always splits between an ASCII letter and a following ASCII
    non-letter, and at whitespace after a visible character. Other tokenizers receive unsplit text.
    """

    def __init__(self, encoder: Encoder):
        self._tokenizer = encoder.load()
        self._dtype = encoder.dtype
        self.may_cut = np.zeros((256, 256), bool)
        self._gap_id = None
        if _is_byte_level_bpe(self._tokenizer):
            is_letter = np.array([chr(byte).isalpha() for byte in range(128)])
            self.may_cut[:128, :128] = is_letter[:, None] & ~is_letter
            self.may_cut[0x21:, list(b" \n")] = True
            self.may_cut[_WIDE_SPACE_ENDS] = False
            if not _JOINING_TOKEN.search("\n".join(self._tokenizer.get_vocab())):
                self._gap_id = self._tokenizer.token_to_id(_NUL_TOKEN)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return a list of token ids for each word."""
        words = words.view(pa.string())
        if self._gap_id is None:
            return self._encode(self._tokenizer, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        other_ids = self._encode(self._tokenizer, words.filter(~is_plain))
        indices = (
            np.where(is_plain, len(other_ids) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(
            [other_ids, self._encode_plain(words.filter(is_plain))]
        ).take(indices)

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode words that need no further splitting in concatenated groups, for a 3x speedup.

        Each word is terminated by a NUL byte, which never merges with other tokens.
        """
        tokenizer = tokenizers.Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
            False, use_regex=False
        )
        groups = to_lists(
            words, np.append(np.arange(0, len(words), _WORDS_PER_RUN), len(words))
        )
        texts = pc.binary_join_element_wise(pc.binary_join(groups, "\0"), "", "\0")
        ids = self._encode(tokenizer, texts).values.to_numpy()
        sep_idx = np.flatnonzero(ids == self._gap_id)
        return to_lists(
            np.delete(ids, sep_idx), np.append(0, sep_idx - np.arange(len(sep_idx)))
        )

    def _encode(self, tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.Array:
        ids, sizes = [np.empty(0, self._dtype)], []
        for batch in batched(texts.to_numpy(zero_copy_only=False), _TEXTS_AT_ONCE):
            batch_ids = [
                enc.ids
                for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            ]
            sizes.extend(map(len, batch_ids))
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self._dtype))
        return to_lists(np.concatenate(ids), sizes_to_offsets(sizes))


def _is_byte_level_bpe(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether the tokenizer applies only byte-level regex splitting and BPE merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and isinstance(model, tokenizers.models.BPE)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or model.dropout or model.ignore_merges)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
