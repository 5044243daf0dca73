"""SentencePiece n-best encoding of whole texts, and decoding.

Pieces never cross word boundaries, so a text's best path is the concatenation of its words' best
paths. Its n best paths can differ from that only in the n - 1 words with the smallest margin
between their best and second-best scores, so the A* search covers only those words' lattice.
Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from lateclock.llm.lattice import Lattice
from lateclock.llm.texts import (
    WordCache,
    sizes_to_offsets,
    split_words,
    chunk_slices,
    chunk_rows,
    to_bytes,
    to_lists,
    sanitize_text,
)

N_BEST = 4
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_CHUNK_BYTES = 4 << 20
_IDS_PER_BATCH = 1 << 20
_SEGMENTATION_SCHEMA = (
    "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
)


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model that is shipped to executors with the tasks."""

    proto: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def load(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    def log_probabilities(self) -> np.ndarray:
        """Return the lattice score of each id. A unigram model's scores are used as is.

        A BPE model has only ranks, which can't be summed meaningfully, so they are converted to
        probabilities with Zipf's law. The best path is then a good segmentation, but may differ
        from the one produced by the BPE merges.
        """
        processor = self.load()
        scores = np.array(processor.get_score(list(range(len(processor)))))
        are_ranks = (scores == np.rint(scores)).all() and np.ptp(scores) >= len(
            scores
        ) / 2
        if not are_ranks:
            return scores
        ranks = np.arange(1, len(scores) + 1)
        # Round to multiples of a power of two so that sums don't depend on the order of addition.
        return np.rint(-np.log(ranks * np.sum(1 / ranks)) * 2**20) / 2**20

    def lattice(self) -> Lattice:
        processor = self.load()
        ids = range(len(processor))
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            id_ for id_ in ids if not any(check(id_) for check in special_checks)
        ]
        pieces = {processor.id_to_piece(id_).encode(): id_ for id_ in normal_ids}
        byte_ids = list(filter(processor.is_byte, ids))
        return Lattice(pieces, self.log_probabilities(), byte_ids, processor.unk_id())


class Decoder:
    """Decodes batches of token id lists, matching SentencePiece's output."""

    def __init__(self, model: PieceModel):
        processor = model.load()
        inner_forms, leading_forms = [], []
        for id_ in range(len(processor)):
            piece = processor.id_to_piece(id_)
            raw_byte = bytes.fromhex(piece[3:5]) if processor.is_byte(id_) else None
            leading_forms.append(raw_byte or processor.decode([id_]).encode())
            has_space = piece.startswith(SPACE_MARK)
            inner_forms.append(
                piece.replace(SPACE_MARK, " ").encode()
                if has_space
                else leading_forms[-1]
            )
        # Lookup table of decoded bytes per id: mid-text forms first, then start-of-text forms.
        self._spellings = pa.array(inner_forms + leading_forms, pa.binary())
        self._is_visible = np.array([bool(form) for form in inner_forms])
        self._size = len(processor)
        self._unknown_id = processor.unk_id()

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        visible_indices = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        leading_indices = visible_indices[
            np.searchsorted(visible_indices, offsets[:-1])
        ]
        ids[leading_indices[leading_indices < offsets[1:]]] += self._size
        data, byte_offsets = to_bytes(self._spellings.take(ids))
        texts = np.split(data, byte_offsets[offsets[1:-1]])
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())


class Segmenter:
    """Finds the n best segmentations of normalized texts, caching each word's best path."""

    def __init__(self, lattice: Lattice, n_best: int):
        self._lattice, self._n_best = lattice, n_best
        self._best_of = WordCache(lattice.best_paths)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (text index, rank, score, ids) for each segmentation."""
        words, text_offsets = split_words(texts, self._lattice.may_cut)
        id_lists, scores, margins = self._best_of(words).flatten()
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        scores = scores.to_numpy()
        margins = margins.to_numpy()
        for text_index, (start, end) in enumerate(pairwise(text_offsets.tolist())):
            ambiguous = (
                start + _smallest_indices(margins[start:end], self._n_best - 1)
            ).tolist()
            fixed_spans = zip(
                [start] + [i + 1 for i in ambiguous], [*ambiguous, end], strict=True
            )
            parts = [None] * (2 * len(ambiguous) + 1)
            parts[::2] = [ids[offsets[a] : offsets[b]] for a, b in fixed_spans]
            fixed_score = scores[start:end].sum() - scores[ambiguous].sum()
            paths = self._lattice.n_best(
                [words[i].as_py() for i in ambiguous], self._n_best
            )
            for rank, (score, path_ids) in enumerate(paths, 1):
                parts[1::2] = path_ids
                yield text_index, rank, fixed_score + score, np.concatenate(
                    parts, dtype=np.int32
                )


def encode_pieces(
    docs: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Return up to `n_best` rows per input row: `doc_id`, `rank`, `score`, `ids` and `round_trip`.

    `rank` is 1-based, `score` is the sum of the pieces' log probabilities, and `round_trip` is true
    if the ids decode to exactly the text. A text with fewer segmentations yields fewer rows; a null
    or empty text yields one row with no ids. Ties are broken deterministically, so identical texts
    and duplicate rows get the same encoding. Out-of-vocabulary characters fall back to their bytes,
    or to the unknown id if the model has no byte fallback.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be positive, not {n_best}")
    lattice, decode = model.lattice(), Decoder(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normalize = model.load().normalize
        segment = Segmenter(lattice, n_best)
        for batch in chunk_rows(batches, "text", _CHUNK_BYTES):
            texts = pa.array(map(normalize, batch["text"].to_pylist()), pa.binary())
            for segmentations in _batch_by_size(segment(texts)):
                row_indices, ranks, scores, paths = zip(*segmentations, strict=True)
                rows = batch.take(list(row_indices))
                ids = to_lists(
                    np.concatenate(paths), sizes_to_offsets(list(map(len, paths)))
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "rank": np.array(ranks, np.int32),
                        "score": np.array(scores),
                        "ids": ids,
                        "round_trip": pc.equal(
                            decode(ids).cast(rows["text"].type), rows["text"]
                        ),
                    }
                )

    text_df = docs.select(
        col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    return text_df.mapInArrow(encode, _SEGMENTATION_SCHEMA)


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids. Segmentations of any rank decode to the model-normalized text.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes as U+FFFD. As in SentencePiece, a literal U+2581 decodes
    to a space.
    """
    decode = Decoder(model)

    @arrow_udf("string")
    def decode_ids(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in arrays:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decode(id_lists[chunk]) for chunk in chunk_slices(sizes, _IDS_PER_BATCH)
            )

    return decode_ids(ids)


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the `count` smallest values, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count)[count])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])


def _batch_by_size(segmentations: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, n_ids = [], 0
    for segmentation in segmentations:
        if n_ids >= _IDS_PER_BATCH:
            yield batch
            batch, n_ids = [], 0
        batch.append(segmentation)
        n_ids += len(segmentation[-1])
    yield batch
