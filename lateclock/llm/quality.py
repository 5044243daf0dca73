"""Score text quality by comparing compression with dictionaries trained on good and bad text.

Fitting reads a bounded sample. Scoring compresses each full text twice and requires no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lateclock.llm.texts import chunk_texts, sanitize_text
from lateclock.llm.training import (
    Calibration,
    bounded_sample,
    calibrate,
    labelled_examples,
)
from lateclock.workspace import drop_materialized

QUALITY_THRESHOLD = 0.3
PASSAGE_BYTES = 2048
FOLDS = 4
COMPRESSION_LEVEL = 3
# Maximum size of a dictionary, as a fraction of the size of its training passages.
DICTIONARY_SIZE_RATIO = 0.25
# Compressed sizes are whole bytes, so the difference is mostly noise for much shorter texts.
SHORT_TEXT_BYTES = 128


@dataclass(frozen=True)
class LabelDictionaries:
    """A zstandard dictionary for each label."""

    bad: bytes
    good: bytes

    def figures(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return two features per text: the good dictionary's savings per byte, and shortness.

        Passages are compressed independently so that the end of a text counts as much as its
        start; otherwise a long text's own history would soon outweigh the dictionary. The shortness
        feature lets the calibration shrink very short texts toward the typical score.
        """
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in (self.bad, self.good)
        )

        def count_bytes_saved(text: bytes) -> int:
            return sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in _split_passages(text)
            )

        sizes = [
            (count_bytes_saved(text), len(text) + SHORT_TEXT_BYTES) for text in texts
        ]
        bytes_saved, smoothed_length = np.array(sizes, float).reshape(-1, 2).T
        return np.column_stack(
            [bytes_saved / smoothed_length, SHORT_TEXT_BYTES / smoothed_length]
        )


@dataclass(frozen=True)
class QualityModel:
    dictionaries: LabelDictionaries
    calibration: Calibration


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_passages: int = 8_000,
    dictionary_bytes: int = 1 << 20,
) -> QualityModel:
    """Fit a model on at most `max_examples` texts, using `labels` (`doc_id`, `label`: 1 for good).

    The dictionaries are trained on at most `max_passages` 2 kB passages, sampled from anywhere in
    those texts. The `dictionary_bytes` budget is split in proportion to each label's text size. For
    calibration, every example is compressed in full with out-of-fold dictionaries. If there are no
    examples, the model scores every text 0.5.
    """
    examples = labelled_examples(docs, labels, max_examples)
    folds_df = examples.select(
        "label",
        pmod(xxhash64("text"), lit(FOLDS)).alias("fold"),
        col("text").cast("binary").alias("text"),
    )
    passages = _sample_passages(folds_df, max_passages)
    sizes = _dictionary_sizes(passages, dictionary_bytes)
    out_of_fold_dictionaries = [
        _build_dictionaries(passages.filter(pc.field("fold") != fold), sizes)
        for fold in range(FOLDS)
    ]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(out_of_fold_dictionaries):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                savings, shortness = dictionaries.figures(
                    held_out["text"].to_pylist()
                ).T
                yield pa.record_batch(
                    {"saved": savings, "short": shortness, "label": held_out["label"]}
                )

    feature_rows = folds_df.mapInArrow(
        extract_features, "saved double, short double, label int"
    ).collect()
    drop_materialized(examples)
    table = np.array(sorted(feature_rows), float).reshape(-1, 3)
    return QualityModel(
        _build_dictionaries(passages, sizes), calibrate(table[:, :2], table[:, 2])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality_score` column: the probability that the row's text is good.

    Identical texts get the same score. Null or empty texts save no bytes and score like very short
    texts.
    """

    @arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(arrays):
            yield pa.array(
                model.calibration(model.dictionaries.figures(texts.to_pylist()))
            )

    return docs.withColumn("quality_score", score(sanitize_text().cast("binary")))


def drop_poor(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a quality score of at least `threshold`, unchanged."""
    scored_df = score_quality(docs.select(struct("*").alias("row"), "text"), model)
    return scored_df.filter(col("quality_score") >= threshold).select("row.*")


def _split_passages(text: bytes) -> list[bytes]:
    return [
        text[start : start + PASSAGE_BYTES]
        for start in range(0, len(text), PASSAGE_BYTES)
    ]


def _sample_passages(examples: DataFrame, max_passages: int) -> pa.Table:
    @arrow_udf("array<binary>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(_split_passages, texts.to_pylist()), pa.list_(pa.binary()))

    passages = examples.withColumn("text", explode_outer(split_texts("text")))
    sample = bounded_sample(passages, struct("text", "label", "fold"), max_passages)
    return sample.toArrow().drop_null()


def _filter_by_label(passages: pa.Table, label: int) -> list[bytes]:
    return passages.filter(pc.field("label") == label)["text"].to_pylist()


def _dictionary_sizes(passages: pa.Table, dictionary_bytes: int) -> list[int]:
    bytes_per_label = [
        sum(map(len, _filter_by_label(passages, label))) for label in (0, 1)
    ]
    ratio = min(DICTIONARY_SIZE_RATIO, dictionary_bytes / max(sum(bytes_per_label), 1))
    return [int(n_bytes * ratio) for n_bytes in bytes_per_label]


def _build_dictionaries(passages: pa.Table, sizes: list[int]) -> LabelDictionaries:
    return LabelDictionaries(
        *(
            _train_dictionary(_filter_by_label(passages, label), sizes[label])
            for label in (0, 1)
        )
    )


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the concatenated passages if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(
            size, passages, k=200, d=8, split_point=1, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(passages)
    return dictionary.as_bytes()
