"""Tests for the batch text processing, sampling and calibration helpers."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, lit, unhex

from lateclock.llm.texts import WordCache, split_words, chunk_slices, sanitize_text
from lateclock.llm.training import (
    bounded_sample,
    calibrate,
    is_held_out,
    labelled_examples,
)
from tests.llm.support import documents, labels
from tests.support import assert_rows_equal, to_row_tuples


def test_chunks_cover_all_rows_and_stay_near_size_limit():
    sizes = np.array([0, 3, 50, 0, 0, 4, 4, 4, 9, 1])
    chunks = list(chunk_slices(sizes, 10))
    assert np.concatenate([sizes[chunk] for chunk in chunks]).tolist() == sizes.tolist()
    assert all(sizes[chunk][1:].sum() < 10 for chunk in chunks)
    assert not list(chunk_slices(np.array([], int), 10))


def test_split_words_preserves_all_bytes_of_sliced_array():
    split_before_space = np.zeros((256, 256), bool)
    split_before_space[:, ord(" ")] = True
    words, offsets = split_words(
        pa.array(["skipped", "a b", "", "c", " d"])[1:], split_before_space
    )
    assert words.to_pylist() == [b"a", b" b", b"c", b" d"]
    assert offsets.tolist() == [0, 2, 2, 3, 4]


@pytest.mark.parametrize("max_bytes, n_computed", [(1 << 20, 3), (0, 5)])
def test_word_cache_results_are_unaffected_by_eviction(max_bytes, n_computed):
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words)
        return pc.binary_length(words)

    cache = WordCache(compute_lengths, max_bytes)
    assert cache(pa.array([b"a", b"bb", b"a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array([b"ccc", b"bb", b"a"])).to_pylist() == [3, 2, 1]
    assert len(cache_misses) == n_computed


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    assert corrupt_df.select(sanitize_text()).first().text == "a\ufffdb"


def test_holdout_split_uses_crc32_of_doc_id(spark):
    actual = spark.range(-5, 50).toDF("doc_id").select("doc_id", is_held_out())
    assert_rows_equal(
        actual, [(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in range(-5, 50)]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(5000, numPartitions=n) for n in (1, 7)
    )
    sample = to_row_tuples(bounded_sample(single_partition_df, col("id"), 40))
    assert len(sample) == 40
    assert_rows_equal(bounded_sample(multi_partition_df, col("id"), 40), sample)


def test_labelled_examples_deduplicates_texts_and_drops_invalid_labels(spark):
    docs = documents(spark, ["same", "same", "same", None, "unlabelled", "mislabelled"])
    examples = labelled_examples(docs, labels(spark, [1, 0, 0, 1, None, 7, 1]), 100)
    assert_rows_equal(examples, [("same", 0, 0), ("", 3, 1)])


def test_calibration_recovers_known_logistic_curve():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 1))
    y = rng.random(len(x)) < 1 / (1 + np.exp(1 - 2 * x[:, 0]))
    curve = calibrate(x, y.astype(int))
    assert (curve.intercept, curve.slopes[0]) == pytest.approx((-1, 2), abs=0.08)


def test_calibration_stays_finite_on_separable_and_single_class_labels():
    x = np.array([[0.0], [1.0]])
    assert calibrate(x, np.array([0, 1]))(x) == pytest.approx([1 / 3, 2 / 3], abs=0.01)
    assert calibrate(x, np.array([0, 0]))(x) == pytest.approx([0.25, 0.25], abs=0.01)
