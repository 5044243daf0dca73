"""Test the compression-based quality classifier on synthetic text and held-out labels."""

import numpy as np
import pytest
import zstandard

from lateclock.llm.jobs import quality_scores, read_table
from lateclock.llm.quality import (
    COMPRESSION_LEVEL,
    PASSAGE_BYTES,
    SHORT_TEXT_BYTES,
    drop_poor,
    fit_quality,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_row_tuples


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    return "!! ".join(prose(seed, n_words).upper().split())


LABELS = [int(i % 3 != 0) for i in range(240)]
TEXTS = [(prose if label else junk)(i, 60 + i) for i, label in enumerate(LABELS)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality(documents(spark, TEXTS), labels(spark, LABELS[:180]))


def test_score_is_calibrated_difference_of_compressed_sizes(spark, model):
    def get_compressed_size(text: bytes, dictionary: bytes) -> int:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        return len(
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
            ).compress(text)
        )

    docs = documents(spark, [*TEXTS[180:200], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    scored = score_quality(with_conflicting_columns(docs), model).collect()
    assert len(scored) == docs.count()
    for row in scored:
        text = (row.text or "").encode()
        bytes_saved = get_compressed_size(
            text, model.dictionaries.bad
        ) - get_compressed_size(text, model.dictionaries.good)
        features = np.array([[bytes_saved, SHORT_TEXT_BYTES]]) / (
            len(text) + SHORT_TEXT_BYTES
        )
        assert row.quality_score == pytest.approx(model.calibration(features)[0])
        assert 0 <= row.quality_score <= 1


def test_drops_unlabelled_low_quality_documents_and_preserves_others(spark, model):
    docs = with_conflicting_columns(documents(spark, TEXTS[180:], range(180, 240)))
    assert_rows_equal(
        drop_poor(docs, model), to_row_tuples(docs.filter("doc_id % 3 != 0"))
    )


def test_drops_long_low_quality_document_despite_high_quality_prefix(spark, model):
    docs = documents(spark, [prose(1, 2000) + junk(2, 200_000)])
    assert drop_poor(docs, model).isEmpty()


def test_dictionary_size_is_bounded_for_long_examples(spark):
    docs = documents(spark, [prose(1, 20_000) * 100, junk(2, 2000)])
    dictionaries = fit_quality(
        docs, labels(spark, [1, 0]), max_passages=100
    ).dictionaries
    assert 0 < len(dictionaries.good) + len(dictionaries.bad) <= 100 * PASSAGE_BYTES


def test_model_is_independent_of_ids_and_partitioning(spark, model):
    docs = documents(spark, TEXTS[:180][::-1])
    labels_df = labels(spark, LABELS[:180][::-1])
    refit_model = fit_quality(docs.repartition(3), labels_df)
    assert refit_model.dictionaries == model.dictionaries
    assert refit_model.calibration.intercept == model.calibration.intercept


@pytest.mark.parametrize("marks", [[], [1, 1, 1], [None, None, None]])
def test_keeps_all_documents_without_negative_examples(spark, marks):
    docs = documents(spark, ["some text", None, "x"])
    assert drop_poor(docs, fit_quality(docs, labels(spark, marks))).count() == 3


def test_predictions_match_held_out_labels_on_sample_corpus(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    scored = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored.filter("held_out")["score", "predicted", "quality"]
    score, predicted, true_labels = np.array(held_out.collect()).T
    assert predicted[true_labels == 1].mean() > 0.98
    assert predicted[true_labels == 0].mean() < 0.1
    assert score.mean() == pytest.approx(true_labels.mean(), abs=0.03)
