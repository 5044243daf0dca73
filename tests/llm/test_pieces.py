"""Test n-best segmentation against brute force and SentencePiece, and round-trip decoding."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lateclock.llm.jobs import PIECE_MODEL
from lateclock.llm.lattice import Lattice
from lateclock.llm.pieces import (
    SPACE_MARK,
    PieceModel,
    Segmenter,
    decode_pieces,
    encode_pieces,
)
from lateclock.llm.tokens import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

# A toy vocabulary with many score ties. It has no "c", and "d" appears only inside a longer piece.
VOCABULARY = ["a", "b", "é", "ab", "ba", "aa", "aba", "éa", "ad", "_", "_a"]
SCORES = np.array([-1, -2, -2, -3, -2.5, -2, -4, -1, -3, -1, -2.25])
UNKNOWN_ID = 99
TOY_LATTICE = Lattice(
    {piece.encode(): id_ for id_, piece in enumerate(VOCABULARY)},
    SCORES,
    [],
    UNKNOWN_ID,
)
# Appended to a serialized model, this sets its `trainer_spec.model_type` to unigram.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_file(tokenizer_file(PIECE_MODEL))


def enumerate_segmentations(text: str) -> list[tuple[float, tuple[int, ...]]]:
    if not text:
        return [(0.0, ())]
    edges = [
        (len(p), i, SCORES[i]) for i, p in enumerate(VOCABULARY) if text.startswith(p)
    ]
    edges += [(1, UNKNOWN_ID, TOY_LATTICE.unknown_score)] * (text[0] not in VOCABULARY)
    return [
        (s + suffix_score, (i, *ids))
        for n, i, s in edges
        for suffix_score, ids in enumerate_segmentations(text[n:])
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aaabbé_cd", max_size=12), min_size=1, max_size=4),
    st.integers(1, 7),
)
def test_n_best_paths_match_brute_force(texts, n_best):
    results = list(Segmenter(TOY_LATTICE, n_best)(pa.array(texts)))
    for index, text in enumerate(texts):
        paths = enumerate_segmentations(text)
        actual = [
            (score, tuple(ids))
            for text_index, _, score, ids in results
            if text_index == index
        ]
        assert [score for score, _ in actual] == sorted(
            (s for s, _ in paths), reverse=True
        )[:n_best]
        assert len(set(actual)) == len(actual) and set(actual) <= set(paths)


def test_long_word_with_many_ties_is_segmented_in_linear_time():
    results = list(Segmenter(TOY_LATTICE, 5)(pa.array(["a" * 20_000])))
    assert [score for _, _, score, _ in results] == [-20_000] * 5
    assert len({ids.tobytes() for *_, ids in results}) == 5


def test_scores_match_sentencepiece_n_best(model):
    processor = PieceModel(model.proto + UNIGRAM_MODEL_TYPE_BYTES).load()
    scores = np.array(processor.get_score(list(range(len(processor)))))
    lattice = model.lattice()
    segmenter = Segmenter(
        Lattice(lattice.pieces, scores, lattice.byte_ids, lattice.unknown_id), 8
    )
    for text in [
        "The quick brown fox jumps.",
        "Nevertheless, tokenization matters",
        prose(1, 12),
    ]:
        expected = [
            scores[ids].sum() for ids in processor.nbest_encode(text, nbest_size=8)
        ]
        assert [
            path[2] for path in segmenter(pa.array([processor.normalize(text)]))
        ] == expected


def test_every_rank_decodes_to_original_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200), prose(1, 200), prose(2, 400_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    encoded = encode_pieces(docs, model, 3)
    processor = model.load()
    scores = model.log_probabilities()
    paths = defaultdict(list)
    for row in (
        encoded.withColumn("text", decode_pieces("ids", model)).toArrow().to_pylist()
    ):
        assert (
            row["text"] == processor.decode(row["ids"]) == (texts[row["doc_id"]] or "")
        )
        assert row["round_trip"] and row["rank"] == len(paths[row["doc_id"]]) + 1
        paths[row["doc_id"]].append((row["score"], row["ids"]))
    assert paths[0] == paths[1] == [(0, [])]
    original_paths, duplicate_paths, long_paths = (
        paths[len(EDGE_CASE_TEXTS) + i] for i in range(3)
    )
    assert original_paths == duplicate_paths
    assert [score for score, _ in long_paths] == sorted(
        (scores[ids].sum() for _, ids in long_paths)
    )[::-1]


def test_failed_round_trip_is_flagged(spark, model):
    encoded = encode_pieces(documents(spark, [f"a{SPACE_MARK}b"]), model, 1)
    assert encoded.select(decode_pieces("ids", model), "round_trip").collect() == [
        ("a b", False)
    ]


def test_decoding_edge_case_ids_matches_sentencepiece(spark, model):
    id_lists = [
        None,
        [],
        [1, 22557, 1526, 2],
        [0, 272],
        [3 + 0xFF, 272],
        [None],
        [-5, 10**6],
    ]
    df = spark.createDataFrame(enumerate(id_lists), "number int, ids array<int>")
    actual = [
        row[0]
        for row in df.orderBy("number").select(decode_pieces("ids", model)).collect()
    ]
    assert actual == [
        model.load().decode(ids) for ids in [[], *id_lists[1:5], [0], [0, 0]]
    ]
