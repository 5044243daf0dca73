"""Round-trip tests that read shuffled shards and restore the original sequence order."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lateclock.llm.feistel import FeistelPermutation
from lateclock.llm.jobs import END_ID, default_encoder
from lateclock.llm.shards import read_index, read_sequences, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, 5 * seed) for seed in range(30)),
    prose(99, 3000),
]
SMALL_SHARD_OPTIONS = {"sequence_length": 64, "sequences_per_shard": 25}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shards") / "a set")
    docs = with_conflicting_columns(documents(spark, TEXTS))
    return folder, write_shards(
        docs, default_encoder(), folder, seed=7, waves=2, **SMALL_SHARD_OPTIONS
    )


def read_shard_bytes(folder: str) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(folder).glob("shard-*"))]


@given(st.integers(1, 3000), st.integers())
def test_permutation_is_bijective_and_invertible(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.inverse(permutation.forward(indices)), indices)


def test_permutation_is_uniform_and_uncorrelated_over_large_range():
    size, indices = 3 * 10**12 + 1, np.arange(20_000)
    slots, other_key_slots = (
        FeistelPermutation(size, key).forward(indices) for key in (0, 1)
    )
    assert np.bincount(slots * 10 // size) == pytest.approx([2000] * 10, rel=0.1)
    assert abs(np.corrcoef(slots[1:], slots[:-1])[0, 1]) < 0.03
    assert abs(np.corrcoef(slots, other_key_slots)[0, 1]) < 0.03
    with pytest.raises(ValueError, match="must lie in"):
        FeistelPermutation(size, 0).forward(np.array([size]))


def test_documents_round_trip_through_shard_files(spark, written):
    folder, shards = written
    sequences = list(read_sequences(folder))
    tokens_by_doc = {doc_id: [] for doc_id in range(len(TEXTS))}
    index = read_index(spark, folder).orderBy("sequence_id").collect()
    assert [row.slot for row in index] == shards.order.forward(
        np.arange(len(sequences))
    ).tolist()
    for row in index:
        stored_bytes = Path(folder, row.file_name).read_bytes()[row.byte_offset :][
            : shards.stride
        ]
        assert (stored_bytes, row.crc32) == (
            sequences[row.slot].tobytes(),
            zlib.crc32(stored_bytes),
        )
        segments = np.split(sequences[row.slot][: row.n_tokens], row.offsets[1:])
        for doc_id, start, token_ids in zip(
            row.doc_ids, row.doc_starts, segments, strict=True
        ):
            assert start == len(tokens_by_doc[doc_id])
            tokens_by_doc[doc_id] += token_ids.tolist()
    assert list(tokens_by_doc.values()) == reference_token_ids(TEXTS)
    assert all(row.n_tokens == 64 for row in index[:-1])
    assert (sequences[index[-1].slot][index[-1].n_tokens :] == END_ID).all()
    assert {len(shard) for shard in read_shard_bytes(folder)[:-1]} == {
        25 * shards.stride
    }


@pytest.mark.parametrize("slot", [1, 25, 60, 10**6])
def test_reading_resumes_at_any_slot(written, slot):
    folder, _ = written
    expected = [sequence.tolist() for sequence in read_sequences(folder)][slot:]
    assert [sequence.tolist() for sequence in read_sequences(folder, slot)] == expected


def test_shard_bytes_depend_on_seed_but_not_on_partitions_or_waves(
    spark, written, tmp_path
):
    docs = documents(spark, TEXTS).repartition(3)
    for seed in (7, 8):
        write_shards(
            docs,
            default_encoder(),
            str(tmp_path / str(seed)),
            seed,
            waves=1,
            **SMALL_SHARD_OPTIONS,
        )
    assert (
        read_shard_bytes(tmp_path / "7")
        == read_shard_bytes(written[0])
        != read_shard_bytes(tmp_path / "8")
    )


def test_writes_duplicate_rows_and_null_ids(spark, output):
    docs = documents(spark, ["one", "one", None], [4, 4, None])
    assert write_shards(docs, default_encoder(), output).n_tokens == 5
    assert sorted(read_index(spark, output).first().doc_ids, key=str) == [4, 4, None]


def test_write_fails_if_output_already_exists(spark, written):
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, TEXTS), default_encoder(), written[0])
