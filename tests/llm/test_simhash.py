"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from lateclock.llm.components import connected_components
from lateclock.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    hamming_links,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_row_tuples, settings

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) & UINT64_MASK).bit_count()
        <= max_distance
    ]


@given(st.text("aAbÉ \n\t\x0b\x1c\u00a0"))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    "text", [prose(0, 120_000), "x" * 600_000 + " y"], ids=["words", "word"]
)
def test_long_text_is_hashed_without_truncation(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    "distance, segments, crowd",
    [(2, 2, 4096), (2, 2, 5), (0, 2, 4096), (3, 2, 4096), (2, 4, 30)],
)
def test_finds_each_pair_within_hamming_distance_exactly_once(
    spark, distance, segments, crowd
):
    rng = random.Random(1)
    values = [0, -1, -(2**63), 2**63 - 1, rng.getrandbits(63)]
    for _ in range(400):
        flipped = (
            rng.choice(values[:40])
            ^ (1 << rng.randrange(64))
            ^ (1 << rng.randrange(64))
        )
        values.append((flipped + 2**63) % 2**64 - 2**63)
        values.append(values[-1] ^ 1 << rng.randrange(63))
    fingerprints = dict(enumerate(set(values)))
    df = spark.createDataFrame(fingerprints.items(), "node long, fingerprint long")
    actual = to_row_tuples(hamming_links(df, distance, segments, crowd))
    assert sorted(tuple(sorted(pair)) for pair in actual) == find_near_duplicate_pairs(
        fingerprints, distance
    )


def test_near_duplicate_groups_match_brute_force(spark):
    variants = [
        prose(seed, 900) + f" tail{i}" * (i % 4) for seed in range(5) for i in range(12)
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, *[prose(9, 50)] * 40, prose(9, 50).upper()]
    random.Random(0).shuffle(texts)
    fingerprints = {i: reference_fingerprint(text) for i, text in enumerate(texts)}
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert sorted(
        (i, simhash & UINT64_MASK, group) for i, simhash, group in actual
    ) == [(i, fingerprints[i], expected[i]) for i in fingerprints]
    assert len(set(expected.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    texts = ["a b c d", "A B C D", "a b c d", "other words", None, " ", "a b c d"]
    docs = with_conflicting_columns(documents(spark, texts, [5, 2, 2, 3, 8, 7, None]))
    deduplicated_df = drop_near_duplicates(docs.union(docs.filter("doc_id = 3")))
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df["doc_id", "place"], [(i, "extra") for i in (2, 3, 7, None)]
    )


def test_connected_components_handles_star_and_chain_graphs_in_small_batches(spark):
    chain = random.Random(2).sample(range(1000, 1060), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(-200, 200)),
        (2000, 2000),
        (5, 7),
    ]
    nodes = {node for edge in edges for node in edge}
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, small_batch_conf):
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), 10
        )
    expected = reference_connected_components(nodes, edges)
    assert_rows_equal(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
