"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Text is scanned once; only ids and 64-bit fingerprints are shuffled. Fingerprints are deduplicated
before the search, so any number of exact duplicates costs a single row.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lateclock.llm.components import connected_components
from lateclock.llm.texts import chunk_texts, sanitize_text
from lateclock.operators.joins import lookup_join
from lateclock.workspace import materialize, drop_materialized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HOT_BUCKET_THRESHOLD = 4096
BITS, SEED = 64, 42

_CHUNK_BYTES = 1 << 18
_SPACE = re.compile(rb"[\x20\x09-\x0D]")

# The bit range and Hamming search radius of each segment.
SegmentLayout = list[tuple[range, int]]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the strict bitwise majority of the shingles' XXH64 hashes.

    Only A-Z is lowercased, and words are split on ASCII whitespace only. Repeated shingles count
    every time. Text shorter than a shingle is hashed as one shingle; text with no words returns 0.
    """
    bit_counts, n_shingles, words, start = np.zeros(BITS, np.int64), 0, [], 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _CHUNK_BYTES)
        end = space_match.end() if space_match else len(text)
        words += text[start:end].lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, np.int32)
        )
        n_shingles += len(hashes)
        words, start = words[len(hashes) :], end
    if words and not n_shingles:
        return _to_signed(xxh64_intdigest(b" ".join(words), SEED))
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (long) and `component_id` for every input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and
    `component_id` is the smallest id in the connected component. Null and blank texts have
    fingerprint zero, which is matched like any other. Duplicate rows are preserved. Rows with a
    null id are excluded from matching and get a null component.
    """

    @arrow_udf("long")
    def simhash(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunk_texts(arrays):
            yield pa.array(
                [fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64()
            )

    hash_col = simhash(sanitize_text().cast("binary")).alias("fingerprint")
    fingerprints = materialize(
        docs.select(col("doc_id").cast("long"), hash_col), "fingerprints"
    )
    nodes = (
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    components = connected_components(hamming_links(nodes, max_distance))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    component_id = when(col("doc_id").isNotNull(), col("component_id"))
    return lookup_join(fingerprints, groups, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each group and all rows with a null id.

    Rows that share an id are deduplicated to one row. Retained rows are unchanged.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    rows = docs.select(struct("*").alias("row"), col("doc_id").cast("long"))
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    # Spark partially deduplicates before the shuffle, and the join reuses that shuffle.
    deduped = (
        rows.withColumn("place", row_num)
        .filter("place = 1")
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return deduped.select("row.*").union(docs.filter(col("doc_id").isNull()))


def hamming_links(
    nodes: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    hot_threshold: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return each pair of nodes within Hamming distance `max_distance` exactly once.

    `nodes` has one (`node`, `fingerprint`) row per distinct fingerprint. A matching pair must be
    close in at least one segment (Norouzi et al., "Fast Search in Hamming Space with Multi-Index
    Hashing"). Each fingerprint probes a small Hamming ball around each of its segments, and the
    candidates are verified on all bits.

    Verification would be quadratic in hot buckets, where more than `hot_threshold` fingerprints
    share a segment value. Those probe the Hamming ball around the full fingerprint instead, which
    finds the same pairs at a fixed cost per fingerprint.
    """
    layout = _build_segment_layout(n_segments, max_distance)
    full_layout = _build_segment_layout(1, max_distance)
    table = _build_hash_tables(nodes, layout)
    hot_keys = (
        table.groupBy("segment", "key").count().filter(col("count") > hot_threshold)
    )
    hot_keys = materialize(hot_keys, "crowded-segments")
    hot_nodes = table.join(hot_keys, ["segment", "key"], "left_semi").select(
        "node", "fingerprint"
    )
    hot_nodes = materialize(hot_nodes.distinct(), "crowded-fingerprints")
    drop_materialized(hot_keys)
    cold_nodes = nodes.join(hot_nodes, "fingerprint", "left_anti")
    return (
        _probe_hash_tables(cold_nodes, cold_nodes, layout, max_distance, mutual=True)
        .union(
            _probe_hash_tables(
                hot_nodes, hot_nodes, full_layout, max_distance, mutual=True
            )
        )
        .union(
            _probe_hash_tables(
                hot_nodes, cold_nodes, full_layout, max_distance, mutual=False
            )
        )
    )


def _to_signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _bit_mask(bits: Iterable[int]) -> int:
    return _to_signed(sum(1 << bit for bit in bits))


def _build_segment_layout(n_segments: int, max_distance: int) -> SegmentLayout:
    """Build segments with minimal radii, so exceeding them all takes `max_distance + 1` bits."""
    bounds = [BITS * i // n_segments for i in range(n_segments + 1)]
    radii = [(max_distance - i) // n_segments for i in range(n_segments)]
    return [
        (range(*bits), r)
        for bits, r in zip(pairwise(bounds), radii, strict=True)
        if r >= 0
    ]


def _hamming_ball_masks(bits: range, radius: int) -> Column:
    """Return an array column of all masks with at most `radius` of the given bits set."""
    masks = (
        _bit_mask(subset) for n in range(radius + 1) for subset in combinations(bits, n)
    )
    return expr(f"array({', '.join(f'{mask}L' for mask in masks)})")


def _build_hash_tables(nodes: DataFrame, layout: SegmentLayout) -> DataFrame:
    """Return one row per fingerprint and `segment`, with the segment's value as `key`."""
    keys = array(
        *(col("fingerprint").bitwiseAND(_bit_mask(bits)) for bits, _ in layout)
    )
    return nodes.select("node", "fingerprint", posexplode(keys).alias("segment", "key"))


def _probe_hash_tables(
    probe_df: DataFrame,
    build_df: DataFrame,
    layout: SegmentLayout,
    max_distance: int,
    mutual: bool,
) -> DataFrame:
    """Return node pairs within `max_distance`. Set `mutual` for a self-join."""
    masks = get(
        array(*(_hamming_ball_masks(*segment) for segment in layout)), "segment"
    )
    probes = _build_hash_tables(probe_df, layout).withColumn("flip", explode(masks))
    probe_fingerprint = col("fingerprint")
    probe_key = col("key").bitwiseXOR(col("flip"))
    diff_bits = probe_fingerprint.bitwiseXOR(col("other_fingerprint"))
    is_match = bit_count(diff_bits) <= max_distance
    for segment_idx, (bits, radius) in enumerate(layout[:-1]):
        exceeds_radius = bit_count(diff_bits.bitwiseAND(_bit_mask(bits))) > radius
        is_match &= (col("segment") <= segment_idx) | exceeds_radius
    if mutual:
        # Matches are symmetric, so probe only from the side with the larger key.
        probes = probes.filter(probe_key <= col("key"))
        is_match &= col("flipped") | (probe_fingerprint < col("other_fingerprint"))
    probes = probes.withColumns({"key": probe_key, "flipped": col("flip") != 0})
    table = _build_hash_tables(build_df, layout).toDF(
        "other", "other_fingerprint", "segment", "key"
    )
    return (
        probes.join(table, ["segment", "key"]).filter(is_match).select("node", "other")
    )
