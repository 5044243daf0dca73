"""Nearest-neighbour search by inner product, as a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile.
Within a tile, products of int8 codes approximate every score with a known error bound. A pair is
pruned only if its upper bound is below a lower bound on the query's k-th best score, so no true
neighbour is lost. The remaining pairs are rescored in double precision, and each query's per-tile
top-k lists are combined with a heap merge.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lateclock.llm.texts import sizes_to_offsets, concat_ranges, to_lists
from lateclock.llm.vectors import (
    BLOCK_VALUES,
    inner_products,
    is_valid_vector,
    to_matrix,
)

DEFAULT_NEIGHBOURS = 20
MAX_CODE = 127
# Tolerance for float64 rounding error, relative to a vector's norm.
ROUNDING_TOLERANCE = 1e-9

# A tile is processed in batches of queries (strips) against batches of candidates (slabs). The
# initial score threshold comes from the candidates with the largest norms.
_STRIP_ROWS = 128
_SLAB_ROWS = 4096
_LONGEST_ROWS = 1024
_MERGE_BUFFER_LISTS = 64
_TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Quantised:
    """Vectors quantised as `scale x codes`, with their norms and quantisation error norms."""

    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Quantised":
        max_abs = np.abs(matrix).max(axis=1)
        scaled = matrix / max_abs[:, None] * MAX_CODE
        codes = np.rint(scaled).astype(np.int8)
        scales = max_abs / MAX_CODE
        norms = np.linalg.norm(scaled, axis=1) * scales
        errors = (
            np.linalg.norm(scaled - codes, axis=1) * scales + ROUNDING_TOLERANCE * norms
        )
        # BLAS has no integer matmul, but float arithmetic is exact for small enough integers.
        exact_dtype = (
            np.float32 if matrix.shape[1] * MAX_CODE**2 < 1 << 24 else np.float64
        )
        return cls(codes.astype(exact_dtype), scales, norms, errors)

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return the Cauchy-Schwarz lower and upper bounds on each inner product."""
        estimate = (self.codes @ other.codes.T) * np.outer(self.scales, other.scales)
        error_terms = np.column_stack([self.errors, self.norms + self.errors])
        error = error_terms @ np.vstack([other.norms, other.errors])
        return estimate - error, estimate + error

    def reaching(
        self, other: "Quantised", thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs (i, j) whose inner product may be at least `thresholds[i]`.

        A prefilter using the worst-case error in `other` rejects most pairs in one comparison each.
        """

        def error_bound(
            i: np.ndarray | slice, norms: np.ndarray, errors: np.ndarray
        ) -> np.ndarray:
            return self.errors[i] * norms + (self.norms + self.errors)[i] * errors

        products = self.codes @ other.codes.T
        max_scale = other.scales.max()
        cutoffs = thresholds - error_bound(
            slice(None), other.norms.max(), other.errors.max()
        )
        max_product = self.codes.shape[1] * MAX_CODE**2
        tolerance = 4 * max_product * np.finfo(products.dtype).eps
        cutoffs = (
            np.clip(cutoffs / (self.scales * max_scale), -max_product, max_product)
            - tolerance
        )
        rel_scales, cutoffs = (
            v.astype(products.dtype) for v in (other.scales / max_scale, cutoffs)
        )
        i, j = np.divmod(
            np.flatnonzero(~(products * rel_scales < cutoffs[:, None])), len(rel_scales)
        )
        estimate = products[i, j] * self.scales[i] * other.scales[j]
        may_qualify = ~(
            estimate + error_bound(i, other.norms[j], other.errors[j]) < thresholds[i]
        )
        return i[may_qualify], j[may_qualify]


class Candidates:
    """A tile's candidates, sorted by descending norm to tighten the score thresholds early."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int):
        # The limits below exceed k because the candidates may still include the query's own id.
        ids, matrix = _limit_duplicate_vectors(ids, matrix, k + 1)
        order = np.argsort(-np.linalg.norm(matrix, axis=1))
        self._ids = ids[order]
        self._matrix = matrix[order]
        self._k = k
        self._enough = min(k + np.unique(ids, return_counts=True)[1].max(), len(ids))
        self._longest = Quantised.of(self._matrix[: max(_LONGEST_ROWS, self._enough)])
        starts = range(0, len(ids), _SLAB_ROWS)
        self._slabs = {
            i: Quantised.of(self._matrix[i : i + _SLAB_ROWS]) for i in starts
        }

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """Return a sorted list of the top k candidates for each query."""
        quantised, k = Quantised.of(queries), self._k
        lower_bounds, _ = quantised.product_bounds(self._longest)
        thresholds = np.partition(lower_bounds, -self._enough, axis=1)[:, -self._enough]
        rows, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for start, slab in self._slabs.items():
            i, j = quantised.reaching(slab, thresholds)
            not_self = query_ids[i] != self._ids[start + j]
            i, j = i[not_self], start + j[not_self]
            rows, ids = np.append(rows, i), np.append(ids, self._ids[j])
            scores = np.append(scores, inner_products(queries, i, self._matrix, j))
            n_matches = np.bincount(rows, minlength=len(queries))
            sizes = np.minimum(n_matches, k)
            top_k = np.lexsort((ids, -scores, rows))[
                concat_ranges(sizes_to_offsets(n_matches)[:-1], sizes)
            ]
            rows, ids, scores, offsets = (
                rows[top_k],
                ids[top_k],
                scores[top_k],
                sizes_to_offsets(sizes),
            )
            thresholds[sizes == k] = scores[offsets[1:][sizes == k] - 1]
        lists = [to_lists(values, offsets) for values in (ids, scores)]
        return pa.record_batch([query_ids, *lists], schema=_TOP_K_SCHEMA)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's top k by inner product: `query_id`, `rank` (1-based), `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. Candidates with the query's own id are excluded, and
    ties are broken by the smaller id. If there are fewer than k candidates, all are returned.
    Duplicate rows count once. Only vectors of the same dimension are compared. Rows with a null id,
    a null or zero vector, or any non-finite component are ignored.

    A tile holds at most roughly `block_rows` rows per side, regardless of how many are duplicates.
    The default is the number of rows that hold `BLOCK_VALUES` vector components in total.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    query_df, candidate_df = (
        df.select(col("vec_id").cast("long"), "embedding")
        for df in (queries, candidates)
    )
    size_aggs = (count("*"), greatest(F.max(size("embedding")), lit(1)))
    (n_queries, query_dim), (n_candidates, candidate_dim) = (
        df.agg(*size_aggs).first() for df in (query_df, candidate_df)
    )
    block_rows = block_rows or -(-BLOCK_VALUES // max(query_dim, candidate_dim))
    n_query_blocks = max(-(-n_queries // block_rows), 1)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        -(-n_candidates // block_rows), -(-cores // n_query_blocks)
    )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def assign_tiles(
        df: DataFrame, is_query: bool, query_block: Column, block: Column
    ) -> DataFrame:
        tile_key = (query_block.alias("query_block"), block.alias("block"))
        dim = size("embedding").alias("length")
        return df.where(is_valid_vector()).select(
            "*", lit(is_query).alias("is_query"), *tile_key, dim
        )

    return (
        assign_tiles(
            query_df,
            True,
            hash_to_block(n_query_blocks),
            explode_blocks(n_candidate_blocks),
        )
        .union(
            assign_tiles(
                candidate_df,
                False,
                explode_blocks(n_query_blocks),
                hash_to_block(n_candidate_blocks),
            )
        )
        .groupBy("query_block", "block", "length")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), from_arrow_schema(_TOP_K_SCHEMA)
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_top_k, k=k), from_arrow_schema(_RANKED_SCHEMA))
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return a sorted list of the tile's top k candidates for each query."""
    is_query = tile["is_query"].to_numpy()
    query_rows = tile.filter(is_query)
    candidate_rows = tile.filter(~is_query)
    if not len(query_rows) or not len(candidate_rows):
        return _TOP_K_SCHEMA.empty_table()
    candidates = Candidates(
        candidate_rows["vec_id"].to_numpy(), to_matrix(candidate_rows["embedding"]), k
    )
    return pa.Table.from_batches(
        candidates.search(batch["vec_id"].to_numpy(), to_matrix(batch["embedding"]))
        for batch in query_rows.combine_chunks().to_batches(_STRIP_ROWS)
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, matrix: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the `limit` smallest ids per distinct vector; larger ids always lose the tie-break."""
    group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )[1]
    pairs, rows = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_index=True
    )
    rows = rows[concat_ranges(0, np.bincount(pairs[:, 0])) < limit]
    return ids[rows], matrix[rows]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge top-k lists, buffering only a few at a time. The input must be sorted by query."""

    def iter_ranked_rows() -> Iterator[tuple[int, int, int, float]]:
        tile_results = (row for batch in batches for row in batch.to_pylist())
        for query_id, query_results in groupby(tile_results, itemgetter("query_id")):
            top_k: list[tuple[float, int]] = []
            for chunk in batched(query_results, _MERGE_BUFFER_LISTS):
                runs = [
                    zip([-s for s in r["scores"]], r["vec_ids"], strict=True)
                    for r in chunk
                ]
                top_k = [
                    entry for entry, _ in islice(groupby(heapq.merge(top_k, *runs)), k)
                ]
            for rank, (neg_score, vec_id) in enumerate(top_k, 1):
                yield query_id, rank, vec_id, -neg_score

    for rows in batched(iter_ranked_rows(), 10_000):
        yield pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=_RANKED_SCHEMA
        )
