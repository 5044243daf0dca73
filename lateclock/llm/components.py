"""Connected components for graphs whose edges and largest component exceed one task's memory."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from lateclock.operators.joins import lookup_join
from lateclock.workspace import materialize, drop_materialized

MAX_EDGES_IN_MEMORY = 1_000_000
EDGES_PER_FILE = 5_000_000
_EDGE_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, chunk_size: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Compute (`node`, `component_id`) rows from a two-column edge list.

    The component id is the smallest node id in the component. That root node has no output row.

    Each iteration runs two steps that preserve connectivity and flatten components into stars
    (Kiveris et al., "Connected Components in MapReduce and Beyond"). First, each task contracts
    its edges into stars, `chunk_size` edges at a time, leaving one edge per node per chunk. Then
    each edge is redirected to the node's grandparent (pointer jumping), using a join in which
    adaptive query execution splits partitions with skewed parent keys.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, buffer)) >= chunk_size:
                yield _contract_to_stars(buffer)
                # Carry over the last edge to keep chunks connected when a node's edges span both.
                buffer = [buffer[-1][-1:]]
            buffer.append(batch)
        if buffer:
            yield _contract_to_stars(buffer)

    # Contraction depends on edge order. Sort for determinism, so that a retried task stays
    # consistent with output that downstream tasks have already read.
    def contract_edges(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(df.columns).mapInArrow(
            contract_partition, _EDGE_SCHEMA
        )

    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    valid_edges = edges.select(
        [col(name).cast("long") for name in edges.columns]
    ).dropna()
    stars = materialize(
        contract_edges(contract_edges(valid_edges).repartition("node")), "stars"
    )
    while not _are_stars_disjoint(stars):
        joined = lookup_join(
            stars, _get_min_parents(stars).toDF("parent", "further"), ["parent"], "left"
        )
        new_edges = joined.select("node", coalesce("further", "parent").alias("parent"))
        n_files = max(parallelism, stars.count() // EDGES_PER_FILE)
        previous_stars = stars
        stars = materialize(
            contract_edges(new_edges.repartition("node")).repartition(n_files), "stars"
        )
        drop_materialized(previous_stars)
    return _get_min_parents(stars)


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each `a[i]` and `b[i]` in place. `roots` maps elements to set minimums."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node reachable within `batches`."""
    table = pa.Table.from_batches(batches)
    endpoints = np.concatenate([column.to_numpy() for column in table.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *np.split(node_indices, 2))
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[roots[is_leaf]]})


def _get_min_parents(stars: DataFrame) -> DataFrame:
    return stars.groupBy("node").agg(F.min("parent").alias("component_id"))


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check whether every node, leaf or root, belongs to exactly one star."""
    members = stars.select(explode(array("node", "parent")).alias("member"), "parent")
    overlap_flags = members.groupBy("member").agg(
        (F.min("parent") < F.max("parent")).alias("several")
    )
    return not overlap_flags.filter("several").count()
