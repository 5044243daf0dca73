"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, a minimum cosine similarity is equivalent to a maximum distance, the join radius.
Each vector is assigned to the cell of its nearest pivot (its home cell) and replicated to other
cells where the triangle inequality can't rule out a match. Every linked pair then shares a cell, so
cells can be joined independently.

Vectors within half the radius of their pivot form a separate cell, the pivot's ball. By the
triangle inequality they are all linked to each other, so a large group of near-duplicates is
counted without pairwise comparisons.

Cells are grouped into regions, which a task joins cell by cell. A vector is shuffled to each region
once, with a bitmask of its cells in that region.

Pruning effectiveness depends on the data. Clustered vectors are replicated to few cells. Uniformly
distributed high-dimensional vectors go to most cells, and the cost approaches an all-pairs join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations_with_replacement, product
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from lateclock.llm.components import connected_components, union_sets
from lateclock.llm.texts import sizes_to_offsets, to_lists
from lateclock.llm.training import bounded_sample
from lateclock.llm.vectors import (
    BLOCK_VALUES,
    inner_products,
    is_valid_vector,
    to_matrix,
)
from lateclock.workspace import materialize, drop_materialized

MIN_COSINE = 0.9
# Tolerance for rounding error in distance bounds.
DISTANCE_SLACK = 1e-6
MAX_REGION_CELLS = 63

_STRIP_ROWS, _BLOCK_ROWS = 256, 512
_REGION_CELLS_TYPE = "struct<region: long, cells: long>"

# Maps each vector dimension to (first pivot id, pivots as unit vectors). Each group of consecutive
# pivots has two regions: an odd-numbered one for their balls and an even one for the other vectors.
Pivots = dict[int, tuple[int, np.ndarray]]


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = 4096,
    max_pivots: int = 2048,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Group near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`.
    `component_id` is the smallest id in the connected component, and that row is marked as kept.
    Identical vectors are always linked; vectors of different dimensions never are. Each id must
    identify one vector, and every occurrence of a duplicate row is counted. A row with a null id, a
    null or zero vector, or any non-finite value has no links and forms its own component.

    One pivot is sampled per `cell_rows` distinct vectors, up to `max_pivots`. Regions are joined in
    tiles of at most roughly `block_values` values per side. Vectors are deduplicated before the
    join, and each tile returns counts and a spanning forest, so large groups are never expanded
    into pairs.
    """
    input_df = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_df = input_df.filter(is_valid_vector())
    distinct_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df, "distinct-vectors")
    n_rows, max_dim = distinct_df.agg(count("*"), F.max(size("embedding"))).first()
    n_pivots = min(-(-n_rows // cell_rows), max_pivots)
    pivots = choose_pivots(distinct_df, n_pivots, min_cosine)
    # Make parts as large as memory allows while still producing a tile for every core.
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    part_rows = min(
        max(n_rows // isqrt(cores), 2 * cell_rows), -(-block_values // (max_dim or 1))
    )
    region_cells = min(max(part_rows // (2 * cell_rows), 1), MAX_REGION_CELLS)
    assigned_df = materialize(
        assign_cells(distinct_df, pivots, min_cosine, region_cells), "cells"
    )
    drop_materialized(distinct_df)

    tiles = _build_tiles(assigned_df, part_rows).groupBy(
        "region", "low_part", "high_part"
    )
    links_df = tiles.applyInArrow(
        lambda tile: _join_tile(tile, min_cosine), "node long, root long, links long"
    )
    links_df = materialize(links_df.union(_ball_links(assigned_df)), "links")
    components_df = connected_components(links_df.select("node", "root"))
    groups_df = (
        assigned_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .select(
            "embedding",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component_id", "node").alias("component_id"),
        )
    )
    groups_df = materialize(groups_df, "vector-groups")
    drop_materialized(assigned_df, links_df)
    invalid_df = input_df.filter(~is_valid_vector()).select("vec_id", lit(0), "vec_id")
    result_df = (
        valid_df.join(groups_df, "embedding").drop("embedding").union(invalid_df)
    )
    return result_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def choose_pivots(
    distinct_df: DataFrame, sample_size: int, min_cosine: float
) -> Pivots:
    """Sample `sample_size` vectors and select as pivots those not linked to an earlier one.

    Each pivot is recentred on the mean of the sampled vectors it is linked to. A ball at the centre
    of a large near-duplicate group covers more of the group than one centred on any member.
    """
    sample = bounded_sample(distinct_df, col("node"), sample_size).toArrow()
    pivots, first_pivot_id = {}, 0
    for dim, rows in _group_by_dimension(sample):
        unit_vecs = _normalize_rows(to_matrix(rows["embedding"]))
        adjacency = (unit_vecs @ unit_vecs.T >= max(min_cosine, 0)) | np.eye(
            len(unit_vecs), dtype=bool
        )
        unit_vecs = _normalize_rows(
            adjacency[~np.tril(adjacency, -1).any(axis=1)] @ unit_vecs
        )
        pivots[dim] = first_pivot_id, unit_vecs
        first_pivot_id += len(unit_vecs)
    return pivots


def assign_cells(
    distinct_df: DataFrame, pivots: Pivots, min_cosine: float, region_cells: int = 1
) -> DataFrame:
    """Add each vector's `home` cell and replica cells (`visits`) as `region` and `cells` bitmask.

    If a dimension has no pivots, the first basis vector is used, with the negated dimension as id.
    """
    assign = partial(
        _place,
        pivots=pivots,
        reach=_cosine_to_distance(min_cosine),
        region_cells=region_cells,
    )
    schema = f"{distinct_df.schema.toDDL()}, home {_REGION_CELLS_TYPE}, visits array<{_REGION_CELLS_TYPE}>"
    return distinct_df.mapInArrow(assign, schema)


def _cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and keeps squared values in range."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _group_by_dimension(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, pa.RecordBatch | pa.Table]]:
    dims = pc.list_value_length(rows["embedding"]).to_numpy()
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _place(
    batches: Iterator[pa.RecordBatch], pivots: Pivots, reach: float, region_cells: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        b[i : i + _STRIP_ROWS] for b in batches for i in range(0, len(b), _STRIP_ROWS)
    )
    for dim, rows in (
        group for chunk in chunks for group in _group_by_dimension(chunk)
    ):
        first_pivot_id, pivot_vecs = pivots.get(dim, (-dim, np.eye(1, dim)))
        unit_vecs = _normalize_rows(to_matrix(rows["embedding"]))
        home, replicas = (
            _build_region_masks(cells, 2 * first_pivot_id, region_cells)
            for cells in _find_cells(unit_vecs, pivot_vecs, reach, region_cells)
        )
        yield rows.append_column("home", home.values).append_column("visits", replicas)


def _build_region_masks(
    cells: np.ndarray, first_region: int, region_cells: int
) -> pa.Array:
    """Return, for each vector, a list of the regions it is assigned to and their cell bitmasks."""
    bit_positions = np.arange(cells.shape[1]) % region_cells
    masks = np.add.reduceat(
        cells << bit_positions[:, None], np.flatnonzero(bit_positions == 0), axis=1
    )
    masks = masks.reshape(len(cells), -1)
    fields = [np.nonzero(masks)[1] + first_region, masks[masks > 0]]
    assignments = pa.StructArray.from_arrays(fields, ["region", "cells"])
    return to_lists(assignments, sizes_to_offsets(np.count_nonzero(masks, axis=1)))


def _find_cells(
    unit_vecs: np.ndarray, pivots: np.ndarray, reach: float, region_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return home and replica cell masks, indexed by vector, pivot and cell type (1 = ball)."""
    dists = _cosine_to_distance(unit_vecs @ pivots.T)
    nearest = dists.argmin(axis=1, keepdims=True)
    min_dist = dists.min(axis=1, keepdims=True)
    in_ball = min_dist <= reach / 2 - DISTANCE_SLACK
    reach = reach + DISTANCE_SLACK
    # Two cells of the same type replicate one way only, alternately to the lower and the higher id.
    # All replication between two regions goes the same way, so only one of them has to be copied.
    pivot_ids = np.arange(len(pivots))
    delta = pivot_ids // region_cells - nearest // region_cells
    delta = np.where(delta == 0, pivot_ids - nearest, delta)
    is_target = np.where(delta % 2 == 1, delta > 0, delta < 0)
    # By the triangle inequality, another pivot's vectors are at least (dists - min_dist) / 2 away.
    # The distance to the hyperplane bisecting the two pivots tightens that bound.
    pivot_dists = _cosine_to_distance(pivots[nearest[:, 0]] @ pivots.T)
    to_outer = ~in_ball & is_target & (dists - min_dist <= 2 * reach)
    to_outer &= dists**2 - min_dist**2 <= 2 * reach * pivot_dists + DISTANCE_SLACK
    to_ball = (~in_ball | is_target) & (dists <= reach + reach / 2)
    is_home = (pivot_ids == nearest)[:, :, None] & np.dstack([~in_ball, in_ball])
    return is_home, np.dstack([to_outer, to_ball])


def _is_ball(region_col: str) -> Column:
    return col(region_col) % 2 != 0


def _ball_links(assigned_df: DataFrame) -> DataFrame:
    """For each vector in a ball, return the ball's smallest node id and its count of other rows."""
    members_df = assigned_df.filter(_is_ball("home.region"))
    # One row per pivot, so small enough to broadcast.
    balls_df = members_df.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    links = (col("size") - col("copies")).alias("links")
    return members_df.join(broadcast(balls_df), "home").select("node", "root", links)


def _build_tiles(assigned_df: DataFrame, part_rows: int) -> DataFrame:
    """Hash-partition each region's home vectors and replicas into parts; a tile is a pair of parts.

    Home parts are numbered first. They pair with replica parts and, except in balls, each other.
    """
    vector_cols = ["node", "copies", "embedding"]
    assignments = posexplode(array_prepend("visits", col("home"))).alias(
        "place", "stay"
    )
    members_df = assigned_df.select(*vector_cols, assignments).select(
        *vector_cols, "place", "stay.*"
    )
    is_home = col("place") == 0
    # At most two rows per pivot, so small enough to broadcast.
    part_counts_df = members_df.groupBy("region").agg(
        ceil(count_if(is_home) / part_rows).alias("own_parts"),
        ceil(count_if(~is_home) / part_rows).alias("visiting_parts"),
    )
    home_parts = col("own_parts")
    replica_parts = col("visiting_parts")
    vec_hash = xxhash64("embedding")
    part = when(is_home, pmod(vec_hash, home_parts)).otherwise(
        home_parts + pmod(vec_hash, replica_parts)
    )
    first = when(is_home & _is_ball("region"), home_parts).otherwise(0)
    last = when(is_home, home_parts + replica_parts).otherwise(home_parts) - 1
    partners = when(first <= last, sequence(first, last))
    return (
        members_df.join(broadcast(part_counts_df.filter(home_parts > 0)), "region")
        .withColumn("part", part)
        .select(
            "region", "cells", "part", *vector_cols, explode(partners).alias("partner")
        )
        .withColumn("low_part", least("part", "partner"))
        .withColumn("high_part", greatest("part", "partner"))
        .drop("partner")
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked row count and union-find root of each linked vector in a tile.

    Single precision decides nearly all pairs. Pairs within its rounding error of the threshold are
    rechecked in double precision.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    matrix = _rescale_rows(to_matrix(tile["embedding"]))
    row_indices = np.arange(len(tile))
    norms = np.sqrt(inner_products(matrix, row_indices, matrix, row_indices))
    unit_vecs = (matrix / norms[:, None]).astype(np.float32)
    tolerance = (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)
    links = np.zeros(len(tile), np.int64)
    roots = row_indices.copy()
    for left, right in _iter_block_pairs(tile):
        cosines = (unit_vecs[left] @ unit_vecs[right].T).ravel()
        candidates = np.flatnonzero(cosines >= min_cosine - tolerance)
        if not len(candidates):
            continue
        a = left[candidates // len(right)]
        b = right[candidates % len(right)]
        is_link = cosines[candidates] >= min_cosine + tolerance
        x, y = a[~is_link], b[~is_link]
        exact_cosines = inner_products(matrix, x, matrix, y) / (norms[x] * norms[y])
        is_link[~is_link] = exact_cosines >= min_cosine
        if left is right:
            is_link &= a < b
        a, b = a[is_link], b[is_link]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        union_sets(roots, a, b)
    return pa.table({"node": nodes, "root": nodes[roots], "links": links}).filter(
        links > 0
    )


def _iter_block_pairs(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row-index blocks to compare for each cell of a tile."""
    parts = tile["part"].to_numpy()
    cells = tile["cells"].to_numpy()
    low, high = (tile[name][0].as_py() for name in ("low_part", "high_part"))

    def get_blocks(part: int, cell: int) -> list[np.ndarray]:
        rows = np.flatnonzero((parts == part) & ((cells >> cell) & 1))
        return [
            rows[start : start + _BLOCK_ROWS]
            for start in range(0, len(rows), _BLOCK_ROWS)
        ]

    for cell in range(int(cells.max()).bit_length()):
        if low == high:
            yield from combinations_with_replacement(get_blocks(low, cell), 2)
        else:
            yield from product(get_blocks(low, cell), get_blocks(high, cell))
