"""Embedding validation, conversion and inner products for the vector operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit

# Maximum vector components per side of a tile. Doubling it halves the shuffle and doubles memory.
BLOCK_VALUES = 1 << 22


def is_valid_vector() -> Column:
    """Return whether a row has an id and a finite, nonzero embedding."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return coalesce(col("vec_id").isNotNull() & is_finite & is_nonzero, lit(False))


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(float)
        .reshape(len(embeddings), -1)
    )


def inner_products(
    a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each `a[i]`, `b[j]` pair, summing the components in order.

    Matrix multiplication may round differently across tiles. A fixed summation order gives each
    pair the same result in any tile.
    """
    products = np.empty(len(i))
    batch_size = max((1 << 18) // a.shape[1], 1)
    for start in range(0, len(i), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.cumsum(a[i[batch]] * b[j[batch]], axis=1)[:, -1]
    return products
