"""Helpers for processing sparse rows of bounded width as NumPy matrices within tasks.

A sparse row consists of two array columns: ``places`` holds the non-zero indices and ``amounts``
holds their values. The width is determined by a rule table and does not grow with the data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    lit,
    map_from_arrays,
    sequence,
    size,
    transform,
    try_element_at,
)

from lokerlens.functions import arrays

_CELLS_PER_BATCH = 1_000_000


def ones(indices: Column | str) -> Column:
    """Return an ``amounts`` column with a value of 1 for each index."""
    return array_repeat(lit(1.0), size(indices)).alias("amounts")


def to_ml_vector(width: int) -> Column:
    """Convert a sparse row to a Spark ML vector."""
    value_by_index = map_from_arrays("places", "amounts")
    all_indices = sequence(lit(0), lit(width - 1))
    return array_to_vector(
        arrays.bind_once(
            value_by_index,
            lambda row: transform(
                all_indices,
                lambda index: coalesce(try_element_at(row, index), lit(0.0)),
            ),
        )
    )


def k_means(**params: str | int) -> KMeans:
    """Create a KMeans with the row solver; the block solver fails below k distinct centroids."""
    return KMeans(solver="row", **params)


def to_dense(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Convert a batch of sparse rows to a dense matrix."""
    indices, values = (_combine_chunks(batch[name]) for name in ("places", "amounts"))
    matrix = np.zeros((batch.num_rows, width))
    row_indices = np.repeat(
        np.arange(batch.num_rows), indices.value_lengths().to_numpy()
    )
    matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    return matrix


def to_normalized_dense(batch: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """Apply :func:`to_dense` and L2-normalize each row, leaving all-zero rows unchanged."""
    matrix = to_dense(batch, width)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def slice_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that a dense matrix of ``width`` columns fits in a few megabytes."""
    batch_size = max(1, _CELLS_PER_BATCH // max(width, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            yield batch.slice(start, batch_size)


def gram_matrix(df: DataFrame, width: int) -> DataFrame:
    """Return the non-zero entries (i, j, product) of X'X for the sparse rows X.

    Each task emits one partial Gram matrix, which avoids exploding each row into index pairs.
    """

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in slice_batches(batches, width):
            matrix = to_dense(batch, width)
            gram += matrix.T @ matrix
        i, j = (axis.astype(np.int32) for axis in np.nonzero(gram))
        yield pa.record_batch({"i": i, "j": j, "product": gram[i, j]})

    partial = df.select("places", "amounts").mapInArrow(
        compute_gram, "i int, j int, product double"
    )
    return partial.groupBy("i", "j").agg(F.sum("product").alias("product"))


def local_gram_matrix(df: DataFrame, width: int) -> np.ndarray:
    """Collect :func:`gram_matrix` to the driver as a ``width`` by ``width`` array."""
    entries = gram_matrix(df, width).toArrow()
    gram = np.zeros((width, width))
    gram[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
        "product"
    ].to_numpy()
    return gram


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
