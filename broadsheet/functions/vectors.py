"""Dense vector operations on ARRAY<DOUBLE> columns, and NumPy helpers for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import expr

# Number of values gathered per batch in a sparse matrix product, sized to fit the CPU cache.
GATHERED_VALUES = 1 << 16


def dot(left: str, right: str) -> Column:
    """Return the dot product, or null if either vector is null."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (s, p) -> s + p)"
    )


def vector_sum(vector: str, width: int) -> Column:
    """Sum vectors of length ``width`` element-wise, with partial aggregation before the shuffle."""
    return expr(f"array({', '.join(f'sum({vector}[{i}])' for i in range(width))})")


def seeded_random_vector(side: str, key: str, width: int, seed: int) -> Column:
    """Generate a uniform random vector in [0, 1) determined by ``seed``, ``side`` and ``key``.

    Component ``f`` comes from the first 32 bits of the MD5 digest of ``seed:side:key:f``, so a
    shorter vector is a prefix of a longer one.
    """
    digest = f"md5(concat_ws(':', '{seed}', {side}, {key}, string(f)))"
    component = f"double(conv(left({digest}, 8), 16, 10)) / {2**32}"
    return expr(f"transform(sequence(0, {width - 1}), f -> {component})")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View a non-empty Arrow column of equal-length vectors as a matrix."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    accumulator: np.ndarray | None = None,
) -> np.ndarray:
    """Multiply a sparse matrix in COO format, with entries in any order, by a dense matrix.

    Rows with the same number of entries are processed as a batch of small dense products. This
    reads whole vectors, whereas one pass per component would read individual scalars. If
    ``accumulator`` is given, the product is added to it in place.
    """
    dense = np.ascontiguousarray(dense)
    lengths = np.bincount(rows)
    # Sorting row and position packed into one int64 is many times faster than a stable argsort.
    order = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows))) & 0xFFFFFFFF
    columns, values = columns[order], values[order]
    product = (
        np.zeros((len(lengths), dense.shape[1])) if accumulator is None else accumulator
    )
    for batch, entries in _batch_rows_by_length(
        lengths, max(1, GATHERED_VALUES // dense.shape[1])
    ):
        product[batch] += (
            values[entries][:, None] @ dense.take(columns[entries], axis=0)
        )[:, 0]
    return product


def _batch_rows_by_length(
    lengths: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length rows, each with a matrix of at most ``size`` entry indices."""
    starts = np.cumsum(lengths) - lengths
    sorted_rows = np.argsort(lengths, kind="stable")
    unique_lengths, group_starts = np.unique(lengths[sorted_rows], return_index=True)
    for length, group_rows in zip(
        unique_lengths, np.split(sorted_rows, group_starts[1:])
    ):
        for entry_start in range(0, length, size):
            entry_offsets = np.arange(entry_start, min(length, entry_start + size))
            rows_per_batch = size // len(entry_offsets)
            for batch_start in range(0, len(group_rows), rows_per_batch):
                batch = group_rows[batch_start : batch_start + rows_per_batch]
                yield batch, starts[batch, None] + entry_offsets
