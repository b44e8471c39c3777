"""Compute one tile of the product of a document-by-shingle incidence matrix and its transpose."""

from fractions import Fraction

import numpy as np

from broadsheet.llm import arrays

# Dense multiplication is cheaper for columns whose row pairs exceed this fraction of the tile.
DENSE_COLUMN_THRESHOLD = 1 / 256
PANEL_COLUMNS = 2048
PAIRS_PER_STEP = 1 << 20


def find_similar_pairs(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row pairs i < j with Jaccard similarity of at least ``threshold``, and their overlaps.

    ``shingles`` is the concatenation of the rows' shingle sets. Sets of sizes m and n meet
    threshold t if and only if they share at least t (m + n) / (1 + t) elements.
    """
    overlaps = compute_overlap_matrix(shingles, sizes)
    min_ratio = threshold / (1 + threshold)
    is_similar = min_ratio.denominator * overlaps >= min_ratio.numerator * np.add.outer(
        sizes, sizes
    )
    left, right = np.nonzero(np.triu(is_similar, 1))
    return left, right, overlaps[left, right]


def compute_overlap_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of rows. Only entries above the diagonal are valid."""
    n_rows = len(sizes)
    order = np.argsort(shingles, kind="stable")
    rows = arrays.owners(sizes)[order]
    starts, lengths = arrays.find_runs(shingles[order])
    is_dense = (lengths > 1) & (lengths**2 > DENSE_COLUMN_THRESHOLD * n_rows**2)
    overlaps = np.zeros((n_rows, n_rows), np.int64)

    dense_cols = np.flatnonzero(is_dense)
    for left in range(0, len(dense_cols), PANEL_COLUMNS):
        panel_cols = dense_cols[left : left + PANEL_COLUMNS]
        panel = np.zeros((n_rows, len(panel_cols)), np.float32)
        panel[
            rows[arrays.concat_ranges(starts[panel_cols], lengths[panel_cols])],
            arrays.owners(lengths[panel_cols]),
        ] = 1
        overlaps += (panel @ panel.T).astype(np.int64)

    starts = starts[~is_dense]
    lengths = lengths[~is_dense]
    entries = arrays.concat_ranges(starts, lengths - 1)
    pair_counts = np.repeat(starts + lengths, lengths - 1) - entries - 1
    for chunk in arrays.slice_by_weight(pair_counts, PAIRS_PER_STEP):
        left = np.repeat(rows[entries[chunk]], pair_counts[chunk])
        right = rows[arrays.concat_ranges(entries[chunk] + 1, pair_counts[chunk])]
        overlaps += np.bincount(left * n_rows + right, minlength=n_rows**2).reshape(
            n_rows, -1
        )
    return overlaps


def label_components(src: np.ndarray, dst: np.ndarray, n_rows: int) -> np.ndarray:
    """Label each row with the lowest row index in its connected component, given an edge list."""
    labels = np.arange(n_rows)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
