"""Link similar sets across two row blocks by computing one tile of an incidence matrix times its transpose."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from faregauge.llm.arrays import (
    from_binary,
    row_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
)

MAX_MATRIX_CELLS = 2**20
# Approximate number of multiplications in a dense matrix product that take as long as one scatter-add.
DENSE_SPEEDUP = 128


class Columns(NamedTuple):
    """A column-major sparse binary matrix. Column `c` has `counts[c]` row indices in `rows`, from `starts[c]` on."""

    n_rows: int
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, columns: np.ndarray) -> "Columns":
        """Select the given columns."""
        return self._replace(starts=self.starts[columns], counts=self.counts[columns])

    def ones(self) -> np.ndarray:
        """Return the row indices of the non-zero entries in column order."""
        return self.rows[concat_ranges(self.starts, self.counts)]

    def dense(self) -> np.ndarray:
        """Convert to a dense matrix of zeros and ones."""
        matrix = np.zeros((self.n_rows, len(self.counts)), np.float32)
        matrix[self.ones(), row_indices(self.counts)] = 1
        return matrix


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link the shingle sets in a tile whose Jaccard similarity is at least `threshold`.

    Returns each linked set with its component root within the tile (`first`) and its linked document count (`n_links`).
    Rows flagged `is_left` are compared with the remaining rows, or with each other if there are none. Pairs are never
    shuffled, so the result has at most as many rows as the tile.
    """
    is_left = tile["is_left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    sets = tile["shingle_set"].combine_chunks()
    n_copies = tile["n_copies"].to_numpy()
    sizes = sets.field("size").to_numpy().astype(np.int64)

    overlaps = overlap_counts(tile["shingles"].take(left), tile["shingles"].take(right))
    min_ratio = threshold / (1 + threshold)
    adjacency = (
        overlaps * min_ratio.denominator
        >= np.add.outer(sizes[left], sizes[right]) * min_ratio.numerator
    )
    adjacency &= np.not_equal.outer(left, right)

    n_links = np.zeros(len(tile), np.int64)
    n_links[left], n_links[right] = (
        adjacency @ n_copies[right],
        n_copies[left] @ adjacency,
    )
    # Rank the sets by their global sort order so that all tiles choose component roots consistently.
    order = np.lexsort((sizes, sets.field("digest").to_numpy()))
    ranks = np.argsort(order)
    src, dst = np.nonzero(adjacency)
    roots = order[
        component_roots(len(tile), ranks[left[src]], ranks[right[dst]])[ranks]
    ]
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "shingle_set": sets.take(linked),
            "first": sets.take(roots[linked]),
            "n_links": n_links[linked],
        }
    )


def overlap_counts(
    left_rows: pa.ChunkedArray, right_rows: pa.ChunkedArray
) -> np.ndarray:
    """Count the 64-bit values that each left row shares with each right row.

    Each value is a column that adds one to every pair of rows containing it. Frequent columns are processed in chunks
    with dense matrix multiplication.
    """
    (left_values, left), (right_values, right) = _build_inverted_index(
        left_rows
    ), _build_inverted_index(right_rows)
    _, left_idx, right_idx = np.intersect1d(
        left_values, right_values, assume_unique=True, return_indices=True
    )
    left = left.take(left_idx)
    right = right.take(right_idx)
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    n_products = left.counts * right.counts
    is_dense = n_products * DENSE_SPEEDUP >= counts.size

    dense_cols = np.flatnonzero(is_dense)
    for chunk in slice_by_weight(
        np.full(len(dense_cols), max(counts.shape)), MAX_MATRIX_CELLS
    ):
        counts += (
            left.take(dense_cols[chunk]).dense()
            @ right.take(dense_cols[chunk]).dense().T
        ).astype(np.int64)
    sparse_cols = np.flatnonzero(~is_dense)
    for chunk in slice_by_weight(n_products[sparse_cols], MAX_MATRIX_CELLS):
        left_chunk = left.take(sparse_cols[chunk])
        right_chunk = right.take(np.repeat(sparse_cols[chunk], left_chunk.counts))
        pairs = (
            np.repeat(left_chunk.ones(), right_chunk.counts) * right.n_rows
            + right_chunk.ones()
        )
        counts += np.bincount(pairs, minlength=counts.size).reshape(counts.shape)
    return counts


def _build_inverted_index(rows: pa.ChunkedArray) -> tuple[np.ndarray, Columns]:
    values, offsets = from_binary(rows, np.uint64)
    order = np.argsort(values)
    starts, counts = find_runs(values[order])
    return values[order[starts]], Columns(
        len(rows), row_indices(np.diff(offsets))[order], starts, counts
    )


def component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given the edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
