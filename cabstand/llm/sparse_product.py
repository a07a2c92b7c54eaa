"""Per-task routines that multiply one block of the incidence matrix by its transpose and find similar row pairs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from cabstand.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets

_SPARSE_COLUMN = 8
_PANEL_COLUMNS = 2048


def overlaps(block: RaggedArray) -> np.ndarray:
    """Return pairwise intersection sizes for rows of distinct column ids. Only the upper triangle is valid.

    A sparse column increments the count for each pair of its rows. Denser columns use a dense matrix product, in panels.
    """
    order = np.argsort(block.values, kind="stable")
    columns = block.values[order]
    rows = block.owners[order]
    column_nnz = np.diff(run_offsets(columns))
    is_dense = np.repeat(column_nnz > _SPARSE_COLUMN, column_nnz)
    counts = np.zeros((len(block), len(block)), np.int64)

    entries = np.flatnonzero(~is_dense)
    for shift in range(1, min(_SPARSE_COLUMN, len(block))):
        entries = entries[entries + shift < len(columns)]
        entries = entries[columns[entries] == columns[entries + shift]]
        np.add.at(
            counts.reshape(-1), rows[entries] * len(block) + rows[entries + shift], 1
        )

    dense_columns = RaggedArray(
        rows[is_dense], lengths_to_offsets(column_nnz[column_nnz > _SPARSE_COLUMN])
    )
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        offsets = dense_columns.offsets[start : start + _PANEL_COLUMNS + 1]
        panel_columns = RaggedArray(
            dense_columns.values[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
        panel = np.zeros((len(block), len(panel_columns)), np.float32)
        panel[panel_columns.values, panel_columns.owners] = 1
        counts += (panel @ panel.T).astype(np.int64)
    return counts


def find_similar_rows(
    block: RaggedArray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and overlap of each pair whose Jaccard similarity is at least the threshold ``t``.

    Sets of sizes ``a`` and ``b`` need an overlap of ``t (a + b) / (1 + t)``. The comparison uses integer arithmetic.
    """
    counts = overlaps(block)
    scaled_sizes = sizes * threshold.numerator
    meets_threshold = (
        counts * (threshold.numerator + threshold.denominator)
        >= scaled_sizes[:, None] + scaled_sizes
    )
    left, right = np.nonzero(np.triu(meets_threshold, 1))
    return left, right, counts[left, right]


def spanning_stars(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star rooted at its smallest node. Input edges index into ``nodes``."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    left = inverse[left]
    right = inverse[right]
    roots = np.arange(len(node_ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_roots = np.flatnonzero(roots != np.arange(len(node_ids)))
    return node_ids[non_roots], node_ids[roots[non_roots]]
