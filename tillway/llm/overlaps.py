"""Pairwise overlaps for one tile of a document-by-shingle matrix multiplied by its transpose.

A tile is a table of ``doc_id``, ``size`` and ``shingles``, sorted by id. ``size`` is the size of
the document's full shingle set; ``shingles`` may hold only a subset.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillway.llm.arrays import concat_ranges, find_runs
from tillway.llm.tasks import Columns

_SPARSE_COLUMN_ROWS = 16
_PANEL_COLUMNS = 2048


def compute_overlap_counts(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the upper triangle of ``A @ A.T`` for an incidence matrix in row-sorted COO format.

    Outer products of sparse columns are added cell by cell; dense columns are multiplied in panels.
    """
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    starts, doc_freqs = find_runs(columns)
    counts = np.zeros((n_rows, n_rows), dtype=np.int64)

    is_sparse = doc_freqs <= _SPARSE_COLUMN_ROWS
    for offset in range(1, doc_freqs[is_sparse].max(initial=1)):
        has_pairs = is_sparse & (doc_freqs > offset)
        cells = concat_ranges(starts[has_pairs], doc_freqs[has_pairs] - offset)
        np.add.at(counts.reshape(-1), rows[cells] * n_rows + rows[cells + offset], 1)

    dense_cols = np.flatnonzero(~is_sparse)
    for start in range(0, len(dense_cols), _PANEL_COLUMNS):
        panel_cols = dense_cols[start : start + _PANEL_COLUMNS]
        cells = concat_ranges(starts[panel_cols], doc_freqs[panel_cols])
        panel = np.zeros((n_rows, len(panel_cols)), dtype=np.float32)
        panel[
            rows[cells], np.repeat(np.arange(len(panel_cols)), doc_freqs[panel_cols])
        ] = 1
        counts += np.triu(panel @ panel.T, 1).astype(np.int64)
    return counts


def _find_similar_pairs(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles = tile.column("shingles").combine_chunks()
    sizes = tile.column("size").to_numpy()
    rows = np.repeat(np.arange(len(sizes)), pc.list_value_length(shingles).to_numpy())
    intersections = compute_overlap_counts(
        rows, shingles.flatten().to_numpy(), len(sizes)
    )
    unions = sizes[:, None] + sizes - intersections
    left, right = np.nonzero(100 * intersections >= percent * unions)
    return left, right, intersections[left, right] / unions[left, right]


def linked_pairs(tile: pa.Table, percent: int) -> Columns:
    """Return the smaller id, larger id and Jaccard similarity of pairs at or above ``percent``."""
    left, right, similarity = _find_similar_pairs(tile, percent)
    ids = tile.column("doc_id").to_numpy()
    ids_differ = ids[left] != ids[right]
    return ids[left[ids_differ]], ids[right[ids_differ]], similarity[ids_differ]


def spanning_forest(tile: pa.Table, percent: int) -> Columns:
    """Return each non-root id with the smallest id in its connected component within the tile."""
    left, right, _ = _find_similar_pairs(tile, percent)
    root = np.arange(tile.num_rows)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    ids = tile.column("doc_id").to_numpy()
    is_child = ids != ids[root]
    return ids[is_child], ids[root[is_child]]
