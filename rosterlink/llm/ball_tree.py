"""Ball tree for exact maximum inner product search on sparse vectors (after Ram and Gray, 2012).

Every vector x in a node lies within radius r of the node's centroid c, so q.x <= q.c + |q| r. |q|
only includes dimensions present in at least one of the node's vectors, since the others contribute
nothing. All values are non-negative integers. The radius is measured from the rounded centroid and
both square roots are rounded up, so rounding can only increase an upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rosterlink.llm.text_arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    segment_sums,
)

_ROOT = 1

# Number of power iterations used to refine a split axis toward the direction of maximum variance.
_POWER_ITERATIONS = 2


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format: row i spans `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        entry_idx = concat_ranges(self.bounds[rows], lengths)
        return SparseRows(
            lengths_to_bounds(lengths), self.columns[entry_idx], self.values[entry_idx]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return each row's inner product with a dense integer vector."""
        return segment_sums(self.values * dense[self.columns], self.bounds)

    def keys(self, nodes: np.ndarray) -> np.ndarray:
        """Return a composite key per entry, packing its row's node and its column into an integer."""
        return np.repeat(nodes << 32, np.diff(self.bounds)) | self.columns


class BallTree:
    """A ball tree stored as a complete binary tree, where node n has children 2n and 2n + 1."""

    def __init__(self, vectors: SparseRows, leaf_size: int):
        self.leaves = 1 << ((len(vectors) - 1) // leaf_size).bit_length()
        self._radii = np.zeros(2 * self.leaves, dtype=np.int64)
        self._members = np.full((self.leaves, leaf_size), -1)
        centroids = sorted(self._grow(_ROOT, vectors, np.arange(len(vectors))))
        self._centroid_keys = np.concatenate(
            [node << 32 | columns for node, columns, _ in centroids]
        )
        self._centroid_values = np.concatenate([values for *_, values in centroids])

        leaf_idx, slot_idx = np.nonzero(self._members >= 0)
        leaf_vectors = vectors.take(self._members[leaf_idx, slot_idx])
        keys = leaf_vectors.keys(self.leaves + leaf_idx)
        order = np.argsort(keys)
        self._entry_keys = keys[order]
        self._entry_values = leaf_vectors.values[order]
        self._entry_slots = slot_idx[owners(leaf_vectors.bounds)][order]

    def upper_bounds(self, queries: SparseRows, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector under its node."""
        keys = queries.keys(nodes)
        indices = np.searchsorted(self._centroid_keys, keys)
        weights = queries.values * (
            self._centroid_keys.take(indices, mode="clip") == keys
        )
        centroid_dots = segment_sums(
            weights * self._centroid_values.take(indices, mode="clip"), queries.bounds
        )
        return (
            centroid_dots
            + _sqrt_upper_bound(segment_sums(weights * weights, queries.bounds))
            * self._radii[nodes]
        )

    def search(self, queries: SparseRows, top_k: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (query, row, product) candidates, including all that enter or tie with `top_k`.

        `top_k` holds each query's highest products so far in ascending order, and is updated in
        place. The search is best-first: at each step, every query expands its node with the highest
        upper bound, until no node can reach the query's lowest top-k product.
        """
        frontier_bounds = np.zeros((len(queries), 2 * self.leaves), dtype=np.int64)
        frontier_bounds[:, _ROOT] = self.upper_bounds(
            queries, np.full(len(queries), _ROOT)
        )
        active_idx = np.arange(len(queries))
        while len(active_idx):
            nodes = frontier_bounds[active_idx].argmax(axis=1)
            is_candidate = frontier_bounds[active_idx, nodes] >= np.maximum(
                top_k[active_idx, 0], 1
            )
            active_idx = active_idx[is_candidate]
            nodes = nodes[is_candidate]
            frontier_bounds[active_idx, nodes] = 0

            is_leaf = nodes >= self.leaves
            branch_query_idx = active_idx[~is_leaf]
            parents = nodes[~is_leaf]
            branch_queries = queries.take(branch_query_idx)
            for children in (2 * parents, 2 * parents + 1):
                frontier_bounds[branch_query_idx, children] = self.upper_bounds(
                    branch_queries, children
                )

            leaf_query_idx = active_idx[is_leaf]
            leaves = nodes[is_leaf]
            products = self.leaf_products(queries.take(leaf_query_idx), leaves)
            top_k[leaf_query_idx] = np.sort(
                np.hstack([top_k[leaf_query_idx], products])
            )[:, -top_k.shape[1] :]
            hit_idx, slot_idx = np.nonzero(
                products >= np.maximum(top_k[leaf_query_idx, :1], 1)
            )
            rows = self._members[leaves[hit_idx] - self.leaves, slot_idx]
            yield np.column_stack(
                [leaf_query_idx[hit_idx], rows, products[hit_idx, slot_idx]]
            )

    def leaf_products(self, queries: SparseRows, leaves: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each query with every vector in its leaf."""
        keys = queries.keys(leaves)
        starts = np.searchsorted(self._entry_keys, keys)
        match_counts = np.searchsorted(self._entry_keys, keys, "right") - starts
        entry_idx = concat_ranges(starts, match_counts)
        products = np.zeros((len(queries), self._members.shape[1]), dtype=np.int64)
        row_offsets = np.repeat(
            owners(queries.bounds) * products.shape[1], match_counts
        )
        partial_products = (
            np.repeat(queries.values, match_counts) * self._entry_values[entry_idx]
        )
        np.add.at(
            products.reshape(-1),
            row_offsets + self._entry_slots[entry_idx],
            partial_products,
        )
        return products

    def _grow(
        self, node: int, vectors: SparseRows, rows: np.ndarray
    ) -> Iterator[tuple]:
        """Build a subtree, yielding each node with the columns and values of its centroid."""
        is_used = np.bincount(vectors.columns) > 0
        used_columns = np.flatnonzero(is_used)
        local_columns = (np.cumsum(is_used) - 1)[vectors.columns]
        vectors = SparseRows(vectors.bounds, local_columns, vectors.values)
        centroid = np.bincount(local_columns, vectors.values).astype(np.int64) // max(
            len(rows), 1
        )
        distance_terms = vectors.values * (vectors.values - 2 * centroid[local_columns])
        squared_distances = (
            segment_sums(distance_terms, vectors.bounds) + centroid @ centroid
        )
        self._radii[node] = _sqrt_upper_bound(squared_distances.max(initial=0))
        yield node, used_columns, centroid
        if node >= self.leaves:
            self._members[node - self.leaves, : len(rows)] = rows
            return
        order = _order_by_principal_axis(vectors, centroid, squared_distances.argmax())
        for child, half in enumerate(np.array_split(order, 2), 2 * node):
            for descendant, column_idx, values in self._grow(
                child, vectors.take(half), rows[half]
            ):
                yield descendant, used_columns[column_idx], values


def _order_by_principal_axis(
    vectors: SparseRows, centroid: np.ndarray, farthest_row: int
) -> np.ndarray:
    """Order rows along the principal axis, estimated by power iteration from the farthest row."""
    projections = (np.arange(len(vectors)) == farthest_row).astype(float)
    for _ in range(1 + _POWER_ITERATIONS):
        projections = projections - projections.mean()
        weights = np.repeat(
            projections / max(np.abs(projections).sum(), 1), np.diff(vectors.bounds)
        )
        axis = np.bincount(vectors.columns, vectors.values * weights, len(centroid))
        projections = vectors.times(axis.astype(np.int64))
    return np.argsort(projections)


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """Return an integer upper bound on the square root that holds despite floating-point error."""
    roots = np.sqrt(squares).astype(np.int64)
    return roots + (roots * roots < squares)
