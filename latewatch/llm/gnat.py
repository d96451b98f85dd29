"""A geometric near-neighbour access tree (Brin, 1995) for top-k inner product search within score windows.

Inner products reduce to distances by lifting every row onto a sphere with one extra component: with R the
largest row norm, a query q is at distance sqrt(|q|^2 + R^2 - 2 * score) from a row. A score window is
then an annulus around the query, which narrows as better rows are found.

Each node assigns its rows to the nearest of several split points, and each split point stores the range of its
distances to every sibling's rows. By the triangle inequality, those ranges bound a query's distance to a whole
subtree, which is pruned if the bounds intersect no annulus. Leaves are scored exactly, as integers.

A vector is *oversized* if its inner products could overflow 64 bits. Oversized rows form a separate leaf outside the
tree, and oversized queries scan all rows. Both are scored with Python's arbitrary-precision integers.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from latewatch.llm.arrays import expand_counts
from latewatch.llm.grid_cells import squared_norms

# Only oversized vectors can score outside these bounds. Such scores are clamped to just inside them.
LOWEST_SCORE, HIGHEST_SCORE = -(2**61), 2**61

_MAX_SPLIT_POINTS = 16
_CANDIDATES_PER_SPLIT = 3
_SENTINEL_ID = np.iinfo(np.int64).max

# Distances have rounding error, so every bound is widened by this fraction of the maximum distance.
_ROUNDING_TOLERANCE = 1e-7


class QueryBatch(NamedTuple):
    """A batch of queries, each with a vector, a label and a row of inclusive score windows. Windows may be empty."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class _Node(NamedTuple):
    """Internal node. `nearest[i, j]` and `farthest[i, j]` bound the distances from split point i to child j's rows."""

    splits: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    first_child: int


def _compute_norm_stats(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the oversized vectors, and each vector's squared norm (0 if oversized)."""
    is_oversized = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64) > 2.0**60
    return is_oversized, np.where(is_oversized, 0, squared_norms(vectors))


class _TopK:
    """The running top-k scores and ids for each window, ordered by descending score, then ascending id."""

    def __init__(self, queries: QueryBatch, k: int) -> None:
        self.scores = np.full((queries.lows.size, k), LOWEST_SCORE)
        self.ids = np.full((queries.lows.size, k), _SENTINEL_ID)
        self.lows = queries.lows.copy()

    def offer(self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        kth_scores = self.scores[windows, -1]
        kth_ids = self.ids[windows, -1]
        is_better = (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))
        if not is_better.any():
            return
        updated_windows = np.unique(windows[is_better])
        k = self.ids.shape[1]
        windows = np.concatenate([windows[is_better], updated_windows.repeat(k)])
        scores = np.concatenate(
            [scores[is_better], self.scores[updated_windows].ravel()]
        )
        ids = np.concatenate([ids[is_better], self.ids[updated_windows].ravel()])
        order = np.lexsort((ids, -scores, windows))
        top_idx = order[
            np.searchsorted(windows[order], updated_windows)[:, None] + np.arange(k)
        ]
        self.scores[updated_windows], self.ids[updated_windows] = (
            scores[top_idx],
            ids[top_idx],
        )
        self.lows.flat[updated_windows] = np.maximum(
            self.lows.flat[updated_windows], self.scores[updated_windows, -1]
        )


class Gnat:
    """A GNAT index over rows with unique `ids`, integer `labels` and integer `vectors`.

    `n_scored` counts the query-row pairs scored in leaves across all searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_rows: int = 256,
    ) -> None:
        self.ids = ids
        self.labels = labels
        self.leaf_rows = leaf_rows
        self.vectors = vectors.astype(
            np.min_scalar_type(-1 - np.abs(vectors).max(initial=0))
        )
        self.n_scored = 0
        is_oversized, self._lengths = _compute_norm_stats(vectors)
        self._outsized = np.flatnonzero(is_oversized)
        id_order = np.argsort(ids)
        self._longest = int(self._lengths.max(initial=0))
        self._lifts = np.sqrt(self._longest - self._lengths)
        # Each node is a `_Node` or a leaf's row indices. Children are appended, then split later in the same loop.
        self._nodes: list[_Node | np.ndarray] = [id_order[~is_oversized[id_order]]]
        rng = np.random.default_rng(0)
        for node_idx, rows in enumerate(self._nodes):
            if (
                len(rows) > leaf_rows
                and len(splits := self._split_points(rows, rng)) > 1
            ):
                self._nodes[node_idx] = self._split(rows, splits)

    def _exact_type(self, max_query_sq_norm: int) -> type:
        """Choose an exact dtype for scoring. float64 is much faster, and is exact while products stay below 2**53."""
        return np.float64 if self._longest * max_query_sq_norm < 2**106 else np.int64

    def _scores(self, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        scores = vectors @ self.vectors[rows].astype(vectors.dtype).T
        return (
            scores.clip(LOWEST_SCORE + 1, HIGHEST_SCORE - 1)
            if scores.dtype == object
            else scores
        ).astype(np.int64)

    def _distances(self, from_rows: np.ndarray, to_rows: np.ndarray) -> np.ndarray:
        scores = self._scores(
            self.vectors[from_rows].astype(self._exact_type(self._longest)), to_rows
        )
        unlifted_sq_dists = (
            self._lengths[from_rows, None] + self._lengths[to_rows] - 2 * scores
        )
        return np.sqrt(
            unlifted_sq_dists
            + (self._lifts[from_rows, None] - self._lifts[to_rows]) ** 2
        )

    def _split_points(self, rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Choose split points by farthest-first traversal of a sample. Returns only one if all rows are duplicates."""
        n_splits = min(_MAX_SPLIT_POINTS, len(rows) // self.leaf_rows + 2)
        sample = rng.choice(rows, _CANDIDATES_PER_SPLIT * n_splits)
        sample = np.append(sample, rows[self._distances(sample[:1], rows).argmax()])
        pairwise_dists = self._distances(sample, sample)
        selected = [0]
        while (
            len(selected) < n_splits
            and (min_dists := pairwise_dists[selected].min(axis=0)).any()
        ):
            selected.append(min_dists.argmax())
        return sample[selected]

    def _split(self, rows: np.ndarray, splits: np.ndarray) -> _Node:
        distances = self._distances(splits, rows)
        assignments = distances.argmin(axis=0)
        order = np.argsort(assignments, kind="stable")
        starts = np.searchsorted(assignments[order], np.arange(len(splits)))
        first_child = len(self._nodes)
        self._nodes.extend(np.split(rows[order], starts[1:]))
        ranges = (
            ufunc.reduceat(distances[:, order], starts, axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        return _Node(splits, *ranges, first_child)

    def search(
        self, queries: QueryBatch, k: int, same_label: bool
    ) -> tuple[np.ndarray, ...]:
        """Run `search_forest` on this tree only."""
        return search_forest([self], queries, k, same_label)

    def improve(self, top_k: _TopK, queries: QueryBatch, same_label: bool) -> None:
        """Update `top_k` with any better rows from this tree. If dimensions differ, shorter vectors are zero-padded."""
        resized = queries.vectors[:, : self.vectors.shape[1]]
        resized = np.pad(
            resized, [(0, 0), (0, self.vectors.shape[1] - resized.shape[1])]
        )
        is_oversized, sq_norms = _compute_norm_stats(resized)
        vectors = resized.astype(self._exact_type(int(sq_norms.max(initial=0))))
        sq_norm_sums = sq_norms + self._longest

        def to_radii(query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(sq_norm_sums[query_idx, None] - 2 * scores, 0))

        def scan_leaf(
            leaf: np.ndarray, query_idx: np.ndarray, vectors: np.ndarray = vectors
        ) -> None:
            self.n_scored += len(leaf) * len(query_idx)
            for start in range(0, len(leaf), self.leaf_rows):
                rows = leaf[start : start + self.leaf_rows]
                lows = top_k.lows[query_idx]
                highs = queries.highs[query_idx]
                scores = self._scores(vectors[query_idx], rows)
                is_nonempty = lows <= highs
                lowest = lows.min(
                    axis=1, keepdims=True, where=is_nonempty, initial=HIGHEST_SCORE
                )
                highest = highs.max(
                    axis=1, keepdims=True, where=is_nonempty, initial=LOWEST_SCORE
                )
                local_idx, columns = np.divmod(
                    np.flatnonzero((scores >= lowest) & (scores <= highest)), len(rows)
                )
                scores = scores[local_idx, columns]
                pair_queries = query_idx[local_idx]
                rows = rows[columns]
                is_eligible = (
                    self.labels[rows] == queries.labels[pair_queries]
                ) == same_label
                is_eligible &= self.ids[rows] != queries.ids[pair_queries]
                is_hit = (
                    is_eligible[:, None]
                    & (lows[local_idx] <= scores[:, None])
                    & (scores[:, None] <= highs[local_idx])
                )
                hits, window_idx = np.nonzero(is_hit)
                top_k.offer(
                    pair_queries[hits] * lows.shape[1] + window_idx,
                    scores[hits],
                    self.ids[rows[hits]],
                )

        regular_idx = np.flatnonzero(~is_oversized)
        for rows, query_idx in [
            (self._outsized, regular_idx),
            (np.arange(len(self.ids)), np.flatnonzero(is_oversized)),
        ]:
            if len(rows) and len(query_idx):
                scan_leaf(rows, query_idx, resized.astype(object))

        # Scan the leaf that each query would be assigned to first, to narrow its annuli early.
        queue = [(0, regular_idx)]
        initial_leaves = np.zeros(len(vectors), np.int64)
        for node_idx, query_idx in queue:
            if isinstance(node := self._nodes[node_idx], _Node):
                assignments = self._scores(vectors[query_idx], node.splits).argmax(
                    axis=1
                )
                queue.extend(
                    (node.first_child + i, query_idx[assignments == i])
                    for i in np.unique(assignments)
                )
            else:
                initial_leaves[query_idx] = node_idx
                scan_leaf(node, query_idx)

        tolerance = _ROUNDING_TOLERANCE * np.sqrt(2.0 * sq_norm_sums)
        stack = [
            (
                0,
                regular_idx,
                np.zeros(len(regular_idx)),
                np.full(len(regular_idx), np.inf),
            )
        ]
        while stack:
            node_idx, query_idx, min_dist, max_dist = stack.pop()
            lows, highs = top_k.lows[query_idx], queries.highs[query_idx]
            overlaps = (min_dist[:, None] <= to_radii(query_idx, lows)) & (
                max_dist[:, None] >= to_radii(query_idx, highs)
            )
            query_idx = query_idx[
                (overlaps & (lows <= highs)).any(axis=1)
                & (initial_leaves[query_idx] != node_idx)
            ]
            if not len(query_idx):
                continue
            if isinstance(node := self._nodes[node_idx], _Node):
                min_dist, max_dist = _child_distance_bounds(
                    node,
                    to_radii(query_idx, self._scores(vectors[query_idx], node.splits)),
                )
                min_dist, max_dist = (
                    min_dist - tolerance[query_idx],
                    max_dist + tolerance[query_idx],
                )
                farthest_first = np.argsort(-min_dist.mean(axis=1))
                stack.extend(
                    (node.first_child + i, query_idx, min_dist[i], max_dist[i])
                    for i in farthest_first
                )
            else:
                scan_leaf(node, query_idx)


def search_forest(
    trees: Iterable[Gnat], queries: QueryBatch, k: int, same_label: bool
) -> tuple[np.ndarray, ...]:
    """Find the top `k` rows in each window, excluding the row with the query's own id.

    Rows must have the query's label if `same_label` is true, and a different label otherwise.
    The trees must have disjoint ids. Results from each tree narrow the annuli for the remaining trees.
    Returns four flat arrays: query index, window index, row id and score.
    """
    top_k = _TopK(queries, k)
    for tree in trees:
        tree.improve(top_k, queries, same_label)
    windows, ranks = expand_counts((top_k.scores > LOWEST_SCORE).sum(axis=1))
    return (
        *np.divmod(windows, queries.lows.shape[1]),
        top_k.ids[windows, ranks],
        top_k.scores[windows, ranks],
    )


def _child_distance_bounds(
    node: _Node, split_dists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per child and query, lower and upper bounds on the distance to any row of the child."""
    # A child's rows lie beyond the hyperplane bisecting its split point and the split point nearest the query.
    min_dist = (split_dists.T - split_dists.min(axis=1)) / 2
    max_dist = np.inf
    for distances, nearest, farthest in zip(
        split_dists.T, node.nearest[..., None], node.farthest[..., None]
    ):
        min_dist = np.maximum(
            min_dist, np.maximum(nearest - distances, distances - farthest)
        )
        max_dist = np.minimum(max_dist, distances + farthest)
    return min_dist, max_dist
