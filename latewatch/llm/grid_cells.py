"""Exact nearest-neighbour search in a small codebook, using cached candidates per grid cell.

Space is partitioned into cubic cells. An entry is *dominated* in a cell if its minimum distance to the cell exceeds
the maximum distance of another entry: it then cannot be nearest to any point in the cell, even in a tie. The
remaining candidates are computed once per cell and cached, and each point is compared only with those.
"""

import numpy as np

_BLOCK_POINTS = 4_096
_CELLS_PER_BLOCK = 128
_MEMO_BYTES = 16 * 2**20
_BYTES_PER_CACHE_ENTRY = 150
_MOST_TABLE_VALUES = 2**22
_MAX_DISTANCE = np.iinfo(np.int64).max


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def estimate_cell_width(entries: np.ndarray) -> int:
    """Return a third of the median per-component distance between an entry and its nearest distinct neighbour."""
    distinct = np.unique(entries, axis=0).astype(np.float64)
    if len(distinct) < 2:
        return 2**31
    sq_norms = squared_norms(distinct)
    nearest_sq_dists = np.partition(
        sq_norms[:, None] + sq_norms - 2 * distinct @ distinct.T, 1
    )[:, 1]
    return max(
        int(np.sqrt(max(np.median(nearest_sq_dists), 0) / entries.shape[1]) / 3), 1
    )


def _rows_to_keys(rows: np.ndarray) -> list[bytes]:
    return (
        np.ascontiguousarray(rows)
        .view(f"V{rows.shape[1] * rows.itemsize}")
        .ravel()
        .tolist()
    )


class CellSearch:
    """Nearest-neighbour search over one codebook of integer `entries`. The cache is bounded and cleared when full.

    Cell width affects performance but never results. `n_cells` and `n_distances` count the cells and distances computed.
    """

    def __init__(self, entries: np.ndarray, cell_width: int | None = None) -> None:
        self.entries = entries
        self.cell_width = cell_width or estimate_cell_width(entries)
        self.n_cells = self.n_distances = 0
        self._memo: dict[bytes, bytes] = {}
        self._most_cells = _MEMO_BYTES // (_BYTES_PER_CACHE_ENTRY + entries[0].nbytes)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """Return a mask, per cell and entry, of whether the entry could be nearest to some point in the cell."""
        n_entries, n_axes = self.entries.shape
        coords, coord_idx = np.unique(cells, return_inverse=True)
        if len(coords) * self.entries.size > _MOST_TABLE_VALUES and len(cells) > 1:
            return np.concatenate(
                [self.undominated(half) for half in np.array_split(cells, 2)]
            )
        # Squared distances to a cell sum over the axes, and cells share a few intervals per axis, so use lookup tables.
        from_start = (
            self.entries.T[:, None] - coords[:, None] * self.cell_width
        ).astype(np.float32)
        to_end = (
            (coords[:, None] + 1) * self.cell_width - 1 - self.entries.T[:, None]
        ).astype(np.float32)
        min_offsets = np.minimum(np.minimum(from_start, to_end), 0)
        max_offsets = np.maximum(from_start, to_end)
        tables = np.concatenate([min_offsets, max_offsets], axis=2) ** 2
        # Single precision halves the work. This margin covers its rounding error, so no entry is wrongly pruned.
        margin = np.float32(1 + 4 * (n_axes + 4) * np.finfo(np.float32).eps)
        is_candidate = np.empty((len(cells), n_entries), bool)
        for start in range(0, len(cells), _CELLS_PER_BLOCK):
            block = coord_idx.reshape(cells.shape)[start : start + _CELLS_PER_BLOCK]
            bounds = tables[0].take(block[:, 0], axis=0)
            for axis in range(1, n_axes):
                bounds += tables[axis].take(block[:, axis], axis=0)
            upper_bound = bounds[:, n_entries:].min(axis=1, keepdims=True)
            np.less_equal(
                bounds[:, :n_entries],
                upper_bound * margin,
                out=is_candidate[start : start + _CELLS_PER_BLOCK],
            )
        return is_candidate

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        cells = points // self.cell_width
        keys = _rows_to_keys(cells)
        if len(self._memo) > self._most_cells:
            self._memo.clear()
        if cache_misses := {
            key: point_idx
            for point_idx, key in enumerate(keys)
            if key not in self._memo
        }:
            # Overflow is safe: the bound becomes infinite, which never prunes an entry that could be nearest.
            with np.errstate(over="ignore"):
                is_candidate = self.undominated(cells[list(cache_misses.values())])
            self._memo.update(
                zip(cache_misses, _rows_to_keys(np.packbits(is_candidate, axis=1)))
            )
            self.n_cells += len(cache_misses)
        packed = np.frombuffer(b"".join(map(self._memo.get, keys)), np.uint8).reshape(
            len(points), -1
        )
        return np.unpackbits(packed, axis=1, count=len(self.entries)).view(bool)

    def _nearest_among(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if (
            np.count_nonzero(candidates) * points.shape[1] > _MOST_TABLE_VALUES
            and len(points) > 1
        ):
            halves = map(
                self._nearest_among,
                np.array_split(points, 2),
                np.array_split(candidates, 2),
            )
            return np.concatenate(list(halves), axis=1)
        point_idx, entry_idx = np.divmod(np.flatnonzero(candidates), len(self.entries))
        self.n_distances += len(point_idx)
        diffs = points.take(point_idx, axis=0)
        diffs -= self.entries.take(entry_idx, axis=0)
        if int(max(diffs.max(), -diffs.min())) ** 2 * diffs.shape[1] > _MAX_DISTANCE:
            diffs = diffs.astype(object)
        distances = squared_norms(diffs)
        starts = np.searchsorted(point_idx, np.arange(len(points)))
        min_dists = np.minimum.reduceat(distances, starts)
        nearest_idx = np.where(
            distances == min_dists[point_idx], entry_idx, len(self.entries)
        )
        return np.stack(
            [
                np.minimum.reduceat(nearest_idx, starts),
                np.minimum(min_dists, _MAX_DISTANCE).astype(np.int64),
            ]
        )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return two rows: the index of each point's nearest entry (lowest on ties), and the squared distance to it.

        Distances that overflow 64 bits are still compared exactly, but are clamped to the int64 maximum in the result.
        """
        result = np.empty((2, len(points)), np.int64)
        for start in range(0, len(points), _BLOCK_POINTS):
            block = np.ascontiguousarray(points[start : start + _BLOCK_POINTS])
            result[:, start : start + _BLOCK_POINTS] = self._nearest_among(
                block, self._candidates(block)
            )
        return result
