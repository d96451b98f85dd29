"""NumPy helpers for hashing and for ragged arrays, which are stored as flat values with a parallel array of row IDs."""

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(hashes: np.ndarray, integers: np.ndarray) -> np.ndarray:
    """Combine each (hash, integer) pair into a single hash."""
    return mix64(hashes + (integers.astype(np.uint64) + 1) * ODD_MULTIPLIER)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the number of values per row, return each value's row ID and its position within that row."""
    row_ids = np.repeat(np.arange(len(counts)), counts)
    return row_ids, np.arange(len(row_ids)) - (np.cumsum(counts) - counts)[row_ids]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def shifted(values: np.ndarray, offset: int, fill_value: int = 0) -> np.ndarray:
    """Lag `values` by `offset` positions, or lead if `offset` is negative, padding with `fill_value`."""
    result = np.full_like(values, fill_value)
    if offset > 0:
        result[offset:] = values[:-offset]
    else:
        result[:offset] = values[-offset:]
    return result


def count_distinct_pairs(
    row_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row ID, hash) pairs and their counts, in no particular order."""
    pair_hashes = hash_pairs(hashes, row_ids)
    order = np.argsort(pair_hashes)
    run_starts = np.flatnonzero(is_run_start(pair_hashes[order]))
    distinct_indices = order[run_starts]
    return (
        row_ids[distinct_indices],
        hashes[distinct_indices],
        np.diff(run_starts, append=len(order)),
    )


def search_vocabulary(
    vocabulary: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in the sorted `vocabulary`, returning the indices of the matches in `values` and in `vocabulary`."""
    vocab_indices = np.searchsorted(vocabulary, values)
    matches = (
        np.flatnonzero(vocabulary.take(vocab_indices, mode="clip") == values)
        if len(vocabulary)
        else vocab_indices[:0]
    )
    return matches, vocab_indices[matches]


def to_list_array(
    row_ids: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group `values` into an Arrow list array with one list per row. `row_ids` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(n_rows + 1)).astype(np.int32), values
    )


def rows_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow list array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
