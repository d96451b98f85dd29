"""Exact weighted Jaccard similarity of word shingles: the sum of minimum counts divided by the sum of maximum counts."""

from collections.abc import Sequence

import numpy as np

from latewatch.llm.arrays import (
    hash_pairs,
    is_run_start,
    count_distinct_pairs,
    expand_counts,
)
from latewatch.llm.text import tokenize_words

_COLUMN_BATCH_SIZE = 1_024
_PAIR_BATCH_SIZE = 2**20

# Approximate cost of counting one pair on the sparse path, measured in cells of a dense matrix product.
_PAIR_COST = 1_000


def count_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle in each text."""
    shingles = tokenize_words(texts).shingles(shingle_words)
    return count_distinct_pairs(shingles.owners(), shingles.hashes)


def hash_shingle_occurrences(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and a hash of (shingle, occurrence number) for every shingle occurrence.

    The unweighted Jaccard similarity of these hashes equals the weighted Jaccard similarity of the shingles.
    """
    text_indices, hashes, counts = count_shingles(texts, shingle_words)
    shingle_indices, occurrence_indices = expand_counts(counts)
    return text_indices[shingle_indices], hash_pairs(
        hashes[shingle_indices], occurrence_indices
    )


def paired_similarities(
    left_texts: Sequence[str], right_texts: Sequence[str], shingle_words: int
) -> np.ndarray:
    """Return the similarity of each left text to the right text at the same index, or 0 if neither has any words."""
    text_indices, elements = hash_shingle_occurrences(
        [*left_texts, *right_texts], shingle_words
    )
    pair_indices, _, n_sides = count_distinct_pairs(
        text_indices % len(left_texts), elements
    )
    intersection = np.bincount(pair_indices, n_sides == 2, len(left_texts))
    union = np.bincount(pair_indices, minlength=len(left_texts))
    return intersection / np.maximum(union, 1)


def _add_dense_intersections(
    shared: np.ndarray,
    sides: Sequence[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
) -> None:
    """Add intersection sizes to `shared` in place by multiplying incidence matrices.

    Each side is a pair of parallel arrays, (text indices, elements), sorted by element.
    """
    distinct = np.unique(sides[0][1])
    for batch in (
        np.split(distinct, range(_COLUMN_BATCH_SIZE, len(distinct), _COLUMN_BATCH_SIZE))
        if len(distinct)
        else ()
    ):
        matrices = [
            np.zeros((n_texts, len(batch)), shared.dtype) for n_texts in shared.shape
        ]
        for matrix, (text_indices, elements) in zip(matrices, sides):
            batch_slice = slice(*np.searchsorted(elements, [batch[0], batch[-1] + 1]))
            matrix[
                text_indices[batch_slice], np.searchsorted(batch, elements[batch_slice])
            ] = 1
        shared += (matrices[0] * weights[batch]) @ matrices[1].T


def _add_sparse_intersections(
    shared: np.ndarray,
    sides: Sequence[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
) -> None:
    """Add intersection sizes to `shared` in place by enumerating the pairs of texts that share each rare element."""
    (rows, elements), (columns, column_elements) = sides
    starts, ends = (
        np.searchsorted(column_elements, elements, side) for side in ("left", "right")
    )
    split_points = np.flatnonzero(
        is_run_start(np.cumsum(ends - starts) // _PAIR_BATCH_SIZE)
    )[1:]
    for batch in np.split(np.arange(len(rows)), split_points):
        positions, offsets = expand_counts((ends - starts)[batch])
        flat_indices = (
            rows[batch[positions]] * shared.shape[1]
            + columns[starts[batch[positions]] + offsets]
        )
        np.add.at(shared.ravel(), flat_indices, weights[elements[batch[positions]]])


def cross_similarities(
    text_indices: np.ndarray,
    elements: np.ndarray,
    is_row: np.ndarray,
    is_column: np.ndarray,
    weights: np.ndarray | None = None,
    sizes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the similarity matrix between two subsets of texts, given the output of `hash_shingle_occurrences`.

    `weights` is the number of occurrences each element represents. If the texts' `sizes` are provided, elements
    that appear in only one text may be omitted.
    """
    weights = np.ones(len(text_indices)) if weights is None else weights
    sizes = np.bincount(text_indices, weights, len(is_row)) if sizes is None else sizes
    intersection = np.zeros(
        (is_row.sum(), is_column.sum()),
        np.float32 if sizes.max(initial=0) < 2**24 else np.float64,
    )
    order = np.argsort(elements)
    is_first, text_indices = is_run_start(elements[order]), text_indices[order]
    elements, weights = np.cumsum(is_first) - 1, weights[order][is_first].astype(
        intersection.dtype
    )
    n_pairs = (
        np.bincount(elements, is_row[text_indices])
        * np.bincount(elements, is_column[text_indices])
    )[elements]
    is_common = n_pairs * _PAIR_COST > intersection.size
    for accumulate, is_selected in (
        (_add_dense_intersections, is_common),
        (_add_sparse_intersections, ~is_common & (n_pairs > 0)),
    ):
        selections = [
            (np.cumsum(is_side) - 1, is_selected & is_side[text_indices])
            for is_side in (is_row, is_column)
        ]
        accumulate(
            intersection,
            [
                (positions[text_indices[mask]], elements[mask])
                for positions, mask in selections
            ],
            weights,
        )
    union = np.add.outer(sizes[is_row], sizes[is_column], dtype=np.float64)
    union -= intersection
    return np.divide(intersection, np.maximum(union, 1, out=union), out=union)
