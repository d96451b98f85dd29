"""A k-nearest-neighbours classifier for document quality.

Each text is represented as a bag of terms: its tokens, plus style features that capture case, digits,
symbols, length and repetition. Latent semantic analysis (Deerwester et al., 1990) reduces the weighted
term vectors to low-dimensional embeddings. The labelled embeddings are broadcast, and every document is
compared with all of them by exact cosine similarity, in batches and without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from latewatch.functions.draws import DEFAULT_SEED
from latewatch.llm.arrays import (
    hash_pairs,
    is_run_start,
    rows_to_list_array,
    mix64,
    shifted,
)
from latewatch.llm.learning import sample_labelled_texts
from latewatch.llm.tasks import apply_kernel
from latewatch.llm.text import SpanHasher, TextBlock, map_characters

_TOKEN_BUCKETS = 1024
_STYLE_BUCKETS = 256
_LONGEST_TOKEN = 31
_REPETITION_KINDS = 8
_TERM_FAMILY_SIZES = (
    _TOKEN_BUCKETS,
    _STYLE_BUCKETS,
    _LONGEST_TOKEN + 1,
    _REPETITION_KINDS,
)
N_TERMS = sum(_TERM_FAMILY_SIZES)

_LOWER, _UPPER, _DIGIT, _PAUSE, _QUOTE, _SHOUT, _SYMBOL = (1 << bit for bit in range(7))
_PUNCTUATION_CLASSES = {
    **dict.fromkeys(".,;:。、，", _PAUSE),
    **dict.fromkeys("'\"()-‘’“”«»", _QUOTE),
    **dict.fromkeys("!?", _SHOUT),
}

_EPSILON = 1e-9


def _classify_character(character: str) -> int:
    if character.isspace():
        return 0
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return (
        _DIGIT if character.isdigit() else _PUNCTUATION_CLASSES.get(character, _SYMBOL)
    )


def _is_repeated(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within the same text."""
    keys = hash_pairs(hashes, text_indices)
    order = np.argsort(keys)
    equals_previous = ~is_run_start(keys[order])
    repeated = np.empty(len(keys), bool)
    repeated[order] = equals_previous | shifted(equals_previous, -1)
    return repeated


def compute_term_vectors(texts: Sequence[str]) -> np.ndarray:
    """Return one row per text with the square root of each term's frequency relative to the token count.

    Tokens are split on whitespace. Each contributes one term to each of four feature families: its
    lowercase form, its character classes, its length and its repetition pattern.
    """
    block = TextBlock.of(texts)
    char_classes = map_characters(block.codes, _classify_character)
    token_bounds = np.flatnonzero(np.diff(char_classes > 0, prepend=False))
    starts = token_bounds[::2]
    ends = token_bounds[1::2]
    n_tokens = np.diff(np.searchsorted(starts, block.bounds))
    text_indices = np.repeat(np.arange(len(texts)), n_tokens)

    tokens = SpanHasher(block.lower().codes)(starts, ends)
    styles = np.bitwise_or.reduceat(char_classes, starts).astype(np.uint64) << 16
    styles |= char_classes[starts].astype(np.uint64) << 8 | char_classes[ends - 1]
    lag1_tokens, lag2_tokens = (
        shifted(tokens, lag) * (shifted(text_indices, lag, -1) == text_indices)
        for lag in (1, 2)
    )
    trigrams = hash_pairs(hash_pairs(tokens, lag1_tokens), lag2_tokens)
    repetition = (
        (tokens == lag1_tokens)
        + 2 * _is_repeated(text_indices, tokens)
        + 4 * _is_repeated(text_indices, trigrams)
    )

    families = (
        tokens,
        mix64(styles),
        np.minimum(ends - starts, _LONGEST_TOKEN),
        repetition,
    )
    counts = [
        np.bincount(
            text_indices * size + (terms % size).astype(np.int64),
            minlength=len(texts) * size,
        ).reshape(-1, size)
        for terms, size in zip(families, _TERM_FAMILY_SIZES)
    ]
    return np.sqrt(np.hstack(counts) / np.maximum(n_tokens, 1)[:, None]).astype(
        np.float32
    )


def fit_lsa_projection(term_vectors: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Return the matrix that applies IDF weighting and projects term vectors onto their leading singular vectors."""
    idf = 1 + np.log(
        (1 + len(term_vectors)) / (1 + np.count_nonzero(term_vectors, axis=0))
    )
    gram_matrix = np.zeros((N_TERMS, N_TERMS))
    for start in range(0, len(term_vectors), 1_000):
        weighted = term_vectors[start : start + 1_000] * idf
        gram_matrix += weighted.T @ weighted
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    return idf[:, None] * (eigenvectors * (eigenvalues > _EPSILON))[:, -n_dimensions:]


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), _EPSILON
    )


@dataclass(frozen=True)
class KnnClassifier:
    """Weighted k-NN over labelled unit `vectors`. The `n_neighbours` nearest vote with weight `cosine ** sharpness`."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    sharpness: float

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        return _normalize_rows(compute_term_vectors(texts) @ self.basis)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.vectors.T
        kth_index = -min(self.n_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        text_indices, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity - _EPSILON, _EPSILON)
        )
        weights = (
            similarities[text_indices, neighbour_indices]
            / similarities.max(axis=1)[text_indices]
        ) ** self.sharpness
        votes = np.bincount(
            text_indices, weights * self.labels[neighbour_indices], len(texts)
        )
        return (
            votes / np.maximum(np.bincount(text_indices, weights, len(texts)), 1)
        ).round(9)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6_000,
    n_dimensions: int = 48,
    n_neighbours: int = 11,
    sharpness: float = 32.0,
    column: str = "text",
    seed: int = DEFAULT_SEED,
) -> KnnClassifier:
    """Fit a classifier on a seeded sample of at most `max_examples` rows of `labels` (`doc_id`, `label`: 1 good, 0 bad).

    Each example has a fixed size, so `max_examples` also bounds the data collected to the driver and later broadcast.
    """
    examples = sample_labelled_texts(docs, labels, max_examples, column, seed)
    examples = apply_kernel(
        examples,
        lambda texts: [rows_to_list_array(compute_term_vectors(texts))],
        "terms array<float>",
        "text",
    )
    table = examples.select("doc_id", "label", "terms").toArrow().sort_by("doc_id")
    term_vectors = (
        table["terms"].combine_chunks().flatten().to_numpy().reshape(-1, N_TERMS)
    )
    basis = fit_lsa_projection(term_vectors, n_dimensions)
    vectors = np.vstack(
        [
            _normalize_rows(batch @ basis)
            for batch in np.array_split(term_vectors, len(term_vectors) // 1_000 + 1)
        ]
    )
    return KnnClassifier(
        basis, vectors, table["label"].to_numpy(), n_neighbours, sharpness
    )


def with_quality_scores(
    docs: DataFrame, classifier: KnnClassifier, column: str = "text"
) -> DataFrame:
    """Add `score`, the weighted fraction of neighbours labelled good. All ties for the k-th neighbour are included.

    A null, empty or blank text has no neighbours and scores 0. With no training examples, every text scores 0.5.
    """
    return apply_kernel(
        docs, lambda texts: [classifier.scores(texts)], "score double", column
    )
