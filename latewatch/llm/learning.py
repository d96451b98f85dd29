"""Training utilities shared by this package's small models: bounded sampling, the holdout split and an optimizer."""

import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.draws import DEFAULT_SEED, uniform
from latewatch.llm.tasks import apply_kernel

HOLDOUT_FOLDS = 5

_EXCERPT_WORDS, _LONGEST_WORD = 120, 30
_FILLER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are used only to evaluate classifiers."""
    return F.crc32(doc_id.cast("string")) % HOLDOUT_FOLDS == 0


def sample_ids(
    df: DataFrame, key: str, max_samples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a seeded sample of at most `max_samples` distinct non-null values of `key`.

    Rows are filtered before the shuffle, so only about three times the sample size is ever shuffled.
    """
    random_value = uniform(key, "training sample", seed)
    ids_df = df.select(key).dropna()
    return (
        ids_df.filter(random_value <= (3 * max_samples + 100) / max(ids_df.count(), 1))
        .distinct()
        .orderBy(random_value)
        .limit(max_samples)
    )


def _join_sample_texts(
    sample_df: DataFrame, df: DataFrame, key: str, column: str
) -> DataFrame:
    """Add `text` to `sample_df`, which must be small enough to broadcast. Duplicate keys keep the minimum text."""
    joined_df = df.select(key, F.col(column).alias("text")).join(
        F.broadcast(sample_df), key
    )
    return joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))


def sample_texts(
    df: DataFrame, key: str, column: str, max_samples: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return `key` and `text` for a seeded sample of at most `max_samples` rows."""
    return _join_sample_texts(sample_ids(df, key, max_samples, seed), df, key, column)


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_samples: int,
    column: str = "text",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for a seeded sample of at most `max_samples` labelled documents.

    Labels other than 0 and 1 are ignored, and documents with conflicting labels are dropped.
    """
    label = F.col("label").try_cast("double")
    valid_df = labels_df.filter(label.isin(0, 1)).select(
        "doc_id", label.cast("int").alias("label")
    )
    labels_by_doc = valid_df.join(
        F.broadcast(sample_ids(valid_df, "doc_id", max_samples, seed)), "doc_id"
    ).groupBy("doc_id")
    resolved_df = labels_by_doc.agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("label")
    )
    return _join_sample_texts(resolved_df.dropna(), docs_df, "doc_id", column)


@dataclass(frozen=True)
class ProseSampler:
    """Samples consecutive words from a corpus to use as filler in synthetic training examples."""

    stock: Sequence[str] = tuple(_FILLER_TEXT.split())

    def words(self, rng: random.Random, min_words: int, max_words: int) -> str:
        start = rng.randrange(len(self.stock))
        return " ".join(
            self.stock[i % len(self.stock)]
            for i in range(start, start + rng.randint(min_words, max_words))
        )


def sample_prose(
    df: DataFrame,
    key: str,
    column: str,
    to_text: Callable[[str], str] = str,
    max_samples: int = 400,
    seed: int = DEFAULT_SEED,
) -> ProseSampler:
    """Build a sampler from short excerpts of at most `max_samples` rows, or from filler text if they have no words."""

    def extract_excerpt(content: str) -> list[str]:
        words = [
            word for word in to_text(content).split() if len(word) <= _LONGEST_WORD
        ]
        start = max(len(words) - _EXCERPT_WORDS, 0) // 2
        return words[start : start + _EXCERPT_WORDS]

    sample_df = sample_texts(df, key, column, max_samples, seed)
    excerpts_df = apply_kernel(
        sample_df,
        lambda texts: [list(map(extract_excerpt, texts))],
        "words array<string>",
        "text",
    )
    corpus_words = [
        word
        for words in sorted(excerpts_df.select("words").toArrow()["words"].to_pylist())
        for word in words
    ]
    return ProseSampler(corpus_words) if corpus_words else ProseSampler()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates `weights` in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]) -> None:
        self._weights, self._n_steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        learning_rate *= (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
            )
