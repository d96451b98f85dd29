"""Obfuscation-resistant toxicity scoring: texts are deobfuscated, then scored by their terms.

A *term* (`cue` in column and field names) is a word or word prefix, so that a stem covers its inflections.
The model is a logistic regression on term frequencies, with non-negative term weights and an L1 penalty
for sparsity. A single insult therefore still registers in a long text, while the thousands of benign
words around it add no noise. Each weight is also regularized towards its term's marginal log odds. Without
that prior, an insult that only co-occurs with others in the training data would be explained away.

Training grows a working set. Spark selects the terms that best explain the current residuals, and only the
counts of those terms are collected to refit the weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.basics import isin_bigints
from latewatch.functions.draws import DEFAULT_SEED
from latewatch.llm.arrays import search_vocabulary, count_distinct_pairs, to_list_array
from latewatch.llm.deobfuscation import CharacterModel, fit_character_model
from latewatch.llm.learning import sample_labelled_texts, sigmoid
from latewatch.llm.tasks import apply_kernel
from latewatch.llm.text import SpanHasher, TextBlock
from latewatch.sources.scratch import working_table

STEM_LENGTHS = range(3, 9)

_L1_PENALTY = 0.7
_PRIOR_STRENGTH = 0.5
_PRIOR_SCALE = 1.5
_LENGTH_PENALTY = 1.0
_TYPICAL_WORD_COUNT = 300

# Maximum change to any margin per solver step, to keep Newton's method from overshooting.
_MAX_STEP_SIZE = 1.5
_DAMPING = _PRIOR_STRENGTH + 0.1


def extract_term_occurrences(
    block: TextBlock,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence, and a length feature for each text."""
    starts, ends = block.word_spans()
    n_words = np.diff(np.searchsorted(starts, block.bounds))
    text_ids = np.repeat(np.arange(len(n_words)), n_words)
    hasher = SpanHasher(block.codes)
    occurrences = [(text_ids, ~hasher(starts, ends))]
    for length in STEM_LENGTHS:
        long_enough = ends - starts >= length
        text_ids = text_ids[long_enough]
        starts = starts[long_enough]
        ends = ends[long_enough]
        occurrences.append((text_ids, hasher(starts, starts + length)))
    return *map(np.concatenate, zip(*occurrences)), np.log1p(
        n_words / _TYPICAL_WORD_COUNT
    )


def _log_term_frequency(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes (`cues`) and their `weights`.

    `length_weight` is non-positive, to compensate for spurious matches in long texts.
    """

    characters: CharacterModel
    cues: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        text_ids, hashes, lengths = extract_term_occurrences(
            self.characters.restore(texts)
        )
        found, term_ids = search_vocabulary(self.cues, hashes)
        text_ids, term_ids, counts = count_distinct_pairs(
            text_ids[found], term_ids.astype(np.uint64)
        )
        term_scores = np.bincount(
            text_ids, self.weights[term_ids] * _log_term_frequency(counts), len(texts)
        )
        return sigmoid(self.bias + self.length_weight * lengths + term_scores).round(12)


class _SparseLogisticRegression:
    """Logistic regression by coordinate descent, on sparse term-frequency columns that are added incrementally."""

    def __init__(self, labels: np.ndarray, lengths: np.ndarray) -> None:
        self.labels, self.lengths = labels, lengths
        self.bias = float(
            np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
        )
        self.length_weight = 0.0
        self.margins = np.full(len(labels), self.bias)
        self.columns: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.weights: dict[int, float] = {}

    def _prior_weight(self, rows: np.ndarray) -> float:
        """Return a term's prior weight from its smoothed log odds. A large prior requires several toxic examples."""
        n_toxic = self.labels[rows].sum()
        return _PRIOR_SCALE * max(
            float(np.log((n_toxic + 0.5) / (len(rows) - n_toxic + 2))), 0.0
        )

    def _newton_step(
        self,
        rows: np.ndarray | slice,
        x: np.ndarray,
        reg_grad: float,
        low: float,
        high: float,
    ) -> float:
        probs = sigmoid(self.margins[rows])
        gradient = x @ (probs - self.labels[rows]) + reg_grad
        hessian = (x * x) @ (probs * (1 - probs))
        max_step = _MAX_STEP_SIZE / x.max(initial=1.0)
        step = min(
            max(-gradient / (hessian + _DAMPING), low, -max_step), high, max_step
        )
        self.margins[rows] += step * x
        return step

    def fit(self, n_sweeps: int = 60) -> None:
        """Fit the weights. Each sweep updates the active terms in insertion order; every tenth updates all terms."""
        all_rows = slice(None)
        ones = np.ones(len(self.labels))
        priors = {
            term: self._prior_weight(rows) for term, (rows, _) in self.columns.items()
        }
        for sweep in range(n_sweeps):
            for term, (rows, values) in self.columns.items():
                weight = self.weights.get(term, 0.0)
                if weight or sweep % 10 == 0:
                    reg_grad = _L1_PENALTY + _PRIOR_STRENGTH * (weight - priors[term])
                    self.weights[term] = weight + self._newton_step(
                        rows, values, reg_grad, -weight, np.inf
                    )
            self.bias += self._newton_step(all_rows, ones, 0.0, -np.inf, np.inf)
            reg_grad = _LENGTH_PENALTY * self.length_weight
            self.length_weight += self._newton_step(
                all_rows, self.lengths, reg_grad, -np.inf, -self.length_weight
            )


def _example_features(char_model: CharacterModel, texts: Sequence[str]) -> list:
    text_ids, hashes, lengths = extract_term_occurrences(char_model.restore(texts))
    text_ids, hashes, counts = count_distinct_pairs(text_ids, hashes)
    order = np.argsort(text_ids)
    terms = pa.StructArray.from_arrays(
        [hashes[order].view(np.int64), _log_term_frequency(counts[order])],
        ["cue", "strength"],
    )
    return [lengths, to_list_array(text_ids[order], terms, len(texts))]


def _select_new_terms(
    terms_df: DataFrame, residuals: pa.Table, known_terms: Sequence[int], limit: int
) -> list[int]:
    """Return the new terms with the highest score statistic against the current `residuals`, best first."""
    residual, tf = F.col("error"), F.col("strength")
    gain = (F.sum(residual * tf) - _L1_PENALTY) / F.sqrt(
        F.sum(F.col("variance") * tf * tf) + 1
    )
    # Broadcast the residuals, which have only one row per training example.
    joined_df = terms_df.join(
        F.broadcast(terms_df.sparkSession.createDataFrame(residuals)), "doc_id"
    )
    gains_df = joined_df.groupBy("cue").agg(
        F.round(gain, 6).alias("gain"), F.count_if(residual > 0).alias("n_toxic")
    )
    candidates_df = gains_df.filter(
        (F.col("gain") > 0) & (F.col("n_toxic") > 1) & ~isin_bigints("cue", known_terms)
    )
    return [row.cue for row in candidates_df.orderBy(F.desc("gain"), "cue").take(limit)]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    terms_per_round: int = 120,
    n_rounds: int = 3,
    column: str = "text",
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit the character model on all `docs`, and the classifier on at most `max_examples` labelled examples.

    `labels` has columns `doc_id` and `label` (1 toxic, 0 non-toxic). A term must occur in at least two toxic
    examples. Each round collects at most `max_examples * terms_per_round` counts to the driver. With no
    examples, every text scores 1/3.
    """
    char_model = fit_character_model(docs, column)
    schema = "length double, cues array<struct<cue bigint, strength double>>"
    examples_df = sample_labelled_texts(docs, labels, max_examples, column, seed)
    examples_df = apply_kernel(
        examples_df, lambda texts: _example_features(char_model, texts), schema, "text"
    )
    examples_df = working_table(examples_df.drop("text"))
    metadata = (
        examples_df.select("doc_id", "label", "length").toArrow().sort_by("doc_id")
    )
    doc_ids = metadata["doc_id"].to_numpy()
    terms_df = examples_df.select("doc_id", F.inline("cues"))

    regression = _SparseLogisticRegression(
        metadata["label"].to_numpy(), metadata["length"].to_numpy()
    )
    for _ in range(n_rounds if regression.labels.any() else 0):
        probs = sigmoid(regression.margins)
        residuals = {
            "doc_id": doc_ids,
            "error": regression.labels - probs,
            "variance": probs * (1 - probs),
        }
        terms = _select_new_terms(
            terms_df, pa.table(residuals), list(regression.columns), terms_per_round
        )
        if not terms:
            break
        example_ids, hashes, values = (
            col.to_numpy()
            for col in terms_df.filter(isin_bigints("cue", terms)).toArrow()
        )
        order = np.argsort(example_ids)
        rows, hashes, values = (
            np.searchsorted(doc_ids, example_ids[order]),
            hashes[order],
            values[order],
        )
        regression.columns |= {
            term: (rows[hashes == term], values[hashes == term]) for term in terms
        }
        regression.fit()

    active = sorted(
        (term % 2**64, weight)
        for term, weight in regression.weights.items()
        if weight > 0
    )
    terms, weights = np.array([term for term, _ in active], np.uint64), np.array(
        [weight for _, weight in active]
    )
    return ToxicityModel(
        char_model, terms, weights, regression.bias, regression.length_weight
    )


def with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, column: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the full deobfuscated text is toxic. Null or empty text matches no terms."""
    return apply_kernel(
        docs, lambda texts: [model.scores(texts)], "score double", column
    )
