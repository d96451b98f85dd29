"""Detect and redact credentials in documents.

Fixed regexes produce the base findings. Every other candidate is scored in context by a character-level
CNN, and its calibrated probability is compared with the threshold for the candidate's kind.
The model has only a few thousand parameters, so a scan is a single pass over the corpus with no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.draws import DEFAULT_SEED
from latewatch.llm.learning import sample_ids, sigmoid
from latewatch.llm.secret_network import (
    AFTER,
    BEFORE,
    CharacterNetwork,
    encode,
    platt_scaling,
    threshold_for_recall,
    context_windows,
)
from latewatch.llm.secret_patterns import (
    CANDIDATE_KINDS,
    Span,
    base_findings,
    add_uncontained_spans,
    candidates,
)
from latewatch.llm.tasks import apply_kernel

REDACTED = "[REDACTED]"

_FINDINGS_SCHEMA = "findings array<struct<kind string, start bigint, end bigint, probability double, lead bigint>>"
_CALIBRATION_FRACTION = 0.25
_WINDOW_BATCH_SIZE = 4_096
_HORIZONTAL_WHITESPACE = re.compile(r"[^\S\n]+")


def _left_context(text: str, end: int) -> str:
    """Return the `BEFORE` characters preceding `end`, with runs of horizontal whitespace collapsed to one space.

    Collapsing prevents padding from pushing an assignment's name out of the context window.
    """
    lookback = 2 * BEFORE
    while (
        len(
            collapsed := _HORIZONTAL_WHITESPACE.sub(
                " ", text[max(end - lookback, 0) : end]
            )
        )
        < BEFORE
        and lookback < end
    ):
        lookback *= 4
    return collapsed[-BEFORE:]


def extract_context(text: str, span: Span) -> tuple[str, str, str]:
    """Return the span's left context, text and right context."""
    return (
        _left_context(text, span.start),
        text[span.start : span.end],
        text[span.end : span.end + AFTER],
    )


def mean_margins(
    network: CharacterNetwork, contexts: Sequence[tuple[str, str, str]]
) -> np.ndarray:
    """Return each candidate's mean margin across its context windows. Used for both calibration and scoring."""
    margin_sums = np.zeros(len(contexts))
    n_windows = np.zeros(len(contexts))
    indexed_windows: Iterator = (
        (idx, window)
        for idx, context in enumerate(contexts)
        for window in context_windows(*context)
    )
    while batch := list(islice(indexed_windows, _WINDOW_BATCH_SIZE)):
        indices, windows = map(list, zip(*batch))
        np.add.at(margin_sums, indices, network.margins(encode(windows)))
        np.add.at(n_windows, indices, 1)
    return margin_sums / n_windows


@dataclass(frozen=True)
class SecretDetector:
    network: CharacterNetwork
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def probabilities(self, contexts: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(
            self.calibration[0] * mean_margins(self.network, contexts)
            + self.calibration[1]
        ).round(9)

    def findings(self, texts: Sequence[str]) -> list[list[Span]]:
        indexed_candidates = [
            (text_idx, span)
            for text_idx, text in enumerate(texts)
            for span in candidates(text)
        ]
        probs = self.probabilities(
            [
                extract_context(texts[text_idx], span)
                for text_idx, span in indexed_candidates
            ]
        )
        accepted_spans = [[] for _ in texts]
        for (text_idx, span), prob in zip(indexed_candidates, probs.tolist()):
            if prob >= self.thresholds[span.kind]:
                accepted_spans[text_idx].append(
                    Span(span.kind, span.start, span.end, prob)
                )
        return [
            add_uncontained_spans(base_findings(text), spans)
            for text, spans in zip(texts, accepted_spans)
        ]

    def redacted(self, texts: Sequence[str]) -> list[str]:
        return [
            _redact(text, spans) for text, spans in zip(texts, self.findings(texts))
        ]


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], REDACTED]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def train_detector(
    rows: Sequence[tuple], min_recall: float, n_steps: int, seed: int
) -> SecretDetector:
    """Train a detector on `(kind, before, value, after, is_secret)` rows, with context as from `extract_context`."""
    labels = np.array([row[4] for row in rows], bool)
    kinds = np.array([row[0] for row in rows])
    if labels.all() or not labels.any():
        raise ValueError("the findings need both secrets and harmless candidates")
    rng = np.random.default_rng(seed)
    holdout_indices, train_indices = np.split(
        rng.permutation(len(rows)), [int(_CALIBRATION_FRACTION * len(rows))]
    )
    row_indices, windows = zip(
        *(
            (row_idx, window)
            for row_idx in train_indices
            for window in context_windows(*rows[row_idx][1:4])
        )
    )
    network = CharacterNetwork(rng)
    network.train(encode(windows), labels[list(row_indices)], n_steps, rng)
    margins = mean_margins(network, [rows[row_idx][1:4] for row_idx in holdout_indices])
    calibration = platt_scaling(margins, labels[holdout_indices])
    probs = sigmoid(calibration[0] * margins + calibration[1])
    thresholds = {
        kind: threshold_for_recall(
            probs[labels[holdout_indices] & (kinds[holdout_indices] == kind)],
            min_recall,
        )
        for kind in CANDIDATE_KINDS
    }
    return SecretDetector(network, calibration, thresholds)


def fit_secret_detector(
    findings: DataFrame,
    max_examples: int = 30_000,
    max_length: int = 2_048,
    min_recall: float = 0.95,
    n_steps: int = 1_500,
    seed: int = DEFAULT_SEED,
) -> SecretDetector:
    """Fit on a seeded sample of at most `max_examples` distinct labelled findings of up to `max_length` characters.

    `findings` must have the columns `kind` (one of `CANDIDATE_KINDS`), `before`, `value` and `after` (strings),
    and `is_secret`. Rows with a null `is_secret` are ignored. A quarter of the sample is held out to calibrate
    the probabilities and to choose a threshold for each kind that achieves `min_recall`.
    """
    before = F.right(
        F.regexp_replace("before", f"(?U){_HORIZONTAL_WHITESPACE.pattern}", " "),
        F.lit(BEFORE),
    )
    context_cols = before, "value", F.left("after", F.lit(AFTER))
    labelled_df = findings.select(
        "kind", *context_cols, F.col("is_secret").cast("boolean")
    )
    labelled_df = labelled_df.toDF(
        "kind", "before", "value", "after", "is_secret"
    ).fillna("")
    valid_df = labelled_df.filter(
        F.isnotnull("is_secret") & (F.length("value") <= max_length)
    )
    sample_df = sample_ids(
        valid_df.select(F.struct("*").alias("finding")), "finding", max_examples, seed
    )
    rows = sorted(zip(*sample_df.select("finding.*").toArrow().to_pydict().values()))
    return train_detector(rows, min_recall, n_steps, seed)


def with_secret_findings(
    docs: DataFrame, detector: SecretDetector, column: str = "text"
) -> DataFrame:
    """Add a `findings` column of secret spans, sorted by start offset and kind. Null text produces no findings.

    Base findings have probability 1. A finding's full match, including the name that the secret is assigned to,
    begins `lead` code points before `start`.
    """
    return apply_kernel(
        docs, lambda texts: [detector.findings(texts)], _FINDINGS_SCHEMA, column
    )


def redact_secrets(
    docs: DataFrame, detector: SecretDetector, column: str = "text"
) -> DataFrame:
    """Replace each finding in `column` with `REDACTED`, merging overlapping findings. Null text stays null."""
    nested_df = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[column]
    nested_df = apply_kernel(
        nested_df, lambda texts: [detector.redacted(texts)], "redacted string", text
    )
    redacted_row = F.col("row").withField(
        column, F.when(text.isNotNull(), F.col("redacted"))
    )
    return nested_df.select(redacted_row.alias("row")).select("row.*")
