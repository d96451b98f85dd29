"""A character-level CNN that classifies secret candidates from their text and surrounding context.

Characters are embedded and convolved with a single filter bank. The feature maps are max-pooled over
four regions (far left context, near left context, candidate, right context), and a small dense layer
maps the result to a margin (logit).
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from latewatch.llm.learning import Adam, sigmoid
from latewatch.llm.text import code_points

BEFORE, INSIDE, AFTER = 32, 48, 16

_WIDTH = 5
_EMBEDDING = 12
_FILTERS = 48
_HIDDEN = 32
_N_CHARACTERS = 128
_POOLING_REGIONS = (
    slice(0, 16),
    slice(16, BEFORE - 2),
    slice(BEFORE - 2, BEFORE + INSIDE - 2),
    slice(BEFORE + INSIDE - 2, None),
)
_BATCH_SIZE = 64


def context_windows(before: str, value: str, after: str) -> list[str]:
    """Return fixed-length windows that cover `value`, each with its context. Long values span multiple windows."""
    last_start = max(len(value) - INSIDE, 0)
    context = before[-BEFORE:].rjust(BEFORE, "\0"), after[:AFTER].ljust(AFTER, "\0")
    windows = (
        value[start : start + INSIDE]
        for start in (*range(0, last_start, INSIDE), last_start)
    )
    return [window.ljust(INSIDE, "\0").join(context) for window in windows]


def encode(windows: Sequence[str]) -> np.ndarray:
    """Encode each window as a row of character IDs. All non-ASCII characters map to the same ID."""
    char_ids = np.minimum(code_points("".join(windows)), _N_CHARACTERS - 1).astype(
        np.uint8
    )
    return char_ids.reshape(-1, BEFORE + INSIDE + AFTER)


class CharacterNetwork:
    def __init__(self, rng: np.random.Generator) -> None:
        def init_weights(n_inputs: int, *n_outputs: int) -> np.ndarray:
            return rng.normal(0, n_inputs**-0.5, (n_inputs, *n_outputs))

        # Characters of the same class (lowercase, uppercase, digit, other) are initialized with similar embeddings.
        char_classes = [
            char.islower() + 2 * char.isupper() + 3 * char.isdigit()
            for char in map(chr, range(_N_CHARACTERS))
        ]
        weights = {
            "embedding": rng.normal(0, 0.7, (4, _EMBEDDING))[char_classes]
            + rng.normal(0, 0.5, (_N_CHARACTERS, _EMBEDDING)),
            "filters": init_weights(_WIDTH * _EMBEDDING, _FILTERS),
            "hidden": init_weights(len(_POOLING_REGIONS) * _FILTERS, _HIDDEN),
            "hidden_bias": np.zeros(_HIDDEN),
            "output": init_weights(_HIDDEN),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _forward(self, char_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        weights = self.weights
        patches = weights["embedding"].take(
            sliding_window_view(char_ids, _WIDTH, axis=1), axis=0
        )
        patches = patches.reshape(-1, _WIDTH * _EMBEDDING)
        feature_maps = (patches @ weights["filters"]).reshape(
            len(char_ids), -1, _FILTERS
        )
        pooled = (
            np.hstack(
                [feature_maps[:, region].max(axis=1) for region in _POOLING_REGIONS]
            )
            - 1
        )
        hidden = np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"])
        return (
            hidden @ weights["output"] + weights["output_bias"],
            hidden,
            pooled,
            feature_maps,
            patches,
        )

    def margins(self, char_ids: np.ndarray) -> np.ndarray:
        batches = (
            char_ids[start : start + _BATCH_SIZE]
            for start in range(0, len(char_ids), _BATCH_SIZE)
        )
        return np.concatenate(
            [np.zeros(0), *(self._forward(batch)[0] for batch in batches)]
        )

    def gradients(
        self, char_ids: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss with respect to the weights."""
        weights = self.weights
        margins, hidden, pooled, feature_maps, patches = self._forward(char_ids)
        grad_margins = ((sigmoid(margins) - labels) / len(labels)).astype(margins.dtype)
        grad_hidden = np.outer(grad_margins, weights["output"]) * (1 - hidden * hidden)
        max_indices = np.stack(
            [
                feature_maps[:, region].argmax(axis=1) + region.start
                for region in _POOLING_REGIONS
            ],
            axis=1,
        )
        grad_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(
            grad_feature_maps,
            max_indices,
            (grad_hidden @ weights["hidden"].T).reshape(max_indices.shape),
            axis=1,
        )
        grad_feature_maps = grad_feature_maps.reshape(-1, _FILTERS)
        grad_patches = (grad_feature_maps @ weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        patch_char_ids = sliding_window_view(char_ids, _WIDTH, axis=1).ravel()
        return {
            "embedding": np.stack(
                [
                    np.bincount(patch_char_ids, column, _N_CHARACTERS)
                    for column in grad_patches.T
                ],
                axis=1,
            ),
            "filters": patches.T @ grad_feature_maps,
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_margins @ hidden,
            "output_bias": grad_margins.sum(keepdims=True),
        }

    def train(
        self,
        char_ids: np.ndarray,
        labels: np.ndarray,
        n_steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Learn in single precision, and keep the result in double, where a margin doesn't depend on its batch."""
        optimizer = Adam(self.weights)
        for step in range(n_steps):
            batch = rng.integers(len(labels), size=_BATCH_SIZE)
            optimizer.step(
                self.gradients(char_ids[batch], labels[batch]),
                0.008 * min(1, 2 - 2 * step / n_steps),
            )
        self.weights = {
            name: values.astype(np.float64) for name, values in self.weights.items()
        }


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the sigmoid slope and intercept that calibrate held-out `margins` to probabilities (Platt, 1999)."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T @ (inputs * (probs * (1 - probs))[:, None]) + 1e-6 * np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return coefficients


def threshold_for_recall(positive_probs: np.ndarray, min_recall: float) -> float:
    """Return the highest threshold, capped at 0.5, whose expected recall on unseen secrets is at least `min_recall`.

    `positive_probs` are the predicted probabilities of held-out secrets. If there are too few to guarantee
    that recall, the threshold is 0 and every candidate is reported.
    """
    threshold_rank = math.floor((1 - min_recall) * (len(positive_probs) + 1) + 1e-9)
    return (
        min(float(np.sort(positive_probs)[threshold_rank - 1]), 0.5)
        if threshold_rank
        else 0.0
    )
