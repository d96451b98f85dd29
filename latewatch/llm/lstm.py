"""A bidirectional LSTM in NumPy that outputs one logit per sequence element (Hochreiter and Schmidhuber, 1997).

Input sequences are concatenated in one matrix. They are processed as a packed batch without padding, sorted by
descending length, and both directions are computed together at each time step.
"""

import numpy as np

from latewatch.llm.arrays import expand_counts
from latewatch.llm.learning import sigmoid

# Clip the cell state so that it can't drift on sequences much longer than those seen in training.
_CELL_STATE_LIMIT = 2.0


def _build_step_schedule(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the row indices in processing order for each direction, and the slice of that order for each time step."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    lengths = lengths[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    step, sequence = expand_counts(n_active)
    rows = starts[sequence] + np.stack([step, lengths[sequence] - 1 - step])
    return rows, [
        slice(end - count, end)
        for end, count in zip(np.cumsum(n_active).tolist(), n_active.tolist())
    ]


class BidirectionalLstm:
    def __init__(
        self,
        n_inputs: int,
        rng: np.random.Generator,
        n_dense: int = 48,
        n_cells: int = 20,
    ) -> None:
        self._n_cells = n_cells
        weights = {
            "dense": rng.normal(0, 0.05, (n_inputs, n_dense)),
            "dense_bias": np.zeros(n_dense),
            "input": rng.normal(0, n_dense**-0.5, (2, n_dense, 4 * n_cells)),
            "recurrent": rng.normal(0, 0.5 * n_cells**-0.5, (2, n_cells, 4 * n_cells)),
            "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], n_cells), (2, 1, 1)),
            "output": rng.normal(0, n_cells**-0.5, (2, n_cells, 1)),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        """Split `gates` into the input, forget and output gates and the candidate cell state."""
        return [
            gates[..., i * self._n_cells : (i + 1) * self._n_cells] for i in range(4)
        ]

    def _forward(
        self, inputs: np.ndarray, rows: np.ndarray, steps: list[slice]
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        dense = np.maximum(inputs @ weights["dense"] + weights["dense_bias"], 0)
        gates = dense[rows] @ weights["input"] + weights["gate_bias"]
        cells, hidden, prev_cells, prev_hidden = np.zeros(
            (4, *rows.shape, self._n_cells), gates.dtype
        )
        for prev_step, step in zip([None, *steps], steps):
            if prev_step:
                still_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                prev_cells[:, step], prev_hidden[:, step] = (
                    cells[:, still_active],
                    hidden[:, still_active],
                )
            gates[:, step] = sigmoid(
                gates[:, step] + prev_hidden[:, step] @ weights["recurrent"]
            )
            input_gate, forget_gate, output_gate, candidate = self._split(
                gates[:, step]
            )
            cells[:, step] = (
                forget_gate * prev_cells[:, step] + input_gate * (2 * candidate - 1)
            ).clip(-_CELL_STATE_LIMIT, _CELL_STATE_LIMIT)
            hidden[:, step] = output_gate * np.tanh(cells[:, step])
        logits = (
            np.bincount(rows.ravel(), (hidden @ weights["output"]).ravel(), len(inputs))
            + weights["output_bias"]
        )
        return logits, dense, gates, cells, hidden, prev_cells, prev_hidden

    def margins(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._forward(inputs, *_build_step_schedule(lengths))[0]

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss using backpropagation through time."""
        weights, (rows, steps) = self.weights, _build_step_schedule(lengths)
        logits, dense, gates, cells, hidden, prev_cells, prev_hidden = self._forward(
            inputs, rows, steps
        )
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(gates.dtype)
        d_hidden = d_logits[rows][..., None] * weights["output"].mT
        d_cells = np.zeros_like(cells)
        d_gates = gates * (1 - gates)
        tanh_cells = np.tanh(cells)
        is_unclipped = np.abs(cells) < _CELL_STATE_LIMIT
        for prev_step, step in reversed(list(zip([None, *steps], steps))):
            input_gate, forget_gate, output_gate, candidate = self._split(
                gates[:, step]
            )
            d_cell_total = d_cells[:, step] + d_hidden[:, step] * output_gate * (
                1 - tanh_cells[:, step] ** 2
            )
            d_cell_total *= is_unclipped[:, step]
            d_input_gate = d_cell_total * (2 * candidate - 1)
            d_forget_gate = d_cell_total * prev_cells[:, step]
            d_output_gate = d_hidden[:, step] * tanh_cells[:, step]
            d_candidate = 2 * d_cell_total * input_gate
            d_gates[:, step] *= np.concatenate(
                [d_input_gate, d_forget_gate, d_output_gate, d_candidate], axis=2
            )
            if prev_step:
                still_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                d_cells[:, still_active] = d_cell_total * forget_gate
                d_hidden[:, still_active] += d_gates[:, step] @ weights["recurrent"].mT
        d_dense = np.zeros_like(dense)
        for direction_rows, direction_gradient in zip(
            rows, d_gates @ weights["input"].mT
        ):
            d_dense[direction_rows] += direction_gradient
        d_dense *= dense > 0
        return {
            "dense": inputs.T @ d_dense,
            "dense_bias": d_dense.sum(axis=0),
            "input": dense[rows].mT @ d_gates,
            "recurrent": prev_hidden.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": hidden.mT @ d_logits[rows][..., None],
            "output_bias": d_logits.sum(keepdims=True),
        }
