"""Aggregate the statistics for several boosting stages in a single pass over the orders.

A pass groups the orders into a fixed number of *cells* that none of its trees can split. Each tree
therefore shifts the margins of all orders in a cell equally, so the trees only need the cell's total
error as a function of that shift. The function is smooth: interpolating at twenty Chebyshev nodes
recovers it and its derivative to about ten digits. Each task computes partial sums at those nodes for
its partition, and Spark merges them. The result has a small size bound, independent of the input size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame

from latewatch.functions.trees import Forest, to_numpy_arrays

_MAX_MARGIN_SHIFT = 1.6
_CHEBYSHEV_NODES = chebyshev.chebpts1(20)
_VALUES_TO_SERIES = np.linalg.inv(
    chebyshev.chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1)
)
_SERIES_TO_POWERS = np.column_stack(
    [
        np.pad(chebyshev.cheb2poly(term), (0, len(term) - 1 - i))
        for i, term in enumerate(np.eye(len(_CHEBYSHEV_NODES)))
    ]
)
_KEY_COLUMNS = ["model_no", "cell", "label"]
_ERROR_COLUMNS = [f"error_{i}" for i in range(len(_CHEBYSHEV_NODES))]
_SUM_COLUMNS = ["n_orders", *_ERROR_COLUMNS]


class Grid(NamedTuple):
    """A partially fitted model and its cell grid. `locate` maps feature vectors to coordinates within `shape`."""

    forest: Forest
    shape: Sequence[int]
    locate: Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]


class CellTotals:
    """Per-label totals for a grid's non-empty cells, and the margin shift accumulated from new trees."""

    def __init__(self, sums: pd.DataFrame, shape: Sequence[int]) -> None:
        self.shape = shape
        self.numbers = sums["cell"].to_numpy()
        self.n_orders = sums["n_orders"].to_numpy()
        self.shift = np.zeros(len(sums))
        self._sign = 2.0 * sums["label"].to_numpy() - 1
        # Convert via the Chebyshev series, since fitting the power basis directly would lose precision.
        self._powers = _SERIES_TO_POWERS @ (
            _VALUES_TO_SERIES @ sums[_ERROR_COLUMNS].to_numpy().T
        )

    def on_grid(self, values: np.ndarray) -> np.ndarray:
        """Sum the non-empty cells' values over both labels into a dense array of the grid's shape."""
        return np.bincount(self.numbers, values, math.prod(self.shape)).reshape(
            self.shape
        )

    @property
    def is_spent(self) -> bool:
        """Whether any cell's margin shift is outside the interpolation range."""
        return np.abs(self.shift).max() > _MAX_MARGIN_SHIFT

    def gradients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's sums of residuals, label - p, and Hessians, p * (1 - p), at its current shift."""
        scaled_shift = -self._sign * self.shift / _MAX_MARGIN_SHIFT
        error, slope = np.zeros((2, len(scaled_shift)))
        for coefficients in self._powers[::-1]:
            error, slope = (
                error * scaled_shift + coefficients,
                slope * scaled_shift + error,
            )
        return self._sign * error, np.where(
            slope > 1e-13 * error, slope / _MAX_MARGIN_SHIFT, 0.0
        )


def _accumulate_orders(
    totals: np.ndarray, grid: Grid, labels: np.ndarray, vectors: Sequence[np.ndarray]
) -> None:
    """Update `totals` in place with each order's count and its probability of the wrong label at each shift."""
    indices = 2 * np.ravel_multi_index(
        grid.locate(vectors), grid.shape
    ) + labels.astype(np.intp)
    odds = np.exp(np.minimum((2 * labels - 1) * grid.forest.margins(vectors), 700))
    np.add.at(totals[0], indices, 1.0)
    for errors, factor in zip(
        totals[1:], np.exp(-_MAX_MARGIN_SHIFT * _CHEBYSHEV_NODES)
    ):
        np.add.at(errors, indices, 1 / (1 + odds * factor))


def _sum_partition(
    grids: Sequence[Grid], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals_by_model = [
        np.zeros((len(_SUM_COLUMNS), 2 * math.prod(grid.shape))) for grid in grids
    ]
    for batch in batches:
        labels, *vectors = to_numpy_arrays(batch.columns[len(grids) :])
        for totals, grid, mask in zip(totals_by_model, grids, batch.columns):
            row_indices = np.flatnonzero(mask.fill_null(False))
            _accumulate_orders(
                totals,
                grid,
                labels.take(row_indices),
                [vector.take(row_indices) for vector in vectors],
            )
    for model_no, totals in enumerate(totals_by_model):
        indices = np.flatnonzero(totals[0])
        yield pa.record_batch(
            [
                np.full(len(indices), model_no),
                *np.divmod(indices, 2),
                *totals[:, indices],
            ],
            _KEY_COLUMNS + _SUM_COLUMNS,
        )


def sum_cells(
    orders: DataFrame,
    features: Sequence[str],
    grids: Sequence[Grid],
    conditions: Sequence[Column],
) -> list[CellTotals]:
    """Compute the `CellTotals` of each grid over the orders that match its condition."""
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _KEY_COLUMNS),
            *(f"{name} double" for name in _SUM_COLUMNS),
        ]
    )
    membership_flags = (
        condition.alias(f"in_{i}") for i, condition in enumerate(conditions)
    )
    sums_pdf = (
        orders.select(*membership_flags, "label", *features)
        .mapInArrow(partial(_sum_partition, grids), schema)
        .groupBy(_KEY_COLUMNS)
        .sum(*_SUM_COLUMNS)
        .toDF(*_KEY_COLUMNS, *_SUM_COLUMNS)
        .toArrow()
        .to_pandas()
        .sort_values(_KEY_COLUMNS)
    )
    return [
        CellTotals(sums_pdf[sums_pdf["model_no"] == model_no], grid.shape)
        for model_no, grid in enumerate(grids)
    ]
