"""Gradient boosting with log loss (Friedman, 2001) as a short series of Spark aggregations.

MLlib's booster neither starts from the class prior nor takes Newton steps at the leaves, as the
stored models do, and it scans the data once per tree level: 300 times for a default model. Here
one `sum_cells` pass fits about ten trees, which share its candidate thresholds. Splits and leaf
values are computed from all orders, and at most 2 * 5**6 aggregate rows per model are collected.
This grid suits the six standard features; `histogram_boosting` supports any number of features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.features import FEATURE_NAMES
from latewatch.functions.trees import Forest
from latewatch.model import Model
from latewatch.operators.cell_sums import CellTotals, Grid, sum_cells
from latewatch.tree import Node, Tree, leaf_paths

MODELS_PER_PASS = 6

_TREES_PER_PASS = 10
_THRESHOLDS_PER_PASS = 4
_GRID_SHAPE = (_THRESHOLDS_PER_PASS + 1,) * len(FEATURE_NAMES)
_MAX_LEAF_COMBINATIONS = 2**16
_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


class SingleLabelError(ValueError):
    """Raised when the training orders do not contain both classes."""


@dataclass(frozen=True)
class BoostingParams:
    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1


DEFAULT_BOOSTING_PARAMS = BoostingParams()


def _cumulative_sums(subgrid: np.ndarray) -> np.ndarray:
    """Return a subgrid's cumulative sums over each feature's bins. Bins beyond the subgrid repeat the total."""
    bin_sums = np.zeros((subgrid.ndim, _THRESHOLDS_PER_PASS + 1))
    for feature_sums in bin_sums:
        feature_sums[: len(subgrid)] = subgrid.reshape(len(subgrid), -1).sum(axis=1)
        subgrid = subgrid.sum(axis=0)
    return bin_sums.cumsum(axis=1)


def find_best_split(n_left: np.ndarray, sum_left: np.ndarray) -> tuple[int, int] | None:
    """Return the feature and last left bin that minimize squared error, or None if every split has an empty side.

    The arguments are a node's cumulative order counts and residual sums, indexed by feature and bin.
    """
    n_right = n_left[:, -1:] - n_left
    sum_right = sum_left[:, -1:] - sum_left
    is_valid_split = (n_left > 0) & (n_right > 0)
    if not is_valid_split.any():
        return None
    gain = np.where(
        is_valid_split,
        sum_left**2 / np.maximum(n_left, 1) + sum_right**2 / np.maximum(n_right, 1),
        -1.0,
    )
    # Break near-ties by taking the first candidate, so the result does not depend on task completion order.
    feature_no, last_left_bin = np.argwhere(gain >= gain.max() * (1 - 1e-9))[0]
    return int(feature_no), int(last_left_bin)


def _grow_tree(
    cells: CellTotals, thresholds: np.ndarray, settings: BoostingParams
) -> Tree:
    """Grow the next tree greedily and update the cells' margin shifts in place. Each node covers a subgrid."""
    n_orders, residuals, hessians = map(
        cells.on_grid, (cells.n_orders, *cells.gradients())
    )
    leaf_values = np.zeros(_GRID_SHAPE)
    tree: Tree = {}

    def grow_node(region: tuple[slice, ...], depth: int) -> int:
        node_no = len(tree)
        hessian_sum = hessians[region].sum()
        tree[node_no] = Node(
            float(residuals[region].sum() / hessian_sum) if hessian_sum else 0.0
        )
        can_split = depth < settings.max_depth
        split = (
            find_best_split(
                _cumulative_sums(n_orders[region]), _cumulative_sums(residuals[region])
            )
            if can_split
            else None
        )
        if split is None:
            leaf_values[region] = tree[node_no].node_value
            return node_no
        feature_no, bins = split[0], region[split[0]]
        last_left_bin = bins.start + split[1]
        child_slices = (
            slice(bins.start, last_left_bin + 1),
            slice(last_left_bin + 1, bins.stop),
        )
        left, right = (
            (*region[:feature_no], child_slice, *region[feature_no + 1 :])
            for child_slice in child_slices
        )
        left_no = grow_node(left, depth + 1)
        right_no = grow_node(right, depth + 1)
        mean = np.average(leaf_values[region], weights=n_orders[region])
        tree[node_no] = Node(
            float(mean),
            feature_no,
            float(thresholds[feature_no, last_left_bin]),
            left_no,
            right_no,
        )
        return node_no

    grow_node(tuple(slice(0, n_bins) for n_bins in _GRID_SHAPE), 0)
    cells.shift += settings.learning_rate * leaf_values.take(cells.numbers)
    return tree


def _value_histograms(
    orders: DataFrame, conditions: Sequence[Column]
) -> list[pd.DataFrame]:
    """For each condition, count matching orders per feature and narrow log-scale bucket. `value` is the bucket's max."""
    bucket = F.floor(256 * F.asinh(256 * F.col("value"))).alias("bucket")
    membership_flags = {
        f"in_{i}": F.coalesce(condition, F.lit(False))
        for i, condition in enumerate(conditions)
    }
    counts_pdf = (
        orders.withColumns(membership_flags)
        .select(
            *membership_flags,
            "label",
            F.posexplode(F.array(*FEATURE_NAMES)).alias("feature_no", "value"),
        )
        .groupBy(*membership_flags, "feature_no", bucket)
        .agg(
            F.max("value").alias("value"),
            F.count("*").alias("n_orders"),
            F.sum("label").alias("n_late"),
        )
        .toArrow()
        .to_pandas()
    )
    aggs = {"value": "max", "n_orders": "sum", "n_late": "sum"}
    return [
        counts_pdf[counts_pdf[name]]
        .groupby(["feature_no", "bucket"], as_index=False)
        .agg(aggs)
        for name in membership_flags
    ]


def _candidate_thresholds(histogram: pd.DataFrame, pass_no: int) -> np.ndarray:
    """Return evenly spaced quantiles of each feature, offset on each pass to fill the gaps left by earlier passes."""
    quantiles = (
        np.arange(_THRESHOLDS_PER_PASS) + (0.5 + pass_no * _GOLDEN_RATIO) % 1
    ) / _THRESHOLDS_PER_PASS
    thresholds = []
    for _, buckets in histogram.groupby("feature_no"):
        cumulative_counts = buckets["n_orders"].cumsum().to_numpy()
        indices = np.searchsorted(cumulative_counts, quantiles * cumulative_counts[-1])
        # A threshold at the maximum value would send every order to the left child.
        thresholds.append(
            buckets["value"].to_numpy()[
                np.minimum(indices, max(len(cumulative_counts) - 2, 0))
            ]
        )
    return np.array(thresholds)


def _bin_features(
    thresholds: np.ndarray, vectors: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each order's bin index per feature: the number of that feature's thresholds below its value."""
    return [
        (bin_edges[:, None] < vector).sum(axis=0, dtype=np.uint8)
        for bin_edges, vector in zip(thresholds, vectors)
    ]


def prior_margin(n_orders: int, n_late: int) -> float:
    if not 0 < n_late < n_orders:
        raise SingleLabelError(
            f"training needs late and on-time orders, but {n_late} of {n_orders} are late"
        )
    return math.log(n_late / (n_orders - n_late))


def _prior_model(histogram: pd.DataFrame, settings: BoostingParams) -> Model:
    n_orders, n_late = histogram.loc[
        histogram["feature_no"] == 0, ["n_orders", "n_late"]
    ].sum()
    return Model(prior_margin(n_orders, n_late), settings.learning_rate).with_metadata(
        features=list(FEATURE_NAMES)
    )


def fit_models(
    orders: DataFrame, fit_specs: Sequence[tuple[Column, BoostingParams]]
) -> list[Model]:
    """Fit several classifiers, each on the orders that match its condition.

    Models share passes in batches of up to `MODELS_PER_PASS`, which bounds the memory used per pass.
    `orders` must be labelled and deduplicated. It is scanned once per pass, so it should be materialized.
    """
    batches = (
        fit_specs[start : start + MODELS_PER_PASS]
        for start in range(0, len(fit_specs), MODELS_PER_PASS)
    )
    return [model for batch in batches for model in _fit_model_batch(orders, batch)]


def _fit_model_batch(
    orders: DataFrame, fit_specs: Sequence[tuple[Column, BoostingParams]]
) -> list[Model]:
    conditions, settings = zip(*fit_specs)
    histograms = _value_histograms(orders, conditions)
    models = list(map(_prior_model, histograms, settings))
    pass_no = 0
    while pending_indices := [
        i for i, model in enumerate(models) if len(model.trees) < settings[i].n_trees
    ]:
        thresholds = [
            _candidate_thresholds(histogram, pass_no) for histogram in histograms
        ]
        grids = [
            Grid(Forest(models[i]), _GRID_SHAPE, partial(_bin_features, thresholds[i]))
            for i in pending_indices
        ]
        cells_by_model = sum_cells(
            orders, FEATURE_NAMES, grids, [conditions[i] for i in pending_indices]
        )
        for i, cells in zip(pending_indices, cells_by_model):
            target_n_trees = min(
                len(models[i].trees) + _TREES_PER_PASS, settings[i].n_trees
            )
            while len(models[i].trees) < target_n_trees and not cells.is_spent:
                models[i] = models[i].with_tree(
                    _grow_tree(cells, thresholds[i], settings[i])
                )
        pass_no += 1
    return models


def fit_model(
    orders: DataFrame, settings: BoostingParams = DEFAULT_BOOSTING_PARAMS
) -> Model:
    """Fit one classifier on all of `orders`; see `fit_models`."""
    return fit_models(orders, [(F.lit(True), settings)])[0]


def with_leaf_values(
    tree: Tree, values: dict[int, float], n_orders: dict[int, int]
) -> Tree:
    """Return a copy of the tree with new leaf values, setting each internal node to the weighted mean of its leaves."""
    updated_tree = dict(tree)

    def update_subtree(node_no: int) -> int:
        node = tree[node_no]
        if node.is_leaf:
            updated_tree[node_no] = Node(values[node_no])
            return n_orders[node_no]
        child_sizes = {
            child_no: update_subtree(child_no)
            for child_no in (node.left_no, node.right_no)
        }
        weighted_sum = sum(
            size * updated_tree[child_no].node_value
            for child_no, size in child_sizes.items()
        )
        updated_tree[node_no] = node._replace(
            node_value=weighted_sum / max(sum(child_sizes.values()), 1)
        )
        return sum(child_sizes.values())

    update_subtree(0)
    return updated_tree


def refit_leaves(
    orders: DataFrame, model: Model, l2_penalty: float = 1.0
) -> tuple[Model, list[dict[int, int]]]:
    """Rerun boosting from the class prior, keeping the model's splits and re-estimating only its leaf values.

    `l2_penalty` is added to each leaf's Hessian sum, which shrinks leaves with few orders toward 0. Also returns
    the order count per leaf for each tree. `orders` has the same requirements as in `fit_models`.
    """
    n_orders, n_late = orders.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    refitted_model = replace(
        model, base_margin=prior_margin(n_orders, n_late), trees=()
    )
    leaf_sizes = []
    while pending_trees := model.trees[len(refitted_model.trees) :]:
        shape = [len(leaf_paths(tree)) for tree in pending_trees[:_TREES_PER_PASS]]
        while len(shape) > 1 and math.prod(shape) > _MAX_LEAF_COMBINATIONS:
            shape.pop()
        batch_forest = Forest(replace(model, trees=pending_trees[: len(shape)]))
        (cells,) = sum_cells(
            orders,
            model.features,
            [Grid(Forest(refitted_model), shape, batch_forest.slots)],
            [F.lit(True)],
        )
        for tree, leaf_indices in zip(
            pending_trees, np.unravel_index(cells.numbers, shape)
        ):
            leaves = list(leaf_paths(tree))
            sizes = np.bincount(leaf_indices, cells.n_orders, len(leaves))
            residuals, hessians = (
                np.bincount(leaf_indices, sums, len(leaves))
                for sums in cells.gradients()
            )
            values = residuals / (l2_penalty + hessians)
            leaf_sizes.append(dict(zip(leaves, map(int, sizes))))
            refitted_model = refitted_model.with_tree(
                with_leaf_values(
                    tree, dict(zip(leaves, values.tolist())), leaf_sizes[-1]
                )
            )
            cells.shift += model.learning_rate * values[leaf_indices]
            if cells.is_spent:
                break
    return refitted_model, leaf_sizes
