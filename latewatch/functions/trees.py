"""Column functions for boosted tree inference.

Trees are evaluated with NumPy on Arrow batches. As nested CASE expressions, a hundred trees
compile to a single method too large for the JVM's JIT compiler and run about ten times slower.
Features must be validated first: a null or NaN would silently take the right branch at every split.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.tree import Tree, leaf_paths

MAX_LEAVES = 64


class Ensemble(Protocol):
    """The `Model` attributes that this module depends on."""

    base_margin: float
    learning_rate: float
    trees: Sequence[Tree]
    features: Sequence[str]


def find_leaf_indices(
    tree: Tree, leaf_ids: Sequence[int], vectors: Sequence[np.ndarray], node_id: int = 0
) -> np.ndarray:
    """Return the index of each row's leaf in `leaf_ids`, or `len(leaf_ids)` if the leaf is not listed.

    A tree with no splits returns a single index, which applies to all rows.
    """
    node = tree[node_id]
    if node.is_leaf:
        return np.array(
            [[*leaf_ids, node_id].index(node_id)], np.min_scalar_type(len(leaf_ids))
        )
    left, right = (
        find_leaf_indices(tree, leaf_ids, vectors, child_id)
        for child_id in (node.left_no, node.right_no)
    )
    return left ^ (vectors[node.feature_no] > node.threshold) * (left ^ right)


class Forest:
    """A model compiled to lookup tables, based on QuickScorer (Lucchese et al., 2015).

    Each feature is binned by its split thresholds. For each bin and tree, a bitmask marks the leaves
    reachable by values in that bin. ANDing the masks of a row's features yields exactly one leaf per tree.
    """

    def __init__(self, model: Ensemble) -> None:
        tree_paths = [leaf_paths(tree) for tree in model.trees]
        n_leaves = max(map(len, tree_paths), default=1)
        if n_leaves > MAX_LEAVES:
            raise ValueError(
                f"a tree has {n_leaves} leaves, and at most {MAX_LEAVES} are supported"
            )
        mask_type = np.min_scalar_type(2**n_leaves - 1)
        splits = {
            (node.feature_no, node.threshold)
            for tree in model.trees
            for node in tree.values()
        }
        self.base_margin = model.base_margin
        self.learning_rate = model.learning_rate
        self.values = [
            np.array([tree[leaf_id].node_value for leaf_id in paths])
            for tree, paths in zip(model.trees, tree_paths)
        ]
        self._trees = [
            (tree, list(paths)) for tree, paths in zip(model.trees, tree_paths)
        ]
        self._cuts = [
            sorted(cut for feature_idx, cut in splits if feature_idx == i)
            for i in range(len(model.features))
        ]
        self._all_leaves = np.array(
            [2 ** len(paths) - 1 for paths in tree_paths], mask_type
        )
        self._masks = [
            np.tile(self._all_leaves, (len(cuts) + 1, 1)) for cuts in self._cuts
        ]
        for tree_idx, paths in enumerate(tree_paths):
            for slot, path in enumerate(paths.values()):
                for split, child_id in path:
                    first_right_bin = (
                        self._cuts[split.feature_no].index(split.threshold) + 1
                    )
                    excluded_bins = (
                        slice(first_right_bin, None)
                        if child_id == split.left_no
                        else slice(first_right_bin)
                    )
                    self._masks[split.feature_no][
                        excluded_bins, tree_idx
                    ] &= ~mask_type.type(1 << slot)

    def allowed(self, feature_idx: int, vector: np.ndarray) -> np.ndarray:
        """Return the bitmask of leaves reachable given one feature's values, per row and tree."""
        return self._masks[feature_idx].take(
            np.searchsorted(self._cuts[feature_idx], vector), axis=0
        )

    def agreed_slots(self, masks: Iterable[np.ndarray]) -> np.ndarray:
        """Intersect the masks and return the remaining leaf's *slot* (its index in `leaf_paths`), per tree and row."""
        return np.ascontiguousarray(
            np.bitwise_count(
                reduce(np.bitwise_and, masks, self._all_leaves[None]) - 1
            ).T
        )

    def slots(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        return self.agreed_slots(
            self.allowed(feature_idx, vector)
            for feature_idx, vector in enumerate(vectors)
        )

    def margins_at(self, slots: np.ndarray) -> np.ndarray:
        total = np.zeros(slots.shape[1])
        for values, tree_slots in zip(self.values, slots):
            total += values.take(tree_slots, mode="wrap")
        return self.base_margin + self.learning_rate * total

    def margins(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        return self.margins_at(self.slots(vectors))

    def walked_margins(self, vectors: Sequence[np.ndarray]) -> np.ndarray:
        """Compute `margins` with one comparison per split, which is much faster for a few trees on byte vectors."""
        outputs = (
            values.take(find_leaf_indices(*tree, vectors), mode="wrap")
            for values, tree in zip(self.values, self._trees)
        )
        return self.base_margin + self.learning_rate * sum(outputs, np.zeros(1))


def to_numpy_arrays(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    return [
        np.asarray(column.to_numpy(zero_copy_only=False), dtype=np.float64)
        for column in columns
    ]


def _columns_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to an Arrow list array with one list per column."""
    width, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def margin(model: Ensemble) -> Column:
    """Predict each row's margin with `model`."""
    forest = Forest(model)
    if not model.trees or not model.features:
        return F.lit(forest.margins([]).item())

    @F.arrow_udf("double")
    def tree_margin(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.margins(to_numpy_arrays(columns)))

    return tree_margin(*model.features)


def routed_margin(models: Sequence[Ensemble], model_no: Column) -> Column:
    """Predict each row's margin with only `models[model_no]`. Rows with a null `model_no` are not scored."""
    feature_names = list(
        dict.fromkeys(name for model in models for name in model.features)
    )
    forests = [
        (Forest(model), [feature_names.index(name) for name in model.features])
        for model in models
    ]

    @F.arrow_udf("double")
    def routed_tree_margin(*columns: pa.Array) -> pa.Array:
        model_indices, *vectors = to_numpy_arrays(columns)
        results = np.zeros(len(model_indices))
        for model_idx, (forest, feature_indices) in enumerate(forests):
            row_indices = np.flatnonzero(model_indices == model_idx)
            if len(row_indices):
                results[row_indices] = forest.margins(
                    [vectors[i].take(row_indices) for i in feature_indices]
                )
        return pa.array(results, mask=np.isnan(model_indices))

    return routed_tree_margin(model_no, *feature_names)


def counterfactual_margins(
    model: Ensemble, features: Sequence[str], replacements: Sequence[Column]
) -> Column:
    """Return an array whose i-th element is the row's margin with only `features[i]` set to `replacements[i]`."""
    forest = Forest(model)
    n_features = len(model.features)
    feature_indices = [model.features.index(name) for name in features]

    @F.arrow_udf("array<double>")
    def counterfactual_tree_margins(*columns: pa.Array) -> pa.Array:
        vectors = to_numpy_arrays(columns)
        masks = dict(enumerate(map(forest.allowed, range(n_features), vectors)))
        variants = (
            {**masks, i: forest.allowed(i, vector)}
            for i, vector in zip(feature_indices, vectors[n_features:])
        )
        return _columns_to_list_array(
            np.array(
                [
                    forest.margins_at(forest.agreed_slots(variant.values()))
                    for variant in variants
                ]
            )
        )

    return counterfactual_tree_margins(*model.features, *replacements)


def feature_contributions(model: Ensemble) -> Column:
    """Return an array with each feature's contribution to the row's margin.

    At each split on the decision path, the change in node value is attributed to the split feature.
    """
    forest = Forest(model)
    n_features = len(model.features)
    contribution_tables = []
    for tree in model.trees:
        paths = leaf_paths(tree)
        contribution_tables.append(np.zeros((n_features, len(paths))))
        for slot, path in enumerate(paths.values()):
            for split, child_id in path:
                contribution_tables[-1][split.feature_no, slot] += (
                    tree[child_id].node_value - split.node_value
                )

    @F.arrow_udf("array<double>")
    def tree_contributions(*columns: pa.Array) -> pa.Array:
        totals = np.zeros((n_features, len(columns[0])))
        for table, slots in zip(
            contribution_tables, forest.slots(to_numpy_arrays(columns))
        ):
            for feature_idx in np.flatnonzero(table.any(axis=1)):
                totals[feature_idx] += table[feature_idx].take(slots, mode="wrap")
        return _columns_to_list_array(forest.learning_rate * totals)

    return tree_contributions(*model.features)
