"""Histogram-based gradient boosting on an arbitrary list of features.

Each feature is binned by quantile once, and the orders are stored as blocks with one byte per value. Each pass then
grows one level of one tree: every task sums its residuals by frontier node, feature and bin, and the partial sums
are combined by tree aggregation. The cost per order is linear in the number of features, and the size of the collected
result is independent of the number of orders. Splits and leaves match the standard algorithm run on all orders.
Only the smaller of two siblings is aggregated; the larger one's histogram is derived by subtraction from the parent.

Every few trees, the orders' margins are checkpointed alongside their blocks. A pass only evaluates the trees added
since the last checkpoint, so the cost per tree does not grow with the size of the ensemble.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.trees import Forest, to_numpy_arrays, find_leaf_indices
from latewatch.model import Model
from latewatch.operators.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    find_best_split,
    prior_margin,
    with_leaf_values,
)
from latewatch.sources.scratch import materialize
from latewatch.tree import Node, Tree

N_BINS = 64

_QUANTILE_ACCURACY = 2_000
_VALUES_PER_TASK = 300_000
_FAN_IN = 32
_TREES_PER_STRETCH = 10
# Below this fraction of the root bin's Hessian, a subtracted value may be mostly rounding error: recompute its node.
_LEAST_REMAINDER = 1e-10
_BLOCK_SCHEMA = "block binary, margins binary"


def quantile_thresholds(
    orders: DataFrame, features: Sequence[str], n_bins: int = N_BINS
) -> list[np.ndarray]:
    """Return up to `n_bins` - 1 equal-frequency bin thresholds for each feature, starting with its minimum."""
    if not 2 <= n_bins <= 256:
        raise ValueError("a feature can have from 2 to 256 bins")
    fractions = F.expr(
        f"array({', '.join(f'{i / (n_bins - 1)!r}D' for i in range(n_bins - 1))})"
    )
    sketches = (
        F.percentile_approx(F.col(name).cast("double"), fractions, _QUANTILE_ACCURACY)
        for name in features
    )
    return [np.unique(values or []) for values in orders.agg(*sketches).first()]


def _pack_blocks(
    thresholds: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into a byte matrix with one row of labels and one row of bin indices per feature."""
    for batch in batches:
        labels, *feature_arrays = to_numpy_arrays(batch.columns)
        block = np.array(
            [labels, *map(np.searchsorted, thresholds, feature_arrays)], np.uint8
        )
        yield pa.record_batch(
            {"block": [block.tobytes()], "margins": [np.zeros(1).tobytes()]}
        )


def _unpack_blocks(
    n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block with its cached margins. A single margin is broadcast to every order in the block."""
    for batch in batches:
        for packed, margins in zip(*batch.columns):
            block = np.frombuffer(packed.as_buffer(), np.uint8).reshape(
                n_features + 1, -1
            )
            yield block, np.broadcast_to(
                np.frombuffer(margins.as_buffer()), block.shape[1]
            )


def _add_margins(
    forest: Forest, n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, cached_margins in _unpack_blocks(n_features, batches):
        margins = cached_margins + forest.walked_margins(block[1:])
        yield pa.record_batch(
            {"block": [block.tobytes()], "margins": [margins.tobytes()]}
        )


def _sum_blocks(
    forest: Forest,
    tree: Tree,
    node_nos: Sequence[int],
    shape: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    _, n_features, n_nodes, n_bins = shape
    counts, moments = (
        np.zeros((n_features, n_nodes * n_bins), dtype) for dtype in (int, complex)
    )
    for block, margins in _unpack_blocks(n_features, batches):
        leaf_idx = find_leaf_indices(tree, node_nos, block[1:])
        if len(tree) > 1:
            selected = np.flatnonzero(leaf_idx < n_nodes)
            block, margins, leaf_idx = (
                arr.take(selected, axis=-1, mode="clip")
                for arr in (block, margins, leaf_idx)
            )
        signs, bins = 2.0 * block[0] - 1, block[1:]
        errors = 1 / (
            1 + np.exp(np.minimum(signs * (margins + forest.walked_margins(bins)), 700))
        )
        # Pack each residual and Hessian into one complex number so both are accumulated in a single operation.
        weights = (
            np.stack([signs * errors, errors * (1 - errors)], axis=1)
            .ravel()
            .view(complex)
        )
        offsets = leaf_idx.astype(np.min_scalar_type(n_nodes * n_bins)) * n_bins
        for feature_no, feature_bins in enumerate(bins):
            flat_idx = (offsets + feature_bins).astype(np.intp)
            counts[feature_no] += np.bincount(flat_idx, minlength=n_nodes * n_bins)
            np.add.at(moments[feature_no], flat_idx, weights)
    yield pa.record_batch(
        {"sums": [np.array([counts, moments.real, moments.imag]).tobytes()]}
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(
        np.frombuffer(part.as_py()) for batch in batches for part in batch.column(0)
    )
    if np.ndim(total):
        yield pa.record_batch({"sums": [total.tobytes()]})


def _histograms(
    blocks: DataFrame,
    n_tasks: int,
    forest: Forest,
    n_features: int,
    n_bins: int,
    tree: Tree,
    node_nos: Sequence[int],
) -> dict[int, np.ndarray]:
    """Return the order counts, residual sums and Hessian sums by feature and bin for each leaf in `node_nos`.

    At most `_FAN_IN` partial sums are collected to the driver.
    """
    shape = (3, n_features, len(node_nos), n_bins)
    sums = blocks.mapInArrow(
        partial(_sum_blocks, forest, tree, node_nos, shape), "sums binary"
    )
    while n_tasks > _FAN_IN:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        reducer_id = (F.spark_partition_id() % n_tasks).alias("merger")
        sums = (
            sums.select("sums", reducer_id)
            .repartitionById(n_tasks, "merger")
            .mapInArrow(_merge, "sums binary")
        )
    total = sum(np.frombuffer(part) for (part,) in sums.collect()).reshape(shape)
    return dict(zip(node_nos, np.moveaxis(total, 2, 0)))


def _grow_tree(
    blocks: DataFrame, n_tasks: int, model: Model, n_bins: int, max_depth: int
) -> Tree:
    """Grow the next tree level by level, using bin indices as thresholds."""
    build_histograms = partial(
        _histograms, blocks, n_tasks, Forest(model), len(model.features), n_bins
    )
    tree, frontier, totals = {0: Node(0.0)}, [0], {}

    def build_child_histograms() -> dict[int, np.ndarray]:
        pairs = (
            (i, (node.left_no, node.right_no))
            for i, node in tree.items()
            if node.left_no in frontier
        )
        splits = [
            (i, *sorted(pair, key=lambda child_no: totals[child_no][0]))
            for i, pair in pairs
        ]
        child_histograms = build_histograms(tree, [smaller for _, smaller, _ in splits])
        imprecise_nodes = []
        for parent, smaller, larger in splits:
            remainder = histograms[parent] - child_histograms[smaller]
            child_histograms[larger] = np.where(remainder[0] > 0, remainder, 0.0)
            if (remainder[2] < _LEAST_REMAINDER * histograms[0][2])[
                remainder[0] > 0
            ].any():
                imprecise_nodes.append(larger)
        return (
            child_histograms | build_histograms(tree, imprecise_nodes)
            if imprecise_nodes
            else child_histograms
        )

    histograms = build_histograms(tree, frontier)
    for depth in range(max(max_depth, 1)):
        if depth:
            histograms |= build_child_histograms()
        n_nodes = len(tree)
        for node_no in frontier:
            sums = histograms[node_no].cumsum(axis=2)
            totals[node_no] = sums[:, 0, -1]
            if depth < max_depth and (split := find_best_split(sums[0], sums[1])):
                (feature_no, split_bin), left_no = split, len(tree)
                tree |= {
                    node_no: Node(0.0, *split, left_no, left_no + 1),
                    left_no: Node(0.0),
                    left_no + 1: Node(0.0),
                }
                totals[left_no] = sums[:, feature_no, split_bin]
                totals[left_no + 1] = sums[:, feature_no, -1] - totals[left_no]
        if not (frontier := list(range(n_nodes, len(tree)))):
            break
    newton_steps = {
        i: float(residual / hessian) if hessian else 0.0
        for i, (_, residual, hessian) in totals.items()
    }
    return with_leaf_values(
        tree, newton_steps, {node_no: int(sums[0]) for node_no, sums in totals.items()}
    )


def fit_histogram_boosting(
    orders: DataFrame,
    features: Sequence[str],
    settings: BoostingParams = DEFAULT_BOOSTING_PARAMS,
    thresholds: Sequence[np.ndarray] | None = None,
) -> Model:
    """Fit a classifier on labelled, deduplicated `orders`, which are scanned three times.

    `thresholds` lists each feature's split candidates in ascending order and defaults to `quantile_thresholds`.
    """
    n_orders, n_late = orders.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    model = Model(prior_margin(n_orders, n_late), settings.learning_rate).with_metadata(
        features=list(features)
    )
    thresholds = (
        quantile_thresholds(orders, features) if thresholds is None else thresholds
    )
    # Training takes hundreds of passes, so use a single wave of balanced tasks, each large enough to amortize overhead.
    n_cores = orders.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(math.ceil(n_orders * len(features) / _VALUES_PER_TASK), n_cores)
    packed = orders.select("label", *features).mapInArrow(
        partial(_pack_blocks, thresholds), _BLOCK_SCHEMA
    )
    blocks = materialize(packed.repartition(n_tasks))
    recent = model
    n_bins = max(map(len, thresholds)) + 1
    for _ in range(settings.n_trees):
        if len(recent.trees) == _TREES_PER_STRETCH:
            blocks = materialize(
                blocks.mapInArrow(
                    partial(_add_margins, Forest(recent), len(features)), _BLOCK_SCHEMA
                )
            )
            recent = replace(recent, base_margin=0.0, trees=())
        tree = _grow_tree(blocks, n_tasks, recent, n_bins, settings.max_depth)
        model, recent = model.with_tree(tree), recent.with_tree(tree)

    def decode_threshold(node: Node) -> Node:
        return (
            node
            if node.is_leaf
            else node._replace(
                threshold=float(thresholds[node.feature_no][node.threshold])
            )
        )

    return replace(
        model,
        trees=tuple(
            {i: decode_threshold(node) for i, node in tree.items()}
            for tree in model.trees
        ),
    )
