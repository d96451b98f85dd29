"""Tests for gradient boosting against a row-level reference implementation of the standard algorithm."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from latewatch.features import FEATURE_NAMES
from latewatch.functions import trees
from latewatch.model import Model
from latewatch.operators.boosting import (
    BoostingParams,
    SingleLabelError,
    fit_model,
    fit_models,
)
from latewatch.plans.training.jobs import fit_classifier, run_leaf_refresh
from latewatch.sources.model_store import load_model
from latewatch.sources.tables import Tables
from latewatch.tree import Node, leaf_paths
from tests.support import (
    LOW_RISK_ORDER,
    run_query,
    assert_leaves_are_newton_steps,
    find_leaf_numbers,
    sigmoid,
    reference_margins,
)


def mean_log_loss(margins, labels):
    return np.mean(np.logaddexp(0, margins) - labels * margins)


def random_orders(n_orders, label_fn):
    orders = pd.DataFrame(
        np.random.default_rng(0).random((n_orders, 6)), columns=FEATURE_NAMES
    )
    return orders.assign(label=label_fn(orders).astype("int32"))


def test_fitted_classifier_matches_reference_and_has_lower_loss_than_stored_model(
    spark, medium_dir, models
):
    nodes = fit_classifier(spark, medium_dir).toArrow().to_pylist()
    model = Model.from_record({**nodes[0], "nodes": nodes, "metadata": None})
    orders = run_query(medium_dir, "SELECT * FROM labelled_orders")
    assert (len(model.trees), model.learning_rate) == (100, 0.1)
    assert (
        max(len(path) for tree in model.trees for path in leaf_paths(tree).values())
        == 3
    )
    margins = assert_leaves_are_newton_steps(model, orders)
    assert mean_log_loss(margins, orders.label) < mean_log_loss(
        reference_margins(models[0], orders), orders.label
    )


def test_fit_matches_reference_with_high_learning_rate_and_separable_labels(spark):
    orders = random_orders(
        400, lambda df: (df.order_qty > 0.5) ^ (df.days_until_due > 0.3)
    )
    model = fit_model(
        spark.createDataFrame(orders),
        BoostingParams(n_trees=12, max_depth=4, learning_rate=0.5),
    )
    margins = assert_leaves_are_newton_steps(model, orders)
    assert ((margins >= 0) == orders.label).mean() > 0.97


def test_root_splits_on_sparse_informative_feature(spark):
    orders = random_orders(2_000, lambda df: df.lead_time_days > 0.98)
    orders["lead_time_days"] = orders.label * 5.0
    root = fit_model(spark.createDataFrame(orders), BoostingParams(n_trees=1)).trees[0][
        0
    ]
    assert (FEATURE_NAMES[root.feature_no], root.threshold) == ("lead_time_days", 0.0)


def test_jointly_fitted_model_matches_standalone_fit_on_its_subset(spark):
    orders = spark.createDataFrame(
        random_orders(600, lambda df: df.order_qty > df.lead_time_days)
    )
    is_due_soon = F.col("days_until_due") < 0.5
    params = BoostingParams(n_trees=4)
    joint_model, _ = fit_models(
        orders, [(is_due_soon, params), (~is_due_soon, BoostingParams(n_trees=12))]
    )
    standalone_model = fit_model(orders.where(is_due_soon), params)
    for actual, expected in zip(
        joint_model.to_record()["nodes"],
        standalone_model.to_record()["nodes"],
        strict=True,
    ):
        assert actual == pytest.approx(expected, abs=1e-9)


def test_constant_features_predict_class_prior(spark):
    orders = spark.createDataFrame(
        [{**LOW_RISK_ORDER, "label": label} for label in (0, 0, 0, 1)]
    )
    model = fit_model(orders, BoostingParams(n_trees=3))
    assert orders.select(trees.margin(model)).first()[0] == pytest.approx(
        math.log(1 / 3)
    )


@pytest.mark.parametrize("kept", ["label = 1", "false"])
def test_fit_requires_both_classes(spark, kept):
    with pytest.raises(SingleLabelError):
        fit_model(
            spark.createDataFrame(
                [{**LOW_RISK_ORDER, "label": label} for label in (0, 1)]
            ).where(kept)
        )


def test_leaf_refresh_applies_regularized_newton_steps_to_existing_splits(
    spark, awkward_dir, models, tmp_path
):
    current = models[0]
    orders = run_query(awkward_dir, "SELECT * FROM labelled_orders")
    rows = run_leaf_refresh(
        Tables(spark, awkward_dir).orders, current, str(tmp_path)
    ).collect()
    rows_by_leaf = {(row.tree_no, row.node_no): row for row in rows}
    labels = orders.label.to_numpy()
    margins = np.full(len(labels), math.log(labels.sum() / (1 - labels).sum()))
    for tree_no, tree in enumerate(current.trees):
        p = sigmoid(margins)
        leaves = find_leaf_numbers(current, tree, orders)
        for leaf_no in leaf_paths(tree):
            in_leaf, row = leaves == leaf_no, rows_by_leaf.pop((tree_no, leaf_no))
            step = (labels - p)[in_leaf].sum() / (1 + (p * (1 - p))[in_leaf].sum())
            assert (row.n_orders, row.new_value) == (
                in_leaf.sum(),
                pytest.approx(step, rel=1e-9, abs=1e-10),
            )
            margins[in_leaf] += current.learning_rate * step
    saved = load_model(spark, str(tmp_path))
    assert not rows_by_leaf and saved.version != current.version
    np.testing.assert_allclose(reference_margins(saved, orders), margins, atol=1e-9)


def test_value_equal_to_threshold_goes_left_in_unbalanced_tree(spark):
    unbalanced_tree = {
        0: Node(0.0, feature_no=1, threshold=2.0, left_no=700, right_no=5),
        700: Node(1.0),
        5: Node(0.0, feature_no=1, threshold=3.0, left_no=9, right_no=8),
        8: Node(100.0),
        9: Node(10.0),
    }
    model = Model(0.5, 1.0, (unbalanced_tree, {0: Node(0.25)}))
    values = [2.0, math.nextafter(2.0, 3), 3.0, 1e308]
    orders = spark.createDataFrame(
        [{**LOW_RISK_ORDER, "lead_time_days": value} for value in values]
    )
    assert sorted(
        margin for (margin,) in orders.select(trees.margin(model)).collect()
    ) == [1.75, 10.75, 10.75, 100.75]
