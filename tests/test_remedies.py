"""Tests for high-risk order remedies, checked against a brute-force search over integer values."""

import math

import pandas as pd

from latewatch.model import Model
from latewatch.plans.scoring.remedies import find_remedies, risk_remedies
from latewatch.tree import Node
from tests.support import LOW_RISK_ORDER, run_query, reference_margins


def integers_above(days):
    return range(math.floor(days) + 1, 100)


def find_first_safe_value(model, order, feature, values):
    for start in range(0, len(values), 200):
        candidates = pd.DataFrame(
            [{**order, feature: value} for value in values[start : start + 200]]
        )
        safe_values = candidates[feature][reference_margins(model, candidates) < 0]
        if len(safe_values):
            return safe_values.iloc[0]
    return None


def test_remedies_are_nearest_safe_integers(spark, small_dir, models):
    at_risk = run_query(
        small_dir,
        "SELECT * FROM current_order_scores WHERE closed_at IS NULL AND delay_risk = 1",
    )
    remedies_by_order = {
        row.order_id: row[2:] for row in risk_remedies(spark, small_dir).collect()
    }
    assert sorted(remedies_by_order) == sorted(at_risk.order_id)
    for order in (
        at_risk[at_risk.order_qty < 10_000]
        .sort_values("risk_score")[::4]
        .to_dict("records")
    ):
        features = {name: order[name] for name in models[0].features}
        assert remedies_by_order[order["order_id"]] == (
            find_first_safe_value(
                models[0],
                features,
                "days_until_due",
                integers_above(order["days_until_due"]),
            ),
            find_first_safe_value(
                models[0],
                features,
                "inventory_buffer_days",
                integers_above(order["inventory_buffer_days"]),
            ),
            find_first_safe_value(
                models[0], features, "order_qty", range(order["order_qty"] - 1, 0, -1)
            ),
        )


def test_remedies_skip_intervals_without_integers_and_find_distant_ones(spark):
    def make_safe_interval_tree(feature_index, low, high):
        splits = {
            0: Node(0.0, feature_index, low, 1, 2),
            2: Node(0.0, feature_index, high, 3, 4),
        }
        return splits | {1: Node(0.0), 3: Node(-1.0), 4: Node(0.0)}

    intervals = [(1, 20.0, 20.9), (1, 1e12, 2e12), (0, 0.0, 0.5), (0, 5.0, 7.0)]
    trees = tuple(make_safe_interval_tree(*interval) for interval in intervals)
    model = Model(0.0, 1.0, trees).with_metadata(
        features=["order_qty", "days_until_due"]
    )
    orders = spark.createDataFrame(
        [{**LOW_RISK_ORDER, "order_id": qty, "order_qty": qty} for qty in (5, 7, 40)]
    )
    remedies = find_remedies(
        orders.selectExpr("*", "timestamp(null) as closed_at"), model
    )
    assert sorted(remedies.collect()) == [
        (5, 0.5, 10**12 + 1, None, None),
        (40, 0.5, 10**12 + 1, None, 7),
    ]
