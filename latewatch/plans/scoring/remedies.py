"""Counterfactuals for high-risk orders: the smallest change to a single feature that makes an order low risk."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions.risk import HIGH_RISK_THRESHOLD
from latewatch.functions.trees import Forest, to_numpy_arrays
from latewatch.model import Model
from latewatch.operators.scoring import score_orders
from latewatch.sources.tables import Tables

UP, DOWN = 1, -1

# Maps each remedy's output column to the feature it replaces and the direction in which a buyer can adjust it.
REMEDY_SPECS = {
    "safe_due_days": ("days_until_due", UP),
    "safe_buffer_days": ("inventory_buffer_days", UP),
    "safe_order_qty": ("order_qty", DOWN),
}


def _get_candidate_values(
    model: Model, feature_index: int, direction: int
) -> list[int]:
    """Return the first integer past each of the feature's split thresholds, if positive, sorted in `direction`."""
    thresholds = {
        node.threshold
        for tree in model.trees
        for node in tree.values()
        if node.feature_no == feature_index
    }
    candidates = {math.floor(threshold) + (direction == UP) for threshold in thresholds}
    return sorted(
        (candidate for candidate in candidates if 0 < candidate < 2**63),
        reverse=direction == DOWN,
    )


def nearest_safe_value(model: Model, feature: str, direction: int) -> Column:
    """Return the nearest integer value of `feature` in `direction` that makes a high-risk order low risk, or null.

    The score only changes at split thresholds, so only those values are evaluated, however far apart they are.
    """
    if feature not in model.features:
        return F.lit(None).cast("bigint")
    forest = Forest(model)
    feature_index = model.features.index(feature)
    candidates = _get_candidate_values(model, feature_index, direction)

    @F.arrow_udf("bigint")
    def find_first_safe_value(*columns: pa.Array) -> pa.Array:
        feature_arrays = dict(enumerate(to_numpy_arrays(columns)))
        current_values = feature_arrays.pop(feature_index)
        other_feature_masks = [
            forest.allowed(index, values) for index, values in feature_arrays.items()
        ]
        safe_values = np.zeros(len(current_values), np.int64)
        for candidate in candidates:
            row_indices = np.flatnonzero(
                (safe_values == 0) & (direction * (candidate - current_values) > 0)
            )
            masks = [
                forest.allowed(
                    feature_index, np.full(len(row_indices), float(candidate))
                ),
                *(mask[row_indices] for mask in other_feature_masks),
            ]
            scores = 1 / (1 + np.exp(-forest.margins_at(forest.agreed_slots(masks))))
            safe_values[row_indices[scores < HIGH_RISK_THRESHOLD]] = candidate
        return pa.array(safe_values, mask=safe_values == 0)

    return find_first_safe_value(*model.features)


def find_remedies(orders: DataFrame, model: Model) -> DataFrame:
    """Return open high-risk orders with a column per `REMEDY_SPECS` entry, each varying one feature with the rest fixed."""
    high_risk_df = score_orders(
        orders.filter(F.col("closed_at").isNull()), model
    ).filter(F.col("delay_risk") == 1)
    remedy_cols = (
        nearest_safe_value(model, *spec).alias(name)
        for name, spec in REMEDY_SPECS.items()
    )
    return high_risk_df.select("order_id", "risk_score", *remedy_cols)


@job
def risk_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest later due date, larger stock buffer or smaller quantity that makes each open high-risk order low risk."""
    tables = Tables(spark, data_dir)
    return find_remedies(tables.orders, tables.model())
