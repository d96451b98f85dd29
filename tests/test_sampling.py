"""Tests for random sampling and splitting: distributions, split sizes and independence from row order."""

import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.features import FEATURE_NAMES
from latewatch.functions.risk import FORMULA_WEIGHTS
from latewatch.operators import sampling
from latewatch.operators.synthetic import generate_training_orders
from latewatch.plans.training.datasets import (
    draw_labels,
    stratified_split,
    synth_orders,
)
from tests.support import run_query, sigmoid


def max_cdf_distance(values, cdf, low, high):
    points = np.linspace(low, high, 400, endpoint=False)
    return max(abs((values <= point).mean() - cdf(point)) for point in points)


def make_labelled_orders(spark, n_on_time, n_late):
    return spark.range(n_on_time + n_late).selectExpr(
        "id as order_id", f"int(id >= {n_on_time}) as label"
    )


def test_synthetic_features_match_distributions_and_are_uncorrelated(spark):
    n = 200_000
    orders = (
        generate_training_orders(spark.range(n).toDF("order_id")).toArrow().to_pandas()
    )
    distributions = {
        "order_qty": (lambda x: (math.floor(x) - 9) / 4990, 10, 4999),
        "lead_time_days": (NormalDist(14, 5).cdf, 1, 60),
        "vendor_reliability_score": (lambda x: 6 * x**5 - 5 * x**6, 0, 1),
        "days_until_due": (NormalDist(10, 4).cdf, 0.5, 45),
        "historical_delay_rate": (
            lambda x: 1 - 6 * (1 - x) ** 5 + 5 * (1 - x) ** 6,
            0,
            1,
        ),
        "inventory_buffer_days": (NormalDist(5, 2).cdf, 0, 30),
    }
    for name, (cdf, low, high) in distributions.items():
        assert orders[name].between(low, high).all()
        assert max_cdf_distance(
            orders[name].to_numpy(), cdf, low, high
        ) < 2 / math.sqrt(n), name
    assert np.abs(
        orders[list(FEATURE_NAMES)].corr().to_numpy() - np.eye(6)
    ).max() < 4 / math.sqrt(n)
    assert orders.label.mean() == pytest.approx(0.78, abs=0.01)


def test_synthetic_features_are_deterministic_per_order_id(spark, awkward_dir):
    from_history = synth_orders(spark, awkward_dir)
    from_range = generate_training_orders(
        spark.range(1, 30, numPartitions=5).toDF("order_id")
    ).drop("label")
    assert from_history.count() == len(
        run_query(awkward_dir, "SELECT order_id FROM all_orders")
    )
    assert sorted(from_history.where("order_id < 30").collect()) == sorted(
        from_range.collect()
    )


def test_sampled_labels_follow_risk_formula_with_noise(spark, medium_dir):
    orders = run_query(medium_dir, "SELECT * FROM valid_orders")
    samples = (
        draw_labels(spark, medium_dir)
        .toPandas()
        .merge(orders, how="outer", validate="1:1")
    )
    margin = sum(weight * samples[name] for name, weight in FORMULA_WEIGHTS.items())
    np.testing.assert_allclose(
        samples.base_probability, sigmoid(margin), equal_nan=False
    )
    np.testing.assert_allclose(
        samples.delay_probability, sigmoid(margin + samples.noise), equal_nan=False
    )
    assert max_cdf_distance(
        samples.noise, NormalDist(0, 0.5).cdf, -2, 2
    ) < 2 / math.sqrt(len(samples))
    for _, bucket in samples.groupby(np.minimum(samples.delay_probability // 0.1, 9)):
        p = bucket.delay_probability
        assert abs(bucket.drawn_label.sum() - p.sum()) < 2 + 4 * math.sqrt(
            (p * (1 - p)).sum()
        )


@pytest.mark.parametrize(
    ("n_on_time", "n_late", "places"),
    [
        (1, 0, [1, 0]),
        (1, 1, [1, 0]),
        (2, 3, [0, 1]),
        (2, 6, [1, 1]),
        (0, 6, [0, 2]),
        (1_100, 3_901, [220, 781]),
    ],
)
def test_stratified_split_allocates_test_rows_by_largest_remainder(
    spark, n_on_time, n_late, places
):
    rows = sampling.stratified_split(
        make_labelled_orders(spark, n_on_time, n_late)
    ).collect()
    assert sorted(row.order_id for row in rows) == list(range(n_on_time + n_late))
    assert [
        sum(row.is_test for row in rows if row.label == label) for label in (0, 1)
    ] == places
    assert all(row.label_test_size == places[row.label] for row in rows)


def test_stratified_split_is_uniform_and_independent_of_row_order(spark):
    orders = make_labelled_orders(spark, 6_000, 4_000)
    split, shuffled_split = (
        sorted(sampling.stratified_split(df).collect())
        for df in (orders, orders.orderBy(F.rand(1)))
    )
    assert split == shuffled_split
    test_rows_per_bucket = Counter(
        row.order_id // 1_000 for row in split if row.is_test
    )
    assert all(150 < test_rows_per_bucket[bucket] < 250 for bucket in range(10))


def test_stratified_split_excludes_duplicate_and_invalid_orders(spark, awkward_dir):
    split = stratified_split(spark, awkward_dir).toPandas()
    assert sorted(split.order_id) == sorted(
        run_query(awkward_dir, "SELECT order_id FROM labelled_orders").order_id
    )
    assert (split.split_name == "test").sum() == math.ceil(len(split) / 5)


def test_permuted_column_uses_each_value_once_and_is_uncorrelated(spark):
    orders = spark.range(9_000).selectExpr("id as order_id", "id as value")
    pairs = (
        sampling.with_permuted_columns(orders, ["value"])
        .selectExpr("value", "donor.value as given")
        .toPandas()
    )
    assert sorted(pairs.given) == list(range(9_000))
    assert abs(pairs.value.corr(pairs.given)) < 0.04


def test_canary_assignment_matches_fraction_and_is_sticky_on_ramp_up(spark):
    arms = spark.range(100_000).select(
        sampling.canary_arm_index("id", 0.1), sampling.canary_arm_index("id", 0.5)
    )
    small, large = arms.toPandas().to_numpy().T
    assert (small.mean(), large.mean()) == pytest.approx((0.1, 0.5), abs=0.005)
    assert (small <= large).all()
