"""Tests for user-defined record schemas: declaration, validation, and boosting on any number of features."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from latewatch.features import (
    FEATURE_NAMES,
    FEATURES,
    Feature,
    MissingFeaturesError,
    Record,
    RecordError,
)
from latewatch.functions.trees import Forest
from latewatch.model import Model
from latewatch.operators import histogram_boosting
from latewatch.operators.boosting import BoostingParams, SingleLabelError
from latewatch.operators.histogram_boosting import (
    fit_histogram_boosting,
    quantile_thresholds,
)
from latewatch.operators.requests import validate_requests
from latewatch.plans.scoring.jobs import run_scoring
from latewatch.plans.training.onboarding import onboard_record
from latewatch.sources.model_store import load_model
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.tables import Tables
from latewatch.streaming.scoring import start_scoring
from latewatch.tree import Node
from tests.support import (
    LOW_RISK_ORDER,
    HIGH_RISK_ORDER,
    FileStreamSource,
    assert_leaves_are_newton_steps,
    request,
    sigmoid,
    reference_margins,
    make_table,
)

SHIPMENT_RECORD = Record.declare(
    [
        {"name": "celsius", "type": "double", "maximum": 0},
        {"name": "Pallets", "type": "bigint", "minimum": 0, "maximum": 33},
        {"name": "balance", "type": "bigint"},
    ]
)


def collect_validation_results(spark, record_schema, payloads):
    requests_df = make_table(
        spark,
        "scoring_requests",
        [request(i, payload=text) for i, text in enumerate(payloads)],
    )
    rows = validate_requests(requests_df, record_schema).orderBy("intake_id").collect()
    return [
        (
            [row[name] for name in record_schema.names]
            if row.is_valid
            else [e[:2] for e in row.errors]
        )
        for row in rows
    ]


def reference_boosting_margins(values, labels, thresholds, params):
    """Return margins from greedy boosting that evaluates every threshold on the raw feature values at each node."""

    def split_into_leaves(indices, residuals, depth):
        left_masks = (
            values[indices, i] <= cut
            for i, cuts in enumerate(thresholds)
            for cut in cuts
        )
        splits = (
            [
                (indices[left], indices[~left])
                for left in left_masks
                if left.any() and not left.all()
            ]
            if depth
            else []
        )
        if not splits:
            return [indices]
        best_split = min(
            splits,
            key=lambda split: sum(
                len(child) * residuals[child].var() for child in split
            ),
        )
        return [
            leaf
            for child in best_split
            for leaf in split_into_leaves(child, residuals, depth - 1)
        ]

    margins = np.full(len(labels), math.log(labels.sum() / (1 - labels).sum()))
    for _ in range(params.n_trees):
        p = sigmoid(margins)
        for leaf in split_into_leaves(
            np.arange(len(labels)), labels - p, params.max_depth
        ):
            margins[leaf] += (
                params.learning_rate
                * (labels - p)[leaf].sum()
                / (p * (1 - p))[leaf].sum()
            )
    return margins


@pytest.mark.parametrize(
    "declaration",
    [
        [],
        [{"name": "a"}],
        [{"name": "a", "type": "string"}],
        [{"name": "a", "type": "double", "maximun": 1}],
        [{"name": "a.b", "type": "double"}],
        [{"name": "Label", "type": "double"}],
        [{"name": "a", "type": "double"}, {"name": "A", "type": "double"}],
        [{"name": "a", "type": "double", "minimum": 2, "maximum": 1}],
        [{"name": "a", "type": "double", "minimum": math.nan}],
        [{"name": "a", "type": "bigint", "maximum": 2**60}],
    ],
)
def test_invalid_schema_declaration_is_rejected(declaration):
    with pytest.raises(RecordError):
        Record.declare(declaration)


def test_requests_are_validated_against_declared_types_and_ranges(spark):
    cases = {
        '{"celsius": -1e300, "Pallets": 33, "balance": -9}': [-1e300, 33, -9],
        '{"balance": "-9223372036854775808", "Pallets": false, "celsius": "0"}': [
            0.0,
            0,
            -(2**63),
        ],
        '{"celsius": 0.1, "Pallets": 34, "balance": 0}': [
            (name, "less_than_equal") for name in SHIPMENT_RECORD.names[:2]
        ],
        '{"celsius": -1e999, "Pallets": -1, "balance": 0.5}': [
            ("celsius", "finite_number"),
            ("Pallets", "greater_than_equal"),
            ("balance", "int_from_float"),
        ],
        '{"order_qty": 1, "celsius": 0, "pallets": 1, "balance": 1}': [
            ("Pallets", "missing"),
            ("order_qty", "extra_forbidden"),
            ("pallets", "extra_forbidden"),
        ],
    }
    assert collect_validation_results(spark, SHIPMENT_RECORD, cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("n_fields", [1, 250])
def test_schema_supports_any_number_of_fields(spark, n_fields):
    record_schema = Record(tuple(Feature(f"f{i}", 0, i) for i in range(n_fields)))
    values = {name: i for i, name in enumerate(record_schema.names)}
    payloads = map(
        json.dumps, [values, dict(reversed(values.items())), {**values, "f0": 1}]
    )
    assert collect_validation_results(spark, record_schema, payloads) == [
        list(range(n_fields))
    ] * 2 + [[("f0", "less_than_equal")]]


def test_registry_model_with_extra_features_is_served_once_schema_is_declared(
    spark, small_dir, tmp_path
):
    (model,) = (
        model
        for model in Tables(spark, small_dir).all_models().values()
        if not model.is_servable
    )
    extra_features = [name for name in model.features if name not in FEATURE_NAMES]
    record_schema = Record(
        (*FEATURES, *(Feature(name, 0.0) for name in extra_features))
    )
    orders = [
        {**order, **dict.fromkeys(extra_features, 0.4)}
        for order in (LOW_RISK_ORDER, HIGH_RISK_ORDER)
    ]
    records = [request(0, orders[0]), request(1, orders[1]), request(2, LOW_RISK_ORDER)]
    requests_df = make_table(spark, "scoring_requests", records)
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    with pytest.raises(
        MissingFeaturesError, match=f"{extra_features[0]}.*expected.*order_qty"
    ):
        run_scoring(requests_df, model, f"{tmp_path}/batch")

    source.send(*records)
    run_scoring(requests_df, model, f"{tmp_path}/batch", record_schema)
    start_scoring(
        source.stream, model, f"{tmp_path}/stream", record=record_schema
    ).awaitTermination()
    for name in ("batch", "stream"):
        *scored, rejected = (
            ScoringOutputs(spark, f"{tmp_path}/{name}")
            .outcomes()
            .orderBy("intake_id")
            .collect()
        )
        assert [row.risk_score for row in scored] == pytest.approx(
            sigmoid(reference_margins(model, pd.DataFrame(orders)))
        )
        assert [error[:2] for error in rejected.errors] == [
            (field, "missing") for field in extra_features
        ]


def test_boosting_on_twenty_features_matches_reference_with_bounded_collect(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    feature_names = [f"f{i}" for i in range(20)]
    values = rng.normal(size=(2_000, 20))
    labels = (
        rng.random(2_000)
        < sigmoid(values[:, 19] * values[:, 3] + values[:, 11] - values[:, 7])
    ).astype(int)
    values *= 10.0 ** rng.integers(-9, 9, 20)
    orders = pd.DataFrame(values, columns=feature_names).assign(label=labels)
    orders_df = spark.createDataFrame(orders).repartition(7)
    params = BoostingParams(n_trees=3, learning_rate=0.5)
    thresholds = quantile_thresholds(orders_df, feature_names, 16)

    monkeypatch.setattr(histogram_boosting, "_VALUES_PER_TASK", 10_000)
    monkeypatch.setattr(histogram_boosting, "_FAN_IN", 2)
    collected = []
    original_collect = type(orders_df).collect
    monkeypatch.setattr(
        type(orders_df),
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    model = fit_histogram_boosting(orders_df, feature_names, params, thresholds)

    margins = assert_leaves_are_newton_steps(model, orders)
    np.testing.assert_allclose(
        margins,
        reference_boosting_margins(values, labels, thresholds, params),
        atol=1e-9,
    )
    assert (
        max(sum(len(row.sums) for row in rows) for rows in collected[1:])
        <= 2 * (3 * 20 * 4 * 16) * 8
    )


def test_cached_margins_skip_earlier_trees_without_changing_the_fit(spark, monkeypatch):
    rng = np.random.default_rng(1)
    feature_names = ["a", "b", "c"]
    params = BoostingParams(n_trees=5, max_depth=1)
    values = rng.normal(size=(500, 3))
    labels = (rng.random(500) < sigmoid(1 + values[:, 0] - values[:, 2])).astype(int)
    orders = pd.DataFrame(values, columns=feature_names).assign(label=labels)
    thresholds = [np.linspace(-1, 1, 7)] * 3

    tree_counts = []
    original_forest = histogram_boosting.Forest
    monkeypatch.setattr(histogram_boosting, "_TREES_PER_STRETCH", 2)
    monkeypatch.setattr(
        histogram_boosting,
        "Forest",
        lambda model: tree_counts.append(len(model.trees)) or original_forest(model),
    )
    model = fit_histogram_boosting(
        spark.createDataFrame(orders).coalesce(2), feature_names, params, thresholds
    )

    margins = assert_leaves_are_newton_steps(model, orders)
    np.testing.assert_allclose(
        margins,
        reference_boosting_margins(values, labels, thresholds, params),
        atol=1e-9,
    )
    assert (len(model.trees), max(tree_counts)) == (5, 2)


def test_histogram_tasks_are_balanced_regardless_of_input_partitioning(
    spark, monkeypatch
):
    partition_sizes = []
    original_histograms = histogram_boosting._histograms

    def spy_histograms(blocks_df, *args):
        partition_sizes.append(blocks_df.rdd.glom().map(len).collect())
        return original_histograms(blocks_df, *args)

    monkeypatch.setattr(histogram_boosting, "_VALUES_PER_TASK", 20_000)
    monkeypatch.setattr(histogram_boosting, "_histograms", spy_histograms)
    orders_df = spark.range(40_000, numPartitions=1).selectExpr(
        "id % 7 AS a", "int(id % 7 > 2) AS label"
    )
    model = fit_histogram_boosting(
        orders_df, ["a"], BoostingParams(n_trees=1, max_depth=1)
    )
    assert (partition_sizes, model.trees[0][0].threshold) == ([[2, 2]], 2)


@pytest.mark.parametrize(
    ("least_remainder", "expected"), [(1e-10, [1_000, 100]), (2, [1_000, 100, 900])]
)
def test_larger_sibling_is_aggregated_only_if_histogram_subtraction_risks_precision_loss(
    spark, monkeypatch, least_remainder, expected
):
    aggregated_row_counts = []
    original_histograms = histogram_boosting._histograms

    def spy_histograms(*args):
        histograms = original_histograms(*args)
        aggregated_row_counts.append(
            sum(sums[0, 0].sum() for sums in histograms.values())
        )
        return histograms

    monkeypatch.setattr(histogram_boosting, "_LEAST_REMAINDER", least_remainder)
    monkeypatch.setattr(histogram_boosting, "_histograms", spy_histograms)
    ids = np.arange(1_000)
    orders = pd.DataFrame(
        {
            "a": ids // 100,
            "b": ids % 20,
            "label": ((ids < 100) ^ (ids % 20 == 0)).astype(int),
        }
    )
    params = BoostingParams(n_trees=1, max_depth=2)
    thresholds = [np.arange(9.0)] * 2
    model = fit_histogram_boosting(
        spark.createDataFrame(orders), ["a", "b"], params, thresholds
    )
    assert_leaves_are_newton_steps(model, orders)
    assert (len(model.trees[0]), aggregated_row_counts) == (7, expected)


def test_tree_traversal_on_uint8_bins_matches_lookup_table_margins():
    unbalanced_tree = {
        0: Node(0.0, 1, 200, 1, 2),
        1: Node(0.0, 0, 0, 3, 4),
        2: Node(0.3),
        3: Node(-2.0),
        4: Node(0.7),
    }
    forest = Forest(
        Model(0.2, 0.1, (unbalanced_tree, {0: Node(1.5)})).with_metadata(
            features=["a", "b"]
        )
    )
    bins = np.array([[0, 1, 0, 255], [200, 200, 201, 255]], np.uint8)
    assert forest.walked_margins(bins).tolist() == forest.margins(bins).tolist()
    assert forest.walked_margins(bins) == pytest.approx([0.15, 0.42, 0.38, 0.38])


def test_unsplittable_nodes_become_leaves_and_single_label_input_is_rejected(spark):
    orders = pd.DataFrame(
        {
            "rare": [0] * 2 + [5] * 398,
            "other": [1, 1] + [0, 1] * 199,
            "label": [1, 1, 0, 0] * 100,
        }
    )
    orders.loc[4::4, "label"] = 0
    orders_df = spark.createDataFrame(orders)
    model = fit_histogram_boosting(
        orders_df, ["rare", "other"], BoostingParams(n_trees=2)
    )
    assert_leaves_are_newton_steps(model, orders)
    assert [len(tree) for tree in model.trees] == [5, 5]
    with pytest.raises(SingleLabelError):
        fit_histogram_boosting(orders_df.where("label = 1"), ["rare"])


def test_onboarding_validates_trains_saves_and_serves(spark, tmp_path):
    valid_rows = [(i, 7, int(i % 34 > 16), -1.0, float(i % 34), i) for i in range(200)]
    invalid_rows = [(-1, 7, 1, 4.0, 2.5, None), (-2, None, None, math.nan, 1.0, 1)]
    schema = "order_id bigint, vendor_id bigint, label int, celsius double, Pallets double, balance bigint"
    orders_df = spark.createDataFrame(valid_rows + invalid_rows * 2, schema)
    payloads = [
        {"celsius": -2, "Pallets": pallets, "balance": 5} for pallets in (3, 30, 300)
    ]
    requests_df = make_table(
        spark,
        "scoring_requests",
        [request(i, payload) for i, payload in enumerate(payloads)],
    )
    paths = f"{tmp_path}/model", f"{tmp_path}/out"
    with pytest.raises(MissingFeaturesError, match="balance"):
        onboard_record(SHIPMENT_RECORD, orders_df.drop("balance"), requests_df, *paths)
    assert not list(tmp_path.iterdir())

    summary_df, rejected_orders, outputs = onboard_record(
        SHIPMENT_RECORD, orders_df, requests_df, *paths, "7.0", BoostingParams(2, 1)
    )
    assert summary_df.select("n_skipped", "n_train", "n_test").first() == (2, 160, 40)
    assert {
        row.order_id: [error.error_type for error in row.errors]
        for row in rejected_orders.read().collect()
    } == {
        -1: ["less_than_equal", "int_from_float", "missing"],
        -2: ["finite_number"],
    }
    saved = load_model(spark, paths[0])
    assert (
        saved.version,
        saved.features,
        saved.metadata.f1_score,
        saved.metadata.auc,
    ) == ("7.0", SHIPMENT_RECORD.names, 1, 1)
    assert sorted(outputs.outcomes().select("intake_id", "delay_risk").collect()) == [
        (0, 0),
        (1, 1),
        (2, None),
    ]
