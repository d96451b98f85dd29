"""Tests for model-agnostic explanations and cross-validation, including custom record schemas."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from latewatch.classifiers.formulas import SqlModel
from latewatch.classifiers.mllib import fit_mllib
from latewatch.features import Feature, MissingFeaturesError, Record
from latewatch.plans.evaluation.explanations import (
    auc_lost_by_shuffling,
    risk_at_percentiles,
)
from latewatch.plans.training.experiments import run_cross_validation
from latewatch.sources.tables import Tables
from tests.support import assert_same_rows, stump

SHIPMENT_RECORD = Record(
    (Feature("pallets", 1, 20, whole=True), Feature("margin", 0.0))
)


@pytest.fixture(scope="module")
def shipments(spark):
    """Ten orders per pallet count from 0 (out of range) to 20. Only orders with more than 12 pallets are late."""
    columns = (
        "id AS order_id",
        "id % 21 AS pallets",
        "double(id div 21) AS margin",
        "int(id % 21 > 12) AS label",
    )
    return spark.range(0, 210, 1, 2).selectExpr(*columns)


@pytest.mark.parametrize("report", [risk_at_percentiles, auc_lost_by_shuffling])
def test_scorecard_explanations_match_equivalent_tree(spark, small_dir, report):
    orders = Tables(spark, small_dir).orders
    scorecard = SqlModel("1 / (1 + exp(if(order_qty <= 1000, 2D, -1D)))")
    assert_same_rows(
        report(orders, scorecard), report(orders, stump(-2.0, 1.0)).toArrow()
    )


def test_pipeline_explanations_identify_predictive_feature_with_custom_schema(
    shipments,
):
    model = fit_mllib(
        shipments, DecisionTreeClassifier(maxDepth=1), SHIPMENT_RECORD.names
    )
    points = risk_at_percentiles(shipments, model, SHIPMENT_RECORD).collect()
    grid = {(row.feature_name, row.grid_value): row.n_high_risk for row in points}
    expected_by_pallets = {("pallets", n): 200 * (n > 12) for n in (1, 5, 10, 15, 19)}
    assert grid == expected_by_pallets | {
        ("margin", value): 80 for value in (0, 2, 4, 7, 9)
    }
    importance = dict(
        auc_lost_by_shuffling(shipments, model, SHIPMENT_RECORD)
        .select("feature_name", "importance")
        .collect()
    )
    assert importance == {"pallets": pytest.approx(0.5, abs=0.12), "margin": 0}
    with pytest.raises(MissingFeaturesError, match="pallets"):
        risk_at_percentiles(shipments, model)


def test_cross_validation_does_not_leak_held_out_rows_into_training(
    shipments, tmp_path
):
    def fit_memorizing_model(train_df, features):
        train_keys = [
            int(key)
            for (key,) in train_df.select(
                F.col("pallets") + 100 * F.col("margin")
            ).collect()
        ]
        scorecard = SqlModel(
            f"if(pallets + 100 * margin IN {tuple(train_keys)}, 1D, {len(train_keys)}D / 1000)"
        )
        return scorecard.with_metadata(features=list(features))

    scores = run_cross_validation(
        shipments, str(tmp_path), 4, fit_memorizing_model, SHIPMENT_RECORD
    ).toPandas()
    assert sorted(scores.order_id) == [i for i in range(210) if i % 21] and np.allclose(
        scores.risk_score, 0.15
    )
    assert scores.groupby("fold_no").label.sum().tolist() == [20] * 4
