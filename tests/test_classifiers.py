"""Tests that every classifier type works with the model store and shared jobs, and matches its standalone scores."""

import json
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from latewatch.classifiers.base import BrokenModelError, Classifier, ModelMetadata
from latewatch.classifiers.formulas import LogisticModel, SqlModel
from latewatch.classifiers.mllib import fit_mllib
from latewatch.classifiers.objects import PythonModel
from latewatch.features import FEATURE_NAMES, MissingFeaturesError
from latewatch.operators.canary import DEFAULT_POLICY
from latewatch.operators.orders import select_training_rows
from latewatch.operators.scoring import answer_requests, predict
from latewatch.plans.release.preflight import compare_predictions
from latewatch.plans.scoring.jobs import (
    publish_order_scores,
    run_canary_scoring,
    run_scoring,
)
from latewatch.plans.training.linear_fits import (
    PLAUSIBLE_MAXIMA,
    fit_formula_model,
    fit_risk_formula,
)
from latewatch.plans.training.other_classifiers import (
    serve_any_classifier,
    run_scoring_per_model,
)
from latewatch.sources.model_store import (
    ModelNotFoundError,
    load_model,
    roll_back_model,
    save_model,
)
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import working_table
from latewatch.sources.tables import Tables
from latewatch.streaming.rollout import start_rollout
from latewatch.streaming.scoring import start_scoring
from tests.support import (
    LOW_RISK_ORDER,
    HIGH_RISK_ORDER,
    FileStreamSource,
    run_query,
    request,
    sigmoid,
    stump,
    make_table,
)


@pytest.fixture(scope="module")
def orders(spark, small_dir):
    return working_table(select_training_rows(Tables(spark, small_dir).orders))


@pytest.fixture(scope="module")
def pipeline(orders):
    """Fit a pipeline with its own preprocessing, a custom feature order, and colliding request column names."""
    log_transform = SQLTransformer(
        statement="SELECT *, ln(order_qty) AS payload FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=["days_until_due", "payload"], outputCol="errors"
    )
    scaler = StandardScaler(inputCol="errors", outputCol="features")
    stages = [
        log_transform,
        assembler,
        scaler,
        LogisticRegression(maxIter=5, probabilityCol="confidence"),
    ]
    return fit_mllib(
        orders, Pipeline(stages=stages), ["days_until_due", "order_qty"]
    ).with_metadata(version="ml")


@pytest.fixture(scope="module")
def traffic(orders, pipeline):
    """Return one request per order plus two invalid ones, and expected scores from the pipeline's `transform`."""
    rows = pipeline.transformer.transform(orders).collect()
    records = [
        request(row.order_id, {name: row[name] for name in FEATURE_NAMES})
        for row in rows
    ]
    return [*records, request(-1, {}), request(-2, payload=None)], {
        row.order_id: row.confidence[1] for row in rows
    }


def duck_typed_model():
    class InventoryBufferEstimator:
        def predict_proba(self, frame):
            assert list(frame.columns) == [
                "inventory_buffer_days",
                "order_qty",
            ] and frame.notna().all(axis=None)
            p_late = 1 / (1 + frame.iloc[:, 0].to_numpy())
            return np.column_stack([1 - p_late, p_late])

    return PythonModel.wrap(InventoryBufferEstimator()).with_metadata(
        version="py", features=["inventory_buffer_days", "order_qty"]
    )


def collect_scores(outputs):
    return dict(outputs.predictions.read().select("intake_id", "risk_score").collect())


def score_low_and_high_risk_orders(spark, model):
    return [
        row.risk_score
        for row in predict(
            spark.createDataFrame([LOW_RISK_ORDER, HIGH_RISK_ORDER]), model
        ).collect()
    ]


def test_saved_pipeline_matches_transform_in_batch_and_streaming(
    spark, pipeline, traffic, tmp_path
):
    records, expected = traffic
    save_model(spark, pipeline, f"{tmp_path}/model")
    loaded = load_model(spark, f"{tmp_path}/model")
    outputs = run_scoring(
        make_table(spark, "scoring_requests", records), loaded, f"{tmp_path}/batch"
    )
    assert collect_scores(outputs) == expected
    assert (outputs.audit_log.read().count(), outputs.quarantine.read().count()) == (
        len(expected),
        2,
    )

    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    source.send(*records)
    start_scoring(source.stream, loaded, f"{tmp_path}/stream").awaitTermination()
    assert collect_scores(ScoringOutputs(spark, f"{tmp_path}/stream")) == expected


def test_canary_and_stable_models_can_have_different_types(
    spark, pipeline, traffic, tmp_path
):
    (records, expected), stable, source = (
        traffic,
        stump(0.0, 0.0),
        FileStreamSource(spark, tmp_path, "scoring_requests"),
    )
    source.send(*records)
    run_canary_scoring(
        make_table(spark, "scoring_requests", records),
        stable,
        pipeline,
        f"{tmp_path}/batch",
    )
    start_rollout(
        source.stream, None, stable, pipeline, f"{tmp_path}/model", f"{tmp_path}/stream"
    ).awaitTermination()
    for mode in ("batch", "stream"):
        rows = (
            ScoringOutputs(spark, f"{tmp_path}/{mode}", "arm string")
            .predictions.read()
            .collect()
        )
        assert sum(row.arm == "canary" for row in rows) / len(
            expected
        ) == pytest.approx(DEFAULT_POLICY.share, abs=0.05)
        assert len(rows) == len(expected)
        for row in rows:
            expected_prediction = (
                ("ml", expected[row.intake_id])
                if row.arm == "canary"
                else ("stump", 0.5)
            )
            assert (row.model_version, row.risk_score) == expected_prediction


def test_publish_and_compare_accept_any_classifier_type(
    orders, pipeline, traffic, tmp_path
):
    published = publish_order_scores(
        orders.withColumn("vendor_id", F.col("order_id")), pipeline, str(tmp_path)
    )
    assert dict(published.select("order_id", "risk_score").collect()) == traffic[1]
    (comparison,) = compare_predictions(orders, SqlModel("0"), pipeline).collect()
    assert comparison.mean_abs_shift == pytest.approx(
        np.mean(list(traffic[1].values()))
    )


def test_pipeline_is_evaluated_once_without_extra_shuffle_or_python_udf(
    spark, pipeline, traffic
):
    scored_df = answer_requests(
        make_table(spark, "scoring_requests", traffic[0]), [pipeline]
    ).where("delay_risk = 1")
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
        plan.count("ln("),
    ) == (0, 1, 1)


def test_model_store_saves_and_rolls_back_every_classifier_type(
    spark, small_dir, orders, pipeline, tmp_path
):
    formula = fit_formula_model(orders).with_metadata(version="formula")
    weights = [row.weight for row in fit_risk_formula(spark, small_dir).collect()]
    assert [formula.intercept, *formula.weights] == pytest.approx(weights)
    rule = SqlModel("if(order_qty > 1000, 0.75, 0.25)").with_metadata(version="rule")
    models = [pipeline, formula, rule, duck_typed_model(), stump(-1.0, 1.0)]
    for model in models:
        save_model(spark, model, str(tmp_path))
        save_model(spark, load_model(spark, str(tmp_path)), str(tmp_path))
    assert [
        len(list(tmp_path.glob(f"{prefix}-*")))
        for prefix in ("model", "mllib", "estimator")
    ] == [5, 1, 1]
    for model in models:
        assert roll_back_model(spark, str(tmp_path), model.version) == model
        assert score_low_and_high_risk_orders(
            spark, load_model(spark, str(tmp_path))
        ) == score_low_and_high_risk_orders(spark, model)
    assert score_low_and_high_risk_orders(spark, rule) == [0.25, 0.75]


def test_native_mllib_model_loads_with_default_feature_order(spark, orders, tmp_path):
    tree = fit_mllib(orders, DecisionTreeClassifier(maxDepth=12)).transformer
    assert tree.numNodes > 2 * 64
    tree.save(f"{tmp_path}/tree")
    loaded = load_model(spark, f"{tmp_path}/tree")
    expected = [
        tree.predictProbability(Vectors.dense(*order.values()))[1]
        for order in (LOW_RISK_ORDER, HIGH_RISK_ORDER)
    ]
    assert (
        loaded.version,
        loaded.features,
        score_low_and_high_risk_orders(spark, loaded),
    ) == ("unknown", FEATURE_NAMES, expected)


def test_python_model_does_not_receive_rejected_requests(spark, tmp_path):
    requests = make_table(
        spark,
        "scoring_requests",
        [request(1), request(2, {}), request(3, HIGH_RISK_ORDER)],
    )
    assert collect_scores(run_scoring(requests, duck_typed_model(), str(tmp_path))) == {
        1: 1 / 10,
        3: 1 / 1.5,
    }


def test_logistic_model_clips_features_and_invalid_sql_scores_are_withheld(
    spark, tmp_path
):
    formula = LogisticModel(
        -1.0, (0.01,), {"order_qty": 100}, ModelMetadata(features=["order_qty"])
    )
    assert score_low_and_high_risk_orders(spark, formula) == pytest.approx(
        [sigmoid(-0.6), 0.5]
    )
    requests = make_table(
        spark, "scoring_requests", [request(1), request(2, HIGH_RISK_ORDER)]
    )
    outputs = run_scoring(
        requests, SqlModel("CASE WHEN order_qty > 1000 THEN 87 END"), str(tmp_path)
    )
    assert (outputs.withheld.read().count(), outputs.audit_log.read().count()) == (2, 0)


def test_custom_classifier_can_be_saved_and_loaded(spark, tmp_path):
    @dataclass(frozen=True)
    class ConstantClassifier(Classifier):
        kind = "constant"

        value: float
        metadata: ModelMetadata | None = None

        def with_probability(self, df, output_col, should_score):
            return df.withColumn(output_col, F.when(should_score, self.value))

        def dump(self, folder):
            return {"value": self.value}

        @classmethod
        def restore(cls, fields, folder):
            return cls(fields["value"])

    save_model(spark, ConstantClassifier(0.125), str(tmp_path))
    assert score_low_and_high_risk_orders(spark, load_model(spark, str(tmp_path))) == [
        0.125,
        0.125,
    ]


def test_invalid_or_missing_models_raise_before_writing(spark, orders, tmp_path):
    requests = make_table(spark, "scoring_requests", [request(1)])
    with pytest.raises(BrokenModelError, match="no probability"):
        fit_mllib(orders, LinearSVC(maxIter=1))
    with pytest.raises(BrokenModelError, match="predict_proba"):
        PythonModel.wrap(object())
    with pytest.raises(BrokenModelError, match="no single set"):
        fit_formula_model(orders.where("label = 1"))
    with pytest.raises(MissingFeaturesError, match="freight"):
        run_scoring(
            requests,
            SqlModel("freight").with_metadata(features=["freight"]),
            f"{tmp_path}/out",
        )
    save_model(spark, duck_typed_model(), f"{tmp_path}/model")
    with pytest.raises(ModelNotFoundError, match="absent"):
        run_scoring_per_model(
            requests,
            {"a": f"{tmp_path}/model", "b": f"{tmp_path}/absent"},
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("entry", "complaint"),
    [
        ({"kind": "oracle"}, "unknown kind"),
        ({"kind": "mllib", "files": "mllib-0"}, "missing"),
        ({"kind": "python", "file": "estimator-0.pickle"}, "missing"),
        ({"kind": "logistic", "intercept": math.nan, "weights": []}, "finite"),
    ],
)
def test_load_model_rejects_corrupt_entry(spark, tmp_path, entry, complaint):
    # These entries are synthetic test data.
    (tmp_path / "model-000001.json").write_text(json.dumps({"metadata": None, **entry}))
    with pytest.raises(BrokenModelError, match=complaint):
        load_model(spark, str(tmp_path))


def test_served_logistic_scores_match_reference_and_forest_scores_correlate(
    spark, medium_dir
):
    def build_design_matrix(df):
        values = pd.DataFrame(df.x.tolist(), columns=FEATURE_NAMES)
        upper_bounds = [PLAUSIBLE_MAXIMA.get(name, math.inf) for name in FEATURE_NAMES]
        return np.column_stack([np.ones(len(values)), np.minimum(values, upper_bounds)])

    labelled = run_query(medium_dir, "SELECT x, label FROM labelled_orders")
    weights = np.zeros(7)
    design = build_design_matrix(labelled)
    for _ in range(20):
        p = sigmoid(design @ weights)
        weights += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (labelled.label - p)
        )
    requests = run_query(
        medium_dir, "SELECT intake_id, is_valid FROM requests ORDER BY 1"
    )
    expected = sigmoid(
        build_design_matrix(
            run_query(medium_dir, "SELECT x FROM valid_requests ORDER BY intake_id")
        )
        @ weights
    )

    outcomes = (
        serve_any_classifier(spark, medium_dir).toPandas().sort_values("intake_id")
    )
    by_model = dict(list(outcomes.groupby("model_name")))
    for name, version in {"logistic": "2.0.0", "forest": "unknown"}.items():
        assert by_model[name].intake_id.tolist() == requests.intake_id.tolist()
        assert (
            by_model[name].outcome.tolist()
            == np.where(requests.is_valid, "scored", "rejected").tolist()
        )
        assert set(by_model[name].model_version) == {version, None}
    np.testing.assert_allclose(
        by_model["logistic"].risk_score.dropna(), expected, atol=1e-8
    )
    assert np.corrcoef(by_model["forest"].risk_score.dropna(), expected)[0, 1] > 0.9
