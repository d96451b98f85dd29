"""Tests that a value a classifier rejects withholds only that request's prediction, without failing the job."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    RFormula,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)

from latewatch.classifiers.base import BrokenModelError
from latewatch.classifiers.mllib import MllibModel, fit_mllib
from latewatch.classifiers.objects import PythonModel
from latewatch.operators.scoring import answer_requests
from latewatch.sources.model_store import load_model, save_model
from latewatch.sources.outputs import ScoringOutputs
from latewatch.streaming.scoring import start_scoring
from tests.support import LOW_RISK_ORDER, FileStreamSource, request, make_table

FEATURES = ["order_qty", "lead_time_days"]
QUANTITIES = {1: 40, 2: 60, 3: 100}
REQUESTS = [
    *(
        request(i, {**LOW_RISK_ORDER, "order_qty": qty})
        for i, qty in QUANTITIES.items()
    ),
    request(4, {}),
]


@pytest.fixture(scope="module")
def orders(spark):
    """Return training orders with only two quantities: 40 units (25% late) and 60 units (75% late)."""
    labels_by_qty = {40: [0, 0, 0, 1], 60: [0, 1, 1, 1]}
    values = ", ".join(
        f"({qty}, 6.5D, {label})"
        for qty, labels in labels_by_qty.items()
        for label in labels
    )
    return spark.sql(f"VALUES {values}").toDF(*FEATURES, "label").coalesce(1)


def make_preprocessing_stages(kind, handle_invalid):
    """Build stages that output a `features` column and for which a quantity of 100 is unseen or invalid."""
    single_col_params = {
        "inputCol": "order_qty",
        "outputCol": "x",
        "handleInvalid": handle_invalid,
    }
    multi_col_params = {
        "inputCols": FEATURES,
        "outputCols": ["x", "y"],
        "handleInvalid": handle_invalid,
    }
    stage_factories = {
        "null": lambda: [
            SQLTransformer(statement="SELECT *, ln(100 - order_qty) AS x FROM __THIS__")
        ],
        "nan": lambda: [
            SQLTransformer(
                statement="SELECT *, sqrt(99 - order_qty) AS x FROM __THIS__"
            )
        ],
        "buckets": lambda: [Bucketizer(splits=[40, 50, 60], **single_col_params)],
        "several buckets": lambda: [
            Bucketizer(splitsArray=[[40, 50, 60], [5, 6, 7]], **multi_col_params)
        ],
        "labels": lambda: [StringIndexer(**multi_col_params)],
        "one-hot": lambda: [OneHotEncoder(**single_col_params)],
        "vector": lambda: [VectorIndexer(**{**single_col_params, "inputCol": "raw"})],
    }
    return [
        *stage_factories[kind](),
        VectorAssembler(
            inputCols=["x"], outputCol="features", handleInvalid=handle_invalid
        ),
    ]


def fit_pipeline(orders, kind, handle_invalid):
    return fit_mllib(
        orders,
        Pipeline(
            stages=[
                *make_preprocessing_stages(kind, handle_invalid),
                DecisionTreeClassifier(maxDepth=1),
            ]
        ),
        FEATURES,
    )


def collect_outcomes(spark, model, requests=REQUESTS):
    rows = answer_requests(
        make_table(spark, "scoring_requests", requests).coalesce(1), [model]
    ).collect()
    return {
        row.intake_id: "withheld" if row.broken_rules else row.risk_score
        for row in rows
    }


@pytest.mark.parametrize(
    ("kind", "mode"),
    [
        ("null", "error"),
        ("nan", "skip"),
        ("buckets", "keep"),
        ("several buckets", "error"),
        ("labels", "skip"),
        ("one-hot", "error"),
        ("vector", "error"),
    ],
)
def test_unseen_value_does_not_fail_the_job_or_drop_the_request(
    spark, orders, kind, mode
):
    assert collect_outcomes(spark, fit_pipeline(orders, kind, mode)) == {
        1: 0.25,
        2: 0.75,
        3: "withheld",
        4: None,
    }


def test_unseen_value_in_keep_mode_matches_pipeline_transform(spark, orders):
    model = fit_pipeline(orders, "labels", "keep")
    expected_score = (
        model.transformer.transform(spark.sql("VALUES (100D, 6.5D)").toDF(*FEATURES))
        .first()
        .probability[1]
    )
    assert collect_outcomes(spark, model) == {
        1: 0.25,
        2: 0.75,
        3: expected_score,
        4: None,
    }


def test_stream_with_saved_pipeline_continues_after_unseen_value(
    spark, orders, tmp_path
):
    save_model(spark, fit_pipeline(orders, "labels", "error"), f"{tmp_path}/model")
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    source.send(*REQUESTS)
    start_scoring(
        source.stream, load_model(spark, f"{tmp_path}/model"), f"{tmp_path}/job"
    ).awaitTermination()
    outputs = ScoringOutputs(spark, f"{tmp_path}/job")
    tables = (
        outputs.predictions,
        outputs.audit_log,
        outputs.withheld,
        outputs.quarantine,
    )
    assert [{row.intake_id for row in table.read().collect()} for table in tables] == [
        {1, 2},
        {1, 2},
        {3},
        {4},
    ]


def test_stage_that_may_silently_drop_rows_is_rejected(orders):
    stages = [
        RFormula(formula="label ~ order_qty", featuresCol="x", handleInvalid="skip")
    ]
    stages = [
        SQLTransformer(statement="SELECT * FROM __THIS__"),
        *stages,
        DecisionTreeClassifier(featuresCol="x"),
    ]
    with pytest.raises(BrokenModelError, match="skip"):
        fit_mllib(orders, Pipeline(stages=stages), FEATURES)


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM (SELECT * FROM __THIS__ WHERE order_qty < 99)",
        "SELECT *, explode(array(1, 2)) FROM __THIS__",
        "SELECT order_qty - avg(order_qty) OVER () AS order_qty, lead_time_days FROM __THIS__",
    ],
)
def test_stage_that_filters_duplicates_or_aggregates_rows_fails_fast(
    spark, orders, statement
):
    valid_model = fit_pipeline(orders, "null", "error")
    stages = [SQLTransformer(statement=statement), *valid_model.transformer.stages]
    with pytest.raises(BrokenModelError, match="row by row"):
        answer_requests(
            make_table(spark, "scoring_requests", []),
            [MllibModel(PipelineModel(stages), valid_model.metadata)],
        )


def single_precision_model(error_type):
    class SinglePrecisionEstimator:
        def predict_proba(self, features):
            if (features > np.finfo(np.float32).max).any(axis=None):
                raise error_type("a value is too large for single precision")
            p_late = features["lead_time_days"].to_numpy() / 1_000
            return np.column_stack([1 - p_late, p_late])

    return PythonModel.wrap(SinglePrecisionEstimator())


def test_remaining_rows_are_scored_when_estimator_rejects_a_batch(spark):
    lead_times = {i: 1e300 if i in (0, 17, 18, 99) else float(i) for i in range(100)}
    requests = [
        request(i, {**LOW_RISK_ORDER, "lead_time_days": value})
        for i, value in lead_times.items()
    ]
    expected = {
        i: "withheld" if value == 1e300 else value / 1_000
        for i, value in lead_times.items()
    }
    assert collect_outcomes(
        spark, single_precision_model(ValueError), [request(-1, {}), *requests]
    ) == {-1: None, **expected}
    with pytest.raises(Exception, match="single precision"):
        collect_outcomes(spark, single_precision_model(RuntimeError), requests)
