"""Tests for serving health checks and scoring requests in one run, including latency measurement."""

import json
import time
from datetime import timedelta

import numpy as np
from pyspark.sql import functions as F

from latewatch.classifiers.formulas import SqlModel
from latewatch.classifiers.objects import PythonModel
from latewatch.plans.scoring.jobs import get_scorer_status
from latewatch.plans.service.calls import serve_calls
from tests.support import FAULTY_MODEL, NOON, HIGH_RISK_ORDER, request, make_table

SECONDS_PER_DAY = 86_400


def check(call_id, seconds, **fields):
    return {
        "call_id": call_id,
        "started_at": NOON + timedelta(seconds=seconds),
        "endpoint": "/health",
        **fields,
    }


def run_serve_calls(spark, output_dir, requests, calls, model=FAULTY_MODEL):
    requests = make_table(spark, "scoring_requests", requests).withColumn(
        "latency_ms", F.lit(-7.0)
    )
    return serve_calls(
        requests, make_table(spark, "gateway_calls", calls), model, str(output_dir)
    )


def collect_last_prediction_seconds(outputs):
    seconds_since_noon = F.unix_seconds("last_prediction_at") - int(NOON.timestamp())
    return sorted(
        outputs.health_answers.read().select("call_id", seconds_since_noon).collect()
    )


def test_health_check_reports_time_of_last_successful_prediction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv("ENVIRONMENT", "staging")
    requests = [
        request(1, seconds=10),
        request(2, {}, 20),
        request(3, HIGH_RISK_ORDER, 30),
        request(4, seconds=50),
    ]
    calls = [
        check(1, 9),
        check(1, 9),
        check(2, 10, request_id=""),
        check(3, 40, http_status=503),
        check(4, 49),
    ]
    outputs = run_serve_calls(
        spark, tmp_path, requests, [*calls, check(9, 60, endpoint="/health/")]
    )
    assert collect_last_prediction_seconds(outputs) == [
        (1, None),
        (2, 10),
        (3, 10),
        (4, 10),
    ]

    run_serve_calls(
        spark, tmp_path, requests[:1], [*calls, check(5, 3 * SECONDS_PER_DAY)][-2:]
    )
    run_serve_calls(spark, tmp_path, [], [check(6, 9 * SECONDS_PER_DAY)])
    assert collect_last_prediction_seconds(outputs) == [
        (1, None),
        (2, 10),
        (3, 10),
        (4, 10),
        (5, 50),
        (6, 50),
    ]
    assert get_scorer_status(outputs, FAULTY_MODEL).first().n_predictions == 2

    responses = {row.call_id: row for row in outputs.health_answers.read().collect()}
    lines = [
        json.loads(row.log_line)
        for row in outputs.audit_lines().filter("input_schema = 'health'").collect()
    ]
    assert (
        len(lines) == len({line["request_id"] for line in lines}) == 6
        and responses[2].request_id == ""
    )
    for line in lines:
        response = responses[line["call_id"]]
        assert (line["request_id"], line["model_version"]) == (
            response.request_id,
            "faulty",
        )
        assert response.environment == "staging"
        assert (line["level"], line["logger"], line["prediction"]) == (
            "INFO",
            "app.main",
            {"status": "healthy"},
        )
        assert 0 < line["latency_ms"] == round(line["latency_ms"], 2)


def test_latency_includes_inference_time_for_python_and_jvm_models(spark, tmp_path):
    class SlowEstimator:
        def predict_proba(self, frame):
            time.sleep(0.4)
            return np.full((len(frame), 2), 0.5)

    sleep_expr = "if(reflect('java.lang.Thread', 'sleep', 10 * order_qty) = '', 0, 0.5)"
    for name, model in {
        "python": PythonModel.wrap(SlowEstimator()),
        "jvm": SqlModel(sleep_expr),
    }.items():
        start_time = time.perf_counter()
        (line,) = (
            run_serve_calls(spark, tmp_path / name, [request(1)], [], model)
            .audit_log.read()
            .collect()
        )
        assert 400 <= line.latency_ms < 1_000 * (time.perf_counter() - start_time)
