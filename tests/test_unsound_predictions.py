"""Jobs withhold predictions that violate the response rules from the prediction and audit outputs without failing."""

import gzip
import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta

import pytest

from latewatch.classifiers.formulas import SqlModel
from latewatch.model import Model
from latewatch.plans.release import gate
from latewatch.plans.release.canaries import rescore_orders
from latewatch.plans.release.gate import gate_releases, get_release_outputs
from latewatch.plans.scoring.jobs import run_canary_scoring, run_scoring
from latewatch.plans.scoring.order_risk import OrderRiskTable
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import cached
from latewatch.sources.sinks import OutputTable
from latewatch.streaming.risk_flips import read_alerts, start_risk_flip_alerts
from latewatch.streaming.scoring import start_scoring
from tests.support import (
    LOW_RISK_ORDER,
    FAULTY_MODEL,
    NOON,
    HIGH_RISK_ORDER,
    FileStreamSource,
    request,
    stump,
    make_table,
)

REQUESTS = [
    request(1, LOW_RISK_ORDER, order_id=9),
    request(2, HIGH_RISK_ORDER, 5, order_id=9),
    request(3, {}),
]


@pytest.fixture
def requests(spark):
    return make_table(spark, "scoring_requests", REQUESTS * 2)


def ids_in(table):
    return sorted(row.intake_id for row in table.read().collect())


def assert_only_low_risk_order_is_served(outputs):
    tables = (
        outputs.predictions,
        outputs.audit_log,
        outputs.withheld,
        outputs.quarantine,
    )
    assert list(map(ids_in, tables)) == [[1], [1], [2], [3]]
    assert outputs.withheld.read().first().broken_rules == [
        "bad_score",
        "bad_confidence",
    ]


def test_batch_job_withholds_invalid_predictions(requests, tmp_path):
    assert_only_low_risk_order_is_served(
        run_scoring(requests, FAULTY_MODEL, str(tmp_path))
    )


def test_nothing_is_served_when_all_predictions_are_invalid(requests, tmp_path):
    outputs = run_scoring(
        requests, replace(stump(0.0, 0.0), base_margin=float("nan")), str(tmp_path)
    )
    assert sorted(row.outcome for row in outputs.outcomes().collect()) == [
        "rejected",
        "withheld",
        "withheld",
    ]
    assert ids_in(outputs.audit_log) == []


def test_streaming_jobs_withhold_invalid_predictions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    source.send(*REQUESTS)
    start_scoring(source.stream, FAULTY_MODEL, f"{tmp_path}/scoring").awaitTermination()
    assert_only_low_risk_order_is_served(ScoringOutputs(spark, f"{tmp_path}/scoring"))
    start_risk_flip_alerts(
        source.stream, FAULTY_MODEL, f"{tmp_path}/flips"
    ).awaitTermination()
    assert read_alerts(spark, f"{tmp_path}/flips").collect() == []


def test_invalid_canary_prediction_falls_back_to_stable_model(requests, tmp_path):
    outputs = run_canary_scoring(
        requests, stump(0.0, 0.0, "stable"), FAULTY_MODEL, str(tmp_path), share=1.0
    )
    for table in (outputs.predictions, outputs.audit_log):
        assert sorted(table.read().select("intake_id", "model_version").collect()) == [
            (1, "faulty"),
            (2, "stable"),
        ]
    assert ids_in(outputs.withheld) == [2]


def test_order_risk_table_keeps_latest_valid_prediction(spark, requests, tmp_path):
    risk_table = OrderRiskTable(spark, str(tmp_path))
    risk_table.load_requests(requests, FAULTY_MODEL)
    assert [row.source_id for row in risk_table.read().collect()] == [1]
    assert ids_in(risk_table.outputs.withheld) == [2]


def test_rescoring_writes_corrections_only_for_valid_scores(spark, tmp_path):
    served = {
        "revision": "bad",
        "logged_at": NOON,
        "model_version": "1",
        "risk_score": 0.5,
        "delay_risk": 1,
    }
    traced_df = spark.createDataFrame(
        [{"order_id": i, "event_id": i, **served} for i in (1, 2)]
    )
    orders_df = spark.createDataFrame(
        [{"order_id": 1, **LOW_RISK_ORDER}, {"order_id": 2, **HIGH_RISK_ORDER}]
    )
    rescored_df = rescore_orders(
        traced_df, ["bad"], orders_df, FAULTY_MODEL, str(tmp_path)
    )
    assert sorted(rescored_df.select("order_id", "class_changed").collect()) == [
        (1, True),
        (2, None),
    ]
    assert [
        row.order_id for row in spark.read.parquet(f"{tmp_path}/corrections").collect()
    ] == [1]


def test_release_gate_is_idempotent(requests, tmp_path):
    first, second = (
        gate_releases(requests, {NOON: FAULTY_MODEL}, str(tmp_path)).first()
        for _ in range(2)
    )
    assert first == second
    assert (first.n_rejected, first.n_withheld, first.n_delivered, first.n_audited) == (
        1,
        1,
        1,
        1,
    )


def test_release_audit_log_is_compressed_and_coalesced_without_shuffle(
    spark, tmp_path, monkeypatch
):
    shuffled, original = [], OutputTable._gathered
    monkeypatch.setattr(
        OutputTable,
        "_gathered",
        lambda table, df: shuffled.append(table) or original(table, df),
    )
    requests = make_table(
        spark, "scoring_requests", [request(i, LOW_RISK_ORDER) for i in range(300)]
    ).repartition(5)
    assert (
        gate_releases(requests, {NOON: FAULTY_MODEL}, str(tmp_path)).first().n_audited
        == 300
    )
    assert shuffled == []

    (part_file,) = tmp_path.glob("releases/*/audit_log/log_date=2025-03-10/part-*")
    text = gzip.decompress(part_file.read_bytes())
    assert sorted(json.loads(line)["intake_id"] for line in text.splitlines()) == list(
        range(300)
    )
    assert part_file.stat().st_size < len(text) / 5


def make_daily_releases(*models):
    return {
        NOON + timedelta(day_offset): model for day_offset, model in enumerate(models)
    }


def test_releases_share_one_scan_and_one_python_worker(requests, tmp_path, monkeypatch):
    plans = []

    @contextmanager
    def record_plan_and_cache(df):
        plans.append(df.select("*")._jdf.queryExecution().executedPlan().toString())
        with cached(df):
            yield df

    monkeypatch.setattr(gate, "cached", record_plan_and_cache)
    report = gate_releases(
        requests, make_daily_releases(stump(-1.0, 1.0), FAULTY_MODEL), str(tmp_path)
    )
    assert sorted(report.select("model_version", "n_delivered").collect()) == [
        ("faulty", 1),
        ("stump", 2),
    ]
    (plan,) = plans
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (
        1,
        1,
    ) and "payload" not in plan


def test_edge_case_results_are_isolated_per_release_across_model_types_and_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gate, "MOST_RELEASES_PER_PASS", 2)
    sql_model = SqlModel("case when order_qty > 1000 then 0.75 end").with_metadata(
        version=""
    )
    releases = make_daily_releases(
        FAULTY_MODEL, sql_model, FAULTY_MODEL, Model(0.0, 1.0)
    )
    edge_case_df = make_table(
        spark,
        "scoring_requests",
        [*REQUESTS, request(None), request(4, payload=None)] * 2,
    )
    report = gate_releases(edge_case_df, releases, str(tmp_path))
    columns = (
        "model_version",
        "n_rejected",
        "n_withheld",
        "first_withheld_id",
        "n_delivered",
        "n_audited",
        "passed",
    )
    assert [
        row[1:] for row in sorted(report.select("released_at", *columns).collect())
    ] == [
        ("faulty", 2, 1, 2, 2, 2, False),
        ("", 2, 2, 1, 1, 1, False),
        ("faulty", 2, 1, 2, 2, 2, False),
        ("unknown", 2, 0, None, 3, 3, True),
    ]
    outputs = get_release_outputs(spark, str(tmp_path), NOON)
    assert outputs.withheld.read().first().broken_rules == [
        "bad_score",
        "bad_confidence",
    ]
    assert [line.latency_ms > 0 for line in outputs.audit_log.read().collect()] == [
        True,
        True,
    ]


def test_release_gate_passes_on_empty_input(spark, tmp_path):
    (row,) = gate_releases(
        make_table(spark, "scoring_requests", []),
        make_daily_releases(FAULTY_MODEL),
        str(tmp_path),
    ).collect()
    assert (
        row.n_rejected,
        row.n_withheld,
        row.n_delivered,
        row.mean_score,
        row.passed,
    ) == (0, 0, 0, None, True)
