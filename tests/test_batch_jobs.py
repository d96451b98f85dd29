"""Tests for the table outputs and idempotency of the batch scoring and loading jobs."""

import json
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from latewatch.features import FEATURE_NAMES, MissingFeaturesError
from latewatch.plans.audit.ingest import merge_log_lines
from latewatch.plans.intake.loading import load_request_files
from latewatch.plans.release.canaries import rollback_rescore
from latewatch.plans.scoring.jobs import (
    audit_log_write,
    canary_split,
    publish_order_scores,
    run_scoring,
    get_scorer_status,
)
from latewatch.plans.scoring.order_risk import OrderRiskTable
from latewatch.sources.outputs import AuditStore, ScoringOutputs
from latewatch.sources.request_files import write_request_files
from tests.support import (
    LOW_RISK_ORDER,
    NOON,
    HIGH_RISK_ORDER,
    run_query,
    request,
    make_table,
)

REQUESTS = [
    request(1, LOW_RISK_ORDER, seconds=0.000001, request_id='say "größe" '),
    request(2, HIGH_RISK_ORDER, seconds=86_400),
    request(2, HIGH_RISK_ORDER, seconds=86_400),
    request(3, {"order_qty": 5}),
]


def collect_sorted_ids(table, key="intake_id"):
    return sorted(row[key] for row in table.read().collect())


def order_table(spark):
    orders = [
        {"order_id": 1, **LOW_RISK_ORDER},
        {"order_id": 2, **HIGH_RISK_ORDER},
        {"order_id": 3, **LOW_RISK_ORDER, "order_qty": 0},
    ]
    return spark.createDataFrame([{**order, "vendor_id": 7} for order in orders * 2])


def test_scoring_processes_each_request_once_across_reruns(spark, models, tmp_path):
    run_scoring(
        make_table(spark, "scoring_requests", REQUESTS[1:]), models[0], str(tmp_path)
    )
    outputs = run_scoring(
        make_table(spark, "scoring_requests", REQUESTS), models[1], str(tmp_path)
    )
    assert (
        collect_sorted_ids(outputs.predictions)
        == collect_sorted_ids(outputs.audit_log)
        == [1, 2]
    )
    assert collect_sorted_ids(outputs.quarantine) == [3]
    low, high = sorted(outputs.predictions.read().collect())
    assert (low.delay_risk, low.confidence, low.model_version) == (
        0,
        1 - low.risk_score,
        models[1].version,
    )
    assert (high.delay_risk, high.confidence, high.model_version) == (
        1,
        high.risk_score,
        models[0].version,
    )
    assert {row.request_id for row in outputs.audit_log.read().collect()} == {
        low.request_id,
        high.request_id,
    }
    rejected = outputs.quarantine.read().first()
    assert (rejected.payload, [error.type for error in rejected.errors]) == (
        '{"order_qty": 5}',
        ["missing"] * 5,
    )


def test_audit_log_writes_one_json_line_per_prediction_partitioned_by_date(
    spark, models, tmp_path
):
    run_scoring(
        make_table(spark, "scoring_requests", REQUESTS), models[0], str(tmp_path)
    )
    (raw_line,) = [
        line
        for path in (tmp_path / "audit_log/log_date=2025-03-10").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    record = json.loads(raw_line)
    assert datetime.fromisoformat(record.pop("timestamp")) == NOON + timedelta(
        microseconds=1
    )
    assert set(record.pop("prediction")) == {
        "delay_risk",
        "risk_score",
        "confidence",
        "model_version",
    }
    latency_ms = record.pop("latency_ms")
    assert 0 < latency_ms == round(latency_ms, 2)
    assert record == {
        "level": "INFO",
        "logger": "app.main",
        "message": "Prediction completed",
        "request_id": REQUESTS[0]["request_id"],
        "model_version": models[0].version,
        "input_schema": "PredictRequest",
        "intake_id": 1,
    }


def test_supplied_latency_is_rounded_to_two_decimals(spark, models, tmp_path):
    requests = make_table(spark, "scoring_requests", REQUESTS[:1]).selectExpr(
        "*", "3.14159D as latency_ms"
    )
    assert (
        run_scoring(requests, models[0], str(tmp_path))
        .audit_log.read()
        .first()
        .latency_ms
        == 3.14
    )


def test_audit_lines_match_expected_scores_and_exclude_features(spark, awkward_dir):
    lines = (
        audit_log_write(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values("intake_id")
    )
    expected = run_query(
        awkward_dir, "SELECT * FROM current_request_scores ORDER BY intake_id"
    )
    assert list(lines.intake_id) == list(expected.intake_id)
    assert list(lines.risk_score) == pytest.approx(list(expected.risk_score), abs=1e-12)
    assert list(lines.logged_at.dt.tz_convert(None)) == list(expected.received_at)
    assert list(lines.log_date) == list(expected.received_at.dt.date)
    assert not lines.log_line.str.contains("|".join(FEATURE_NAMES)).any()


def test_status_last_prediction_is_null_without_predictions(
    spark, models, tmp_path, monkeypatch
):
    monkeypatch.setenv("ENVIRONMENT", "staging")
    outputs = run_scoring(
        make_table(spark, "scoring_requests", REQUESTS[3:]), models[0], str(tmp_path)
    )
    assert get_scorer_status(outputs, models[0]).collect() == [
        ("healthy", models[0].version, "staging", None, 0)
    ]


def test_canary_split_scores_each_row_with_its_assigned_model(spark, awkward_dir):
    expected = run_query(
        awkward_dir,
        """SELECT intake_id, if(artifact_path = 'model/current', 'stable', 'canary') AS arm,
                  model_version, risk_score AS exact
           FROM request_scores WHERE artifact_path IN ('model/current', 'model/candidate')""",
    )
    rows = canary_split(spark, awkward_dir).toPandas().merge(expected)
    assert sorted(rows.intake_id) == sorted(set(expected.intake_id))
    assert list(rows.risk_score) == pytest.approx(list(rows.exact), abs=1e-12)
    assert (rows.arm == "canary").mean() == pytest.approx(0.1, abs=0.04)


def test_publish_overwrites_only_matching_model_version(spark, models, tmp_path):
    orders, (first, second) = order_table(spark), (
        models[0].with_metadata(version=name) for name in ("1.10", "")
    )
    publish_order_scores(orders, first, str(tmp_path))
    publish_order_scores(orders, second, str(tmp_path))
    published = publish_order_scores(orders.where("order_id > 1"), first, str(tmp_path))
    assert sorted((row.model_version, row.order_id) for row in published.collect()) == [
        ("", 1),
        ("", 2),
        ("1.10", 2),
    ]
    reasons = (
        spark.read.parquet(f"{tmp_path}/quarantine")
        .select("order_id", "errors.error_type")
        .collect()
    )
    assert reasons == [(3, ["greater_than_equal"])] * 2


def test_rerun_with_valid_orders_clears_quarantine(spark, models, tmp_path):
    model = models[0].with_metadata(version="1.0/β 50%+x")
    for orders in (order_table(spark), order_table(spark).where("order_qty > 0")):
        published = publish_order_scores(orders, model, str(tmp_path))
    assert [row.model_version for row in published.collect()] == [model.version] * 2
    assert spark.read.parquet(f"{tmp_path}/quarantine").isEmpty()


def test_invalid_predictions_are_not_published(spark, models, tmp_path):
    published = publish_order_scores(
        order_table(spark), models[0], str(tmp_path)
    ).collect()
    with pytest.raises(Exception, match="bad_score"):
        publish_order_scores(
            order_table(spark),
            replace(models[0], base_margin=float("nan")),
            str(tmp_path),
        )
    assert sorted(spark.read.parquet(f"{tmp_path}/predictions").collect()) == sorted(
        published
    )


def test_missing_feature_raises_before_writing(spark, models, tmp_path):
    with pytest.raises(MissingFeaturesError, match=r"\['lead_time_days'\].*order_qty"):
        publish_order_scores(
            order_table(spark).drop("lead_time_days"), models[0], str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_load_request_files_is_idempotent(spark, tmp_path):
    write_request_files(
        make_table(spark, "scoring_requests", REQUESTS), f"{tmp_path}/files"
    )
    for _ in range(2):
        accepted = load_request_files(spark, f"{tmp_path}/files", str(tmp_path))
    assert (
        collect_sorted_ids(accepted),
        collect_sorted_ids(ScoringOutputs(spark, str(tmp_path)).quarantine),
    ) == ([1, 2], [3])


def test_order_risk_upsert_ignores_stale_duplicate_and_rejected_requests(
    spark, models, tmp_path
):
    table = OrderRiskTable(spark, str(tmp_path))
    newer = [
        request(1, HIGH_RISK_ORDER, seconds=60, order_id=5),
        request(2, {}, seconds=90, order_id=5),
    ]
    for batch in (
        newer,
        [request(3, LOW_RISK_ORDER, order_id=5), request(4, order_id=6)],
        newer,
    ):
        table.load_requests(make_table(spark, "scoring_requests", batch), models[0])
    assert sorted(
        table.read().select("order_id", "source_id", "delay_risk").collect()
    ) == [(5, 1, 1), (6, 4, 0)]
    assert collect_sorted_ids(table.outputs.quarantine) == [2]


def test_merge_keeps_existing_event_when_duplicate_has_different_date(spark, tmp_path):
    # The log lines, including the truncated one, are synthetic test data.
    text = json.dumps(
        {
            "timestamp": "2025-01-02T03:04:05Z",
            "level": "INFO",
            "logger": "app.main",
            "message": "resent",
        }
    )
    lines = [
        {"event_id": i, "collected_at": NOON, "raw_line": line}
        for i, line in enumerate([text, text, text[:20]])
    ]
    store = AuditStore(spark, str(tmp_path))
    store.add_events(
        make_table(
            spark,
            "audit_events",
            [{"event_id": 0, "logged_at": NOON, "message": "stored"}],
        )
    )
    for _ in range(2):
        merge_log_lines(make_table(spark, "log_lines", lines * 2), store)
    assert sorted(store.events.read().select("event_id", "message").collect()) == [
        (0, "stored"),
        (1, "resent"),
    ]
    assert store.quarantine.read().select("event_id", "raw_line").collect() == [
        (2, text[:20])
    ]


def test_rescoring_writes_corrected_predictions(spark, small_dir, models, tmp_path):
    rescored = (
        rollback_rescore(spark, small_dir, str(tmp_path))
        .where("new_score is not null")
        .collect()
    )
    stored = (
        spark.read.parquet(f"{tmp_path}/corrections")
        .select("order_id", "risk_score", "model_version")
        .collect()
    )
    assert (
        sorted(stored)
        == sorted((row.order_id, row.new_score, models[0].version) for row in rescored)
        != []
    )
