"""End-to-end tests for the CLI, from training to health reporting."""

import json

import pytest

from latewatch.catalog import get_registered_jobs
from latewatch.cli import main
from latewatch.sources.model_store import load_model, save_model
from latewatch.sources.outputs import AuditStore, ScoringOutputs
from latewatch.sources.request_files import write_request_files
from latewatch.sources.tables import table_path
from latewatch.streaming.monitors import rejection_table
from latewatch.streaming.risk_flips import read_alerts
from tests.examples import DAY, call, event
from tests.support import (
    LOW_RISK_ORDER,
    HIGH_RISK_ORDER,
    request,
    stump,
    make_table,
    write_tables,
)


@pytest.fixture
def latewatch(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_train_score_and_report(spark, latewatch, tmp_path, monkeypatch, capsys):
    monkeypatch.setenv("MODEL_PATH", f"{tmp_path}/model")
    requests = make_table(
        spark,
        "scoring_requests",
        [request(1, LOW_RISK_ORDER), request(2, HIGH_RISK_ORDER), request(3, {})],
    )
    write_request_files(requests, f"{tmp_path}/in")

    assert latewatch("train-synthetic", "--rows", 1_000, "--version", "3.1") == 0
    assert (
        latewatch(
            "score",
            "--requests",
            tmp_path / "in",
            "--format",
            "json",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert latewatch("status", "--output", tmp_path / "out") == 0

    outcomes = (
        ScoringOutputs(spark, f"{tmp_path}/out")
        .outcomes()
        .select("intake_id", "delay_risk", "model_version")
    )
    assert sorted(outcomes.collect()) == [(1, 0, "3.1"), (2, 1, "3.1"), (3, None, None)]
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("auc", "healthy", "development"))


@pytest.mark.parametrize("command", ["score", "score-stream", "answer-stream"])
def test_scoring_fails_fast_when_model_is_missing(
    latewatch, small_dir, tmp_path, capsys, command
):
    args = [
        "--requests",
        table_path(small_dir, "scoring_requests"),
        "--model-path",
        tmp_path / "absent",
    ]
    assert latewatch(command, *args, "--output", tmp_path / "out") == 1
    assert f"{tmp_path}/absent" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_list_and_run_registered_jobs(spark, latewatch, small_dir, tmp_path, capsys):
    assert latewatch("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_registered_jobs()
    )
    assert (
        latewatch(
            "run",
            "service_status",
            "--data-dir",
            small_dir,
            "--save-to",
            tmp_path / "status",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/status").first().status == "healthy"


def test_score_stream_uses_restored_model_after_rollback(
    spark, latewatch, tmp_path, monkeypatch
):
    monkeypatch.setenv("MODEL_PATH", f"{tmp_path}/model")
    for version in "123":
        save_model(spark, stump(-1.0, 1.0, version), f"{tmp_path}/model")
    assert [latewatch("roll-back", "--to", version) for version in "229"] == [0, 0, 1]
    assert load_model(spark, f"{tmp_path}/model").version == "2"

    write_request_files(
        make_table(spark, "scoring_requests", [request(1), request(2, {})]),
        f"{tmp_path}/in",
    )
    path_args = ["--requests", tmp_path / "in", "--output", tmp_path / "out"]
    assert latewatch("score-stream", "--format", "json", *path_args) == 0
    outcomes = (
        ScoringOutputs(spark, f"{tmp_path}/out")
        .outcomes()
        .select("intake_id", "model_version")
    )
    assert sorted(outcomes.collect()) == [(1, "2"), (2, None)]


def test_serve_publishes_named_revision_or_reports_error(
    latewatch, small_dir, tmp_path, capsys
):
    revisions = [
        {"revision": "good"},
        {"revision": "lost", "artifact_path": "model/nowhere"},
    ]
    data_dir = write_tables(small_dir, tmp_path, service_revisions=revisions)
    args = ["--data-dir", data_dir, "--model-path", tmp_path / "model"]
    assert [
        latewatch("serve", "--revision", name, *args)
        for name in ("good", "good", "lost")
    ] == [0, 0, 1]
    captured = capsys.readouterr()
    assert captured.out.splitlines() == ["good: published", "good: unchanged"]
    assert "model/nowhere" in captured.err


def test_streaming_commands_process_available_input(
    spark, latewatch, models, tmp_path, monkeypatch, capsys
):
    requests = [
        request(1, LOW_RISK_ORDER, order_id=9),
        request(2, HIGH_RISK_ORDER, order_id=9),
    ]
    input_dir, current, candidate = (
        f"{tmp_path}/{name}" for name in ("scoring_requests", "current", "candidate")
    )
    make_table(spark, "scoring_requests", requests).write.parquet(input_dir)
    save_model(spark, models[0], current)
    save_model(spark, models[1], candidate)
    monkeypatch.setenv("MODEL_PATH", current)

    assert (
        latewatch(
            "watch", "risk-flips", "--inbox", tmp_path, "--output", tmp_path / "flips"
        )
        == 0
    )
    assert [
        row.direction for row in read_alerts(spark, f"{tmp_path}/flips").collect()
    ] == ["raised"]
    assert (
        latewatch(
            "roll-out",
            "--requests",
            input_dir,
            "--candidate-path",
            candidate,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert "too few requests" in capsys.readouterr().out


def test_random_ids_flag_deduplicates_with_per_id_state(spark, latewatch, tmp_path):
    ids = [-(2**62), 7, 2**61]
    make_table(
        spark, "scoring_requests", [request(i, {}) for i in ids * 2]
    ).write.parquet(f"{tmp_path}/scoring_requests")
    assert (
        latewatch(
            "watch",
            "rejections",
            "--inbox",
            tmp_path,
            "--output",
            tmp_path / "out",
            "--random-ids",
        )
        == 0
    )
    assert {
        row.n_rejected
        for row in rejection_table(spark, f"{tmp_path}/out").read().collect()
    } == {3}
    operators = (
        spark.read.format("state-metadata").load(f"{tmp_path}/out/checkpoint").collect()
    )
    assert "dedupe" in {row.operatorName for row in operators}


def test_onboard_custom_schema_and_recover_quarantined_requests(
    spark, latewatch, tmp_path, capsys
):
    (tmp_path / "record.json").write_text(
        json.dumps([{"name": "km", "type": "double", "minimum": 0}])
    )
    orders = spark.range(200).selectExpr(
        "id AS order_id", "id AS vendor_id", "id AS km"
    )
    orders.selectExpr("*", "int(km + km % 7 * 20 > 160) AS label").write.parquet(
        f"{tmp_path}/orders"
    )
    requests = make_table(
        spark,
        "scoring_requests",
        [request(1, {"km": 5}), request(2, {"distance": 190, "unit": "km"})],
    )
    requests.write.parquet(f"{tmp_path}/requests")
    make_table(spark, "gateway_calls", [call(1, endpoint="/health")]).write.parquet(
        f"{tmp_path}/calls"
    )
    common_args = [
        "--record",
        tmp_path / "record.json",
        "--model-path",
        tmp_path / "model",
        "--output",
        tmp_path / "out",
    ]
    scoring_args = [*common_args, "--requests", tmp_path / "requests"]

    assert (
        latewatch(
            "onboard",
            *scoring_args,
            "--orders",
            tmp_path / "orders",
            "--classifier",
            "logistic",
        )
        == 0
    )
    assert latewatch("answer-calls", *scoring_args, "--calls", tmp_path / "calls") == 0
    assert latewatch("recover", *common_args, "--rename", "distance", "miles") == 1
    assert (
        latewatch(
            "recover", *common_args, "--rename", "distance", "km", "--drop", "unit"
        )
        == 0
    )
    assert "recovered 1 requests" in capsys.readouterr().out
    outputs = ScoringOutputs(spark, f"{tmp_path}/out")
    assert sorted(outputs.outcomes().select("intake_id", "delay_risk").collect()) == [
        (1, 0),
        (2, 1),
    ]
    assert outputs.audit_log.read().count() == 3


def test_compact_and_search_audit_table(spark, latewatch, tmp_path, capsys):
    store = AuditStore(spark, str(tmp_path))
    for events in (
        [event(1, 0, "wanted"), event(2, 2 * DAY, "wanted")],
        [event(3, 0, "other")],
    ):
        store.add_events(make_table(spark, "audit_events", events))
    assert latewatch("compact", "audit", "--output", tmp_path) == 0
    assert list(map(len, store.events.files_by_day().values())) == [1, 1]
    assert (
        latewatch(
            "find-events",
            "--request-id",
            "wanted",
            "--day",
            "2025-03-10",
            "--output",
            tmp_path,
        )
        == 0
    )
    assert capsys.readouterr().out.count("-RECORD") == 1
