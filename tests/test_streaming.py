"""Tests for the streaming jobs: late data, duplicates, restarts and replayed micro-batches."""

import json
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from latewatch.sources.keyed_table import KeyedTable
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.sinks import OutputTable
from latewatch.streaming import replay
from latewatch.streaming.answers import response_table, start_answering
from latewatch.streaming.monitors import (
    rejection_table,
    start_rejection_monitor,
    start_status_monitor,
    status_table,
)
from latewatch.streaming.risk_flips import read_alerts, start_risk_flip_alerts
from latewatch.streaming.runtime import (
    STATE_SETTINGS,
    deduplicate_by_key,
    read_file_stream,
    start_job,
)
from latewatch.streaming.scoring import start_scoring
from latewatch.streaming.unaudited_calls import (
    read_unaudited_calls,
    start_unaudited_call_list,
)
from tests.support import (
    LOW_RISK_ORDER,
    FAULTY_MODEL,
    NOON,
    HIGH_RISK_ORDER,
    FileStreamSource,
    assert_matches_definition,
    crash_after,
    request,
)

SECONDS_PER_DAY = 86_400


def test_scoring_is_exactly_once_after_crash(spark, models, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    job_dir = f"{tmp_path}/job"
    source.send(request(1), request(2, {}))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, ScoringOutputs, "write_all")
        start_scoring(source.stream, models[0], job_dir).awaitTermination()
    source.send(request(1), request(2, {}), request(3, seconds=-400 * SECONDS_PER_DAY))
    start_scoring(source.stream, models[0], job_dir).awaitTermination()

    outputs = ScoringOutputs(spark, job_dir)
    predicted, logged, rejected = (
        sorted(table.read().select("intake_id", "request_id").collect())
        for table in (outputs.predictions, outputs.audit_log, outputs.quarantine)
    )
    assert predicted == logged
    assert (
        [row.intake_id for row in predicted],
        [row.intake_id for row in rejected],
    ) == ([1, 3], [2])
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    batch_sizes = []
    for intake_id in range(3):
        source.send(request(intake_id))
    rate_limited_stream = read_file_stream(
        spark, "scoring_requests", str(source.folder), batch_bytes=1
    )
    start_job(
        rate_limited_stream,
        lambda batch, _: batch_sizes.append(batch.count()),
        f"{tmp_path}/job",
    ).awaitTermination()
    assert batch_sizes == [1, 1, 1]


def test_each_request_gets_exactly_one_json_response_after_crash(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "scoring_requests", "json")
    job_dir = f"{tmp_path}/job"
    records = [
        request(1, request_id=""),
        request(2, HIGH_RISK_ORDER),
        request(3, {**LOW_RISK_ORDER, "order_qty": 0, "x": 1}),
    ]
    source.send(*records)
    start_time = time.perf_counter()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, ScoringOutputs, "write_audit_log")
        start_answering(source.stream, FAULTY_MODEL, job_dir).awaitTermination()
    source.send(*records, request(4, payload=None))
    start_answering(source.stream, FAULTY_MODEL, job_dir).awaitTermination()

    lines = (
        line
        for file in tmp_path.glob("job/answers/*/*.json")
        for line in file.read_text().splitlines()
    )
    served, failed, rejected, malformed = sorted(
        map(json.loads, lines), key=lambda response: response["intake_id"]
    )
    assert (served["http_status"], served["request_id"], served["delay_risk"]) == (
        200,
        "",
        0,
    )
    assert (failed["http_status"], failed.keys()) == (
        500,
        {"intake_id", "request_id", "http_status", "broken_rules"},
    )
    assert (
        rejected["http_status"],
        [error["field"] for error in rejected["detail"]],
    ) == (422, ["order_qty", "x"])
    assert [error["type"] for error in malformed["detail"]] == ["json_invalid"]
    (logged,) = ScoringOutputs(spark, job_dir).audit_lines().collect()
    assert logged.intake_id == 1 and 0 < logged.latency_ms < 1_000 * (
        time.perf_counter() - start_time
    )


def test_responses_and_audit_log_share_one_shuffle_that_splits_skewed_partitions(
    spark, tmp_path, monkeypatch
):
    shuffled_tables = []
    original_gathered = OutputTable._gathered
    monkeypatch.setattr(
        OutputTable,
        "_gathered",
        lambda table, df: shuffled_tables.append(table) or original_gathered(table, df),
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    source = FileStreamSource(session, tmp_path, "scoring_requests", "json")
    job_dir = f"{tmp_path}/job"
    same_day_ids = list(range(0, 200_000, 100))
    edge_cases = [
        request(None),
        request(-1, payload=None),
        request(-2, received_at=None),
        request(-3, HIGH_RISK_ORDER, SECONDS_PER_DAY),
    ]
    for records in (
        [*map(request, same_day_ids), *edge_cases, *edge_cases],
        edge_cases,
    ):
        source.send(*records)
        start_answering(source.stream, FAULTY_MODEL, job_dir).awaitTermination()

    responses = (
        response_table(spark, job_dir)
        .read()
        .select("intake_id", "http_status")
        .collect()
    )
    assert len(responses) == len(same_day_ids) + len(edge_cases)
    assert dict(responses) == {
        **dict.fromkeys([*same_day_ids, None, -2], 200),
        -1: 422,
        -3: 500,
    }
    logged_ids = [
        row.intake_id
        for row in ScoringOutputs(spark, job_dir).audit_log.read().collect()
    ]
    assert len(logged_ids) == len(same_day_ids) + 2 and set(logged_ids) == {
        *same_day_ids,
        None,
        -2,
    }
    assert shuffled_tables == []
    for partition_dir in (
        "answers/received_date=2025-03-10",
        "audit_log/log_date=2025-03-10",
    ):
        assert len(list(tmp_path.glob(f"job/{partition_dir}/part-*"))) > 1


def test_hot_key_duplicates_are_reduced_before_stateful_deduplication(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    counts = []
    source.send(*[request(1)] * 50_000, request(2))
    new_requests = deduplicate_by_key(source.stream, "intake_id")
    query = start_job(
        new_requests, lambda batch, _: counts.append(batch.count()), f"{tmp_path}/job"
    )
    query.awaitTermination()
    assert counts == [2]
    assert (
        query.lastProgress["stateOperators"][0]["customMetrics"][
            "numDroppedDuplicateRows"
        ]
        < 50
    )


def test_status_is_readable_after_each_batch_and_ignores_older_events(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "audit_events")
    job_dir = f"{tmp_path}/job"

    def send_and_get_last_event_ids(event_id, minutes, input_schema):
        logged_at = NOON + timedelta(minutes=minutes)
        source.send(
            {
                "event_id": event_id,
                "logged_at": logged_at,
                "model_version": "",
                "input_schema": input_schema,
            }
        )
        start_status_monitor(source.stream, job_dir).awaitTermination()
        return [
            row.last_event_id for row in status_table(spark, job_dir).read().collect()
        ]

    assert send_and_get_last_event_ids(1, 9, "health") == [None]
    assert send_and_get_last_event_ids(2, 5, "PredictRequest") == [2]
    assert send_and_get_last_event_ids(3, 1, "PredictRequest") == [2]


def test_rejection_monitor_counts_replayed_batch_once(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    job_dir = f"{tmp_path}/job"
    source.send(request(1, {}), request(2))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, KeyedTable, "upsert")
        start_rejection_monitor(source.stream, job_dir).awaitTermination()
    source.send(request(1, {}), request(3))
    start_rejection_monitor(source.stream, job_dir).awaitTermination()
    assert (
        rejection_table(spark, job_dir)
        .read()
        .select("n_requests", "n_rejected")
        .collect()
        == [(3, 1)] * 4
    )


def test_late_request_adds_and_retracts_alerts(spark, models, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    job_dir = f"{tmp_path}/job"

    def send_and_get_alerts(*records):
        source.send(*({**record, "order_id": 9} for record in records))
        start_risk_flip_alerts(source.stream, models[0], job_dir).awaitTermination()
        return sorted(
            read_alerts(spark, job_dir)
            .select("intake_id", "previous_intake_id", "direction")
            .collect()
        )

    assert send_and_get_alerts(
        request(1, LOW_RISK_ORDER, 10), request(2, HIGH_RISK_ORDER, 30)
    ) == [(2, 1, "raised")]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="crashed before the commit"
    ):
        crash_after(patch, KeyedTable, "upsert")
        send_and_get_alerts(
            request(3, HIGH_RISK_ORDER, 20), request(4, HIGH_RISK_ORDER, 0)
        )
    assert send_and_get_alerts(request(2, HIGH_RISK_ORDER, 30)) == [
        (1, 4, "cleared"),
        (3, 1, "raised"),
    ]


def test_call_is_unaudited_until_matched_regardless_of_arrival_order(spark, tmp_path):
    calls = FileStreamSource(spark, tmp_path, "gateway_calls")
    events = FileStreamSource(spark, tmp_path, "audit_events")
    job_dir = f"{tmp_path}/job"
    last_second_of_week = NOON - timedelta(hours=12, seconds=1)

    def make_call(call_id):
        fields = {
            "endpoint": "/predict",
            "http_status": 200,
            "started_at": last_second_of_week,
        }
        return {
            "call_id": call_id,
            "request_id": str(call_id),
            "revision": "r",
            **fields,
        }

    def make_event(call_id, seconds):
        logged_at = last_second_of_week + timedelta(seconds=seconds)
        return {
            "request_id": str(call_id),
            "revision": "r",
            "input_schema": "PredictRequest",
            "logged_at": logged_at,
        }

    def run_and_get_unaudited_ids():
        start_unaudited_call_list(
            calls.stream, events.stream, job_dir
        ).awaitTermination()
        return sorted(
            row.call_id for row in read_unaudited_calls(spark, job_dir).collect()
        )

    events.send(make_event(1, 0))
    assert run_and_get_unaudited_ids() == []
    calls.send(make_call(1), make_call(2), make_call(3))
    assert run_and_get_unaudited_ids() == [2, 3]
    events.send(make_event(2, 30), make_event(3, 30.000001))
    assert run_and_get_unaudited_ids() == [3]
    calls.send(make_call(2), make_call(3))
    assert run_and_get_unaudited_ids() == [3]


@pytest.fixture
def table_reads(monkeypatch):
    """Record the file count and row count of every subsequent `KeyedTable.read` call."""
    reads, original_read = [], KeyedTable.read

    def recording_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        reads.append((len(df.inputFiles()), df.count()))
        return df

    monkeypatch.setattr(KeyedTable, "read", recording_read)
    return reads


def test_in_order_requests_skip_history_and_late_request_reads_only_its_bucket(
    spark, models, tmp_path, table_reads
):
    source = FileStreamSource(spark, tmp_path, "scoring_requests")
    job_dir = f"{tmp_path}/job"
    for day, features in enumerate([LOW_RISK_ORDER, HIGH_RISK_ORDER, HIGH_RISK_ORDER]):
        source.send(
            *(
                request(100 * day + i, features, day * SECONDS_PER_DAY, order_id=i)
                for i in range(40)
            )
        )
        start_risk_flip_alerts(
            source.stream, models[0], job_dir, n_buckets=8
        ).awaitTermination()
    assert table_reads == []

    source.send(request(999, LOW_RISK_ORDER, SECONDS_PER_DAY + 1, order_id=7))
    start_risk_flip_alerts(
        source.stream, models[0], job_dir, n_buckets=8
    ).awaitTermination()
    ((n_files, n_rows),) = table_reads
    assert n_files == 3 and n_rows < 40
    assert sorted(row.intake_id for row in read_alerts(spark, job_dir).collect()) == [
        *range(100, 140),
        207,
        999,
    ]


def test_unaudited_call_reads_do_not_grow_with_history(spark, tmp_path, table_reads):
    calls = FileStreamSource(spark, tmp_path, "gateway_calls")
    events = FileStreamSource(spark, tmp_path, "audit_events")
    for day in range(3):
        noon = NOON + timedelta(days=day)
        call_fields = {
            "revision": "r",
            "endpoint": "/predict",
            "http_status": 200,
            "started_at": noon,
        }
        calls.send(
            *(
                {**call_fields, "call_id": 10 * day + i, "request_id": str(i)}
                for i in range(2)
            )
        )
        events.send(
            {
                "request_id": "0",
                "revision": "r",
                "input_schema": "PredictRequest",
                "logged_at": noon,
            }
        )
        start_unaudited_call_list(
            calls.stream, events.stream, f"{tmp_path}/job"
        ).awaitTermination()
    empty_pending_calls_read = (0, 0)
    single_event_spans_read = (1, 2)
    assert table_reads == [empty_pending_calls_read, single_event_spans_read] * 3
    assert sorted(
        row.call_id for row in read_unaudited_calls(spark, f"{tmp_path}/job").collect()
    ) == [1, 11, 21]


@pytest.mark.parametrize("name", ["risk_flip_stream", "unaudited_calls_stream"])
def test_result_is_independent_of_arrival_order(spark, awkward_dir, monkeypatch, name):
    def assign_random_delivery(rows, table):
        return F.floor(F.rand(seed=1) * replay.N_DELIVERIES)

    monkeypatch.setattr(replay, "delivery_by_time", assign_random_delivery)
    assert_matches_definition(spark, awkward_dir, name)
