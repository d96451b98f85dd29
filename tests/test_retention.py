"""Tests for archiving old audit events: idempotency, crash recovery and preserving recent partitions."""

from datetime import timedelta

import pytest

from latewatch.plans.audit.retention import apply_retention
from latewatch.sources.outputs import AuditStore
from latewatch.sources.sinks import OutputTable
from tests.support import NOON, crash_after, make_table

AGES_AND_IDS = [(0, "new"), (50, "disputed"), (50, "other"), (60, "other")]


@pytest.fixture
def store(spark, tmp_path):
    events = [
        {
            "event_id": i,
            "logged_at": NOON - timedelta(days=age),
            "request_id": request_id,
            "prediction": {"status": "ok"},
        }
        for i, (age, request_id) in enumerate(AGES_AND_IDS)
    ]
    store = AuditStore(spark, str(tmp_path))
    store.add_events(make_table(spark, "audit_events", events))
    return store


def make_quoted_ids(spark, *request_ids):
    return spark.createDataFrame(
        [(request_id, True) for request_id in request_ids],
        "request_id string, is_quoted boolean",
    )


def collect_sorted_rows(table):
    return sorted(table.read().collect())


def test_retention_preserves_recent_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    before = collect_sorted_rows(store.events)
    recent_files = set(tmp_path.glob("events/log_date=2025-03-10/*"))
    apply_retention(store, make_quoted_ids(spark, "disputed"))
    files = set(tmp_path.rglob("*"))
    apply_retention(store, make_quoted_ids(spark, "disputed"))
    assert recent_files < files == set(tmp_path.rglob("*"))
    assert (collect_sorted_rows(store.events), collect_sorted_rows(store.archive)) == (
        before[:2],
        before[2:],
    )

    apply_retention(store, make_quoted_ids(spark))
    assert (collect_sorted_rows(store.events), collect_sorted_rows(store.archive)) == (
        before[:1],
        before[1:],
    )


@pytest.mark.parametrize("step", ["add", "replace_partitions"])
def test_rerun_after_crash_does_not_lose_or_duplicate_events(
    spark, store, monkeypatch, step
):
    before = collect_sorted_rows(store.events)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crashed"):
        crash_after(patch, OutputTable, step)
        apply_retention(store, make_quoted_ids(spark, "disputed"))
    apply_retention(store, make_quoted_ids(spark, "disputed"))
    assert (collect_sorted_rows(store.events), collect_sorted_rows(store.archive)) == (
        before[:2],
        before[2:],
    )


def test_restores_partition_lost_during_overwrite(spark, store, tmp_path):
    before = collect_sorted_rows(store.events)
    apply_retention(store, make_quoted_ids(spark, "disputed"))
    (tmp_path / "events/log_date=2025-01-19").rename(
        tmp_path / "events/_never_committed"
    )
    apply_retention(store, make_quoted_ids(spark, "disputed"))
    assert collect_sorted_rows(store.events) == before[:2]
