"""Tests for the canary rollout policy and end-to-end releases. Handler latencies are synthetic."""

import math
from datetime import timedelta

import pytest

from latewatch.operators.canary import (
    PROMOTED,
    ROLLED_BACK,
    WATCHING,
    ArmHistograms,
    RolloutPolicy,
)
from latewatch.plans.release.trials import run_canary_trials
from latewatch.sources.model_store import load_model, save_model
from latewatch.sources.outputs import ScoringOutputs
from latewatch.streaming.rollout import (
    canary_batch_decisions,
    decision_table,
    start_rollout,
)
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

STABLE = stump(-2.0, 2.0, "stable")
TWIN = stump(-2.0, 2.0, "twin")


@pytest.mark.parametrize(
    ("canary", "slowdown", "state", "reason"),
    [
        (TWIN, 1.1, PROMOTED, "kept all limits"),
        (TWIN, 2.0, ROLLED_BACK, "too slow"),
        (FAULTY_MODEL, 1.0, ROLLED_BACK, "more errors"),
        (stump(1.0, 5.0, "shifted"), 1.0, ROLLED_BACK, "distributed differently"),
    ],
)
def test_rollout_promotes_or_rolls_back_based_on_canary_metrics(
    spark, tmp_path, canary, slowdown, state, reason
):
    requests = FileStreamSource(spark, tmp_path, "scoring_requests")
    latencies = FileStreamSource(spark, tmp_path, "request_handling")
    job_dir = f"{tmp_path}/job"
    serving_path = f"{tmp_path}/model"
    save_model(spark, STABLE, serving_path)
    bad_payloads = [request(-i, {}) for i in range(1, 3_000)]
    for ids in (range(4_000), range(4_000, 4_100)):
        requests.send(
            *(request(i, HIGH_RISK_ORDER if i % 2 else LOW_RISK_ORDER) for i in ids),
            *bad_payloads,
        )
        measurements = [
            {
                "intake_id": i,
                "stable_ms": 3.0 + i % 3,
                "canary_ms": slowdown * (3 + i % 3),
            }
            for i in ids
        ]
        latencies.send(
            *measurements,
            *measurements,
            {"intake_id": -1, "stable_ms": 1.0, "canary_ms": math.inf},
        )
        start_rollout(
            requests.stream, latencies.stream, STABLE, canary, serving_path, job_dir
        ).awaitTermination()

    expected_model, final_percent = (canary, 100) if state == PROMOTED else (STABLE, 0)
    first, second = sorted(decision_table(spark, job_dir).read().collect())
    assert [(row.canary_percent, row.state) for row in (first, second)] == [
        (10, state),
        (final_percent, state),
    ]
    assert reason in first.reason
    assert (
        first.n_stable + first.n_canary,
        first.n_timed,
        first.stable_error_rate,
    ) == (4_000, 4_000, 0)
    assert first.canary_error_rate == pytest.approx(
        0.5 * (canary is FAULTY_MODEL), rel=0.2
    )
    assert (first.stable_p50_ms, first.canary_p95_ms) == pytest.approx(
        (4, 5 * slowdown), rel=0.025
    )
    assert load_model(spark, serving_path) == expected_model

    predictions = ScoringOutputs(spark, job_dir).predictions.read().collect()
    assert sorted(
        row.intake_id for row in predictions if 0 <= row.risk_score <= 1
    ) == list(range(4_100))
    assert {row.model_version for row in predictions if row.intake_id >= 4_000} == {
        expected_model.version
    }


def test_counts_and_decisions_do_not_depend_on_partitioning(spark, medium_dir):
    def collect_decisions(n_partitions, max_partition_bytes):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        return sorted(canary_batch_decisions(session, medium_dir).collect())

    assert collect_decisions(2, "128m") == collect_decisions(5, "32k") != []


def test_canary_trials_use_requests_landed_in_each_release_window(spark):
    midnight = NOON - timedelta(hours=12)
    canaries = {0: TWIN, 3: TWIN, 4: FAULTY_MODEL, 9: TWIN}
    releases = {
        midnight + timedelta(days=day): model for day, model in canaries.items()
    }
    landing_days = {i: i % 6 - 1 for i in range(12_000)}
    requests = [
        request(i, HIGH_RISK_ORDER if i % 5 else LOW_RISK_ORDER, seconds=-(10**6))
        for i in landing_days
    ]
    handling_records = [
        {
            "intake_id": i,
            "landed_at": NOON + timedelta(day),
            "stable_ms": 3.0,
            "canary_ms": 9.0 if day == 3 else 3.0,
        }
        for i, day in landing_days.items()
    ]
    tables = make_table(spark, "scoring_requests", requests * 2), make_table(
        spark, "request_handling", handling_records * 2
    )
    trials = sorted(run_canary_trials(*tables, STABLE, releases).collect())
    assert [
        (row.last_day and row.last_day.day, row.n_timed, row.reason) for row in trials
    ] == [
        (11, 4_000, "the canary kept all limits"),
        (13, 2_000, "the canary is too slow"),
        (14, 2_000, "the canary has more errors"),
        (None, 0, "too few requests to decide"),
    ]


def make_evidence(n_canary=1_000, n_errors=0, n_high=0, n_timed=1_000, n_slow=0):
    counts = {
        ("stable", "score", 1): 9_000,
        ("canary", "score", 1): n_canary - n_errors - n_high,
        ("canary", "score", 9): n_high,
        ("canary", "score", -1): n_errors,
        ("stable", "latency", 32): n_timed,
        ("canary", "latency", 32): n_timed - n_slow,
        ("canary", "latency", 64): n_slow,
    }
    return ArmHistograms({key: count for key, count in counts.items() if count})


@pytest.mark.parametrize(
    ("change", "state"),
    [
        ({}, PROMOTED),
        ({"n_canary": 10, "n_errors": 10}, WATCHING),
        ({"n_canary": 40, "n_errors": 40}, ROLLED_BACK),
        ({"n_canary": 100}, WATCHING),
        ({"n_timed": 0}, WATCHING),
        ({"n_errors": 3}, WATCHING),
        ({"n_errors": 10}, ROLLED_BACK),
        ({"n_slow": 40}, PROMOTED),
        ({"n_slow": 60}, WATCHING),
        ({"n_slow": 100}, ROLLED_BACK),
        ({"n_high": 22}, WATCHING),
        ({"n_high": 100}, ROLLED_BACK),
    ],
)
def test_policy_waits_for_statistically_significant_evidence(change, state):
    assert RolloutPolicy().decide(make_evidence(**change))[0] == state


def test_policy_promotes_without_latency_data_when_timing_is_not_required():
    assert (
        RolloutPolicy().decide(make_evidence(n_timed=0), needs_timing=False)[0]
        == PROMOTED
    )
