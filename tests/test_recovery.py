"""Tests for replaying quarantined requests with payload key corrections. All invalid payloads are synthetic."""

import json

import pytest

from latewatch.features import KeyFixes, RecordError
from latewatch.plans.intake.recovery import KNOWN_FIXES, replay_quarantine
from latewatch.plans.scoring.jobs import run_scoring
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.sinks import OutputTable
from tests.support import (
    LOW_RISK_ORDER,
    FAULTY_MODEL,
    HIGH_RISK_ORDER,
    crash_after,
    request,
    make_table,
)

SECONDS_PER_DAY = 86_400


def renamed(order):
    return {
        key.replace("lead_time_days", "lead_time"): value
        for key, value in order.items()
    }


REQUESTS = [
    request(0),
    request(1, renamed(LOW_RISK_ORDER), request_id="mine"),
    request(
        2,
        {**LOW_RISK_ORDER, "currency": {"code": "EUR"}, "plant_code": None},
        SECONDS_PER_DAY,
    ),
    request(3, {**LOW_RISK_ORDER, "lead_time": 3}),
    request(
        4,
        payload=json.dumps({"Currency": 1, **renamed(LOW_RISK_ORDER)})[:-1]
        + ', "lead_time" : [ -1.0 ] }',
    ),
    request(5, payload="currency=EUR", seconds=2 * SECONDS_PER_DAY),
    request(6, renamed(HIGH_RISK_ORDER)),
]
EXPECTED_OUTCOMES = {
    0: "scored",
    1: "scored",
    2: "scored",
    3: "rejected",
    4: "rejected",
    5: "rejected",
    6: "withheld",
}


@pytest.fixture
def outputs(spark, tmp_path):
    return run_scoring(
        make_table(spark, "scoring_requests", REQUESTS), FAULTY_MODEL, str(tmp_path)
    )


def assert_recovered_outputs(outputs):
    assert sorted(outputs.outcomes().select("intake_id", "outcome").collect()) == list(
        EXPECTED_OUTCOMES.items()
    )
    assert sorted(row.intake_id for row in outputs.audit_log.read().collect()) == [
        0,
        1,
        2,
    ]


def test_replay_scores_corrected_requests_and_keeps_payload_and_remaining_errors_for_the_rest(
    outputs, tmp_path
):
    ids_before = sorted(outputs.outcomes().select("intake_id", "request_id").collect())
    files_before = list(outputs.quarantine.files_by_day().values())
    assert replay_quarantine(outputs, FAULTY_MODEL, KNOWN_FIXES) == 3
    assert_recovered_outputs(outputs)
    assert (
        sorted(outputs.outcomes().select("intake_id", "request_id").collect())
        == ids_before
    )
    assert list(outputs.quarantine.files_by_day().values())[2] == files_before[2]
    remaining = sorted(outputs.quarantine.read().collect())
    assert [row.payload for row in remaining] == [
        record["payload"] for record in REQUESTS[3:6]
    ]
    assert [
        [(error.field, error.type, error.input) for error in row.errors]
        for row in remaining
    ] == [
        [("lead_time", "extra_forbidden", "3")],
        [
            ("lead_time_days", "float_type", "[ -1.0 ]"),
            ("Currency", "extra_forbidden", "1"),
        ],
        [(None, "json_invalid", "currency=EUR")],
    ]

    written_paths = sorted(tmp_path.rglob("*"))
    assert replay_quarantine(outputs, FAULTY_MODEL, KNOWN_FIXES) == 0
    assert sorted(tmp_path.rglob("*")) == written_paths


@pytest.mark.parametrize(
    ("owner", "step"),
    [(ScoringOutputs, "write_predictions"), (OutputTable, "_write_merged")],
)
def test_interrupted_replay_can_be_retried(outputs, monkeypatch, owner, step):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crashed"):
        crash_after(patch, owner, step)
        replay_quarantine(outputs, FAULTY_MODEL, KNOWN_FIXES)
    replay_quarantine(outputs, FAULTY_MODEL, KNOWN_FIXES)
    assert_recovered_outputs(outputs)


@pytest.mark.parametrize(
    "fixes",
    [
        KeyFixes(dropped=("order_qty",)),
        KeyFixes((("qty", "quantity"),)),
        KeyFixes((("qty", "order_qty"),), ("qty",)),
    ],
)
def test_corrections_that_conflict_with_the_schema_or_each_other_are_rejected(
    spark, tmp_path, fixes
):
    with pytest.raises(RecordError):
        replay_quarantine(ScoringOutputs(spark, str(tmp_path)), FAULTY_MODEL, fixes)
