"""Report tests on small synthetic inputs with hand-computed results. The rows exercise boundary conditions."""

import math
from datetime import date

from latewatch.model import Model
from latewatch.tree import Node
from tests.examples import (
    DAY,
    MIDNIGHT,
    MINUTE,
    TICK,
    TODAY,
    TOMORROW,
    at,
    call,
    change,
    dispute,
    event,
    order,
    revision,
    scoring,
    stored,
)
from tests.support import FAULTY_MODEL, NOON, HIGH_RISK_ORDER, request, stump


def test_audit_lookup_matches_ids_exactly_and_nulls_invalid_values(expect):
    expect(
        "audit_lookup",
        [
            (1, "a", NOON, "r", "1", "PredictRequest", 0, 0.25, 0.0),
            (2, "", NOON, "r", "1", "PredictRequest", None, None, None),
            (3, "a", NOON, "r", "1", "health", None, None, None),
        ],
        audit_events=[
            event(1, latency_ms=0.0),
            event(2, request_id="", score=25.0, latency_ms=-1.0),
            event(3, input_schema="health", latency_ms=math.nan),
            *(
                event(4 + i, request_id=other_id)
                for i, other_id in enumerate([None, "A", "a "])
            ),
        ],
        score_disputes=[
            dispute(1, request_id="a"),
            dispute(2, request_id="a"),
            dispute(3, request_id=""),
            dispute(4),
        ],
    )


def test_service_levels_interpolate_daily_percentiles_over_valid_latencies(expect):
    outcomes = [(399, 0.0), (400, 999.0), (422, 1_000.0), (499, -1.0), (500, math.inf)]
    expect(
        "service_levels",
        [
            (TODAY, "r", "/predict", 5, 1, 1, 0.8, 999.0, 999.9, 999.98, 1),
            (TOMORROW, None, "/health", 1, 0, 0, 0.0, None, None, None, 0),
        ],
        gateway_calls=[
            *(
                call(status, MIDNIGHT - TICK, http_status=status, total_ms=ms)
                for status, ms in outcomes
            ),
            call(1, MIDNIGHT, endpoint="/health", revision=None),
            call(2, endpoint="/predict/"),
        ],
    )


def test_score_distribution_baseline_is_most_used_version_with_ties_broken_by_name(
    expect,
):
    counts = {"": {0: 1, 9: 1}, "2": {1: 2}}

    def expected_row(version, score_bin):
        count = counts[version].get(score_bin, 0)
        baseline = counts[""].get(score_bin, 0)
        return (
            version,
            score_bin,
            count,
            count / 2,
            "",
            baseline / 2,
            (count - baseline) / 2,
        )

    scores = [
        ("2", 0.1),
        ("2", 0.19),
        ("2", math.nan),
        ("", 0.0999),
        ("", 1.0),
        (None, 0.5),
    ]
    events = [
        event(i, score=score, model_version=version)
        for i, (version, score) in enumerate(scores)
    ]
    expect(
        "score_distribution",
        [expected_row(version, i) for version in counts for i in range(10)],
        audit_events=events,
    )


def test_prediction_shift_treats_threshold_score_as_high_risk_and_ignores_small_shifts(
    expect,
):
    expect(
        "prediction_shift",
        [
            (0, 2, 0, 2, 0.2, 0.231, 0.031, 0.031),
            (1, 1, 1, 0, 0.5, 0.471, 0.029, 0.029),
        ],
        order_history=[
            order(1),
            order(2, order_qty=1_000),
            order(3, order_qty=1_001),
            order(4, order_qty=0),
        ],
        model_artifacts=stored(
            current=scoring(0.2, 0.5), candidate=scoring(0.231, 0.471)
        ),
    )


def test_model_version_honors_empty_override_and_is_null_for_missing_model(expect):
    logged_versions = [
        ("plain", "7", "i"),
        ("plain", "7 ", "i"),
        ("plain", "", "i"),
        ("plain", None, "j"),
        ("empty", "", "i"),
    ]
    expect(
        "resolve_model_version",
        [
            ("plain", "model/current", "ready", "7", 3, 2, 1),
            ("empty", "model/current", "ready", "", 1, 0, 0),
            ("needy", "model/needy", "missing_features", "unknown", 0, 0, 0),
            ("lost", "model/lost", "not_found", None, 1, 1, 1),
        ],
        model_artifacts=stored(
            current=stump(0, 0, "7"),
            needy=stump(0, 0, None).with_metadata(features=["weight"]),
        ),
        service_revisions=[
            revision("plain"),
            revision("empty", override=""),
            revision("needy", "model/needy"),
            revision("lost", "model/lost", "9"),
        ],
        audit_events=[
            event(i, revision=name, model_version=version, instance_id=instance)
            for i, (name, version, instance) in enumerate(
                [*logged_versions, ("lost", "9", "i")]
            )
        ],
    )


def test_dispute_trace_prefers_request_id_and_ignores_later_predictions(expect):
    expect(
        "dispute_trace",
        [
            (1, "request_id", 3, 3, at(5), "1", 0.3, "sha-r"),
            (2, "request_id", 1, 9, at(0), "1", 0.1, "sha-r"),
            (3, "order_id", 1, 4, at(-9), "1", 0.4, None),
            (4, "none", 0, None, None, None, None, None),
        ],
        audit_events=[
            event(9, 0, score=0.1),
            event(2, 5, score=0.2),
            event(3, 5, score=0.3),
            event(4, -9, "b", 0.4, revision="gone"),
            event(5, -9, "shared"),
            event(6, -9, None),
        ],
        gateway_calls=[
            call(1, 0, "b", order_id=7),
            call(2, 0, "shared", order_id=7),
            call(3, 0, "shared", order_id=8),
        ],
        score_disputes=[
            dispute(1, 5, "a", 7),
            dispute(2, 5 - TICK, "a"),
            dispute(3, -TICK, "a", 7),
            dispute(4, 9, None, 8),
        ],
        service_revisions=[revision("r")],
    )


def test_latency_breakdown_joins_event_to_latest_call_within_thirty_seconds(expect):
    expect(
        "latency_breakdown",
        [("r", True, 1, 5.0, 200.0, 195.0), ("r", False, 2, 15.0, 12.0, 1.5)],
        gateway_calls=[
            call(1, -30, total_ms=100.0),
            call(2, -30, total_ms=200.0),
            call(3, 0, "b", total_ms=12.0, http_status=500),
            call(4, 0, "c", total_ms=50.0),
            call(5, 1, "c", total_ms=-1.0),
            call(6, 0, None, total_ms=1.0),
        ],
        audit_events=[
            event(1, 0, latency_ms=5.0),
            event(2, TICK, latency_ms=5.0),
            event(3, 0, "b", latency_ms=10.0),
            event(4, 30, "b", latency_ms=20.0),
            event(5, 2, "c", latency_ms=1.0),
            event(6, 0, None, latency_ms=1.0),
        ],
    )


def test_audit_completeness_matches_within_thirty_seconds_across_midnight(expect):
    before_midnight = MIDNIGHT - 10
    expect(
        "audit_completeness",
        [
            (TODAY, "r", 5, 3, 3, 2),
            (TOMORROW, "r", 0, 0, 2, 1),
            (TODAY, None, 1, 1, 1, 1),
        ],
        gateway_calls=[
            *(
                call(i, before_midnight, request_id)
                for i, request_id in enumerate(["", "edge", "late", "early", None])
            ),
            call(8, revision=None),
            call(9, before_midnight + 1, "late", http_status=500),
        ],
        audit_events=[
            event(1, before_midnight, ""),
            event(2, before_midnight + 30, "edge"),
            event(3, before_midnight + 30 + TICK, "late"),
            event(4, before_midnight - TICK, "early"),
            event(5, before_midnight, None),
            event(6, revision=None),
        ],
    )


def test_canary_scorecard_uses_half_open_interval_between_traffic_changes(expect):
    health_check = {"endpoint": "/health", "revision": "c", "http_status": 503}
    expect(
        "canary_scorecard",
        [
            (NOON, "stable", "r", 0, None, None, 0, None, None),
            (NOON, "canary", "c", 2, 0.5, 19.5, 2, 0.375, 0.5),
        ],
        traffic_changes=[change(0, "r", "c"), change(100, "c")],
        gateway_calls=[
            call(1, 0, revision="c", http_status=399),
            call(2, 100 - TICK, revision="c", http_status=400),
            call(3, -TICK),
            call(4, 100, revision="c"),
            call(5, total_ms=10.0, **health_check),
            call(6, total_ms=20.0, **health_check),
        ],
        audit_events=[
            event(1, revision="c"),
            event(2, 9, score=0.5, revision="c"),
            event(3, 100, revision="c"),
        ],
    )


def test_score_drift_uses_seven_day_lookback_and_handles_tied_scores(expect):
    scores = {0: [0.2, 0.2, 0.4, 0.8], 7: [0.2, 0.6], 8: [0.2, 0.6], 16: [1.0]}
    expect(
        "daily_score_drift",
        [
            (TODAY, 4, 0.4, 0, None, None),
            (date(2025, 3, 17), 2, 0.4, 4, 0.4, 0.25),
            (date(2025, 3, 18), 2, 0.4, 2, 0.4, 0.0),
            (date(2025, 3, 26), 1, 1.0, 0, None, None),
        ],
        audit_events=[
            event(10 * day + i, day * DAY, score=score)
            for day in scores
            for i, score in enumerate(scores[day])
        ],
    )


def test_traffic_burst_is_not_split_by_gap_of_exactly_fifteen_minutes(expect):
    starts = [59, 60, 61, 61 + 15 * MINUTE, 61 + 30 * MINUTE + TICK]
    statuses = [429, 503, 500, 200, 200]
    expect(
        "traffic_bursts",
        [
            ("erp", at(59), at(starts[3]), 4, 2, 2),
            ("erp", at(starts[4]), at(starts[4]), 1, 0, 1),
            (None, NOON, NOON, 1, 0, 1),
        ],
        gateway_calls=[
            *(
                call(i, starts[i], source_system="erp", http_status=status)
                for i, status in enumerate(statuses)
            ),
            call(8),
            call(9, 25 * MINUTE, source_system="erp", endpoint="/health"),
        ],
    )


def test_instance_uptime_interval_includes_both_endpoints(expect):
    expect(
        "instance_uptime",
        [
            ("r", "i", at(0), at(10.5), 10.5, 1, at(0), 1),
            ("r", "j", at(10.5), at(10.5), 0.0, 0, None, 2),
            ("r", "k", at(10.5 + TICK), at(10.5 + TICK), 0.0, 1, at(10.5 + TICK), 1),
            ("s", "i", at(5), at(5), 0.0, 1, at(5), 1),
        ],
        audit_events=[
            event(1, 0),
            event(2, 10.5, input_schema="health"),
            event(3, 10.5, instance_id="j", input_schema=None),
            event(4, 10.5 + TICK, instance_id="k"),
            event(5, 5, revision="s"),
        ],
    )


def test_release_gate_fails_only_releases_with_invalid_predictions(expect):
    releases = [
        scoring(0.2, 0.8, "sound"),
        stump(0.0, math.nan, "faulty"),
        stump(math.nan, 0.0, None),
    ]
    expect(
        "release_gate",
        [
            (at(0), "sound", 1, 0, None, 3, 0.6, 3, 0.2, True),
            (at(1), "faulty", 1, 2, 2, 1, 0.5, 1, 0.5, False),
            (at(2), "unknown", 1, 1, 1, 2, 0.5, 2, None, False),
        ],
        model_releases=[
            {"released_at": at(i), **model.to_record()}
            for i, model in enumerate(releases)
        ],
        scoring_requests=[
            request(1),
            request(2, HIGH_RISK_ORDER),
            request(3, HIGH_RISK_ORDER),
            request(4, {}),
        ],
    )


def test_model_store_serves_last_accepted_revision(expect):
    requested_revisions = [
        ("lost", None),
        ("old", None),
        ("old", "new"),
        ("new", None),
        ("new", "needy"),
        ("old", None),
    ]
    expect(
        "rollback_to_version",
        [
            (at(0), "refused", None, None, None, 0, 0, None),
            (at(1), "published", "old", "sha-old", "1", 1, 1, 0.2),
            (at(2), "published", "new", "sha-new", "", 2, 0, None),
            (at(3), "unchanged", "new", "sha-new", "", 2, 0, None),
            (at(4), "refused", "new", "sha-new", "", 2, 1, 0.4),
            (at(5), "rolled_back", "old", "sha-old", "1", 2, 1, 0.2),
        ],
        traffic_changes=[
            change(i, *revisions) for i, revisions in enumerate(requested_revisions)
        ],
        service_revisions=[
            revision("old"),
            revision("new", "model/new", ""),
            revision("needy", "model/needy"),
            revision("lost", "x"),
        ],
        model_artifacts=stored(
            current=scoring(0.2, 0.8, "1"),
            new=scoring(0.4, 0.6),
            needy=FAULTY_MODEL.with_metadata(features=["weight"]),
        ),
        order_history=[
            order(9),
            *(
                order(i, ordered_at=at(seconds))
                for i, seconds in enumerate([-1, 0, 2 - TICK, 4, 99])
            ),
        ],
    )


def test_audit_retention_keeps_last_six_weeks_and_disputed_events(expect):
    cutoff = -42 * DAY - MIDNIGHT
    last_expired_day = date(2025, 1, 26)
    before_cutoff = cutoff - TICK
    expect(
        "audit_retention",
        [
            (1, TODAY, "table", "recent"),
            (2, date(2025, 1, 27), "table", "recent"),
            (3, last_expired_day, "table", "disputed_request"),
            (4, last_expired_day, "table", "disputed_order"),
            (5, last_expired_day, "archive", None),
            (6, date(2025, 1, 25), "archive", None),
        ],
        audit_events=[
            event(1, request_id=""),
            event(2, cutoff, "x"),
            event(3, before_cutoff, "", input_schema="health"),
            event(4, before_cutoff),
            event(5, before_cutoff, score=math.nan),
            event(6, before_cutoff - DAY, None),
        ],
        gateway_calls=[
            call(1, order_id=7),
            call(2, request_id="", order_id=7),
            call(3, request_id=None, order_id=7),
        ],
        score_disputes=[dispute(1, request_id=""), dispute(2, order_id=7)],
    )


def test_vendor_reliability_backfill_uses_only_other_orders_closed_strictly_earlier(
    expect,
):
    reliability_model = Model(
        0.0, 1.0, ({0: Node(0.0, 2, 0.5, 1, 2), 1: Node(0.0), 2: Node(-math.log(4))},)
    )
    expect(
        "vendor_reliability_backfill",
        [
            (1, 0, 0, None, None, None, None),
            (2, 0, 0, None, 0.2, None, None),
            (3, 2, 1, 0.5, 0.2, 0.5, True),
            (4, 1, 1, 1.0, 0.2, 0.2, False),
            (5, 0, 0, None, 0.2, None, None),
            (6, 0, 0, None, 0.2, None, None),
        ],
        model_artifacts=stored(current=reliability_model),
        order_history=[
            order(
                1, vendor_id=1, closed_at=at(0), label=0, vendor_reliability_score=2.0
            ),
            order(2, vendor_id=1, ordered_at=at(0), closed_at=at(5), label=1),
            order(3, vendor_id=1, ordered_at=at(9), closed_at=at(8), label=0),
            order(4, vendor_id=1, ordered_at=at(TICK), closed_at=at(1), label=2),
            order(5, closed_at=at(0), label=0),
            order(6, ordered_at=at(9)),
        ],
    )
