"""Tests for report filtering, tie-breaking and grouping, on synthetic inputs with hand-computed results."""

import json
import math

from latewatch.features import FEATURE_NAMES
from latewatch.model import Model
from latewatch.tree import Node
from tests.examples import (
    DAY,
    MIDNIGHT,
    TICK,
    TODAY,
    TOMORROW,
    at,
    call,
    event,
    order,
    revision,
    scoring,
    stored,
)
from tests.support import LOW_RISK_ORDER, HIGH_RISK_ORDER, request

INVALID_ORDER = {**HIGH_RISK_ORDER, "days_until_due": -1.0}
CURRENT_MODELS = stored(current=scoring(0.2, 0.5))


def test_select_features_uses_candidate_feature_order_and_nulls_invalid_labels(expect):
    candidate = Model(0.0, 1.0).with_metadata(
        features=["inventory_buffer_days", "order_qty", "lead_time_days"]
    )
    expect(
        "select_features",
        [(1, (9.0, 40.0, 6.5), 0), (2, (0.5, 4800.0, 25.0), None)],
        order_history=[
            order(1, label=0),
            order(2, HIGH_RISK_ORDER, label=2),
            order(3, INVALID_ORDER, label=1),
        ],
        model_artifacts=stored(current=Model(0.0, 1.0), candidate=candidate),
    )


def test_vendor_risk_ranking_gives_ties_the_same_rank_and_skips_the_next(expect):
    by_vendor = {
        1: [HIGH_RISK_ORDER] * 2,
        2: [HIGH_RISK_ORDER, HIGH_RISK_ORDER, LOW_RISK_ORDER],
        3: [LOW_RISK_ORDER, INVALID_ORDER],
    }
    by_vendor |= {4: [INVALID_ORDER], None: [HIGH_RISK_ORDER] * 3}
    vendor_orders = [
        (vendor_id, features)
        for vendor_id, orders in by_vendor.items()
        for features in orders
    ]
    expect(
        "vendor_risk_ranking",
        [(1, 2, 2, 0.5, 1), (2, 3, 2, 0.4, 1), (3, 1, 0, 0.2, 3)],
        order_history=[
            order(i, features, vendor_id=vendor_id)
            for i, (vendor_id, features) in enumerate(vendor_orders)
        ],
        model_artifacts=CURRENT_MODELS,
    )


def test_top_risk_orders_returns_ten_open_orders_by_score_desc_then_id_asc(expect):
    orders = [order(i, vendor_id=1) for i in range(11)] + [
        order(20, HIGH_RISK_ORDER, vendor_id=1)
    ]
    expect(
        "top_risk_orders",
        [(1, 1, 20, 0.9, 2.0, 12), *((1, i + 2, i, 0.5, 20.0, 12) for i in range(9))],
        order_history=[
            *orders,
            order(21, HIGH_RISK_ORDER, vendor_id=1, closed_at=at(0)),
            order(22, HIGH_RISK_ORDER),
        ],
        model_artifacts=stored(current=scoring(0.5, 0.9)),
    )


# Three late orders (two high-risk) and five on-time orders (one high-risk).
OUTCOMES = (
    [(HIGH_RISK_ORDER, 1)] * 2
    + [(LOW_RISK_ORDER, 1), (HIGH_RISK_ORDER, 0)]
    + [(LOW_RISK_ORDER, 0)] * 4
)
LABELLED_ORDERS = [
    order(i, features, label=label, vendor_id=1)
    for i, (features, label) in enumerate(OUTCOMES)
]
TWO_THIRDS = round(2 / 3, 9)
AUC = round((2 * 4 + (2 * 1 + 1 * 4) / 2) / 15, 9)


def test_leaderboard_counts_auc_ties_as_half_and_excludes_unservable_models(expect):
    unservable_model = Model(0.0, 1.0).with_metadata(features=["freight"])
    expect(
        "model_leaderboard",
        [
            (
                "model/current",
                "stump",
                2,
                1,
                1,
                4,
                0.75,
                TWO_THIRDS,
                TWO_THIRDS,
                TWO_THIRDS,
                AUC,
            ),
            ("model/never", "unknown", 0, 0, 3, 5, 0.625, 0.0, 0.0, 0.0, 0.5),
        ],
        order_history=[
            *LABELLED_ORDERS,
            order(8, label=2),
            order(9, INVALID_ORDER, label=1),
        ],
        model_artifacts=CURRENT_MODELS
        + stored(never=Model(-1.0, 1.0), wide=unservable_model),
    )


def test_vendor_metrics_have_null_auc_for_single_class_and_include_null_vendor(expect):
    expect(
        "metrics_by_vendor",
        [
            (1, 8, 3, 0.75, TWO_THIRDS, TWO_THIRDS, TWO_THIRDS, AUC),
            (None, 2, 2, 0.5, 1.0, 0.5, TWO_THIRDS, None),
        ],
        order_history=[
            *LABELLED_ORDERS,
            order(8, label=1),
            order(9, HIGH_RISK_ORDER, label=1),
            order(10, vendor_id=2),
        ],
        model_artifacts=CURRENT_MODELS,
    )


def test_order_range_check_uses_inclusive_bounds_and_lists_every_violation(expect):
    boundary_values = {
        "order_qty": 1,
        "lead_time_days": -0.0,
        "historical_delay_rate": 1.0,
        "days_until_due": 1e300,
    }
    invalid_values = {
        "order_qty": 0,
        "lead_time_days": None,
        "historical_delay_rate": 1.001,
        "days_until_due": -math.inf,
    }
    expect(
        "order_range_check",
        [
            (2, "order_qty", "greater_than_equal", 0.0, 4),
            (2, "lead_time_days", "missing", None, 4),
            (2, "historical_delay_rate", "less_than_equal", 1.001, 4),
            (2, "days_until_due", "finite_number", None, 4),
        ],
        order_history=[
            order(1, LOW_RISK_ORDER | boundary_values),
            order(2, LOW_RISK_ORDER | invalid_values),
        ],
    )


def test_check_predictions_applies_consistency_rules_only_to_valid_fields(expect):
    valid_prediction = {
        "delay_risk": 1,
        "risk_score": 0.5,
        "confidence": 0.5 + 5e-10,
        "model_version": "1",
    }
    overrides_by_rule = {
        "class_mismatch": {"delay_risk": 0},
        "bad_class": {"delay_risk": 2},
        "bad_score": {"risk_score": math.nan},
        "bad_confidence": {"confidence": None},
        "confidence_mismatch": {"confidence": 0.5 + 2e-9},
        "no_version": {"model_version": None},
        "version_mismatch": {"model_version": ""},
    }
    events = [
        event(i, prediction=valid_prediction | override)
        for i, override in enumerate(overrides_by_rule.values())
    ]
    events += [
        event(7, prediction=None),
        event(8, prediction=valid_prediction),
        event(9, prediction=None, input_schema="health"),
    ]
    violations = [
        (i, rule, "r") for i, rule in enumerate([*overrides_by_rule, "no_prediction"])
    ]
    expect("check_predictions", violations, audit_events=events)


def test_null_feature_counts_as_present_and_missing_features_follow_model_order(expect):
    payloads = [
        '{"b": null, "a": 1}',
        '{"A": 1, "c": {"b": 1}}',
        "{}",
        '{"b": 1}',
        '{"b": 1',
        None,
    ]
    expect(
        "check_model_features",
        [
            ("model/wide", missing, "b, a", count)
            for missing, count in {"": 1, "b, a": 2, "a": 1}.items()
        ],
        scoring_requests=[
            request(i, payload=payload) for i, payload in enumerate(payloads)
        ],
        model_artifacts=stored(wide=Model(0.0, 1.0).with_metadata(features=["b", "a"])),
    )


def test_unknown_keys_are_counted_once_per_request_and_nested_keys_are_ignored(expect):
    duplicate_key_payload = (
        json.dumps(LOW_RISK_ORDER)[:-1] + ', "x": {"y": 1}, "\\u0078": 2, "": 3}'
    )
    expect(
        "unknown_field_census",
        [
            (None, "x", 2, 1, at(1), at(5)),
            (None, "", 1, 1, at(5), at(5)),
            ("erp", "X", 1, 0, at(0), at(0)),
        ],
        scoring_requests=[
            request(1, seconds=5, payload=duplicate_key_payload),
            request(2, {**INVALID_ORDER, "x": 1}, 1),
            request(3, {"X": 1}, source_system="erp"),
            request(4, payload='{"x": 1'),
        ],
    )


def test_rejection_is_resolved_only_by_later_valid_request_with_ties_broken_by_id(
    expect,
):
    expect(
        "unresolved_rejections",
        [(1, 2, at(10), 1, "erp", at(10)), (3, 1, at(0), 7, None, None)],
        scoring_requests=[
            request(2, {}, 0, order_id=1),
            request(3, seconds=10, order_id=1),
            request(4, {}, 10, order_id=1),
            request(1, {}, 20, order_id=1, source_system="erp"),
            request(5, {}, order_id=2),
            request(6, order_id=2),
            request(7, {}, order_id=3),
            request(8, {}),
        ],
    )


def test_outage_ends_at_next_successful_health_check_of_same_revision(expect):
    checks = [(1, 0, 503), (2, DAY, 500), (3, DAY, 200), (4, DAY, 404)]
    calls = [
        call(call_id, seconds, endpoint="/health", http_status=status)
        for call_id, seconds, status in checks
    ]
    unrelated_calls = [
        call(5, 9),
        call(6, 9, endpoint="/health", revision="s"),
        calls[0] | {"call_id": 7, "revision": None},
    ]
    expect(
        "health_outages",
        [
            ("r", 1, 2, at(0), at(DAY), at(DAY), True),
            ("r", 2, 1, at(DAY), at(DAY), None, False),
        ],
        gateway_calls=calls + unrelated_calls,
    )


def test_score_history_starts_new_span_for_recurring_version_and_distinguishes_null_from_empty(
    expect,
):
    history = [
        (0, 0.1, None),
        (1, 0.2, None),
        (1, 0.3, ""),
        (2, 0.4, None),
        (3, 0.5, None),
    ]
    events = [
        event(i, time, score=score, model_version=version)
        for i, (time, score, version) in enumerate(history)
    ]
    expect(
        "order_score_history",
        [
            (7, 1, None, 0, 2, 0.2, at(0), at(1)),
            (7, 2, "", 0, 1, 0.3, at(1), at(2)),
            (7, 3, None, 0, 1, 0.4, at(2), at(3)),
            (7, 4, None, 1, 1, 0.5, at(3), None),
        ],
        audit_events=[*events, event(9, request_id="shared")],
        gateway_calls=[
            call(1, order_id=7),
            call(2),
            *(call(i, 0, "shared", order_id=i) for i in (7, 8)),
        ],
    )


def test_risk_drivers_attribute_each_split_to_its_feature_and_break_ties_by_feature_order(
    expect,
):
    tree = {
        0: Node(1.0, 0, 1_000.0, 1, 2),
        1: Node(-9.0),
        2: Node(7.0, 3, 2.0, 3, 4),
        3: Node(5.0),
        4: Node(8.0),
    }
    attributions = [(3.0, 1), (0.0, 2), (0.0, 3), (-1.0, 6), (0.0, 4), (0.0, 5)]
    expect(
        "risk_drivers",
        [
            (2, name, HIGH_RISK_ORDER[name], *attribution)
            for name, attribution in zip(FEATURE_NAMES, attributions)
        ],
        order_history=[order(1), order(2, HIGH_RISK_ORDER), order(3, INVALID_ORDER)],
        model_artifacts=stored(current=Model(0.0, 0.5, (tree,))),
    )


def test_live_quality_uses_latest_prediction_before_order_closed(expect):
    labels = {1: 1, 2: 0, 3: 1, 4: 2}
    predictions = [
        (1, 0, 0.1),
        (1, 5, 0.2),
        (1, 5, 0.9),
        (1, 10, 0.1),
        (2, 0, 0.3),
        (3, 10 - TICK, 0.3),
        (4, 0, 0.9),
    ]
    expect(
        "live_quality_by_revision",
        [("r", 3, 2, TWO_THIRDS, 1.0, 0.5, TWO_THIRDS, 0.75)],
        order_history=[
            order(i, INVALID_ORDER, label=label, closed_at=at(10))
            for i, label in labels.items()
        ],
        gateway_calls=[call(i, 0, str(i), order_id=i) for i in labels],
        audit_events=[
            event(n, seconds, str(i), score)
            for n, (i, seconds, score) in enumerate(predictions)
        ],
    )


def test_parity_replay_uses_revision_model_and_ignores_differences_within_tolerance(
    expect,
):
    logged_scores = [
        ("r", 0.2 + 5e-10),
        ("r", 0.6),
        ("s", 0.2),
        ("lost", 0.2),
        ("unknown", 0.2),
    ]
    revisions = [
        revision("r"),
        revision("s", "model/other"),
        revision("lost", "model/nowhere"),
    ]
    expect(
        "runtime_parity_replay",
        [("r", 0, "tag", 2, 1, 1, 0.2, 0.4), ("s", 1, "tag", 1, 1, 1, 0.5, 0.5)],
        order_history=[order(1)],
        gateway_calls=[call(1, order_id=1)],
        audit_events=[
            event(i, score=score, revision=name)
            for i, (name, score) in enumerate(logged_scores)
        ],
        service_revisions=[row | {"runtime_tag": "tag"} for row in revisions],
        model_artifacts=CURRENT_MODELS + stored(other=scoring(0.7, 0.7)),
    )


def test_ingest_stream_keeps_only_audit_lines_and_assigns_utc_date(expect):
    base_line = {
        "timestamp": "2025-03-10T19:00:00-05:00",
        "level": "INFO",
        "logger": "app.main",
        "message": "",
    }
    lines = [
        base_line
        | {"request_id": "", "prediction": {"risk_score": 73}, "latency_ms": -1},
        base_line
        | {
            "timestamp": "2025-03-10T23:59:59.999999Z",
            "request_id": 7,
            "latency_ms": "4",
        },
        base_line | {"logger": "app.model"},
        base_line | {"timestamp": "2025-02-30T00:00:00Z"},
    ]
    expect(
        "audit_ingest_stream",
        [
            (0, TOMORROW, at(MIDNIGHT), "r", "", None, None, 73.0, -1.0),
            (1, TODAY, at(MIDNIGHT - TICK), "r", None, None, None, None, None),
        ],
        log_lines=[
            {
                "event_id": i,
                "collected_at": at(i * DAY),
                "revision": "r",
                "raw_line": json.dumps(line),
            }
            for i, line in enumerate(lines)
        ],
    )


def test_compaction_closes_date_partition_at_start_of_second_following_day(expect):
    times = [
        (0, 0),
        (1, 5 * DAY),
        (2, 9 * DAY),
        (MIDNIGHT, 0),
        (DAY, 9 * DAY),
        (MIDNIGHT + DAY, 0),
    ]
    events = [
        event(i, logged, "aA"[i % 2], collected_at=at(collected))
        for i, (logged, collected) in enumerate(times)
    ]
    expect(
        "audit_compaction",
        [
            (TODAY, 3, 2, at(9 * DAY), True, 1),
            (TOMORROW, 2, 2, at(9 * DAY), False, 2),
            (at(2 * DAY).date(), 1, 1, at(0), False, 1),
        ],
        audit_events=events,
    )
