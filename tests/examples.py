"""Factories for the synthetic rows used in tests with hand-computed expected results."""

import math
from datetime import date, timedelta

from tests.support import LOW_RISK_ORDER, NOON, stump

TICK, MINUTE, DAY = 0.000001, 60, 86_400
MIDNIGHT = DAY / 2
TODAY = date(2025, 3, 10)
TOMORROW = date(2025, 3, 11)


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def event(event_id, seconds=0, request_id="a", score=0.25, **fields):
    response = {
        "request_id": request_id,
        "prediction": {"delay_risk": int(score >= 0.5), "risk_score": score},
    }
    defaults = {
        "revision": "r",
        "instance_id": "i",
        "model_version": "1",
        "input_schema": "PredictRequest",
    }
    return (
        {"event_id": event_id, "logged_at": at(seconds)} | response | defaults | fields
    )


def call(call_id, seconds=0, request_id="a", **fields):
    defaults = {"revision": "r", "endpoint": "/predict", "http_status": 200}
    return (
        {"call_id": call_id, "started_at": at(seconds), "request_id": request_id}
        | defaults
        | fields
    )


def dispute(dispute_id, seconds=0, request_id=None, order_id=None):
    return {
        "dispute_id": dispute_id,
        "opened_at": at(seconds),
        "request_id": request_id,
        "order_id": order_id,
    }


def order(order_id, features=LOW_RISK_ORDER, **fields):
    return {"order_id": order_id, **features, **fields}


def revision(name, path=None, override=None):
    return {
        "revision": name,
        "commit_sha": f"sha-{name}",
        "artifact_path": path,
        "version_override": override,
    }


def change(seconds, stable, canary=None):
    return {
        "effective_at": at(seconds),
        "stable_revision": stable,
        "canary_revision": canary,
        "canary_percent": 10,
    }


def scoring(low_risk_score, high_risk_score, version="stump"):
    return stump(
        *(math.log(score / (1 - score)) for score in (low_risk_score, high_risk_score)),
        version,
    )


def stored(**models):
    return [
        {"artifact_path": f"model/{name}", **model.to_record()}
        for name, model in models.items()
    ]
