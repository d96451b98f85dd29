"""Filters, aggregates and joins for the online service's audit events and the gateway's calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.utc import MICROS_PER_SECOND
from latewatch.operators.joins import skew_aware_join

# Endpoint paths and log field values used by the online service.
PREDICT_ENDPOINT = "/predict"
HEALTH_ENDPOINT = "/health"
AUDIT_LOGGER = "app.main"
PREDICTION_SCHEMA = "PredictRequest"
HEALTH_SCHEMA = "health"
PREDICTION_MESSAGE = "Prediction completed"
HEALTH_MESSAGE = "Health check completed"

CALL_TIMEOUT_MICROS = 30 * MICROS_PER_SECOND

# Join keys between a gateway call and the audit event it produced.
CALL_KEYS = ("request_id", "revision")


def is_prediction_event() -> Column:
    return F.col("input_schema") == PREDICTION_SCHEMA


def is_logged_prediction() -> Column:
    """Match prediction events with a valid score and class."""
    return (
        is_prediction_event()
        & F.col("prediction.risk_score").between(-0.0, 1.0)
        & F.col("prediction.delay_risk").isin(0, 1)
    )


def is_served_prediction() -> Column:
    """Match successful calls to the prediction endpoint."""
    return (F.col("endpoint") == PREDICT_ENDPOINT) & (F.col("http_status") == 200)


def is_error() -> Column:
    return F.col("http_status") >= 400


def prediction_activity_aggs() -> list[Column]:
    """Return `n_predictions` and `last_prediction_at` aggregates for deduplicated events, ignoring non-predictions."""
    return [
        F.count_if(is_prediction_event()).alias("n_predictions"),
        F.max(F.when(is_prediction_event(), F.col("logged_at"))).alias(
            "last_prediction_at"
        ),
    ]


def logged_predictions(events_df: DataFrame) -> DataFrame:
    """Select and flatten the valid prediction events. Does not deduplicate."""
    event_columns = ["event_id", "logged_at", "revision", "request_id", "model_version"]
    return events_df.filter(is_logged_prediction()).select(
        *event_columns, "prediction.delay_risk", "prediction.risk_score"
    )


def map_requests_to_orders(calls_df: DataFrame) -> DataFrame:
    """Map each `request_id` to its `order_id`, dropping request ids used for more than one order."""
    return (
        calls_df.dropna(subset=["request_id", "order_id"])
        .groupBy("request_id")
        .agg(F.min("order_id").alias("order_id"), F.max("order_id").alias("highest"))
        .filter(F.col("order_id") == F.col("highest"))
        .drop("highest")
    )


def traced_predictions(events_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Join logged predictions to their `order_id`, keeping only unambiguous matches. Does not deduplicate."""
    return skew_aware_join(
        logged_predictions(events_df), map_requests_to_orders(calls_df), ["request_id"]
    ).drop("request_id")
