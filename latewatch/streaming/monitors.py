"""Streaming aggregations. Each batch upserts only its changed rows into a table that can be read at any time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.functions.basics import valid_duration_or_null
from latewatch.operators.audit import PREDICT_ENDPOINT, is_error, is_prediction_event
from latewatch.operators.requests import rejection_aggs, validate_requests
from latewatch.sources.keyed_table import KeyedTable
from latewatch.streaming.replay import replay
from latewatch.streaming.runtime import start_job
from latewatch.streaming.serial_ids import deduplicate_stream

_QUANTILE_ACCURACY = 1_000


def status_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "model_version string, last_prediction_at timestamp, last_event_id bigint, last_seen_at timestamp"
    return KeyedTable(spark, f"{folder}/status", schema, ["model_version"])


def start_status_monitor(
    events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each model version's latest prediction into `status_table`.

    No deduplication is needed, because duplicates don't affect a maximum.
    """
    last_prediction = F.max(
        F.when(is_prediction_event(), F.struct("logged_at", "event_id"))
    )
    status = (
        events.filter(F.col("model_version").isNotNull())
        .groupBy("model_version")
        .agg(
            last_prediction["logged_at"].alias("last_prediction_at"),
            last_prediction["event_id"].alias("last_event_id"),
            F.max("logged_at").alias("last_seen_at"),
        )
    )
    return start_job(
        status,
        status_table(events.sparkSession, folder).upsert,
        folder,
        every,
        "update",
    )


@job
def service_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all audit events and return each model version's latest prediction and last-seen time."""
    return status_table(
        spark, replay(spark, data_dir, ["audit_events"], start_status_monitor)
    ).read()


def service_level_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = """
        hour_start timestamp, revision string, n_calls bigint, n_errors bigint, error_rate double,
        p50_ms double, p95_ms double"""
    return KeyedTable(
        spark, f"{folder}/service_levels", schema, ["hour_start", "revision"]
    )


def start_service_level_monitor(
    calls: DataFrame, folder: str, every: str | None = None, serial_ids: bool = True
) -> StreamingQuery:
    """Upsert each revision's hourly calls, errors and approximate latency percentiles into `service_level_table`."""
    scoring_calls = calls.filter(F.col("endpoint") == PREDICT_ENDPOINT).select(
        "call_id",
        "started_at",
        "revision",
        is_error().alias("is_error"),
        valid_duration_or_null("total_ms").alias("ms"),
    )
    hourly_metrics = (
        deduplicate_stream(scoring_calls, "call_id", serial_ids)
        .groupBy(F.window("started_at", "1 hour"), "revision")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if("is_error").alias("n_errors"),
            F.percentile_approx("ms", [0.5, 0.95], _QUANTILE_ACCURACY).alias(
                "percentiles"
            ),
        )
        .withColumns(
            {
                "hour_start": F.col("window.start"),
                "error_rate": F.col("n_errors") / F.col("n_calls"),
                "p50_ms": F.get("percentiles", 0),
                "p95_ms": F.get("percentiles", 1),
            }
        )
    )
    return start_job(
        hourly_metrics,
        service_level_table(calls.sparkSession, folder).upsert,
        folder,
        every,
        "update",
    )


@job
def service_levels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all gateway calls and return each revision's hourly service-level metrics."""
    return service_level_table(
        spark, replay(spark, data_dir, ["gateway_calls"], start_service_level_monitor)
    ).read()


def rejection_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = """
        window_start timestamp, source_system string, n_requests bigint, n_rejected bigint, rejection_rate double,
        example_intake_id bigint"""
    return KeyedTable(
        spark, f"{folder}/rejections", schema, ["window_start", "source_system"]
    )


def start_rejection_monitor(
    requests: DataFrame, folder: str, every: str | None = None, serial_ids: bool = True
) -> StreamingQuery:
    """Upsert each source system's one-hour sliding windows that contain rejected requests into `rejection_table`."""
    validated = validate_requests(requests).select(
        "intake_id", "received_at", "source_system", "is_valid"
    )
    rejection_rates = (
        deduplicate_stream(validated, "intake_id", serial_ids)
        .groupBy(F.window("received_at", "1 hour", "15 minutes"), "source_system")
        .agg(
            *rejection_aggs(),
            F.min(F.when(~F.col("is_valid"), F.col("intake_id"))).alias(
                "example_intake_id"
            ),
        )
        .filter(F.col("n_rejected") > 0)
        .withColumn("window_start", F.col("window.start"))
    )
    return start_job(
        rejection_rates,
        rejection_table(requests.sparkSession, folder).upsert,
        folder,
        every,
        "update",
    )


@job
def rejection_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and return each source system's rejection rate over a one-hour sliding window."""
    return rejection_table(
        spark, replay(spark, data_dir, ["scoring_requests"], start_rejection_monitor)
    ).read()
