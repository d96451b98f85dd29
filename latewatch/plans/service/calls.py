"""Serve scoring requests and health checks in a single run, with a shared audit log."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.functions import utc
from latewatch.operators.audit import HEALTH_ENDPOINT, HEALTH_SCHEMA
from latewatch.operators.deployments import HEALTHY, environment
from latewatch.operators.ordered import running
from latewatch.plans.scoring.jobs import run_scoring
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables


def extract_health_checks(calls: DataFrame) -> DataFrame:
    """Return deduplicated health checks, generating a `request_id` where it is null. Empty strings are preserved."""
    checks = (
        calls.filter(F.col("endpoint") == HEALTH_ENDPOINT)
        .select("call_id", "request_id", "started_at")
        .distinct()
    )
    call_hash = F.lower(F.hex(F.xxhash64("call_id", "started_at")))
    generated_id = F.concat_ws(
        "-", F.lit("check"), F.col("call_id").cast("string"), call_hash
    )
    return checks.withColumn("request_id", F.coalesce("request_id", generated_id))


def _get_prediction_times(predictions: OutputTable, checks: DataFrame) -> DataFrame:
    """Return distinct prediction timestamps from the checks' date range and the latest partition before it."""
    min_day, max_day = checks.agg(
        F.min(utc.day("started_at")), F.max(utc.day("started_at"))
    ).first()
    stored_days = predictions.days() if min_day else []
    days = [day for day in stored_days if day < min_day][-1:] + [
        day for day in stored_days if min_day <= day <= max_day
    ]
    return predictions.read(days).select("received_at").distinct()


def answer_health_checks(
    checks: DataFrame, predictions: OutputTable, model: Classifier
) -> DataFrame:
    """Build a response for each health check with the latest stored prediction time at or before it, if any.

    Checks and predictions are unioned into one timeline and scanned in chunks, which avoids a range join. All checks
    are answered by the same scan, so its duration is reported as their `latency_ms`.
    """
    start_time = time.perf_counter()
    prediction_times = _get_prediction_times(predictions, checks).withColumn(
        "started_at", F.col("received_at")
    )
    # Predictions have a null call_id, so they sort before checks with the same timestamp.
    timeline = checks.unionByName(prediction_times, allowMissingColumns=True)
    filled = running(
        timeline,
        [],
        ["started_at", "call_id"],
        latest={"last_prediction_at": F.col("received_at")},
    )
    responses = materialize(filled.filter(F.isnull("received_at")).drop("received_at"))
    latency_ms = 1_000 * (time.perf_counter() - start_time)
    fields = {
        "status": HEALTHY,
        "model_version": model.version,
        "environment": environment(),
        "latency_ms": latency_ms,
    }
    return responses.withColumns({name: F.lit(value) for name, value in fields.items()})


def serve_calls(
    requests: DataFrame,
    calls: DataFrame,
    model: Classifier,
    output_dir: str,
    record_schema: Record = ORDER_SCHEMA,
) -> ScoringOutputs:
    """Serve and audit the scoring requests, then the health checks in the gateway's `calls`, each as of its timestamp.

    Only delivered predictions, including those from earlier runs, advance `last_prediction_at`. All latencies are
    measured in this run. Reruns are idempotent.
    """
    outputs = run_scoring(requests.drop("latency_ms"), model, output_dir, record_schema)
    outputs.write_health_answers(
        answer_health_checks(extract_health_checks(calls), outputs.predictions, model)
    )
    return outputs


@job
def serve_and_audit_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests and health checks, and return the audit events joined to the health check responses."""
    tables = Tables(spark, data_dir)
    outputs = serve_calls(
        tables.requests,
        tables.calls,
        tables.model(),
        create_scratch_dir(spark, "calls"),
    )
    events = outputs.audit_log.read().select(
        "input_schema",
        F.coalesce("intake_id", "call_id").alias("source_id"),
        F.col("timestamp").alias("logged_at"),
        "request_id",
        "message",
        "model_version",
        "prediction.risk_score",
        "latency_ms",
        "prediction.status",
    )
    join_keys = F.lit(HEALTH_SCHEMA).alias("input_schema"), F.col("call_id").alias(
        "source_id"
    )
    responses = outputs.health_answers.read().select(
        *join_keys, "environment", "last_prediction_at"
    )
    return events.join(responses, ["input_schema", "source_id"], "left")
