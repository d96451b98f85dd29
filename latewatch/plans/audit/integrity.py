"""Audit trail integrity checks: prediction validity, event completeness, request ID traceability and delivery delay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions import utc
from latewatch.operators.audit import (
    CALL_KEYS,
    CALL_TIMEOUT_MICROS,
    is_prediction_event,
    is_served_prediction,
)
from latewatch.operators.joins import with_match_in_window, time_spans
from latewatch.operators.quantiles import nearest_rank, rank_values
from latewatch.operators.requests import assign_request_ids
from latewatch.operators.scoring import broken_rules
from latewatch.sources.tables import Tables


def find_rule_violations(events: DataFrame) -> DataFrame:
    """Return one row per prediction event and violated response rule."""
    rule_name = F.explode(
        broken_rules(F.col("prediction"), F.col("model_version"))
    ).alias("rule_name")
    return (
        events.filter(is_prediction_event())
        .select("event_id", rule_name, "revision")
        .distinct()
    )


@job
def check_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered predictions that violate the response schema, with the rules they violate."""
    return find_rule_violations(Tables(spark, data_dir).events)


def _match_within_timeout(
    left: DataFrame, left_time: Column, right: DataFrame, right_time: Column
) -> DataFrame:
    spans = time_spans(right, CALL_KEYS, right_time, CALL_TIMEOUT_MICROS)
    return with_match_in_window(left, spans, CALL_KEYS, left_time, CALL_TIMEOUT_MICROS)


def reconcile(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Count served calls and prediction events per day and revision, and how many of each are unmatched.

    A call matches an event with the same request ID and revision that was logged within the call's timeout.
    """
    served = calls.filter(is_served_prediction())
    predictions = events.filter(is_prediction_event())
    started_micros = F.unix_micros("started_at")
    logged_micros = F.unix_micros("logged_at")
    checked_calls = _match_within_timeout(
        served, started_micros, predictions, logged_micros
    ).select(
        "call_id", utc.day("started_at").alias("log_date"), "revision", "is_matched"
    )
    # A call precedes its event, so negate the timestamps to reuse the forward-looking window match.
    checked_events = _match_within_timeout(
        predictions, -logged_micros, served, -started_micros
    ).select(
        "event_id", utc.day("logged_at").alias("log_date"), "revision", "is_matched"
    )
    is_call = F.col("call_id").isNotNull()
    is_unmatched = ~F.col("is_matched")
    return (
        checked_calls.unionByName(checked_events, allowMissingColumns=True)
        .distinct()
        .groupBy("log_date", "revision")
        .agg(
            F.count_if(is_call).alias("n_calls"),
            F.count_if(is_call & is_unmatched).alias("n_unaudited"),
            F.count_if(~is_call).alias("n_events"),
            F.count_if(~is_call & is_unmatched).alias("n_orphans"),
        )
    )


@job
def audit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report served predictions with no audit event, and events with no matching call, per day and revision."""
    tables = Tables(spark, data_dir)
    return reconcile(tables.calls, tables.events)


def find_reused_ids(calls: DataFrame) -> DataFrame:
    """Return one row per request ID used by multiple calls, marked 'collision' if they reference different orders."""
    n_orders = F.col("n_orders")
    return (
        calls.filter(F.col("request_id").isNotNull())
        .select(
            "call_id",
            "request_id",
            "started_at",
            "source_system",
            "order_id",
            "http_status",
        )
        .distinct()
        .groupBy("request_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("http_status") == 200).alias("n_served"),
            F.count_distinct("order_id").alias("n_orders"),
            F.count_distinct("source_system").alias("n_sources"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
        .filter(F.col("n_calls") > 1)
        .withColumn(
            "reuse_kind",
            F.when(n_orders > 1, "collision")
            .when(n_orders == 1, "retry")
            .otherwise("unknown"),
        )
    )


@job
def request_id_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request IDs used by multiple calls: harmless retries, or collisions that break tracing."""
    return find_reused_ids(Tables(spark, data_dir).calls)


def count_traceable_ids(requests: DataFrame) -> DataFrame:
    """Count the requests with a generated, empty or non-unique ID per source system."""
    id_counts = (
        assign_request_ids(requests)
        .select("intake_id", "request_id", "source_system", "id_generated")
        .distinct()
        .groupBy("request_id", "source_system", "id_generated")
        .count()
        .withColumn(
            "is_shared", F.sum("count").over(Window.partitionBy("request_id")) > 1
        )
    )
    conditions = {
        "n_requests": F.lit(True),
        "n_generated": F.col("id_generated"),
        "n_empty": F.col("request_id") == "",
        "n_shared": F.col("is_shared"),
    }
    aggs = (
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return id_counts.groupBy("source_system").agg(*aggs)


@job
def assign_request_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the IDs that batch scoring will log identify each source system's requests."""
    return count_traceable_ids(Tables(spark, data_dir).requests)


def daily_delivery_delays(events: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from event logging to collection, and the duplicate deliveries, per day.

    This indicates when a day's reports can be considered final.
    """
    delay_seconds = (
        F.unix_micros("collected_at") - F.unix_micros("logged_at")
    ) / utc.MICROS_PER_SECOND
    deliveries = events.groupBy("event_id", "logged_at", "collected_at").count()
    count_aggs = {
        "n_copies": F.sum(F.col("count") - 1),
        "n_after_midnight": F.count_if(utc.day("collected_at") > F.col("log_date")),
    }
    return (
        rank_values(
            deliveries.withColumn("log_date", utc.day("logged_at")),
            ["log_date"],
            delay_seconds,
            count_aggs,
        )
        .groupBy("log_date")
        .agg(
            F.sum("n_rows").alias("n_events"),
            *(F.sum(name).alias(name) for name in count_aggs),
            *(
                nearest_rank(percentile).alias(f"p{percentile}_seconds")
                for percentile in (50, 99)
            ),
            F.max("value").alias("max_seconds"),
        )
    )


@job
def audit_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery delays and duplicate counts for audit events."""
    return daily_delivery_delays(Tables(spark, data_dir).events)
