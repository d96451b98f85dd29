"""Trace disputes and orders to the logged predictions and the models that produced them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions.basics import valid_duration_or_null
from latewatch.operators.audit import (
    is_logged_prediction,
    logged_predictions,
    map_requests_to_orders,
    traced_predictions,
)
from latewatch.operators.frames import explode_variants, latest_per_key
from latewatch.operators.joins import skew_aware_join, filter_by_keys
from latewatch.operators.ordered import running, find_consecutive_runs
from latewatch.sources.tables import Tables

_TRACED_FIELDS = ("event_id", "logged_at", "model_version", "risk_score")


def find_request_events(events: DataFrame, request_ids: DataFrame) -> DataFrame:
    """Return the deduplicated events whose `request_id` is in `request_ids`, with invalid values set to null."""
    valid_prediction = F.when(
        is_logged_prediction(),
        F.struct("prediction.delay_risk", "prediction.risk_score"),
    )
    details = events.select(
        "event_id",
        "request_id",
        "logged_at",
        "revision",
        "model_version",
        "input_schema",
        valid_prediction["delay_risk"].alias("delay_risk"),
        valid_prediction["risk_score"].alias("risk_score"),
        valid_duration_or_null("latency_ms").alias("latency_ms"),
    )
    return filter_by_keys(details, request_ids, "request_id").distinct()


@job
def audit_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the audit events for disputed request ids, with their model version, timestamp and prediction."""
    tables = Tables(spark, data_dir)
    return find_request_events(tables.events, tables.disputes)


def _explode_by_lookup_key(df: DataFrame) -> DataFrame:
    """Emit each row twice: once keyed only by `request_id` and once keyed only by `order_id`."""
    non_key_columns = [
        name for name in df.columns if name not in ("request_id", "order_id")
    ]
    by_request = {
        "by_request": True,
        "request_id": F.col("request_id"),
        "order_id": None,
    }
    by_order = {"by_request": False, "request_id": None, "order_id": F.col("order_id")}
    return explode_variants(df, non_key_columns, [by_request, by_order])


def _candidates(events: DataFrame, calls: DataFrame, disputes: DataFrame) -> DataFrame:
    """Return the predictions that could match a dispute, with one row per disputed request id or order id."""
    disputed_orders = disputes.select("order_id").distinct()
    order_requests = skew_aware_join(
        map_requests_to_orders(calls),
        disputed_orders,
        ["order_id"],
        "left_semi",
        profile=calls,
    )
    candidate_requests = (
        disputes.select("request_id", F.lit(True).alias("is_quoted"))
        .unionByName(order_requests, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(F.max("order_id").alias("order_id"), F.max("is_quoted").alias("is_quoted"))
    )
    predictions = skew_aware_join(
        logged_predictions(events), candidate_requests, ["request_id"]
    ).select(
        F.when(F.col("is_quoted"), F.col("request_id")).alias("request_id"),
        "order_id",
        F.col("logged_at").alias("at"),
        F.lit(False).alias("is_dispute"),
        F.col("event_id").alias("id"),
        F.struct(*_TRACED_FIELDS, "revision").alias("details"),
    )
    return _explode_by_lookup_key(predictions.distinct()).dropna(
        "all", subset=["request_id", "order_id"]
    )


def trace_disputes(
    disputes: DataFrame, events: DataFrame, calls: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Match each dispute to the latest preceding prediction by request id, falling back to order id.

    This as-of join unions disputes and predictions into one timeline per id, so a heavily reused id
    does not cause a join explosion. `n_candidates` shows when id reuse makes the match ambiguous.
    """
    dispute_rows = disputes.select(
        "request_id",
        "order_id",
        F.col("opened_at").alias("at"),
        F.lit(True).alias("is_dispute"),
        F.col("dispute_id").alias("id"),
    )
    timeline = running(
        _candidates(events, calls, disputes).unionByName(
            _explode_by_lookup_key(dispute_rows), allowMissingColumns=True
        ),
        keys=["request_id", "order_id", "by_request"],
        order=["at", "is_dispute", "id"],
        sums={"candidates": F.when(~F.col("is_dispute"), 1)},
        latest={"found": F.col("details")},
    )
    lookup_results = timeline.filter("is_dispute").select(
        F.col("id").alias("dispute_id"),
        F.col("found").isNotNull().alias("is_hit"),
        "by_request",
        F.col("candidates_before").alias("n_candidates"),
        "found",
    )
    matched_by = (
        F.when(~F.col("is_hit"), "none")
        .when(F.col("by_request"), "request_id")
        .otherwise("order_id")
    )
    return (
        latest_per_key(lookup_results, ["dispute_id"], ["is_hit", "by_request"])
        .select("dispute_id", matched_by.alias("matched_by"), "n_candidates", "found.*")
        .join(revisions, "revision", "left")
        .select(
            "dispute_id", "matched_by", "n_candidates", *_TRACED_FIELDS, "commit_sha"
        )
    )


@job
def dispute_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each dispute to its prediction, model version and deployed commit."""
    tables = Tables(spark, data_dir)
    return trace_disputes(
        tables.disputes, tables.events, tables.calls, tables.revisions
    )


def score_spans(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Build each order's validity intervals by model version and risk class, without gaps or overlaps."""
    predictions = traced_predictions(events, calls).drop("revision").distinct()
    return find_consecutive_runs(
        predictions,
        ["order_id"],
        ["logged_at", "event_id"],
        ["model_version", "delay_risk"],
    ).select(
        "order_id",
        F.col("run_no").cast("int").alias("span_no"),
        "first.model_version",
        "first.delay_risk",
        F.col("n_rows").alias("n_predictions"),
        F.col("last.risk_score").alias("last_score"),
        F.col("first.logged_at").alias("valid_from"),
        F.col("next.logged_at").alias("valid_to"),
    )


@job
def order_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each order's model version and risk class."""
    tables = Tables(spark, data_dir)
    return score_spans(tables.events, tables.calls)
