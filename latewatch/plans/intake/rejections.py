"""Report on rejected requests, their validation errors and their impact.

Payloads are parsed before deduplication, so only a few narrow columns of a large table are shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions import utc
from latewatch.operators.joins import skew_aware_join
from latewatch.operators.orders import find_invalid_orders
from latewatch.operators.requests import rejection_aggs, validate_requests
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import Tables


@job
def order_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature values in the order history that are missing, non-finite or out of range."""
    invalid_orders = find_invalid_orders(Tables(spark, data_dir).orders)
    return invalid_orders.select(
        "order_id", F.inline("errors"), F.size("errors").alias("n_order_errors")
    )


def count_rejections(requests: DataFrame) -> DataFrame:
    """Count requests and rejections per source and day. A request counts once in each of its error categories."""
    error_types = F.col("errors.type")
    structural_errors = {
        "n_malformed": "json_invalid",
        "n_missing_field": "missing",
        "n_unknown_field": "extra_forbidden",
    }
    error_flags = {
        name: F.array_contains(error_types, error_type)
        for name, error_type in structural_errors.items()
    }
    error_flags["n_bad_value"] = (
        F.array_size(
            F.array_except(error_types, F.lit(list(structural_errors.values())))
        )
        > 0
    )
    return (
        validate_requests(requests)
        .withColumns({"received_date": utc.day("received_at"), **error_flags})
        .select("intake_id", "source_system", "received_date", "is_valid", *error_flags)
        .distinct()
        .groupBy("source_system", "received_date")
        .agg(*rejection_aggs(), *(F.count_if(name).alias(name) for name in error_flags))
    )


@job
def rejection_rate_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily rejections per integration, broken down by error category."""
    return count_rejections(Tables(spark, data_dir).requests)


def summarize_errors(requests: DataFrame) -> DataFrame:
    """Count requests per source, field and error type. `n_sole_fault` counts those with no other error."""
    errors = (
        validate_requests(requests)
        .select(
            "intake_id",
            "source_system",
            "received_at",
            F.size("errors").alias("n_errors"),
            F.inline("errors"),
        )
        .drop("message", "input")
        .distinct()
    )
    return errors.groupBy(
        "source_system",
        F.col("field").alias("field_name"),
        F.col("type").alias("error_type"),
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("n_errors") == 1).alias("n_sole_fault"),
        F.min("received_at").alias("first_seen_at"),
        F.max("received_at").alias("last_seen_at"),
        F.max("intake_id").alias("example_intake_id"),
    )


@job
def field_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each integration's errors by field and type, with the number of requests each fix would recover."""
    return summarize_errors(Tables(spark, data_dir).requests)


def _fields_with_error_type(error_type: str) -> Column:
    return F.filter("errors", lambda error: error["type"] == error_type)["field"]


def count_missing_keys(requests: DataFrame) -> DataFrame:
    """Count requests per source and missing feature. `likely_alias` is the most frequent unknown key among them."""
    # Prepend a null key to every request so that its group holds the total request count.
    keys = F.array_prepend(
        _fields_with_error_type("extra_forbidden"), F.lit(None).cast("string")
    )
    counts = (
        validate_requests(requests)
        .select(
            "intake_id",
            "source_system",
            "errors",
            F.explode(_fields_with_error_type("missing")).alias("field_name"),
        )
        .select(
            "intake_id", "source_system", "field_name", F.explode(keys).alias("key")
        )
        .distinct()
        .groupBy("source_system", "field_name", "key")
        .count()
    )
    likely_alias = F.min(
        F.when(F.col("key").isNotNull(), F.struct(-F.col("count"), "key", "count"))
    )
    return counts.groupBy("source_system", "field_name").agg(
        F.max("count").alias("n_requests"),
        likely_alias["key"].alias("likely_alias"),
        F.coalesce(likely_alias["count"], F.lit(0)).alias("n_with_alias"),
    )


@job
def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required features each integration omits and the key it likely sends instead."""
    return count_missing_keys(Tables(spark, data_dir).requests)


def count_unknown_keys(requests: DataFrame) -> DataFrame:
    """Count requests per source and unknown key. `n_otherwise_valid` counts those rejected only for unknown keys."""
    only_unknown_keys = (
        F.array_size(F.array_remove("errors.type", "extra_forbidden")) == 0
    )
    return (
        validate_requests(requests)
        .withColumns(
            {"is_otherwise_valid": only_unknown_keys, "error": F.explode("errors")}
        )
        .filter(F.col("error.type") == "extra_forbidden")
        .withColumn("field_name", F.col("error.field"))
        .select(
            "intake_id",
            "source_system",
            "received_at",
            "is_otherwise_valid",
            "field_name",
        )
        .distinct()
        .groupBy("source_system", "field_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if("is_otherwise_valid").alias("n_otherwise_valid"),
            F.min("received_at").alias("first_seen_at"),
            F.max("received_at").alias("last_seen_at"),
        )
    )


@job
def unknown_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each integration's unknown keys, when they were seen and how many rejections they alone caused."""
    return count_unknown_keys(Tables(spark, data_dir).requests)


def find_unresolved_orders(requests: DataFrame) -> DataFrame:
    """For each order whose latest request was rejected, summarize the rejections since its last valid request."""
    validated = validate_requests(requests.filter(F.col("order_id").isNotNull()))
    validation_results = materialize(
        validated.select(
            "order_id", "received_at", "intake_id", "source_system", "is_valid"
        )
    )
    sort_key = F.struct("received_at", "intake_id")
    last_valid = (
        validation_results.filter("is_valid")
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("last_valid"))
    )
    last_rejection = F.max(F.struct("received_at", "intake_id", "source_system"))
    return (
        skew_aware_join(
            validation_results.filter(~F.col("is_valid")),
            last_valid,
            ["order_id"],
            "left",
        )
        .filter(F.col("last_valid").isNull() | (sort_key > F.col("last_valid")))
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_rejected"),
            F.min("received_at").alias("rejected_since"),
            last_rejection["intake_id"].alias("last_intake_id"),
            last_rejection["source_system"].alias("source_system"),
            F.max("last_valid.received_at").alias("last_valid_at"),
        )
    )


@job
def unresolved_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with a stale or missing score because their latest requests were rejected and never corrected."""
    return find_unresolved_orders(Tables(spark, data_dir).requests)
