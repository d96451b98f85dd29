"""Model version, uptime and outage reports for each deployment of the online service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions.basics import or_zero
from latewatch.functions.utc import MICROS_PER_SECOND
from latewatch.operators.audit import (
    HEALTH_ENDPOINT,
    HEALTH_SCHEMA,
    prediction_activity_aggs,
)
from latewatch.operators.deployments import HEALTHY, resolve_deployments
from latewatch.operators.frames import explode_variants
from latewatch.operators.ordered import running, find_consecutive_runs
from latewatch.sources.tables import Tables


def report_health(deployments: DataFrame, events: DataFrame) -> DataFrame:
    """Return a row per deployment whose model was found. Activity comes from the audit table, so it survives restarts."""
    activity = (
        events.select("event_id", "revision", "input_schema", "logged_at")
        .distinct()
        .groupBy("revision")
        .agg(
            *prediction_activity_aggs(),
            F.count_if(F.col("input_schema") == HEALTH_SCHEMA).alias("n_health_checks")
        )
    )
    return (
        deployments.filter(F.col("load_state") != "not_found")
        .join(activity, "revision", "left")
        .select(
            "revision",
            F.lit(HEALTHY).alias("status"),
            F.col("expected_version").alias("model_version"),
            "environment",
            "last_prediction_at",
            or_zero("n_predictions"),
            or_zero("n_health_checks"),
        )
    )


@job
def service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each revision's health, including its model version, environment and last prediction time."""
    tables = Tables(spark, data_dir)
    return report_health(
        resolve_deployments(tables.revisions, tables.registry), tables.events
    )


def check_version_stamps(deployments: DataFrame, events: DataFrame) -> DataFrame:
    """Count the events and instances that logged an unexpected model version, per deployment."""
    expected = deployments.select(
        "revision", "resolved_path", "load_state", "expected_version"
    )
    is_mismatch = ~F.col("model_version").eqNullSafe(F.col("expected_version"))
    count_aggs = {
        "n_stamped": F.count("*"),
        "n_misstamped": F.count_if(is_mismatch),
        "n_bad_instances": F.count_distinct(F.when(is_mismatch, F.col("instance_id"))),
    }
    revision_counts = (
        events.filter(F.col("model_version").isNotNull())
        .select("event_id", "revision", "instance_id", "model_version")
        .distinct()
        .join(expected, "revision")
        .groupBy("revision")
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
    )
    return expected.join(revision_counts, "revision", "left").select(
        *expected.columns, *map(or_zero, count_aggs)
    )


@job
def resolve_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each revision's expected model and version, and count the events with a version mismatch."""
    tables = Tables(spark, data_dir)
    return check_version_stamps(
        resolve_deployments(tables.revisions, tables.registry), tables.events
    )


def summarize_instances(events: DataFrame) -> DataFrame:
    """Return one row per instance. `n_running` counts its revision's instances up at its start, including itself."""
    first_seen = F.col("first_seen_at")
    last_seen = F.col("last_seen_at")
    time_range_aggs = [
        F.min("logged_at").alias("first_seen_at"),
        F.max("logged_at").alias("last_seen_at"),
    ]
    instances = (
        events.select(
            "event_id", "revision", "instance_id", "input_schema", "logged_at"
        )
        .distinct()
        .groupBy("revision", "instance_id")
        .agg(*time_range_aggs, *prediction_activity_aggs())
    )
    # Break timestamp ties so that starts are applied before the count is read, and stops after it.
    sweep_steps = [
        {"at": first_seen, "step_no": 0, "change": 1},
        {"at": first_seen, "step_no": 1, "change": 0},
        {"at": last_seen, "step_no": 2, "change": -1},
    ]
    timeline = explode_variants(instances, ["*"], sweep_steps)
    concurrency = running(
        timeline,
        ["revision"],
        ["at", "step_no", "instance_id"],
        sums={"up": F.col("change")},
    )
    return concurrency.filter(F.col("change") == 0).select(
        "revision",
        "instance_id",
        first_seen,
        last_seen,
        (
            (F.unix_micros(last_seen) - F.unix_micros(first_seen)) / MICROS_PER_SECOND
        ).alias("uptime_seconds"),
        "n_predictions",
        "last_prediction_at",
        F.col("up_before").alias("n_running"),
    )


@job
def instance_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each instance's uptime, last prediction time and number of concurrent instances."""
    return summarize_instances(Tables(spark, data_dir).events)


def find_outages(calls: DataFrame) -> DataFrame:
    """Find runs of consecutive failed health checks per revision. A failed first check is a smoke test failure."""
    checks = (
        calls.filter(
            (F.col("endpoint") == HEALTH_ENDPOINT) & F.col("revision").isNotNull()
        )
        .select(
            "revision",
            "started_at",
            "call_id",
            (F.col("http_status") != 200).alias("failed"),
        )
        .distinct()
    )
    outages = find_consecutive_runs(
        checks, ["revision"], ["started_at", "call_id"], ["failed"]
    ).filter("first.failed")
    return outages.select(
        "revision",
        # Failing and passing runs alternate, so every second run is an outage.
        F.expr("(run_no + 1) div 2").alias("outage_no"),
        F.col("n_rows").alias("n_failed"),
        F.col("first.started_at").alias("first_failed_at"),
        F.col("last.started_at").alias("last_failed_at"),
        F.col("next.started_at").alias("recovered_at"),
        (F.col("run_no") == 1).alias("failed_smoke_check"),
    )


@job
def health_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outages detected by each revision's health checks."""
    return find_outages(Tables(spark, data_dir).calls)
