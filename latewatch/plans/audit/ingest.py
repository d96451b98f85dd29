"""Ingestion of the online service's raw logs into the audit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.operators.audit import is_prediction_event
from latewatch.operators.log_lines import AUDIT, DIAGNOSTIC, UNREADABLE, parse_log_lines
from latewatch.sources.outputs import AuditStore
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables


def merge_log_lines(lines: DataFrame, store: AuditStore) -> None:
    """Insert new events, regardless of date, and route the other lines to the diagnostics and quarantine tables.

    The merge is insert-only and idempotent, so it is safe to interrupt or rerun.
    """
    store.add_lines(materialize(parse_log_lines(lines.distinct())))


def lines_by_kind(store: AuditStore) -> DataFrame:
    """Union the store's three tables, with each row's `line_kind` and the fields parsed for that kind."""

    def read_lines(table: OutputTable, kind: str, *columns: str) -> DataFrame:
        return table.read().select("event_id", F.lit(kind).alias("line_kind"), *columns)

    prediction_cols = [
        f"prediction.{name}"
        for name in ("delay_risk", "risk_score", "confidence", "status")
    ]
    event_cols = [
        "request_id",
        "model_version",
        "input_schema",
        *prediction_cols,
        "latency_ms",
    ]
    return (
        read_lines(store.events, AUDIT, "logged_at", "message", *event_cols)
        .unionByName(
            read_lines(store.diagnostics, DIAGNOSTIC, "logged_at", "message"),
            allowMissingColumns=True,
        )
        .unionByName(read_lines(store.quarantine, UNREADABLE), allowMissingColumns=True)
    )


@job
def audit_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log lines into an empty audit store and report each as a typed event, a diagnostic or unreadable."""
    store = AuditStore(spark, create_scratch_dir(spark, "audit"))
    merge_log_lines(Tables(spark, data_dir).log_lines, store)
    return lines_by_kind(store)


def daily_event_counts(store: AuditStore) -> DataFrame:
    """Count stored events per day and revision. `n_inserted` counts those ingested from log lines."""
    grouped = store.events.read().groupBy("log_date", "revision")
    return grouped.agg(
        F.count("*").alias("n_events"),
        F.count_if(F.col("origin") == "log_lines").alias("n_inserted"),
        F.count_if(is_prediction_event()).alias("n_predictions"),
        F.count_distinct("request_id").alias("n_request_ids"),
        F.max("logged_at").alias("last_logged_at"),
    )


@job
def audit_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and redelivered log lines into the audit table and report daily event counts."""
    tables = Tables(spark, data_dir)
    store = AuditStore(spark, create_scratch_dir(spark, "audit"))
    store.add_events(tables.events.distinct())
    merge_log_lines(tables.log_lines, store)
    return daily_event_counts(store)
