"""Streaming ingestion of the online service's raw log lines or audit events into an audit table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.functions.basics import translate
from latewatch.operators.log_lines import parse_log_lines
from latewatch.sources.outputs import AuditStore
from latewatch.streaming.replay import N_DELIVERIES, replay
from latewatch.streaming.runtime import (
    COMPACT_EVERY,
    with_periodic_compaction,
    with_cached_batch,
    start_job,
)
from latewatch.streaming.serial_ids import deduplicate_stream


def start_audit_ingest(
    lines: DataFrame, folder: str, every: str | None = None, serial_ids: bool = True
) -> StreamingQuery:
    """Deduplicate and parse log lines, and write them to the `AuditStore` in `folder`."""
    store = AuditStore(lines.sparkSession, folder)
    parsed = parse_log_lines(deduplicate_stream(lines, "event_id", serial_ids))
    return start_job(
        parsed,
        with_periodic_compaction(with_cached_batch(store.add_lines), store.compact),
        folder,
        every,
    )


@job
def audit_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all log lines through the ingestion stream and return the resulting audit table."""
    store = AuditStore(
        spark, replay(spark, data_dir, ["log_lines"], start_audit_ingest)
    )
    detail_columns = [
        "request_id",
        "model_version",
        "input_schema",
        "prediction.risk_score",
        "latency_ms",
    ]
    return store.events.read().select(
        "event_id", "log_date", "logged_at", "revision", *detail_columns
    )


def start_audit_append(
    events: DataFrame,
    folder: str,
    every: str | None = None,
    compact_every: int = COMPACT_EVERY,
    serial_ids: bool = True,
) -> StreamingQuery:
    """Append deduplicated audit events to the `AuditStore` in `folder`, compacting every `compact_every` batches."""
    store = AuditStore(events.sparkSession, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.add_events(batch, batch_id=batch_id)

    new_events = deduplicate_stream(events, "event_id", serial_ids)
    return start_job(
        new_events,
        with_periodic_compaction(
            with_cached_batch(write_batch), store.compact, compact_every
        ),
        folder,
        every,
    )


def summarize_storage_by_day(store: AuditStore) -> DataFrame:
    """Return event statistics, closed status and file count for each daily partition of the audit table."""
    log_date = F.col("log_date")
    file_counts = {
        day: len(names) for day, names in store.events.files_by_day().items()
    }
    events_by_day = store.events.read().groupBy(log_date)
    return events_by_day.agg(
        F.count("*").alias("n_events"),
        F.count_distinct("request_id").alias("n_request_ids"),
        F.max("collected_at").alias("last_collected_at"),
        log_date.isin(store.events.closed_days()).alias("is_closed"),
        translate(file_counts, log_date).cast("bigint").alias("n_files"),
    )


@job
def audit_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay audit events, compacting before the restart and at the end, and return the daily storage summary."""
    start = partial(start_audit_append, compact_every=N_DELIVERIES - 1)
    store = AuditStore(spark, replay(spark, data_dir, ["audit_events"], start))
    store.compact()
    return summarize_storage_by_day(store)
