"""Audit table retention: archive old events unless they are needed for a dispute."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.operators.audit import is_logged_prediction, map_requests_to_orders
from latewatch.operators.joins import skew_aware_join
from latewatch.sources.outputs import AuditStore
from latewatch.sources.scratch import materialize, create_scratch_dir, working_table
from latewatch.sources.tables import Tables

RETENTION_DAYS = 42


def disputed_request_ids(disputes: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each `request_id` that a dispute references directly (`is_quoted`) or that maps to a disputed order."""
    disputed_orders = disputes.select("order_id").distinct()
    indirect_ids = skew_aware_join(
        map_requests_to_orders(calls),
        disputed_orders,
        ["order_id"],
        "left_semi",
        profile=calls,
    )
    direct_ids = disputes.select("request_id", F.lit(True).alias("is_quoted"))
    all_ids = direct_ids.union(indirect_ids.select("request_id", F.lit(False)))
    return materialize(
        all_ids.dropna()
        .groupBy("request_id")
        .agg(F.bool_or("is_quoted").alias("is_quoted"))
    )


def with_retention_reason(
    events: DataFrame, disputed_ids: DataFrame, cutoff: date
) -> DataFrame:
    """Add `kept_for` to stored events: 'recent', 'disputed_request', 'disputed_order', or null if expired."""
    reason = (
        F.when(F.col("log_date") >= cutoff, "recent")
        .when(F.col("is_quoted"), "disputed_request")
        .when(~F.col("is_quoted") & is_logged_prediction(), "disputed_order")
    )
    return skew_aware_join(events, disputed_ids, ["request_id"], "left").select(
        *events.columns, reason.alias("kept_for")
    )


def apply_retention(
    store: AuditStore, disputed_ids: DataFrame, retention_days: int = RETENTION_DAYS
) -> date:
    """Archive expired events from before the cutoff (the latest day minus `retention_days`) and return the cutoff.

    Recent partitions are neither read nor written. Before an old partition is overwritten, all its events are saved
    to `store.archive` or `store.held`, and it is rebuilt from those. A run can therefore fail at any point and be retried.
    """
    stored_days = set(store.events.days())
    cutoff = (
        max(stored_days) - timedelta(days=retention_days) if stored_days else date.min
    )
    old_events = store.events.read().filter(F.col("log_date") < cutoff)
    classified = working_table(with_retention_reason(old_events, disputed_ids, cutoff))
    is_expired = F.col("kept_for").isNull()

    expiring_days = {
        day
        for (day,) in classified.filter(is_expired)
        .select("log_date")
        .distinct()
        .collect()
    }
    if affected_days := expiring_days | (set(store.held.days()) - stored_days):
        day_filter = F.col("log_date").isin(*affected_days)
        store.held.add(classified.filter(day_filter & ~is_expired))
        store.archive.add(classified.filter(is_expired))
        archived_ids = store.archive.read().filter(day_filter).select("event_id")
        store.events.replace_days(
            affected_days,
            store.held.read()
            .filter(day_filter)
            .join(archived_ids, "event_id", "left_anti"),
        )
    return cutoff


@job
def audit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the six-week retention policy and report each audit event's storage location and retention reason."""
    tables = Tables(spark, data_dir)
    store = AuditStore(spark, create_scratch_dir(spark, "audit"))
    store.add_events(tables.events.distinct())
    disputed_ids = disputed_request_ids(tables.disputes, tables.calls)
    cutoff = apply_retention(store, disputed_ids)
    retained = with_retention_reason(
        store.events.read(), disputed_ids, cutoff
    ).withColumn("stored_in", F.lit("table"))
    archived = store.archive.read().withColumn("stored_in", F.lit("archive"))
    return retained.unionByName(archived, allowMissingColumns=True).select(
        "event_id", "log_date", "stored_in", "kept_for"
    )
