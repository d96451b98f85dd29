"""Incrementally maintained table of served predictions that have no audit event.

A stream-stream outer join would require a watermark and would delay the most recent calls.
Instead, an unmatched call is inserted immediately and deleted whenever its event arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.functions import utc
from latewatch.functions.basics import isin_bigints
from latewatch.operators.audit import (
    CALL_KEYS,
    CALL_TIMEOUT_MICROS,
    is_prediction_event,
    is_served_prediction,
)
from latewatch.operators.joins import with_match_in_window, merge_spans, time_spans
from latewatch.sources.keyed_table import KeyedTable
from latewatch.sources.scratch import cached
from latewatch.streaming.replay import replay
from latewatch.streaming.runtime import start_job

_CALL_FIELDS = ("call_id", *CALL_KEYS, "started_at", "order_id")
_KEY_COLUMNS = "request_id string, revision string, day bigint, hour bigint"


def _call_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of calls with no matching event. `listed_in` is the batch that inserted each call."""
    schema = f"{_KEY_COLUMNS}, call_id bigint, started_at timestamp, order_id bigint, listed_in bigint, struck bigint"
    return KeyedTable(
        spark,
        f"{folder}/calls",
        schema,
        ["hour", "call_id"],
        partition="day",
        removes_since="struck",
    )


def _span_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that stores the `time_spans` of all events processed so far."""
    schema = f"{_KEY_COLUMNS}, bucket bigint, last_inside bigint, first_beyond bigint"
    return KeyedTable(spark, f"{folder}/spans", schema, partition="day")


def read_unaudited_calls(spark: SparkSession, folder: str) -> DataFrame:
    return _call_table(spark, folder).read().select(*_CALL_FIELDS)


def _calendar(micros_col: str) -> dict[str, Column]:
    hour = F.floor(F.col(micros_col) / utc.MICROS_PER_HOUR)
    return {"hour": hour, "day": F.floor(hour / 24)}


def _update_unaudited_calls(
    call_table: KeyedTable, span_table: KeyedTable, batch_df: DataFrame, batch_id: int
) -> None:
    """Upsert the batch's event spans, then insert its unmatched calls and delete stored calls that now match."""
    event_time = F.col("at")
    is_call = F.col("call_id").isNotNull()
    new_spans_df = time_spans(
        batch_df.filter(~is_call), CALL_KEYS, event_time, CALL_TIMEOUT_MICROS
    )
    span_table.upsert(new_spans_df.withColumns(_calendar("bucket")), batch_id)

    window_bounds_df = batch_df.select(
        F.explode(F.array(event_time, event_time - CALL_TIMEOUT_MICROS)).alias("at")
    )
    affected_hours = (
        window_bounds_df.withColumns(_calendar("at"))
        .select("hour", "day")
        .distinct()
        .collect()
    )
    hour_filter = isin_bigints("hour", (row["hour"] for row in affected_hours))
    days = {row["day"] for row in affected_hours}

    new_calls_df = batch_df.filter(is_call).withColumns(
        {**_calendar("at"), "listed_in": F.lit(batch_id)}
    )
    pending_df = call_table.read(days, before=batch_id).filter(hour_filter)
    grouped_calls = pending_df.unionByName(
        new_calls_df.select(*pending_df.columns)
    ).groupBy(*_CALL_FIELDS, "day", "hour")
    flagged_df = with_match_in_window(
        grouped_calls.agg(F.min("listed_in").alias("listed_in")),
        merge_spans(span_table.read(days).filter(hour_filter), CALL_KEYS),
        CALL_KEYS,
        F.unix_micros("started_at"),
        CALL_TIMEOUT_MICROS,
    )
    changes_df = flagged_df.filter(
        (F.col("listed_in") < batch_id) == F.col("is_matched")
    )
    call_table.upsert(
        changes_df.withColumn(
            "struck", F.when(F.col("is_matched"), F.col("listed_in"))
        ),
        batch_id,
    )


def start_unaudited_call_list(
    calls: DataFrame, events: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains the `read_unaudited_calls` table. Each batch reads only affected day partitions."""
    call_table = _call_table(calls.sparkSession, folder)
    span_table = _span_table(calls.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            _update_unaudited_calls(call_table, span_table, batch_df, batch_id)

    served_calls_df = calls.filter(is_served_prediction()).select(
        *_CALL_FIELDS, F.unix_micros("started_at").alias("at")
    )
    prediction_events_df = events.filter(is_prediction_event()).select(
        *CALL_KEYS, F.unix_micros("logged_at").alias("at")
    )
    return start_job(
        served_calls_df.unionByName(prediction_events_df, allowMissingColumns=True),
        write_batch,
        folder,
        every,
    )


@job
def unaudited_calls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all calls and events and return the served predictions that still have no audit event."""
    folder = replay(
        spark, data_dir, ["gateway_calls", "audit_events"], start_unaudited_call_list
    )
    return read_unaudited_calls(spark, folder)
