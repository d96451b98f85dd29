"""Score JSON request files as they arrive and write one JSON response per request, like an online service."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.functions import utc
from latewatch.operators.scoring import PREDICTION_FIELDS, answer_requests, is_delivered
from latewatch.sources.model_store import ModelNotFoundError
from latewatch.sources.outputs import (
    FIELD_ERRORS_TYPE,
    PREDICTION_COLUMNS,
    ScoringOutputs,
)
from latewatch.sources.sinks import OutputTable, side_by_side
from latewatch.sources.tables import Tables, table_path
from latewatch.streaming.replay import replay
from latewatch.streaming.runtime import (
    with_periodic_compaction,
    with_cached_batch,
    with_day_repartitioning,
    start_job,
)
from latewatch.streaming.serial_ids import deduplicate_stream

SERVED, REJECTED, FAILED = 200, 422, 500

_RESPONSE_COLUMNS = f"""
    intake_id bigint, request_id string, http_status int, {PREDICTION_COLUMNS}, detail {FIELD_ERRORS_TYPE},
    broken_rules array<string>, received_date date"""

# Unused by responses and the audit log. Spark can't prune columns across stateful deduplication or a cache.
_EXCLUDED_COLUMNS = (
    "id_generated",
    "source_system",
    "order_id",
    "vendor_id",
    "payload",
)


def response_table(spark: SparkSession, folder: str) -> OutputTable:
    """Return the response table, stored as JSON Lines and partitioned by day.

    Each response contains a prediction, all field errors in `detail`, or the violated rules in `broken_rules`.
    """
    return OutputTable(
        spark,
        f"{folder}/answers",
        _RESPONSE_COLUMNS,
        "intake_id",
        "received_date",
        "json",
    )


def _to_responses(scored: DataFrame) -> DataFrame:
    status = (
        F.when(is_delivered(), SERVED)
        .when(F.col("is_valid"), FAILED)
        .otherwise(REJECTED)
    )
    return scored.withColumns(
        {
            "http_status": status,
            "detail": F.when(status == REJECTED, F.col("errors")),
            "broken_rules": F.when(status == FAILED, F.col("broken_rules")),
            "received_date": utc.day("received_at"),
        }
    )


def start_answering(
    requests: DataFrame,
    model: Classifier,
    folder: str,
    every: str | None = None,
    record: Record = ORDER_SCHEMA,
    serial_ids: bool = True,
) -> StreamingQuery:
    """Write one response per request to `response_table`, and an audit log entry for each served prediction."""
    spark = requests.sparkSession
    responses = replace(response_table(spark, folder), comes_gathered=True)
    outputs = ScoringOutputs(spark, folder, comes_gathered=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        side_by_side(
            batch.sparkSession,
            partial(responses.add, _to_responses(batch), batch_id),
            partial(outputs.write_audit_log, batch, batch_id),
        )

    scored = answer_requests(requests, [model], record=record).drop(*_EXCLUDED_COLUMNS)
    deduplicated = deduplicate_stream(scored, "intake_id", serial_ids)
    compact = partial(side_by_side, spark, responses.compact, outputs.audit_log.compact)
    return start_job(
        deduplicated,
        with_periodic_compaction(
            with_day_repartitioning(with_cached_batch(write_batch)), compact
        ),
        folder,
        every,
    )


@job
def answer_request_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests as JSON Lines files and return the latest model release's response to each."""
    releases = Tables(spark, data_dir).releases()
    if not releases:
        raise ModelNotFoundError(table_path(data_dir, "model_releases"))
    start = partial(start_answering, model=releases[max(releases)])
    responses = response_table(
        spark, replay(spark, data_dir, ["scoring_requests"], start, "json")
    ).read()
    error_fields = F.array_compact("detail.field").alias("error_fields")
    return responses.select(
        "intake_id", "request_id", "http_status", *PREDICTION_FIELDS, error_fields
    )
