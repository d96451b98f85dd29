"""Streaming validation and scoring of requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.operators.deployments import collect_sorted_changes
from latewatch.operators.scoring import PREDICTION_FIELDS, answer_requests
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import create_scratch_dir
from latewatch.sources.tables import Tables
from latewatch.streaming.replay import TableReplay, replay
from latewatch.streaming.runtime import (
    COMPACT_EVERY,
    with_periodic_compaction,
    with_cached_batch,
    start_job,
)
from latewatch.streaming.serial_ids import deduplicate_stream


def start_scoring(
    requests: DataFrame,
    model: Classifier,
    folder: str,
    every: str | None = None,
    record: Record = ORDER_SCHEMA,
    compact_every: int = COMPACT_EVERY,
    serial_ids: bool = True,
) -> StreamingQuery:
    """Write one result per request to the `ScoringOutputs` in `folder`, compacting every `compact_every` batches.

    The checkpointed state holds only IDs, so after a clean stop the job can resume with a different model. IDs are
    stored as bitmaps; if intake IDs are random rather than sequential, disable `serial_ids` before the first run.
    """
    outputs = ScoringOutputs(requests.sparkSession, folder)
    # Score before deduplicating so that the payloads of valid requests are never shuffled.
    scored_df = deduplicate_stream(
        answer_requests(requests, [model], record=record), "intake_id", serial_ids
    )
    return start_job(
        scored_df,
        with_periodic_compaction(
            with_cached_batch(outputs.write_all), outputs.compact, compact_every
        ),
        folder,
        every,
    )


@job
def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests through the scoring stream and return the outcome of each."""
    start_query = partial(start_scoring, model=Tables(spark, data_dir).model())
    outputs = ScoringOutputs(
        spark, replay(spark, data_dir, ["scoring_requests"], start_query)
    )
    return outputs.outcomes().select(
        "intake_id", "request_id", "outcome", *PREDICTION_FIELDS
    )


@job
def model_swap_restart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions of a stream stopped at the last traffic change and resumed with the candidate model."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_dir(spark, "stream")
    changes = collect_sorted_changes(tables.traffic_changes)
    is_after_release = (
        F.col("received_at") >= changes[-1]["effective_at"] if changes else F.lit(True)
    )
    request_replay = TableReplay(
        spark, data_dir, "scoring_requests", is_after_release.cast("int")
    )
    for delivery_no, model in enumerate(tables.current_and_candidate().values()):
        request_replay.deliver(delivery_no)
        start_scoring(request_replay.stream, model, folder).awaitTermination()
    predictions_df = ScoringOutputs(spark, folder).predictions.read()
    return predictions_df.select(
        "intake_id", "model_version", "risk_score", "delay_risk"
    )
