"""Automated canary rollout on the request stream.

The candidate model scores a small share of the requests while the job monitors invalid predictions,
handler latency and score distributions for both arms. It is then either promoted to all traffic and
published, or rolled back. Requests that fail on the canary fall back to the stable model.

This job evaluates the policy after every micro-batch, so it rolls back a bad model within minutes.
`daily_rollout` is slower to decide, but its decisions don't depend on batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record
from latewatch.operators.canary import (
    DEFAULT_POLICY,
    EVIDENCE_SCHEMA,
    PROMOTED,
    ROLLED_BACK,
    WATCHING,
    ArmHistograms,
    RolloutPolicy,
    bin_observations,
)
from latewatch.operators.frames import from_records
from latewatch.operators.requests import identify_and_validate_requests
from latewatch.operators.scoring import score_with_canary
from latewatch.sources.model_store import save_model
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import cached, create_scratch_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables
from latewatch.streaming.replay import replay
from latewatch.streaming.runtime import (
    with_periodic_compaction,
    deduplicate_by_key,
    start_job,
)

_DECISION_COLUMNS = f"""
    batch_no bigint, canary_percent double, {EVIDENCE_SCHEMA}, state string, reason string, serving_version string,
    counts array<struct<arm string, measure string, bin_no int, count bigint>>"""


def decision_table(spark: SparkSession, folder: str) -> OutputTable:
    """Return the table with one row per batch: canary traffic share, cumulative metrics and resulting state."""
    return OutputTable(spark, f"{folder}/decisions", _DECISION_COLUMNS)


def _evidence(counts: list[tuple]) -> ArmHistograms:
    return ArmHistograms(
        {(arm, measure, bin_no): count for arm, measure, bin_no, count in counts}
    )


def _union_deduplicated_streams(
    requests: DataFrame, handler_times: DataFrame | None, record: Record
) -> DataFrame:
    """Deduplicate and union the two streams. Rows from `handler_times` have a null `is_valid`."""
    validated_df = deduplicate_by_key(
        identify_and_validate_requests(requests, record), "intake_id"
    )
    if handler_times is None:
        return validated_df.withColumns(
            dict.fromkeys(["stable_ms", "canary_ms"], F.lit(None).cast("double"))
        )
    latency_df = deduplicate_by_key(
        handler_times.select("intake_id", "stable_ms", "canary_ms"), "intake_id"
    )
    return validated_df.unionByName(latency_df, allowMissingColumns=True)


def start_rollout(
    requests: DataFrame,
    handler_times: DataFrame | None,
    stable: Classifier,
    canary: Classifier,
    serving_path: str,
    folder: str,
    policy: RolloutPolicy = DEFAULT_POLICY,
    every: str | None = None,
    record: Record = ORDER_SCHEMA,
) -> StreamingQuery:
    """Score the requests into the `ScoringOutputs` in `folder`; on promotion, save `canary` at `serving_path`.

    `handler_times` is the `request_handling` stream, which times both arms on the same requests. Without it,
    latency isn't monitored. Each batch starts from the previous batch's decision, so restarts don't affect results.
    """
    for model in (stable, canary):
        model.require_features(record.names)
    spark = requests.sparkSession
    outputs = ScoringOutputs(spark, folder, "arm string")
    decisions = decision_table(spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        decision = {"state": WATCHING, "counts": []}
        if batch_id:
            decision = decisions.read_batch(batch_id - 1).first().asDict()
        canary_share = {WATCHING: policy.share, PROMOTED: 1.0, ROLLED_BACK: 0.0}[
            decision["state"]
        ]
        with cached(
            score_with_canary(batch_df, stable, canary, canary_share, record)
        ) as scored_df:
            outputs.write_all(scored_df, batch_id)
            if decision["state"] == WATCHING:
                histograms = _evidence(decision["counts"])
                binned_df = bin_observations(scored_df)
                histograms.update(
                    _evidence(binned_df.groupBy(*binned_df.columns).count().collect())
                )
                decision |= histograms.summary() | {
                    "counts": [
                        (*key, count) for key, count in sorted(histograms.items())
                    ]
                }
                decision["state"], decision["reason"] = policy.decide(
                    histograms, needs_timing=handler_times is not None
                )
                if decision["state"] == PROMOTED:
                    save_model(spark, canary, serving_path)
        serving_model = canary if decision["state"] == PROMOTED else stable
        decision |= {
            "batch_no": batch_id,
            "canary_percent": 100 * canary_share,
            "serving_version": serving_model.version,
        }
        decisions.add(from_records(spark, [decision], _DECISION_COLUMNS), batch_id)

    stream_df = _union_deduplicated_streams(requests, handler_times, record)
    return start_job(
        stream_df, with_periodic_compaction(write_batch, outputs.compact), folder, every
    )


@job
def canary_batch_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests through a rollout of the candidate model and return each batch's decision and metrics."""
    current, candidate = Tables(spark, data_dir).current_and_candidate().values()
    serving_path = create_scratch_dir(spark, "model")
    save_model(spark, current, serving_path)
    start_query = partial(
        start_rollout, stable=current, canary=candidate, serving_path=serving_path
    )
    folder = replay(
        spark, data_dir, ["scoring_requests", "request_handling"], start_query
    )
    return decision_table(spark, folder).read().drop("counts")
