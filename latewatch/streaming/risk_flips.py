"""Alert buyers when a new request moves an order between low and high risk.

The streaming state holds each order's latest request, which is enough to process requests that arrive in order.
A late request can fall anywhere in its order's history. That history is stored in a table partitioned by a hash
of `order_id` and sorted by `order_id`, so only the Parquet pages for orders with late requests are read.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.functions.basics import MAX_PUSHDOWN_VALUES, is_in_ranges, isin_pushdown
from latewatch.functions.risk import risk_class
from latewatch.operators.frames import latest_per_key
from latewatch.operators.joins import skew_aware_join
from latewatch.operators.ordered import covering_ranges, running
from latewatch.operators.requests import validate_requests
from latewatch.operators.scoring import is_delivered, predict, mask_invalid_predictions
from latewatch.session import get_shuffle_partitions
from latewatch.sources.keyed_table import KeyedTable
from latewatch.sources.scratch import cached
from latewatch.sources.tables import Tables
from latewatch.streaming.replay import replay
from latewatch.streaming.runtime import start_job

_SCORE_FIELDS = ["order_id", "received_micros", "intake_id", "risk_score"]
_SCORE_COLUMNS = (
    "order_id bigint, received_micros bigint, intake_id bigint, risk_score double"
)
_REQUEST_SORT_KEYS = ["received_micros", "intake_id"]

# Up to 64 orders with adjacent IDs share one state entry, since each state access has a fixed overhead.
_SHARED_ID_BITS = 6


def _alert_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = """
        intake_id bigint, order_id bigint, received_at timestamp, risk_score double,
        previous_intake_id bigint, previous_score double, direction string, withdrawn_since int"""
    return KeyedTable(
        spark,
        f"{folder}/alerts",
        schema,
        ["intake_id"],
        removes_since="withdrawn_since",
    )


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"{_SCORE_COLUMNS}, bucket bigint"
    return KeyedTable(
        spark, f"{folder}/history", schema, partition="bucket", searched_by="order_id"
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return _alert_table(spark, folder).read()


def _is_latest_in_arrow_batch() -> Column:
    """Flag each order's latest request within an Arrow batch. Only these requests need to access the order's state."""

    @F.arrow_udf("boolean")
    def is_latest(*columns: pa.Array) -> pa.Array:
        sorted_pdf = (
            pa.table(list(columns), ["order_id", *_REQUEST_SORT_KEYS])
            .to_pandas()
            .sort_values(_REQUEST_SORT_KEYS)
        )
        return pa.array(~sorted_pdf.duplicated("order_id", keep="last").sort_index())

    return is_latest.asNondeterministic()("order_id", *_REQUEST_SORT_KEYS)


def _update_latest_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Pass stateless groups through. For stateful groups, emit each order's stored request and save its latest one."""
    is_stateful, _ = key
    if not is_stateful:
        yield from (frame[_SCORE_FIELDS].assign(was_known=False) for frame in frames)
        return
    stored = (
        {request[0]: tuple(request) for request in state.get[0]} if state.exists else {}
    )
    latest, previous_rows = dict(stored), set()
    for frame in frames:
        for request in zip(*(frame[name].tolist() for name in _SCORE_FIELDS)):
            order_id = request[0]
            latest[order_id] = max(request, latest.get(order_id, request))
            if order_id in stored:
                previous_rows.add((*stored[order_id], True))
    state.update((list(latest.values()),))
    if previous_rows:
        yield pd.DataFrame(list(previous_rows), columns=[*_SCORE_FIELDS, "was_known"])


def _with_previous_latest(scores: DataFrame) -> DataFrame:
    """Return each batch's requests, plus each of its orders' latest request from earlier batches, flagged `was_known`.

    The batch's own requests pass through in evenly sized hash groups, so a hot order doesn't cause task skew.
    """
    is_stateful = F.explode(
        F.when(_is_latest_in_arrow_batch(), F.lit([False, True])).otherwise(
            F.lit([False])
        )
    )
    passthrough_group = F.pmod(
        F.xxhash64("intake_id"), 8 * get_shuffle_partitions(scores.sparkSession)
    )
    state_group = F.shiftright("order_id", _SHARED_ID_BITS)
    grouped = (
        scores.withColumn("visits_state", is_stateful)
        .withColumn(
            "group",
            F.when(F.col("visits_state"), state_group).otherwise(passthrough_group),
        )
        .groupBy("visits_state", "group")
    )
    output_schema = f"{_SCORE_COLUMNS}, was_known boolean"
    state_schema = f"latest array<struct<{_SCORE_COLUMNS}>>"
    return grouped.applyInPandasWithState(
        _update_latest_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def read_order_history(
    history: KeyedTable, orders: DataFrame, bucket: Column, before: int | None = None
) -> DataFrame | None:
    """Read the part of the history that covers the distinct `orders`, or return None if `orders` is empty.

    Small ID sets are pushed down to the scan as individual values, larger ones as the tightest covering ranges.
    Late requests are mostly for recent orders, so either filter skips the pages of the other orders.
    """
    first_rows = orders.select("order_id", bucket).take(MAX_PUSHDOWN_VALUES + 1)
    if len(first_rows) > MAX_PUSHDOWN_VALUES:
        ranges = covering_ranges(orders, "order_id", MAX_PUSHDOWN_VALUES // 2)
        buckets = [
            bucket_id for (bucket_id,) in orders.select(bucket).distinct().collect()
        ]
        return history.read(buckets, before).where(is_in_ranges("order_id", ranges))
    order_ids = [order_id for order_id, _ in first_rows]
    buckets = {bucket_id for _, bucket_id in first_rows}
    return (
        history.read(buckets, before).where(isin_pushdown("order_id", order_ids))
        if first_rows
        else None
    )


def _union_relevant_history(
    batch: DataFrame, history: KeyedTable, bucket: Column, batch_id: int
) -> DataFrame:
    """Union `batch` with the relevant history of orders that have late requests, and deduplicate.

    The relevant history is every stored request from the order's earliest late request on, plus the one before it.
    """
    sort_key = F.struct(*_REQUEST_SORT_KEYS)
    was_known = F.col("was_known")
    late_orders = (
        batch.groupBy("order_id")
        .agg(
            F.min(F.when(~was_known, sort_key)).alias("since"),
            F.max(F.when(was_known, sort_key)).alias("latest"),
        )
        .where(F.col("since") < F.col("latest"))
    )
    combined = batch.withColumn("slot", F.col("intake_id"))
    if (
        stored := read_order_history(history, late_orders, bucket, batch_id)
    ) is not None:
        # All earlier requests share a null `slot` key, so a long history is reduced to one row before the shuffle.
        dedup_key = F.when(sort_key >= F.col("since"), F.col("intake_id"))
        matched_history = skew_aware_join(stored, late_orders, ["order_id"])
        combined = combined.union(
            matched_history.select(*_SCORE_FIELDS, F.lit(True), dedup_key)
        )
    return latest_per_key(
        combined, ["order_id", "slot"], [*_REQUEST_SORT_KEYS, "was_known"]
    ).drop("slot")


def _compute_alert_changes(requests: DataFrame) -> DataFrame:
    """Return alerts for new requests, plus updates or retractions for known requests that now follow a late one."""
    previous = {"previous": F.struct("intake_id", "risk_score", "was_known")}
    class_change = risk_class(F.col("risk_score")) - risk_class(
        F.col("previous.risk_score")
    )
    return (
        running(requests, ["order_id"], _REQUEST_SORT_KEYS, latest=previous)
        .where(
            F.when(F.col("was_known"), ~F.col("previous.was_known")).otherwise(
                class_change != 0
            )
        )
        .withColumns(
            {
                "received_at": F.timestamp_micros("received_micros"),
                "previous_intake_id": F.col("previous.intake_id"),
                "previous_score": F.col("previous.risk_score"),
                "direction": F.when(class_change > 0, "raised").when(
                    class_change < 0, "cleared"
                ),
                "withdrawn_since": F.when(class_change == 0, 0),
            }
        )
    )


def start_risk_flip_alerts(
    requests: DataFrame,
    model: Classifier,
    folder: str,
    every: str | None = None,
    n_buckets: int = 32,
) -> StreamingQuery:
    """Maintain the alerts returned by `read_alerts`. Invalid predictions never trigger an alert.

    A late request reads a few pages from one of the history's `n_buckets` buckets. The bucket count must not
    change for an existing `folder`.
    """
    spark = requests.sparkSession
    bucket = F.pmod(F.xxhash64("order_id"), n_buckets)
    history = history_table(spark, folder)
    alerts = _alert_table(spark, folder)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(
            _union_relevant_history(batch, history, bucket, batch_id)
        ) as with_history:
            history.upsert(
                with_history.where(~F.col("was_known")).withColumn("bucket", bucket),
                batch_id,
            )
            alerts.upsert(_compute_alert_changes(with_history), batch_id)

    valid_requests = validate_requests(
        requests.where(F.col("order_id").isNotNull())
    ).where("is_valid")
    scores = mask_invalid_predictions(predict(valid_requests, model)).where(
        is_delivered()
    )
    scores = scores.withColumn("received_micros", F.unix_micros("received_at")).select(
        *_SCORE_FIELDS
    )
    return start_job(_with_previous_latest(scores), write_batch, folder, every)


@job
def risk_flip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and return those that changed their order's risk class."""
    start = partial(start_risk_flip_alerts, model=Tables(spark, data_dir).model())
    return read_alerts(spark, replay(spark, data_dir, ["scoring_requests"], start))
