"""Maintain a table of each order's latest delay risk, upserted from online and batch predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.model import Model
from latewatch.operators.audit import traced_predictions
from latewatch.operators.frames import latest_per_key
from latewatch.operators.requests import deduplicate_requests
from latewatch.operators.sampling import time_range_filters
from latewatch.operators.scoring import answer_requests, is_delivered
from latewatch.sources.keyed_table import KeyedTable
from latewatch.sources.outputs import ScoringOutputs
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.sinks import side_by_side
from latewatch.sources.tables import Tables

_COLUMNS = """
    order_id bigint, origin string, source_id bigint, scored_at timestamp, delay_risk int, risk_score double,
    model_version string, wins_ties boolean"""
_PRECEDENCE = ("scored_at", "wins_ties", "source_id")


class OrderRiskTable:
    """Stores the latest score per order, breaking ties by batch over online, then by the higher source ID.

    This is a total ordering, so late, duplicate and out-of-order loads all produce the same result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/order_risk", _COLUMNS, ["order_id"], _PRECEDENCE
        )
        self.outputs = ScoringOutputs(spark, folder)

    def _upsert(
        self, scores: DataFrame, origin: str, source_id_col: str, scored_at_col: str
    ) -> None:
        updates_df = scores.select(
            "order_id",
            F.lit(origin).alias("origin"),
            F.col(source_id_col).alias("source_id"),
            F.col(scored_at_col).alias("scored_at"),
            "delay_risk",
            "risk_score",
            "model_version",
            F.lit(origin == "batch").alias("wins_ties"),
        )
        self._table.upsert(latest_per_key(updates_df, ["order_id"], _PRECEDENCE))

    def load_online_predictions(self, events: DataFrame, calls: DataFrame) -> None:
        self._upsert(
            traced_predictions(events, calls), "online", "event_id", "logged_at"
        )

    def load_requests(self, requests: DataFrame, model: Model) -> None:
        """Score requests, upsert valid predictions that have an `order_id`, and write rejected and withheld requests."""
        responses_df = materialize(answer_requests(requests, [model]))
        order_predictions_df = responses_df.filter(
            is_delivered() & F.col("order_id").isNotNull()
        )
        failed_df = deduplicate_requests(responses_df.filter(~is_delivered()))
        side_by_side(
            requests.sparkSession,
            lambda: self._upsert(
                order_predictions_df, "batch", "intake_id", "received_at"
            ),
            lambda: self.outputs.write_rejections(failed_df),
            lambda: self.outputs.write_withheld(failed_df),
        )

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read().drop("wins_ties")


@job
def order_risk_upsert(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Load the online predictions, upsert scored requests in several batches, and return each order's latest risk."""
    tables = Tables(spark, data_dir)
    requests, model = tables.requests, tables.model()
    risk_table = OrderRiskTable(spark, create_scratch_dir(spark, "order-risk"))
    risk_table.load_online_predictions(tables.events, tables.calls)
    for time_filter in time_range_filters(requests, "received_at", n_loads):
        risk_table.load_requests(requests.filter(time_filter), model)
    risk_table.compact()
    return risk_table.read()
