"""Compute point-in-time vendor on-time rates as of order placement, to check the rates that callers supply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES
from latewatch.functions import trees
from latewatch.functions.basics import record
from latewatch.functions.risk import risk_class, sigmoid
from latewatch.model import Model
from latewatch.operators.ordered import running
from latewatch.operators.orders import deduplicate_orders, has_outcome, is_valid_order
from latewatch.sources.tables import Tables


def with_vendor_history(orders: DataFrame) -> DataFrame:
    """Return each order's ID and features, plus `n_closed` and `n_on_time` for its vendor's other orders as of placement.

    Placement and outcome events share one timeline per vendor, which avoids a self-join, and large vendors
    are spread across many tasks. Orders with no vendor or placement time get zero counts.
    """
    is_closed = (
        has_outcome() & F.col("closed_at").isNotNull() & F.col("vendor_id").isNotNull()
    )
    # A placement carries a label only if its own outcome predates it, so that outcome can be subtracted from its counts.
    own_label = F.when(
        is_closed & (F.col("closed_at") < F.col("ordered_at")), F.col("label")
    )
    placement_event = {
        "at": F.col("ordered_at"),
        "is_outcome": False,
        "label": own_label,
        "sent": F.struct(*FEATURE_NAMES),
    }
    outcome_event = {
        "at": F.col("closed_at"),
        "is_outcome": True,
        "label": F.col("label"),
        "sent": None,
    }
    exploded_events = F.inline(
        F.array_compact(
            F.array(record(placement_event), F.when(is_closed, record(outcome_event)))
        )
    )
    timeline_df = deduplicate_orders(orders).select(
        "vendor_id", "order_id", exploded_events
    )

    count_conditions = {
        "n_closed": F.col("label").isNotNull(),
        "n_on_time": F.col("label").eqNullSafe(0),
    }
    sum_exprs = {
        name: (F.col("is_outcome") & condition).cast("int")
        for name, condition in count_conditions.items()
    }
    # A placement sorts before outcomes with the same timestamp, and before all outcomes if its timestamp is null.
    placements_df = running(
        timeline_df, ["vendor_id"], ["at", "is_outcome", "order_id"], sum_exprs
    ).filter(~F.col("is_outcome"))
    counts_excluding_self = (
        (F.col(f"{name}_before") - condition.cast("int")).alias(name)
        for name, condition in count_conditions.items()
    )
    return placements_df.select("order_id", "sent.*", *counts_excluding_self)


def rescore_with_vendor_history(orders: DataFrame, model: Model) -> DataFrame:
    """Score each order twice: as submitted, and with the vendor's historical on-time rate replacing the caller's."""
    history_df = with_vendor_history(orders).withColumn(
        "on_time_rate", F.try_divide("n_on_time", "n_closed")
    )
    scored_df = history_df.withColumn(
        "sent_score", F.when(is_valid_order(), sigmoid(trees.margin(model)))
    )
    can_rescore = F.col("sent_score").isNotNull() & F.col("on_time_rate").isNotNull()
    return (
        scored_df.withColumn("vendor_reliability_score", F.col("on_time_rate"))
        .withColumn("rebuilt_score", F.when(can_rescore, sigmoid(trees.margin(model))))
        .withColumn(
            "class_changed",
            risk_class(F.col("sent_score")) != risk_class(F.col("rebuilt_score")),
        )
        .drop(*FEATURE_NAMES)
    )


@job
def vendor_reliability_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore every order with its vendor's on-time rate backfilled from the outcomes known when it was placed."""
    tables = Tables(spark, data_dir)
    return rescore_with_vendor_history(tables.orders, tables.model())
