"""Monitor canary releases of the online service and rescore orders after a rollback."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions.basics import or_zero, valid_duration_or_null
from latewatch.model import Model
from latewatch.operators.audit import (
    HEALTH_ENDPOINT,
    PREDICT_ENDPOINT,
    is_error,
    logged_predictions,
    traced_predictions,
)
from latewatch.operators.deployments import (
    collect_sorted_changes,
    period_start,
    rolled_back_revisions,
)
from latewatch.operators.frames import from_records, latest_per_key
from latewatch.operators.orders import valid_orders
from latewatch.operators.quantiles import interpolated_quantile, rank_values
from latewatch.operators.sampling import ARMS
from latewatch.operators.scoring import (
    is_delivered,
    predict_routed,
    mask_invalid_predictions,
)
from latewatch.sources.outputs import PREDICTION_COLUMNS
from latewatch.sources.scratch import materialize, create_scratch_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables

_ARM_KEYS = ["effective_at", "revision"]
_CORRECTION_COLUMNS = (
    f"order_id bigint, event_id bigint, revision string, {PREDICTION_COLUMNS}"
)


def compute_traffic_shares(traffic_changes: DataFrame, calls: DataFrame) -> DataFrame:
    """Count the calls served by the stable, canary and any other revisions while each traffic change was in effect."""
    call_counts = (
        calls.filter(F.col("revision").isNotNull())
        .select("call_id", "revision", "started_at")
        .distinct()
        .withColumn(
            "effective_at",
            period_start(collect_sorted_changes(traffic_changes), "started_at"),
        )
        .groupBy(*_ARM_KEYS)
        .agg(F.count("*").alias("n_calls"), F.max("started_at").alias("last_at"))
    )
    is_stable, is_canary = (
        F.col("revision").eqNullSafe(F.col(f"{arm}_revision")) for arm in ARMS
    )
    is_other_revision = ~is_stable & ~is_canary

    def count_calls(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_calls"))), F.lit(0))

    return (
        traffic_changes.join(call_counts, "effective_at", "left")
        .groupBy("effective_at", "canary_percent")
        .agg(
            count_calls(is_stable).alias("n_stable"),
            count_calls(is_canary).alias("n_canary"),
            count_calls(is_other_revision).alias("n_stray"),
            (100 * count_calls(is_canary) / F.sum("n_calls")).alias("observed_percent"),
            F.max(F.when(is_other_revision, F.col("last_at"))).alias("last_stray_at"),
        )
    )


@job
def traffic_share_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether canaries received their configured traffic share and inactive revisions received none."""
    tables = Tables(spark, data_dir)
    return compute_traffic_shares(tables.traffic_changes, tables.calls)


def _aggregate_call_metrics(calls: DataFrame) -> DataFrame:
    monitored_calls = calls.filter(
        F.col("endpoint").isin(PREDICT_ENDPOINT, HEALTH_ENDPOINT)
    )
    distinct_calls = monitored_calls.select(
        *_ARM_KEYS, "call_id", "endpoint", "http_status", "total_ms"
    ).distinct()
    is_predict_call = F.col("endpoint") == PREDICT_ENDPOINT
    count_aggs = {
        "n_calls": F.count_if(is_predict_call),
        "n_errors": F.count_if(is_predict_call & is_error()),
    }
    return (
        rank_values(
            distinct_calls,
            _ARM_KEYS,
            F.when(~is_predict_call, valid_duration_or_null("total_ms")),
            count_aggs,
        )
        .groupBy(*_ARM_KEYS)
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.try_divide(F.sum("n_errors"), F.sum("n_calls")).alias("error_rate"),
            interpolated_quantile(0.95).alias("health_p95_ms"),
        )
    )


def _aggregate_prediction_metrics(predictions: DataFrame) -> DataFrame:
    distinct_predictions = predictions.select(
        *_ARM_KEYS, "event_id", "risk_score", "delay_risk"
    ).distinct()
    return distinct_predictions.groupBy(*_ARM_KEYS).agg(
        F.count("*").alias("n_predictions"),
        F.avg("risk_score").alias("mean_score"),
        F.avg("delay_risk").alias("high_risk_share"),
    )


def compare_arms(
    traffic_changes: DataFrame, calls: DataFrame, events: DataFrame
) -> DataFrame:
    """Return call and prediction metrics for each canary period, with one row per arm (stable and canary)."""
    changes = collect_sorted_changes(traffic_changes)
    canary_changes = [
        change for change in changes if change["canary_revision"] is not None
    ]
    arms = from_records(
        calls.sparkSession,
        (
            {**change, "arm": arm, "revision": change[f"{arm}_revision"]}
            for change in canary_changes
            for arm in ARMS
        ),
        "effective_at timestamp, arm string, revision string",
    )

    def filter_to_arms(df: DataFrame, timestamp_col: str) -> DataFrame:
        return df.withColumn("effective_at", period_start(changes, timestamp_col)).join(
            arms, _ARM_KEYS, "left_semi"
        )

    return (
        arms.join(
            _aggregate_call_metrics(filter_to_arms(calls, "started_at")),
            _ARM_KEYS,
            "left",
        )
        .join(
            _aggregate_prediction_metrics(
                filter_to_arms(logged_predictions(events), "logged_at")
            ),
            _ARM_KEYS,
            "left",
        )
        .select(
            *arms.columns,
            or_zero("n_calls"),
            "error_rate",
            "health_p95_ms",
            or_zero("n_predictions"),
            "mean_score",
            "high_risk_share",
        )
    )


@job
def canary_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each canary with the stable revision on error rate, health check latency and predictions."""
    tables = Tables(spark, data_dir)
    return compare_arms(tables.traffic_changes, tables.calls, tables.events)


def rescore_orders(
    predictions: DataFrame,
    rolled_back: list[str],
    orders: DataFrame,
    model: Model,
    output_dir: str,
) -> DataFrame:
    """Rescore each order whose latest prediction came from a revision in `rolled_back`.

    `predictions` is the output of `traced_predictions`. New predictions are also written to the `corrections`
    table, partitioned by model version. Invalid predictions are masked and not written. Audit events are unchanged.
    """
    affected_predictions = (
        latest_per_key(
            predictions.drop("model_version"), ["order_id"], ["logged_at", "event_id"]
        )
        .filter(F.col("revision").isin(rolled_back))
        .withColumnsRenamed({"risk_score": "old_score", "delay_risk": "old_class"})
    )
    # Orders without valid features get a null `model_no` from the left join, so they are not scored.
    features = valid_orders(orders).select(
        "order_id", *model.features, F.lit(0).alias("model_no")
    )
    new_predictions = predict_routed(
        affected_predictions.join(features, "order_id", "left"),
        [model],
        F.col("model_no"),
    )
    rescored = materialize(
        mask_invalid_predictions(new_predictions, F.col("model_no").isNotNull()).drop(
            *model.features
        )
    )

    path = f"{output_dir}/corrections"
    corrections = OutputTable(
        orders.sparkSession, path, _CORRECTION_COLUMNS, partition="model_version"
    )
    corrections.replace_partition(model.version, rescored.filter(is_delivered()))
    return rescored.select(
        "order_id",
        "revision",
        "event_id",
        "old_score",
        F.col("risk_score").alias("new_score"),
        (F.col("delay_risk") != F.col("old_class")).alias("class_changed"),
    )


@job
def rollback_rescore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Use the current model to rescore orders whose latest score came from a rolled-back revision."""
    tables = Tables(spark, data_dir)
    return rescore_orders(
        traced_predictions(tables.events, tables.calls),
        rolled_back_revisions(tables.traffic_changes, tables.revisions),
        tables.orders,
        tables.model(),
        output_dir or create_scratch_dir(spark, "rescoring"),
    )
