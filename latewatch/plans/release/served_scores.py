"""Monitor the online service's logged predictions for silent failures that shift scores without raising errors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES
from latewatch.functions import utc
from latewatch.functions.basics import translate
from latewatch.functions.risk import SCORE_BINS, score_bin
from latewatch.model import Model
from latewatch.operators.audit import logged_predictions, traced_predictions
from latewatch.operators.deployments import resolve_deployments
from latewatch.operators.drift import drift_by_day
from latewatch.operators.frames import latest_per_key, collect_config_table
from latewatch.operators.joins import skew_aware_join
from latewatch.operators.metrics import METRIC_NAMES, classification_metrics
from latewatch.operators.orders import deduplicate_orders, has_outcome, valid_orders
from latewatch.operators.scoring import predict_routed
from latewatch.sources.model_store import filter_servable
from latewatch.sources.tables import Tables

REPLAY_TOLERANCE = 1e-9


def compute_histograms_by_version(events: DataFrame) -> DataFrame:
    """Return one row per model version and score bin, including empty bins. The most used version is the baseline."""
    bin_counts = F.array(*(F.count_if(F.col("bin") == i) for i in range(SCORE_BINS)))
    histograms_df = (
        logged_predictions(events)
        .filter(F.col("model_version").isNotNull())
        .select(
            "event_id", "model_version", score_bin(F.col("risk_score")).alias("bin")
        )
        .distinct()
        .groupBy("model_version")
        .agg(F.count("*").alias("total"), bin_counts.alias("counts"))
    )
    baseline_df = (
        histograms_df.orderBy(F.desc("total"), "model_version")
        .limit(1)
        .select(F.struct("*"))
    )
    bins_df = histograms_df.select(
        "*", F.posexplode("counts").alias("score_bin", "n_predictions")
    )
    share = F.col("n_predictions") / F.col("total")
    baseline_share = F.get("baseline.counts", "score_bin") / F.col("baseline.total")
    return bins_df.withColumn("baseline", baseline_df.scalar()).select(
        "model_version",
        "score_bin",
        "n_predictions",
        share.alias("share"),
        F.col("baseline.model_version").alias("baseline_version"),
        baseline_share.alias("baseline_share"),
        (share - baseline_share).alias("share_diff"),
    )


@job
def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model version's histogram of served scores with that of the most used version."""
    return compute_histograms_by_version(Tables(spark, data_dir).events)


@job
def daily_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each day's served scores from the preceding week to detect silent shifts."""
    predictions_df = logged_predictions(Tables(spark, data_dir).events)
    return drift_by_day(
        predictions_df.select(
            "event_id", utc.day("logged_at").alias("log_date"), "risk_score"
        ).distinct()
    )


def replay_predictions(
    events: DataFrame,
    calls: DataFrame,
    orders: DataFrame,
    deployments: DataFrame,
    models: Mapping[str, Model],
) -> DataFrame:
    """Compare logged scores with a replay by each revision's stored model, grouped by revision and replayed class."""
    replayable_deployments = [
        row
        for row in collect_config_table(deployments)
        if row["resolved_path"] in models
    ]
    model_index_by_revision = {
        row["revision"]: list(models).index(row["resolved_path"])
        for row in replayable_deployments
    }
    runtime_tags = {
        row["revision"]: row["runtime_tag"] for row in replayable_deployments
    }
    revision = F.col("revision")

    traced_df = traced_predictions(
        events.filter(revision.isin(list(model_index_by_revision))), calls
    )
    served_df = (
        skew_aware_join(
            traced_df,
            valid_orders(orders).select("order_id", *FEATURE_NAMES),
            ["order_id"],
            profile=calls,
        )
        .withColumnsRenamed(
            {"risk_score": "logged_score", "delay_risk": "logged_class"}
        )
        .select(
            "order_id",
            "event_id",
            revision,
            "logged_score",
            "logged_class",
            *FEATURE_NAMES
        )
        .distinct()
    )
    abs_diff = F.abs(F.col("risk_score") - F.col("logged_score"))
    score_gap = F.when(abs_diff > REPLAY_TOLERANCE, abs_diff).otherwise(0.0)
    return (
        predict_routed(
            served_df,
            list(models.values()),
            translate(model_index_by_revision, revision).cast("int"),
        )
        .groupBy(revision, F.col("delay_risk").alias("replay_class"))
        .agg(
            translate(runtime_tags, revision).cast("string").alias("runtime_tag"),
            F.count("*").alias("n_replayed"),
            F.count_if(score_gap > 0).alias("n_mismatched"),
            F.count_if(F.col("logged_class") != F.col("delay_risk")).alias("n_flipped"),
            F.avg(score_gap).alias("mean_gap"),
            F.max(score_gap).alias("max_gap"),
        )
    )


@job
def runtime_parity_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay served predictions with the stored models to find runtimes that silently changed the scores."""
    tables = Tables(spark, data_dir)
    deployments_df = resolve_deployments(tables.revisions, tables.registry)
    return replay_predictions(
        tables.events,
        tables.calls,
        tables.orders,
        deployments_df,
        filter_servable(tables.all_models()),
    )


def measure_live_quality(
    events: DataFrame, calls: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each revision's classification metrics from its latest prediction per order before the order closed."""
    closed_orders_df = deduplicate_orders(
        orders.filter(has_outcome() & F.col("closed_at").isNotNull())
    )
    outcomes_df = closed_orders_df.select("order_id", "closed_at", "label")
    labeled_predictions_df = (
        skew_aware_join(
            traced_predictions(events, calls), outcomes_df, ["order_id"], profile=calls
        )
        .filter(F.col("logged_at") < F.col("closed_at"))
        .drop("closed_at", "model_version")
    )
    latest_predictions_df = latest_per_key(
        labeled_predictions_df, ["order_id", "revision"], ["logged_at", "event_id"]
    )
    return classification_metrics(latest_predictions_df, ["revision"]).select(
        "revision", "n_orders", "n_late", *METRIC_NAMES
    )


@job
def live_quality_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predictions served to buyers against the actual order outcomes, per revision."""
    tables = Tables(spark, data_dir)
    return measure_live_quality(tables.events, tables.calls, tables.orders)
