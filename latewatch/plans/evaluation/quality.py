"""Evaluate the predictive performance of stored models on labelled orders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions import trees, utc
from latewatch.functions.basics import lookup_constant
from latewatch.functions.risk import score_bin, sigmoid
from latewatch.model import Model
from latewatch.operators.frames import from_records
from latewatch.operators.metrics import (
    METRIC_NAMES,
    bounded_auc,
    precision_recall_f1,
    classification_metrics,
    label_count_aggs,
    paired_auc_interval,
    roc_points,
)
from latewatch.operators.orders import has_outcome, labelled_orders
from latewatch.operators.scoring import predict_with_each_model, score_orders
from latewatch.operators.stages import quality_by_stage
from latewatch.sources.model_store import filter_servable
from latewatch.sources.tables import Tables


def _scored_history(tables: Tables) -> DataFrame:
    """Score the labelled orders with the current model."""
    return score_orders(tables.orders.filter(has_outcome()), tables.model())


def compare_models(orders: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute each model's confusion matrix and classification metrics on the same labelled orders."""
    scored = predict_with_each_model(
        labelled_orders(orders), dict(enumerate(models.values())), "model_no", ["label"]
    )
    path = lookup_constant(list(models), F.col("model_no")).alias("artifact_path")
    version = lookup_constant(
        [model.version for model in models.values()], F.col("model_no")
    ).alias("model_version")
    return classification_metrics(scored, ["model_no"]).select(
        path, version, "tp", "fp", "fn", "tn", *METRIC_NAMES
    )


@job
def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every servable model on the order history."""
    tables = Tables(spark, data_dir)
    return compare_models(tables.orders, filter_servable(tables.all_models()))


@job
def metrics_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's metrics per vendor to show where it underperforms."""
    metrics = classification_metrics(
        _scored_history(Tables(spark, data_dir)), ["vendor_id"]
    )
    return metrics.select("vendor_id", "n_orders", "n_late", *METRIC_NAMES)


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's full ROC and precision curves without binning."""
    return roc_points(_scored_history(Tables(spark, data_dir)))


def _highest_threshold_met(score: Column) -> Column:
    """Return the largest integer percentage p with score >= p / 100.

    Flooring 100 * score can be off by one due to floating-point error.
    """
    nearest_pct = F.rint(score * 100).cast("int")
    return F.when(score >= nearest_pct / 100, nearest_pct).otherwise(nearest_pct - 1)


def sweep_thresholds(orders: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute metrics per model and integer `threshold_pct`. `is_best` marks the lowest threshold with the best F1."""
    scored = predict_with_each_model(
        labelled_orders(orders), models, "artifact_path", ["label"]
    )
    thresholds = (
        {"artifact_path": path, "threshold_pct": percent}
        for path in models
        for percent in range(101)
    )
    # Placeholder rows ensure every threshold has a group. Their null labels do not affect the counts.
    placeholders = from_records(
        orders.sparkSession,
        thresholds,
        "artifact_path string, threshold_pct int, label int",
    )
    counts = (
        scored.select(
            "artifact_path",
            _highest_threshold_met(F.col("risk_score")).alias("threshold_pct"),
            "label",
        )
        .unionByName(placeholders)
        .groupBy("artifact_path", "threshold_pct")
        .agg(*label_count_aggs())
    )
    model_window = Window.partitionBy("artifact_path")
    tp, fp = (
        F.sum(name).over(model_window.orderBy(F.desc("threshold_pct")))
        for name in ("late", "on_time")
    )
    fn = F.sum("late").over(model_window) - tp
    return counts.select(
        "artifact_path",
        "threshold_pct",
        (tp + fp).alias("n_flagged"),
        fp.alias("n_false_alarms"),
        fn.alias("n_missed"),
        *precision_recall_f1(tp, fp, fn),
    ).withColumn(
        "is_best",
        F.row_number().over(model_window.orderBy(F.desc("f1_score"), "threshold_pct"))
        == 1,
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the current and candidate models at each decision threshold from 0% to 100%."""
    tables = Tables(spark, data_dir)
    return sweep_thresholds(tables.orders, tables.current_and_candidate())


def monthly_calibration(scored: DataFrame) -> DataFrame:
    """Compute calibration metrics per `ordered_at` month across ten equal-width score bins."""
    score, label = F.col("risk_score"), F.col("label")
    return scored.groupBy(
        utc.month("ordered_at").alias("month_start"),
        score_bin(score).alias("score_bin"),
    ).agg(
        F.count("*").alias("n_orders"),
        F.avg(score).alias("mean_score"),
        F.avg(label).alias("late_rate"),
        F.avg((score - label) * (score - label)).alias("brier_score"),
        F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("delay_risk") == label).cast("int")).alias("accuracy"),
    )


@job
def calibration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current model's calibration against observed delay rates by month."""
    return monthly_calibration(_scored_history(Tables(spark, data_dir)))


@job
def staged_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's loss and accuracy after each boosting stage to show how many trees it needs."""
    tables = Tables(spark, data_dir)
    return quality_by_stage(labelled_orders(tables.orders), tables.model())


def weekly_auc(orders: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute `bounded_auc` per model and `ordered_at` week."""
    dated_orders = labelled_orders(orders.filter(F.col("ordered_at").isNotNull()))
    scored = predict_with_each_model(
        dated_orders,
        models,
        "artifact_path",
        ["label", utc.utc_week_start("ordered_at").alias("week_start")],
    )
    return bounded_auc(scored, ["artifact_path", "week_start"])


@job
def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the current and candidate models' weekly AUC with guaranteed bounds, without sorting scores."""
    tables = Tables(spark, data_dir)
    return weekly_auc(tables.orders, tables.current_and_candidate())


def auc_gain(orders: DataFrame, current: Model, candidate: Model) -> DataFrame:
    """Return one row with both models' AUC and a 95% confidence interval for the gain.

    If the interval contains 0, the difference is not statistically significant.
    """
    scores = {
        "current": sigmoid(trees.margin(current)),
        "candidate": sigmoid(trees.margin(candidate)),
    }
    return paired_auc_interval(
        labelled_orders(orders).withColumns(scores), "current", "candidate"
    )


@job
def auc_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the candidate model's AUC differs significantly from the current model's."""
    tables = Tables(spark, data_dir)
    return auc_gain(tables.orders, *tables.current_and_candidate().values())
