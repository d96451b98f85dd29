"""Jobs that train and save models."""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import FEATURE_NAMES, ORDER_SCHEMA, Record
from latewatch.model import Model
from latewatch.operators.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    BoostingParams,
    SingleLabelError,
    fit_model,
    refit_leaves,
)
from latewatch.operators.frames import from_records
from latewatch.operators.histogram_boosting import fit_histogram_boosting
from latewatch.operators.metrics import classification_metrics
from latewatch.operators.orders import is_labelled_order, select_training_rows
from latewatch.operators.sampling import chronological_split, stratified_split
from latewatch.operators.scoring import (
    PREDICTION_FIELDS,
    predict,
    predict_with_each_model,
)
from latewatch.operators.synthetic import generate_training_orders
from latewatch.plans.scoring.jobs import run_scoring
from latewatch.sources.model_store import load_model, save_model
from latewatch.sources.scratch import create_scratch_dir, working_table
from latewatch.sources.tables import Tables

FIRST_VERSION = "1.0.0"

# Either boosting hyperparameters, or a function that fits any other classifier given labelled rows and feature names.
Learner = BoostingParams | Callable[[DataFrame, Sequence[str]], Classifier]

_SUMMARY_COLUMNS = """
    model_version string, n_samples bigint, n_train bigint, n_test bigint, positive_share double,
    accuracy double, precision double, recall double, f1_score double, auc double"""
_NODE_COLUMNS = """
    tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, node_value double"""
_PROMOTION_COLUMNS = """
    n_train bigint, n_test bigint, holdout_from timestamp, current_auc double, challenger_auc double,
    promoted boolean, serving_version string"""
_LEAF_COLUMNS = "tree_no int, node_no int, n_orders bigint, new_value double, new_base_margin double"


def with_training_metadata(
    model: Classifier,
    version: str,
    params: BoostingParams | None = None,
    metrics: Row | None = None,
) -> Classifier:
    """Return the model with its version, holdout metrics and hyperparameters, and `trained_at` set to now."""
    return model.with_metadata(
        version=version,
        trained_at=datetime.now(UTC),
        f1_score=metrics and metrics["f1_score"],
        auc=metrics and metrics["auc"],
        settings=params and asdict(params),
    )


def _compute_split_stats(split: DataFrame, *extra_aggs: Column) -> dict[str, Any]:
    is_test = F.col("is_test")
    stats = split.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        *extra_aggs,
    )
    return stats.toArrow().to_pylist()[0]


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> Model:
    """Fit boosted trees on any features. The six standard features use a booster that needs far fewer passes."""
    if tuple(features) == FEATURE_NAMES:
        return fit_model(df, params)
    return fit_histogram_boosting(df, features, params)


def fit_with_learner(
    learner: Learner, df: DataFrame, features: Sequence[str]
) -> Classifier:
    return (
        fit_trees(df, features, learner)
        if isinstance(learner, BoostingParams)
        else learner(df, features)
    )


def _train_and_save(
    df: DataFrame,
    model_path: str,
    version: str,
    learner: Learner,
    features: Sequence[str] = FEATURE_NAMES,
) -> DataFrame:
    spark, is_test = df.sparkSession, F.col("is_test")
    split = stratified_split(working_table(df))
    params = learner if isinstance(learner, BoostingParams) else None
    model = fit_with_learner(learner, split.filter(~is_test), features)
    metrics = classification_metrics(predict(split.filter(is_test), model)).first()
    save_model(
        spark, with_training_metadata(model, version, params, metrics), model_path
    )
    stats = _compute_split_stats(
        split, F.count("*").alias("n_samples"), F.avg("label").alias("positive_share")
    )
    return from_records(
        spark,
        [{"model_version": version, **stats, **metrics.asDict()}],
        _SUMMARY_COLUMNS,
    )


def run_training(
    orders: DataFrame,
    model_path: str,
    version: str = FIRST_VERSION,
    learner: Learner = DEFAULT_BOOSTING_PARAMS,
    record_schema: Record = ORDER_SCHEMA,
) -> DataFrame:
    """Fit on 80% of the labelled orders, evaluate on the rest, save the model without refitting and return a summary row.

    `n_skipped` counts the orders that had an invalid feature or no outcome.
    """
    summary = _train_and_save(
        select_training_rows(orders, record=record_schema),
        model_path,
        version,
        learner,
        record_schema.names,
    )
    skipped = orders.filter(~F.coalesce(is_labelled_order(record_schema), F.lit(False)))
    n_skipped = skipped.select("order_id").distinct().count()
    return summary.select(
        "model_version",
        F.lit(n_skipped).cast("bigint").alias("n_skipped"),
        *summary.columns[1:],
    )


@job
def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model on the order history, and return the training summary."""
    return run_training(
        Tables(spark, data_dir).orders, create_scratch_dir(spark, "model")
    ).drop("positive_share")


def run_synthetic_training(
    order_ids: DataFrame,
    model_path: str,
    version: str = FIRST_VERSION,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Train like `run_training`, on one synthetic order for each of the distinct `order_id` values."""
    return _train_and_save(
        generate_training_orders(order_ids), model_path, version, params
    )


@job
def train_on_synthetic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on one synthetic order per order id in the history, and return the training summary."""
    order_ids = Tables(spark, data_dir).orders.select("order_id").distinct()
    return run_synthetic_training(order_ids, create_scratch_dir(spark, "model"))


@job
def train_publish_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then return its predictions for all valid requests."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "train-and-score")
    run_training(tables.orders, f"{scratch_dir}/model")
    outputs = run_scoring(
        tables.requests, load_model(spark, f"{scratch_dir}/model"), scratch_dir
    )
    return outputs.predictions.read().select("intake_id", *PREDICTION_FIELDS)


@job
def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on all labelled orders and return its tree nodes."""
    model = fit_model(
        working_table(select_training_rows(Tables(spark, data_dir).orders))
    )
    nodes = from_records(spark, model.to_record()["nodes"], _NODE_COLUMNS)
    return nodes.withColumns(
        {
            "base_margin": F.lit(model.base_margin),
            "learning_rate": F.lit(model.learning_rate),
        }
    )


def run_retraining(
    orders: DataFrame,
    serving_path: str,
    challenger_path: str,
    version: str,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Fit a challenger on the older orders, and promote it only if it beats the serving model's AUC on the newest 20%.

    The challenger is saved either way, and `roll_back_model(serving_path)` undoes a promotion.
    """
    spark = orders.sparkSession
    is_test = F.col("is_test")
    serving_model = load_model(spark, serving_path)
    dated_orders = select_training_rows(
        orders.filter(F.col("ordered_at").isNotNull()), "ordered_at"
    )
    split = working_table(chronological_split(dated_orders).drop("order_id"))
    new_model = fit_model(split.filter(~is_test), params)

    scored = predict_with_each_model(
        split.filter(is_test),
        {"current": serving_model, "challenger": new_model},
        "role",
        ["label"],
    )
    metrics = {
        row["role"]: row for row in classification_metrics(scored, ["role"]).collect()
    }
    aucs = {f"{role}_auc": row["auc"] for role, row in metrics.items()}
    promoted = (
        None not in aucs.values() and aucs["challenger_auc"] > aucs["current_auc"]
    )

    challenger = with_training_metadata(
        new_model, version, params, metrics["challenger"]
    )
    save_model(spark, challenger, challenger_path)
    if promoted:
        save_model(spark, challenger, serving_path)

    stats = _compute_split_stats(
        split, F.min(F.when(is_test, F.col("ordered_at"))).alias("holdout_from")
    )
    summary = {
        **stats,
        **aucs,
        "promoted": promoted,
        "serving_version": load_model(spark, serving_path).version,
    }
    return from_records(spark, [summary], _PROMOTION_COLUMNS)


@job
def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a retrained challenger against the current model and return the promotion decision."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "retraining")
    save_model(spark, tables.model(), f"{scratch_dir}/serving")
    return run_retraining(
        tables.orders,
        f"{scratch_dir}/serving",
        f"{scratch_dir}/challenger",
        "retrained",
    )


def run_leaf_refresh(orders: DataFrame, model: Model, model_path: str) -> DataFrame:
    """Refit the model's leaf values on all labelled orders, save it as a new version and return one row per leaf.

    Tree splits are unchanged. Unless both classes are present, nothing is saved and the result is empty.
    """
    spark = orders.sparkSession
    model.require_features(orders.columns)
    try:
        refreshed, leaf_sizes = refit_leaves(
            working_table(select_training_rows(orders)), model
        )
    except SingleLabelError:
        return from_records(spark, [], _LEAF_COLUMNS)
    save_model(
        spark,
        with_training_metadata(refreshed, f"{model.version}+refreshed"),
        model_path,
    )
    leaves = (
        {
            "tree_no": tree_no,
            "node_no": node_no,
            "n_orders": n_orders,
            "new_value": refreshed.trees[tree_no][node_no].node_value,
            "new_base_margin": refreshed.base_margin,
        }
        for tree_no, sizes in enumerate(leaf_sizes)
        for node_no, n_orders in sizes.items()
    )
    return from_records(spark, leaves, _LEAF_COLUMNS)


@job
def refresh_leaf_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the current model's leaf values on the order history, keeping its splits, and return the leaves."""
    tables = Tables(spark, data_dir)
    return run_leaf_refresh(
        tables.orders, tables.model(), create_scratch_dir(spark, "model")
    )
