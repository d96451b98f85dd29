"""Experiments that fit multiple models. Models are fitted in small batches that share passes over the orders."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES, ORDER_SCHEMA, Record
from latewatch.functions import draws, utc
from latewatch.functions.basics import translate
from latewatch.model import Model
from latewatch.operators.boosting import (
    DEFAULT_BOOSTING_PARAMS,
    MODELS_PER_PASS,
    BoostingParams,
    fit_models,
)
from latewatch.operators.frames import explode_variants, from_records
from latewatch.operators.metrics import (
    METRIC_NAMES,
    classification_metrics,
    label_count_aggs,
)
from latewatch.operators.orders import select_training_rows
from latewatch.operators.sampling import stratified_folds, stratified_split
from latewatch.operators.scoring import predict_routed, predict_with_each_model
from latewatch.plans.training.jobs import (
    Learner,
    with_training_metadata,
    fit_with_learner,
)
from latewatch.sources.model_store import save_model
from latewatch.sources.scratch import create_scratch_dir, working_table
from latewatch.sources.tables import Tables

_TUNING_COLUMNS = """
    max_depth int, n_trees int, n_train bigint, n_test bigint, auc double, f1_score double, is_best boolean"""
_BACKTEST_COLUMNS = "month_start date, n_train bigint, n_test bigint, retrained_auc double, stored_auc double"


def run_cross_validation(
    orders: DataFrame,
    output_dir: str,
    n_folds: int = 5,
    learner: Learner = DEFAULT_BOOSTING_PARAMS,
    record_schema: Record = ORDER_SCHEMA,
) -> DataFrame:
    """Return an out-of-fold score for every labelled order, using any learner.

    Writes the scores to a new `scores` table and the per-fold metrics to `fold_metrics`.
    """
    fold_no = F.col("fold_no")
    folds = stratified_folds(
        working_table(select_training_rows(orders, record=record_schema)), n_folds
    )
    if isinstance(learner, BoostingParams) and record_schema.names == FEATURE_NAMES:
        models = fit_models(
            folds, [(fold_no != held_out, learner) for held_out in range(n_folds)]
        )
    else:
        models = [
            fit_with_learner(
                learner, folds.filter(fold_no != held_out), record_schema.names
            )
            for held_out in range(n_folds)
        ]
    scored = predict_routed(folds, models, fold_no).select(
        "order_id", "label", "fold_no", "risk_score", "delay_risk"
    )
    scored.write.parquet(f"{output_dir}/scores")

    scores = orders.sparkSession.read.schema(scored.schema).parquet(
        f"{output_dir}/scores"
    )
    metrics = classification_metrics(scores, ["fold_no"]).select(
        "fold_no", "n_orders", *METRIC_NAMES
    )
    metrics.write.parquet(f"{output_dir}/fold_metrics")
    return scores


@job
def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold scores for the order history using stratified five-fold cross-validation."""
    return run_cross_validation(
        Tables(spark, data_dir).orders, create_scratch_dir(spark, "cross-validation")
    )


def run_tuning(
    orders: DataFrame,
    model_path: str,
    depths: Sequence[int] = (2, 3, 4),
    tree_counts: Sequence[int] = (25, 50, 100),
) -> DataFrame:
    """Grid search over depth and tree count on a single holdout set, and save the model with the highest AUC.

    Ties are broken by fewer trees, then by lower depth. A smaller ensemble is a prefix of a larger
    one, so only one fit per depth is needed.
    """
    split = stratified_split(working_table(select_training_rows(orders)))
    training = split.filter(~F.col("is_test"))
    holdout = split.filter("is_test")
    full_models = fit_models(
        training,
        [(F.lit(True), BoostingParams(max(tree_counts), depth)) for depth in depths],
    )
    models_by_depth = dict(zip(depths, full_models))
    param_grid = [
        BoostingParams(n_trees, depth)
        for n_trees, depth in sorted(product(tree_counts, depths))
    ]
    models = {
        i: models_by_depth[params.max_depth].first_trees(params.n_trees)
        for i, params in enumerate(param_grid)
    }

    scored = predict_with_each_model(holdout, models, "setting_no", ["label"])
    metrics = {
        row["setting_no"]: row
        for row in classification_metrics(scored, ["setting_no"]).collect()
    }
    best = max(models, key=lambda i: metrics[i]["auc"] or 0.0)
    save_model(
        orders.sparkSession,
        with_training_metadata(models[best], "tuned", param_grid[best], metrics[best]),
        model_path,
    )

    split_sizes = {"n_train": training.count(), "n_test": metrics[best]["n_orders"]}
    results = (
        {
            **asdict(param_grid[i]),
            **metrics[i].asDict(),
            **split_sizes,
            "is_best": i == best,
        }
        for i in models
    )
    return from_records(orders.sparkSession, results, _TUNING_COLUMNS)


@job
def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout metrics for a grid of tree depths and counts around the default hyperparameters."""
    return run_tuning(
        Tables(spark, data_dir).orders, create_scratch_dir(spark, "model")
    )


def _training_sizes_by_month(orders: DataFrame) -> dict[date, int]:
    """Count the outcomes known at the start of each order month, skipping months where they lack either class."""
    grouped = orders.groupingSets(
        [["month_start"], ["known_in"]], "month_start", "known_in"
    )
    counts = grouped.agg(*label_count_aggs()).collect()
    train_sizes = {}
    for month in sorted(row["month_start"] for row in counts if row["month_start"]):
        prior_counts = [
            row for row in counts if row["known_in"] and row["known_in"] < month
        ]
        n_late = sum(row["late"] for row in prior_counts)
        n_on_time = sum(row["on_time"] for row in prior_counts)
        if n_late and n_on_time:
            train_sizes[month] = n_late + n_on_time
    return train_sizes


def _backtest_months(
    df: DataFrame, months: Sequence[date], baseline_model: Model, params: BoostingParams
) -> DataFrame:
    known_in = F.col("known_in")
    retrained = fit_models(
        df.filter(known_in < max(months)),
        [(known_in < month, params) for month in months],
    )
    month_model_no = translate(
        {month: i for i, month in enumerate(months)}, F.col("month_start")
    )
    variants = [
        {"is_retrained": True, "model_no": month_model_no},
        {"is_retrained": False, "model_no": len(retrained)},
    ]
    holdout = explode_variants(
        df.filter(F.col("month_start").isin(*months)),
        ["month_start", "label", *FEATURE_NAMES],
        variants,
    )
    scored = predict_routed(holdout, [*retrained, baseline_model], F.col("model_no"))
    return (
        classification_metrics(scored, ["month_start", "is_retrained"])
        .groupBy("month_start")
        .agg(
            F.max("n_orders").alias("n_test"),
            F.max(F.when(F.col("is_retrained"), F.col("auc"))).alias("retrained_auc"),
            F.max(F.when(~F.col("is_retrained"), F.col("auc"))).alias("stored_auc"),
        )
    )


def run_backtest(
    orders: DataFrame,
    baseline_model: Model,
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Compare the monthly AUC of `baseline_model` with a model fitted on orders placed and closed before each month.

    Months are fitted and evaluated in batches, so a longer history needs more passes but no more memory.
    """
    known_in = F.when(
        F.col("closed_at").isNotNull(), utc.month(F.greatest("ordered_at", "closed_at"))
    )
    dated_orders = orders.filter(F.col("ordered_at").isNotNull())
    with_months = dated_orders.withColumns(
        {"month_start": utc.month("ordered_at"), "known_in": known_in}
    )
    labelled = working_table(
        select_training_rows(with_months, "month_start", "known_in").drop("order_id")
    )
    train_sizes = _training_sizes_by_month(labelled)
    results = []
    for start in range(0, len(train_sizes), MODELS_PER_PASS):
        metrics = _backtest_months(
            labelled,
            list(train_sizes)[start : start + MODELS_PER_PASS],
            baseline_model,
            params,
        )
        results += [
            {**row.asDict(), "n_train": train_sizes[row["month_start"]]}
            for row in metrics.collect()
        ]
    return from_records(orders.sparkSession, results, _BACKTEST_COLUMNS)


@job
def monthly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining against the current model."""
    tables = Tables(spark, data_dir)
    return run_backtest(tables.orders, tables.model())


def run_learning_curve(
    orders: DataFrame,
    percents: Sequence[int] = (1, 10, 30, 100),
    params: BoostingParams = DEFAULT_BOOSTING_PARAMS,
) -> DataFrame:
    """Fit models on nested random samples of the training set and evaluate them on a single holdout set.

    Samples too small to contain both classes are omitted from the result.
    """
    split = stratified_split(working_table(select_training_rows(orders)))
    training = split.filter(~F.col("is_test"))
    holdout = split.filter("is_test")
    bucket = draws.uniform_integer("order_id", "learning curve", 1, 100)
    min_buckets = [
        min_bucket
        for _, min_bucket in training.groupBy("label").agg(F.min(bucket)).collect()
    ]
    sample_filters = {
        percent: bucket <= percent
        for percent in percents
        if percent >= max(min_buckets, default=100)
    }
    models = fit_models(
        training, [(in_sample, params) for in_sample in sample_filters.values()]
    )
    sample_sizes = training.agg(*map(F.count_if, sample_filters.values())).first()

    scored = predict_with_each_model(
        holdout, dict(zip(sample_filters, models)), "train_percent", ["label"]
    )
    n_train = translate(
        dict(zip(sample_filters, sample_sizes)), F.col("train_percent")
    ).cast("bigint")
    return classification_metrics(scored, ["train_percent"]).select(
        "train_percent",
        n_train.alias("n_train"),
        F.col("n_orders").alias("n_test"),
        *METRIC_NAMES,
    )


@job
def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout metrics for increasing training set sizes, to show whether more data helps."""
    return run_learning_curve(Tables(spark, data_dir).orders)
