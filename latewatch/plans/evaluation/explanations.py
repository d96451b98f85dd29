"""Partial dependence and permutation importance for any classifier, computed over the full order history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.features import ORDER_SCHEMA, Record, require_features
from latewatch.functions import trees
from latewatch.functions.basics import lookup_constant
from latewatch.functions.risk import sigmoid
from latewatch.model import Model
from latewatch.operators.frames import from_records
from latewatch.operators.metrics import classification_metrics
from latewatch.operators.orders import (
    feature_values,
    select_training_rows,
    valid_orders,
)
from latewatch.operators.quantiles import nearest_rank, rank_values
from latewatch.operators.sampling import with_permuted_columns
from latewatch.operators.scoring import with_decision, with_score
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import Tables

GRID_PERCENTS = (5, 25, 50, 75, 95)

_DEPENDENCE_SCHEMA = "feature_name string, grid_pct int, grid_value double, mean_score double, n_high_risk bigint"
_IMPORTANCE_SCHEMA = (
    "feature_name string, n_orders bigint, base_auc double, shuffled_auc double"
)


def _score_variants(
    orders: DataFrame, model: Classifier, names: Sequence[str], values: Sequence[Column]
) -> DataFrame:
    """Score each order once per `_variant_no` i, with feature `names[i]` replaced by `values[i]`. Needs no shuffle.

    The built-in tree model scores all variants of an order at once. Other classifiers score one row per variant.
    """
    if isinstance(model, Model) and set(names) <= set(model.features):
        margins = F.posexplode(
            trees.counterfactual_margins(model, names, values)
        ).alias("_variant_no", "_margin")
        return with_decision(orders.select("*", margins), sigmoid(F.col("_margin")))
    variants = orders.select(
        "*", F.posexplode(F.array(*values)).alias("_variant_no", "_value")
    )
    replaced_feature = lookup_constant(names, F.col("_variant_no"))
    dtypes = dict(orders.dtypes)
    overrides = {
        name: F.when(
            replaced_feature == name, F.col("_value").cast(dtypes[name])
        ).otherwise(F.col(name))
        for name in names
    }
    return with_decision(
        with_score(variants.withColumns(overrides), model), F.col("risk_score")
    )


def risk_at_percentiles(
    orders: DataFrame, model: Classifier, record: Record = ORDER_SCHEMA
) -> DataFrame:
    """Compute partial dependence over valid orders, setting one feature at a time to each `GRID_PERCENTS` percentile."""
    model.require_features(record.names)
    require_features(orders.columns, record.names)
    features = materialize(valid_orders(orders, record).select(*record.names))
    percentiles = (
        rank_values(
            feature_values(features, record=record), ["field_name"], F.col("value")
        )
        .groupBy("field_name")
        .agg(F.array(*map(nearest_rank, GRID_PERCENTS)))
    )
    grid = [
        (name, *point)
        for name, values in percentiles.collect()
        for point in zip(GRID_PERCENTS, values)
    ]
    if not grid:
        return from_records(orders.sparkSession, [], _DEPENDENCE_SCHEMA)
    names, percents, values = zip(*grid)
    variant_no = F.col("_variant_no")
    return (
        _score_variants(features, model, names, [F.lit(value) for value in values])
        .groupBy(variant_no)
        .agg(
            F.avg("risk_score").alias("mean_score"),
            F.sum("delay_risk").alias("n_high_risk"),
        )
        .select(
            lookup_constant(names, variant_no).alias("feature_name"),
            lookup_constant(percents, variant_no).alias("grid_pct"),
            lookup_constant(values, variant_no).alias("grid_value"),
            "mean_score",
            "n_high_risk",
        )
    )


@job
def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the current model's risk score on each feature."""
    tables = Tables(spark, data_dir)
    return risk_at_percentiles(tables.orders, tables.model())


def auc_lost_by_shuffling(
    orders: DataFrame, model: Classifier, record: Record = ORDER_SCHEMA
) -> DataFrame:
    """Compute the AUC before and after permuting each feature across all labelled orders."""
    names = record.names
    model.require_features(names)
    permuted = with_permuted_columns(
        materialize(select_training_rows(orders, record=record)), names
    )
    # The last variant is the baseline: it replaces a feature with itself, leaving the orders unchanged.
    replaced_features = [*names, names[0]]
    replacements = [*(F.col("donor")[name] for name in names), F.col(names[0])]
    scored = _score_variants(permuted, model, replaced_features, replacements)
    metrics = sorted(classification_metrics(scored, ["_variant_no"]).collect())
    *permuted_metrics, baseline = metrics or [{"n_orders": 0, "auc": None}] * len(
        replaced_features
    )
    auc_records = (
        {
            "feature_name": name,
            "n_orders": baseline["n_orders"],
            "base_auc": baseline["auc"],
            "shuffled_auc": variant["auc"],
        }
        for name, variant in zip(names, permuted_metrics)
    )
    aucs = from_records(orders.sparkSession, auc_records, _IMPORTANCE_SCHEMA)
    return aucs.withColumn("importance", F.col("base_auc") - F.col("shuffled_auc"))


@job
def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance for the current model."""
    tables = Tables(spark, data_dir)
    return auc_lost_by_shuffling(tables.orders, tables.model())
