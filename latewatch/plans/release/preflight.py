"""Checks to run before a model receives any traffic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.base import Classifier
from latewatch.functions.basics import or_zero
from latewatch.functions.risk import risk_class
from latewatch.model import Model
from latewatch.operators.frames import from_records
from latewatch.operators.orders import valid_orders
from latewatch.operators.scoring import (
    predict_with_each_model,
    risk_summary_aggs,
    with_score,
)
from latewatch.sources.model_store import load_model, save_model, filter_servable
from latewatch.sources.scratch import create_scratch_dir
from latewatch.sources.tables import Tables

SCORE_SHIFT_THRESHOLD = 0.03

_MODEL_COLUMNS = """
    artifact_path string, model_version string, trained_at timestamp, feature_list array<string>, n_trees int"""


def describe_models(orders: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return each model's metadata and score summary over all valid orders. Unservable models score no orders."""
    records = (
        {
            "artifact_path": path,
            "model_version": model.version,
            "trained_at": model.metadata and model.metadata.trained_at,
            "feature_list": model.features,
            "n_trees": len(model.trees),
        }
        for path, model in models.items()
    )
    metadata_df = from_records(orders.sparkSession, records, _MODEL_COLUMNS)
    scored_df = predict_with_each_model(
        valid_orders(orders), filter_servable(models), "artifact_path", []
    )
    summary_df = scored_df.groupBy("artifact_path").agg(
        F.count("*").alias("n_scored"), *risk_summary_aggs()
    )
    joined_df = metadata_df.join(summary_df, "artifact_path", "left")
    return joined_df.select(
        *metadata_df.columns, or_zero("n_scored"), or_zero("n_high_risk"), "mean_score"
    )


@job
def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload every stored model, then report the copy's metadata and scores on the order history."""
    tables = Tables(spark, data_dir)
    reloaded_models = {}
    for path, model in tables.all_models().items():
        model_dir = create_scratch_dir(spark, "model")
        save_model(spark, model, model_dir)
        reloaded_models[path] = load_model(spark, model_dir)
    return describe_models(tables.orders, reloaded_models)


def compare_predictions(
    orders: DataFrame, current: Classifier, candidate: Classifier
) -> DataFrame:
    """Compare two models' predictions on the same valid orders, grouped by the risk class that `current` predicts."""
    scored_df = with_score(
        with_score(valid_orders(orders), current, "old"), candidate, "new"
    )
    current_score = F.col("old")
    candidate_score = F.col("new")
    abs_shift = F.abs(candidate_score - current_score)
    grouped_by_class = scored_df.groupBy(
        risk_class(current_score).alias("current_class")
    )
    return grouped_by_class.agg(
        F.count("*").alias("n_orders"),
        F.count_if(risk_class(candidate_score) != risk_class(current_score)).alias(
            "n_flipped"
        ),
        F.count_if(abs_shift >= SCORE_SHIFT_THRESHOLD).alias("n_shifted"),
        F.avg(current_score).alias("mean_current_score"),
        F.avg(candidate_score).alias("mean_candidate_score"),
        F.avg(abs_shift).alias("mean_abs_shift"),
        F.max(abs_shift).alias("max_abs_shift"),
    )


@job
def prediction_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score shifts and risk class changes that the candidate model would cause."""
    tables = Tables(spark, data_dir)
    return compare_predictions(tables.orders, *tables.current_and_candidate().values())
