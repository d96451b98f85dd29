"""Train classifiers other than boosted trees and serve them through the same scoring jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.classifiers.mllib import MllibModel, fit_mllib
from latewatch.features import FEATURE_NAMES
from latewatch.functions.draws import DEFAULT_SEED
from latewatch.operators.orders import select_training_rows
from latewatch.operators.scoring import PREDICTION_FIELDS
from latewatch.plans.scoring.jobs import run_scoring
from latewatch.plans.training.jobs import with_training_metadata
from latewatch.plans.training.linear_fits import fit_formula_model
from latewatch.sources.model_store import load_model, save_model
from latewatch.sources.scratch import create_scratch_dir, working_table
from latewatch.sources.tables import Tables

FORMULA_VERSION = "2.0.0"


def fit_forest(
    rows: DataFrame,
    features: Sequence[str] = FEATURE_NAMES,
    n_trees: int = 30,
    max_depth: int = 7,
    seed: int = DEFAULT_SEED,
) -> MllibModel:
    """Fit an MLlib pipeline of a vector assembler and a random forest on deduplicated, labelled orders."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=5, seed=seed
    )
    return fit_mllib(rows, Pipeline(stages=[assembler, forest]), features)


def run_scoring_per_model(
    requests: DataFrame, model_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Score all requests with each model, write to a subdirectory per model, and return the union of the outcomes.

    All models are loaded before scoring starts, so a missing model fails the job before it writes anything.
    """
    models = {
        name: load_model(requests.sparkSession, path)
        for name, path in model_paths.items()
    }
    outcome_dfs = (
        run_scoring(requests, model, f"{output_dir}/{name}")
        .outcomes()
        .withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), outcome_dfs)


@job
def serve_any_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a logistic regression and a random forest without metadata, then score all requests with both."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "classifiers")
    training_df = working_table(select_training_rows(tables.orders))
    models = {
        "logistic": with_training_metadata(
            fit_formula_model(training_df), FORMULA_VERSION
        ),
        "forest": replace(fit_forest(training_df), metadata=None),
    }
    paths = {name: f"{scratch_dir}/models/{name}" for name in models}
    for name, model in models.items():
        save_model(spark, model, paths[name])
    return run_scoring_per_model(tables.requests, paths, scratch_dir).select(
        "model_name", "intake_id", "outcome", *PREDICTION_FIELDS
    )
