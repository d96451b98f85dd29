"""Input datasets for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.model import CANDIDATE_MODEL, Model
from latewatch.operators import sampling
from latewatch.operators.orders import has_outcome, labelled_orders, valid_orders
from latewatch.operators.synthetic import with_sampled_labels, with_synthetic_features
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import Tables


@job
def synth_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic features for every order id in the history. The features are deterministic per id."""
    return with_synthetic_features(
        Tables(spark, data_dir).orders.select("order_id").distinct()
    )


@job
def draw_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a label for every valid order from the noisy risk formula, for training without ground truth."""
    sampled = with_sampled_labels(valid_orders(Tables(spark, data_dir).orders))
    return sampled.select(
        "order_id", "base_probability", "noise", "delay_probability", "drawn_label"
    )


def build_feature_table(orders: DataFrame, model: Model) -> DataFrame:
    """Return each valid order's `feature_values` as doubles in the model's feature order, and its `label` if known."""
    model.require_features(orders.columns)
    return valid_orders(orders).select(
        "order_id",
        F.array(*(F.col(name).cast("double") for name in model.features)).alias(
            "feature_values"
        ),
        F.when(has_outcome(), F.col("label")).alias("label"),
    )


@job
def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate model's feature table from the order history, with the label in a separate column."""
    tables = Tables(spark, data_dir)
    return build_feature_table(tables.orders, tables.model(CANDIDATE_MODEL))


@job
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled order to train or test in an exact 80/20 split, stratified by label."""
    orders = materialize(
        labelled_orders(Tables(spark, data_dir).orders).select("order_id", "label")
    )
    split_name = F.when(F.col("is_test"), "test").otherwise("train").alias("split_name")
    return sampling.stratified_split(orders).select(
        "order_id", "label", split_name, "label_test_size"
    )
