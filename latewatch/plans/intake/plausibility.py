"""Detect distribution shift and outliers in valid requests by comparing them with the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES
from latewatch.functions.risk import stability_index
from latewatch.operators.orders import feature_values, labelled_orders
from latewatch.operators.quantiles import nearest_rank, rank_values
from latewatch.operators.requests import validate_requests
from latewatch.sources.scratch import materialize
from latewatch.sources.tables import Tables

_DECILES = range(10, 100, 10)


def _histograms(
    ranked: DataFrame, deciles: DataFrame, keys: list[str], prefix: str
) -> DataFrame:
    """Compute the size, median and bin counts per group of `rank_values` output, using feature deciles as bin edges."""
    bin_no = sum(
        (F.col(f"p{percent}") < F.col("value")).cast("int") for percent in _DECILES
    )
    bin_counts = (
        F.sum(F.when(F.col("bin_no") == i, F.col("n_rows")).otherwise(0))
        for i in range(len(_DECILES) + 1)
    )
    # The deciles have one row per feature, so they are small enough to broadcast.
    binned = ranked.join(F.broadcast(deciles), "field_name").withColumn(
        "bin_no", bin_no
    )
    return binned.groupBy(*keys).agg(
        F.sum("n_rows").alias(f"{prefix}_size"),
        nearest_rank(50).alias(f"{prefix}_median"),
        F.array(*bin_counts).alias(f"{prefix}_counts"),
    )


def compare_with_training(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Compare valid requests with labelled orders per source and feature, by median and population stability index."""
    keys = ["source_system", "field_name"]
    valid_requests = (
        validate_requests(requests)
        .filter("is_valid")
        .select("intake_id", "source_system", *FEATURE_NAMES)
    )
    request_ranks = rank_values(
        feature_values(valid_requests.distinct(), "source_system"), keys, F.col("value")
    )
    training_ranks = rank_values(
        feature_values(labelled_orders(orders)), ["field_name"], F.col("value")
    )
    decile_aggs = (nearest_rank(percent).alias(f"p{percent}") for percent in _DECILES)
    deciles = materialize(training_ranks.groupBy("field_name").agg(*decile_aggs))
    return (
        _histograms(request_ranks, deciles, keys, "request")
        .join(
            _histograms(training_ranks, deciles, ["field_name"], "training"),
            "field_name",
        )
        .select(
            *keys,
            F.col("request_size").alias("n_requests"),
            "request_median",
            "training_median",
            stability_index(F.col("request_counts"), F.col("training_counts")).alias(
                "stability_index"
            ),
        )
    )


@job
def feature_shift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each integration's feature drift from the training data, such as that caused by a change of units."""
    tables = Tables(spark, data_dir)
    return compare_with_training(tables.requests, tables.orders)


def find_implausible_values(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return feature values in valid requests that fall outside the training range by more than its width.

    The training range is the 1st to 99th percentile of the labelled orders. Tree models silently score
    such outliers the same as the most extreme value seen in training.
    """
    training_ranges = (
        rank_values(
            feature_values(labelled_orders(orders)), ["field_name"], F.col("value")
        )
        .groupBy("field_name")
        .agg(nearest_rank(1).alias("usual_from"), nearest_rank(99).alias("usual_to"))
    )
    width = F.col("usual_to") - F.col("usual_from")
    request_values = feature_values(
        validate_requests(requests).filter("is_valid"),
        "intake_id",
        "source_system",
        "order_id",
    )
    # The ranges have one row per feature, so they are small enough to broadcast.
    return (
        request_values.join(F.broadcast(training_ranges), "field_name")
        .filter(
            ~F.col("value").between(
                F.col("usual_from") - width, F.col("usual_to") + width
            )
        )
        .select(*request_values.columns, "usual_from", "usual_to")
        .distinct()
    )


@job
def implausible_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values in valid requests that are far outside the training range, such as a quantity in the billions."""
    tables = Tables(spark, data_dir)
    return find_implausible_values(tables.requests, tables.orders)
