"""Synthetic orders and labels for training before real data exists. Random values are deterministic per `order_id`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions import draws
from latewatch.functions.draws import DEFAULT_SEED
from latewatch.functions.risk import formula_margin, sigmoid

LABEL_NOISE_STDDEV = 0.5


def with_synthetic_features(
    order_ids: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add the six feature columns, each sampled independently."""

    def sample_days(
        name: str, mean: float, stddev: float, low: float, high: float
    ) -> Column:
        return draws.clip(
            draws.normal("order_id", name, mean, stddev, seed), low, high
        ).alias(name)

    def sample_rate(name: str, a: int, b: int) -> Column:
        return draws.beta("order_id", name, a, b, seed).alias(name)

    # The feature distributions model a typical order book.
    return order_ids.select(
        "*",
        draws.uniform_integer(
            "order_id", "order_qty", low=10, high=4999, seed=seed
        ).alias("order_qty"),
        sample_days("lead_time_days", mean=14, stddev=5, low=1, high=60),
        sample_rate("vendor_reliability_score", a=5, b=2),
        sample_days("days_until_due", mean=10, stddev=4, low=0.5, high=45),
        sample_rate("historical_delay_rate", a=2, b=5),
        sample_days("inventory_buffer_days", mean=5, stddev=2, low=0, high=30),
    )


def with_sampled_labels(orders: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add `drawn_label`, a Bernoulli sample of `delay_probability`: the sigmoid of the formula margin plus `noise`."""
    noise = draws.normal("order_id", "noise", 0.0, LABEL_NOISE_STDDEV, seed)
    is_late = draws.uniform("order_id", "label", seed) < F.col("delay_probability")
    return (
        orders.withColumns(
            {"base_probability": sigmoid(formula_margin()), "noise": noise}
        )
        .withColumn("delay_probability", sigmoid(formula_margin() + F.col("noise")))
        .withColumn("drawn_label", is_late.cast("int"))
    )


def generate_training_orders(
    order_ids: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a labelled synthetic order for each `order_id`."""
    features = with_synthetic_features(order_ids, seed)
    return with_sampled_labels(features, seed).select(
        *features.columns, F.col("drawn_label").alias("label")
    )
