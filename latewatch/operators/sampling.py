"""Seeded, reproducible splits: holdout sets, cross-validation folds and canary arms.

Functions that take orders require `order_id` to be unique. They scan their input several times, so it
should be materialized.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions import draws
from latewatch.functions.basics import translate
from latewatch.functions.draws import DEFAULT_SEED
from latewatch.operators.ordered import running

TEST_FRACTION = Fraction(1, 5)
CANARY_FRACTION = 0.1
ARMS = ("stable", "canary")

_SHUFFLE_GROUP_SIZE = 2_000


def _count_by_label(orders: DataFrame) -> dict[int, int]:
    return dict(orders.groupBy("label").count().collect())


def _split_index(
    orders: DataFrame,
    row_hash: Column,
    label_counts: dict[int, int],
    offsets: dict[int, list[int]],
) -> Column:
    """Return each order's split index when each label's orders are sorted by `row_hash` and split at `offsets`.

    Only the few buckets that contain a split boundary are sorted. The top bits of the hash define about
    sqrt(n) evenly sized buckets, and their row counts identify which ones contain a boundary.
    """
    n_bits = max(sum(label_counts.values()).bit_length() // 2, 1)
    hashed = orders.select(
        "label",
        row_hash.alias("bits"),
        F.shiftright(row_hash, 64 - n_bits).alias("bucket"),
    )
    bucket_counts = (
        hashed.groupBy("label", "bucket")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    boundaries = []
    for label, label_buckets in bucket_counts.groupby("label"):
        bucket_starts = (
            label_buckets["count"].cumsum() - label_buckets["count"]
        ).to_numpy()
        for offset in (
            offset for offset in offsets[label] if offset < label_counts[label]
        ):
            i = bucket_starts.searchsorted(offset, side="right") - 1
            boundaries.append(
                (
                    label,
                    int(label_buckets["bucket"].iloc[i]),
                    int(offset - bucket_starts[i]),
                )
            )

    position = (
        F.row_number().over(Window.partitionBy("label", "bucket").orderBy("bits")) - 1
    )
    candidates = (
        hashed.where(F.col("bucket").isin([bucket for _, bucket, _ in boundaries]))
        .select("label", "bucket", position.alias("place"), "bits")
        .where(F.col("place").isin([position for _, _, position in boundaries]))
    )
    thresholds = {row[:3]: row["bits"] for row in candidates.collect()}
    conditions = (
        (F.col("label") == boundary[0]) & (row_hash >= thresholds[boundary])
        for boundary in boundaries
    )
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def _allocate_by_largest_remainder(
    label_counts: dict[int, int], n_samples: int
) -> dict[int, int]:
    n_orders = sum(label_counts.values())
    allocation = {
        label: n_samples * count // n_orders for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(n_samples * label_counts[label] % n_orders), label),
    )
    for label in by_remainder[: n_samples - sum(allocation.values())]:
        allocation[label] += 1
    return allocation


def stratified_split(
    orders: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test`, true for exactly ceil(n * test_fraction) of the n orders, and `label_test_size`.

    Test rows are allocated to labels by the largest remainder method, with ties going to the lower label.
    """
    label_counts = _count_by_label(orders)
    test_counts = _allocate_by_largest_remainder(
        label_counts, math.ceil(test_fraction * sum(label_counts.values()))
    )
    offsets = {label: [n_test] for label, n_test in test_counts.items()}
    split_index = _split_index(
        orders, draws.random_bigint("order_id", "split", seed), label_counts, offsets
    )
    test_size = translate(test_counts, F.col("label")).cast("bigint")
    return orders.withColumns(
        {"is_test": split_index == 0, "label_test_size": test_size}
    )


def stratified_folds(
    orders: DataFrame, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based `fold_no`. Within each label, fold sizes differ by at most 1."""
    label_counts = _count_by_label(orders)
    offsets = {
        label: [count * i // n_folds for i in range(1, n_folds)]
        for label, count in label_counts.items()
    }
    return orders.withColumn(
        "fold_no",
        _split_index(
            orders, draws.random_bigint("order_id", "fold", seed), label_counts, offsets
        ),
    )


def chronological_split(
    orders: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add `is_test`, true for the last ceil(n * test_fraction) of the n orders by `ordered_at`, then `order_id`."""
    ranked = running(orders, [], ["ordered_at", "order_id"], {"orders": F.lit(1)})
    n_newer = F.col("orders_total") - F.col("orders_before") - 1
    is_test = (
        n_newer * test_fraction.denominator
        < F.col("orders_total") * test_fraction.numerator
    )
    return ranked.select(*orders.columns, is_test.alias("is_test"))


def canary_arm_index(
    key: Column | str, fraction: float = CANARY_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Return a row's index in `ARMS`, deterministic per key. Raising `fraction` only adds rows to the canary."""
    return (draws.uniform(key, "canary", seed) < fraction).cast("int")


def time_range_filters(
    df: DataFrame, timestamp_col: str, n_intervals: int
) -> list[Column]:
    """Return filters that split the time range into `n_intervals` equal, consecutive intervals and support pushdown."""
    micros = F.unix_micros(timestamp_col)
    first, last = (bound or 0 for bound in df.agg(F.min(micros), F.max(micros)).first())
    edges = (
        F.timestamp_micros(F.lit(first + (last - first + 1) * i // n_intervals))
        for i in range(n_intervals + 1)
    )
    return [
        (F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end)
        for start, end in pairwise(edges)
    ]


def with_permuted_columns(
    orders: DataFrame, columns: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `donor`, a struct of `columns` from another order. Each order is used as a donor exactly once.

    Orders are assigned to small random groups, and values are shifted cyclically within each group. This
    makes every order equally likely to be the donor and avoids a global sort.
    """
    n_groups = max(orders.count() // _SHUFFLE_GROUP_SIZE, 1)
    window = Window.partitionBy(
        draws.uniform_integer("order_id", "circle", 1, n_groups, seed)
    ).orderBy(draws.random_bigint("order_id", "seat", seed), "order_id")
    values = F.struct(*columns)
    return orders.withColumn(
        "donor", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )
