"""Exact quantiles for groups of any size.

Spark's `percentile` collects a group's distinct values in a single task. Here rows are first counted
by value, and the distinct values are then ranked by a distributed scan.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.operators.ordered import running


def rank_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group and distinct `value`, to be grouped by `keys` with this module's aggregates.

    `n_rows` counts the rows with that value. `measures` are additional aggregates over those rows, which
    saves reports a second pass. Null values are retained for the measures but excluded from quantiles.
    """
    extra_aggs = (measure.alias(name) for name, measure in (measures or {}).items())
    value_counts = rows.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("n_rows"), *extra_aggs
    )
    return running(
        value_counts,
        keys,
        ["value"],
        sums={"values": F.when(F.col("value").isNotNull(), F.col("n_rows"))},
    )


def _value_at_rank(index: Column, count_prefix: str = "values") -> Column:
    """Return an aggregate for the value at the zero-based `index` in ascending order."""
    return F.max(F.when(F.col(f"{count_prefix}_before") <= index, F.col("value")))


def nearest_rank(percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile: position ceil(n * percent / 100) of n sorted values."""
    return _value_at_rank(F.expr(f"(values_total * {percent:d} + 99) div 100 - 1"))


def interpolated_quantile(quantile: float, count_prefix: str = "values") -> Column:
    """Return an aggregate for the linearly interpolated quantile: index quantile * (n - 1) of n sorted values.

    When one scan ranks several samples together, `count_prefix` names the running sum of the sample to use.
    """
    index = quantile * (F.col(f"{count_prefix}_total") - 1)
    lower = _value_at_rank(F.floor(index), count_prefix)
    upper = _value_at_rank(F.ceil(index), count_prefix)
    return lower + F.max(index - F.floor(index)) * (upper - lower)
