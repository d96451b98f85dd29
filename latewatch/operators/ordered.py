"""Skew-resistant ordered scans over groups of any size.

`Window.partitionBy(key)` sends each group to a single task, which fails when one revision, request id
or order accounts for much of a table. Here the sorted rows are range partitioned into evenly sized
partitions, so a large group is spread over many tasks. Window functions run within each partition. Only a
partition's first and last groups can continue into an adjacent one, so two summary rows per partition are
enough to carry results across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.session import get_shuffle_partitions
from latewatch.sources.scratch import materialize

PARTITION_ID = "_slice"


def range_partition(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range partition by `order`, number the ranges in the `PARTITION_ID` column and assign each to its own task.

    The boundaries are sampled, so the result must be either consumed only once or materialized.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    sorted_rows = rows.repartitionByRange(n_partitions, *order).sortWithinPartitions(
        *order
    )
    return sorted_rows.withColumn(PARTITION_ID, F.spark_partition_id()).repartitionById(
        n_partitions, PARTITION_ID
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, in ascending `order`.

    Each entry in `sums` adds `<name>_before`, the sum over the preceding rows, and `<name>_total`, the sum over
    the whole group. Each entry in `latest` adds `<name>`, the last non-null value among the preceding rows.
    `order` must be unique within a group. Null keys form their own group.
    """
    sums, latest = sums or {}, latest or {}
    group = F.struct(*keys, F.lit(0).alias("_any"))
    partition_window = Window.partitionBy(PARTITION_ID).orderBy(*keys, *order)
    local_window = Window.partitionBy(PARTITION_ID, *keys).orderBy(*order)

    def aggs(
        window: Window,
        sum_cols: Mapping[str, Column],
        latest_cols: Mapping[str, Column],
    ) -> list[Column]:
        return [
            *(
                F.coalesce(F.sum(value).over(window), F.lit(0)).alias(name)
                for name, value in sum_cols.items()
            ),
            *(
                F.last(value, ignorenulls=True).over(window).alias(name)
                for name, value in latest_cols.items()
            ),
        ]

    def preceding(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def unbounded(window: Window) -> Window:
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    is_edge = (
        F.lag(PARTITION_ID).over(partition_window).isNull()
        | F.lead(PARTITION_ID).over(partition_window).isNull()
    )
    local = materialize(
        range_partition(rows, [*keys, *order]).withColumns(
            {
                "_before": F.struct(*aggs(preceding(local_window), sums, latest)),
                "_total": F.struct(*aggs(unbounded(local_window), sums, {})),
                "_edge": F.when(
                    is_edge,
                    F.struct(
                        group.alias("_group"),
                        *aggs(unbounded(local_window), sums, latest),
                    ),
                ),
            }
        )
    )

    edges = (
        local.filter(F.col("_edge").isNotNull())
        .select(PARTITION_ID, "_edge.*")
        .repartition("_group")
        .distinct()
    )
    group_window = Window.partitionBy("_group").orderBy(PARTITION_ID)
    partial_sums, partial_latest = (
        {name: F.col(name) for name in names} for names in (sums, latest)
    )
    carry = edges.select(
        "_group",
        F.col(PARTITION_ID).alias("_into"),
        F.struct(*aggs(preceding(group_window), partial_sums, partial_latest)).alias(
            "_earlier"
        ),
        F.struct(*aggs(unbounded(group_window), partial_sums, {})).alias("_overall"),
    )

    results = {
        name: F.coalesce(f"_before.{name}", f"_earlier.{name}") for name in latest
    }
    for name in sums:
        results[f"{name}_before"] = F.col(f"_before.{name}") + F.coalesce(
            f"_earlier.{name}", F.lit(0)
        )
        results[f"{name}_total"] = F.coalesce(f"_overall.{name}", f"_total.{name}")
    # Safe to broadcast: there are at most two rows per partition.
    joined = local.join(
        F.broadcast(carry),
        (F.col(PARTITION_ID) == F.col("_into")) & (group == F.col("_group")),
        "left",
    )
    return joined.select(
        *rows.columns, *(value.alias(name) for name, value in results.items())
    )


def covering_ranges(rows: DataFrame, key: str, n_ranges: int) -> list[tuple[int, int]]:
    """Return at most `n_ranges` inclusive ranges that cover every distinct integer `key` as tightly as possible.

    The ranges are found by splitting the sorted keys at the largest gaps.
    """
    with_previous = running(
        rows.select(key).dropna(), [], [key], latest={"previous": F.col(key)}
    )
    gap = F.col(key).cast("decimal(20, 0)") - F.col("previous")
    starts = sorted(with_previous.orderBy(gap.desc_nulls_first(), key).take(n_ranges))
    ends = [
        *(previous for _, previous in starts[1:]),
        *with_previous.agg(F.max(key)).first(),
    ]
    return [(start, end) for (start, _), end in zip(starts, ends)]


def find_consecutive_runs(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Return one row per maximal run of consecutive rows in a group with equal `state` columns (gaps and islands).

    The result has the keys, a 1-based `run_no`, `n_rows`, and structs of the non-key columns for the run's
    `first` and `last` rows and for the `next` row after it, which is null for the final run.
    """
    row = F.struct(*(name for name in rows.columns if name not in keys))
    scanned = running(
        rows, keys, order, sums={"rows": F.lit(1)}, latest={"previous": row}
    )

    def boundary(position: Column, last_row: Column, next_row: Column) -> Column:
        return F.struct(
            position.alias("position"), last_row.alias("last"), next_row.alias("next")
        )

    previous = F.col("previous")
    position = F.col("rows_before")
    is_first = previous.isNull() | (
        F.struct(*state) != F.struct(*(previous[name].alias(name) for name in state))
    )
    is_last = position + 1 == F.col("rows_total")
    candidates = F.array(
        F.when(is_first, boundary(position, previous, row)),
        F.when(is_last, boundary(position + 1, row, F.lit(None))),
    )
    boundaries = scanned.select(*keys, F.inline(candidates)).filter(
        F.col("position").isNotNull()
    )

    paired = running(
        boundaries,
        keys,
        ["position"],
        {"borders": F.lit(1)},
        {"opening": F.struct("position", "next")},
    )
    return paired.filter(F.col("opening").isNotNull()).select(
        *keys,
        F.col("borders_before").alias("run_no"),
        (F.col("position") - F.col("opening.position")).alias("n_rows"),
        F.col("opening.next").alias("first"),
        "last",
        "next",
    )
