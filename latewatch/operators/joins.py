"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.basics import MAX_PUSHDOWN_VALUES, isin_bigints, isin_pushdown
from latewatch.session import get_shuffle_partitions

# A key is hot if it has at least this many rows and fills at least this fraction of an average shuffle partition.
HOT_KEY_ROWS = 20_000
HOT_KEY_FILL = 0.5

_MAX_HOT_KEYS = 5_000
_SAMPLE_FRACTION = 0.01
_MAX_PUSHDOWN_KEY_LENGTH = 4_096
_TASK = "_task"


def _hot_key_hashes(rows: DataFrame, keys: Sequence[str], min_rows: int) -> list[int]:
    """Return the hashes of the hot keys, estimated from a sample. They affect only the plan, never the result."""
    sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(
        F.xxhash64(*keys).alias("key")
    )
    frequent_keys = (
        sample.rollup("key")
        .count()
        .filter(F.col("count") >= min_rows * _SAMPLE_FRACTION)
    )
    counts = dict(frequent_keys.orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1))
    rows_per_partition = counts.pop(None, 0) / get_shuffle_partitions(rows.sparkSession)
    return [
        key
        for key, count in counts.items()
        if count >= HOT_KEY_FILL * rows_per_partition
    ]


def skew_aware_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    hot_key_rows: int | None = None,
) -> DataFrame:
    """Join `facts` to a `table` with at most one row per key and matching key types. Both sides may be large.

    Each side is read once. Fact rows with a hot key are salted across all partitions, and the matching
    `table` rows are replicated to every partition. Adaptive query execution can't handle this, since it does
    not split a join fed directly by an aggregation. If given, `profile` is used to detect hot keys: it should
    have the same keys as `facts` but be cheaper to compute. Lower `hot_key_rows` when rows are expensive.
    """
    keys = list(keys)
    hashes = _hot_key_hashes(
        facts if profile is None else profile, keys, hot_key_rows or HOT_KEY_ROWS
    )
    if not hashes:
        return facts.join(table, keys, how)
    n_tasks = get_shuffle_partitions(facts.sparkSession)
    is_hot = isin_bigints(f"xxhash64({', '.join(keys)})", hashes)
    base_id = F.pmod(F.hash(*keys), n_tasks)
    # The salt is deterministic across retries: a retried task has the same partition ID and the same rows.
    salted = facts.withColumn(
        _TASK,
        F.when(is_hot, (base_id + F.spark_partition_id()) % n_tasks).otherwise(base_id),
    )
    all_ids = F.sequence(F.lit(0), F.lit(n_tasks - 1))
    replicas = table.withColumn(
        _TASK, F.explode(F.when(is_hot, all_ids).otherwise(F.array(base_id)))
    )
    joined = salted.repartitionById(n_tasks, _TASK).join(
        replicas.repartitionById(n_tasks, _TASK), [*keys, _TASK], how
    )
    return joined.drop(_TASK)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose string `key` appears in `keys_df`. Null keys never match.

    A small set of short keys is pushed down as a filter so Parquet can skip data. Otherwise a semi join is used.
    """
    keys = keys_df.select(key).dropna().distinct()
    short_key = F.when(
        F.octet_length(key) <= _MAX_PUSHDOWN_KEY_LENGTH, F.col(key).cast("binary")
    )
    pushdown_values = [
        value for (value,) in keys.select(short_key).take(MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(pushdown_values) <= MAX_PUSHDOWN_VALUES and None not in pushdown_values:
        return rows.filter(isin_pushdown(key, pushdown_values))
    return skew_aware_join(rows, keys, [key], "left_semi").select(*rows.columns)


def time_spans(
    rows: DataFrame, keys: Sequence[str], time: Column, width: int
) -> DataFrame:
    """Summarize each key's event times for `with_match_in_window`. Rows with null keys are dropped.

    `time` is a bigint and is divided into buckets of `width`. A window of that width covers the end of one
    bucket and the start of the next, so the last time in the former and the first in the latter determine
    whether it contains a row. This avoids a pairwise range join.
    """
    events = rows.dropna(subset=list(keys)).select(*keys, time.alias("time"))
    time = F.col("time")
    null_time = F.lit(None).cast("bigint")
    bucket = _bucket_start(time, width)
    bucket_entries = F.array(
        F.struct(
            bucket.alias("bucket"),
            time.alias("last_inside"),
            null_time.alias("first_beyond"),
        ),
        F.struct(
            (bucket - width).alias("bucket"),
            null_time.alias("last_inside"),
            time.alias("first_beyond"),
        ),
    )
    return merge_spans(events.select(*keys, F.inline(bucket_entries)), keys)


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a union of `time_spans` results into one row per key and bucket."""
    return spans.groupBy(*keys, "bucket").agg(
        F.max("last_inside").alias("last_inside"),
        F.min("first_beyond").alias("first_beyond"),
    )


def _bucket_start(time: Column, width: int) -> Column:
    """Return the start of the bucket containing `time`."""
    return time - F.pmod(time, F.lit(width))


def with_match_in_window(
    rows: DataFrame, spans: DataFrame, keys: Sequence[str], time: Column, width: int
) -> DataFrame:
    """Add `is_matched`: whether the row's key occurs in `spans` between `time` and `time + width`, inclusive."""
    joined = skew_aware_join(
        rows.withColumn("bucket", _bucket_start(time, width)),
        spans,
        [*keys, "bucket"],
        "left",
    )
    is_matched = (F.col("last_inside") >= time) | (
        F.col("first_beyond") <= time + width
    )
    return joined.select(
        *rows.columns, F.coalesce(is_matched, F.lit(False)).alias("is_matched")
    )
