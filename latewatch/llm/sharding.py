"""Range-partition a table into shards of near-equal size, using sampled splitters and built-in expressions.

Key quantiles from a size-weighted sample serve as *splitters*, which partition the table into ranges much
smaller than a shard. The ranges are then measured exactly. Any range that is oversized, or that crosses
a shard boundary by more than the tolerance, is resampled and split. A shard consists of consecutive ranges.

Planning reads only keys and sizes. Only range metadata is collected to the driver: a few dozen ranges per
shard or shuffle partition, regardless of table size.
"""

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from latewatch.functions.basics import record
from latewatch.functions.draws import DEFAULT_SEED, uniform
from latewatch.session import get_shuffle_partitions
from latewatch.sources.filesystem import Location
from latewatch.sources.scratch import materialize
from latewatch.sources.sinks import JSON_OPTIONS

# Per-record overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 16

_RANGES_PER_PART = 8
_SPLITS_PER_RANGE = 24
_SAMPLES_PER_SPLIT = 12

# A record's position is its key plus a tiebreaker (a hash of its id) that lies strictly between these sentinels.
_BEFORE_GROUP, _AFTER_GROUP = -(2**63), 2**63 - 1

_POSITION = "_shard_position"
_RANGE = "_shard_range"
_PART = "_shard_part"


def record_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text (0 if null) plus `RECORD_OVERHEAD`."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def content_key(text: Column) -> Column:
    """Return a content hash that orders a corpus pseudo-randomly and co-locates identical texts."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


class KeyRange(NamedTuple):
    """Statistics for the records from splitter `start`, a JSON-encoded position, up to the next range's start."""

    start: str
    size: int
    n_rows: int
    n_positions: int
    is_one_group: bool


def _lookup(values: Iterable[int], index: Column) -> Column:
    return F.get(F.from_json(F.lit(str(list(values))), "array<bigint>"), index)


def _range_index(starts: Sequence[str], position_type: DataType) -> Column:
    """Binary search for the last range that starts at or before a row's position. The first has no lower bound."""
    splitters = F.from_json(
        F.lit(f"[{','.join(starts)}]"), ArrayType(position_type), JSON_OPTIONS
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitters, index + step) <= F.col(_POSITION), index + step
        ).otherwise(index)

    steps = F.lit(
        [2**power for power in reversed(range(max(len(starts), 1).bit_length()))]
    )
    return F.aggregate(steps, F.lit(0), advance)


def _assign_ranges(df: DataFrame, starts: Sequence[str]) -> DataFrame:
    range_id = _range_index(starts, df.schema[_POSITION].dataType)
    return df.withColumn(_RANGE, F.explode(F.array(range_id)))


def _measure(records: DataFrame, starts: Sequence[str]) -> list[KeyRange]:
    """Compute exact statistics for the ranges that begin at `starts`, omitting empty ranges."""
    key = F.struct(F.col(_POSITION)["key"])
    stats_df = (
        _assign_ranges(records, starts)
        .groupBy(_RANGE)
        .agg(
            F.sum("size"),
            F.sum("n_rows"),
            F.count("*"),
            F.min(F.xxhash64(key)) == F.max(F.xxhash64(key)),
        )
    )
    return [
        KeyRange(starts[range_id], *stats)
        for range_id, *stats in sorted(stats_df.collect())
    ]


def _split_ranges(
    records: DataFrame,
    ranges: Sequence[KeyRange],
    split_counts: Sequence[int],
    seed: int,
) -> list[str]:
    """Split each range at `split_counts` quantiles of a size-weighted sample and return all range starts.

    Splits fall between key groups, unless the range is a single group. A group or record large enough to fill
    a subrange gets its own range.
    """
    key = F.col(_POSITION)["key"]
    tie = F.col(_POSITION)["tie"]
    range_id = F.col(_RANGE)
    n_splits = _lookup(split_counts, range_id)
    stride = _lookup((r.size for r in ranges), range_id) / (
        n_splits * _SAMPLES_PER_SPLIT
    )
    is_one_group = _lookup((int(r.is_one_group) for r in ranges), range_id) == 1
    lower = record(
        {"key": key, "tie": F.when(is_one_group, tie).otherwise(_BEFORE_GROUP)}
    )
    upper = record(
        {"key": key, "tie": F.when(is_one_group, tie + 1).otherwise(_AFTER_GROUP)}
    )
    # Sample each record with probability size / stride, and weight it by the larger of the stride and its size.
    sample_df = (
        _assign_ranges(records, [r.start for r in ranges])
        .filter(
            (n_splits > 1)
            & (uniform(_POSITION, "splitter", seed) * stride < F.col("size"))
        )
        .groupBy(_RANGE, lower.alias("opens"), upper.alias("closes"))
        .agg(F.sum(F.greatest(F.ceil(stride), "size")).alias("weight"))
    )
    weight = F.col("weight")
    window = Window.partitionBy(_RANGE)
    target = F.sum(weight).over(window) / n_splits
    cum_weight = F.sum(weight).over(window.orderBy("opens"))
    at_quantile = F.floor(cum_weight / target) > F.floor((cum_weight - weight) / target)
    cuts = F.array(
        F.when(at_quantile | (weight >= target), F.col("opens")),
        F.when(weight >= target, F.col("closes")),
    )
    sorted_cuts = F.array_sort(F.array_compact(F.flatten(F.collect_list("cuts"))))
    by_range = sample_df.select(_RANGE, cuts.alias("cuts")).groupBy(_RANGE)
    new_starts = dict(
        by_range.agg(
            F.transform(sorted_cuts, lambda cut: F.to_json(cut, JSON_OPTIONS))
        ).collect()
    )
    return [
        start
        for i, r in enumerate(ranges)
        for start in (r.start, *new_starts.get(i, ()))
    ]


def _range_boundaries(
    sizes: Sequence[int], is_divisible: Sequence[bool], n_shards: int
) -> list[float]:
    """Return the cumulative range boundaries, in units of shards.

    An indivisible range counts as at most one shard, so an oversized record does not leave adjacent shards empty.
    """
    remaining, n_available = sum(sizes), n_shards
    for size in sorted(
        (size for size, divisible in zip(sizes, is_divisible) if not divisible),
        reverse=True,
    ):
        if size * n_available <= remaining:
            break
        remaining = remaining - size
        n_available = n_available - 1
    target = remaining / n_available or 1
    widths = (
        size / target if divisible else min(size / target, 1)
        for size, divisible in zip(sizes, is_divisible)
    )
    return list(accumulate(widths, initial=0))


def _needs_split(start: float, end: float, max_width: float, tolerance: float) -> bool:
    """Return whether a range is too large for one task or extends too far on both sides of a shard boundary."""
    boundary = math.floor(start + tolerance / 2) + 1
    return end - start > max_width or end - boundary > tolerance / 2


@dataclass(frozen=True)
class ShardPlan:
    """A table's key ranges and the partition of each (`parts`). Each shard has `n_parts` tasks and files."""

    position: Column
    size: Column
    ranges: Sequence[KeyRange]
    parts: Sequence[int]
    n_shards: int
    n_parts: int

    def _placed(self, df: DataFrame) -> DataFrame:
        ranged_df = _assign_ranges(
            df.withColumn(_POSITION, self.position), [r.start for r in self.ranges]
        )
        return ranged_df.withColumn(
            _PART, _lookup(self.parts or [0], F.col(_RANGE)).cast("int")
        )

    def _shard(self) -> Column:
        return F.floor(F.col(_PART) / self.n_parts).cast("int")

    def with_shards(self, df: DataFrame) -> DataFrame:
        """Add a `shard` column without a shuffle. Also works for rows added after planning."""
        return (
            self._placed(df)
            .withColumn("shard", self._shard())
            .drop(_POSITION, _RANGE, _PART)
        )

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add `shard` and `slot`, the zero-based row index within the shard. `df` must be exactly the planned rows.

        Each task sorts one partition and takes its row offsets from the measured ranges.
        """
        offsets, row_counts = [], [0] * self.n_shards
        for key_range, part in zip(self.ranges, self.parts):
            offsets.append(row_counts[part // self.n_parts])
            row_counts[part // self.n_parts] += key_range.n_rows
        row_index = (
            F.row_number().over(
                Window.partitionBy(_PART, _RANGE).orderBy(_POSITION, self.size)
            )
            - 1
        )
        new_columns = {
            "shard": self._shard(),
            "slot": _lookup(offsets, F.col(_RANGE)) + row_index,
        }
        partitioned_df = self._placed(df).repartitionById(
            self.n_shards * self.n_parts, _PART
        )
        return partitioned_df.withColumns(new_columns).drop(_POSITION, _RANGE, _PART)

    def manifest(self) -> list[dict[str, Any]]:
        """Return the row count, total size and start key of each non-empty shard."""
        by_shard = groupby(
            zip(self.parts, self.ranges), lambda pair: pair[0] // self.n_parts
        )
        shards = ((shard, [r for _, r in pairs]) for shard, pairs in by_shard)
        return [
            {
                "shard": shard,
                "n_rows": sum(r.n_rows for r in ranges),
                "size": sum(r.size for r in ranges),
                "from_key": json.loads(ranges[0].start).get("key") if shard else None,
            }
            for shard, ranges in shards
        ]

    def write(
        self, df: DataFrame, output_dir: str, file_format: str = "parquet"
    ) -> None:
        """Write the planned rows to `shard=<n>` partitions in a new directory, then write `_manifest.json` last.

        Reading a shard's files in name order yields its rows in slot order.
        """
        sorted_df = self.with_slots(df).sortWithinPartitions("shard", "slot")
        sorted_df.write.save(output_dir, file_format, partitionBy="shard")
        Location(df.sparkSession, output_dir).add_file(
            "_manifest.json", json.dumps(self.manifest())
        )


def plan_shards(
    df: DataFrame,
    n_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    row_id: Column | str = "doc_id",
    tolerance: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> ShardPlan:
    """Plan `n_shards` ranges of `key` (default `content_key`) with near-equal total `size` (default `record_size`).

    The key can be any orderable type, and null keys sort first. Sizes that are null or below 1 count as 1.
    No shard exceeds the mean size by more than the *slack*: the larger of `tolerance` times the mean and the
    largest record. Rows with equal keys form a group, which is split only if it is larger than the slack;
    rows that also share a `row_id`, even a null one, count as one record. If there are fewer records and small
    groups than shards, the trailing shards are empty. The plan for an empty table assigns all rows to shard 0.
    """
    if n_shards < 1 or not 0 < tolerance < 1:
        raise ValueError(
            "there has to be at least one shard, and the tolerance has to lie between 0 and 1"
        )
    key = content_key(F.col("text")) if key is None else key
    size = F.greatest(
        (record_size(F.col("text")) if size is None else size).cast("bigint"), F.lit(1)
    )
    position = record({"key": key, "tie": F.shiftright(F.xxhash64(row_id), 1)})
    aggs = F.sum(size).alias("size"), F.count("*").alias("n_rows")
    records = materialize(df.groupBy(position.alias(_POSITION)).agg(*aggs))
    total_size, max_size = records.agg(F.sum("size"), F.max("size")).first()
    n_parts = math.ceil(get_shuffle_partitions(df.sparkSession) / n_shards)
    if total_size is None:
        return ShardPlan(position, size, [], [], n_shards, n_parts)

    slack = max(max_size, tolerance * total_size / n_shards)
    ranges, split_counts = [KeyRange("{}", total_size, 0, 0, False)], [
        n_shards * n_parts * _RANGES_PER_PART
    ]
    while max(split_counts) > 1:
        prev_ranges, seed = ranges, seed + 1
        ranges = _measure(records, _split_ranges(records, ranges, split_counts, seed))
        is_divisible = [
            r.n_positions > 1 and (r.size > slack or not r.is_one_group) for r in ranges
        ]
        bounds = _range_boundaries([r.size for r in ranges], is_divisible, n_shards)
        oversized = (
            _needs_split(start, end, 0.5 / n_parts, tolerance)
            for start, end in zip(bounds, bounds[1:])
        )
        split_counts = [
            _SPLITS_PER_RANGE if all(conditions) else 1
            for conditions in zip(is_divisible, oversized)
        ]
        # Stop if nothing changed: keys that serialize to the same JSON, such as invalid UTF-8, can't be split further.
        if [r[1:] for r in ranges] == [r[1:] for r in prev_ranges]:
            break
    parts = [
        min(int((start + end) / 2 * n_parts), n_shards * n_parts - 1)
        for start, end in zip(bounds, bounds[1:])
    ]
    return ShardPlan(position, size, ranges, parts, n_shards, n_parts)
