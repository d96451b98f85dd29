"""Idempotent sinks: rerunning a write, after a crash or by mistake, neither loses nor duplicates rows."""

import json
import math
import re
import secrets
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property, partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.functions.basics import translate
from latewatch.operators.frames import from_records
from latewatch.session import get_shuffle_partitions
from latewatch.sources.filesystem import Location

# Output is ASCII, with ISO 8601 timestamps in UTC at microsecond precision. A malformed file fails the job.
JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "writeNonAsciiCharacterAsCodePoint": "true",
    "mode": "FAILFAST",
}

# Keep pages small, since a point lookup on a file's sort column reads about one page.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# The partition value that Spark writes for an empty string. It is read back as null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_MAX_CONCURRENT_WRITES = 8

# A date partition is closed once the table has one at least this much newer. It still accepts late-arriving rows.
PARTITION_CLOSE_DELAY = timedelta(days=2)

# File name prefix that distinguishes a rewritten partition's files from those appended later.
_COMPACTED = "merged"


def format_options(file_format: str) -> dict[str, str]:
    return JSON_OPTIONS if file_format == "json" else {}


@dataclass(frozen=True)
class OutputTable:
    """A directory of Parquet or JSON Lines files with a declared schema, partitioned by `partition`.

    A table supports one writer at a time, and is written either by batch jobs or by a single streaming query.
    `key_fixes_partition` declares that rows with the same `key` always fall in the same partition.
    The `searched_by` column gets Bloom filters and is the sort key of rewritten partitions.
    `compression` overrides the format's default codec for new files; files with any codec can be read.
    `comes_gathered` declares that the input to `add` is already repartitioned by `partition`, which avoids a shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str | None = None
    partition: str | None = None
    file_format: str = "parquet"
    key_fixes_partition: bool = True
    searched_by: str | None = None
    rows_per_file: int = 1_000_000
    compression: str | None = None
    comes_gathered: bool = False

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _options(self) -> dict[str, str]:
        return format_options(self.file_format)

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _name_of(self, day: date) -> str:
        return f"{self.partition}={day}"

    def is_empty(self) -> bool:
        return not self._folder.names()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, which is empty until first written. With `days`, other partitions are not even listed."""
        pending_rewrites = self._unfinished_rewrites()
        if days is None and not pending_rewrites:
            return self._load([] if self.is_empty() else [self.path])
        partition_names = set(self._folder.names())
        partition_names = (
            partition_names
            if days is None
            else partition_names.intersection(map(self._name_of, days))
        )
        partition_names -= {
            self._name_of(day)
            for _, _, staged_days in pending_rewrites
            for day in staged_days
        }
        df = self._load([f"{self.path}/{name}" for name in sorted(partition_names)])
        for _, staging_dir, _ in pending_rewrites:
            partition_filter = (
                F.lit(True) if days is None else F.col(self.partition).isin(list(days))
            )
            df = df.union(self._read_copy(staging_dir).filter(partition_filter))
        return df

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return from_records(self.spark, [], self.schema)
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path, **self._options
        )
        return df.select(*self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows that one micro-batch wrote to a table without a key. Other batches are not listed."""
        return replace(self, path=f"{self.path}/batch_id={batch_id}").read()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.select(*self._columns).write.format(self.file_format)
        writer = writer.partitionBy([self.partition] if self.partition else [])
        if self.compression:
            writer = writer.option("compression", self.compression).option(
                "zlib.compress.level", "BEST_SPEED"
            )
        if self.searched_by:
            # Each row group gets the smallest of eight Bloom filter sizes, up to 1 MB, that fits its cardinality.
            bloom_options = {
                f"enabled#{self.searched_by}": True,
                f"candidates.number#{self.searched_by}": 8,
            }
            for name, value in {**bloom_options, "adaptive.enabled": True}.items():
                writer = writer.option(f"parquet.bloom.filter.{name}", value)
            writer = writer.options(**SMALL_PAGE_OPTIONS)
        return writer.options(partitionOverwriteMode="dynamic", **self._options)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. AQE splits skewed partitions."""
        return (
            df.select(*self._columns).hint("rebalance", self.partition)
            if self.partition
            else df
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. A failed job leaves the table unchanged."""
        self._finish_rewrites()
        self._writer(self._gathered(df)).save(self.path, mode="overwrite")

    def replace_partition(self, value: str, df: DataFrame) -> None:
        """Overwrite the partition for the string `value` with `df`, truncating it if `df` is empty."""
        root = self._folder
        target_name = f"{self.partition}={value or _NULL_PARTITION_VALUE}"
        previous_files = {
            name: (root / name).names()
            for name in root.names()
            if unquote(name) == target_name
        }
        df = df.withColumn(self.partition, F.lit(value))
        self._writer(df).save(self.path, mode="overwrite")
        for name, files in previous_files.items():
            # Dynamic partition overwrite leaves a partition untouched if there are no rows for it.
            if (root / name).names() == files:
                self._empty_partition(name)

    def _empty_partition(self, name: str) -> None:
        empty_df = from_records(self.spark, [], self.schema).drop(self.partition)
        writer = empty_df.write.option("mapreduce.output.basename", _COMPACTED)
        writer.save(f"{self.path}/{name}", self.file_format, "overwrite")

    def days(self) -> list[date]:
        """List the partitions of a date-partitioned table, for years 1 to 9999, without opening any files."""
        values = (name.partition("=")[2] for name in self._folder.names())
        return [
            date.fromisoformat(value)
            for value in values
            if re.match(r"(?!0000)\d{4}-", value)
        ]

    def files_by_day(self) -> dict[date, list[str]]:
        root = self._folder
        return {day: (root / self._name_of(day)).names() for day in self.days()}

    def closed_days(self) -> list[date]:
        days = self.days()
        return [day for day in days if days[-1] - day >= PARTITION_CLOSE_DELAY]

    def _empty_days(self, days: Collection[date]) -> None:
        side_by_side(
            self.spark,
            *(partial(self._empty_partition, self._name_of(day)) for day in days),
        )

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite `days` with `df`, which must not read from this table. Days with no rows are truncated."""
        non_empty_days = {
            day for (day,) in df.select(self.partition).distinct().collect()
        }
        self.replace_partitions(df)
        self._empty_days(set(days) - non_empty_days)

    def _unfinished_rewrites(self) -> list[tuple[Location, Location, list[date]]]:
        """Return the manifest file, staging directory and dates of each pending rewrite."""
        rewrites_dir = self._folder / "_rewrites"
        manifests = {
            name: json.loads((rewrites_dir / name).read_text())
            for name in rewrites_dir.names()
        }
        return [
            (
                rewrites_dir / name,
                rewrites_dir / f"_{name}",
                list(map(date.fromisoformat, manifests[name])),
            )
            for name in manifests
        ]

    def _read_copy(self, staging_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet((staging_dir / "rows").path)

    def _write_merged(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite each of `days` with the fewest files that `rows_per_file` allows, spread evenly across tasks."""
        row_counts = dict(sorted(df.groupBy(self.partition).count().collect()))
        if row_counts:
            day_col = F.col(self.partition)
            file_counts = {
                day: math.ceil(n / self.rows_per_file) for day, n in row_counts.items()
            }
            file_offsets = dict(
                zip(file_counts, accumulate(file_counts.values(), initial=0))
            )
            file_index = translate(file_offsets, day_col) + F.pmod(
                F.xxhash64(*self._columns), translate(file_counts, day_col)
            )
            n_tasks = max(
                math.ceil(sum(row_counts.values()) / self.rows_per_file),
                get_shuffle_partitions(self.spark),
            )
            repartitioned_df = df.repartitionById(
                n_tasks, (file_index % n_tasks).cast("int")
            )
            writer = self._writer(
                repartitioned_df.sortWithinPartitions(
                    self.partition, self.searched_by or self.key
                )
            )
            writer.option("mapreduce.output.basename", _COMPACTED).save(
                self.path, mode="overwrite"
            )
        self._empty_days(set(days) - set(row_counts))

    def _finish_rewrites(self) -> None:
        for manifest, staging_dir, days in self._unfinished_rewrites():
            self._write_merged(self._read_copy(staging_dir), days)
            manifest.move_to(staging_dir / "finished")

    def rewrite_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the partitions for `days` with `df`, which may read from this table.

        Spark overwrites a partition by deleting its directory and moving a new one in, so the rows are first staged
        and recorded in a manifest. Reads then take those days from the staging directory, and if this run is
        interrupted, the next write completes the rewrite. Only the run that created a staging directory deletes it.
        """
        self._finish_rewrites()
        if days:
            rewrites_dir = self._folder / "_rewrites"
            staging_dir = rewrites_dir.draft()
            df.select(*self._columns).write.parquet((staging_dir / "rows").path)
            rewrites_dir.add_file(
                staging_dir.path.rpartition("/_")[2],
                json.dumps(sorted(map(date.isoformat, days))),
            )
            self._finish_rewrites()
            staging_dir.discard()

    def compact(self) -> list[date]:
        """Compact the closed partitions that have new files, and return their dates. Other partitions are not read."""
        self._finish_rewrites()
        files = self.files_by_day()
        days = [
            day
            for day in self.closed_days()
            if not all(name.startswith(_COMPACTED) for name in files[day])
        ]
        self.rewrite_days(days, self.read(days))
        return days

    def _unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table yet. The scan is pruned to the keys that could match."""
        min_key, max_key, partitions = df.agg(
            F.min(self.key), F.max(self.key), F.collect_set(self.partition)
        ).first()
        existing_df = self.read(partitions if self.key_fixes_partition else None)
        existing_df = existing_df.filter(F.col(self.key).between(min_key, max_key))
        # The semi join lets Spark broadcast a small input, which it could not do with an anti join alone.
        matched_keys_df = existing_df.select(self.key).join(
            df.select(self.key), self.key, "left_semi"
        )
        return df.join(matched_keys_df, self.key, "left_anti")

    def _begin_batch(self, batch_id: int) -> bool:
        """Record that a micro-batch write has started, and return whether it is known to be the first attempt."""
        marker_dir = self._folder / "_last_batch"
        last_batch_id = max(map(int, marker_dir.names()), default=None)
        if last_batch_id is None:
            marker_dir.add_file(str(batch_id), "")
        elif last_batch_id < batch_id:
            (marker_dir / str(last_batch_id)).move_to(marker_dir / str(batch_id))
        return last_batch_id is not None and last_batch_id < batch_id

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df`, whose keys must be unique. The write is idempotent, even after compaction.

        Rows whose key already exists are skipped, and existing rows are never updated. Streams are deduplicated
        upstream, so a micro-batch skips that check unless it may be a replay. If the table has no key, each batch
        is written to its own subdirectory, which a replay overwrites.
        """
        if self.key is None:
            self._writer(df).save(
                f"{self.path}/batch_id={batch_id:d}", mode="overwrite"
            )
            return
        self._finish_rewrites()
        all_keys_new = (
            batch_id is not None and self._begin_batch(batch_id)
        ) or self.is_empty()
        new_df = df if all_keys_new else self._unknown(df)
        writer = self._writer(
            new_df if all_keys_new and self.comes_gathered else self._gathered(new_df)
        )
        # A unique attempt ID keeps this write from committing files left behind by a crashed attempt.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(self.path, mode="append")


def side_by_side(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes to different directories concurrently, so executors don't sit idle while one of them commits."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]:
            future.result()
