"""A table with one row per key that supports upserts, stored as plain Parquet directories."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latewatch.operators.frames import from_records, latest_per_key
from latewatch.sources.filesystem import Location
from latewatch.sources.scratch import force_evaluation
from latewatch.sources.sinks import SMALL_PAGE_OPTIONS

_LOAD_NO = "_load_no"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each numbered load writes only its own rows, so its cost scales with the load size.

    Reads deduplicate on `keys`, keeping the row with the highest `precedence` and falling back to the latest
    load; without `keys`, all rows are kept. The directory `<first>/<last>` holds a *run* of consecutive loads.
    Compaction is size-tiered: once `compact_after` runs of the same length accumulate, they are merged. Write
    and read amplification are therefore logarithmic in the number of loads. A retention policy can then delete
    the directories listed by `merged_folders`. A run is visible only once it is committed.

    If `partition` names an integer column, runs are partitioned by it and reads can prune partitions. A row with
    a load number in the `removes_since` column is a tombstone for its key, which no load before that one has written.
    Files are sorted by `searched_by` and use small pages, so a filter on it reads about one page per value and run.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    compact_after: int = 8
    partition: str | None = None
    removes_since: str | None = None
    searched_by: str | None = None

    def _folder(self, run: range) -> Location:
        return Location(self.spark, f"{self.path}/{run[0]}/{run[-1]}")

    def _runs(self, before: int | None = None) -> list[range]:
        """Return the fewest consecutive committed runs that cover all loads, or only the loads before `before`."""
        runs, start = [], 0
        while True:
            last_load_nos = sorted(
                map(int, Location(self.spark, f"{self.path}/{start}").names()),
                reverse=True,
            )
            candidates = (
                range(start, last + 1)
                for last in last_load_nos
                if before is None or last < before
            )
            longest_run = next(
                (
                    run
                    for run in candidates
                    if (self._folder(run) / "_SUCCESS").exists()
                ),
                None,
            )
            if longest_run is None:
                return runs
            runs.append(longest_run)
            start = longest_run.stop

    def _standing_rows(
        self, runs: Sequence[range], partitions: Collection[int] | None = None
    ) -> DataFrame:
        stored_schema, directories = f"{self.schema}, {_LOAD_NO} bigint", list(
            map(self._folder, runs)
        )
        if partitions is not None:
            partition_dirs = (
                directory / f"part={value}"
                for directory in directories
                for value in partitions
            )
            directories = [
                partition_dir
                for partition_dir in partition_dirs
                if partition_dir.exists()
            ]
        if not directories:
            return from_records(self.spark, [], stored_schema)
        paths = [directory.path for directory in directories]
        stored_df = self.spark.read.schema(stored_schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if len(runs) == 1 or not self.keys:
            return stored_df
        return latest_per_key(stored_df, self.keys, [*self.precedence, _LOAD_NO])

    def _write(self, df: DataFrame, run: range) -> None:
        partition_cols = ["part"] if self.partition else []
        if self.partition:
            df = df.withColumn("part", F.col(self.partition)).hint("rebalance", "part")
        writer = df.write.partitionBy(partition_cols)
        if self.searched_by:
            writer = df.sortWithinPartitions(
                *partition_cols, self.searched_by
            ).write.partitionBy(partition_cols)
            writer = writer.options(**SMALL_PAGE_OPTIONS)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(run).path, mode="overwrite"
        )

    def _merge(self, runs: Sequence[range]) -> range:
        merged_run = range(runs[0].start, runs[-1].stop)
        df = self._standing_rows(runs)
        if self.removes_since:
            df = df.filter(
                F.coalesce(F.col(self.removes_since) < merged_run.start, F.lit(True))
            )
        self._write(df, merged_run)
        return merged_run

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to `partitions` or to the snapshot preceding load `before`."""
        df = self._standing_rows(self._runs(before), partitions).drop(_LOAD_NO)
        return (
            df.filter(F.isnull(self.removes_since)).drop(self.removes_since)
            if self.removes_since
            else df
        )

    def upsert(self, df: DataFrame, load_no: int | None = None) -> None:
        """Insert new keys and update existing ones from `df`, whose keys must be unique.

        A streaming query must pass every micro-batch, with its batch ID as `load_no`. Committed loads are skipped.
        """
        runs = self._runs()
        next_load_no = runs[-1].stop if runs else 0
        if load_no is not None and load_no > next_load_no:
            raise ValueError(
                f"{self.path} can't take load {load_no}, since it lacks load {next_load_no}"
            )
        if load_no is not None and load_no < next_load_no:
            # A streaming query commits its state only when the micro-batch is evaluated, and fails if that is skipped.
            force_evaluation(df)
        else:
            columns = [
                *StructType.fromDDL(self.schema).names,
                F.lit(next_load_no).cast("bigint").alias(_LOAD_NO),
            ]
            runs.append(range(next_load_no, next_load_no + 1))
            self._write(df.select(*columns), runs[-1])
        merge_factor = self.compact_after
        while len(runs) >= merge_factor and len(runs[-merge_factor]) <= len(runs[-1]):
            runs[-merge_factor:] = [self._merge(runs[-merge_factor:])]

    def compact(self) -> None:
        """Merge all runs into one, with one row per key."""
        runs = self._runs()
        if len(runs) > 1:
            self._merge(runs)

    def merged_folders(self) -> list[str]:
        """Return the directories of obsolete runs, which are needed neither for reads nor to replay the last load."""
        runs = self._runs()
        live_runs = {*runs, *self._runs(before=runs[-1][-1])} if runs else set()
        root = Location(self.spark, self.path)
        all_runs = (
            range(int(first), int(last) + 1)
            for first in root.names()
            for last in (root / first).names()
        )
        return [
            self._folder(run).path
            for run in all_runs
            if runs and run not in live_runs and run.stop <= runs[-1].stop
        ]
