"""Shared utilities for streaming jobs: file sources, query startup and deduplication."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.sources.outputs import repartition_by_day
from latewatch.sources.scratch import cached
from latewatch.sources.sinks import format_options
from latewatch.sources.tables import SCHEMAS

BatchWriter = Callable[[DataFrame, int], None]

COMPACT_EVERY = 100

_BATCH_BYTES_PER_CORE = 32 * 2**20
_QUERY_START_LOCK = Lock()
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_AQE_CACHED_PLAN_KEY = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State grows with the input, so default to RocksDB with changelog checkpointing. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet or JSON Lines files recursively from `folder`, using the table's schema.

    A backlog is processed in micro-batches of about `batch_bytes` of input; the default is 32 MB per core.
    """
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    options = {
        **format_options(file_format),
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": batch_bytes,
    }
    return spark.readStream.load(folder, file_format, SCHEMAS[table], **options)


def _is_first_in_arrow_batch(key: str) -> Column:
    """Return a boolean column that flags the first row for each key within an Arrow batch.

    On a stream, `dropDuplicates` does no partial aggregation before its shuffle. Without this filter,
    a row delivered a billion times would shuffle a billion rows to a single task.
    """

    @F.arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas().duplicated())

    return is_first.asNondeterministic()(key)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by `key` across batches. There is no watermark, so keys never expire and late data is accepted."""
    return df.where(_is_first_in_arrow_batch(key)).dropDuplicates([key])


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_cached_batch(write_batch: BatchWriter) -> BatchWriter:
    """Wrap `write_batch` to cache each batch, for writers that read it more than once."""

    def write_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, batch_id)

    return write_cached


def with_day_repartitioning(write_batch: BatchWriter) -> BatchWriter:
    """Wrap `write_batch` to apply `repartition_by_day` once per batch, for writers of several day-partitioned tables."""

    def write_repartitioned(batch_df: DataFrame, batch_id: int) -> None:
        # Without this setting, AQE won't split a skewed day across tasks if the writer caches its batch.
        with _override_settings(batch_df.sparkSession, {_AQE_CACHED_PLAN_KEY: "true"}):
            write_batch(repartition_by_day(batch_df), batch_id)

    return write_repartitioned


def with_periodic_compaction(
    write_batch: BatchWriter,
    compact: Callable[[], object],
    n_batches: int = COMPACT_EVERY,
) -> BatchWriter:
    """Wrap `write_batch` to run `compact` every `n_batches`. Compacting inline keeps each table single-writer."""

    def write_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        if (batch_id + 1) % n_batches == 0:
            compact()

    return write_and_compact


def start_job(
    df: DataFrame,
    write_batch: BatchWriter,
    folder: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint in `folder`.

    `every` is the trigger interval, such as "1 minute"; without it, the query processes all available data
    and stops. The last batch may be replayed after a failure, so `write_batch` must be idempotent.
    """
    spark = df.sparkSession
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for stateful streams. Restore it for the jobs downstream of the stateful operator.
        with _override_settings(batch_df.sparkSession, aqe_settings):
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode(mode).trigger(**trigger).foreachBatch(write_with_aqe)
    )
    # A query copies the session config when it starts, so the override is only needed during startup.
    with _QUERY_START_LOCK:
        state_settings = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        with _override_settings(spark, state_settings):
            return writer.start(checkpointLocation=f"{folder}/checkpoint")
