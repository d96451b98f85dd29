"""Replay stored tables through a streaming job to backfill its outputs or test recovery from a restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from latewatch.session import get_shuffle_partitions
from latewatch.sources.filesystem import Location
from latewatch.sources.scratch import create_scratch_dir
from latewatch.sources.sinks import format_options
from latewatch.sources.tables import Tables, table_path
from latewatch.streaming.runtime import read_file_stream

N_DELIVERIES = 3

_EVENT_TIME_COLUMNS = {
    "scoring_requests": "received_at",
    "request_handling": "landed_at",
    "gateway_calls": "started_at",
    "audit_events": "collected_at",
    "log_lines": "collected_at",
}


def delivery_by_time(rows: DataFrame, table: str) -> Column:
    """Map `arrived_at` to a delivery number by splitting the event time range into `N_DELIVERIES` equal intervals."""
    micros = F.unix_micros(_EVENT_TIME_COLUMNS[table])
    first, last = (
        bound or 0 for bound in rows.agg(F.min(micros), F.max(micros)).first()
    )
    boundaries = (
        first + (last - first + 1) * i // N_DELIVERIES for i in range(1, N_DELIVERIES)
    )
    return F.coalesce(
        sum(
            (F.unix_micros("arrived_at") >= boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )


def with_arrival_times(tables: Tables, table: str) -> DataFrame:
    """Return the table with an `arrived_at` column, which defaults to the event time.

    Requests use the landing time from `request_handling`, which can be days after they were received. Arrival
    times aren't recorded for duplicate requests, so they are assumed to arrive one week after the original.
    """
    df = tables.scan(table)
    event_time = F.col(_EVENT_TIME_COLUMNS[table])
    handling_location = Location(
        tables.spark, table_path(tables.data_dir, "request_handling")
    )
    if table != "scoring_requests" or not handling_location.exists():
        return df.withColumn("arrived_at", event_time)
    landing_times = (
        tables.read("request_handling")
        .groupBy("intake_id")
        .agg(F.min("landed_at").alias("landed_at"))
    )
    row_counts = df.groupBy(*df.columns).count()
    joined = row_counts.repartition(
        get_shuffle_partitions(tables.spark), "intake_id"
    ).join(landing_times, "intake_id", "left")
    delay = F.make_dt_interval(days=F.when(F.col("copy_no") > 1, 7).otherwise(0))
    exploded = joined.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "count")))
    return exploded.select(
        *df.columns, (F.coalesce("landed_at", event_time) + delay).alias("arrived_at")
    )


class TableReplay:
    """Splits a table's unmodified rows into numbered deliveries and feeds them to `stream` one at a time."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        delivery_no: Column | None = None,
        file_format: str = "parquet",
    ) -> None:
        tables = Tables(spark, data_dir)
        if delivery_no is None:
            arrivals = with_arrival_times(tables, table)
            df = arrivals.withColumn(
                "delivery_no", delivery_by_time(tables.scan(table), table)
            ).drop("arrived_at")
        else:
            df = tables.read(table).withColumn("delivery_no", delivery_no)
        folder = Location(spark, create_scratch_dir(spark, "replay"))
        self._waiting = folder / "waiting"
        self._inbox = folder / "inbox"
        writer = df.write.options(**format_options(file_format))
        writer.save(self._waiting.path, file_format, partitionBy="delivery_no")
        self._inbox.make_folder()
        self.stream = read_file_stream(spark, table, self._inbox.path, file_format)

    def deliver(self, delivery_no: int) -> None:
        partition_dir = self._waiting / f"delivery_no={delivery_no}"
        if partition_dir.exists():
            partition_dir.move_to(self._inbox / f"delivery-{delivery_no}")


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    start: Callable[..., StreamingQuery],
    file_format: str = "parquet",
) -> str:
    """Replay the tables through `start(*streams, folder=..., every=...)` and return the job's new output directory.

    The job is stopped before the last delivery and then resumed from its checkpoint.
    """
    folder = create_scratch_dir(spark, "stream")
    sources = [
        TableReplay(spark, data_dir, table, file_format=file_format) for table in tables
    ]
    streams = [source.stream for source in sources]

    def deliver(delivery_no: int) -> None:
        for source in sources:
            source.deliver(delivery_no)

    deliver(0)
    query = start(*streams, folder=folder, every="0 seconds")
    try:
        query.processAllAvailable()
        for delivery_no in range(1, N_DELIVERIES - 1):
            deliver(delivery_no)
            query.processAllAvailable()
    finally:
        query.stop()
    deliver(N_DELIVERIES - 1)
    start(*streams, folder=folder, every=None).awaitTermination()
    return folder
