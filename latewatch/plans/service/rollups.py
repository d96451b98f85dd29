"""Approximate handler latency and distinct request id counts over any date range, from compact daily sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions import utc
from latewatch.functions.basics import valid_duration_or_null
from latewatch.operators.audit import is_prediction_event
from latewatch.sources.scratch import create_scratch_dir
from latewatch.sources.sinks import OutputTable
from latewatch.sources.tables import Tables

# About 0.4% standard error on distinct counts, and under 0.15% rank error on quantiles.
_HLL_BITS = 16
_KLL_SIZE = 2048

_SUMMARY_COLUMNS = "model_version string, log_date date, n_events bigint, request_ids binary, latencies binary"


def write_daily_summaries(events: DataFrame, path: str) -> OutputTable:
    """Write one bounded-size summary per model version and day, overwriting the partitions for the days in `events`."""
    # Hash the ids first because the HLL sketch ignores empty strings.
    id_hash = F.when(F.col("request_id").isNotNull(), F.xxhash64("request_id")).alias(
        "id_hash"
    )
    summaries = OutputTable(
        events.sparkSession, path, _SUMMARY_COLUMNS, partition="log_date"
    )
    summaries.replace_partitions(
        events.filter(is_prediction_event() & F.col("model_version").isNotNull())
        .withColumns(
            {
                "log_date": utc.day("logged_at"),
                "ms": valid_duration_or_null("latency_ms"),
            }
        )
        .select("event_id", "model_version", "log_date", id_hash, "ms")
        .distinct()
        .groupBy("model_version", "log_date")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_agg("id_hash", _HLL_BITS).alias("request_ids"),
            F.kll_sketch_agg_double("ms", _KLL_SIZE).alias("latencies"),
        )
    )
    return summaries


def roll_up(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches into weekly estimates per model version, plus an all-time row with a null `week_start`."""
    latency_sketch = F.col("latencies")

    def estimate_quantile(rank: float) -> Column:
        estimate = F.kll_sketch_get_quantile_double(latency_sketch, F.lit(rank))
        return F.when(F.kll_sketch_get_n_double(latency_sketch) > 0, estimate)

    return (
        summaries.withColumn(
            "week_start", F.explode(F.array(utc.week_start("log_date"), F.lit(None)))
        )
        .groupBy("model_version", "week_start")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("request_ids")).alias(
                "n_request_ids"
            ),
            F.kll_merge_agg_double(latency_sketch, _KLL_SIZE).alias("latencies"),
        )
        .withColumns(
            {"p50_ms": estimate_quantile(0.5), "p99_ms": estimate_quantile(0.99)}
        )
        .drop("latencies")
    )


@job
def audit_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and all-time estimates for each model version, using only the stored daily summaries."""
    events = Tables(spark, data_dir).events
    return roll_up(
        write_daily_summaries(
            events, create_scratch_dir(spark, "daily-summaries")
        ).read()
    )
