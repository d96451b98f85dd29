"""Traffic, latency and error rate reports for the online service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.functions import utc
from latewatch.functions.basics import valid_duration_or_null
from latewatch.operators.audit import (
    CALL_KEYS,
    CALL_TIMEOUT_MICROS,
    HEALTH_ENDPOINT,
    PREDICT_ENDPOINT,
    is_error,
    is_prediction_event,
)
from latewatch.operators.joins import skew_aware_join
from latewatch.operators.ordered import running
from latewatch.operators.quantiles import interpolated_quantile, rank_values
from latewatch.sources.tables import Tables

SLOW_THRESHOLD_MS = 1_000
BURST_GAP_MICROS = 15 * 60 * utc.MICROS_PER_SECOND


def compute_daily_service_levels(calls: DataFrame) -> DataFrame:
    """Compute call counts, error counts and exact percentiles of valid durations per day, revision and endpoint."""
    group_keys = ["call_date", "revision", "endpoint"]
    status = F.col("http_status")
    distinct_calls = (
        calls.filter(F.col("endpoint").isin(PREDICT_ENDPOINT, HEALTH_ENDPOINT))
        .withColumn("call_date", utc.day("started_at"))
        .select("call_id", *group_keys, "http_status", "total_ms")
        .distinct()
    )
    error_aggs = {
        "n_rejected": F.count_if(status == 422),
        "n_failed": F.count_if(status >= 500),
        "n_errors": F.count_if(is_error()),
    }
    return (
        rank_values(
            distinct_calls, group_keys, valid_duration_or_null("total_ms"), error_aggs
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_rows").alias("n_calls"),
            F.sum("n_rejected").alias("n_rejected"),
            F.sum("n_failed").alias("n_failed"),
            (F.sum("n_errors") / F.sum("n_rows")).alias("error_rate"),
            *(
                interpolated_quantile(percentile / 100).alias(f"p{percentile}_ms")
                for percentile in (50, 95, 99)
            ),
            F.sum(
                F.when(F.col("value") >= SLOW_THRESHOLD_MS, F.col("n_rows")).otherwise(
                    0
                )
            ).alias("n_slow"),
        )
    )


@job
def service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily service levels for each revision and endpoint."""
    return compute_daily_service_levels(Tables(spark, data_dir).calls)


def _to_timeline_rows(
    df: DataFrame, id_col: str, timestamp_col: str, duration_col: str, *extra_cols: str
) -> DataFrame:
    return df.dropna(subset=list(CALL_KEYS)).select(
        *CALL_KEYS,
        F.unix_micros(timestamp_col).alias("at"),
        F.lit(id_col == "event_id").alias("is_event"),
        F.col(id_col).alias("id"),
        valid_duration_or_null(duration_col).alias("ms"),
        *extra_cols,
    )


def _match_events_to_calls(events: DataFrame, calls: DataFrame) -> DataFrame:
    """As-of join each prediction event to the latest call within the timeout. Both must have a valid duration."""
    scoring_calls = calls.filter(F.col("endpoint") == PREDICT_ENDPOINT)
    predictions = events.filter(is_prediction_event())
    timeline = _to_timeline_rows(
        scoring_calls, "call_id", "started_at", "total_ms"
    ).unionByName(
        _to_timeline_rows(
            predictions, "event_id", "logged_at", "latency_ms", "instance_id"
        ),
        allowMissingColumns=True,
    )
    call_struct = F.when(
        ~F.col("is_event"),
        F.struct(F.col("at").alias("started"), F.col("ms").alias("total_ms")),
    )
    return (
        running(
            timeline.distinct(),
            CALL_KEYS,
            ["at", "is_event", "id"],
            latest={"call": call_struct},
        )
        .filter(
            F.col("is_event")
            & (F.col("at") - F.col("call.started") <= CALL_TIMEOUT_MICROS)
        )
        .select("revision", "instance_id", F.col("ms").alias("handler_ms"), "call.*")
        .dropna(subset=["handler_ms", "total_ms"])
    )


def compute_latency_breakdown(events: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute handler time, total time and overhead per revision. A `cold_start` call began before its instance was up."""
    start_times = events.groupBy("instance_id").agg(
        F.unix_micros(F.min("logged_at")).alias("up_since")
    )
    matched = skew_aware_join(
        _match_events_to_calls(events, calls),
        start_times,
        ["instance_id"],
        profile=events,
    )
    flagged = matched.withColumn("cold_start", F.col("started") < F.col("up_since"))
    group_keys = ["revision", "cold_start"]
    sum_aggs = {name: F.sum(name) for name in ("handler_ms", "total_ms")}
    return (
        rank_values(
            flagged, group_keys, F.col("total_ms") - F.col("handler_ms"), sum_aggs
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("n_rows").alias("n_pairs"),
            *(
                (F.sum(name) / F.sum("n_rows")).alias(f"mean_{name}")
                for name in sum_aggs
            ),
            interpolated_quantile(0.95).alias("p95_overhead_ms"),
        )
    )


@job
def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break end-to-end latency into handler time and overhead, separately for cold starts and warm instances."""
    tables = Tables(spark, data_dir)
    return compute_latency_breakdown(tables.events, tables.calls)


def find_bursts(calls: DataFrame) -> DataFrame:
    """Sessionize each source's scoring calls into bursts, splitting on gaps longer than `BURST_GAP_MICROS`.

    A gap that long cannot fall within one minute, so calls are pre-aggregated by minute. The size of
    each source's window partition is then bounded by the time range, regardless of call volume.
    """
    calls_per_minute = (
        calls.filter(F.col("endpoint") == PREDICT_ENDPOINT)
        .select(
            "call_id",
            "source_system",
            "started_at",
            F.col("http_status").isin(429, 503).alias("is_refused"),
        )
        .distinct()
        .groupBy(
            "source_system", F.floor(F.unix_seconds("started_at") / 60).alias("minute")
        )
        .agg(
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
            F.count("*").alias("n_calls"),
            F.count_if("is_refused").alias("n_refused"),
        )
    )
    source_window = Window.partitionBy("source_system").orderBy("minute")
    gap_micros = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(source_window)
    )
    return (
        calls_per_minute.withColumn(
            "burst_no", F.count_if(gap_micros > BURST_GAP_MICROS).over(source_window)
        )
        .groupBy("source_system", "burst_no")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_refused").alias("n_refused"),
            F.max("n_calls").alias("peak_per_minute"),
        )
        .drop("burst_no")
    )


@job
def traffic_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source system's bursts of scoring calls and their peak rates, for sizing a scale-to-zero service."""
    return find_bursts(Tables(spark, data_dir).calls)
