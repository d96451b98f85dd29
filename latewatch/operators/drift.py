"""Exact score drift metrics, comparing each day with a trailing baseline window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latewatch.operators.ordered import PARTITION_ID, range_partition

BASELINE_DAYS = 7


def _explode_to_baseline_windows(
    score_counts_df: DataFrame, baseline_days: int
) -> DataFrame:
    """Emit each count as `own` for its day, and as `earlier` for each later day whose baseline includes it."""
    is_same_day = F.col("days_later") == 0
    return score_counts_df.withColumn(
        "days_later", F.explode(F.lit(list(range(baseline_days + 1))))
    ).withColumns(
        {
            "log_date": F.date_add("log_date", F.col("days_later")),
            "own": F.when(is_same_day, F.col("count")).otherwise(0),
            "earlier": F.when(is_same_day, 0).otherwise(F.col("count")),
        }
    )


def drift_by_day(scores_df: DataFrame, baseline_days: int = BASELINE_DAYS) -> DataFrame:
    """Compute the `risk_score` count and mean for each `log_date` and its baseline, and their `ks_distance`.

    The Kolmogorov-Smirnov distance is the maximum difference between the two empirical CDFs. Scores are
    range-partitioned by value alone, so rows are replicated to their baseline windows only after the last
    shuffle. Each partition reports the maximum, minimum and final value of its local CDF difference.
    """
    score = F.col("risk_score")
    score_counts_df = scores_df.groupBy("log_date", score).count()
    daily_stats_df = (
        _explode_to_baseline_windows(score_counts_df, baseline_days)
        .groupBy("log_date")
        .agg(
            F.sum("own").alias("n_predictions"),
            F.try_divide(F.sum(F.col("own") * score), F.sum("own")).alias("mean_score"),
            F.sum("earlier").alias("n_baseline"),
            F.try_divide(F.sum(F.col("earlier") * score), F.sum("earlier")).alias(
                "baseline_mean"
            ),
        )
        .filter(F.col("n_predictions") > 0)
    )
    cumulative_window = Window.partitionBy(PARTITION_ID, "log_date").orderBy(score)
    # The daily stats have one row per calendar day, so they are small enough to broadcast.
    partition_stats_df = (
        _explode_to_baseline_windows(
            range_partition(score_counts_df, ["risk_score"]), baseline_days
        )
        .withColumns(
            {
                f"{count_col}_so_far": F.sum(count_col).over(cumulative_window)
                for count_col in ("own", "earlier")
            }
        )
        .join(F.broadcast(daily_stats_df), "log_date")
        .withColumn(
            "gap",
            F.try_divide("own_so_far", "n_predictions")
            - F.try_divide("earlier_so_far", "n_baseline"),
        )
        .groupBy(PARTITION_ID, *daily_stats_df.columns)
        .agg(
            F.max("gap").alias("highest"),
            F.min("gap").alias("lowest"),
            F.max_by("gap", score).alias("final"),
        )
    )
    offset = F.sum("final").over(
        Window.partitionBy("log_date").orderBy(PARTITION_ID)
    ) - F.col("final")
    max_abs_diff = F.greatest(
        F.abs(offset + F.col("highest")), F.abs(offset + F.col("lowest"))
    )
    return (
        partition_stats_df.withColumn("widest", max_abs_diff)
        .groupBy(*daily_stats_df.columns)
        .agg(F.max("widest").alias("ks_distance"))
    )
