"""Exact comparison of a canary's two arms, and the fixed-threshold policy that evaluates them daily.

The input is a frequency table of *levels*: request counts per arm for each distinct score and handler latency.
The counts are additive across batches and days. Cumulative sums are computed by a distributed scan, so only
the final metrics are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from latewatch.functions.basics import valid_duration_or_null
from latewatch.operators.canary import PROMOTED, ROLLED_BACK, WATCHING
from latewatch.operators.frames import explode_variants
from latewatch.operators.ordered import running
from latewatch.operators.quantiles import interpolated_quantile
from latewatch.operators.sampling import ARMS

LEVEL_SCHEMA = "measure string, value double, stable bigint, canary bigint"
COMPARISON_SCHEMA = """
    n_stable bigint, n_canary bigint, n_stable_unsound bigint, n_canary_unsound bigint,
    stable_p95_ms double, canary_p95_ms double, ks_distance double"""

_MEASURES = _SCORE, _UNSOUND, _LATENCY = "score", "unsound", "latency"


class Comparison(NamedTuple):
    """A row of `COMPARISON_SCHEMA`. Metrics with no data are None."""

    n_stable: int
    n_canary: int
    n_stable_unsound: int
    n_canary_unsound: int
    stable_p95_ms: float | None
    canary_p95_ms: float | None
    ks_distance: float | None


def arm_levels(responses_df: DataFrame, *keep: str) -> DataFrame:
    """Count deduplicated requests by serving `arm`, returning the `keep` columns followed by `LEVEL_SCHEMA`.

    Rejected requests are excluded. A valid request contributes a score unless its prediction failed validation
    ("unsound"), and a latency if its own arm's handler duration, `stable_ms` or `canary_ms`, is valid.
    """
    is_unsound = F.size("broken_rules") > 0
    arm = F.col("arm")
    outcome = {
        "measure": F.when(is_unsound, _UNSOUND).otherwise(_SCORE),
        "value": F.when(is_unsound, 0.0).otherwise(F.col("risk_score")),
    }
    latency = F.coalesce(
        *(F.when(arm == name, valid_duration_or_null(f"{name}_ms")) for name in ARMS)
    )
    observations_df = explode_variants(
        responses_df.filter("is_valid"),
        [*keep, "arm"],
        [outcome, {"measure": _LATENCY, "value": latency}],
    )
    count_aggs = (F.count_if(arm == name).alias(name) for name in ARMS)
    return (
        observations_df.filter(F.isnotnull("value"))
        .groupBy(*keep, "measure", "value")
        .agg(*count_aggs)
    )


def _summarize_measure(counted: list[str]) -> Column:
    """Build the aggregate for one measure's levels. `counted` names each arm's count column, which has running sums."""
    stable_scaled_cdf, canary_scaled_cdf = (
        (F.col(f"{arm}_before") + F.col(arm)).cast("decimal(18, 0)")
        * F.col(f"{other_arm}_total").cast("decimal(18, 0)")
        for arm, other_arm in zip(counted, reversed(counted))
    )
    return F.struct(
        F.array(*map(F.sum, counted)).alias("counts"),
        F.array(*(interpolated_quantile(0.95, arm) for arm in counted)).alias("p95"),
        F.max(F.abs(stable_scaled_cdf - canary_scaled_cdf)).alias("widest_gap"),
    )


def _build_comparison(summaries: Mapping[str, Row]) -> Comparison:
    scores, unsound, latency = (
        summaries.get(name, {"counts": [0, 0], "p95": [None, None]})
        for name in _MEASURES
    )
    n_pairs = scores["counts"][0] * scores["counts"][1]
    ks_distance = int(scores["widest_gap"]) / n_pairs if n_pairs else None
    n_requests = map(sum, zip(scores["counts"], unsound["counts"]))
    return Comparison(*n_requests, *unsound["counts"], *latency["p95"], ks_distance)


def compare_arms(
    levels_df: DataFrame, subsets: Mapping[str, Column] | None = None
) -> Comparison | dict[str, Comparison]:
    """Compute exact metrics from one or more `arm_levels` outputs, either overall or per named subset.

    `subsets` maps names to filter conditions. Subsets may overlap, and share a single scan and sort.

    Percentiles use linear interpolation. The Kolmogorov-Smirnov distance, the maximum difference between the
    arms' empirical CDFs, is computed in integer arithmetic so that rounding never pushes it over a threshold.
    """
    if subsets is None:
        return compare_arms(levels_df, {"all": F.lit(True)})["all"]
    if not subsets:
        return {}
    count_columns = {
        name: [f"{arm}_{i}" for arm in ARMS] for i, name in enumerate(subsets)
    }
    count_aggs = {
        column: F.sum(F.when(condition, F.col(arm)).otherwise(0)).alias(column)
        for name, condition in subsets.items()
        for arm, column in zip(ARMS, count_columns[name])
    }
    counts_df = levels_df.groupBy("measure", "value").agg(*count_aggs.values())
    cumulative_df = running(
        counts_df,
        ["measure"],
        ["value"],
        sums={column: F.col(column) for column in count_aggs},
    )
    summaries_by_measure = dict(
        cumulative_df.groupBy("measure")
        .agg(F.array(*map(_summarize_measure, count_columns.values())))
        .collect()
    )
    return {
        name: _build_comparison(
            {
                measure: summaries[i]
                for measure, summaries in summaries_by_measure.items()
            }
        )
        for i, name in enumerate(subsets)
    }


@dataclass(frozen=True)
class DailyPolicy:
    """Routing rule and fixed thresholds for the daily canary evaluation.

    A watched canary serves intake ids divisible by `one_in`, and is evaluated once it has `least_requests` requests.
    It is rolled back if it exceeds the threshold for its unsound prediction rate, the ratio of the arms' p95
    latencies, or the KS distance between their scores. A metric with no data never violates a threshold.
    Otherwise it is promoted after `least_days` days with valid requests.
    """

    one_in: int = 10
    least_requests: int = 50
    least_days: int = 3
    most_unsound_share: float = 0.01
    most_slowdown: float = 2.0
    most_score_distance: float = 0.25

    def __post_init__(self) -> None:
        if min(self.one_in, self.least_requests, self.least_days) < 1:
            raise ValueError(
                "the canary's divisor and its least numbers of requests and days have to be positive"
            )

    def arm_no(self, state: Column) -> Column:
        """Return the index in `ARMS` of the arm that serves a request, given the `state` in effect for it."""
        is_sampled = F.col("intake_id") % self.one_in == 0
        return (
            F.when(state == WATCHING, is_sampled)
            .otherwise(state == PROMOTED)
            .cast("int")
        )

    def decide(self, comparison: Comparison, n_days: int) -> tuple[str, str]:
        """Return the canary's state after `n_days` and all reasons for it. Assumes it has enough requests."""
        p95_latencies = comparison.stable_p95_ms, comparison.canary_p95_ms
        checks = {
            "too many unsound predictions": comparison.n_canary_unsound
            / comparison.n_canary
            > self.most_unsound_share,
            "too slow": None not in p95_latencies
            and p95_latencies[1] > self.most_slowdown * p95_latencies[0],
            "scores distributed differently": (comparison.ks_distance or 0.0)
            > self.most_score_distance,
        }
        if violations := [
            reason for reason, is_violated in checks.items() if is_violated
        ]:
            return ROLLED_BACK, ", ".join(violations)
        return (
            (PROMOTED, "kept all limits")
            if n_days >= self.least_days
            else (WATCHING, "kept all limits so far")
        )


DEFAULT_DAILY_POLICY = DailyPolicy()
