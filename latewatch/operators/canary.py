"""Canary metrics, and the rollout policy that promotes or rolls back a canary.

The metrics come from histogram counts that are additive across batches, so decisions do not depend on
how rows are partitioned. Rejected requests never reach a model and are excluded from both arms.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.basics import valid_duration_or_null
from latewatch.functions.risk import SCORE_BINS, MIN_BIN_FRACTION, score_bin
from latewatch.operators.sampling import ARMS, CANARY_FRACTION

WATCHING = "watching"
PROMOTED = "promoted"
ROLLED_BACK = "rolled_back"

EVIDENCE_SCHEMA = """
    n_stable bigint, n_canary bigint, stable_error_rate double, canary_error_rate double, stability_index double,
    n_timed bigint, stable_p50_ms double, canary_p50_ms double, stable_p95_ms double, canary_p95_ms double"""

# Critical values at the 0.001 significance level: one-sided normal, and chi-squared with 9 degrees of freedom.
_Z_CRITICAL_VALUE = 3.09
_CHI_SQUARED_CRITICAL_VALUE = 27.88

_INVALID_BIN = -1
_BINS_PER_DOUBLING, _SHORTEST_MS = 16, 0.001
_LATENCY_QUANTILES = {"p50": 0.5, "p95": 0.95}


def _bin_key(arm: Column, measure: str, bin_no: Column) -> Column:
    return F.struct(
        arm.alias("arm"),
        F.lit(measure).alias("measure"),
        bin_no.cast("int").alias("bin_no"),
    )


def bin_observations(df: DataFrame, *keep: str) -> DataFrame:
    """Bin scores and handler latencies, returning the `keep` columns followed by `arm`, `measure` and `bin_no`.

    A valid request yields the score bin for its `arm`, or a sentinel bin if it has `broken_rules`. A row with valid
    `stable_ms` and `canary_ms` yields a log-scale bin for each, so latencies are compared on paired samples.
    """
    score_bin_no = F.when(F.size("broken_rules") > 0, _INVALID_BIN).otherwise(
        score_bin(F.col("risk_score"))
    )
    bin_keys = [
        F.when(F.col("is_valid"), _bin_key(F.col("arm"), "score", score_bin_no))
    ]
    latencies = {arm: valid_duration_or_null(f"{arm}_ms") for arm in ARMS}
    for arm, latency_ms in latencies.items():
        latency_bin_no = F.round(
            _BINS_PER_DOUBLING * F.log2(F.greatest(latency_ms, F.lit(_SHORTEST_MS)))
        )
        bin_keys.append(
            F.when(
                sum(latencies.values()).isNotNull(),
                _bin_key(F.lit(arm), "latency", latency_bin_no),
            )
        )
    return df.select(*keep, F.inline(F.array(*bin_keys))).filter(
        F.col("measure").isNotNull()
    )


class ArmHistograms(Counter):
    """Observation counts keyed by `(arm, measure, bin_no)`."""

    def histogram(self, arm: str, measure: str) -> dict[int, int]:
        return {
            key[2]: count
            for key, count in sorted(self.items())
            if key[:2] == (arm, measure)
        }

    def n_requests(self, arm: str) -> int:
        return sum(self.histogram(arm, "score").values())

    def n_errors(self, arm: str) -> int:
        return self[arm, "score", _INVALID_BIN]

    def n_scored(self, arm: str) -> int:
        return self.n_requests(arm) - self.n_errors(arm)

    def n_timed(self) -> int:
        return sum(self.histogram("stable", "latency").values())

    def error_rate(self, arm: str) -> float | None:
        return (
            self.n_errors(arm) / self.n_requests(arm) if self.n_requests(arm) else None
        )

    def latency_ms(self, arm: str, quantile: float) -> float | None:
        """Estimate a quantile of the arm's handler latency, to within about 2%."""
        remaining = min(quantile, 1) * self.n_timed()
        for bin_no, count in self.histogram(arm, "latency").items():
            remaining -= count
            if remaining <= 0:
                return 2 ** min(bin_no / _BINS_PER_DOUBLING, 1_023)
        return None

    def stability_index(self) -> float | None:
        if not all(map(self.n_scored, ARMS)):
            return None
        stable_fractions, canary_fractions = (
            [
                max(self[arm, "score", bin_no] / self.n_scored(arm), MIN_BIN_FRACTION)
                for bin_no in range(SCORE_BINS)
            ]
            for arm in ARMS
        )
        return sum(
            (p - q) * math.log(p / q)
            for p, q in zip(stable_fractions, canary_fractions)
        )

    def summary(self) -> dict[str, Any]:
        """Return the metrics as a record matching `EVIDENCE_SCHEMA`."""
        summary = {"stability_index": self.stability_index(), "n_timed": self.n_timed()}
        for arm in ARMS:
            summary |= {
                f"n_{arm}": self.n_requests(arm),
                f"{arm}_error_rate": self.error_rate(arm),
            }
            summary |= {
                f"{arm}_{name}_ms": self.latency_ms(arm, quantile)
                for name, quantile in _LATENCY_QUANTILES.items()
            }
        return summary


@dataclass(frozen=True)
class RolloutPolicy:
    """Roll back a canary that significantly exceeds a threshold, or promote it once enough data shows it within all.

    The thresholds apply to the increase in unsound prediction rate over the stable arm, the ratio of the arms'
    p50 and p95 handler latencies, and the population stability index (PSI) of their scores.
    """

    share: float = CANARY_FRACTION
    decide_from_requests: int = 30
    promote_from_requests: int = 300
    most_extra_errors: float = 0.001
    most_slowdown: float = 1.25
    most_score_shift: float = 0.1

    def _has_more_errors(
        self, histograms: ArmHistograms, tolerance_scale: float
    ) -> bool:
        max_errors = (
            histograms.error_rate("stable") + self.most_extra_errors
        ) * histograms.n_requests("canary")
        return histograms.n_errors(
            "canary"
        ) > max_errors + tolerance_scale * _Z_CRITICAL_VALUE * math.sqrt(max_errors)

    def _is_too_slow(self, histograms: ArmHistograms, tolerance_scale: float) -> bool:
        def exceeds_latency_limit(quantile: float) -> bool:
            tolerance = (
                tolerance_scale
                * _Z_CRITICAL_VALUE
                * math.sqrt(quantile * (1 - quantile) / histograms.n_timed())
            )
            max_latency_ms = self.most_slowdown * histograms.latency_ms(
                "stable", quantile + tolerance
            )
            return (
                histograms.latency_ms("canary", quantile - tolerance) > max_latency_ms
            )

        return histograms.n_timed() >= self.decide_from_requests and any(
            map(exceeds_latency_limit, _LATENCY_QUANTILES.values())
        )

    def _has_shifted(self, histograms: ArmHistograms, tolerance_scale: float) -> bool:
        sample_sizes = list(map(histograms.n_scored, ARMS))
        if min(sample_sizes) < self.decide_from_requests:
            return False
        tolerance = (
            tolerance_scale
            * _CHI_SQUARED_CRITICAL_VALUE
            * sum(1 / size for size in sample_sizes)
        )
        return histograms.stability_index() > self.most_score_shift + tolerance

    def decide(
        self, histograms: ArmHistograms, needs_timing: bool = True
    ) -> tuple[str, str]:
        """Return the rollout state and its reason. With `needs_timing`, promotion also requires enough latency samples."""
        if min(map(histograms.n_requests, ARMS)) < self.decide_from_requests:
            return WATCHING, "too few requests to decide"
        checks = {
            "the canary has more errors": self._has_more_errors,
            "the canary is too slow": self._is_too_slow,
            "the canary's scores are distributed differently": self._has_shifted,
        }
        for reason, is_violated in checks.items():
            if is_violated(histograms, tolerance_scale=1):
                return ROLLED_BACK, reason
        n_samples = min(
            histograms.n_scored("canary"),
            histograms.n_timed() if needs_timing else math.inf,
        )
        if n_samples < self.promote_from_requests or any(
            is_violated(histograms, tolerance_scale=0)
            for is_violated in checks.values()
        ):
            return WATCHING, "the evidence is not clear yet"
        return PROMOTED, "the canary kept all limits"


DEFAULT_POLICY = RolloutPolicy()
