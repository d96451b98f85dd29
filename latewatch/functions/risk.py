"""Expressions that convert a margin (the log-odds of delay) to a risk score, class and confidence."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.functions.basics import let

HIGH_RISK_THRESHOLD = 0.5
SCORE_BINS = 10

# Lower bound on a bin's fraction, which keeps the population stability index defined for empty bins.
MIN_BIN_FRACTION = 0.0001

# Weights of the fixed linear risk formula, in log-odds of delay per unit of each feature. There is no intercept.
FORMULA_WEIGHTS = {
    "order_qty": 0.002,
    "lead_time_days": 0.08,
    "vendor_reliability_score": -2.5,
    "days_until_due": -0.12,
    "historical_delay_rate": 2.0,
    "inventory_buffer_days": -0.15,
}


def formula_margin() -> Column:
    return sum(weight * F.col(name) for name, weight in FORMULA_WEIGHTS.items())


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def risk_class(score: Column) -> Column:
    """Return 1 for high risk, otherwise 0."""
    return (score >= HIGH_RISK_THRESHOLD).cast("int")


def confidence(score: Column) -> Column:
    """Return the probability of the predicted class."""
    return F.greatest(score, 1.0 - score)


def score_bin(score: Column) -> Column:
    """Assign a score to one of `SCORE_BINS` equal-width bins. A score of 1 falls in the last bin."""
    return (
        F.when(score >= 1, SCORE_BINS - 1)
        .otherwise(F.floor(score * SCORE_BINS))
        .cast("int")
    )


def log_loss(margin: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of `label`. The result stays finite even when the score is 0 or 1."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def stability_index(counts: Column, baseline_counts: Column) -> Column:
    """Compute the population stability index (PSI) of two histograms: 0 if they match, 0.25 or more for a large shift.

    Returns null if either histogram is empty.
    """

    def normalize(histogram: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return F.when(
                total > 0,
                F.transform(
                    histogram, lambda n: F.greatest(n / total, F.lit(MIN_BIN_FRACTION))
                ),
            )

        return let(_total(histogram), divide_by_total)

    return _total(
        F.zip_with(
            normalize(counts),
            normalize(baseline_counts),
            lambda a, b: (a - b) * F.log(a / b),
        )
    )
