"""Classifiers defined as a single column expression over the features, so they run in Spark's generated code."""

import math
from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.classifiers.base import BrokenModelError, Classifier, ModelMetadata
from latewatch.functions.risk import sigmoid
from latewatch.sources.filesystem import Location


def clip_feature(name: str, upper_bounds: Mapping[str, float]) -> Column:
    """Cast a feature to double and clip it to its upper bound, if it has one."""
    value = F.col(name).cast("double")
    return (
        F.least(value, F.lit(float(upper_bounds[name])))
        if name in upper_bounds
        else value
    )


class _FormulaModel(Classifier):
    @abstractmethod
    def probability(self) -> Column:
        """Return the delay probability expression for rows with valid features."""

    def with_probability(
        self, df: DataFrame, output_col: str, should_score: Column
    ) -> DataFrame:
        return df.withColumn(output_col, F.when(should_score, self.probability()))


@dataclass(frozen=True)
class LogisticModel(_FormulaModel):
    """Logistic regression with one weight per feature. Features are first clipped to the upper bounds in `ceilings`."""

    kind = "logistic"

    intercept: float
    weights: tuple[float, ...]
    ceilings: Mapping[str, float] = field(default_factory=dict)
    metadata: ModelMetadata | None = None

    def probability(self) -> Column:
        if len(self.weights) != len(self.features):
            raise BrokenModelError(
                f"the model has {len(self.weights)} weights for the features {list(self.features)}"
            )
        terms = (
            weight * clip_feature(name, self.ceilings)
            for name, weight in zip(self.features, self.weights)
        )
        return sigmoid(sum(terms, F.lit(self.intercept)))

    def dump(self, model_dir: Location) -> dict[str, Any]:
        return {
            "intercept": self.intercept,
            "weights": self.weights,
            "ceilings": dict(self.ceilings),
        }

    @classmethod
    def restore(cls, fields: Mapping[str, Any], model_dir: Location) -> Self:
        if not all(map(math.isfinite, [fields["intercept"], *fields["weights"]])):
            raise BrokenModelError(
                "the model's intercept and weights have to be finite numbers"
            )
        return cls(fields["intercept"], tuple(fields["weights"]), fields["ceilings"])


@dataclass(frozen=True)
class SqlModel(_FormulaModel):
    """A scorecard or business rule whose probability is computed by a Spark SQL `expression`."""

    kind = "sql"

    expression: str
    metadata: ModelMetadata | None = None

    def probability(self) -> Column:
        return F.expr(self.expression).cast("double")

    def dump(self, model_dir: Location) -> dict[str, Any]:
        return {"expression": self.expression}

    @classmethod
    def restore(cls, fields: Mapping[str, Any], model_dir: Location) -> Self:
        return cls(fields["expression"])
