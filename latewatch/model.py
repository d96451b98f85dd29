"""A fitted delay classifier: gradient-boosted trees and their training metadata."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.classifiers.base import BrokenModelError, Classifier, ModelMetadata
from latewatch.functions.risk import sigmoid
from latewatch.functions.trees import margin
from latewatch.sources.filesystem import Location
from latewatch.tree import Node, Tree

# Artifact paths of the default serving model and of the candidate that may replace it.
CURRENT_MODEL = "model/current"
CANDIDATE_MODEL = "model/candidate"


@dataclass(frozen=True)
class Model(Classifier):
    """A gradient-boosted tree ensemble.

    An order's margin is `base_margin` plus `learning_rate` times the sum of its leaf values.
    A node's `feature_no` is an index into the model's `features`.
    """

    kind = "trees"

    base_margin: float
    learning_rate: float
    trees: tuple[Tree, ...] = ()
    metadata: ModelMetadata | None = None

    def with_probability(
        self, df: DataFrame, name: str, should_score: Column
    ) -> DataFrame:
        return df.withColumn(name, F.when(should_score, sigmoid(margin(self))))

    def dump(self, folder: Location) -> dict[str, Any]:
        return {
            name: value
            for name, value in self.to_record().items()
            if name != "metadata"
        }

    @classmethod
    def restore(cls, fields: Mapping[str, Any], folder: Location) -> Self:
        return cls.from_record({**fields, "metadata": None})

    def with_tree(self, tree: Tree) -> Self:
        return replace(self, trees=(*self.trees, tree))

    def first_trees(self, n_trees: int) -> Self:
        """Return the model truncated to its first `n_trees` boosting stages."""
        return replace(self, trees=self.trees[:n_trees])

    def to_record(self) -> dict[str, Any]:
        """Serialize the model as a row of the `model_artifacts` table."""
        return {
            "metadata": self.metadata and asdict(self.metadata),
            "base_margin": self.base_margin,
            "learning_rate": self.learning_rate,
            "nodes": [
                {"tree_no": tree_no, "node_no": node_no, **node._asdict()}
                for tree_no, tree in enumerate(self.trees)
                for node_no, node in sorted(tree.items())
            ],
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        """Deserialize a model from a `model_artifacts` row.

        A model with an invalid leaf still loads: it affects only some orders, whose predictions are withheld.
        """
        for name in ("base_margin", "learning_rate"):
            if record[name] is None or not math.isfinite(record[name]):
                raise BrokenModelError(
                    f"the model's {name} is {record[name]}, and has to be a finite number"
                )
        trees: dict[int, Tree] = {}
        for node in record["nodes"]:
            trees.setdefault(node["tree_no"], {})[node["node_no"]] = Node(
                *(node[name] for name in Node._fields)
            )
        return cls(
            record["base_margin"],
            record["learning_rate"],
            tuple(trees[tree_no] for tree_no in sorted(trees)),
            None if record["metadata"] is None else ModelMetadata(**record["metadata"]),
        )
