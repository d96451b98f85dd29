"""Model evaluation metrics after each boosting stage, computed in a single pass over the orders."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.functions.trees import Forest, to_numpy_arrays
from latewatch.model import Model


def _stage_sums(forest: Forest, batch: pa.RecordBatch) -> pa.RecordBatch:
    labels, *features = to_numpy_arrays(batch.columns)
    leaf_sum = np.zeros(batch.num_rows)
    losses = []
    stage_predictions = []
    for leaf_values in [0.0, *map(np.take, forest.values, forest.slots(features))]:
        leaf_sum += leaf_values
        margin = forest.base_margin + forest.learning_rate * leaf_sum
        losses.append(
            (
                np.maximum(margin, 0)
                - margin * labels
                + np.log1p(np.exp(-np.abs(margin)))
            ).sum()
        )
        stage_predictions.append(margin >= 0)
    return pa.record_batch(
        {
            "n_trees": np.arange(len(losses), dtype=np.int32),
            "n_orders": np.full(len(losses), batch.num_rows),
            "loss": losses,
            "n_correct": [
                np.count_nonzero(predicted == labels) for predicted in stage_predictions
            ],
            "n_differing": [
                np.count_nonzero(predicted != stage_predictions[-1])
                for predicted in stage_predictions
            ],
        }
    )


def quality_by_stage(orders: DataFrame, model: Model) -> DataFrame:
    """Evaluate labelled orders per `n_trees`: log loss, accuracy and how many predictions differ from the full model's."""
    forest = Forest(model)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_stage_sums(forest, batch) for batch in batches)

    return (
        orders.select("label", *model.features)
        .mapInArrow(
            aggregate_batches,
            "n_trees int, n_orders bigint, loss double, n_correct bigint, n_differing bigint",
        )
        .groupBy("n_trees")
        .agg(
            (F.sum("loss") / F.sum("n_orders")).alias("log_loss"),
            (F.sum("n_correct") / F.sum("n_orders")).alias("accuracy"),
            F.sum("n_differing").alias("n_differing"),
        )
    )
