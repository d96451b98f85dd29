"""Serve any fitted MLlib classifier or pipeline using its native `transform` and persistence format."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Params
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.classifiers.base import BrokenModelError, Classifier, ModelMetadata
from latewatch.classifiers.domains import (
    drops_unforeseeably,
    replace_invalid_inputs,
    is_row_wise_stage,
)
from latewatch.features import FEATURE_NAMES, require_features
from latewatch.operators.frames import with_column_evaluated_once
from latewatch.sources.filesystem import Location

# MLlib fails on nulls, so rows that should not be scored pass through with this value in every feature.
_PLACEHOLDER_VALUE = 1.0


def _flatten_stages(component: Params) -> list[Params]:
    """Return the leaf stages of a model or estimator, in order. A tuned model resolves to its best model."""
    if isinstance(component, Pipeline | PipelineModel):
        children = (
            component.getStages()
            if isinstance(component, Pipeline)
            else component.stages
        )
        return [stage for child in children for stage in _flatten_stages(child)]
    if hasattr(component, "bestModel"):
        return _flatten_stages(component.bestModel)
    return (
        _flatten_stages(component.getEstimator())
        if component.hasParam("estimator")
        else [component]
    )


def _get_param_columns(component: Params, *param_names: str) -> list[str]:
    stage_params = (
        (stage, name) for stage in _flatten_stages(component) for name in param_names
    )
    return [
        stage.getOrDefault(name)
        for stage, name in stage_params
        if stage.hasParam(name) and stage.isDefined(name)
    ]


def _build_input_columns(
    component: Params, feature_cols: Mapping[str, Column]
) -> list[Column]:
    """Cast the features to double, and also assemble them into a vector if the first stage reads a non-feature column."""
    double_cols = {name: value.cast("double") for name, value in feature_cols.items()}
    vector_names = set(
        _get_param_columns(_flatten_stages(component)[0], "featuresCol", "inputCol")
    ) - set(feature_cols)
    vector_cols = dict.fromkeys(
        vector_names, array_to_vector(F.array(*double_cols.values()))
    )
    return [column.alias(name) for name, column in (double_cols | vector_cols).items()]


@dataclass(frozen=True)
class MllibModel(Classifier):
    """Wraps a `transformer` whose last stage outputs class probabilities. `files` is its model subdirectory.

    A row gets a null score if any stage would fail on it or skip it: an unseen category, a value outside the
    bucket splits, or a null or NaN produced by an earlier stage. The scoring jobs withhold these predictions.
    """

    kind = "mllib"

    transformer: Transformer = field(compare=False)
    metadata: ModelMetadata | None = None
    files: str = field(default_factory=lambda: f"mllib-{uuid.uuid4().hex}")

    def __post_init__(self) -> None:
        if not any(_get_param_columns(self.transformer, "probabilityCol")[-1:]):
            raise BrokenModelError(f"{self.transformer} gives no probability")
        if skipping_stages := list(
            filter(drops_unforeseeably, _flatten_stages(self.transformer))
        ):
            raise BrokenModelError(
                f"{skipping_stages[0]} is set to skip rows, and their requests would get no answer"
            )

    def with_probability(
        self, df: DataFrame, output_col: str, should_score: Column
    ) -> DataFrame:
        feature_cols = {
            feature: F.when(should_score, F.col(feature)).otherwise(_PLACEHOLDER_VALUE)
            for feature in self.features
        }
        # Pack the caller's columns into a struct to avoid name collisions with columns that the stages add.
        row_struct = F.struct(
            *(F.col(f"`{name}`") for name in df.columns if name != output_col)
        ).alias("_row")
        transformed_df = df.select(
            row_struct,
            should_score.alias("_is_due"),
            *_build_input_columns(self.transformer, feature_cols),
        )
        for stage in _flatten_stages(self.transformer):
            if not is_row_wise_stage(stage, transformed_df):
                raise BrokenModelError(
                    f"{stage} doesn't work row by row, so a request might not get its one answer"
                )
            transformed_df = stage.transform(
                replace_invalid_inputs(transformed_df, stage, "_is_due")
            )
        probabilities = vector_to_array(
            F.col(_get_param_columns(self.transformer, "probabilityCol")[-1])
        )
        scored_df = with_column_evaluated_once(
            transformed_df, "_score", F.when(F.col("_is_due"), F.get(probabilities, 1))
        )
        return scored_df.select("_row.*", F.col("_score").alias(output_col))

    def dump(self, model_dir: Location) -> dict[str, Any]:
        if not (model_dir / self.files).exists():
            staging_dir = model_dir.draft()
            self.transformer.write().save(staging_dir.path)
            staging_dir.move_to(model_dir / self.files)
        return {"files": self.files}

    @classmethod
    def restore(cls, fields: Mapping[str, Any], model_dir: Location) -> Self:
        return cls(load_transformer(model_dir / fields["files"]), files=fields["files"])


def load_transformer(transformer_dir: Location) -> Transformer:
    """Load the MLlib transformer saved in `transformer_dir`, regardless of its class."""
    if not has_saved_transformer(transformer_dir):
        raise BrokenModelError(
            f"the model's files are missing from {transformer_dir.path}"
        )
    return DefaultParamsReader.loadParamsInstance(
        transformer_dir.path, transformer_dir.spark
    )


def has_saved_transformer(transformer_dir: Location) -> bool:
    return (transformer_dir / "metadata").exists()


def fit_mllib(
    orders_df: DataFrame, estimator: Estimator, features: Sequence[str] = FEATURE_NAMES
) -> MllibModel:
    """Fit `estimator` to the `label` of deduplicated, valid orders, preparing the features as at serving time."""
    require_features(orders_df.columns, features)
    input_cols = _build_input_columns(
        estimator, {name: F.col(name) for name in features}
    )
    fitted_model = estimator.fit(
        orders_df.select(F.col("label").cast("double"), *input_cols)
    )
    return MllibModel(fitted_model).with_metadata(features=list(features))
