"""Valid input domains of fitted MLlib stages. Any other value makes a stage fail its whole task or drop the row."""

from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
    VectorIndexerModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

# Logical plan nodes that produce exactly one output row per input row.
_ROW_WISE_PLAN_NODES = {"Project", "SubqueryAlias", "View"}


class InputDomain(NamedTuple):
    """A stage's input `column`, its validity predicate (`holds`) and an always-valid fallback value (`stand_in`)."""

    column: str
    holds: Column
    stand_in: Column


def _get_handle_invalid(stage: Transformer) -> str | None:
    is_defined = stage.hasParam("handleInvalid") and stage.isDefined("handleInvalid")
    return stage.getOrDefault("handleInvalid") if is_defined else None


def _get_input_cols(stage: Transformer) -> list[str]:
    return stage.getInputCols() if stage.isSet("inputCols") else [stage.getInputCol()]


def _vector_assembler_domains(
    stage: VectorAssembler, schema: StructType
) -> Iterator[InputDomain]:
    for name in stage.getInputCols():
        if name in schema.names and isinstance(
            schema[name].dataType, NumericType | BooleanType
        ):
            yield InputDomain(
                name, F.isnotnull(name) & ~F.isnan(F.col(name).cast("double")), F.lit(0)
            )


def _bucketizer_domains(stage: Bucketizer, schema: StructType) -> Iterator[InputDomain]:
    all_splits = (
        stage.getSplitsArray() if stage.isSet("inputCols") else [stage.getSplits()]
    )
    mode = _get_handle_invalid(stage)
    for name, splits in zip(_get_input_cols(stage), all_splits):
        is_allowed_missing = (F.isnan(name) & F.lit(mode == "keep")) | (
            F.isnull(name) & F.lit(mode != "skip")
        )
        yield InputDomain(
            name,
            F.col(name).between(splits[0], splits[-1]) | is_allowed_missing,
            F.lit(splits[1]),
        )


def _string_indexer_domains(
    stage: StringIndexerModel, schema: StructType
) -> Iterator[InputDomain]:
    for name, labels in zip(_get_input_cols(stage), stage.labelsArray):
        yield InputDomain(
            name, F.col(name).cast("string").isin(*labels), F.lit(labels[0])
        )


def _one_hot_encoder_domains(
    stage: OneHotEncoderModel, schema: StructType
) -> Iterator[InputDomain]:
    for name, n_categories in zip(_get_input_cols(stage), stage.categorySizes):
        yield InputDomain(
            name, (F.col(name) >= 0) & (F.col(name) < n_categories), F.lit(0)
        )


def _vector_indexer_domains(
    stage: VectorIndexerModel, schema: StructType
) -> Iterator[InputDomain]:
    name = stage.getInputCol()
    categories = stage.categoryMaps
    category_checks = (
        F.get(vector_to_array(F.col(name)), index).isin(*values)
        for index, values in categories.items()
    )
    fallback = [min(categories.get(index, [0.0])) for index in range(stage.numFeatures)]
    yield InputDomain(
        name,
        reduce(and_, category_checks, F.lit(True)),
        array_to_vector(F.lit(fallback)),
    )


_DOMAIN_EXTRACTORS = {
    VectorAssembler: _vector_assembler_domains,
    Bucketizer: _bucketizer_domains,
    StringIndexerModel: _string_indexer_domains,
    OneHotEncoderModel: _one_hot_encoder_domains,
    VectorIndexerModel: _vector_indexer_domains,
}


def drops_unforeseeably(stage: Transformer) -> bool:
    """Return whether a stage skips invalid rows and has no known input domain to identify them in advance."""
    return (
        _get_handle_invalid(stage) == "skip" and type(stage) not in _DOMAIN_EXTRACTORS
    )


def is_row_wise_stage(stage: Transformer, template_df: DataFrame) -> bool:
    """Return whether a SQL or custom stage only computes columns, based on its plan for the schema of `template_df`.

    A stage that filters, explodes, joins or aggregates could drop or duplicate requests, or let one request
    affect another's score.
    """
    if type(stage).__module__.startswith("pyspark.ml.") and not isinstance(
        stage, SQLTransformer
    ):
        return True
    plan = (
        stage.transform(
            template_df.sparkSession.createDataFrame([], template_df.schema)
        )
        ._jdf.queryExecution()
        .analyzed()
    )
    while plan.nodeName() in _ROW_WISE_PLAN_NODES:
        plan = plan.child()
    return plan.children().isEmpty()


def replace_invalid_inputs(
    df: DataFrame, stage: Transformer, flag_col: str
) -> DataFrame:
    """Replace values that `stage` can't handle with fallbacks, and set `flag_col` to false on the affected rows."""
    # Bucketizer fails on values outside its splits regardless of handleInvalid.
    if type(stage) not in _DOMAIN_EXTRACTORS or (
        _get_handle_invalid(stage) == "keep" and not isinstance(stage, Bucketizer)
    ):
        return df
    # A label indexer's input column is absent at serving time, and MLlib skips it.
    domains = [
        domain
        for domain in _DOMAIN_EXTRACTORS[type(stage)](stage, df.schema)
        if domain.column in df.columns
    ]
    updated_cols = {
        flag_col: F.coalesce(
            reduce(and_, (domain.holds for domain in domains), F.col(flag_col)),
            F.lit(False),
        )
    }
    for name, is_valid, fallback in domains:
        field = df.schema[name]
        sanitized = F.when(is_valid, F.col(name)).otherwise(
            fallback.cast(field.dataType)
        )
        updated_cols[name] = sanitized.alias(name, metadata=field.metadata)
    return df.withColumns(updated_cols)
