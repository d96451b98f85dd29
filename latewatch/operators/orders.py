"""Validate typed order tables against a record schema, which defaults to the six standard features."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.features import ORDER_SCHEMA, Feature, Record, require_features
from latewatch.functions.basics import all_of, is_finite


def range_error(
    value: Column, minimum: Column | float | None, maximum: Column | float | None
) -> Column:
    """Return the constraint that a non-null value violates, or null if it is valid. Null bounds are ignored."""
    return (
        F.when(~is_finite(value), "finite_number")
        .when(value < F.lit(minimum), "greater_than_equal")
        .when(value > F.lit(maximum), "less_than_equal")
    )


def _in_range(feature: Feature, value: Column) -> Column:
    # Parquet filters order -0.0 below 0.0, so use -0.0 for a zero lower bound and 0.0 for a zero upper bound.
    lower = -sys.float_info.max if feature.minimum is None else feature.minimum or -0.0
    upper = sys.float_info.max if feature.maximum is None else feature.maximum or 0.0
    return (
        value.between(lower, upper) & (value % 1 == 0)
        if feature.whole
        else value.between(lower, upper)
    )


def is_valid_order(
    order: Column | None = None, record: Record = ORDER_SCHEMA
) -> Column:
    """Return true if all fields of the row, or of the `order` struct, are finite and in range; else false or null."""
    get_field = F.col if order is None else order.getField
    return all_of([_in_range(field, get_field(field.name)) for field in record.fields])


def has_outcome() -> Column:
    return F.col("label").isin(0, 1)


def is_labelled_order(record: Record = ORDER_SCHEMA) -> Column:
    return is_valid_order(record=record) & has_outcome()


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    return orders.dropDuplicates(["order_id"])


def valid_orders(orders: DataFrame, record: Record = ORDER_SCHEMA) -> DataFrame:
    """Return the deduplicated orders that are valid for scoring."""
    return deduplicate_orders(orders.filter(is_valid_order(record=record)))


def labelled_orders(orders: DataFrame, record: Record = ORDER_SCHEMA) -> DataFrame:
    """Return the deduplicated valid orders that have a known outcome."""
    return deduplicate_orders(orders.filter(is_labelled_order(record)))


def select_training_rows(
    orders: DataFrame, *extra_cols: str, record: Record = ORDER_SCHEMA
) -> DataFrame:
    """Select the ID, label, features and `extra_cols` of the labelled orders."""
    require_features(orders.columns, record.names)
    return labelled_orders(orders, record).select(
        "order_id", "label", *record.names, *extra_cols
    )


def _violation(feature: Feature) -> Column:
    value = F.col(feature.name).cast("double")
    error = (
        F.when(value.isNull(), "missing")
        .when(
            F.lit(feature.whole) & is_finite(value) & (value % 1 != 0), "int_from_float"
        )
        .otherwise(range_error(value, feature.minimum, feature.maximum))
    )
    details = F.struct(
        F.lit(feature.name).alias("field_name"),
        error.alias("error_type"),
        F.when(is_finite(value), value).alias("bad_value"),
    )
    return F.when(error.isNotNull(), details)


def find_invalid_orders(orders: DataFrame, record: Record = ORDER_SCHEMA) -> DataFrame:
    """Return the deduplicated orders that fail validation, with one `errors` entry per invalid field."""
    require_features(orders.columns, record.names)
    invalid = deduplicate_orders(
        orders.filter(~F.coalesce(is_valid_order(record=record), F.lit(False)))
    )
    return invalid.withColumn(
        "errors", F.array_compact(F.array(*map(_violation, record.fields)))
    )


def feature_values(
    rows: DataFrame, *id_cols: str, record: Record = ORDER_SCHEMA
) -> DataFrame:
    """Unpivot to one row per input row and feature, with its `field_name` and its `value` as a double."""
    return rows.unpivot(list(id_cols), list(record.names), "field_name", "value")
