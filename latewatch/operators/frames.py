"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latewatch.functions.basics import record


def with_column_evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a plain projection into every downstream filter that uses it. The optimizer
    doesn't inline generator output, so the column is produced by exploding a single-element array.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def explode_variants(
    df: DataFrame, keep: Iterable[Column | str], variants: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Return one row per input row and variant. A variant maps column names to columns or literals."""
    return df.select(*keep, F.inline(F.array(*map(record, variants))))


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, such as a model's nodes or a training summary."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` per key. Partial aggregation reduces hot keys before the shuffle."""
    other_columns = (
        name for name in df.columns if name not in keys and name not in order_by
    )
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def collect_config_table(df: DataFrame, max_rows: int = 10_000) -> list[dict[str, Any]]:
    """Collect a manually maintained table, such as the deployments. Raise ValueError if it exceeds `max_rows`."""
    records = df.limit(max_rows + 1).toArrow().to_pylist()
    if len(records) > max_rows:
        raise ValueError(
            f"expected at most {max_rows} rows in the table with the columns {df.columns}"
        )
    return records
