"""Profile the keys and JSON types of well-formed payloads.

Millions of payloads share a few schemas, so they are pre-aggregated by schema before further processing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES
from latewatch.functions import utc
from latewatch.model import Model
from latewatch.operators.frames import explode_variants
from latewatch.operators.requests import validate_requests, with_json_types
from latewatch.sources.tables import Tables


def weekly_type_shares(requests: DataFrame) -> DataFrame:
    """Count requests per source, week, feature and JSON type. `previous_share` is null after a week with no requests."""
    keys = ["source_system", "week_start"]
    schema_counts = (
        with_json_types(requests, FEATURE_NAMES)
        .select(
            "intake_id",
            "source_system",
            utc.utc_week_start("received_at").alias("week_start"),
            "json_types",
        )
        .distinct()
        .groupBy(*keys, "json_types")
        .count()
    )
    field_variants = (
        {"field_name": name, "json_type": F.col("json_types")[i]}
        for i, name in enumerate(FEATURE_NAMES)
    )
    counts = (
        explode_variants(schema_counts, [*keys, "count"], field_variants)
        .groupBy(*keys, "field_name", "json_type")
        .agg(F.sum("count").alias("n_requests"))
    )

    def sum_requests(days_ago: int, *extra_keys: str) -> Column:
        window = Window.partitionBy("source_system", "field_name", *extra_keys).orderBy(
            F.unix_date("week_start")
        )
        return F.sum("n_requests").over(window.rangeBetween(-days_ago, -days_ago))

    return counts.withColumns(
        {
            "share": F.col("n_requests") / sum_requests(0),
            "previous_share": F.coalesce(sum_requests(7, "json_type"), F.lit(0))
            / sum_requests(7),
        }
    )


@job
def field_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track weekly schema drift per integration, such as features arriving as strings or nulls, or being omitted."""
    return weekly_type_shares(Tables(spark, data_dir).requests)


def count_type_coercions(requests: DataFrame) -> DataFrame:
    """Count valid requests per source, and how many had a feature coerced from a JSON string or boolean."""
    typed_requests = with_json_types(
        validate_requests(requests).filter("is_valid"), FEATURE_NAMES
    )
    type_flags = (
        F.array_contains("json_types", name).alias(f"has_{name}")
        for name in ("string", "boolean")
    )
    n_coerced = F.count_if(F.col("has_string") | F.col("has_boolean"))
    return (
        typed_requests.select("intake_id", "source_system", *type_flags)
        .distinct()
        .groupBy("source_system")
        .agg(
            F.count("*").alias("n_valid"),
            F.count_if("has_string").alias("n_with_string"),
            F.count_if("has_boolean").alias("n_with_boolean"),
            (n_coerced / F.count("*")).alias("converted_share"),
        )
    )


@job
def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each integration's valid requests that would be rejected without type coercion."""
    return count_type_coercions(Tables(spark, data_dir).requests)


def count_missing_features(
    requests: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Count requests per model and combination of its features that are absent from the payload."""
    names = list(
        dict.fromkeys(
            [
                *FEATURE_NAMES,
                *(name for model in models.values() for name in model.features),
            ]
        )
    )
    absent_flags = F.array(
        *(F.col("json_types")[i] == "absent" for i in range(len(names)))
    ).alias("absent")
    schema_counts = (
        with_json_types(requests, names)
        .select("intake_id", absent_flags)
        .distinct()
        .groupBy("absent")
        .count()
    )

    def format_missing_features(model: Model) -> Column:
        return F.concat_ws(
            ", ",
            *(
                F.when(F.col("absent")[names.index(name)], name)
                for name in model.features
            ),
        )

    model_variants = (
        {
            "artifact_path": path,
            "missing_features": format_missing_features(model),
            "expected_features": ", ".join(model.features),
        }
        for path, model in models.items()
    )
    return (
        explode_variants(schema_counts, ["count"], model_variants)
        .groupBy("artifact_path", "missing_features", "expected_features")
        .agg(F.sum("count").alias("n_requests"))
    )


@job
def check_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests are missing the features required by each stored model."""
    tables = Tables(spark, data_dir)
    return count_missing_features(tables.requests, tables.all_models())
