"""Resolve the model for each revision of the online service, and the traffic routing configured over time."""

import os
from collections.abc import Sequence
from itertools import pairwise
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.classifiers.base import UNKNOWN_VERSION
from latewatch.features import FEATURE_NAMES
from latewatch.model import CURRENT_MODEL
from latewatch.operators.frames import collect_config_table

HEALTHY = "healthy"
DEFAULT_ENVIRONMENT = "development"


def environment() -> str:
    """Return the deployment environment from the `ENVIRONMENT` variable, or the default if it is unset."""
    return os.environ.get("ENVIRONMENT", DEFAULT_ENVIRONMENT)


def resolve_deployments(revisions_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return each revision with its `resolved_path`, `load_state`, `expected_version` and effective `environment`.

    `load_state` is 'not_found', 'missing_features' if the model needs features that requests lack, or 'ready'.
    """
    models_df = registry_df.select(
        F.col("artifact_path").alias("stored_path"),
        "metadata.version",
        "metadata.features",
    )
    resolved_df = revisions_df.withColumn(
        "resolved_path", F.coalesce("artifact_path", F.lit(CURRENT_MODEL))
    )
    is_found = F.col("stored_path").isNotNull()
    has_missing_features = (
        F.array_size(F.array_except("features", F.array(*map(F.lit, FEATURE_NAMES))))
        > 0
    )
    return resolved_df.join(
        models_df, F.col("resolved_path") == F.col("stored_path"), "left"
    ).select(
        "revision",
        "resolved_path",
        F.when(~is_found, "not_found")
        .when(has_missing_features, "missing_features")
        .otherwise("ready")
        .alias("load_state"),
        F.when(
            is_found, F.coalesce("version_override", "version", F.lit(UNKNOWN_VERSION))
        ).alias("expected_version"),
        F.coalesce("environment", F.lit(DEFAULT_ENVIRONMENT)).alias("environment"),
        "runtime_tag",
    )


def collect_sorted_changes(traffic_changes_df: DataFrame) -> list[dict[str, Any]]:
    return sorted(
        collect_config_table(traffic_changes_df),
        key=lambda change: change["effective_at"],
    )


def period_start(changes: Sequence[dict[str, Any]], timestamp_col: str) -> Column:
    """Return the `effective_at` of the change in effect at `timestamp_col`, or null before the first change.

    `changes` must be sorted, as returned by `collect_sorted_changes`.
    """
    if not changes:
        return F.lit(None).cast("timestamp")
    middle = len(changes) // 2
    start = F.lit(changes[middle]["effective_at"])
    if not middle:
        return F.when(F.col(timestamp_col) >= start, start)
    later = period_start(changes[middle:], timestamp_col)
    earlier = period_start(changes[:middle], timestamp_col)
    return F.when(F.col(timestamp_col) >= start, later).otherwise(earlier)


def rolled_back_revisions(
    traffic_changes_df: DataFrame, revisions_df: DataFrame
) -> list[str]:
    """Return the revisions that a traffic change removed in favour of an older stable revision."""
    deployed_at = {
        row["revision"]: row["deployed_at"]
        for row in collect_config_table(revisions_df)
    }

    def get_routed_revisions(change: dict[str, Any]) -> set[str]:
        return {
            change["stable_revision"],
            change["canary_revision"],
        } & deployed_at.keys()

    return sorted(
        {
            revision
            for change, next_change in pairwise(
                collect_sorted_changes(traffic_changes_df)
            )
            if next_change["stable_revision"] in deployed_at
            for revision in get_routed_revisions(change)
            - get_routed_revisions(next_change)
            if deployed_at[next_change["stable_revision"]] < deployed_at[revision]
        }
    )
