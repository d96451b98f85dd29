"""Deploy or roll back to any revision by name, using a model store that retains every saved model."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.catalog import job
from latewatch.features import FEATURE_NAMES, MissingFeaturesError
from latewatch.functions.basics import or_zero, translate
from latewatch.model import CURRENT_MODEL, Model
from latewatch.operators.deployments import collect_sorted_changes, period_start
from latewatch.operators.frames import from_records, collect_config_table
from latewatch.operators.orders import valid_orders
from latewatch.operators.scoring import predict_routed
from latewatch.sources.model_store import (
    ModelNotFoundError,
    get_entries_by_name,
    load_registered_models,
    roll_back_model,
    save_model,
    get_serving_entry,
)
from latewatch.sources.scratch import create_scratch_dir
from latewatch.sources.tables import Tables

_LOG = logging.getLogger(__name__)
_HISTORY_COLUMNS = """
    effective_at timestamp, action string, revision string, commit_sha string, model_version string, n_stored int"""


class RevisionServer:
    """Controls which of the service's `revisions` is served from the model store at `path`."""

    def __init__(self, revisions: DataFrame, registry: DataFrame, path: str) -> None:
        self.spark = revisions.sparkSession
        self.path = path
        self._revisions = {
            record["revision"]: record for record in collect_config_table(revisions)
        }
        self._models = load_registered_models(registry)

    def _model_of(self, revision: Mapping[str, Any]) -> Model:
        artifact_path = (
            CURRENT_MODEL
            if revision["artifact_path"] is None
            else revision["artifact_path"]
        )
        if artifact_path not in self._models:
            raise ModelNotFoundError(artifact_path)
        model = self._models[artifact_path]
        version_override = revision["version_override"]
        model.require_features(FEATURE_NAMES)
        return (
            model
            if version_override is None
            else model.with_metadata(version=version_override)
        )

    def serve(self, name: str) -> str:
        """Serve the revision `name` and return the action taken: 'unchanged', 'rolled_back' or 'published'.

        If its model is missing or requires features outside `FEATURE_NAMES`, raise an error naming what is
        missing and leave the store unchanged.
        """
        if name not in self._revisions:
            raise ModelNotFoundError(f"the unknown revision {name!r}")
        model = self._model_of(self._revisions[name])
        serving_entry = get_serving_entry(self.spark, self.path)
        if serving_entry and serving_entry.name == name:
            return "unchanged"
        if name in get_entries_by_name(self.spark, self.path):
            roll_back_model(self.spark, self.path, name)
            return "rolled_back"
        save_model(
            self.spark, model, self.path, name, self._revisions[name]["commit_sha"]
        )
        return "published"


def _try_serve_revision(server: RevisionServer, name: str) -> str:
    try:
        return server.serve(name)
    except (ModelNotFoundError, MissingFeaturesError) as error:
        _LOG.warning("refused to serve %s: %s", name, error)
        return "refused"


def replay_traffic_changes(
    server: RevisionServer, traffic_changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Deploy each change's canary revision (or stable, if none) and score that period's orders with the serving model.

    Each command is issued twice to simulate a retried deployment. The reported action is from the first attempt.
    """
    changes = collect_sorted_changes(traffic_changes)
    history = []
    models = {}
    revision_by_period = {}
    for change in changes:
        name = (
            change["stable_revision"]
            if change["canary_revision"] is None
            else change["canary_revision"]
        )
        action = _try_serve_revision(server, name)
        _ = _try_serve_revision(server, name)
        row = {
            **change,
            "action": action,
            "n_stored": len(get_entries_by_name(server.spark, server.path)),
        }
        if serving_entry := get_serving_entry(server.spark, server.path):
            model = models[serving_entry.name] = serving_entry.load()
            revision_by_period[change["effective_at"]] = serving_entry.name
            row |= {
                "revision": serving_entry.name,
                "commit_sha": serving_entry.commit_sha,
                "model_version": model.version,
            }
        history.append(row)

    model_index_by_period = {
        start: list(models).index(name) for start, name in revision_by_period.items()
    }
    model_index = translate(model_index_by_period, F.col("effective_at")).cast("int")
    period_orders_df = valid_orders(orders).withColumn(
        "effective_at", period_start(changes, "ordered_at")
    )
    scored_df = predict_routed(
        period_orders_df.filter(model_index.isNotNull()),
        list(models.values()),
        model_index,
    )
    agg_exprs = F.count("*").alias("n_scored"), F.avg("risk_score").alias("mean_score")
    period_stats_df = scored_df.groupBy("effective_at").agg(*agg_exprs)
    report_df = from_records(server.spark, history, _HISTORY_COLUMNS).join(
        period_stats_df, "effective_at", "left"
    )
    return report_df.withColumn("n_scored", or_zero("n_scored"))


@job
def rollback_to_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay traffic changes against an empty model store and report each period's serving model and order scores."""
    tables = Tables(spark, data_dir)
    server = RevisionServer(
        tables.revisions, tables.registry, create_scratch_dir(spark, "model")
    )
    return replay_traffic_changes(server, tables.traffic_changes, tables.orders)
