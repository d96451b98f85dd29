"""Save and load models.

A model is stored either as a row of a registry table (`model_artifacts`) or in a model directory. The directory
is an append-only log: each change adds one numbered JSON entry, and the latest entry determines the serving model.
An entry is either a saved model or, after a rollback, a pointer to an earlier entry. Every change is therefore
atomic, and no model is ever overwritten, deleted or duplicated by a rollback.

Each saved model records its `kind`, so any `Classifier` can be loaded from its path alone, and one directory can
hold models of different kinds. Models that need extra files write them before the entry that references them.
A directory saved directly by MLlib is loaded as a model without metadata.
"""

import json
import os
import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.classifiers.base import UNKNOWN_VERSION, BrokenModelError, Classifier
from latewatch.classifiers.formulas import LogisticModel, SqlModel
from latewatch.classifiers.mllib import (
    MllibModel,
    has_saved_transformer,
    load_transformer,
)
from latewatch.classifiers.objects import PythonModel
from latewatch.model import CURRENT_MODEL, Model
from latewatch.operators.frames import collect_config_table
from latewatch.sources.filesystem import Location

_ENTRY_NAME = re.compile(r"model-(\d+)\.json")
_ROLLBACK_KEY = "rolled_back_to"
_BUILTIN_MODEL_CLASSES = {
    cls.kind: cls for cls in (Model, LogisticModel, SqlModel, MllibModel, PythonModel)
}


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model is stored at a path."""

    def __init__(self, path: str) -> None:
        super().__init__(f"no model is stored at {path}")


class SavedModel(NamedTuple):
    """An entry in a model directory, with the `name` used for rollbacks and the commit that built it, if known."""

    name: str
    commit_sha: str | None
    entry_no: int
    text: str
    folder: Location

    def load(self) -> Classifier:
        entry = json.loads(self.text)
        model_classes = Classifier.kinds() | _BUILTIN_MODEL_CLASSES
        kind = entry.get("kind", Model.kind)
        metadata = entry["metadata"]
        if kind not in model_classes:
            raise BrokenModelError(
                f"the model at {self.folder.path} is of the unknown kind {kind!r}"
            )
        if metadata and metadata["trained_at"]:
            metadata["trained_at"] = datetime.fromisoformat(metadata["trained_at"])
        model = model_classes[kind].restore(entry, self.folder)
        return model if metadata is None else model.with_metadata(**metadata)


def _list_entry_numbers(model_dir: Location) -> list[int]:
    return sorted(
        int(match[1])
        for match in map(_ENTRY_NAME.fullmatch, model_dir.names())
        if match
    )


def _entry_file_name(entry_no: int) -> str:
    return f"model-{entry_no:06d}.json"


def _add_entry(model_dir: Location, entry_json: str) -> None:
    model_dir.add_file(
        _entry_file_name(max(_list_entry_numbers(model_dir), default=0) + 1), entry_json
    )


def _read_entry(model_dir: Location, entry_no: int) -> SavedModel:
    entry_json = (model_dir / _entry_file_name(entry_no)).read_text()
    entry = json.loads(entry_json)
    if _ROLLBACK_KEY in entry:
        return _read_entry(model_dir, entry[_ROLLBACK_KEY])
    version = (entry["metadata"] or {}).get("version")
    return SavedModel(
        entry.get("name", version or UNKNOWN_VERSION),
        entry.get("commit_sha"),
        entry_no,
        entry_json,
        model_dir,
    )


def get_serving_entry(spark: SparkSession, path: str) -> SavedModel | None:
    """Return the serving model's entry at `path`, or None if no model has been saved there."""
    model_dir = Location(spark, path)
    entry_numbers = _list_entry_numbers(model_dir)
    return _read_entry(model_dir, entry_numbers[-1]) if entry_numbers else None


def get_entries_by_name(spark: SparkSession, path: str) -> dict[str, SavedModel]:
    """Map each model name at `path` to the entry most recently served under that name."""
    model_dir = Location(spark, path)
    entries = (
        _read_entry(model_dir, entry_no) for entry_no in _list_entry_numbers(model_dir)
    )
    return {entry.name: entry for entry in entries}


def save_model(
    spark: SparkSession,
    model: Classifier,
    path: str,
    name: str | None = None,
    commit_sha: str | None = None,
) -> None:
    """Save `model` as the serving model at `path`. `name` defaults to its version. Idempotent."""
    model_dir = Location(spark, path)
    metadata = model.metadata and asdict(model.metadata)
    entry = {
        "name": model.version if name is None else name,
        "commit_sha": commit_sha,
        "kind": model.kind,
    }
    entry_json = json.dumps(
        {**entry, "metadata": metadata, **model.dump(model_dir)},
        default=datetime.isoformat,
    )
    serving_entry = get_serving_entry(spark, path)
    if serving_entry is None or serving_entry.text != entry_json:
        _add_entry(model_dir, entry_json)


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load the serving model at `path`, regardless of its kind."""
    if serving_entry := get_serving_entry(spark, path):
        return serving_entry.load()
    if has_saved_transformer(model_dir := Location(spark, path)):
        return MllibModel(load_transformer(model_dir))
    raise ModelNotFoundError(path)


def roll_back_model(spark: SparkSession, path: str, name: str) -> Classifier:
    """Roll back to the model saved at `path` under `name`, and return it. Idempotent."""
    entries = get_entries_by_name(spark, path)
    if name not in entries:
        raise ModelNotFoundError(
            f"{path} under the name {name!r}; the names there are {sorted(entries)}"
        )
    model = entries[name].load()
    if get_serving_entry(spark, path).name != name:
        _add_entry(
            Location(spark, path), json.dumps({_ROLLBACK_KEY: entries[name].entry_no})
        )
    return model


def load_registered_models(
    registry: DataFrame, paths: Sequence[str] | None = None
) -> dict[str, Model]:
    """Load models from the registry, keyed by path: those in `paths`, in that order, or all of them by default."""
    selected_df = (
        registry
        if paths is None
        else registry.filter(F.col("artifact_path").isin(*paths))
    )
    records_by_path = {
        record["artifact_path"]: record for record in collect_config_table(selected_df)
    }
    for path in paths or ():
        if path not in records_by_path:
            raise ModelNotFoundError(path)
    return {
        path: Model.from_record(records_by_path[path])
        for path in paths or sorted(records_by_path)
    }


def resolve_model_path(path: str | None = None) -> str:
    """Return `path`, falling back to the MODEL_PATH environment variable and then to the default path."""
    return path or os.environ.get("MODEL_PATH") or CURRENT_MODEL


def resolve_serving_model(
    spark: SparkSession, path: str | None = None, registry: DataFrame | None = None
) -> Classifier:
    """Load the model that a scoring job should use.

    The resolved path is looked up in `registry` first, if one is given, and then as a model directory.
    If the MODEL_VERSION environment variable is set, even to an empty string, it overrides the version on predictions.
    """
    path = resolve_model_path(path)
    model = None
    if registry is not None:
        with suppress(ModelNotFoundError):
            model = load_registered_models(registry, [path])[path]
    model = model or load_model(spark, path)
    version_override = os.environ.get("MODEL_VERSION")
    return (
        model
        if version_override is None
        else model.with_metadata(version=version_override)
    )


def filter_servable(models: Mapping[str, Model]) -> dict[str, Model]:
    return {path: model for path, model in models.items() if model.is_servable}
