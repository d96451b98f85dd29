"""The classifier interface used by the scoring jobs and the model store."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame

from latewatch.features import FEATURE_NAMES, require_features
from latewatch.sources.filesystem import Location

UNKNOWN_VERSION = "unknown"


class BrokenModelError(ValueError):
    """Raised when a model cannot produce a valid score for any order."""


@dataclass(frozen=True)
class ModelMetadata:
    """Metadata recorded at training time. Any field may be None if unknown."""

    version: str | None = None
    trained_at: datetime | None = None
    features: list[str] | None = None
    f1_score: float | None = None
    auc: float | None = None
    settings: dict[str, float] | None = None


class Classifier(ABC):
    """Base class for models that preprocess their own features and predict a probability of delay.

    Subclasses are frozen dataclasses with a `metadata` field, which is None if no metadata is attached. Once a
    subclass's module is imported, the model store can load it by its `kind`.
    """

    kind: ClassVar[str]
    metadata: ModelMetadata | None

    @abstractmethod
    def with_probability(
        self, df: DataFrame, output_col: str, should_score: Column
    ) -> DataFrame:
        """Add the predicted probability as `output_col` to a batch or streaming DataFrame, without a shuffle.

        The value is null unless `should_score` is true. Only those rows are guaranteed to have valid features.
        """

    @abstractmethod
    def dump(self, model_dir: Location) -> dict[str, Any]:
        """Serialize the model to JSON fields, excluding metadata. Additional artifacts are written to `model_dir`."""

    @classmethod
    @abstractmethod
    def restore(cls, fields: Mapping[str, Any], model_dir: Location) -> Self:
        """Deserialize a model saved by `dump`, without its metadata."""

    @classmethod
    def kinds(cls) -> dict[str, type["Classifier"]]:
        own_kind = {cls.kind: cls} if "kind" in vars(cls) else {}
        return own_kind | {
            kind: model_cls
            for subclass in cls.__subclasses__()
            for kind, model_cls in subclass.kinds().items()
        }

    @property
    def version(self) -> str:
        stored_version = self.metadata and self.metadata.version
        return UNKNOWN_VERSION if stored_version is None else stored_version

    @property
    def features(self) -> tuple[str, ...]:
        """The model's input columns, in the order it expects. Defaults to the six standard features."""
        stored_features = self.metadata and self.metadata.features
        return FEATURE_NAMES if stored_features is None else tuple(stored_features)

    @property
    def is_servable(self) -> bool:
        """Whether the order schema contains every feature that the model requires."""
        return set(self.features) <= set(FEATURE_NAMES)

    def require_features(self, columns: Collection[str]) -> None:
        require_features(columns, self.features)

    def with_metadata(self, **fields: Any) -> Self:
        return replace(
            self, metadata=replace(self.metadata or ModelMetadata(), **fields)
        )
