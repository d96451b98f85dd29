"""Serve any Python object with a `predict_proba` method, scoring Arrow batches on the executors."""

import hashlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.classifiers.base import BrokenModelError, Classifier, ModelMetadata
from latewatch.functions.trees import to_numpy_arrays
from latewatch.sources.filesystem import Location

MAX_PICKLE_BYTES = 256 * 2**20


def _predict_probabilities(
    estimator: Any, features_pdf: pd.DataFrame
) -> np.ma.MaskedArray:
    """Return the scores, masking rows that raise `ValueError`. Failing batches are bisected to isolate those rows."""
    try:
        return np.ma.masked_array(
            np.asarray(estimator.predict_proba(features_pdf.reset_index(drop=True)))[
                :, 1
            ]
        )
    except ValueError:
        if len(features_pdf) == 1:
            return np.ma.masked_all(1)
    mid = len(features_pdf) // 2
    return np.ma.concatenate(
        [
            _predict_probabilities(estimator, half)
            for half in (features_pdf[:mid], features_pdf[mid:])
        ]
    )


@dataclass(frozen=True)
class PythonModel(Classifier):
    """A pickled estimator loaded on the executors. Unpickling can run arbitrary code, so only serve trusted files.

    Its `predict_proba` receives a pandas DataFrame of doubles and returns the probabilities of class 0 and class 1.
    Rows for which it raises `ValueError` get a null score, which the scoring jobs withhold. Any other exception
    is treated as a bug in the model and fails the job.
    """

    kind = "python"

    pickled: bytes = field(repr=False)
    metadata: ModelMetadata | None = None

    def __post_init__(self) -> None:
        if len(self.pickled) > MAX_PICKLE_BYTES:
            raise BrokenModelError(
                f"a model of {len(self.pickled)} bytes is too large to send to every task"
            )

    @classmethod
    def wrap(cls, estimator: Any) -> Self:
        if not callable(getattr(estimator, "predict_proba", None)):
            raise BrokenModelError(
                f"{type(estimator).__name__} has no method predict_proba"
            )
        return cls(cloudpickle.dumps(estimator))

    def with_probability(
        self, df: DataFrame, output_col: str, should_score: Column
    ) -> DataFrame:
        pickled, features = self.pickled, self.features

        @F.arrow_udf("double")
        def predict_proba(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            estimator = cloudpickle.loads(pickled)
            for score_flags, *columns in batches:
                mask, scores = score_flags.fill_null(False).to_numpy(
                    zero_copy_only=False
                ), np.ma.masked_all(len(score_flags))
                if mask.any():
                    features_pdf = pd.DataFrame(
                        dict(
                            zip(
                                features,
                                to_numpy_arrays([col.filter(mask) for col in columns]),
                            )
                        )
                    )
                    scores[mask] = _predict_probabilities(estimator, features_pdf)
                yield pa.array(scores)

        return df.withColumn(output_col, predict_proba(should_score, *features))

    def dump(self, model_dir: Location) -> dict[str, Any]:
        filename = f"estimator-{hashlib.sha256(self.pickled).hexdigest()}.pickle"
        if not (model_dir / filename).exists():
            model_dir.add_file(filename, self.pickled)
        return {"file": filename}

    @classmethod
    def restore(cls, fields: Mapping[str, Any], model_dir: Location) -> Self:
        pickle_file = model_dir / fields["file"]
        pickled = pickle_file.read_bytes() if pickle_file.exists() else b""
        if hashlib.sha256(pickled).hexdigest() not in fields["file"]:
            raise BrokenModelError(
                f"{pickle_file.path} is missing or was changed after it was saved"
            )
        return cls(pickled)
