"""Fixed-point embeddings: each component x becomes floor(scale * x), so sums are exact and order-independent."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def max_abs_component(vector: Column) -> Column:
    return F.greatest(
        F.array_max(vector).cast("double"),
        -F.array_min(vector).cast("double"),
        F.lit(0.0),
    )


def is_valid_vector(vector: Column, scale: int) -> Column:
    """Return whether a vector is non-null and all its components are non-null and finite.

    Fixed-point magnitudes of 2**61 or more are treated as infinite, since their differences could overflow 64 bits.
    """
    # This also rejects null components: array_contains returns null, not false, if the array contains a null.
    is_complete = ~F.array_contains(vector, F.lit(float("nan")).cast("float"))
    return F.coalesce(
        is_complete & (max_abs_component(vector) * scale < 2.0**61), F.lit(False)
    )


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert a vector to fixed-point integers. The vector must satisfy `is_valid_vector`."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def to_matrix(vectors: pa.Array, scale: int = 1) -> np.ndarray:
    """Convert valid vectors to a fixed-point matrix with one row each, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    components = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(components * scale)
    return matrix
