"""Compress embeddings to one byte per subvector, using product quantization in exact integer arithmetic.

Each vector is split into contiguous subvectors of equal length, and each subvector is replaced by the index of
the nearest centroid in its codebook, found by `CellSearch`. Codebooks are fitted with k-means (Lloyd's algorithm)
on all rows. Each iteration is one table scan in which every task computes partial sums per centroid. Only these
sums, which are the size of the codebooks, are shuffled and collected.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.arrays import rows_to_list_array
from latewatch.llm.grid_cells import CellSearch
from latewatch.llm.vectors import is_valid_vector, to_matrix
from latewatch.sources.filesystem import Location

MAX_CODEBOOK_SIZE = 256

_FILE_NAME = "_codebooks.json"

# Components are summed as low and high digits in this base, so that outliers cannot overflow the sums.
_BASE = 2**31


@dataclass(frozen=True)
class Codebooks:
    """Fixed-point centroids (`entries`), indexed by subvector, centroid and component, in units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    def can_encode(self, vector: Column) -> Column:
        n_parts, n_entries, sub_dim = self.entries.shape
        return (
            is_valid_vector(vector, self.scale)
            & (F.array_size(vector) == n_parts * sub_dim)
            & F.lit(n_entries > 0)
        )

    def searches(self) -> list[CellSearch]:
        return [CellSearch(centroids) for centroids in self.entries if len(centroids)]

    def sha256(self) -> str:
        """Return the digest of the comma-separated decimal components, to identify which codebooks produced a code."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the codebooks alongside their codes, in a file that table readers ignore."""
        content = {
            "shape": self.entries.shape,
            "scale": self.scale,
            "entries": self.entries.ravel().tolist(),
        }
        Location(spark, folder).add_file(_FILE_NAME, json.dumps(content))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        content = json.loads((Location(spark, folder) / _FILE_NAME).read_text())
        return cls(
            np.array(content["entries"], np.int64).reshape(content["shape"]),
            content["scale"],
        )


def _collect_first_vectors(
    df: DataFrame, vector: Column, row_id: str, n_vectors: int
) -> pa.Array:
    first_df = df.orderBy(F.asc_nulls_last(row_id), vector).limit(n_vectors)
    return first_df.select(vector).toArrow().column(0).combine_chunks()


def _init_codebooks(
    df: DataFrame, vector: Column, row_id: str, n_parts: int, n_entries: int, scale: int
) -> Codebooks:
    valid_df = df.filter(is_valid_vector(vector, scale) & (F.array_size(vector) > 0))
    seeds = _collect_first_vectors(valid_df, vector, row_id, n_entries)
    dim_counts = Counter(seeds.value_lengths().to_pylist())
    dim = max(dim_counts, key=dim_counts.get, default=0)
    if dim % n_parts:
        raise ValueError(
            f"vectors of {dim} components can't be cut into {n_parts} equal parts"
        )
    if len(dim_counts) > 1:
        seeds = _collect_first_vectors(
            valid_df.filter(F.array_size(vector) == dim), vector, row_id, n_entries
        )
    centroids = to_matrix(seeds, scale).reshape(len(seeds), n_parts, dim // n_parts)
    return Codebooks(np.ascontiguousarray(centroids.swapaxes(0, 1)), scale)


def _split_subvectors(
    vectors: pa.Array, scale: int, searches: Sequence[CellSearch]
) -> list[np.ndarray]:
    return np.split(to_matrix(vectors, scale), len(searches), axis=1)


def _update_centroids(codebooks: Codebooks, vectors_df: DataFrame) -> Codebooks:
    """Set each centroid to the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged."""
    n_parts, n_entries, sub_dim = codebooks.entries.shape
    shape = (n_parts, n_entries, 1 + 2 * sub_dim)
    searches = codebooks.searches()
    scale = codebooks.scale

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for sums, search, parts in zip(
                totals, searches, _split_subvectors(batch.column(0), scale, searches)
            ):
                centroid_ids = search.nearest(parts)[0]
                digits = (
                    parts
                    if np.abs(parts).max(initial=0) < _BASE
                    else np.hstack([parts % _BASE, parts // _BASE])
                )
                for column, values in zip(sums.T, [1, *digits.T]):
                    np.add.at(column, centroid_ids, values)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals.ravel()[indices]})

    summed = (
        vectors_df.mapInArrow(sum_by_centroid, "place bigint, total bigint")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(*(column.to_numpy() for column in summed.columns))
    counts, low_sums, high_sums = np.split(
        totals.astype(object), [1, 1 + sub_dim], axis=2
    )
    means = ((low_sums + _BASE * high_sums) // np.maximum(counts, 1)).astype(np.int64)
    return replace(codebooks, entries=np.where(counts > 0, means, codebooks.entries))


def fit_codebooks(
    df: DataFrame,
    n_parts: int = 4,
    n_entries: int = MAX_CODEBOOK_SIZE,
    n_iterations: int = 4,
    scale: int = 1_024,
    column: str = "embedding",
    row_id: str = "vec_id",
) -> Codebooks:
    """Fit codebooks on all valid vectors, seeding the centroids from those with the smallest ids.

    Null ids sort last, and ties are broken by vector. Rows are not deduplicated. The dimension is the most common
    one among the seed vectors; empty vectors and those of any other dimension are ignored. With fewer vectors
    than `n_entries`, each codebook has one centroid per vector, and may be empty.
    """
    if not 1 <= n_entries <= MAX_CODEBOOK_SIZE or n_parts < 1:
        raise ValueError(
            f"there has to be at least one part, with 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    vector = F.col(column)
    codebooks = _init_codebooks(df, vector, row_id, n_parts, n_entries, scale)
    vectors_df = df.filter(codebooks.can_encode(vector)).select(vector)
    for _ in range(n_iterations if codebooks.entries.size else 0):
        codebooks = _update_centroids(codebooks, vectors_df)
    return codebooks


def _restore_nulls(results: pa.Array, inputs: pa.Array) -> pa.Array:
    """Align `results`, computed for the non-null `inputs` only, with all inputs by reinserting the nulls."""
    not_null = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(not_null.cumsum() - 1, mask=~not_null))


def with_pq_codes(
    df: DataFrame, codebooks: Codebooks, column: str = "embedding"
) -> DataFrame:
    """Add `code`, one byte per subvector, and `error`, the squared quantization error in fixed point.

    Both are null for vectors that cannot be encoded, and `error` is also null if it overflows 64 bits. No shuffle
    is needed, so `df` can be a streaming DataFrame.
    """
    searches = codebooks.searches()
    scale = codebooks.scale
    result_type = pa.struct({"code": pa.binary(), "error": pa.int64()})

    def encode_batch(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], result_type)
        nearest = np.stack(
            list(
                map(
                    CellSearch.nearest,
                    searches,
                    _split_subvectors(vectors, scale, searches),
                )
            ),
            axis=2,
        )
        codes = [code.tobytes() for code in nearest[0].astype(np.uint8)]
        errors = pa.array(
            nearest[1].sum(axis=1), mask=nearest[1].sum(axis=1, dtype=float) >= 2**63
        )
        return pa.StructArray.from_arrays([codes, errors], fields=list(result_type))

    @F.arrow_udf("code binary, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield _restore_nulls(encode_batch(vectors.drop_null()), vectors)

    encoded = encode(F.when(codebooks.can_encode(F.col(column)), F.col(column)))
    replaced_cols = [
        df[name] for name in df.columns if name.lower() in ("code", "error")
    ]
    return df.select("*", F.inline(F.array(encoded))).drop(*replaced_cols)


def decoded(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct the approximate vector for a code, in the original units. Return null for a null code."""
    # Add half a unit to correct the average bias introduced by flooring.
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)
    n_parts, _, sub_dim = centroids.shape

    @F.arrow_udf("array<float>")
    def decode(codes: pa.Array) -> pa.Array:
        centroid_ids = np.frombuffer(
            b"".join(codes.drop_null().to_pylist()), np.uint8
        ).reshape(-1, n_parts)
        vectors = centroids[np.arange(n_parts), centroid_ids].reshape(
            len(centroid_ids), n_parts * sub_dim
        )
        return _restore_nulls(rows_to_list_array(vectors), codes)

    return decode(code)
