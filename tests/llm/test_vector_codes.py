import hashlib
import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from latewatch.llm import grid_cells
from latewatch.llm.definitions import EMBEDDING_CODES_SQL
from latewatch.llm.grid_cells import CellSearch
from latewatch.llm.queries import embedding_codes
from latewatch.llm.vector_codes import Codebooks, decoded, fit_codebooks, with_pq_codes
from latewatch.sources.tables import table_path

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_codes(records, n_subspaces=4, n_centroids=256, dtype=np.int64):
    """Return the expected query rows, computed with brute-force Lloyd's algorithm."""
    valid_records = sorted(
        r
        for r in records
        if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    )
    matrix = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in valid_records],
        dtype,
    )
    codes, errors, components = [], 0, []
    for subvectors in np.split(matrix, n_subspaces, axis=1):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, centroids).argmin(
                axis=1
            )
            for cluster_id in set(assignments):
                centroids[cluster_id] = (
                    subvectors[assignments == cluster_id].sum(axis=0)
                    // (assignments == cluster_id).sum()
                )
        distances = pairwise_squared_distances(subvectors, centroids)
        codes, errors = [*codes, distances.argmin(axis=1)], errors + distances.min(
            axis=1
        )
        components += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_records, errors):
        error_by_label[label] += error
    return [
        (
            vec_id,
            "".join(f"{cluster_id:02x}" for cluster_id in code),
            error,
            error_by_label[label],
            digest,
        )
        for (vec_id, _, label), code, error in zip(valid_records, zip(*codes), errors)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 9),
    st.integers(1, 40),
    st.sampled_from([2, 9, 1_000, 2**27]),
    st.sampled_from([None, 1, 3, 64, 2**20]),
)
def test_search_matches_brute_force_for_any_cell_width(
    seed, n_dims, n_centroids, bound, cell_width
):
    rng = np.random.default_rng(seed)
    centroids, points = (
        rng.integers(-bound, bound, (n, n_dims)) for n in (n_centroids, 300)
    )
    distances = pairwise_squared_distances(points, centroids)
    search = CellSearch(centroids, cell_width)
    for _ in range(2):
        assert search.nearest(points).tolist() == [
            distances.argmin(axis=1).tolist(),
            distances.min(axis=1).tolist(),
        ]


def test_cell_prunes_only_dominated_centroids():
    # The cell spans 0 to 9. The centroid at 4 is at most 5 away; -5 and 14 can tie with that, but -6 and 15 cannot.
    search = CellSearch(np.array([[-6], [-5], [4], [14], [15]]), cell_width=10)
    assert search.undominated(np.array([[0]])).tolist() == [
        [False, True, True, True, False]
    ]


def test_cells_are_cached_and_avoid_most_distance_computations():
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(60_000, 2)) * 300).astype(np.int64)
    search = CellSearch(points[:256])
    search.nearest(points)
    assert search.n_cells < len(points) / 2 and search.n_distances < 3 * len(points)
    n_cells = search.n_cells
    search.nearest(points[:5_000])
    assert search.n_cells == n_cells


def test_full_cache_and_small_tables_do_not_affect_results(monkeypatch):
    rng = np.random.default_rng(1)
    points = rng.integers(-(10**6), 10**6, (700, 6))
    expected = CellSearch(points[:50] // 100).nearest(points)
    for name, value in {
        "_MEMO_BYTES": 2_000,
        "_BLOCK_POINTS": 64,
        "_MOST_TABLE_VALUES": 500,
    }.items():
        monkeypatch.setattr(grid_cells, name, value)
    search = CellSearch(points[:50] // 100)
    assert (search.nearest(points) == expected).all() and len(search._memo) < 100


def test_query_matches_reference_on_edge_case_rows(spark, medium_dir, tmp_path):
    table = pq.read_table(table_path(medium_dir, "embeddings"))
    records = [
        (row["vec_id"], row["embedding"], row["label"]) for row in table.to_pylist()
    ]
    repeated_vector = records[3][1]
    records += [
        (1_000 + i, repeated_vector, None if i % 2 else 4) for i in range(250)
    ] + [(-1, repeated_vector, 1), (-2, None, 2)]
    records += [
        (-3 - i, [value, *repeated_vector[1:]], 3)
        for i, value in enumerate([None, math.nan, math.inf, -math.inf, 1e6])
    ]
    rows = [dict(zip(table.column_names, record)) for record in reversed(records)]
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema), table_path(tmp_path, "embeddings")
    )
    result = embedding_codes(spark, str(tmp_path))
    assert result.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert sorted(map(tuple, result.collect())) == reference_codes(records)


def test_query_matches_sql_definition(spark, small_dir):
    expected = duckdb.read_parquet(table_path(small_dir, "embeddings")).query(
        "embeddings", EMBEDDING_CODES_SQL
    )
    assert sorted(map(tuple, embedding_codes(spark, small_dir).collect())) == sorted(
        expected.fetchall()
    )


def test_codes_are_independent_of_partitioning_and_report_reconstruction_error(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    records = [
        (i, rng.normal(size=6).astype(np.float32).tolist(), 0) for i in range(400)
    ]
    df = spark.createDataFrame(records, EMBEDDING_SCHEMA).repartition(5)
    codebooks = fit_codebooks(df, n_parts=3, n_entries=20)
    with_pq_codes(df, codebooks).write.parquet(output_dir := f"{tmp_path}/codes")
    codebooks.save(spark, output_dir)
    decoded_col = decoded("code", Codebooks.load(spark, output_dir))
    encoded_rows = sorted(
        spark.read.parquet(output_dir).withColumn("restored", decoded_col).collect()
    )
    assert [(row.vec_id, row.code.hex(), row.error) for row in encoded_rows] == [
        r[:3] for r in reference_codes(records, 3, 20)
    ]
    for row in encoded_rows:
        residuals = np.floor(1024 * np.array(row.embedding)) - np.floor(
            1024 * np.array(row.restored)
        )
        assert (residuals**2).sum() == row.error


@settings(max_examples=60, deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([1, 3, 40]),
    st.sampled_from([2**31, 2**45, 2**61 - 1]),
)
def test_distances_overflowing_int64_are_compared_exactly(seed, n_dims, bound):
    rng = np.random.default_rng(seed)
    vectors = rng.choice([0, 0, 9 - bound, bound - 9], (70, 1)) + rng.integers(
        -9, 9, (70, n_dims)
    )
    centroids, points = vectors[:4], vectors[4:]
    distances = pairwise_squared_distances(
        points.astype(object), centroids.astype(object)
    )
    expected = [
        distances.argmin(axis=1).tolist(),
        np.minimum(distances.min(axis=1), 2**63 - 1).tolist(),
    ]
    assert CellSearch(centroids).nearest(points).tolist() == expected


def test_fit_includes_large_components_whose_sums_overflow_int64(spark):
    vectors = np.random.default_rng(7).normal(size=(120, 4)).astype(np.float32)
    vectors[3, 0], vectors[50, 3], vectors[60:80, 1], vectors[80, 1] = (
        1e7,
        -3e9,
        2e15,
        1.9e15,
    )
    records = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    df = spark.createDataFrame(records, EMBEDDING_SCHEMA).coalesce(2)
    encoded_rows = sorted(
        with_pq_codes(df, fit_codebooks(df, n_parts=2, n_entries=8)).collect()
    )
    reference_rows = reference_codes(records, 2, 8, object)
    expected = [
        (vec_id, code, error if error < 2**63 else None)
        for vec_id, code, error, *_ in reference_rows
    ]
    assert [(row.vec_id, row.code.hex(), row.error) for row in encoded_rows] == expected


def test_invalid_rows_are_retained_with_null_codes(spark):
    valid_rows = [(5, [0.5, 1.0], "a"), (5, [0.5, 1.0], "a"), (None, [-1.0, 0.0], "b")]
    invalid_rows = [
        (0, [], "c"),
        (1, None, "d"),
        (2, [1e30, 0.0], "e"),
        (3, [1.0, 2.0, 3.0], "f"),
        (4, [None, 1.0], "g"),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows,
        "vec_id bigint, embedding array<float>, `meta.name` string",
    )
    codebooks = fit_codebooks(df, n_parts=2)
    assert codebooks.entries.tolist() == [
        [[512], [512], [-1024]],
        [[1024], [1024], [0]],
    ]
    encoded_df = with_pq_codes(df.withColumn("Error", df.vec_id), codebooks)
    assert encoded_df.columns == ["vec_id", "embedding", "meta.name", "code", "error"]
    actual = sorted(
        encoded_df.select(
            "`meta.name`", "code", "error", decoded("code", codebooks).isNull()
        ).collect()
    )
    expected = (
        [("a", b"\0\0", 0, False)] * 2
        + [("b", b"\2\2", 0, False)]
        + [(n, None, None, True) for n in "cdefg"]
    )
    assert list(map(tuple, actual)) == expected


def test_empty_table_has_no_codes_and_indivisible_dimension_is_rejected(
    spark, tmp_path
):
    spark.createDataFrame([(1, None, 1)], EMBEDDING_SCHEMA).write.parquet(
        table_path(tmp_path, "embeddings")
    )
    assert embedding_codes(spark, str(tmp_path)).collect() == []
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert with_pq_codes(empty_df, fit_codebooks(empty_df)).collect() == []
    with pytest.raises(ValueError, match="3 components"):
        fit_codebooks(
            spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1)], EMBEDDING_SCHEMA)
        )
