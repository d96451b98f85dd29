import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewatch.llm.gnat import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    Gnat,
    QueryBatch,
    search_forest,
)
from latewatch.llm.hard_negatives import (
    TREES_PER_FOREST,
    partition_by_forest,
    mine_hard_negatives,
)

EMBEDDING_SCHEMA = "vec_id bigint, label string, embedding array<double>"


def reference_triples(records, anchor_ids, n_positives=5, n_negatives=3):
    """Mine triples by brute force, scoring every anchor against every row with arbitrary-precision integers."""
    rows = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in records
    }
    triples = []
    for anchor_id in set(anchor_ids) & set(rows):
        label, vector = rows[anchor_id]
        scores = {
            i: sum(a * b for a, b in zip(vector, rows[i][1]))
            for i in rows
            if i != anchor_id
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if rows[i][0] == label][:n_positives]:
            pos_score = scores[positive]
            negatives = [
                i
                for i in ranked
                if rows[i][0] != label
                and 50 * pos_score <= 100 * scores[i] <= 95 * pos_score
            ]
            triples += [
                (anchor_id, positive, n + 1, i, pos_score, scores[i])
                for n, i in enumerate(negatives[:n_negatives])
            ]
    return sorted(triples)


def collect_mined_triples(df, is_anchor, **options):
    return sorted(map(tuple, mine_hard_negatives(df, is_anchor, **options).collect()))


@settings(max_examples=120, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 6),
    st.sampled_from([1, 3, 200, 2**28]),
    st.integers(1, 30),
    st.booleans(),
)
def test_tree_search_matches_brute_force(seed, n_dims, max_abs, leaf_rows, same_label):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(300) - 20
    labels = rng.integers(0, 3, 300)
    vectors = rng.integers(-max_abs, max_abs + 1, (300, n_dims))
    scores = vectors[:25] @ vectors.T
    bounds = np.take_along_axis(scores, rng.integers(0, 300, (25, 6)), axis=1)
    lows = bounds[:, :3].copy()
    highs = bounds[:, 3:].copy()
    lows[::4, 0], highs[::4, 0] = LOWEST_SCORE, HIGHEST_SCORE
    queries = QueryBatch(ids[:25], labels[:25], vectors[:25], lows, highs)
    expected = []
    for query, window in np.ndindex(lows.shape):
        mask = (lows[query, window] <= scores[query]) & (
            scores[query] <= highs[query, window]
        )
        mask &= ((labels == labels[query]) == same_label) & (ids != ids[query])
        expected += [
            (query, window, i, -score)
            for score, i in sorted(zip(-scores[query, mask], ids[mask]))[:3]
        ]
    assert (
        list(zip(*Gnat(ids, labels, vectors, leaf_rows).search(queries, 3, same_label)))
        == expected
    )


def test_distance_ranges_prune_subtrees_inside_and_outside_annulus():
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(20_000, 3))
    vectors = (
        1_000 * directions / np.linalg.norm(directions, axis=1, keepdims=True)
    ).astype(np.int64)
    ids = np.arange(20_000)

    def fraction_scored(low, high):
        tree = Gnat(ids, ids % 2, vectors, leaf_rows=32)
        ones = np.ones((50, 1), np.int64)
        hits = tree.search(
            QueryBatch(ids[:50], ids[:50] % 2, vectors[:50], low * ones, high * ones),
            3,
            False,
        )
        assert len(hits[0]) == 150
        return tree.n_scored / (50 * 20_000)

    assert fraction_scored(LOWEST_SCORE, HIGHEST_SCORE) < 0.01
    # 90% of the rows score above this window, so they fall within the inner radius of its annulus.
    assert fraction_scored(-900_000, -800_000) < 0.5


def test_forest_search_matches_single_tree_and_scores_fewer_rows_than_independent_trees():
    rng = np.random.default_rng(5)
    ids = np.arange(32_000)
    vectors = rng.integers(-128, 129, (len(ids), 6))
    parts = np.split(ids, 16)
    vectors[parts[3], 4:] = 0
    ones = np.ones((40, 1), np.int64)
    queries = QueryBatch(
        ids[:40], ids[:40] % 3, vectors[:40], LOWEST_SCORE * ones, HIGHEST_SCORE * ones
    )

    def build_trees():
        return [
            Gnat(part, part % 3, vectors[part, : 4 if i == 3 else 6], 16)
            for i, part in enumerate(parts)
        ]

    forest = build_trees()
    independent_trees = build_trees()
    assert np.array_equal(
        search_forest(forest, queries, 3, False),
        Gnat(ids, ids % 3, vectors).search(queries, 3, False),
    )
    for tree in independent_trees:
        tree.search(queries, 3, False)
    assert sum(tree.n_scored for tree in forest) < 0.8 * sum(
        tree.n_scored for tree in independent_trees
    )
    assert {tree.vectors.itemsize for tree in forest} == {2}


def test_anchors_are_shuffled_once_per_forest_and_rows_only_once(spark):
    n_forests = spark.sparkContext.defaultParallelism + 1
    df = spark.range(5_000).selectExpr(
        "id AS vec_id", "0 AS label", "array(1) AS vector"
    )
    anchors = df.filter("vec_id < 10").withColumn("windows", F.lit(1))
    partitioned_df = partition_by_forest(df, anchors, [n_forests * TREES_PER_FOREST])
    counts = partitioned_df.agg(
        F.count_if(F.isnull("windows")), F.count("windows"), F.count_distinct("turn")
    ).first()
    assert tuple(counts) == (5_000, 10 * n_forests, n_forests * (TREES_PER_FOREST + 1))


def test_multiple_trees_match_brute_force_with_skewed_labels_and_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1_500, 8)) * rng.uniform(0.2, 2, (1_500, 1))
    vectors[::3] = vectors[0]
    records = [
        (i - 100, "hot" if i % 2 else f"rare {i % 80}", vector.tolist())
        for i, vector in enumerate(vectors)
    ]
    df = spark.createDataFrame(records, EMBEDDING_SCHEMA)
    expected = reference_triples(records, range(-100, 1_400, 25))
    assert len(expected) > 500
    assert collect_mined_triples(df, F.col("vec_id") % 25 == 0) == expected
    assert (
        collect_mined_triples(
            df.repartition(3), F.col("vec_id") % 25 == 0, tree_components=2_000
        )
        == expected
    )
    assert (
        collect_mined_triples(df, F.col("vec_id") % 25 == 0, tree_components=600)
        == expected
    )


def test_score_window_is_inclusive_and_ties_break_by_lowest_id(spark):
    scores = {
        1: ("a", 100),
        2: ("a", 0),
        3: ("a", -100),
        4: ("b", 96),
        5: ("b", 49),
        6: ("b", 0),
        7: ("b", -70),
    }
    scores |= {9: ("b", 95), 8: ("c", 95), 10: ("b", 50)}
    records = [
        (0, "a", [1 / 256]),
        *((i, label, [score / 256]) for i, (label, score) in scores.items()),
    ]
    actual = collect_mined_triples(
        spark.createDataFrame(records, EMBEDDING_SCHEMA),
        F.col("vec_id") == 0,
        n_negatives=4,
    )
    assert actual == [
        (0, 1, 1, 8, 100, 95),
        (0, 1, 2, 9, 100, 95),
        (0, 1, 3, 10, 100, 50),
        (0, 2, 1, 6, 0, 0),
    ]


def test_drops_invalid_rows_and_deduplicates_ids(spark):
    valid_rows = [
        (0, "a", [1.0, 1.0]),
        (1, "a", [1.0, 0.5, 4e6]),
        (2, "b", [1.0]),
        (3, "b", []),
        (4, "b", [0.9, 0.1]),
    ]
    bad_rows = [
        (None, "b", [1.0]),
        (5, None, [1.0]),
        (6, "b", None),
        (2, "c", [1.2]),
        valid_rows[1],
        valid_rows[0],
    ]
    bad_rows += [
        (7 + i, "b", [1.0, x])
        for i, x in enumerate([None, math.nan, math.inf, -math.inf, 1e200])
    ]
    df = spark.createDataFrame(valid_rows + bad_rows, EMBEDDING_SCHEMA)
    conflicting_df = df.withColumns(
        dict.fromkeys(
            ["score", "tree", "vector", "rank", "is_anchor", "a.b"], F.lit("x")
        )
    )
    expected = reference_triples(valid_rows, range(5))
    assert expected and collect_mined_triples(conflicting_df, F.lit(True)) == expected


def test_large_magnitude_vectors_can_be_anchors_positives_and_negatives(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 8))
    outliers = {0: 1e9, 1: 1e12, 2: 8e11, 3: -1e10}
    for vec_id, component in outliers.items():
        vectors[vec_id, vec_id] = component
    records = [(i, "ab"[i % 2], vector.tolist()) for i, vector in enumerate(vectors)]
    expected = reference_triples(records, range(0, 300, 5))
    assert all(
        any(triple[position] in outliers for triple in expected)
        for position in (0, 1, 3)
    )
    assert (
        collect_mined_triples(
            spark.createDataFrame(records, EMBEDDING_SCHEMA), F.col("vec_id") % 5 == 0
        )
        == expected
    )


@settings(max_examples=40, deadline=None)
@given(
    st.integers(0, 2**32),
    st.sampled_from([0.05, 0.5, 1]),
    st.sampled_from([2**31, 2**45, 2**61 - 1]),
)
def test_tree_scores_large_magnitude_vectors_exactly_until_saturation(
    seed, outlier_fraction, max_abs
):
    rng, ids = np.random.default_rng(seed), np.arange(n_rows := 120)
    row_limits = np.where(rng.random((n_rows, 1)) < outlier_fraction, max_abs, 200)
    vectors = rng.integers(-row_limits, row_limits, (n_rows, 3))
    ones = np.ones((10, 1), np.int64)
    scores = (vectors[:10].astype(object) @ vectors.T.astype(object)).clip(
        LOWEST_SCORE + 1, HIGHEST_SCORE - 1
    )
    queries = QueryBatch(
        ids[:10], ids[:10], vectors[:10], LOWEST_SCORE * ones, HIGHEST_SCORE * ones
    )
    ranked = (
        sorted((-scores[query, i], i) for i in ids if i != query)[:4]
        for query in range(10)
    )
    expected = [
        (query, 0, i, -score)
        for query, top_k in enumerate(ranked)
        for score, i in top_k
    ]
    assert list(zip(*Gnat(ids, ids, vectors, 8).search(queries, 4, False))) == expected


def test_returns_no_triples_without_rows_or_anchors(spark):
    empty_result = mine_hard_negatives(
        spark.createDataFrame([], EMBEDDING_SCHEMA), F.lit(True)
    )
    assert empty_result.columns == [
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    ]
    assert empty_result.collect() == []
    df = spark.createDataFrame([(1, "a", [1.0]), (2, "b", [1.0])], EMBEDDING_SCHEMA)
    assert collect_mined_triples(df, F.lit(None).cast("boolean")) == []
    with pytest.raises(ValueError, match="window"):
        mine_hard_negatives(df, F.lit(True), percent_window=(95, 50))
