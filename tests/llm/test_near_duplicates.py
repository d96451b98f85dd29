import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.llm import joins, neighbourhoods
from latewatch.llm.arrays import mix64
from latewatch.llm.components import connected_components
from latewatch.llm.darts import signatures
from latewatch.llm.jaccard import (
    cross_similarities,
    hash_shingle_occurrences,
    paired_similarities,
)
from latewatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    prose,
)


def shingles(text):
    words = plain_words(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def jaccard(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_clusters(texts):
    bags = list(map(shingles, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if (texts[i] or "") == (texts[j] or "") or jaccard(bags[i], bags[j]) >= 0.8
    ]
    return find_component_roots(range(len(texts)), edges)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return texts with a large near-duplicate cluster, a transitive chain, and documents that only share a passage."""
    rng, passage = random.Random(0), prose(3, 100)
    cluster = [
        apply_random_edits(prose(1, 150), rng.randint(0, 5), rng) for _ in range(70)
    ]
    chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, 2, rng),
            initial=prose(2, 120),
        )
    )
    overlapping = [
        f"{passage} {prose(100 + seed % 45, 10 + seed % 45)} {seed}"
        for seed in range(60)
    ]
    short = [
        "one two",
        "One, two!",
        "one three",
        "la " * 50,
        "la " * 55,
        "la " * 200,
        "!!! ???",
        "???",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *cluster,
        *chain,
        *overlapping,
        *short,
        *map(prose, range(10, 30)),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "n_elements, scale", [(1, 1), (5, 0.3), (40, 7), (3_000, 2), (30, 5_000)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(n_elements, scale):
    weights = scale * np.random.default_rng(n_elements).uniform(0.2, 3, (2, n_elements))
    elements = np.tile(mix64(np.arange(n_elements, dtype=np.uint64)), 2)
    left, right = signatures(
        np.repeat([0, 1], n_elements), elements, weights.ravel(), 2, 4_000
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def test_signature_is_independent_of_batch(texts):
    batch = [text or "" for text in texts]
    assert np.array_equal(
        SimilarityConfig().signatures(batch)[1][5:9],
        SimilarityConfig().signatures(batch[5:9])[1],
    )


def test_exact_similarities_match_reference_jaccard(texts):
    sample = [text or "" for text in texts[:60]]
    bags = list(map(shingles, sample))
    expected = np.array([[jaccard(left, right) for right in bags] for left in bags])
    is_row = np.arange(60) < 25
    assert cross_similarities(
        *hash_shingle_occurrences(sample, 5), is_row, ~is_row
    ) == pytest.approx(expected[:25, 25:])
    assert paired_similarities(sample[:30], sample[30:], 5) == pytest.approx(
        expected.diagonal(30)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(-100, 100), 200)
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)
    ]
    edges = [
        *zip(path, path[1:]),
        *random_edges,
        *random_edges[:9],
        *((999, leaf) for leaf in range(500, 600)),
        (777, 777),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_clusters_match_brute_force(spark, texts):
    assert collect_by_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == reference_clusters(texts)


def test_skewed_buckets_cluster_correctly_with_small_tiles_and_shuffle_joins(
    spark, texts, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "BLOCK_DOCS", 8)
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    clusters = cluster_near_duplicates(
        documents(spark, texts).repartition(3),
        SimilarityConfig(n_bands=12, band_rows=1),
    )
    assert collect_by_id(clusters, "class_id") == reference_clusters(texts)


def test_templated_pages_cluster_correctly_without_data_explosion(spark, monkeypatch):
    # Each differing slot changes 5 of 196 shingles, so two pages are near duplicates if at most four slots differ.
    slots = np.random.default_rng(0).integers(20, size=(4_000, 8))
    pages = np.tile(np.array([f"w{i}" for i in range(200)], object), (len(slots), 1))
    pages[:, 10:170:20] += "v" + slots.astype(str).astype(object)
    edges = [
        (i, j)
        for i, page_slots in enumerate(slots)
        for j in np.flatnonzero((slots[:i] != page_slots).sum(axis=1) <= 4)
    ]

    tile_bytes = []
    original_tiles = neighbourhoods._tiles

    def tiles_spy(*args):
        tile_bytes.append(original_tiles(*args).toArrow().nbytes)
        return original_tiles(*args)

    monkeypatch.setattr(neighbourhoods, "_tiles", tiles_spy)
    texts = list(map(" ".join, pages))
    assert collect_by_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == find_component_roots(range(4_000), edges)
    assert sum(tile_bytes) < sum(map(len, texts))


def test_keeps_one_row_per_cluster(spark):
    docs = documents(spark, [prose(1), prose(1) + " more", prose(2), None, ""])
    null_id_df = docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint"))
    conflicting_columns = dict.fromkeys(
        ["class_id", "size", "row", "meta.url"], F.lit("clash")
    )
    conflicting_df = docs.union(docs).union(null_id_df).withColumns(conflicting_columns)
    deduped_df = drop_near_duplicates(conflicting_df)
    assert deduped_df.columns == conflicting_df.columns
    assert Counter((row.doc_id, row.class_id) for row in deduped_df.collect()) == {
        (i, "clash"): 1 for i in (0, 2, 3, None)
    }


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
