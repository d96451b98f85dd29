"""Exact similarity search within candidate groups: sets of documents that collided during hashing.

A group is keyed by its largest cluster, the anchor, and can be any size. Documents in the anchor cluster
are never compared with each other. The remaining comparisons are partitioned into tiles of bounded size
and distributed across executors. Each tile returns only the edges needed to connect its clusters.

Pages generated from one template would appear in many groups, and in many tiles of each. To limit this,
overlapping groups are merged first, and groups that need multiple rows of tiles shuffle features instead of text.
Each weighted feature (in the `traits` column) represents the shingles shared by exactly the same set of members.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import to_list_array
from latewatch.llm.jaccard import cross_similarities, hash_shingle_occurrences
from latewatch.llm.joins import make_lookup_join
from latewatch.llm.tasks import iter_text_blocks, apply_kernel
from latewatch.sources.scratch import materialize

# Approximate limits per block (one side of a tile): number of documents, and total shingles or features.
BLOCK_DOCS = 2_048
SHINGLES_PER_BLOCK = 500_000

# A group is merged into a larger one that already contains this fraction of its members.
_MERGE_THRESHOLD = 0.1

_EDGE_SCHEMA = "one bigint, other bigint"
_ROW_BATCH_SIZE = 128


def merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge overlapping groups in the materialized `members`. Documents that shared a group still share one.

    Each document votes for its largest group. Merging repeats while each pass removes at least 20% of the rows.
    """
    n_rows, n_docs = members.agg(F.count("*"), F.count_distinct("doc_id")).first()
    while n_docs < 0.8 * n_rows:
        with_group_size = make_lookup_join(
            materialize(members.groupBy("anchor").count())
        )(members, ["anchor"])
        votes = with_group_size.groupBy("doc_id").agg(
            F.collect_list(F.struct("count", "anchor")).alias("joined")
        )
        votes = votes.select(F.array_max("joined").alias("home"), F.inline("joined"))
        vote_counts = votes.groupBy("anchor", "count", "home").agg(
            F.count("*").alias("n_votes")
        )
        merge_candidates = vote_counts.filter(
            F.col("n_votes") >= _MERGE_THRESHOLD * F.col("count")
        ).groupBy("anchor")
        merge_targets = materialize(
            merge_candidates.agg(F.max("home")["anchor"].alias("home"))
        )
        reassigned = make_lookup_join(merge_targets)(
            members, ["anchor"], "left"
        ).withColumn("anchor", F.coalesce("home", "anchor"))
        members = materialize(reassigned.select(*members.columns).distinct())
        prev_n_rows, n_rows = n_rows, members.count()
        if n_rows > 0.8 * prev_n_rows:
            break
    return members


def _is_in_anchor_cluster() -> Column:
    return F.col("class_id") == F.col("anchor")


def _compute_block_layouts(members: DataFrame, n_elements: Column) -> DataFrame:
    """Return each group's anchor and non-anchor block counts, and its minimum document size (`least_size`)."""

    def count_blocks(condition: Column) -> Column:
        block_fraction = F.greatest(
            F.lit(1 / BLOCK_DOCS), F.least(n_elements / SHINGLES_PER_BLOCK, F.lit(1.0))
        )
        return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0.0))).cast(
            "int"
        )

    return materialize(
        members.groupBy("anchor").agg(
            count_blocks(_is_in_anchor_cluster()).alias("n_anchor_blocks"),
            count_blocks(~_is_in_anchor_cluster()).alias("n_other_blocks"),
            F.min("size").alias("least_size"),
        )
    )


def _with_shingle_features(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Add weighted shingle features (`traits`) and prune members whose similarity upper bound is below `threshold`.

    Pruning avoids pairwise comparison of the many documents that only have a long passage in common.
    """

    def hash_shingles(texts: Sequence[str]) -> list[pa.Array]:
        text_indices, elements = hash_shingle_occurrences(texts, shingle_words)
        order = np.argsort(text_indices)
        return [
            to_list_array(
                text_indices[order], elements[order].view(np.int64), len(texts)
            )
        ]

    member_cols = ["anchor", "doc_id", "class_id", "size", "least_size"]
    shingled = apply_kernel(members, hash_shingles, "elements array<bigint>", "text")
    postings = shingled.select(*member_cols, F.explode("elements").alias("element"))
    doc_set_aggs = F.count("*").alias("n_holders"), F.bit_xor(
        F.xxhash64("doc_id")
    ).alias("holders")
    shared_shingles = (
        postings.groupBy("anchor", "element")
        .agg(*doc_set_aggs)
        .filter(F.col("n_holders") > 1)
    )
    by_doc_set = shared_shingles.groupBy("anchor", "n_holders", "holders")
    features = by_doc_set.agg(
        F.min("element").alias("element"), F.count("*").alias("weight")
    ).drop("n_holders", "holders")
    featurized = make_lookup_join(materialize(features))(
        postings, ["anchor", "element"]
    ).groupBy(*member_cols)
    feature_list = F.collect_list(F.struct("element", "weight")).alias("traits")
    featurized = featurized.agg(feature_list, F.sum("weight").alias("sum"))
    max_similarity = F.col("sum") / (
        F.col("size") - F.col("sum") + F.greatest("sum", "least_size")
    )
    return materialize(
        featurized.filter(max_similarity >= threshold).drop("sum", "least_size")
    )


def _tiles(members: DataFrame, content: str) -> DataFrame:
    """Return one row per member and tile. Anchor blocks have negative ids and pair only with non-anchor blocks."""
    doc_hash = F.xxhash64("doc_id")
    block = F.when(
        _is_in_anchor_cluster(), -1 - F.pmod(doc_hash, "n_anchor_blocks")
    ).otherwise(F.pmod(doc_hash, "n_other_blocks"))
    paired_blocks = F.sequence(
        F.when(_is_in_anchor_cluster(), 0).otherwise(-F.col("n_anchor_blocks")),
        F.col("n_other_blocks") - 1,
    )
    paired = members.filter(F.col("n_other_blocks") > 0).withColumns(
        {"block": block, "partner": F.explode(paired_blocks)}
    )
    row = F.least("block", "partner").alias("row")
    column = F.greatest("block", "partner").alias("column")
    return paired.select("anchor", row, column, "block", "class_id", "size", content)


def _spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def _find_tile_edges(shingle_words: int, threshold: float, tile: pa.Table) -> pa.Table:
    blocks = tile["block"].to_numpy()
    cluster_ids = tile["class_id"].to_numpy()
    is_row = blocks == tile["row"].to_numpy()
    is_column = blocks == tile["column"].to_numpy()
    if "traits" in tile.column_names:
        text_indices = pc.list_parent_indices(tile["traits"]).to_numpy()
        elements, weights = (
            field.to_numpy() for field in pc.list_flatten(tile["traits"]).flatten()
        )
    else:
        chunks, n_texts, weights = [], 0, None
        for (texts,) in iter_text_blocks(tile["text"].combine_chunks()):
            text_indices, elements = hash_shingle_occurrences(texts, shingle_words)
            chunks.append((text_indices + n_texts, elements))
            n_texts += len(texts)
        text_indices, elements = map(np.concatenate, zip(*chunks))
    similarities = cross_similarities(
        text_indices, elements, is_row, is_column, weights, tile["size"].to_numpy()
    )
    edges = cluster_ids[:0], cluster_ids[:0]
    for start in range(0, len(similarities), _ROW_BATCH_SIZE):
        rows, columns = np.nonzero(
            similarities[start : start + _ROW_BATCH_SIZE] >= threshold
        )
        edges = _spanning_edges(
            *map(
                np.append,
                edges,
                [cluster_ids[is_row][start + rows], cluster_ids[is_column][columns]],
            )
        )
    return pa.table(list(edges), ["one", "other"])


def find_edges_within_groups(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return edges (`one`, `other`) that connect all clusters with similar documents in the same candidate group.

    `members` must be materialized, with one row per `anchor` and `doc_id` holding the document's `class_id` and
    its `size` in shingles. `texts` maps each `doc_id` to its `text`.
    """
    members = merge_overlapping_groups(members)
    search_tile = partial(_find_tile_edges, shingle_words, threshold)
    layouts = _compute_block_layouts(members, F.col("size"))
    is_large_group = F.col("n_other_blocks") > 1
    with_layout = make_lookup_join(layouts)(members, ["anchor"])

    def find_edges(tiles: DataFrame) -> DataFrame:
        return tiles.groupBy("anchor", "row", "column").applyInArrow(
            lambda tile: search_tile(tile), _EDGE_SCHEMA
        )

    edges = find_edges(
        _tiles(with_layout.filter(~is_large_group).join(texts, "doc_id"), "text")
    )
    if layouts.filter(is_large_group).isEmpty():
        return edges
    featurized = _with_shingle_features(
        with_layout.filter(is_large_group).join(texts, "doc_id"),
        shingle_words,
        threshold,
    )
    featurized = make_lookup_join(_compute_block_layouts(featurized, F.size("traits")))(
        featurized, ["anchor"]
    )
    return edges.union(find_edges(_tiles(featurized, "traits")))
