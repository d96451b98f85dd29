"""Cluster near-duplicate documents using DartMinHash signatures and LSH banding.

Two documents share an edge if the weighted Jaccard similarity of their word shingles reaches a threshold,
and a cluster is a connected component of that graph. Signatures only generate candidates: every edge is verified
exactly, so there are no false positives. Buckets are never capped or expanded into all pairs:

1. Documents with identical texts are deduplicated.
2. Each bucket's leader is the member with the most collisions, and each document is compared only with its
   top-ranked leader. This resolves small buckets, and groups of copies of any size, at linear cost.
3. Buckets whose members still span multiple clusters are searched exhaustively, in tiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.llm.arrays import rows_to_list_array
from latewatch.llm.components import connected_components
from latewatch.llm.darts import compute_band_hashes, signatures
from latewatch.llm.jaccard import paired_similarities, count_shingles
from latewatch.llm.joins import make_lookup_join
from latewatch.llm.neighbourhoods import find_edges_within_groups
from latewatch.llm.tasks import apply_kernel
from latewatch.operators.joins import skew_aware_join
from latewatch.sources.scratch import materialize, working_table

# Text comparison is expensive, so a leader with this many followers is treated as a hot key and spread across tasks.
_HOT_LEADER_THRESHOLD = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The default bands give 99.98% recall at similarity 0.8, and 1 - 1e-10 at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 36
    band_rows: int = 7

    def signatures(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle count and signature of each text."""
        text_indices, shingles, counts = count_shingles(texts, self.shingle_words)
        sizes = np.bincount(text_indices, counts, len(texts)).astype(np.int64)
        return sizes, signatures(
            text_indices, shingles, counts, len(texts), self.n_bands * self.band_rows
        )

    def sizes_and_buckets(self, texts: Sequence[str]) -> list:
        sizes, signature_matrix = self.signatures(texts)
        return [
            sizes,
            rows_to_list_array(compute_band_hashes(signature_matrix, self.n_bands)),
        ]

    def are_linked(
        self, left_texts: Sequence[str], right_texts: Sequence[str]
    ) -> list[np.ndarray]:
        return [
            paired_similarities(left_texts, right_texts, self.shingle_words)
            >= self.threshold
        ]


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _find_bucket_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id`, `size` and `n_members` for each member of a bucket with multiple documents."""
    bucketed = unique_docs.filter(F.col("size") > 0).select(
        F.explode("buckets").alias("bucket"), "doc_id", "size"
    )
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.count("*").alias("n_members"))
        .filter(F.col("n_members") > 1)
    )
    return working_table(
        make_lookup_join(materialize(shared_buckets))(bucketed, ["bucket"])
    )


def _assign_bucket_leaders(collisions: DataFrame) -> DataFrame:
    """Return the non-leader `collisions` with their bucket's `leader` and a `compared` flag for the pairs to verify.

    Ties for leader are broken in favour of the shorter document.
    """
    doc_ranks = collisions.groupBy("doc_id", "size").agg(
        (-F.sum("n_members")).alias("standing"),
        F.collect_list("bucket").alias("buckets"),
    )
    ranked = doc_ranks.select(
        F.explode("buckets").alias("bucket"), "standing", "size", "doc_id"
    )
    leaders = ranked.groupBy("bucket").agg(
        F.min(F.struct("standing", "size", "doc_id")).alias("lead")
    )
    followers = make_lookup_join(materialize(leaders))(collisions, ["bucket"]).filter(
        F.col("doc_id") != F.col("lead.doc_id")
    )
    is_top_leader = (
        F.col("lead") == F.min("lead").over(Window.partitionBy("doc_id"))
    ).alias("compared")
    leader_cols = F.col("lead.doc_id").alias("leader"), F.col("lead.size").alias(
        "leader_size"
    )
    return working_table(
        followers.select("bucket", "doc_id", "size", *leader_cols, is_top_leader)
    )


def _link_to_leaders(
    followers: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    pairs = materialize(
        followers.filter("compared").select("doc_id", "leader").distinct()
    )
    leader_texts = texts.select(
        F.col("doc_id").alias("leader"), F.col("text").alias("leader_text")
    )
    text_pairs = skew_aware_join(
        pairs.join(texts, "doc_id"),
        leader_texts,
        ["leader"],
        profile=pairs,
        hot_key_rows=_HOT_LEADER_THRESHOLD,
    )
    text_pairs = apply_kernel(
        text_pairs, config.are_linked, "is_linked boolean", "text", "leader_text"
    )
    return text_pairs.filter("is_linked").select(
        F.col("doc_id").alias("one"), F.col("leader").alias("other")
    )


def _with_cluster_ids(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    joined = make_lookup_join(roots)(
        df.withColumn("node", F.col(node_col)), ["node"], "left"
    )
    return joined.select(*df.columns, F.coalesce("root", "node").alias("class_id"))


def _build_candidate_groups(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, grouped by the bucket's largest cluster (`anchor`).

    A leader that was already compared with its entire bucket is excluded, as it can gain no new edges there.
    """
    pending_leaders = (
        followers.filter(~F.col("compared"))
        .select("bucket", "leader", "leader_size")
        .distinct()
    )
    clustered = _with_cluster_ids(
        followers.select("bucket", "doc_id", "size").union(pending_leaders),
        "doc_id",
        roots,
    )
    cluster_sizes = clustered.groupBy("bucket", "class_id").count()
    anchor = F.min(F.struct(-F.col("count"), "class_id"))["class_id"].alias("anchor")
    unresolved_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(anchor, F.count("*").alias("n_classes"))
        .filter(F.col("n_classes") > 1)
    )
    members = make_lookup_join(materialize(unresolved_buckets))(clustered, ["bucket"])
    return materialize(
        members.select("anchor", "doc_id", "class_id", "size").distinct()
    )


def _find_cluster_roots(
    unique_docs: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `node` and `root` for each of the `unique_docs` whose cluster contains a smaller id."""
    collisions = _find_bucket_collisions(unique_docs)
    colliding_docs = materialize(
        unique_docs.select("doc_id", "digest").join(
            collisions.select("doc_id").distinct(), "doc_id"
        )
    )
    texts = make_lookup_join(colliding_docs)(docs, ["doc_id"]).filter(
        _content_hash(F.col("text")) == F.col("digest")
    )
    texts = working_table(texts.select("doc_id", "text").distinct())

    followers = _assign_bucket_leaders(collisions)
    roots = connected_components(_link_to_leaders(followers, texts, config))
    members = _build_candidate_groups(followers, roots)
    if members.isEmpty():
        return roots
    merged_roots = connected_components(
        find_edges_within_groups(members, texts, config.shingle_words, config.threshold)
    )
    remapped_roots = _with_cluster_ids(
        roots.toDF("doc_id", "old_root"), "old_root", merged_roots
    )
    return materialize(merged_roots.union(remapped_roots.select("doc_id", "class_id")))


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), column: str = "text"
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id`, `is_duplicate` flag and input row count `n_rows`.

    `class_id` is the smallest id in the cluster, and every other member is flagged as a duplicate.

    Case, punctuation and whitespace are ignored. A text shorter than a shingle counts as one shingle. Texts
    with no words match only if they are identical, and null is treated as empty. Rows that share an id are
    treated as one document, using one of their texts. Rows with a null id are excluded.
    """
    docs = docs.select("doc_id", F.col(column).alias("text")).filter(
        F.col("doc_id").isNotNull()
    )
    sketched = apply_kernel(
        docs, config.sizes_and_buckets, "size bigint, buckets array<bigint>", "text"
    )
    sketch = F.struct(_content_hash(F.col("text")).alias("digest"), "size", "buckets")
    sketches = sketched.select("doc_id", sketch.alias("sketch")).groupBy("doc_id")
    sketches = sketches.agg(
        F.min("sketch").alias("sketch"), F.count("*").alias("n_rows")
    )
    sketches = working_table(sketches.select("doc_id", "n_rows", "sketch.*"))

    canonical_ids = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n_copies")
    )
    with_canonical = make_lookup_join(
        materialize(canonical_ids.filter(F.col("n_copies") > 1))
    )(sketches, ["digest"], "left")
    with_canonical = with_canonical.withColumn(
        "original", F.coalesce("first", "doc_id")
    )
    roots = _find_cluster_roots(
        with_canonical.filter(F.col("original") == F.col("doc_id")), docs, config
    )
    clustered = _with_cluster_ids(
        with_canonical.select("doc_id", "original", "n_rows"), "original", roots
    )
    return clustered.select(
        "doc_id",
        "class_id",
        (F.col("class_id") != F.col("doc_id")).alias("is_duplicate"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), column: str = "text"
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all its columns. Rows with a null id are all kept."""
    clusters = cluster_near_duplicates(docs, config, column)
    duplicates = materialize(
        clusters.filter(F.col("is_duplicate") | (F.col("n_rows") > 1)).select(
            "doc_id", "is_duplicate"
        )
    )
    deduplicated = make_lookup_join(duplicates.select("doc_id"))(
        docs, ["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter(~F.col("is_duplicate")).select("doc_id")
    if not repeated_ids.isEmpty():
        rows_by_id = make_lookup_join(repeated_ids)(
            docs, ["doc_id"], "left_semi"
        ).groupBy("doc_id")
        canonical_row = F.min_by(
            F.struct("*"),
            F.struct(_content_hash(F.col(column)), F.to_json(F.struct("*"))),
        )
        deduplicated = deduplicated.unionByName(
            rows_by_id.agg(canonical_row.alias("row")).select("row.*")
        )
    return deduplicated.select(
        *("`" + name.replace("`", "``") + "`" for name in docs.columns)
    )
