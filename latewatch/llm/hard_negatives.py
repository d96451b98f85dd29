"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Rows are hash-partitioned by id into many `Gnat` trees of bounded size, so skewed labels or vectors cannot produce
an oversized tree. Each task builds a forest of several trees and streams the anchors through it in batches, so an
anchor is shuffled once per forest rather than once per tree. Each forest returns its local top k and Spark merges
them into the global top k, so the result is exact. Nothing is broadcast or collected except size statistics for a
fixed number of label buckets.

The positive search only visits the trees for the anchor's label. The negative search visits all trees, so its cost
grows with anchors times rows, minus whatever the trees prune.
"""

import json
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.basics import record
from latewatch.llm.arrays import is_run_start, expand_counts
from latewatch.llm.gnat import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    Gnat,
    QueryBatch,
    search_forest,
)
from latewatch.llm.vectors import (
    to_fixed_point,
    is_valid_vector,
    max_abs_component,
    to_matrix,
)
from latewatch.sources.scratch import working_table

# A tree with this many vector components uses about 100 MB during construction, then 1 to 8 bytes per component.
COMPONENTS_PER_TREE = 2**22
TREES_PER_FOREST = 16

_STEPS_PER_FOREST = TREES_PER_FOREST + 1
_LABEL_BUCKETS = 1_024
_ANCHOR_BATCH_SIZE = 2_048
_INTEGER_TYPE_LIMITS = {
    "tinyint": 2**7,
    "smallint": 2**15,
    "int": 2**31,
    "bigint": 2**63,
}
_HITS_SCHEMA = "anchor_id bigint, window_id bigint, window_score bigint, vec_id bigint, score bigint"


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the sorted `turn` column changes, yielding each value with its slice."""
    for batch in batches:
        steps = batch["turn"].to_numpy()
        starts = np.flatnonzero(is_run_start(steps)).tolist()
        for start, end in zip(starts, [*starts[1:], len(steps)]):
            yield steps[start], batch[start:end]


def _query_forest(
    forest: list[Gnat],
    labels: pa.Array,
    anchors: pa.RecordBatch,
    n_best: int,
    same_label: bool,
) -> pa.RecordBatch:
    windows = anchors["windows"].flatten()
    n_windows = anchors["windows"].value_lengths().to_numpy()
    lows, highs = (
        np.full((len(anchors), n_windows.max()), fill_value)
        for fill_value in (HIGHEST_SCORE, LOWEST_SCORE)
    )
    positions = expand_counts(n_windows)
    lows[positions], highs[positions] = windows.field("low"), windows.field("high")
    ids = anchors["vec_id"].to_numpy()
    label_codes = pc.index_in(anchors["label"], labels).fill_null(-1).to_numpy()
    queries = QueryBatch(ids, label_codes, to_matrix(anchors["vector"]), lows, highs)
    anchor_indices, window_indices, *hit_columns = search_forest(
        forest, queries, n_best, same_label
    )
    hit_windows = windows.take(
        (np.cumsum(n_windows) - n_windows)[anchor_indices] + window_indices
    )
    columns = [
        ids[anchor_indices],
        hit_windows.field("id"),
        hit_windows.field("score"),
        *hit_columns,
    ]
    return pa.record_batch(
        columns, ["anchor_id", "window_id", "window_score", "vec_id", "score"]
    )


def _search_forests(
    n_best: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and query each forest. Each `turn` holds the rows of one tree, except the last, which holds the anchors."""
    for _, forest_runs in groupby(
        _runs(batches), key=lambda run: run[0] // _STEPS_PER_FOREST
    ):
        forest, labels = [], None
        for step, step_runs in groupby(
            forest_runs, key=lambda run: run[0] % _STEPS_PER_FOREST
        ):
            step_batches = (batch for _, batch in step_runs)
            if step < TREES_PER_FOREST:
                rows = pa.Table.from_batches(step_batches)
                # Append new labels so that the label codes used by earlier trees stay valid.
                labels = pa.chunked_array(
                    [labels, *rows["label"].chunks] if forest else rows["label"].chunks
                ).unique()
                label_codes = pc.index_in(rows["label"], labels).to_numpy()
                forest.append(
                    Gnat(
                        rows["vec_id"].to_numpy().copy(),
                        label_codes,
                        to_matrix(rows["vector"]),
                    )
                )
            elif forest:
                for batch in step_batches:
                    for start in range(0, len(batch), _ANCHOR_BATCH_SIZE):
                        yield _query_forest(
                            forest,
                            labels,
                            batch[start : start + _ANCHOR_BATCH_SIZE],
                            n_best,
                            same_label,
                        )


def partition_by_forest(
    vectors_df: DataFrame, anchors_df: DataFrame, trees_per_bucket: list[int]
) -> DataFrame:
    """Repartition to one forest per partition, sorted by `turn`.

    Each row is assigned to one tree, and each anchor is replicated to every forest of its label bucket.
    Forests are capped below `TREES_PER_FOREST` only when needed to give every core a forest.
    """
    max_trees = min(
        max(
            sum(trees_per_bucket)
            // vectors_df.sparkSession.sparkContext.defaultParallelism,
            1,
        ),
        TREES_PER_FOREST,
    )
    forests_per_bucket = [
        math.ceil(n_trees / max_trees) for n_trees in trees_per_bucket
    ]
    n_trees, n_forests, first_forest = (
        F.from_json(F.lit(json.dumps(list(values))), "array<int>")[
            _label_bucket(len(trees_per_bucket))
        ]
        for values in (
            trees_per_bucket,
            forests_per_bucket,
            accumulate(forests_per_bucket, initial=0),
        )
    )
    tree_id = F.pmod(F.xxhash64("vec_id"), n_trees).cast("int")
    assigned_df = vectors_df.withColumns(
        {
            "grove": first_forest + tree_id % n_forests,
            "turn": F.floor(tree_id / n_forests),
        }
    )
    replicated_df = anchors_df.withColumn(
        "grove", F.explode(F.sequence(first_forest, first_forest + n_forests - 1))
    )
    return (
        assigned_df.unionByName(
            replicated_df.withColumn("turn", F.lit(TREES_PER_FOREST)),
            allowMissingColumns=True,
        )
        .repartitionById(sum(forests_per_bucket), "grove")
        .select(
            (_STEPS_PER_FOREST * F.col("grove") + F.col("turn")).alias("turn"),
            "vec_id",
            "label",
            "vector",
            "windows",
        )
        .sortWithinPartitions("turn")
    )


def _top_k_per_window(
    vectors_df: DataFrame,
    anchors_df: DataFrame,
    trees_per_bucket: list[int],
    n_best: int,
    same_label: bool,
) -> DataFrame:
    """Return the top `n_best` hits, with their `rank`, for each of an anchor's score `windows`."""
    hits_df = partition_by_forest(vectors_df, anchors_df, trees_per_bucket).mapInArrow(
        partial(_search_forests, n_best, same_label), _HITS_SCHEMA
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).filter(F.col("rank") <= n_best)


def _label_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("label"), F.lit(n_buckets)).cast("int")


def _profile_embeddings(vectors_df: DataFrame) -> tuple[np.ndarray, str]:
    """Return the size of each label bucket and the narrowest type that can hold the vectors during the shuffle."""
    bucket_sizes, max_magnitude = np.zeros(_LABEL_BUCKETS, np.int64), 0
    aggregates = F.sum(F.size("vector") + 16), F.max(max_abs_component(F.col("vector")))
    for bucket, size, magnitude in (
        vectors_df.groupBy(_label_bucket(_LABEL_BUCKETS)).agg(*aggregates).collect()
    ):
        bucket_sizes[bucket], max_magnitude = size, max(max_magnitude, magnitude)
    return bucket_sizes, next(
        f"array<{name}>"
        for name, bound in _INTEGER_TYPE_LIMITS.items()
        if max_magnitude < bound
    )


def _compute_tree_counts(
    bucket_sizes: np.ndarray, tree_components: int, n_cores: int
) -> tuple[list[int], int]:
    """Return the number of trees needed per label bucket, and the number needed for the table as a whole.

    A small table uses fewer buckets, and smaller trees so that every core gets one.
    """
    n_trees = max(math.ceil(bucket_sizes.sum() / tree_components), n_cores)
    merged_sizes = bucket_sizes.reshape(
        -1, min(2 ** n_trees.bit_length(), _LABEL_BUCKETS)
    ).sum(axis=0)
    return [
        max(math.ceil(size / tree_components), 1) for size in merged_sizes.tolist()
    ], n_trees


def _percent_of(score: Column, percent: int) -> Column:
    return score.cast("decimal(19, 0)") * percent / 100


def mine_hard_negatives(
    embeddings_df: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_window: tuple[int, int] = (50, 95),
    scale: int = 256,
    tree_components: int = COMPONENTS_PER_TREE,
) -> DataFrame:
    """Mine training triplets from a table with an integer `vec_id`, a `label` and an `embedding`.

    A row's score is its fixed-point inner product with the anchor. Rows are ranked by descending score, with ties
    broken by lowest id. An anchor's positives are the top `n_positives` other rows with the same label. For each
    positive, the negatives are the top `n_negatives` rows with a different label that score within `percent_window`
    (inclusive) of it. The upper bound excludes likely false negatives. A positive scoring below zero has no negatives.

    Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and `negative_score`.
    Rows are dropped if the id or label is null or the vector fails `is_valid_vector`. Rows are deduplicated by id,
    keeping the minimum (label, vector) pair. Shorter vectors are treated as zero-padded.
    Scores are exact up to a magnitude of 2**61 - 1 and saturate beyond that.
    """
    min_percent, max_percent = percent_window
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent < max_percent <= 100:
        raise ValueError(
            "the counts have to be positive, and the window has to ascend within 0 to 100 percent"
        )
    payload = F.struct(
        "label", to_fixed_point(F.col("embedding"), scale).alias("vector")
    )
    vectors_df = working_table(
        embeddings_df.filter(
            F.isnotnull("vec_id")
            & F.isnotnull("label")
            & is_valid_vector(F.col("embedding"), scale)
        )
        .select(
            F.col("vec_id").cast("bigint"),
            payload.alias("contents"),
            is_anchor.alias("is_anchor"),
        )
        .groupBy("vec_id")
        .agg(F.min("contents").alias("contents"), F.max("is_anchor").alias("is_anchor"))
        .select("vec_id", "contents.*", "is_anchor")
    )
    bucket_sizes, vector_type = _profile_embeddings(vectors_df)
    vectors_df = vectors_df.withColumn("vector", F.col("vector").cast(vector_type))
    anchors_df = vectors_df.filter("is_anchor").drop("is_anchor")
    vectors_df = vectors_df.drop("is_anchor")
    trees_per_bucket, n_trees = _compute_tree_counts(
        bucket_sizes,
        tree_components,
        vectors_df.sparkSession.sparkContext.defaultParallelism,
    )

    def make_score_window(
        row_id: Column | int, score: Column | int, low: Column | int, high: Column | int
    ) -> Column:
        fields = {"id": row_id, "score": score, "low": low, "high": high}
        return record(
            {name: F.lit(value).cast("bigint") for name, value in fields.items()}
        )

    positive_queries_df = anchors_df.withColumn(
        "windows", F.array(make_score_window(0, 0, LOWEST_SCORE, HIGHEST_SCORE))
    )
    positives_df = _top_k_per_window(
        vectors_df, positive_queries_df, trees_per_bucket, n_positives, same_label=True
    ).filter("score >= 0")
    score = F.col("score")
    negative_window = make_score_window(
        F.col("vec_id"),
        score,
        F.ceil(_percent_of(score, min_percent)),
        F.floor(_percent_of(score, max_percent)),
    )
    windows_df = positives_df.groupBy("anchor_id").agg(
        F.collect_list(negative_window).alias("windows")
    )
    negative_queries_df = anchors_df.join(
        windows_df.withColumnRenamed("anchor_id", "vec_id").hint("merge"), "vec_id"
    )
    return _top_k_per_window(
        vectors_df, negative_queries_df, [n_trees], n_negatives, same_label=False
    ).select(
        "anchor_id",
        F.col("window_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("window_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
