"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.joins import make_lookup_join
from latewatch.sources.scratch import materialize


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    """Orient an edge from its larger endpoint (`node`) to its smaller endpoint (the candidate `root`)."""
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")]


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    """Run one iteration: redirect each parent edge to the grandparent, and move other edges to their endpoints' parents."""
    join_parents = make_lookup_join(
        materialize(
            edges_df.groupBy(F.col("node").alias("child")).agg(
                F.min("root").alias("parent")
            )
        )
    )
    joined_df = join_parents(
        edges_df.withColumn("child", F.col("node")), ["child"]
    ).withColumnRenamed("parent", "own_parent")
    joined_df = join_parents(
        joined_df.withColumn("child", F.col("root")), ["child"], "left"
    )
    src = F.when(F.col("own_parent") == F.col("root"), F.col("node")).otherwise(
        F.col("own_parent")
    )
    dst = F.coalesce("parent", "root")
    has_moved = (src != F.col("node")) | (dst != F.col("root"))
    return joined_df.groupBy(*_orient_edge(src, dst)).agg(
        F.bool_or(has_moved).alias("has_moved")
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each non-root `node` in the edge list `links_df` (`one`, `other`) to `root`, its component's smallest node.

    In each iteration, every node takes its smallest neighbour as its parent, and every edge moves to the parents
    of its endpoints (Liu and Tarjan, 2019). The edge count never grows and long paths are halved. The algorithm
    converges when every edge points from a node to its root. Each iteration is materialized to shared storage.
    """
    is_not_self_loop = F.col("node") != F.col("root")
    edges_df = materialize(
        links_df.select(*_orient_edge("one", "other")).filter(is_not_self_loop)
    )
    while True:
        contracted_df = materialize(_contract_edges(edges_df))
        edges_df = contracted_df.filter(is_not_self_loop).drop("has_moved")
        if not contracted_df.agg(F.bool_or("has_moved")).first()[0]:
            return edges_df
