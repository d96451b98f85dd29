import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from latewatch.llm import joins
from latewatch.llm.mixing import (
    compute_document_sizes,
    plan_mix,
    compute_source_sizes,
    water_fill,
)
from tests.llm.corpus import collect_by_id, documents


def reference_water_fill(sizes, weights, budget, max_epochs):
    targets, active = dict.fromkeys(sizes, 0.0), {
        name for name in sizes if (weights[name] or 0) > 0
    }
    while active and budget > 1e-9:
        total_weight = sum(weights[name] for name in active)
        targets |= {
            name: targets[name] + budget * weights[name] / total_weight
            for name in active
        }
        excess = {name: targets[name] - max_epochs * sizes[name] for name in active}
        capped = {name for name in active if excess[name] > 0}
        targets |= {name: max_epochs * sizes[name] for name in capped}
        budget, active = sum(excess[name] for name in capped), active - capped
    return targets


@pytest.mark.parametrize("budget", [0, 50, 1_500, 10**6])
def test_water_fill_matches_iterative_reference(spark, budget):
    sizes = {
        "a": 10,
        "b": 100,
        "c": 100,
        "d": 1_000,
        "empty": 0,
        "unwanted": 50,
        "unweighted": 50,
        None: 40,
    }
    weights = {
        "a": 5.0,
        "b": 2.0,
        "c": 2.0,
        "d": 0.5,
        "empty": 9.0,
        "unwanted": 0.0,
        "unweighted": None,
        None: 1.0,
    }
    rows = [(name, sizes[name], weights[name]) for name in sizes]
    targets_df = water_fill(
        spark.createDataFrame(rows, "source string, source_size bigint, weight double"),
        budget,
        2,
    )
    assert collect_by_id(targets_df, "target", "source") == pytest.approx(
        reference_water_fill(sizes, weights, budget, 2)
    )


def build_mix_plan(docs, share, seed=1):
    sizes = compute_document_sizes(docs)
    weighted_sources = compute_source_sizes(sizes).withColumn(
        "weight", F.when(F.col("source") == "tiny", 9).otherwise(1)
    )
    return plan_mix(
        sizes,
        water_fill(
            weighted_sources, share * (sizes.groupBy().sum("size").first()[0] or 0), 2
        ),
        seed,
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \t",
        "a\u00a0b\x0bc",
        *("w " * int(rng.lognormvariate(4, 1)) for _ in range(300)),
    ]
    return documents(
        spark, texts, sources=("hot", "hot", "hot", "hot", None, None, "tiny")
    )


@pytest.fixture(scope="module")
def plan(docs):
    return build_mix_plan(docs, share=1.1)


def test_whole_document_allocations_approximate_source_targets(plan):
    rows = {row.doc_id: row for row in plan.allocations().collect()}
    assert [rows[doc_id].size for doc_id in range(4)] == [0, 0, 0, 2]
    for source, copies in {"hot": {0, 1}, None: {1, 2}, "tiny": {2}}.items():
        source_rows = [row for row in rows.values() if row.source == source]
        assert {row.copies for row in source_rows} == copies
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.003
        )


def test_mix_contains_planned_copies(docs, plan):
    conflicting_df = docs.withColumns(
        dict.fromkeys(["size", "copies", "draw", "target", "epoch"], F.lit("clash"))
    )
    rows = plan.mix(conflicting_df).collect()
    copies = collect_by_id(plan.allocations(), "copies")
    assert Counter((row.doc_id, row.epoch) for row in rows) == {
        (i, n + 1): 1 for i in copies for n in range(copies[i])
    }
    assert {(row.size, row.copies, row.draw, row.target) for row in rows} == {
        ("clash",) * 4
    }


def test_sample_depends_on_seed_but_not_partitioning_or_join_strategy(
    docs, plan, monkeypatch
):
    copies = collect_by_id(plan.allocations(), "copies")
    assert (
        collect_by_id(build_mix_plan(docs, 1.1, seed=2).allocations(), "copies")
        != copies
    )
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    assert (
        collect_by_id(build_mix_plan(docs.repartition(3), 1.1).allocations(), "copies")
        == copies
    )


def test_duplicate_rows_are_sampled_together_and_last_document_may_exceed_target(spark):
    single_doc = documents(spark, ["a b c d e"]).withColumn(
        "doc_id", F.lit(None).cast("bigint")
    )
    assert [
        row.copies
        for row in build_mix_plan(single_doc.union(single_doc), share=1.8)
        .allocations()
        .collect()
    ] == [2, 2]


def test_empty_corpus_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert build_mix_plan(docs, 1.5).mix(docs).collect() == []
