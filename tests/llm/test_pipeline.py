"""Tests for the production queries and the pipeline on the standard tables. All injected credentials are fake."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from latewatch.llm import queries
from latewatch.llm.secret_patterns import base_findings
from latewatch.sources.scratch import working_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def column(data_dir, table_name, column_name):
    """Read a column of a Parquet table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def find_contaminated_ids(data_dir, texts):
    items = column(data_dir, "benchmark", "text").values()
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_held_out_split(spark, medium_dir, query, label):
    rows = query(spark, medium_dir).collect()
    labels = column(medium_dir, "labels", label)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    assert sum(
        labels[doc_id] == predicted for doc_id, predicted in held_out.items()
    ) >= 0.96 * len(held_out)
    assert (
        collect_by_id(
            queries.read_training_labels(spark, medium_dir, label), "label"
        ).keys()
        == labels.keys() - held_out.keys()
    )


def test_flags_exactly_the_documents_containing_a_benchmark_passage(spark, medium_dir):
    flagged_df = queries.benchmark_contamination(spark, medium_dir).filter(
        "contaminated"
    )
    assert (
        collect_by_id(flagged_df, "matches").keys()
        == find_contaminated_ids(medium_dir, column(medium_dir, "documents", "text"))
        != set()
    )


def find_base_matches(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = (
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return sorted(spans, key=lambda span: span[1])


def test_reports_secrets_without_false_positives_on_prose(spark, medium_dir):
    texts = column(medium_dir, "documents", "text")
    for row in queries.secret_findings(spark, medium_dir).collect():
        spans = find_base_matches(texts[row.doc_id])
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        kind_counts = Counter(kind for kind, _, _ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake. In the last text, a hex run ends inside the key name.
    expected = {
        '😀 PassWord\' :  "abc.def"': "assign:2:23",
        f"token={'0a' * 12}": "assign:0:30,hex:6:30",
        f"secret: AKIA{'X' * 16}": "assign:0:28,access:8:28",
        f"{'1' * 23}apikey = abcxyz": "hex:0:24,assign:23:38",
    }
    documents(spark, [*expected, *map(prose, range(40))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    for doc_id, serialized_spans in enumerate(expected.values()):
        assert (
            ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", rows[doc_id].spans))
            == serialized_spans
        )
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )


def test_main_text_matches_article_element(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column(medium_dir, "pages", "html").items()
    }
    assert (
        collect_by_id(queries.main_texts(spark, medium_dir), "text", "page_id")
        == expected
    )


def test_default_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(spark, ["w " * 100] * 4, sources=("a", None, "é", "Z"))
    targets = collect_by_id(
        queries.build_default_mix_plan(docs).allocations(), "target", "source"
    )
    assert targets == pytest.approx({"Z": 200, "a": 400 / 3, "é": 200 / 3, None: 200})


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, monkeypatch):
    tables = []
    monkeypatch.setattr(
        corpus_pipeline,
        "working_table",
        lambda df: tables.append(working_table(df)) or tables[-1],
    )
    mixed = corpus_pipeline.run(spark, medium_dir).collect()
    assert all(
        table.dtypes == queries.read_documents(spark, medium_dir).dtypes
        for table in tables[:4]
    )
    high_quality, deduped, decontaminated, redacted = (
        collect_by_id(table, "text") for table in tables[:4]
    )

    labels = column(medium_dir, "labels", "quality")
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in labels.items()
    ) >= 0.99 * len(labels)
    assert (
        0.8 * len(high_quality)
        < len(deduped)
        == len(set(deduped.values()))
        < len(set(high_quality.values()))
    )
    assert (
        deduped.keys() - decontaminated.keys()
        == find_contaminated_ids(medium_dir, deduped)
        != set()
    )
    assert (
        {i for i in decontaminated if decontaminated[i] != redacted[i]}
        == {i for i in decontaminated if base_findings(decontaminated[i])}
        != set()
    )
    assert not any(map(base_findings, redacted.values()))

    assert all(
        row.text == redacted[row.doc_id]
        and row.n_chars == len(row.text)
        and row.epoch <= 2
        for row in mixed
    )
    n_words = sum(len(text.split()) for text in redacted.values())
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        1.5 * n_words, rel=0.002
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, stage):
    typical_text = column(small_dir, "documents", "text")[0]
    docs = documents(
        spark,
        [typical_text, *EDGE_CASE_TEXTS, "password=hunter22"],
        sources=("web", None),
    )
    docs = docs.union(docs).union(
        docs.limit(1).withColumn("doc_id", F.lit(None).cast("bigint"))
    )
    conflicting_columns = dict.fromkeys(
        ["score", "matches", "contaminated", "size", "copies", "epoch", "row"],
        F.lit("clash"),
    )
    result = stage(spark, docs.withColumns(conflicting_columns), small_dir)
    assert result.dtypes[:5] == docs.dtypes
    assert 0 in collect_by_id(result, "text")
    assert stage(spark, docs.limit(0), small_dir).collect() == []
