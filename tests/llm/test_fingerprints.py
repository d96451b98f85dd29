import hashlib
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from latewatch.llm import fingerprints as fp
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose


def summed_by_hand(*texts):
    lines = [
        line
        for text in texts
        for line in re.split("[\r\n]", text or "")
        if line.strip(" \t")
    ]
    digests = [hashlib.sha256(line.encode()).digest() for line in lines]
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        for lane in range(fp.N_LANES)
    ]
    top_bytes = (
        [xxhash.xxh64_digest(digest, seed)[:1] for digest in digests] for seed in seeds
    )
    return [
        sum(int.from_bytes(byte, signed=True) for byte in lane) % 2**fp.LANE_BITS
        for lane in top_bytes
    ]


def of(text):
    return fp.fingerprint(F.lit(text).cast("string"))


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprints_match_reference_implementation(spark):
    texts = [*EDGE_CASE_TEXTS, "a\r\nb\n\n\na", prose(1), prose(1)]
    docs = documents(spark, texts).withColumn("fingerprint", F.lit("clash"))
    assert collect_by_id(fp.with_fingerprints(docs), "fingerprint") == dict(
        enumerate(map(summed_by_hand, texts))
    )


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    original, reordered, repeated, joined = evaluate(
        spark, of("a\nb"), of("b\n\na\n"), of("a\nb\na"), of("ab")
    )
    assert original == reordered
    assert original not in (repeated, joined)


def test_insert_and_delete_update_stored_fingerprint_incrementally(spark):
    stored = fp.from_hex(fp.to_hex(of("a\nb\nc")))
    updated, recomputed = evaluate(
        spark, fp.insert(fp.delete(stored, F.lit("b")), F.lit("d\ne")), of("e\na\nc\nd")
    )
    (emptied,) = evaluate(spark, fp.delete(stored, F.lit("c\nb\na")))
    assert updated == recomputed
    assert emptied == [0] * fp.N_LANES


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def fingerprint_lines(start):
        return of("\n".join(f"line {number}" for number in range(start, start + 200)))

    similarities = evaluate(
        spark,
        *(
            fp.fingerprint_similarity(fingerprint_lines(0), fingerprint_lines(start))
            for start in (0, 20, 100, 200)
        ),
    )
    assert similarities[0] == 1 > similarities[1]
    assert similarities == pytest.approx([1, 0.9, 0.5, 0], abs=0.2)
    assert evaluate(
        spark,
        fp.fingerprint_similarity(of(None), of("")),
        fp.fingerprint_similarity(of(""), of("a")),
    ) == [1, 0]


def test_aggregate_fingerprint_covers_all_paragraphs_in_group(spark):
    texts = ["a\nb", "c", None, "d", "a\nb", "e"]
    docs = documents(spark, texts, sources=("web", None))
    actual = dict(fp.aggregate_fingerprints(docs, ["source"]).collect())
    assert actual == {
        "web": summed_by_hand(*texts[::2]),
        None: summed_by_hand(*texts[1::2]),
    }


def test_plan_has_no_python_udf_or_shuffle(spark):
    result = fp.with_fingerprints(
        spark.range(9).select(F.col("id").cast("string").alias("text"))
    )
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    assert fp.with_fingerprints(documents(spark, [])).collect() == []
