import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewatch.llm.learning import sample_labelled_texts, sample_ids
from latewatch.llm.tasks import iter_text_blocks, apply_kernel
from latewatch.llm.text import TextBlock, tokenize_words
from tests.llm.corpus import collect_by_id, documents, plain_words


@settings(deadline=None)
@given(st.lists(st.text("abAB é1_.-\n", max_size=25), max_size=5), st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    word_lists = filter(None, map(plain_words, texts))
    expected = [
        tuple(words[i : i + width])
        for words in word_lists
        for i in range(max(len(words) - width + 1, 1))
    ]
    hashes = tokenize_words(texts).shingles(width).hashes.tolist()
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_hashes_are_independent_of_other_texts_in_block():
    single = tokenize_words(["one two three"])
    batched = tokenize_words(["zero " * 999, "", "One, TWO... three!"])
    assert np.array_equal(single.shingles(2).hashes, batched.shingles(2).of_text(2))


def test_ideographs_are_tokenized_as_separate_words():
    assert np.array_equal(
        tokenize_words(["漢字abc"]).hashes, tokenize_words(["漢 字 abc"]).hashes
    )


@settings(deadline=None)
@given(st.lists(st.text(max_size=10), max_size=4))
def test_text_block_round_trip(texts):
    assert TextBlock.of(texts).texts() == texts


def test_blocks_preserve_text_content_and_order():
    texts = [None, "x" * 900_000, *map(str, range(600))]
    blocks = [block for (block,) in iter_text_blocks(pa.array(texts))]
    assert [text for block in blocks for text in block] == [
        text or "" for text in texts
    ]
    assert max(map(len, blocks)) <= 256


def test_kernel_is_evaluated_once_when_output_is_reused(spark):
    docs = documents(spark, ["ab", None]).withColumn("n", F.lit("clash"))
    result = apply_kernel(
        docs, lambda texts: [list(map(len, texts)), texts], "n int, same string", "text"
    )
    assert collect_by_id(result, "n") == {0: 2, 1: 0}
    assert result.columns == [*docs.columns, "same"]
    assert (
        result.filter("n > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("run_kernel(")
        == 1
    )


def test_invalid_utf8_does_not_fail_task(spark):
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        apply_kernel(malformed_df, lambda texts: [texts], "read string", "text")
        .select("read")
        .first()[0]
        == "a\ufffdb"
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sample_ids(spark.range(0, 5_000, numPartitions=n), "id", 40).collect()
        for n in (1, 7)
    ]
    assert len(samples[0]) == 40
    assert samples[0] == samples[1]


def test_sampling_drops_invalid_labels_and_deduplicates(spark):
    docs = documents(spark, ["a", "b", "c", "d", None])
    labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (9, 1),
        (None, 1),
    ]
    examples = sample_labelled_texts(
        docs.union(docs), spark.createDataFrame(labels, "doc_id bigint, label int"), 100
    )
    assert sorted(map(tuple, examples.collect())) == [(0, 1, "a"), (4, 0, None)]
