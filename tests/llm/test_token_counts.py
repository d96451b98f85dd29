import math
import os
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from latewatch.llm.token_counts import (
    Vocabulary,
    truncation_stats,
    length_histogram,
    length_quantiles,
    with_suffix_sums,
    with_token_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    *(prose(seed % 30, seed % 30 + 1) for seed in range(52)),
]


def tokenizer_file(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def lengths():
    """Reference token counts, computed with the default vocabulary but a different tokenizer library."""
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        documents(spark, TEXTS).withColumn("n_tokens", F.lit("clash")), Vocabulary()
    )


def test_histogram_matches_reference_counts(histogram, lengths):
    def expected_row(limit):
        over_limit = [length for length in lengths if length > limit]
        n_retained = sum(min(length, limit) for length in lengths)
        fraction_within = (len(lengths) - len(over_limit)) / len(lengths)
        return (
            limit,
            lengths.count(limit),
            len(over_limit),
            sum(over_limit),
            n_retained,
            fraction_within,
            len(lengths),
            sum(lengths),
        )

    assert sorted(map(tuple, histogram.collect())) == [
        expected_row(limit) for limit in sorted(set(lengths))
    ]


def test_truncation_stats_for_limits_between_and_beyond_observed_lengths(
    histogram, lengths
):
    def expected_row(limit):
        n_retained = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            n_retained,
            sum(lengths) - n_retained,
        )

    limits = [*range(90), 2_048, 10**10]
    assert sorted(truncation_stats(histogram, limits).collect()) == list(
        map(expected_row, limits)
    )


def test_quantiles_use_nearest_rank_method(histogram, lengths):
    quantiles = [0.0, 0.25, 0.5, 0.51, 0.99, 1.0]
    expected = {
        q: sorted(lengths)[max(math.ceil(q * len(lengths)), 1) - 1] for q in quantiles
    }
    assert dict(length_quantiles(histogram, quantiles).collect()) == expected


def test_histograms_are_additive(histogram, lengths):
    assert with_suffix_sums(histogram.union(histogram)).first().total_tokens == 2 * sum(
        lengths
    )


def test_alternative_tokenizer_file_formats(spark, lengths):
    docs = documents(spark, TEXTS).coalesce(1)
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model")
    )
    expected = {
        "byte_bpe_50k.json": lengths,
        "piece_bpe_32k.model": [len(processor.encode(text or "")) for text in TEXTS],
    }
    for name, counts in expected.items():
        assert collect_by_id(
            with_token_counts(docs, Vocabulary(tokenizer_file(name))), "n_tokens"
        ) == dict(enumerate(counts))
    with pytest.raises(ValueError, match="known kinds"):
        Vocabulary(tokenizer_file("README.md"))


def test_counts_tokens_in_very_long_whitespace_run():
    count_tokens = Vocabulary().counter()
    assert (
        count_tokens("it's" + " " * 1_200_000 + "late")
        == count_tokens("it's  late") + 1_199_998
    )


def test_empty_corpus_has_empty_histogram(spark):
    assert length_histogram(documents(spark, []), Vocabulary()).collect() == []
