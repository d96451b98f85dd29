"""Corpus token counts, as an exact histogram of tokenized document lengths.

The corpus is tokenized once. Totals, quantiles and truncation statistics for any context limit are then
derived from suffix sums over the histogram, which has at most about sqrt(2 * tokens) rows.
"""

import base64
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.tasks import apply_kernel
from latewatch.operators.ordered import running

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's built-in pre-tokenizer overflows its stack on about a million consecutive spaces.
_MAX_SAFE_TEXT_LENGTH = 500_000

TokenCounter = Callable[[str], int]


def _tiktoken_counter(content: bytes) -> TokenCounter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "texts", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return len(encoding.encode_ordinary(text))
        piece_encoding = tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        return sum(
            len(piece_encoding.encode_ordinary(piece[0]))
            for piece in regex.finditer(BYTE_BPE_PATTERN, text)
        )

    return count_tokens


def _json_counter(content: bytes) -> TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


_COUNTER_FACTORIES = {
    ".tiktoken": _tiktoken_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}


class Vocabulary:
    """A `.tiktoken`, `.json` or `.model` tokenizer file. It ships with the job, so executors need no local copy.

    Defaults to the byte-level BPE vocabulary in the `TOKENIZER_DIR` directory.
    """

    def __init__(self, path: str | Path | None = None) -> None:
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if path.suffix not in _COUNTER_FACTORIES:
            raise ValueError(
                f"{path} is none of the known kinds of tokenizer file: {', '.join(_COUNTER_FACTORIES)}"
            )
        self._kind = path.suffix
        self._content = path.read_bytes()

    def counter(self) -> TokenCounter:
        return _COUNTER_FACTORIES[self._kind](self._content)


class _TokenCountKernel:
    """Token counting kernel that initializes its tokenizer lazily, once per task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary, self._count = vocabulary, None

    def __call__(self, texts: Sequence[str]) -> list[list[int]]:
        self._count = self._count or self._vocabulary.counter()
        return [[self._count(text) for text in texts]]


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, which is 0 for null or empty text.

    No special tokens are added, and special-token strings in the input are tokenized as ordinary text.
    """
    return apply_kernel(docs, _TokenCountKernel(vocabulary), "n_tokens bigint", column)


def length_histogram(
    docs: DataFrame, vocabulary: Vocabulary, column: str = "text"
) -> DataFrame:
    """Return one row per distinct token count, with the columns of `with_suffix_sums`. All input rows are counted."""
    lengths_df = with_token_counts(docs.select(column), vocabulary, column)
    return with_suffix_sums(
        lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    )


def with_suffix_sums(counts_df: DataFrame) -> DataFrame:
    """Add suffix sums to a table of `n_tokens` and `n_docs`, merging duplicate lengths (e.g. after a union).

    `docs_longer` and `tokens_longer` are sums over the documents longer than `n_tokens`.
    `tokens_kept` is what remains of `total_tokens` after truncating those documents to that length, and
    `share_within` is the fraction of `total_docs` that needs no truncation.
    """
    merged_df = counts_df.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    sums = {"docs": n_docs, "tokens": length * n_docs}
    return running(
        merged_df.withColumn("longest_first", -length), [], ["longest_first"], sums
    ).select(
        "n_tokens",
        "n_docs",
        F.col("docs_before").alias("docs_longer"),
        F.col("tokens_before").alias("tokens_longer"),
        (
            F.col("tokens_total")
            - F.col("tokens_before")
            + length * F.col("docs_before")
        ).alias("tokens_kept"),
        ((F.col("docs_total") - F.col("docs_before")) / F.col("docs_total")).alias(
            "share_within"
        ),
        F.col("docs_total").alias("total_docs"),
        F.col("tokens_total").alias("total_tokens"),
    )


def truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` per `context_limit`, even if no document has that length."""
    limit = F.col("context_limit")
    length = F.col("n_tokens")

    def total_over_limit(suffix_sum: Column) -> Column:
        return F.max(F.when(length > limit, suffix_sum).otherwise(0))

    docs_cut = total_over_limit(F.col("docs_longer") + F.col("n_docs"))
    n_lost = (
        total_over_limit(F.col("tokens_longer") + length * F.col("n_docs"))
        - limit * docs_cut
    )
    exploded_df = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
    )
    return exploded_df.groupBy(limit).agg(
        docs_cut.alias("docs_cut"),
        (F.max("total_tokens") - n_lost).alias("tokens_kept"),
        n_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each quantile (`share`), return the smallest `n_tokens` that covers at least that fraction of documents."""
    exploded_df = histogram.withColumn(
        "share", F.explode(F.lit(sorted(set(quantiles))).cast("array<double>"))
    )
    candidates_df = exploded_df.filter(F.col("share_within") >= F.col("share"))
    return candidates_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
