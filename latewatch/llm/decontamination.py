"""Detect training documents that contain benchmark items.

Questions are stored in a BM25 index of word bigrams, so a long answer can't mask a leaked question. Every
passage of every document is run as a query and retrieves all items above a score threshold. Each candidate
is then verified against the full document, separately for its question and its answer. Matching ignores
case, punctuation and whitespace.

The corpus is scanned once and never shuffled. The index is broadcast. A benchmark too large to broadcast is
split into shards that executors memory-map from disk; sharding does not change the matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.llm.arrays import (
    search_vocabulary,
    count_distinct_pairs,
    to_list_array,
    expand_counts,
)
from latewatch.llm.bm25 import Bm25Index, CollectionStats
from latewatch.llm.tasks import distribute_mmap_model, apply_kernel
from latewatch.llm.text import SpanHasher, Words, tokenize_words
from latewatch.operators.ordered import running
from latewatch.sources.scratch import working_table

# An index is several times larger than its items and must fit in each task's memory.
MAX_INDEX_BYTES = 8 * 2**20

# Items are indexed in chunks of at most this many terms. Passages are sliding windows of twice this length with
# this stride, so a chunk that occurs anywhere in a document is fully contained in one of its passages.
TERMS_PER_CHUNK = 64

# Shorter questions aren't distinctive on their own, so they are indexed together with their answers.
MIN_QUESTION_WORDS = 4

_WORDS_PER_TERM = 2
_MATCHES_SCHEMA = "matches array<struct<item_id bigint, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for flagging a benchmark item as leaked.

    `min_score` is the fraction of its BM25 self-score that an item must reach against a passage. The
    overlap of a question or answer is the fraction of its words covered by n-grams of `run_words` words
    that also occur in the document. By default, a question counts as leaked even without its answer, and a
    single-word item matches wherever that word occurs. Raise `min_item_words` to ignore such short items.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_question_overlap: float = 0.6
    min_answer_overlap: float = 0.0
    min_item_words: int = 1


def to_completion_items(
    passages_df: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Convert a plain-text benchmark to items by splitting each `text` into a `question` prefix and an `answer` suffix."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(r"\S+"), 0)
    n_answer_words = F.floor(F.size(words) * answer_fraction).cast("int")
    n_question_words = F.size(words) - n_answer_words
    return passages_df.select(
        "item_id",
        F.array_join(F.slice(words, 1, n_question_words), " ").alias("question"),
        F.array_join(F.slice(words, n_question_words + 1, n_answer_words), " ").alias(
            "answer"
        ),
    )


def _runs(words: np.ndarray, ngram_size: int) -> np.ndarray:
    starts = np.arange(len(words) - ngram_size + 1)
    return SpanHasher(words)(starts, starts + ngram_size)


class _DocumentNgrams:
    """A document's n-gram hashes, sorted once per n-gram size and cached across candidate items."""

    def __init__(self, words: np.ndarray) -> None:
        self._words, self._runs_by_width = words, {}

    def covers(self, item_words: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a mask of the `item_words` covered by an n-gram in the document. A shorter item must match in full."""
        ngram_size = min(ngram_size, len(item_words))
        if not ngram_size:
            return np.zeros(0, bool)
        if ngram_size not in self._runs_by_width:
            self._runs_by_width[ngram_size] = np.sort(_runs(self._words, ngram_size))
        starts, _ = search_vocabulary(
            self._runs_by_width[ngram_size], _runs(item_words, ngram_size)
        )
        return (
            np.bincount(
                (starts[:, None] + np.arange(ngram_size)).ravel(),
                minlength=len(item_words),
            )
            > 0
        )


def _tokenize_items(
    questions: Sequence[str], answers: Sequence[str]
) -> tuple[Words, np.ndarray]:
    """Return each item's words (question followed by answer) and the word count of its question."""
    tokenized = tokenize_words(
        [text for pair in zip(questions, answers) for text in pair]
    )
    return (
        Words(tokenized.hashes, tokenized.bounds[::2]),
        np.diff(tokenized.bounds)[::2],
    )


def _split_into_chunks(
    words: Words, question_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk ID and hash of each indexed term occurrence, and the item index of each chunk."""
    n_indexed = np.where(
        question_lengths >= MIN_QUESTION_WORDS, question_lengths, np.diff(words.bounds)
    )
    item_indices, offsets = expand_counts(n_indexed)
    terms = Words(
        words.hashes[words.bounds[item_indices] + offsets],
        np.append(0, n_indexed.cumsum()),
    ).shingles(_WORDS_PER_TERM)
    lengths = np.diff(terms.bounds)
    item_indices = terms.owners()
    n_chunks = -(-lengths // TERMS_PER_CHUNK)
    offsets = np.arange(len(item_indices)) - terms.bounds[item_indices]
    chunk_ids = (np.cumsum(n_chunks) - n_chunks)[item_indices] + offsets * n_chunks[
        item_indices
    ] // lengths[item_indices]
    return chunk_ids, terms.hashes, np.repeat(np.arange(len(lengths)), n_chunks)


def _deduplicate_items(items_df: DataFrame) -> DataFrame:
    text_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    ]
    return items_df.select("item_id", *text_cols).distinct()


def _item_bytes() -> Column:
    return F.octet_length("question") + F.octet_length("answer") + 8


class OversizedBenchmarkError(ValueError):
    """Raised when the benchmark items exceed the size limit of a single index."""


class Benchmark:
    """A single index over a benchmark or one of its shards. For a shard, `whole` holds the global statistics."""

    def __init__(
        self,
        item_ids: Sequence[int | None],
        questions: Sequence[str],
        answers: Sequence[str],
        whole: CollectionStats | None = None,
    ) -> None:
        self._item_ids = pa.array(item_ids, pa.int64())
        self._words, self._question_lengths = _tokenize_items(questions, answers)
        chunk_ids, term_hashes, self._item_of_piece = _split_into_chunks(
            self._words, self._question_lengths
        )
        self._has_single_words = bool((np.diff(self._words.bounds) == 1).any())
        self._index = Bm25Index.build(
            chunk_ids, term_hashes, len(self._item_of_piece), whole=whole
        )

    @classmethod
    def load(
        cls, items_df: DataFrame, most_bytes: int = MAX_INDEX_BYTES
    ) -> "Benchmark":
        """Collect and index the items after checking that they don't exceed `most_bytes`. See `index_benchmark`."""
        deduplicated_df = _deduplicate_items(items_df)
        n_bytes = deduplicated_df.agg(F.sum(_item_bytes())).first()[0] or 0
        if n_bytes > most_bytes:
            raise OversizedBenchmarkError(
                f"the items have {n_bytes} bytes, and one index takes at most {most_bytes}"
            )
        return cls(*deduplicated_df.toArrow().to_pydict().values())

    def retrieve(
        self, documents: Words, min_score: float
    ) -> dict[tuple[int, int], float]:
        """Return the best passage score for each (document index, item index) pair that reaches `min_score`."""
        candidates = self._search_passages(
            documents.shingles(_WORDS_PER_TERM), min_score
        )
        return (
            candidates | self._search_passages(documents.shingles(1), min_score)
            if self._has_single_words
            else candidates
        )

    def _search_passages(
        self, terms: Words, min_score: float
    ) -> dict[tuple[int, int], float]:
        match_indices, term_ids = search_vocabulary(self._index.terms, terms.hashes)
        doc_indices = terms.owners()[match_indices]
        strides = (match_indices - terms.bounds[doc_indices]) // TERMS_PER_CHUNK
        n_passages = np.maximum((np.diff(terms.bounds) - 1) // TERMS_PER_CHUNK, 1)
        passage_ids = (np.cumsum(n_passages) - n_passages)[doc_indices] + strides
        in_first_half = strides < n_passages[doc_indices]
        in_second_half = strides > 0
        passage_ids, chunk_ids, scores = self._index.search_terms(
            np.concatenate(
                [passage_ids[in_first_half], passage_ids[in_second_half] - 1]
            ),
            np.concatenate([term_ids[in_first_half], term_ids[in_second_half]]),
            min_score,
        )
        score_order = np.argsort(scores)
        doc_indices = np.repeat(np.arange(len(n_passages)), n_passages)[
            passage_ids[score_order]
        ]
        return dict(
            zip(
                zip(
                    doc_indices.tolist(),
                    self._item_of_piece[chunk_ids[score_order]].tolist(),
                ),
                scores[score_order],
            )
        )

    def _overlaps(
        self, item_idx: int, document: _DocumentNgrams, ngram_size: int
    ) -> list[float | None]:
        """Return the overlap of the item's question and of its answer with `document`, or None for an empty field."""
        words = self._words.of_text(item_idx)
        n_question_words = self._question_lengths[item_idx]
        joint_masks = np.split(document.covers(words, ngram_size), [n_question_words])
        separate_masks = (
            document.covers(part, ngram_size)
            for part in np.split(words, [n_question_words])
        )
        return [
            float((joint | separate).mean()) if len(joint) else None
            for joint, separate in zip(joint_masks, separate_masks)
        ]

    def verified(self, words: Words, rules: MatchRules) -> Iterator[tuple[int, tuple]]:
        """Yield (document index, match) for each candidate that satisfies `rules`."""
        documents = [
            _DocumentNgrams(words.of_text(doc_idx))
            for doc_idx in range(len(words.bounds) - 1)
        ]
        for (doc_idx, item_idx), score in self.retrieve(words, rules.min_score).items():
            question_overlap, answer_overlap = self._overlaps(
                item_idx, documents[doc_idx], rules.run_words
            )
            has_question = (
                answer_overlap if question_overlap is None else question_overlap
            ) >= rules.min_question_overlap
            has_answer = (
                answer_overlap is None or answer_overlap >= rules.min_answer_overlap
            )
            if (
                has_question
                and has_answer
                and len(self._words.of_text(item_idx)) >= rules.min_item_words
            ):
                yield doc_idx, (
                    self._item_ids[item_idx].as_py(),
                    score,
                    question_overlap,
                    answer_overlap,
                )

    def matches(self, texts: Sequence[str], rules: MatchRules) -> list[list[tuple]]:
        return _find_matches([self], texts, rules)

    def with_matches(
        self, docs_df: DataFrame, rules: MatchRules, text_col: str
    ) -> DataFrame:
        return apply_kernel(
            docs_df,
            lambda texts: [self.matches(texts, rules)],
            _MATCHES_SCHEMA,
            text_col,
        )


def _find_matches(
    indexes: Sequence[Benchmark], texts: Sequence[str], rules: MatchRules
) -> list[list[tuple]]:
    """Return each text's matches across all indexes, sorted field by field with nulls last."""
    words = tokenize_words(texts)
    matches_by_doc = [[] for _ in texts]
    for index in indexes:
        for doc_idx, match in index.verified(words, rules):
            matches_by_doc[doc_idx].append(match)
    return [
        sorted(matches, key=lambda match: [(value is None, value) for value in match])
        for matches in matches_by_doc
    ]


def _compute_item_term_stats(questions: Sequence[str], answers: Sequence[str]) -> list:
    """Return each item's chunk count, term occurrence count and terms, listing a term once per chunk that contains it."""
    chunk_ids, term_hashes, chunk_to_item = _split_into_chunks(
        *_tokenize_items(questions, answers)
    )
    posting_chunks, terms, _ = count_distinct_pairs(chunk_ids, term_hashes)
    order = np.argsort(posting_chunks)
    n_items = len(questions)
    term_lists = to_list_array(
        chunk_to_item[posting_chunks[order]], terms[order].view(np.int64), n_items
    )
    return [
        np.bincount(chunk_to_item, minlength=n_items),
        np.bincount(chunk_to_item[chunk_ids], minlength=n_items),
        term_lists,
    ]


class ShardedBenchmark:
    """A benchmark of any size, kept in shared storage. A shard exceeds `shard_bytes` by at most one item.

    Term statistics are computed in Spark across all items, so scores don't depend on shard boundaries. Shards
    are indexed one at a time. Each task tokenizes its texts once and searches every shard.
    """

    def __init__(self, items_df: DataFrame, shard_bytes: int = MAX_INDEX_BYTES) -> None:
        hashed_df = _deduplicate_items(items_df).withColumn(
            "draw", F.xxhash64("item_id", "question", "answer")
        )
        sharded_df = running(hashed_df, [], ["draw"], {"bytes": _item_bytes()})
        sharded_df = sharded_df.selectExpr(
            f"bytes_before div {shard_bytes:d} as shard",
            "item_id",
            "question",
            "answer",
        )
        schema = "n_pieces bigint, n_occurrences bigint, terms array<bigint>"
        self._items = working_table(
            apply_kernel(
                sharded_df, _compute_item_term_stats, schema, "question", "answer"
            )
        )

        shard_counts_df = (
            self._items.select("shard", F.explode("terms").alias("term"))
            .groupBy("shard", "term")
            .count()
        )
        global_counts_df = shard_counts_df.groupBy("term").agg(
            F.sum("count").alias("n_holders")
        )
        self._terms = working_table(
            shard_counts_df.drop("count")
            .join(global_counts_df, "term")
            .orderBy("shard")
        )

    def shards(self) -> Iterator[Benchmark]:
        agg_exprs = (
            F.sum("n_pieces"),
            F.sum("n_occurrences"),
            F.coalesce(F.max("shard"), F.lit(0)),
        )
        n_chunks, n_occurrences, last_shard = self._items.agg(*agg_exprs).first()
        for shard in range(last_shard + 1):
            in_shard = F.col("shard") == shard
            terms = self._terms.filter(in_shard).toArrow()
            doc_freqs = terms["n_holders"].to_numpy()[
                np.argsort(terms["term"].to_numpy().view(np.uint64))
            ]
            items = (
                self._items.filter(in_shard)
                .select("item_id", "question", "answer")
                .toArrow()
            )
            yield Benchmark(
                *items.to_pydict().values(),
                CollectionStats(n_chunks or 0, n_occurrences or 0, doc_freqs),
            )

    def with_matches(
        self, docs_df: DataFrame, rules: MatchRules, text_col: str
    ) -> DataFrame:
        shards = [
            distribute_mmap_model(docs_df.sparkSession, shard)
            for shard in self.shards()
        ]
        return apply_kernel(
            docs_df,
            lambda texts: [_find_matches(shards, texts, rules)],
            _MATCHES_SCHEMA,
            text_col,
        )


def index_benchmark(
    items_df: DataFrame, index_bytes: int = MAX_INDEX_BYTES
) -> Benchmark | ShardedBenchmark:
    """Index a DataFrame of `item_id`, `question` and `answer`, sharding it if it exceeds `index_bytes`.

    Duplicate rows are dropped, and null questions and answers are treated as empty strings.
    """
    try:
        return Benchmark.load(items_df, index_bytes)
    except OversizedBenchmarkError:
        return ShardedBenchmark(items_df, index_bytes)


def with_benchmark_matches(
    docs_df: DataFrame,
    benchmark: Benchmark | ShardedBenchmark,
    rules: MatchRules = MatchRules(),
    text_col: str = "text",
) -> DataFrame:
    """Add `matches`, the verified items sorted by ID, and `contaminated`, which is true if there is any match.

    Null or empty texts never match, and neither do items without words. An item without a question is
    matched on its answer.
    """
    return benchmark.with_matches(docs_df, rules, text_col).withColumn(
        "contaminated", F.size("matches") > 0
    )
