import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latewatch.llm.arrays import mix64
from latewatch.llm.bm25 import Bm25Index
from latewatch.llm.decontamination import (
    Benchmark,
    MatchRules,
    ShardedBenchmark,
    to_completion_items,
    index_benchmark,
    with_benchmark_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    plain_words,
    prose,
)

ITEM_SCHEMA = "item_id bigint, question string, answer string"


def reference_bm25(entries, query):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def score(entry, terms):
        term_freqs = Counter(entry)
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idfs = {
            term: math.log(
                1 + (len(entries) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in terms
        }
        return sum(
            idf * term_freqs[term] * 2.2 / (term_freqs[term] + length_norm)
            for term, idf in idfs.items()
        )

    return [score(entry, query) / score(entry, entry) for entry in entries]


def flat(term_lists):
    return np.repeat(np.arange(len(term_lists)), list(map(len, term_lists))), mix64(
        np.concatenate(term_lists).astype(np.uint64)
    )


@pytest.mark.parametrize("block_size", [1, 4, 1_000])
@pytest.mark.parametrize("threshold", [0.051, 0.403, 0.907])
def test_wand_retrieves_exactly_the_entries_above_the_threshold(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [(rng.zipf(1.3, rng.integers(1, 20)) % 500).tolist() for _ in range(120)]
    queries = [
        (rng.zipf(1.3, rng.integers(1, 80)) % 600).tolist() + entries[i][i % 3 :]
        for i in range(40)
    ]
    hits = zip(
        *Bm25Index.build(*flat(entries), len(entries), block_size).search(
            *flat(queries), threshold
        )
    )
    scores = {
        (i, j): score
        for i, query in enumerate(queries)
        for j, score in enumerate(reference_bm25(entries, query))
    }
    expected = {pair: score for pair, score in scores.items() if score >= threshold}
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected, abs=1e-5
    )


def test_item_matches_at_any_document_offset():
    for n_words in (5, 64, 65, 300):
        words = prose(n_words, n_words).split()
        benchmark = Benchmark([7], [" ".join(words[:-2])], [" ".join(words[-2:])])
        texts = [
            " ".join([prose(-start, start), *words, prose(1, start % 3 * 70)])
            for start in range(135)
        ]
        assert benchmark.matches(texts, MatchRules(min_score=0.99)) == [
            [(7, 1.0, 1.0, 1.0)]
        ] * len(texts)


@pytest.mark.parametrize("n_answer_words", [0, 45, 5_000])
def test_question_matches_regardless_of_missing_answer_length(n_answer_words):
    benchmark = Benchmark(
        [1, 2],
        [prose(1, 15), "translate this"],
        [prose(2, n_answer_words), prose(3, 30)],
    )
    (matches,) = benchmark.matches(
        [f"{prose(4)} {prose(1, 15)} translate this {prose(5)}"], MatchRules()
    )
    assert [match[:3] for match in matches] == [(1, 1.0, 1.0)]


def test_single_word_item_matches_unless_below_min_item_words():
    benchmark = Benchmark([1, 2, 3], ["Quixotry", "", "two words"], ["", "zyzzyva", ""])
    texts = [
        f"{prose(1, 300)} QUIXOTRY, {prose(2)}",
        "zyzzyva",
        "quixotrys in two words",
    ]
    for rules, item_ids in [
        (MatchRules(), [[1], [2], [3]]),
        (MatchRules(min_item_words=2), [[], [], [3]]),
    ]:
        assert [
            [match[0] for match in matches]
            for matches in benchmark.matches(texts, rules)
        ] == item_ids


def test_matches_equal_brute_force_verification():
    def ngram_overlap(question, text):
        words = plain_words(question)
        padded = f" {' '.join(plain_words(text))} "
        starts = [
            i
            for i in range(len(words) - 3)
            if f" {' '.join(words[i : i + 4])} " in padded
        ]
        return len({i + offset for i in starts for offset in range(4)}) / len(words)

    rng = random.Random(0)
    questions = [prose(seed, 6 + 3 * seed) for seed in range(40)]
    perturbed = (
        " ".join(rng.choices([word, "x"], [6, 1])[0] for word in question.split())
        for question in questions * 5
    )
    texts = [
        f"{prose(-i, i)} {leak} {prose(1_000 + i)}"
        for i, leak in enumerate(perturbed, 100)
    ]
    expected = [
        [
            i
            for i, question in enumerate(questions)
            if ngram_overlap(question, text) >= 0.6
        ]
        for text in texts
    ]
    benchmark = Benchmark(
        range(40), questions, [prose(2_000 + seed, 10 * seed) for seed in range(40)]
    )
    assert 50 < sum(map(len, expected)) < 190
    assert [
        [match[0] for match in matches]
        for matches in benchmark.matches(texts, MatchRules())
    ] == expected


def test_questions_and_answers_are_verified_separately(spark):
    question = prose(1, 30)
    answer = prose(2, 8)
    other_text = prose(3, 20)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, other_text, None),
        (None, None, other_text),
        (4, None, "..."),
    ]
    benchmark = Benchmark.load(spark.createDataFrame(items, ITEM_SCHEMA))
    words = question.split()
    texts = [
        f"{prose(5, 20_000)} {question} {answer}",
        f"{question.upper().replace(' ', ' -- ')}\nAnswer: {answer}",
        f"{question} {prose(6)}",
        " ".join([*words[:14], "changed", *words[15:], answer]),
        other_text,
        " and ".join(
            f"{word} {next_word}" for word, next_word in zip(words, words[1:])
        ),
        f"{' '.join(words[:6])} {prose(7)} {answer}",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["matches", "contaminated"], F.lit("clash"))
    )
    matches = collect_by_id(
        with_benchmark_matches(docs, benchmark).filter("contaminated"), "matches"
    )
    assert {
        i: [(m.item_id, m.question_overlap, m.answer_overlap) for m in matches[i]]
        for i in matches
    } == {
        0: [(1, 1, 1)],
        1: [(1, 1, 1)],
        2: [(1, 1, 0)],
        3: [(1, 29 / 30, 1)],
        4: [(2, 1, None), (None, None, 1)],
    }
    strict_df = with_benchmark_matches(
        docs.union(docs), benchmark, MatchRules(min_answer_overlap=0.5)
    )
    assert sorted(row.doc_id for row in strict_df.filter("contaminated").collect()) == [
        0,
        0,
        1,
        1,
        3,
        3,
        4,
        4,
    ]


def test_sharded_benchmark_gives_same_matches_and_scores_as_single_index(spark):
    rows = [
        (i, f"{prose('shared', 12)} {prose(i, 10 + 15 * i)}", prose(-i - 1, 6))
        for i in range(12)
    ]
    items = spark.createDataFrame(
        [*rows, rows[0], (None, *rows[1][1:]), (20, None, None)], ITEM_SCHEMA
    )
    leaks = [f"{prose(99, 40)} {question} {answer}" for _, question, answer in rows]
    docs = documents(
        spark,
        [
            *leaks,
            " ".join(leaks),
            *(leak[:-70] for leak in leaks),
            prose(98),
            *EDGE_CASE_TEXTS,
        ],
    )
    docs = (
        docs.union(docs)
        .coalesce(2)
        .withColumns(dict.fromkeys(["matches", "digest", "row"], F.lit("clash")))
    )

    def collect_matches(benchmark):
        matched_df = with_benchmark_matches(docs, benchmark).select(
            "doc_id", "digest", "row", "contaminated", "matches"
        )
        rounded = F.transform(
            "matches",
            lambda match: match.withField("score", F.round(match["score"], 5)),
        )
        return sorted(
            matched_df.withColumn("matches", rounded).collect(),
            key=lambda row: row.doc_id,
        )

    sharded = index_benchmark(items, index_bytes=2_500)
    expected = collect_matches(Benchmark.load(items))
    assert 3 <= len(list(sharded.shards())) <= 4
    assert any(match.score < 0.9 for row in expected for match in row.matches)
    assert [match.item_id for match in expected[2 * len(leaks)].matches] == [
        *range(12),
        None,
    ]
    assert collect_matches(sharded) == expected
    plan = (
        with_benchmark_matches(documents(spark, leaks), sharded)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("Scan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


def test_sharded_benchmark_handles_empty_tables(spark):
    empty_benchmark = ShardedBenchmark(spark.createDataFrame([], ITEM_SCHEMA))
    assert collect_by_id(
        with_benchmark_matches(documents(spark, [prose(0), None]), empty_benchmark),
        "matches",
    ) == {0: [], 1: []}
    assert with_benchmark_matches(documents(spark, []), empty_benchmark).collect() == []


def test_passages_are_split_into_completion_items(spark):
    passages = spark.createDataFrame(
        [(1, "a b\nc d e f g  h"), (2, "a"), (3, None)], "item_id bigint, text string"
    )
    assert to_completion_items(passages).collect() == [
        (1, "a b c d e f", "g h"),
        (2, "a", ""),
        (3, "", ""),
    ]


def test_single_index_handles_empty_tables_and_rejects_oversized_benchmark(spark):
    empty_benchmark = Benchmark.load(spark.createDataFrame([], ITEM_SCHEMA))
    assert collect_by_id(
        with_benchmark_matches(documents(spark, [prose(0), None]), empty_benchmark),
        "matches",
    ) == {0: [], 1: []}
    assert with_benchmark_matches(documents(spark, []), empty_benchmark).collect() == []
    with pytest.raises(ValueError, match="at most 10"):
        Benchmark.load(
            spark.createDataFrame([(1, "a long question", "")], ITEM_SCHEMA),
            most_bytes=10,
        )
