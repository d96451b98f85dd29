"""The insults and their obfuscated variants in this module are synthetic test data."""

import itertools
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewatch.llm import deobfuscation as channel
from latewatch.llm.text import code_points
from latewatch.llm.toxicity import fit_toxicity_model, with_toxicity_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose

LABEL_SCHEMA = "doc_id bigint, label int"
INSULTS = ("idiot", "stupid", "loser", "fool")
BENIGN_TEXT = (
    "hello, you will see a good little book in the 1990s for $5! it's well-known."
)


def example(number):
    rng = random.Random(number)
    words = f"{prose(number, 30 + number % 90)} {BENIGN_TEXT}".split()
    for _ in range(2 * (number % 5 == 0)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice([*INSULTS, "zorg" + rng.choice(["ed", "ing", "er", "ish"])]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(400)], LABEL_SCHEMA
    )
    return fit_toxicity_model(documents(spark, map(example, range(400))), labels)


def test_character_model_uses_full_corpus_and_probabilities_sum_to_one(model):
    counts = np.zeros(channel.N_GRAMS, np.int64)
    channel.count_ngrams([example(number) for number in range(400)], counts)
    assert np.array_equal(model.characters.costs, channel.compute_ngram_costs(counts))
    assert np.exp(-model.characters.costs.reshape(-1, channel.N_SYMBOLS)[1:]).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize(
    "disguised, restored",
    [
        ("you 1d10t", "you idiot"),
        ("$tup1d 1o$er!", "stupid loser!"),
        ("you s t u p i d book", "you stupid book"),
        ("I.D.I.O.T", "idiot"),
        ("stuuuuuupiiid foooool", "stupid fool"),
        ("l 0 s 3 r", "loser"),
        ("stu.pid id\u200biot", "stupid idiot"),
        ("you i  d  i  o  t", "you idiot"),
        ("s - t - u - p - 1 - d,  l o  s   e    r", "stupid,  loser"),
        ("y o u  f o o l", "you  fool"),
        (BENIGN_TEXT, BENIGN_TEXT),
        ("call 555 0100000", "call 555 0100000"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, disguised, restored):
    assert model.characters.restore(["", disguised, "x"]).texts() == ["", restored, "x"]


def path_cost(model, codes, arcs):
    output_codes = dict(enumerate(codes.tolist())) | {
        pos: code for pos, code, _ in arcs
    }
    counts = np.zeros(channel.N_GRAMS, np.int8)
    channel.count_ngrams(
        [
            "".join(
                chr(code)
                for code in output_codes.values()
                if code != channel.EPSILON_CODE
            )[:-1]
        ],
        counts,
    )
    ngram_ids = np.flatnonzero(counts.view(bool))
    return float(
        counts[ngram_ids] @ model.characters.costs[ngram_ids].astype(float)
    ) + sum(cost for _, _, cost in arcs)


@settings(deadline=None, max_examples=150)
@given(st.text("idlo1$ .", max_size=9))
def test_viterbi_finds_minimum_cost_path(model, text):
    codes = code_points(text + "\n")
    lattice = channel.build_lattice(codes)
    arcs = list(
        zip(lattice.places.tolist(), lattice.codes.tolist(), lattice.costs.tolist())
    )
    arcs_by_position = [
        list(group) for _, group in itertools.groupby(arcs, lambda arc: arc[0])
    ]
    decoded = channel.decode_best_path(codes, lattice, model.characters.costs)
    decoded_cost = path_cost(
        model, codes, [arc for arc in arcs if decoded[arc[0]] == arc[1]]
    )
    assert decoded_cost == pytest.approx(
        min(
            path_cost(model, codes, path)
            for path in itertools.product(*arcs_by_position)
        )
    )


@settings(deadline=None, max_examples=150)
@given(st.text("aidlo1!|$ .", max_size=300))
def test_individual_and_batched_segment_decoding_match(model, text):
    restored = []
    for length_threshold in (0, 1_000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(channel, "_LONG_STRETCH", length_threshold)
            patch.setattr(channel, "_CHARACTERS_AT_ONCE", 16)
            restored.append(model.characters.restore([text]).texts())
    assert restored[0] == restored[1]


def test_large_ambiguous_text_is_fully_decoded_in_bounded_memory(model):
    tracemalloc.start()
    (short,) = model.characters.restore(["1d10t" * 20_000]).texts()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 150 * len(short)
    (restored,) = model.characters.restore(["1d10t" * 400_000]).texts()
    assert (
        restored == short[:50] + short[50:55] * 380_000 + short[50:]
        and "1" not in restored
    )


def test_classifies_unseen_documents(spark, model):
    scores = collect_by_id(
        with_toxicity_scores(
            documents(spark, map(example, range(1_000, 1_300))), model
        ),
        "score",
    )
    assert (
        np.mean([(score >= 0.5) == (i % 5 == 0) for i, score in scores.items()]) >= 0.98
    )


def test_detects_toxicity_in_obfuscated_inflected_and_long_text(model):
    texts = [
        "you $tup1d i d i o t",
        "l000ser, f00l",
        "zorgiest zorgful idiot",
        f"{prose(1, 20_000)} stupid idiot fool",
    ]
    assert (model.scores(texts) > 0.5).all()
    assert model.scores([prose(1, 20_000)]) < 0.1


def test_insult_that_only_cooccurs_in_training_is_detected_alone(spark):
    insults = {0: "idiot idiot", 4: "idiot idiot", 8: "idiot idiot nitwit"}
    docs = documents(
        spark, [f"{prose(i, 60)} {insults.get(i % 12, '')}" for i in range(240)]
    )
    fitted = fit_toxicity_model(
        docs,
        spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], LABEL_SCHEMA),
    )
    assert (
        fitted.scores([f"{prose(500, 60)} nitwit nitwit", prose(500, 60)]) >= 0.5
    ).tolist() == [True, False]


def test_handles_edge_case_and_duplicate_rows(spark, model):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        dict.fromkeys(["score", "restored"], F.lit("clash"))
    )
    rows = (
        with_toxicity_scores(docs.union(docs), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score < 0.5 for row in rows)
    restored = collect_by_id(
        channel.with_deobfuscated_text(docs, model.characters), "restored"
    )
    assert [restored[doc_id] for doc_id in range(4)] == ["", *EDGE_CASE_TEXTS[1:4]]


def test_model_fitted_on_empty_corpus_flags_nothing(spark):
    empty_df = documents(spark, [])
    empty_model = fit_toxicity_model(empty_df, spark.createDataFrame([], LABEL_SCHEMA))
    assert empty_model.scores(["1d10t", ""]) == pytest.approx(1 / 3)
    assert with_toxicity_scores(empty_df, empty_model).collect() == []
