"""All credentials in this module are fake test data."""

import argparse
import inspect
import ipaddress
import random
import string
import time
import typing

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from latewatch.llm.learning import sigmoid
from latewatch.llm.secret_examples import generate_synthetic_findings
from latewatch.llm.secret_network import (
    CharacterNetwork,
    encode,
    platt_scaling,
    threshold_for_recall,
    context_windows,
)
from latewatch.llm.secret_patterns import CANDIDATE_KINDS, base_findings, candidates
from latewatch.llm.secret_scan import (
    fit_secret_detector,
    redact_secrets,
    train_detector,
    with_secret_findings,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.llm.gradients import assert_gradients_match

HEX = "0123456789abcdef01234567"


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(prose, range(40)))


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_secret_detector(generate_synthetic_findings(corpus))


@pytest.mark.parametrize(
    "text, spans",
    [
        ('😀 PassWord\' :  "abc.def"', [("assign", 16, 23)]),
        ("secret=abcde apikey=abcdef", [("assign", 20, 26)]),
        ("token:token:abcdefg", []),
        ("paſſword=abcdefg token\t=abcdefg", []),
        (f"api_key={HEX}", [("assign", 8, 32), ("hex", 8, 32)]),
        (
            f"{HEX[1:]} AKIA{'X' * 15} xAKIA{'7' * 24}",
            [("access", 45, 73), ("hex", 49, 73)],
        ),
    ],
)
def test_base_findings(text, spans):
    assert [span[:3] for span in base_findings(text)] == spans


def reference_base_findings(text):
    """Apply the three base rules character by character, without regular expressions."""

    def skip_chars(pos, characters, max_len=len(text)):
        return next(
            (
                end
                for end in range(pos, pos + max_len)
                if text[end : end + 1] not in set(characters)
            ),
            pos + max_len,
        )

    def match_assignment(pos):
        for keyword in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if (
                prefix := text[pos : pos + len(keyword)]
            ).isascii() and prefix.lower() == keyword:
                operator_pos = skip_chars(skip_chars(pos + len(keyword), "\"'", 1), " ")
                start = skip_chars(skip_chars(operator_pos + 1, " "), "\"'", 1)
                if text[operator_pos : operator_pos + 1] in (":", "="):
                    return start, skip_chars(
                        start, string.ascii_letters + string.digits + "+/_.=-"
                    )
        return pos, pos

    def match_access_key(pos):
        return pos, (
            skip_chars(pos + 4, string.ascii_uppercase + string.digits)
            if text.startswith("AKIA", pos)
            else pos
        )

    rules = {
        "assign": (match_assignment, 6),
        "access": (match_access_key, 20),
        "hex": (lambda pos: (pos, skip_chars(pos, HEX)), 24),
    }
    spans = []
    for rank, (kind, (matcher, min_len)) in enumerate(rules.items()):
        pos = 0
        while pos < len(text):
            start, end = matcher(pos)
            spans += [(start, rank, (kind, start, end))] * (end - start >= min_len)
            pos = end if end > start else pos + 1
    return [span for _, _, span in sorted(spans)]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"\"' :=\t!é",
                "toKen",
                "api_key=",
                "passwd: ",
                "AKIA",
                "X7" * 8,
                HEX[:12],
                "a.b",
            ]
        )
    )
)
def test_base_findings_match_reference(parts):
    text = "".join(parts)
    assert [span[:3] for span in base_findings(text)] == reference_base_findings(text)


def test_convolution_matches_sliding_window_loop():
    network, (window,) = CharacterNetwork(np.random.default_rng(0)), context_windows(
        prose(1, 9), "P@ss(w0rd)é", "after"
    )
    weights = network.weights
    embeddings = [
        weights["embedding"][min(ord(character), 127)] for character in window
    ]
    activations = [
        np.concatenate(embeddings[start : start + 5]) @ weights["filters"]
        for start in range(92)
    ]
    pooled = (
        np.concatenate(
            [
                np.max(activations[a:b], axis=0)
                for a, b in [(0, 16), (16, 30), (30, 78), (78, 92)]
            ]
        )
        - 1
    )
    margin = (
        np.tanh(pooled @ weights["hidden"] + weights["hidden_bias"]) @ weights["output"]
        + weights["output_bias"]
    )
    assert network.margins(encode([window])) == pytest.approx(margin, abs=1e-5)


def test_network_passes_gradient_check():
    network = CharacterNetwork(np.random.default_rng(0))
    labels = np.array([1, 0, 1])
    characters = encode(
        [
            context_windows(prose(seed, 9), prose(-seed, 3), "after")[0]
            for seed in (1, 2, 3)
        ]
    )
    assert_gradients_match(network, [characters], labels)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    assert platt_scaling(
        margins, rng.random(20_000) < sigmoid(0.5 * margins - 1)
    ) == pytest.approx([0.5, -1], abs=0.06)


def test_threshold_meets_target_recall():
    assert threshold_for_recall(np.arange(1, 100) / 100, 0.95) == 0.05
    assert threshold_for_recall(np.full(99, 0.9), 0.95) == 0.5
    assert threshold_for_recall(np.full(5, 0.9), 0.95) == 0


def test_recall_precision_and_calibration_on_held_out_findings(corpus, detector):
    rows = generate_synthetic_findings(corpus, 3_000, seed=7).collect()
    probabilities = detector.probabilities([row[1:4] for row in rows])
    labels = np.array([row.is_secret for row in rows])
    flagged = probabilities >= [detector.thresholds[row.kind] for row in rows]
    assert flagged[labels].mean() >= 0.95
    assert labels[flagged].mean() >= 0.95
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.01)


@pytest.mark.parametrize(
    "setting",
    [
        "password = {}",
        "pwd: {}",
        'DB_PASS="{}"',
        "db_pass =" + " " * 500 + "{}",
        "secret\t=\t{}",
        "ftp://joe:{}@host",
    ],
    ids=["spaced", "listed", "quoted", "padded", "tabbed", "address"],
)
def test_passwords_with_special_characters_are_fully_redacted(detector, setting):
    rng, n_fully_covered = random.Random(0), 0
    handpicked = [
        "P@ssw0rd!2024x",
        "Tr0ub4dor&3x",
        "(Winter,2019);",
        "c0rrect:h0rse[9]",
        "MyD0g<3Rex",
        "Summer@2025",
    ]
    passwords = handpicked + [
        "".join(rng.choices(string.printable[:94], k=rng.randint(10, 30)))
        for _ in range(300)
    ]
    for seed, password in enumerate(passwords):
        text = f"{prose(seed, 9)} {setting.format(password)} {prose(-seed, 9)}"
        covered = {
            pos
            for span in detector.findings([text])[0]
            for pos in range(span.start, span.end)
        }
        is_fully_covered = covered >= set(
            range(text.index(password), text.index(password) + len(password))
        )
        n_fully_covered += is_fully_covered
        assert is_fully_covered or password not in handpicked[:2]
    assert n_fully_covered >= 0.95 * len(passwords)


def test_recall_holds_for_long_secrets_with_only_a_key_like_prefix():
    def make_rows(seed):
        rng = random.Random(seed)
        prefixes = (
            (rng.randbytes(24).hex(), True) if i % 2 else (prose(i, 30)[:48], False)
            for i in range(800)
        )
        return [
            ("token", "", text + prose(rng.random(), 60), "", is_secret)
            for text, is_secret in prefixes
        ]

    fitted = train_detector(make_rows(1), min_recall=0.95, n_steps=60, seed=0)
    probabilities = fitted.probabilities([row[1:4] for row in make_rows(2) if row[4]])
    assert (probabilities >= fitted.thresholds["token"]).mean() >= 0.93


def test_network_detects_secrets_by_format_and_context(detector):
    secrets = {
        "{}": "ghp_" + "u8Kq2LmZ0xR4vT7bN1cY5wE9aS3dF6gH0jPo",
        "Bearer {}": "Zk3x9QpLm2Vb7TnR4sYw8HdA1cJe6GuF",
        "db_pass = '{}'": "9f3b7c1e5a2d",
        "mysql://admin:{}@db.example.org": "x7Gq2Lp9Zr4w",
    }
    non_secrets = [
        "commit = '9f3b7c1e5a2d'",
        "3f2b8c1e-7d4a-4e9b-a1c6-5f0d2e8b7a93",
        "https://docs.example.org/guide/install.html",
        "4291753818832374 and 192.168.100.200. jo.81@mail7.example.com",
        "AbstractFactoryBuilder at 2024-05-17T09:30:00Z",
    ]
    for template, secret in secrets.items():
        text = f"{prose(1, 9)} {template.format(secret)} {prose(2, 9)}"
        assert [
            text[span.start : span.end] for span in detector.findings([text])[0]
        ] == [secret]
    assert detector.findings(
        [f"{prose(1, 9)} {text} {prose(2, 9)}" for text in non_secrets]
    ) == [[]] * len(non_secrets)


def test_detects_secrets_in_source_code_with_few_false_positives(detector):
    sources = [
        inspect.getsource(module) for module in (argparse, inspect, ipaddress, typing)
    ]
    n_flagged = sum(
        span.kind in CANDIDATE_KINDS
        for spans in detector.findings(sources)
        for span in spans
    )
    assert n_flagged <= 0.006 * sum(len(candidates(source)) for source in sources)

    secrets = ["x7Gq2Lp9Zr4w", "Zk3x9QpLm2Vb7TnR4sYw8HdA1cJe6GuF"]
    code = "class StorageClientConfig:\n    db_pass = '{}'\n    signing_key = '{}'\n    retries = 3".format(
        *secrets
    )
    assert [
        code[span.start : span.end] for span in detector.findings([code])[0]
    ] == secrets


def test_redaction_only_modifies_secrets(spark, detector):
    long_text = prose(1, 20_000)
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS[:5],
            long_text,
            f'{long_text} token = "{HEX}" and AKIA{"Q7" * 8}',
        ],
    )
    docs = docs.withColumns(
        dict.fromkeys(["redacted", "row", "findings"], F.lit("clash"))
    )
    redacted = redact_secrets(docs.union(docs), detector)
    expected = [
        *EDGE_CASE_TEXTS[:5],
        long_text,
        f'{long_text} token = "[REDACTED]" and [REDACTED]',
    ]
    assert redacted.drop("text").collect() == docs.union(docs).drop("text").collect()
    assert collect_by_id(redacted, "text") == dict(enumerate(expected))
    assert collect_by_id(
        with_secret_findings(redacted, detector), "findings"
    ) == dict.fromkeys(range(7), [])


@pytest.mark.parametrize("part", ["=", "a=", ': "', "='\\", "://a:", ";a", "= \t"])
def test_candidate_search_is_not_quadratic_on_adversarial_input(part):
    start_time = time.process_time()
    candidates(part * 200_000)
    assert time.process_time() - start_time < 5


def test_very_long_candidate_is_reported_as_single_span(detector):
    text = "Zk3x9QpLm2Vb7TnR4sYw8HdA1cJe6GuF" * 8_000
    assert [span[:3] for span in detector.findings([text])[0]] == [
        ("token", 0, len(text))
    ]


def test_empty_corpus_has_no_findings_and_single_class_labels_are_rejected(
    spark, detector
):
    empty_df = documents(spark, [])
    assert with_secret_findings(empty_df, detector).collect() == []
    with pytest.raises(ValueError, match="both"):
        fit_secret_detector(
            generate_synthetic_findings(empty_df, 100).filter("is_secret")
        )
