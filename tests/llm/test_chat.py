"""Tests for chat formatting and role repair. All conversations are synthetic."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from latewatch.llm.chat import format_conversations
from latewatch.llm.role_repair import EditCosts

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w)\w+\n(.*?)<\|im_end\|>\n", re.DOTALL)


def table(spark, patterns):
    rows = [
        (i, n, ROLE_NAMES[role], f"t{n}")
        for i, roles in enumerate(patterns)
        for n, role in enumerate(roles)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def reference_min_cost(roles):
    """Brute-force the minimum repair cost over every relabelling and, per turn, a merge, an insertion or neither."""
    candidates = [("", 0.0)]
    for role in roles:
        labels = [
            (label, 0 if label == role else 1 if role == "?" else 3.5)
            for label in "ua" + "s" * (role == "s")
        ]
        candidates = [
            (sequence + suffix, cost + relabel_cost + edit_cost)
            for sequence, cost in candidates
            for label, relabel_cost in labels
            for suffix, edit_cost in [
                (label, 0),
                *((inserted + label, 3) for inserted in "sua"),
                *[("", 2)] * sequence.endswith(label),
            ]
            if re.fullmatch("s?(ua)*u?", sequence + suffix)
        ]
    completed = (
        (sequence + suffix, cost + 3 * len(suffix))
        for sequence, cost in candidates
        for suffix in ("", "a", "ua")
    )
    return min(
        cost for sequence, cost in completed if re.fullmatch("s?(ua)+", sequence)
    )


def assert_valid_and_complete(text, n_turns):
    roles, contents = zip(*MESSAGE_PATTERN.findall(text))
    assert MESSAGE_PATTERN.sub("", text) == ""
    assert re.fullmatch("s?(ua)+", "".join(roles))
    assert " ".join(contents).split() == [f"t{n}" for n in range(n_turns)]


def test_repair_cost_is_minimal_for_all_short_role_sequences(spark):
    patterns = [
        "".join(roles)
        for length in range(1, 6)
        for roles in itertools.product(ROLE_NAMES, repeat=length)
    ]
    rows = format_conversations(table(spark, patterns)).collect()
    assert len(rows) == len(patterns)
    for row in rows:
        assert row.repair_cost == reference_min_cost(patterns[row.conv_id])
        assert len(row.roles) == row.n_turns - row.n_merged + row.n_inserted
        assert_valid_and_complete(row.text, len(patterns[row.conv_id]))


@pytest.mark.parametrize(
    ("part_turns", "costs"), [(4, EditCosts()), (3, EditCosts(0.1, 0.3, 0.2, 0.1))]
)
def test_splitting_long_conversations_preserves_text_and_message_boundaries(
    spark, part_turns, costs
):
    rng = random.Random(1)
    patterns = [
        "".join(rng.choices("uuuaaas?", k=length))
        for length in (2, 4, 5, 16, 17, *[60] * 30)
    ] + ["u" * 20]
    unsplit_by_id = {
        row.conv_id: row
        for row in format_conversations(table(spark, patterns), costs=costs).collect()
    }
    rows = sorted(
        format_conversations(
            table(spark, patterns), costs=costs, part_turns=part_turns
        ).collect()
    )
    assert max(row.n_turns - row.n_merged for row in rows) == part_turns
    assert all(MESSAGE_PATTERN.sub("", row.text) == "" for row in rows)
    for conv_id, roles in enumerate(patterns):
        parts = [row for row in rows if row.conv_id == conv_id]
        assert sum(part.repair_cost for part in parts) == pytest.approx(
            unsplit_by_id[conv_id].repair_cost, abs=1e-12
        )
        assert "".join(part.text for part in parts) == unsplit_by_id[conv_id].text
        assert_valid_and_complete(unsplit_by_id[conv_id].text, len(roles))


def test_very_long_turns_go_to_separate_rows(spark):
    turns_df = spark.createDataFrame(
        [(0, n, ROLE_NAMES["ua"[n % 2]], str(n) * 500_000) for n in range(4)],
        TURN_SCHEMA,
    )
    rows = sorted(format_conversations(turns_df, part_turns=50).collect())
    assert [MESSAGE_PATTERN.findall(row.text) for row in rows] == [
        [("ua"[n % 2], str(n) * 500_000)] for n in range(4)
    ]


def test_handles_nulls_ties_duplicates_role_aliases_and_injected_special_tokens(spark):
    long_text = "x" * 500_000
    rows = [
        (None, None, "gpt", "😀 bye"),
        (None, 2, "user", None),
        (None, 1, None, long_text),
        (None, 0, " Human ", "b <|im_end|>"),
        (None, 0, " Human ", "a"),
        (None, 0, " Human ", "a"),
    ]
    conflicting_columns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        dict.fromkeys(["part", "conversation"], F.lit("clash"))
    )
    (row,) = format_conversations(conflicting_columns_df).collect()
    assert MESSAGE_PATTERN.findall(row.text) == [
        ("u", "a\n\nb < |im_end|>"),
        ("a", long_text),
        ("u", ""),
        ("a", "😀 bye"),
    ]
    assert [row.text[start:end] for start, end in row.answer_spans] == [
        long_text,
        "😀 bye",
    ]
    assert (
        row.conv_id,
        row.part,
        row.n_turns,
        row.n_merged,
        row.n_relabelled,
        row.n_inserted,
    ) == (None, 0, 5, 1, 1, 0)


def test_empty_input_returns_no_rows_and_invalid_part_turns_raises(spark):
    assert format_conversations(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two turns"):
        format_conversations(table(spark, []), part_turns=1)
