"""Render conversations as training text after repairing their role sequences at minimum edit cost.

The repair is exact for conversations of any length and never collects a long one into a single task. Long
conversations are split into *parts*. Their transfer matrices are combined with a tree reduction, the optimal
boundary states are propagated back down, and each boundary is moved forward to the start of a message. The
parts are then rendered independently, and concatenating them gives the same text as the unsplit conversation.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from latewatch.functions.basics import record
from latewatch.llm.joins import make_lookup_join
from latewatch.llm.role_repair import (
    ASSISTANT,
    CLOSING_ROLES,
    ROLE_NAMES,
    START,
    STATES,
    EditCosts,
    TurnAutomaton,
    min_plus_product,
    viterbi_path,
    role_number,
)
from latewatch.operators.frames import with_column_evaluated_once, explode_variants
from latewatch.operators.ordered import running
from latewatch.sources.scratch import materialize

_RENDERED_SCHEMA = """struct<
    text string, roles array<string>, answer_spans array<struct<start bigint, end bigint>>,
    n_turns int, n_merged int, n_relabelled int, n_inserted int, repair_cost double>"""
_MATRIX_TYPE = "array<array<double>>"

# Sentinel `exit` for a conversation's last part, which ends in whichever state minimizes the cost including closing.
_CLOSE = -1
_ROW_BATCH_SIZE = 256

# When sizing parts, a turn counts as one extra turn for every this many bytes of text.
_BYTES_PER_TURN = 4_096


@dataclass(frozen=True)
class ChatTemplate:
    """Message format, ChatML by default. `joint` is the separator between merged turns."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    control_tokens: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")

    def defuse(self, text: str) -> str:
        """Escape control tokens by inserting a space, so that a turn cannot inject extra messages."""
        for token in self.control_tokens:
            text = text.replace(token, f"{token[0]} {token[1:]}")
        return text


class _Transcript:
    """Accumulates the rendered text of one part."""

    def __init__(self, template: ChatTemplate) -> None:
        self._template = template
        self.pieces, self.length, self.roles = [], 0, []

    def write(self, text: str) -> tuple[int, int]:
        self.pieces.append(text)
        self.length += len(text)
        return self.length - len(text), self.length

    def begin(self, *roles: int) -> None:
        for role in roles:
            self.write(
                self._template.closing * bool(self.roles)
                + self._template.opening.format(role=ROLE_NAMES[role])
            )
            self.roles.append(ROLE_NAMES[role])


@dataclass(frozen=True)
class _ConversationRepairer:
    automaton: TurnAutomaton
    template: ChatTemplate

    def states(
        self, transfers: Sequence[np.ndarray], entry_state: int, exit_state: int
    ) -> list[int]:
        exit_costs = np.where(np.array(STATES) == exit_state, 0.0, np.inf)
        return viterbi_path(
            transfers,
            entry_state,
            self.automaton.closing_costs if exit_state == _CLOSE else exit_costs,
        )

    def n_leading_merges(
        self, role_names: Sequence[str | None], entry_state: int, exit_state: int
    ) -> int:
        """Count the leading turns of a part that merge into a message started in an earlier part."""
        roles = list(map(role_number, role_names))
        states = self.states(self.automaton.steps[roles], entry_state, exit_state)
        moves = (
            self.automaton.moves[role][state][target]
            for role, state, target in zip(roles, states, states[1:])
        )
        return next(
            (index for index, move in enumerate(moves) if not move.merges), len(roles)
        )

    def render(
        self, turns: Sequence[dict], states: Sequence[int], is_last_part: bool
    ) -> tuple:
        transcript = _Transcript(self.template)
        answer_spans = []
        roles = [role_number(turn["role"]) for turn in turns]
        moves = [
            self.automaton.moves[role][state][target]
            for role, state, target in zip(roles, states, states[1:])
        ]
        for turn, move, target in zip(turns, moves, states[1:]):
            if move.merges:
                transcript.write(self.template.joint)
            else:
                transcript.begin(*move.inserted, target)
            span = transcript.write(self.template.defuse(turn["text"] or ""))
            if target == ASSISTANT and turn["text"]:
                answer_spans.append(span)
        closing_roles = CLOSING_ROLES[states[-1]] if is_last_part else ()
        transcript.begin(*closing_roles)
        transcript.write(self.template.closing)
        return (
            "".join(transcript.pieces),
            transcript.roles,
            answer_spans,
            len(turns),
            sum(move.merges for move in moves),
            sum(role != target for role, target in zip(roles, states[1:])),
            sum(len(move.inserted) for move in moves) + len(closing_roles),
            sum(move.cost for move in moves)
            + is_last_part * self.automaton.closing_costs[states[-1]],
        )

    def part_renderer(self) -> Callable[..., tuple]:
        """Return a function that renders one part. Repairs are cached per task because few role sequences are common."""
        cached_states = lru_cache(1_024)(
            lambda roles, entry_state, exit_state: self.states(
                self.automaton.steps[[*roles]], entry_state, exit_state
            )
        )

        def render_part(
            turns: Sequence[dict], entry_state: int, exit_state: int
        ) -> tuple:
            states = cached_states(
                tuple(role_number(turn["role"]) for turn in turns),
                entry_state,
                exit_state,
            )
            return self.render(turns, states, exit_state == _CLOSE)

        return render_part


def _apply_per_part(
    func_factory: Callable[[], Callable], result_type: str, *input_cols: Column | str
) -> Column:
    """Apply a function to each row's nested `input_cols` in an Arrow UDF. `func_factory` creates it once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_to_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                rows = batch[start : start + _ROW_BATCH_SIZE].to_pylist()
                yield pa.array([func(*row.values()) for row in rows], arrow_type)

    return apply_to_parts(F.struct(*input_cols))


def _chain_transfer_matrices(transfers: Sequence[np.ndarray]) -> list[list[float]]:
    return min_plus_product(np.asarray(transfers)).tolist()


def _with_boundary_states(
    parts_df: DataFrame, repairer: _ConversationRepairer, fan_in: int
) -> DataFrame:
    """Compute the `entry` and `exit` state of each `conversation` and `part` from the `transfer` matrices."""
    if parts_df.where(F.col("part") > 0).isEmpty():
        return parts_df.select(
            "conversation",
            "part",
            F.lit(START).alias("entry"),
            F.lit(_CLOSE).alias("exit"),
        )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "transfer")))
    groups_df = parts_df.groupBy(
        "conversation", F.expr(f"part div {fan_in:d}").alias("group")
    )
    groups_df = groups_df.agg(
        sorted_parts["part"].alias("members"),
        sorted_parts["transfer"].alias("transfers"),
    )
    group_transfer = _apply_per_part(
        lambda: _chain_transfer_matrices, _MATRIX_TYPE, "transfers"
    )
    groups_df = materialize(
        groups_df.withColumnRenamed("group", "part").withColumn(
            "transfer", group_transfer
        )
    )

    boundaries_df = groups_df.join(
        _with_boundary_states(groups_df, repairer, fan_in), ["conversation", "part"]
    )
    optimal_path = _apply_per_part(
        lambda: repairer.states, "array<int>", "transfers", "entry", "exit"
    )
    boundaries_df = boundaries_df.withColumn("states", optimal_path)
    states = F.col("states")

    def get_boundaries(_: Column, index: Column) -> Column:
        exit_state = F.when(index == F.size("transfers") - 1, F.col("exit")).otherwise(
            states[index + 1]
        )
        return record(
            {
                "part": F.col("members")[index],
                "entry": states[index],
                "exit": exit_state,
            }
        )

    return boundaries_df.select(
        "conversation", F.inline(F.transform("transfers", get_boundaries))
    )


def _align_parts_to_messages(
    parts_df: DataFrame, repairer: _ConversationRepairer
) -> DataFrame:
    """Move turns that continue a message into the part where it started. Such turns don't change the state."""
    n_merges = _apply_per_part(
        lambda: repairer.n_leading_merges, "int", "turns.role", "entry", "exit"
    )
    n_leading = F.col("n_leading")
    n_turns = F.size("turns")
    leading_exit = F.when(n_leading < n_turns, F.col("entry")).otherwise(F.col("exit"))
    leading = {
        "begins": False,
        "turns": F.slice("turns", 1, n_leading),
        "exit": leading_exit,
    }
    rest = {
        "begins": True,
        "turns": F.slice("turns", n_leading + 1, n_turns),
        "exit": F.col("exit"),
    }
    segments_df = explode_variants(
        with_column_evaluated_once(parts_df, "n_leading", n_merges),
        ["conversation", "part", "entry"],
        [leading, rest],
    )
    part_key = F.when(F.col("begins"), F.struct("part", "entry"))
    segments_df = running(
        segments_df.where(n_turns > 0),
        ["conversation"],
        ["part", "begins"],
        latest={"open": part_key},
    )
    aligned_df = segments_df.groupBy(
        "conversation", F.coalesce(part_key, "open").alias("owner")
    ).agg(
        F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"),
        F.min("exit").alias("exit"),
    )
    return aligned_df.select("conversation", "owner.*", "turns", "exit")


def _turn_weight() -> Column:
    return 1 + F.floor(
        F.coalesce(F.octet_length("turn.text"), F.lit(0)) / _BYTES_PER_TURN
    )


def _split_long_conversations(
    turns_df: DataFrame, repairer: _ConversationRepairer, part_turns: int
) -> DataFrame:
    def compute_transfer(role_names: Sequence[str | None]) -> list[list[float]]:
        return _chain_transfer_matrices(
            repairer.automaton.steps[list(map(role_number, role_names))]
        )

    cumulative_df = running(
        turns_df.distinct(), ["conversation"], ["turn"], {"turns": _turn_weight()}
    )
    parts_df = cumulative_df.groupBy(
        "conversation", F.expr(f"turns_before div {part_turns:d}").alias("part")
    )
    parts_df = parts_df.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    parts_df = materialize(
        parts_df.withColumn(
            "transfer",
            _apply_per_part(lambda: compute_transfer, _MATRIX_TYPE, "turns.role"),
        )
    )
    boundaries_df = parts_df.drop("transfer").join(
        _with_boundary_states(parts_df, repairer, part_turns), ["conversation", "part"]
    )
    return _align_parts_to_messages(boundaries_df, repairer)


def format_conversations(
    conversations_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
    part_turns: int = 2_000,
) -> DataFrame:
    """Repair and render conversations from a DataFrame with `conv_id`, `turn`, `role` and `text` columns.

    Each output row has `conv_id`; `part`, ascending from 0; `text`; the `roles` of its messages; `answer_spans`, the
    code point ranges of actual assistant text, for loss masking; and the edit counts and cost. A conversation is
    split at message boundaries into roughly one row per `part_turns` turns, which does not affect its text.

    Turns are sorted by turn number (nulls last), then by role and text. Duplicate rows are dropped. Null text is
    treated as empty, null or unknown roles are inferred, and rows with a null ID form a single conversation.
    """
    if part_turns < 2:
        raise ValueError("a part has to hold at least two turns")
    repairer = _ConversationRepairer(TurnAutomaton(costs), template)
    turn = F.struct(
        F.col("turn").isNull().alias("is_unnumbered"), "turn", "role", "text"
    )
    turns_df = conversations_df.select(
        F.struct("conv_id").alias("conversation"), turn.alias("turn")
    )
    weights_df = turns_df.groupBy("conversation").agg(
        F.sum(_turn_weight()).alias("weight")
    )
    long_ids_df = materialize(
        weights_df.where(F.col("weight") > part_turns).drop("weight")
    )
    join_long_ids = make_lookup_join(long_ids_df)

    parts_df = join_long_ids(turns_df, ["conversation"], "left_anti").groupBy(
        "conversation"
    )
    parts_df = parts_df.agg(F.sort_array(F.collect_set("turn")).alias("turns"))
    parts_df = parts_df.withColumns(
        {"part": F.lit(0).cast("bigint"), "entry": F.lit(START), "exit": F.lit(_CLOSE)}
    )
    if not long_ids_df.isEmpty():
        long_turns_df = join_long_ids(turns_df, ["conversation"], "left_semi")
        parts_df = parts_df.unionByName(
            _split_long_conversations(long_turns_df, repairer, part_turns)
        )
    rendered_df = parts_df.withColumn(
        "rendered",
        _apply_per_part(
            repairer.part_renderer, _RENDERED_SCHEMA, "turns", "entry", "exit"
        ),
    )
    return rendered_df.select("conversation.conv_id", "part", "rendered.*")
