"""Find the minimum-cost edits that turn a sequence of roles into a valid conversation.

The automaton's state is the role of the last message. Each turn is one *transition* between states,
which may insert empty messages before the turn, relabel its role, or merge it into the previous message.
Dynamic programming finds the minimum-cost path between any two states. Those costs form a
*transfer matrix*, and the matrices of consecutive conversation segments can be composed in the same way.

Ties are broken by comparing state sequences lexicographically from the end. To support this, a transfer matrix
has a second block of rows that ranks each entry state's path among the paths to the same exit state. This makes
the repair independent of how the conversation is split into segments.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
UNKNOWN = START
ROLE_NAMES = (None, "system", "user", "assistant")

# An optional system message comes first. Then user and assistant alternate, ending with the assistant.
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
CLOSING_ROLES = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}

# Role names used by common chat datasets.
ROLE_ALIASES = {
    "system": SYSTEM,
    "developer": SYSTEM,
    "user": USER,
    "human": USER,
    "prompter": USER,
    "assistant": ASSISTANT,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}


def role_number(name: str | None) -> int:
    return ROLE_ALIASES.get((name or "").strip().lower(), UNKNOWN)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. `name` is the cost of assigning a role to a turn whose role is unknown.

    By default, one relabel is cheaper than two merges, and one merge is cheaper than an insertion.
    """

    merge: float = 2.0
    relabel: float = 3.5
    insert: float = 3.0
    name: float = 1.0


class Transition(NamedTuple):
    cost: float
    inserted: tuple[int, ...] = ()
    merges: bool = False


def _candidate_transitions(
    state: int, role: int, target: int, costs: EditCosts
) -> list[Transition]:
    """List the transitions from `state` to `target` for a turn with `role`. Turns are never relabelled as system."""
    if target == START or target == SYSTEM != role:
        return []
    role_cost = (
        0.0 if role == target else costs.name if role == UNKNOWN else costs.relabel
    )
    direct = [Transition(role_cost)] * (target in VALID_TRANSITIONS[state]) + [
        Transition(role_cost + costs.merge, merges=True)
    ] * (target == state)
    return direct + [
        Transition(role_cost + costs.insert, (inserted_role,))
        for inserted_role in VALID_TRANSITIONS[state]
        if target in VALID_TRANSITIONS[inserted_role]
    ]


class TurnAutomaton:
    """Precomputed transition tables for role repair.

    `moves[role][state][target]` is the minimum-cost transition, and `steps[role]` is the transfer matrix for one turn.
    """

    def __init__(self, costs: EditCosts) -> None:
        self.moves = [
            [
                [
                    min(
                        _candidate_transitions(state, role, target, costs),
                        default=Transition(np.inf),
                    )
                    for target in STATES
                ]
                for state in STATES
            ]
            for role in STATES
        ]
        transition_costs = _quantize_costs(
            [
                [[transition.cost for transition in row] for row in matrix]
                for matrix in self.moves
            ]
        )
        self.steps = np.concatenate(
            [transition_costs, np.indices(transition_costs.shape)[1]], axis=1
        )
        self.closing_costs = _quantize_costs(
            [len(CLOSING_ROLES[state]) * costs.insert for state in STATES]
        )


def _quantize_costs(costs: Sequence) -> np.ndarray:
    """Round costs to multiples of 2**-20 so that floating-point sums don't depend on summation order."""
    return np.round(np.array(costs) * 2**20) / 2**20


def _viterbi_step(
    costs: np.ndarray, transfer: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `transfer` to the per-state `costs` and return each state's minimum cost and backpointer."""
    step_costs, ranks = np.split(np.asarray(transfer), 2)
    total_costs = costs[..., None] + step_costs
    min_costs = total_costs.min(axis=-2)
    return min_costs, np.where(
        total_costs == min_costs[..., None, :], ranks, np.inf
    ).argmin(axis=-2)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    (costs, first_ranks), (_, second_ranks) = np.split(first, 2), np.split(second, 2)
    costs, mid_states = _viterbi_step(costs, second)
    sort_keys = len(STATES) * np.take_along_axis(
        second_ranks, mid_states, 0
    ) + np.take_along_axis(first_ranks, mid_states, 1)
    return np.concatenate([costs, sort_keys.argsort(axis=0).argsort(axis=0)])


def min_plus_product(transfers: Sequence[np.ndarray]) -> np.ndarray:
    """Compose consecutive transfer matrices by taking their min-plus product."""
    return reduce(_joined, transfers)


def viterbi_path(
    transfers: Sequence[np.ndarray], entry_state: int, exit_costs: np.ndarray
) -> list[int]:
    """Return the minimum-cost path from `entry_state`: the state before each transfer, then the final state."""
    costs = np.where(np.array(STATES) == entry_state, 0.0, np.inf)
    backpointers = []
    for transfer in transfers:
        costs, prev_states = _viterbi_step(costs, transfer)
        backpointers.append(prev_states)
    states = [int((costs + exit_costs).argmin())]
    for prev_states in reversed(backpointers):
        states.append(int(prev_states[states[-1]]))
    return states[::-1]
