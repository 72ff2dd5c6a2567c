"""Minimum-cost repair of invalid role sequences, using dynamic programming over a turn automaton."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import NamedTuple

START = "start"

# The repair costs of a sequence of turns, indexed by [start state][end state].
CostMatrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class TurnRules:
    """Allowed role transitions, valid final roles, role aliases and edit costs.

    Merging appends a turn to the previous message. Merging it into another role's message also relabels it.
    """

    follows: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            START: ("user", "system"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )
    final: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(
        default_factory=lambda: {
            "human": "user",
            "bot": "assistant",
            "model": "assistant",
            "function": "tool",
        }
    )
    merge_cost: int = 1
    insert_cost: int = 2
    relabel_cost: int = 3


class Edit(NamedTuple):
    """The repair for one turn: its resulting role, the empty messages inserted before it, and whether it is merged."""

    cost: float
    role: str
    inserted: tuple[str, ...]
    merged: bool
    relabelled: bool


class Automaton:
    """A state machine whose state is the role of the last message. Ties are broken by state order in the rules."""

    def __init__(self, rules: TurnRules):
        self.rules = rules
        self.states = list(rules.follows)
        roles = [state for state in self.states if state != START]
        self._known = {role: role for role in roles} | dict(rules.aliases)
        # Use Floyd-Warshall to find the shortest sequence of intermediate roles between each pair of states.
        self._between = {
            (state, role): () for state in self.states for role in rules.follows[state]
        }
        for via, state, role in product(roles, self.states, roles):
            if (state, via) in self._between and (via, role) in self._between:
                path = (*self._between[state, via], via, *self._between[via, role])
                self._between[state, role] = min(
                    self._between.get((state, role), path), path, key=len
                )
        if not all(self._closings(state) for state in self.states):
            raise ValueError("the rules must let a conversation end from every role")
        self._edits = {
            pair: list(self._possible_edits(*pair))
            for pair in product(self.states, [*roles, None])
        }

    def repairs(
        self, roles: Sequence[str | None], start_state: str
    ) -> dict[str, tuple[float, list[Edit]]]:
        """Return the minimum cost and its edits for each end state reachable from ``start_state``."""
        costs, backpointers = {start_state: 0}, []
        for raw_role in roles:
            role, best = self._known.get((raw_role or "").strip().lower()), {}
            for state in filter(costs.__contains__, self.states):
                for edit in self._edits[state, role]:
                    if (
                        edit.role not in best
                        or costs[state] + edit.cost < best[edit.role][0]
                    ):
                        best[edit.role] = costs[state] + edit.cost, state, edit
            costs = {state: cost for state, (cost, _, _) in best.items()}
            backpointers.append(best)
        return {
            state: (cost, _backtrack_edits(backpointers, state))
            for state, cost in costs.items()
        }

    def transfer_costs(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the minimum cost of repairing ``roles`` for every pair of start and end states."""
        repairs = (self.repairs(roles, start_state) for start_state in self.states)
        return [
            [
                float(ends[state][0]) if state in ends else math.inf
                for state in self.states
            ]
            for ends in repairs
        ]

    def joined_costs(self, cost_matrices: Sequence[CostMatrix]) -> list[list[float]]:
        """Combine the :meth:`transfer_costs` of consecutive chunks into one cost matrix."""
        return [
            self._through(cost_matrices, start_state)[0] for start_state in self.states
        ]

    def boundary_states(
        self,
        cost_matrices: Sequence[CostMatrix],
        start_state: str,
        end_state: str | None,
    ) -> list[str]:
        """Return the chunk boundary states on the minimum-cost path from ``start_state`` to ``end_state``, inclusive.

        If ``end_state`` is None, the chunks are treated as the end of the conversation.
        """
        costs, backpointers = self._through(cost_matrices, start_state)
        path = [
            self.states.index(
                end_state or self.best_ending(dict(zip(self.states, costs)))
            )
        ]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return [self.states[index] for index in reversed(path)]

    def best_ending(self, costs: Mapping[str, float]) -> str:
        """Return the lowest-cost state, including the cost of the insertions needed to end the conversation."""
        reachable = filter(costs.__contains__, self.states)
        return min(
            reachable,
            key=lambda state: costs[state]
            + self.rules.insert_cost * len(self.closing(state)),
        )

    def closing(self, state: str) -> tuple[str, ...]:
        """Return the roles of the fewest empty messages needed to end a conversation from ``state``."""
        return min(self._closings(state), key=len)

    def _through(
        self, cost_matrices: Sequence[CostMatrix], start_state: str
    ) -> tuple[list[float], list[list[int]]]:
        indices = range(len(self.states))
        costs, backpointers = [
            0.0 if state == start_state else math.inf for state in self.states
        ], []
        for matrix in cost_matrices:
            best = [
                min((costs[src] + matrix[src][dst], src) for src in indices)
                for dst in indices
            ]
            costs, predecessors = map(list, zip(*best))
            backpointers.append(predecessors)
        return costs, backpointers

    def _closings(self, state: str) -> list[tuple[str, ...]]:
        paths = [
            (*self._between[state, role], role)
            for role in self.rules.final
            if (state, role) in self._between
        ]
        return [()] if state in self.rules.final else paths

    def _possible_edits(self, state: str, input_role: str | None) -> Iterator[Edit]:
        for role in self.states:
            relabel_cost = self.rules.relabel_cost * (role != input_role)
            if (inserted := self._between.get((state, role))) is not None:
                yield Edit(
                    relabel_cost + self.rules.insert_cost * len(inserted),
                    role,
                    inserted,
                    False,
                    role != input_role,
                )
            if role == state != START:
                yield Edit(
                    relabel_cost + self.rules.merge_cost,
                    role,
                    (),
                    True,
                    role != input_role,
                )


def _backtrack_edits(
    backpointers: Sequence[Mapping[str, tuple[float, str, Edit]]], state: str
) -> list[Edit]:
    edits = []
    for best in reversed(backpointers):
        _, state, edit = best[state]
        edits.append(edit)
    return edits[::-1]
