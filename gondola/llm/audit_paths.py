"""Minimum-cost paths through a small automaton, with ties broken by the lexicographically smallest audit.

An audit is the sequence of symbols along a path. Audits are linked nodes that share common prefixes, so extending
one requires no copying. Each node stores its 2^k-th ancestors (binary lifting) and a rolling hash of its prefix,
so a tie is broken in logarithmic time by comparing the first symbol after the longest common prefix.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import cmp_to_key
from operator import is_
from typing import NamedTuple

HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class Transition(NamedTuple):
    """A weighted edge from state ``entry`` to state ``exit``.

    A step has at most one transition per pair of states, and its transitions from one state have distinct symbols.
    """

    entry: int
    exit: int
    cost: int
    symbol: int


Step = Sequence[Transition]


class Audit:
    """A path stored as its last transition and a link to its parent path. ``Audit()`` is the empty path."""

    __slots__ = ("ancestors", "cost", "hash", "move")

    def __init__(
        self, parent: "Audit | None" = None, transition: Transition | None = None
    ):
        self.move = transition
        self.cost = 0
        self.hash = 0
        self.ancestors = []
        if parent:
            self.cost = parent.cost + transition.cost
            self.hash = (parent.hash * HASH_BASE + transition.symbol + 1) % HASH_MODULUS
            self.ancestors = ancestors = [parent]
            while len(ancestors[-1].ancestors) >= len(ancestors):
                ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])

    def _fork(
        self, other: "Audit", are_equal: Callable[["Audit", "Audit"], bool]
    ) -> tuple["Audit", "Audit"]:
        """Return the first node of each path after their longest common prefix."""
        node = self
        for level in reversed(range(len(node.ancestors))):
            if level < len(node.ancestors) and not are_equal(
                node.ancestors[level], other.ancestors[level]
            ):
                node = node.ancestors[level]
                other = other.ancestors[level]
        return node, other

    def precedes(self, other: "Audit") -> bool:
        """Return whether this audit sorts before another with the same length and root.

        Equal prefixes share a node, so an identity check verifies the hash-based search. On a hash collision,
        the search falls back to comparing nodes by identity.
        """
        left, right = self._fork(other, lambda a, b: a.hash == b.hash)
        if left.ancestors[0] is not right.ancestors[0]:
            left, right = left._fork(right, is_)
        return left.move.symbol < right.move.symbol

    def moves(self) -> list[Transition]:
        """Return the path's transitions from first to last."""
        transitions, node = [], self
        while node.move:
            transitions.append(node.move)
            node = node.ancestors[0]
        return transitions[::-1]


def find_best_audits(steps: Iterable[Step], start_state: int) -> dict[int, Audit]:
    """Return the minimum-cost audit for each end state reachable from ``start_state``, breaking ties by sort order."""
    frontier = {start_state: Audit()}
    for step in steps:
        best_by_state = {}
        for transition in step:
            if parent := frontier.get(transition.entry):
                cost = parent.cost + transition.cost
                best = best_by_state.get(transition.exit)
                if (
                    not best
                    or cost < best[0]
                    or (cost == best[0] and parent.precedes(best[1]))
                ):
                    best_by_state[transition.exit] = cost, parent, transition
        frontier = {
            state: Audit(parent, transition)
            for state, (_, parent, transition) in best_by_state.items()
        }
    return frontier


def compose_steps(steps: Sequence[Step]) -> list[Transition]:
    """Collapse steps into one whose transitions are the best paths. Their symbols preserve the audits' sort order."""
    sort_key = cmp_to_key(lambda left, right: -1 if left.precedes(right) else 1)
    return [
        Transition(start_state, audit.move.exit, audit.cost, rank)
        for start_state in sorted({transition.entry for transition in steps[0]})
        for rank, audit in enumerate(
            sorted(find_best_audits(steps, start_state).values(), key=sort_key)
        )
    ]
