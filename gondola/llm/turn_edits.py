"""Edit operations for repairing a conversation, and the state machine that defines a valid role order.

A valid conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Roles are identified by their first letter.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from gondola.llm.audit_paths import Transition, Step

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
DELETE, INSERT, KEEP, REROLE = "DIKR"

EDIT_COSTS = {KEEP: 0, REROLE: 2, INSERT: 2, DELETE: 3}
# Extra cost of a truncated turn, unless it is deleted.
TRUNCATION_COST = 1

# States track the role of the previous turn.
NOBODY, SYSTEM, USER, ASSISTANT, ENDED = range(5)

_STATE_TRANSITIONS = {
    NOBODY: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
LEGAL_PAIRS = ("su", "ua", "au")

# Each script is up to two insertions followed by a turn's edit or the end. A third insertion would only add a cycle.
_EDIT_SCRIPTS = sorted(
    INSERT * count + last for count in range(3) for last in ("", DELETE, KEEP, REROLE)
)


class Edit(NamedTuple):
    """A single edit: its operation code, its cost, the index of the affected turn, and the role it assigns."""

    edit: str
    cost: int
    place: int | None
    role: str | None


def _expected_role(state: int) -> str:
    return "assistant" if state == USER else "user"


def _next_state(state: int, edit: str, role_initial: str | None) -> int | None:
    if edit == DELETE:
        return state
    return _STATE_TRANSITIONS[state].get(
        role_initial if edit == KEEP else _expected_role(state)[0]
    )


def _edit_cost(edit: str, fault: str | None) -> int:
    return EDIT_COSTS[edit] + TRUNCATION_COST * (
        fault == TRUNCATED and edit in (KEEP, REROLE)
    )


def _build_step(
    allowed_edits: Sequence[str],
    role_initial: str | None = None,
    fault: str | None = None,
) -> Step:
    """Return the cheapest transition for each pair of states, using scripts that end in one of ``allowed_edits``."""
    transitions = []
    for entry_state in _STATE_TRANSITIONS:
        for script_index, script in enumerate(_EDIT_SCRIPTS):
            state = entry_state
            final_edit = script.lstrip(INSERT)
            for edit in script:
                state = _next_state(state, edit, role_initial)
            if not final_edit:
                state = ENDED if state in (NOBODY, ASSISTANT) else None
            if final_edit in allowed_edits and state is not None:
                transitions.append(
                    Transition(
                        entry_state,
                        state,
                        sum(_edit_cost(edit, fault) for edit in script),
                        script_index,
                    )
                )
    return list(
        {
            (transition.entry, transition.exit): transition
            for transition in sorted(transitions, reverse=True)
        }.values()
    )


_END_STEP = _build_step([""])
_TURN_STEPS = {
    (role_initial, fault): _build_step(
        [DELETE] if fault in (BLANK, DUPLICATE) else [DELETE, KEEP, REROLE],
        role_initial,
        fault,
    )
    for role_initial in (*"sua", None)
    for fault in (*FAULTS, None)
}


def build_turn_steps(
    role_initials: Iterable[str | None], faults: Iterable[str | None], is_last: bool
) -> list[Step]:
    """Return the candidate transitions for each turn, followed by the end-of-conversation step if ``is_last``."""
    steps = [
        _TURN_STEPS.get(turn) or _TURN_STEPS[None, turn[1]]
        for turn in zip(role_initials, faults, strict=True)
    ]
    return [*steps, _END_STEP] if is_last else steps


def iter_edits(
    transitions: Iterable[Transition], faults: Sequence[str | None]
) -> Iterator[Edit]:
    """Yield the individual edits along a path through the steps from ``build_turn_steps``."""
    for turn_index, transition in enumerate(transitions):
        state = transition.entry
        for edit in _EDIT_SCRIPTS[transition.symbol]:
            if edit == INSERT:
                yield Edit(edit, _edit_cost(edit, None), None, _expected_role(state))
                state = _next_state(state, edit, None)
            else:
                yield Edit(
                    edit,
                    _edit_cost(edit, faults[turn_index]),
                    turn_index,
                    _expected_role(state) if edit == REROLE else None,
                )
