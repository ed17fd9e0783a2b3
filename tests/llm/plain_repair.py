"""Reference implementations of conversation repair: dynamic programming over full audit strings, and brute force."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise, product

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def group_by_conversation(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    """Return the sorted (turn, role, text) tuples of each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        for key, turns in conversations.items()
    }


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace or (role, text) in seen:
            faults.append("duplicate" if non_whitespace else "blank")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def edit_cost(edit: str, fault: str | None) -> int:
    return {"K": 0, "R": 2, "I": 2, "D": 3}[edit] + (
        edit in "KR" and fault == "truncated"
    )


def allowed_edits(fault: str | None) -> str:
    return "D" if fault in ("blank", "duplicate") else "DKR"


def replay_audit(turns: list[tuple], audit: str) -> tuple[int, list[tuple[str, str]]]:
    """Apply the edit script ``audit`` and return its cost and the repaired (role, text) pairs."""
    turn_iter = iter(zip(turns, detect_faults(turns), strict=True))
    cost = 0
    repaired = []
    for edit in audit:
        (_, role, text), fault = (
            ((None, None, ""), None) if edit == "I" else next(turn_iter)
        )
        cost += edit_cost(edit, fault)
        if edit in "IR":
            role = (
                "assistant" if repaired and repaired[-1][0].startswith("u") else "user"
            )
        if edit != "D":
            repaired.append((role, text))
    return cost, repaired


def brute_force_audit(turns: list[tuple]) -> str:
    insertions = ["", "I", "II"]
    choices = [
        [prefix + edit for prefix in insertions for edit in allowed_edits(fault)]
        for fault in detect_faults(turns)
    ]
    outcomes = (
        (*replay_audit(turns, audit), audit)
        for audit in map("".join, product(*choices, insertions))
    )
    return min(
        (cost, audit)
        for cost, repaired, audit in outcomes
        if VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[:1] or "?" for role, _ in repaired)
        )
    )[1]


def dynamic_programming_audit(turns: list[tuple]) -> str:
    """Return the minimum-cost audit, tracking the best (cost, audit) per state (the role suffix from the last user turn)."""

    def relax(states: dict, roles: str, cost: int, audit: str) -> None:
        if VALID_ROLE_PREFIX.fullmatch(roles):
            roles = roles[max(roles.rfind("u"), 0) :]
            states[roles] = min(states.get(roles, (cost, audit)), (cost, audit))

    def add_insertions(states: dict) -> dict:
        for _, role_code in product(range(2), "ua"):
            for roles, (cost, audit) in list(states.items()):
                relax(states, roles + role_code, cost + 2, audit + "I")
        return states

    best = add_insertions({"": (0, "")})
    for (_, role, _), fault in zip(turns, detect_faults(turns), strict=True):
        next_states = {}
        role_codes_by_edit = {"D": [""], "K": [role[:1] or "?"], "R": ["u", "a"]}
        for (roles, (cost, audit)), edit in product(best.items(), allowed_edits(fault)):
            for role_code in role_codes_by_edit[edit]:
                relax(
                    next_states,
                    roles + role_code,
                    cost + edit_cost(edit, fault),
                    audit + edit,
                )
        best = add_insertions(next_states)
    return min(
        candidate
        for roles, candidate in best.items()
        if VALID_ROLE_SEQUENCE.fullmatch(roles)
    )[1]


def build_expected_report(conv_id: int | None, turns: list[tuple]) -> dict:
    audit = dynamic_programming_audit(turns)
    faults = detect_faults(turns)
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    cost, repaired = replay_audit(turns, audit)
    return {
        "conv_id": conv_id,
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest(),
    }
