"""All chat turns in this file are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import lit

from gondola.llm import audit_paths
from gondola.llm.audit_paths import Audit, Transition, compose_steps, find_best_audits
from gondola.llm.conversation_repair import (
    TURN_OVERHEAD_BYTES,
    audit_conversations,
    plan_edits,
    repair_conversations,
)
from gondola.llm.tables import SCHEMAS
from gondola.llm.turn_edits import ENDED, NOBODY, iter_edits, build_turn_steps
from tests.llm.corpora import table, with_clashing_columns
from tests.llm.plain_repair import (
    dynamic_programming_audit,
    brute_force_audit,
    group_by_conversation,
    detect_faults,
    replay_audit,
    build_expected_report,
)
from tests.support.rows import assert_same_rows, collect_rows, collect_sorted_tuples

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "User", "anna", ""]
EDGE_CASE_ROWS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Why? \v"),
    (1, 2, "assistant", "Because!"),
    *[
        (2, None, None, None),
        (2, None, "user", "No number."),
        (2, 7, None, "No role"),
        (2, 7, "user", "A tie."),
    ],
    *[(3, 5, "user", "The same row.")] * 3,
    *[(4, 0, "user", ""), (4, 3, "assistant", " \t\r\n\f")],
    *[(5, -2, "user", " "), (5, 9, "assistant", "é😀 " * 400_000 + "?")],
    (6, 0, "system", "Nobody follows."),
    *[
        (None, 1, "assistant", "No conversation."),
        (None, 2, "user", "No conversation."),
    ],
]


def random_turns(rng: random.Random, count: int) -> list[tuple]:
    texts = [
        "",
        "Again.",
        "again",
        *[f"Turn {i}{suffix}" for i in range(count) for suffix in ("", ".", ".", "?")],
    ]
    return [(i, rng.choice(ROLES), rng.choice(texts)) for i in range(count)]


def build_steps(turns: list[tuple]) -> list:
    return build_turn_steps(
        [role[:1] for _, role, _ in turns], detect_faults(turns), is_last=True
    )


def moves_to_edit_codes(moves: list[Transition], turns: list[tuple]) -> str:
    return "".join(edit.edit for edit in iter_edits(moves, detect_faults(turns)))


def create_turns_df(spark, rows):
    clashing_columns = dict.fromkeys(
        ("part", "said", "weight", "turns", "script", "edit"), lit("other")
    )
    return with_clashing_columns(
        table(spark, rows, SCHEMAS["conversations"])
    ).withColumns(clashing_columns)


def test_best_audit_is_lexicographically_smallest_min_cost_edit_script():
    rng = random.Random(1)
    for turns in (random_turns(rng, count) for count in [0, 1, 2, 3] * 25 + [4] * 8):
        actual = moves_to_edit_codes(
            find_best_audits(build_steps(turns), NOBODY)[ENDED].moves(), turns
        )
        assert actual == brute_force_audit(turns) == dynamic_programming_audit(turns)


@pytest.mark.parametrize(
    "modulus",
    [audit_paths.HASH_MODULUS, 3, 1],
    ids=["good hash", "weak hash", "constant hash"],
)
def test_tie_breaking_in_long_conversations_tolerates_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audit_paths, "HASH_MODULUS", modulus)
    rng = random.Random(2)
    user_only_turns = [(i, "user", f"Line {i}.") for i in range(301)]
    for turns in [
        user_only_turns,
        *[random_turns(rng, rng.randint(5, 200)) for _ in range(40)],
    ]:
        best = find_best_audits(build_steps(turns), NOBODY)[ENDED]
        expected = dynamic_programming_audit(turns)
        assert (moves_to_edit_codes(best.moves(), turns), best.cost) == (
            expected,
            replay_audit(turns, expected)[0],
        )


def test_finding_distant_fork_point_takes_logarithmic_comparisons():
    left = right = Audit(Audit(), Transition(0, 0, 0, 5))
    for i in range(20_000):
        left = Audit(left, Transition(0, 0, 0, i > 0))
        right = Audit(right, Transition(0, 0, 0, i == 0))
    comparisons = []
    left._fork(right, lambda a, b: comparisons.append(a) or a.hash == b.hash)
    assert left.precedes(right) and not right.precedes(left) and len(comparisons) <= 15


def test_composed_steps_preserve_cost_and_entry_states():
    rng = random.Random(3)
    for steps in (build_steps(random_turns(rng, 59)) for _ in range(40)):
        composed_steps = [
            compose_steps(steps[start : start + 5]) for start in range(0, 60, 5)
        ]
        expected, actual = [
            find_best_audits(sequence, NOBODY)[ENDED]
            for sequence in (steps, composed_steps)
        ]
        assert actual.cost == expected.cost
        assert [move.entry for move in actual.moves()] == [
            move.entry for move in expected.moves()[::5]
        ]


def test_plan_edits_emits_every_edit_type(spark):
    turns = [
        ("assistant", "Hello."),
        ("user", "Hi"),
        ("user", "Hi"),
        ("tool", "42."),
        ("user", " "),
        ("user", "Bye!"),
    ]
    edits_df = plan_edits(
        create_turns_df(spark, [(1, 10 + i, *turn) for i, turn in enumerate(turns)])
    )
    assert collect_sorted_tuples(edits_df.drop("conv_id", "part")) == [
        (0, "I", 2, None, None, "user", ""),
        (1, "K", 0, None, 10, "assistant", "Hello."),
        (2, "K", 1, "truncated", 11, "user", "Hi"),
        (3, "D", 3, "duplicate", 12, "user", "Hi"),
        (4, "R", 2, None, 13, "assistant", "42."),
        (5, "D", 3, "blank", 14, "user", " "),
        (6, "K", 0, None, 15, "user", "Bye!"),
        (7, "I", 2, None, None, "assistant", ""),
    ]


@pytest.mark.parametrize(
    "limits",
    [(), (5 * TURN_OVERHEAD_BYTES, 7)],
    ids=["usual parts", "three levels of parts"],
)
def test_audit_and_repair_match_reference_on_edge_cases_and_skewed_conversation(
    spark, limits
):
    rng = random.Random(4)
    rows = EDGE_CASE_ROWS + [
        (7, i // 2 * 3, role, text) for i, role, text in random_turns(rng, 700)
    ]
    rows += [(7, 30, "user", "The same row.")] * 40
    rows += [
        (conv_id, *turn)
        for conv_id in range(10, 90)
        for turn in random_turns(rng, conv_id % 14)
    ]
    rng.shuffle(rows)
    conversations = group_by_conversation(rows)
    turns_df = create_turns_df(spark, rows)
    assert_same_rows(
        collect_rows(audit_conversations(turns_df, *limits)),
        [build_expected_report(*item) for item in conversations.items()],
    )

    expected = [
        {"conv_id": conv_id, "turn": i, "role": role, "text": text}
        for conv_id, turns in conversations.items()
        for i, (role, text) in enumerate(
            replay_audit(turns, dynamic_programming_audit(turns))[1]
        )
    ]
    assert_same_rows(
        collect_rows(repair_conversations(turns_df, *limits).drop("edit")), expected
    )


def test_conversation_parts_respect_size_limit(spark):
    edits_df = plan_edits(
        create_turns_df(spark, [(1, 0, "user", "The same row.")] * 300),
        10 * TURN_OVERHEAD_BYTES,
    )
    part_sizes = [
        count
        for _, count in collect_sorted_tuples(
            edits_df.filter("edit != 'I'").groupBy("part").count()
        )
    ]
    assert sum(part_sizes) == 300 and max(part_sizes) <= 10


@pytest.mark.parametrize(
    "operator", [plan_edits, repair_conversations, audit_conversations]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_rows(operator(create_turns_df(spark, []))) == []
