"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

Conversations are split into parts of bounded size. Nearly all fit in a single part, which is shuffled once and
solved within its partition. The Python solver receives only role initials and faults, never the text. Each part of
a longer conversation is first reduced to its best path between every pair of states. These paths become the steps
of the same problem one level up, whose solution gives the start and end state of each part.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    exists,
    expr,
    get,
    inline,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from gondola.functions.binding import let
from gondola.llm.audit_paths import Transition, Step, compose_steps, find_best_audits
from gondola.llm.frames import ASCII_WHITE_SPACE, digest, text_or_empty
from gondola.llm.turn_edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    ENDED,
    FAULTS,
    LEGAL_PAIRS,
    NOBODY,
    TRUNCATED,
    iter_edits,
    build_turn_steps,
)
from gondola.operators.batches import with_column_once, look_up, union_batches
from gondola.operators.ranking import with_running_totals
from gondola.workspace import broadcast_if_small, stage

BYTES_PER_PART = 2**21
PARTS_PER_GROUP = 1_024

# Fixed overhead added to each turn's text size, which also bounds the number of turns in a part.
TURN_OVERHEAD_BYTES = 2_048

_SENTENCE_ENDS = (".", "!", "?")
_PART_KEY_COLUMNS = ["conv_id", "part", "last_part"]
_SUM_COLUMNS = (*FAULTS, "illegal", "cost")
_REPORTS_PER_BATCH = 1_000

_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "cost": pa.int64(),
            "place": pa.int32(),
            "role": pa.string(),
        }
    )
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "gaps", *_SUM_COLUMNS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)


def _steps_from_turns(outline: dict) -> list[Step]:
    return build_turn_steps(**outline)


def _steps_from_parts(outline: list) -> list[Step]:
    return [[Transition(*transition) for transition in step] for step in outline]


def _annotate_faults(turns: Column) -> Column:
    """Annotate each turn in an ordered array with the first fault that applies to it."""

    def annotate_turn(turn: Column, index: Column, messages: Column) -> Column:
        text = btrim(turn["said"]["text"], lit(ASCII_WHITE_SPACE))
        fault = (
            when(text == "", BLANK)
            .when(
                turn["in_earlier_part"]
                | (array_position(messages, turn["said"]) <= index),
                DUPLICATE,
            )
            .when(
                ~exists(
                    lit(list(_SENTENCE_ENDS)), lambda suffix: text.endswith(suffix)
                ),
                TRUNCATED,
            )
        )
        message_fields = [turn["said"][name].alias(name) for name in ("role", "text")]
        return struct(turn["turn"].alias("turn"), *message_fields, fault.alias("fault"))

    return let(
        turns["said"],
        lambda messages: transform(
            turns, lambda turn, index: annotate_turn(turn, index, messages)
        ),
    )


def _collect_parts(df: DataFrame) -> DataFrame:
    """Aggregate to one row per part, with its ``turns`` and the ``outline`` used to build their steps."""
    sorted_turns = sort_array(collect_list(struct("turn", "said", "in_earlier_part")))
    parts = with_column_once(
        df.groupBy(*_PART_KEY_COLUMNS).agg(sorted_turns.alias("given")),
        "turns",
        _annotate_faults(col("given")),
    )
    outline = struct(
        transform("turns.role", lambda role: F.left(role, lit(1))).alias("initials"),
        col("turns.fault").alias("faults"),
        expr("part = last_part AS is_last"),
    )
    return parts.select(*_PART_KEY_COLUMNS, "turns", outline.alias("outline"))


def _split_into_parts(df: DataFrame, bytes_per_part: int) -> DataFrame:
    """Assign each turn of a long conversation to a ``part`` and flag duplicates of turns in earlier parts."""
    with_totals = with_running_totals(
        df, ["conv_id"], ["turn", "said"], reached=col("weight")
    )
    message_hash = digest(
        concat(digest(col("said.role")), col("said.text").cast("binary"))
    )
    split_turns = stage(
        with_totals.withColumns(
            {
                "part": expr(f"(reached - 1) div {bytes_per_part}"),
                "saying": message_hash,
            }
        )
    )
    part_ranges = split_turns.groupBy("conv_id", "saying").agg(
        F.min("part").alias("first"), F.max("part").alias("last")
    )
    joined = look_up(
        split_turns, part_ranges.where("first < last"), ["conv_id", "saying"], "left"
    )
    return joined.withColumn("in_earlier_part", expr("coalesce(first < part, false)"))


def _with_initial_and_final_states(parts: DataFrame) -> DataFrame:
    return parts.withColumn("states", array(lit(NOBODY), lit(ENDED)))


def _with_boundary_states(
    parts: DataFrame, parse_outline: Callable[[Any], list[Step]], parts_per_group: int
) -> DataFrame:
    """Add the start and end ``states`` of each staged part in the optimal repair.

    ``parse_outline`` converts a part's outline to its steps.
    """

    @arrow_udf("array<array<bigint>>")
    def compose_part_steps(outlines: pa.Array) -> pa.Array:
        return pa.array(
            [compose_steps(parse_outline(outline.as_py())) for outline in outlines],
            pa.list_(pa.list_(pa.int64())),
        )

    @arrow_udf("array<array<int>>")
    def resolve_states(outlines: pa.Array, states: pa.Array) -> pa.Array:
        def trace_best_path(
            outline: pa.Scalar, start: int, end: int
        ) -> list[tuple[int, int]]:
            return [
                transition[:2]
                for transition in find_best_audits(
                    _steps_from_parts(outline.as_py()), start
                )[end].moves()
            ]

        paths = [
            trace_best_path(outline, *state_pair)
            for outline, state_pair in zip(outlines, states.to_pylist(), strict=True)
        ]
        return pa.array(paths, pa.list_(pa.list_(pa.int32())))

    parent_keys = [
        expr(f"{name} div {parts_per_group} AS {name}")
        for name in ("part", "last_part")
    ]
    steps = parts.select(
        "conv_id",
        *parent_keys,
        struct("part", compose_part_steps("outline").alias("moves")).alias("step"),
    )
    groups = steps.groupBy(*_PART_KEY_COLUMNS).agg(
        sort_array(collect_list("step")).alias("steps")
    )
    groups = stage(
        groups.selectExpr(
            *_PART_KEY_COLUMNS, "steps.part AS members", "steps.moves AS outline"
        )
    )
    resolved = _with_initial_and_final_states(groups.where("last_part = 0"))
    unresolved = groups.where("last_part > 0")
    if not unresolved.isEmpty():
        resolved = union_batches(
            resolved,
            _with_boundary_states(unresolved, _steps_from_parts, parts_per_group),
        )
    part_states = arrays_zip(
        col("members").alias("part"),
        resolve_states("outline", "states").alias("states"),
    )
    return look_up(
        parts, resolved.select("conv_id", inline(part_states)), ["conv_id", "part"]
    )


def _edit_script() -> Column:
    """Return a part's edits between its boundary ``states``, each with the resulting turn."""

    @arrow_udf(from_arrow_type(_EDITS_TYPE))
    def compute_edits(outlines: pa.Array, states: pa.Array) -> pa.Array:
        def find_part_edits(outline: dict, start: int, end: int) -> list[tuple]:
            return list(
                iter_edits(
                    find_best_audits(_steps_from_turns(outline), start)[end].moves(),
                    outline["faults"],
                )
            )

        parts = zip(outlines.to_pylist(), states.to_pylist(), strict=True)
        return pa.array(
            [find_part_edits(outline, *state_pair) for outline, state_pair in parts],
            _EDITS_TYPE,
        )

    def apply_edit(edit: Column) -> Column:
        source_turn = get("turns", edit["place"])
        return struct(
            *[edit[name].alias(name) for name in ("edit", "cost")],
            *[source_turn[name].alias(name) for name in ("fault", "turn")],
            coalesce(edit["role"], source_turn["role"]).alias("role"),
            coalesce(source_turn["text"], lit("")).alias("text"),
        )

    return transform(compute_edits("outline", "states"), apply_edit)


def _build_edit_scripts(
    turns: DataFrame, bytes_per_part: int, parts_per_group: int
) -> DataFrame:
    """Return (conv_id, part, last_part, turns, outline, script) per part. Part numbers increase but may have gaps."""
    if bytes_per_part < 1 or parts_per_group < 2:
        raise ValueError(
            "A part needs at least one byte, and a group at least two parts."
        )
    message = struct(
        coalesce("role", lit("")).alias("role"), text_or_empty().alias("text")
    ).alias("said")
    turn_bytes = (
        octet_length(text_or_empty()).cast("bigint") + TURN_OVERHEAD_BYTES
    ).alias("weight")
    df = turns.select(
        col("conv_id").cast("bigint"), col("turn").cast("bigint"), message, turn_bytes
    )
    last_parts = df.groupBy("conv_id").agg(
        expr(f"(sum(weight) - 1) div {bytes_per_part} AS last_part")
    )
    long_conversations = broadcast_if_small(last_parts.where("last_part > 0"))

    single_part_columns = {
        "part": lit(0).cast("bigint"),
        "last_part": lit(0),
        "in_earlier_part": lit(False),
    }
    parts = _with_initial_and_final_states(
        _collect_parts(
            look_up(df, long_conversations, ["conv_id"], "left_anti").withColumns(
                single_part_columns
            )
        )
    )
    if not long_conversations.isEmpty():
        split_parts = stage(
            _collect_parts(
                _split_into_parts(
                    look_up(df, long_conversations, ["conv_id"]), bytes_per_part
                )
            )
        )
        parts = union_batches(
            parts,
            _with_boundary_states(split_parts, _steps_from_turns, parts_per_group),
        )
    return with_column_once(parts, "script", _edit_script())


def _non_delete_edits() -> Column:
    return F.filter("script", lambda edit: edit["edit"] != DELETE)


def plan_edits(
    turns: DataFrame,
    bytes_per_part: int = BYTES_PER_PART,
    parts_per_group: int = PARTS_PER_GROUP,
) -> DataFrame:
    """Find the minimum-cost edits that make each conversation in ``turns`` (conv_id, turn, role, text) valid.

    Returns one row (conv_id, part, step, edit, cost, fault, turn, role, text) per edit; part and step define the
    edit order. An edit keeps a turn (K), switches its role (R), deletes it (D) or inserts an empty turn (I).
    A turn's ``fault`` is the first that applies of: blank (only ASCII whitespace), duplicate (same role and text
    as an earlier turn) and truncated (no final ``.``, ``!`` or ``?``). Blank and duplicate turns must be deleted.
    Cost ties go to the repair whose edit codes sort first lexicographically.

    Turns are ordered by turn number (nulls first), then by role and text, so a repeated row counts as a duplicate.
    A null role or text is treated as empty, and turns with a null conv_id form one conversation. Texts and
    conversations may be of any length. Other columns are ignored, and empty input produces empty output.
    """
    parts = _build_edit_scripts(turns, bytes_per_part, parts_per_group)
    edits = parts.select(
        "conv_id", "part", posexplode("script").alias("step", "applied")
    )
    return edits.select("conv_id", "part", "step", "applied.*")


def repair_conversations(
    turns: DataFrame,
    bytes_per_part: int = BYTES_PER_PART,
    parts_per_group: int = PARTS_PER_GROUP,
) -> DataFrame:
    """Apply the edits from ``plan_edits``, renumbering the turns of each conversation from 0.

    Returns (conv_id, turn, role, text, edit).
    """
    parts = _build_edit_scripts(turns, bytes_per_part, parts_per_group).select(
        *_PART_KEY_COLUMNS, _non_delete_edits().alias("remaining")
    )
    turn_count = size("remaining").cast("bigint")
    with_totals = union_batches(
        parts.where("last_part = 0").withColumn("reached", turn_count),
        with_running_totals(
            parts.where("last_part > 0"), ["conv_id"], ["part"], reached=turn_count
        ),
    )
    exploded = with_totals.select(
        "conv_id", (col("reached") - turn_count).alias("first"), posexplode("remaining")
    )
    return exploded.selectExpr(
        "conv_id", "first + pos AS turn", "col.role", "col.text", "col.edit"
    )


def _summarize_parts(parts: DataFrame) -> DataFrame:
    initials = col("outline.initials")
    turn_numbers = array_distinct(array_compact("turns.turn"))
    role_pairs = zip_with(
        initials,
        F.slice(initials, 2, size(initials)),
        lambda left, right: concat(left, right),
    )
    lines = transform(
        _non_delete_edits(), lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )

    def count_faults(fault: str) -> Column:
        return size(
            F.filter("turns.fault", lambda turn_fault: turn_fault == fault)
        ).alias(fault)

    return parts.select(
        *_PART_KEY_COLUMNS,
        *map(count_faults, FAULTS),
        size(F.filter(role_pairs, lambda pair: ~pair.isin(*LEGAL_PAIRS))).alias(
            "illegal"
        ),
        aggregate(
            "script.cost", lit(0).cast("bigint"), lambda total, cost: total + cost
        ).alias("cost"),
        array_join("script.edit", "").alias("audit"),
        array_join(lines, "\n").cast("binary").alias("transcript"),
        element_at(initials, 1).alias("first_initial"),
        element_at(initials, -1).alias("last_initial"),
        turn_numbers.alias("numbers"),
    )


def _build_report(conv_id: int | None, parts: Iterable[dict]) -> dict:
    """Aggregate a conversation's part summaries, which must be in order and are consumed one at a time."""
    totals = dict.fromkeys(("gaps", *_SUM_COLUMNS), 0)
    audits = []
    transcript_hash = hashlib.sha256()
    last_initial = None
    last_turn_number = None
    separator = b""
    for part in parts:
        for name in _SUM_COLUMNS:
            totals[name] += part[name]
        totals["illegal"] += (
            last_initial is not None
            and last_initial + part["first_initial"] not in LEGAL_PAIRS
        )
        last_initial = part["last_initial"]
        for turn_number in part["numbers"]:
            totals["gaps"] += (
                0
                if last_turn_number is None
                else max(0, turn_number - last_turn_number - 1)
            )
            last_turn_number = turn_number
        if part["transcript"]:
            transcript_hash.update(separator + part["transcript"])
            separator = b"\n"
        audits.append(part["audit"])
    totals["gaps"] = min(totals["gaps"], 2**63 - 1)
    return {
        "conv_id": conv_id,
        **totals,
        "audit": "".join(audits),
        "repaired_sha256": transcript_hash.hexdigest(),
    }


def audit_conversations(
    turns: DataFrame,
    bytes_per_part: int = BYTES_PER_PART,
    parts_per_group: int = PARTS_PER_GROUP,
) -> DataFrame:
    """Return one row per conversation summarizing its faults and the edits from ``plan_edits``.

    Nulls and repeated rows are handled as in ``plan_edits``. ``gaps`` counts the turn numbers missing between the
    first and last turn, capped at the bigint maximum. ``blank``, ``duplicate`` and ``truncated`` count faults, and
    ``illegal`` counts invalid role transitions between adjacent turns. ``cost`` is the total edit cost and ``audit``
    is the concatenated edit codes. ``repaired_sha256`` hashes the ``role:text`` lines of the repaired conversation.
    Because SHA-256 is sequential, a long conversation is streamed through a single task, which keeps only the
    audit and one batch of parts in memory.
    """

    def build_report_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        reports = (
            _build_report(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(reports, _REPORTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _REPORT_SCHEMA)

    summaries = _summarize_parts(
        _build_edit_scripts(turns, bytes_per_part, parts_per_group)
    )
    sorted_summaries = (
        summaries.where("last_part > 0")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return union_batches(summaries.where("last_part = 0"), sorted_summaries).mapInArrow(
        build_report_batches, from_arrow_schema(_REPORT_SCHEMA)
    )
