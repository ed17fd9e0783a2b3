"""Mixing sources to target weights by systematic sampling, with built-in functions only.

A source's documents lie end to end on a line, each as long as its expected number of copies. The line is
shifted by one random offset, and a document is emitted once for every integer that it covers.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    struct,
    try_divide,
    when,
    xxhash64,
)

from gondola.llm.frames import pack_row, hash_fraction, unpack_row, word_count
from gondola.operators.batches import look_up, union_batches
from gondola.operators.ranking import with_running_totals
from gondola.workspace import broadcast_if_small, stage

# Adds ``weight`` to a table of (source, source_size).
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], otherwise: float = 0.0) -> Weighting:
    """Weigh the sources by name. The null source and those not named weigh ``otherwise``."""
    names = lit(list(weights)).cast("array<string>")
    values = lit([float(value) for value in weights.values()])
    weight = coalesce(map_from_arrays(names, values)[col("source")], lit(otherwise))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Deal out the weights in turn to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", isnull("source"))
        numbered = with_running_totals(
            flagged, [], ["is_null", "source"], number=lit(1)
        )
        turn = ((col("number") - 1) % len(cycle)).cast("int")
        return numbered.select(
            *sources.columns,
            lit([float(value) for value in cycle])[turn].alias("weight")
        )

    return weigh


def compute_source_targets(
    sources: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    """(source, source_size, target) for sources (source, source_size, weight).

    They share ``total_ratio`` times their total size by weight. None gets more than ``max_epochs`` times its
    own size, and the excess is shared again among the others. That leaves each source below its cap with the
    same words per weight, which is the largest ratio that any choice of "the n roomiest are uncapped" gives.
    """
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    sources = stage(sources.withColumns({"weight": weight, "cap": cap}))
    spare_room = sources.select(
        F.sum(col("cap") - col("source_size") * total_ratio)
    ).scalar()
    roomiest_first = sources.filter("weight > 0").withColumn(
        "tightness", -col("cap") / col("weight")
    )
    uncapped = with_running_totals(
        roomiest_first, [], ["tightness"], caps=col("cap"), weights=col("weight")
    )
    per_weight = uncapped.select(
        ((col("caps") - spare_room) / col("weights")).alias("ratio")
    )
    target = least("cap", per_weight.select(F.max("ratio")).scalar() * col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _row_key(seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text").alias("hash"),
        "doc_id",
    )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each of the documents (doc_id, source, text).

    Returns, per row, row_key, doc_id, source, size (in words), source_size, target and copies. A source's
    documents are lined up by size, so its words miss the target by less than its longest document. Ties
    fall by a hash of the row and sums are exact decimals, so the plan does not depend on partitioning.

    A null text has no words, and a long one is counted whole. Null is a source like any other. A source
    without words or without positive weight has the target 0. Repeated rows and null ids count as documents
    of their own. Other columns are ignored, and no rows give no rows.
    """
    sized = stage(
        docs.select(
            _row_key(seed).alias("row_key"),
            "doc_id",
            "source",
            word_count().alias("size"),
        )
    )
    sources = weighting(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targeted = look_up(
        sized,
        broadcast_if_small(compute_source_targets(sources, total_ratio, max_epochs)),
        ["source"],
    )
    expected = coalesce(try_divide("target", "source_size"), lit(0.0)).cast(
        "decimal(18, 12)"
    )
    lined_up = with_running_totals(
        targeted, ["source"], ["size", "row_key"], reached=expected
    )
    end = col("reached").cast("decimal(30, 12)") + hash_fraction(lit(seed), "source")
    return lined_up.select(
        *targeted.columns,
        (floor(end) - floor(end - expected)).cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    total_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every document, with all its columns, as many times as ``plan_mix`` takes it.

    Texts are shuffled once. Rows that agree in doc_id, source and text cannot be told apart, so where the plan
    takes some of them once more than the others, one of them supplies those extra copies.
    """
    plan = stage(
        plan_mix(docs, weighting, total_ratio, max_epochs, seed).select(
            "row_key", "copies"
        )
    )
    keyed = pack_row(docs, row_key=_row_key(seed))
    fewest = plan.groupBy("row_key").agg(F.min("copies").alias("fewest"))
    mixed = look_up(keyed, fewest, ["row_key"]).select(
        "row", explode(array_repeat(lit(0), "fewest"))
    )
    extras = look_up(plan, fewest, ["row_key"]).filter("copies > fewest")
    if not extras.isEmpty():
        mixed = union_batches(
            mixed, look_up(extras, keyed.dropDuplicates(["row_key"]), ["row_key"])
        )
    return unpack_row(mixed)
