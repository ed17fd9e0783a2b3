"""Plan which blocks each set must still be searched in, using only ids and sketches, before any set is shuffled.

Two similar sets are compared at their rarest shared shingle. They need no comparison at a shingle if they have the
same label, block or previous shingle. For each shingle, the largest group of sets sharing one of these attributes is
therefore marked as settled and only compared with sets outside the group. A connected component thus counts once,
regardless of its size. If many sets remain, they are hashed into bounded-size buckets (lanes), and each pair of lanes
(a tile) is compared in one task.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    posexplode,
    size,
    struct,
    when,
)

from gondola.llm.arrays import lengths_to_offsets, run_lengths, align_batches_to_groups
from gondola.llm.frames import group_size_limit
from gondola.llm.set_sketches import SetSketches
from gondola.operators.batches import look_up
from gondola.workspace import stage

WORDS_PER_LANE = 2**19

# A posting is a host if its set can be the smaller one in a pair matched on that shingle.
IS_HOST = "reach >= size"
MAY_MEET_HOST = "host_size <= least(size, reach) AND size <= host_reach"

_TRAITS = ("label", "block", "previous")
# Fixed overhead per sketch, in words. It also bounds the number of short sketches in a lane.
_SKETCH_OVERHEAD = 32


def load_sketches(batch: pa.RecordBatch, threshold: Fraction) -> SetSketches:
    """Build sketches from a batch's size, own and bitmap columns."""
    return SetSketches(
        batch["size"].to_numpy(), batch["own"].to_numpy(), batch["bitmap"], threshold
    )


def _filter_candidate_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that could match a host, at shingles where label, block and previous all vary."""
    host_bounds = [
        f"min(if({IS_HOST}, size, NULL)) AS host_size",
        f"max(if({IS_HOST}, reach, NULL)) AS host_reach",
    ]
    all_traits_vary = expr(
        " AND ".join(f"min({trait}) < max({trait})" for trait in _TRAITS)
    ).alias("varies")
    shingles = (
        postings.groupBy("shingle")
        .agg(all_traits_vary, *map(expr, host_bounds))
        .filter("varies")
    )
    return (
        look_up(postings, shingles, ["shingle"])
        .filter(MAY_MEET_HOST)
        .select("node", "shingle", *_TRAITS)
    )


def _assign_tiles(postings: DataFrame, words_per_lane: int) -> DataFrame:
    """Replicate each posting to its ``tile``s. ``side`` is -1 or 1, or 0 when a lane is paired with itself."""
    traits = array(*_TRAITS)
    trait_groups = postings.select(
        "shingle", "weight", posexplode(traits).alias("trait", "value")
    )
    trait_groups = trait_groups.groupBy("shingle", "trait", "value").agg(
        F.sum("weight").alias("weight")
    )
    largest_group = F.max(struct("weight", "trait", "value"))
    total_weight = F.sum("weight") / len(_TRAITS)
    shingles = trait_groups.groupBy("shingle").agg(
        largest_group.alias("settled"),
        ceil((total_weight - largest_group["weight"]) / words_per_lane).alias(
            "open_lanes"
        ),
        ceil(largest_group["weight"] / words_per_lane).alias("settled_lanes"),
    )
    is_settled = traits[col("settled.trait")] == col("settled.value")
    lane = when(
        is_settled, expr("open_lanes + pmod(xxhash64(node, shingle), settled_lanes)")
    )
    lane = lane.otherwise(expr("pmod(xxhash64(node, shingle), open_lanes)"))
    paired_lanes = expr(
        "sequence(0L, open_lanes - 1 + if(lane < open_lanes, settled_lanes, 0))"
    )
    with_lane = look_up(
        postings, shingles.filter("open_lanes > 0"), ["shingle"]
    ).withColumn("lane", lane)
    return with_lane.withColumn("other", explode(paired_lanes)).selectExpr(
        "xxhash64(shingle, least(lane, other), greatest(lane, other)) AS tile",
        "tinyint(sign(lane - other)) AS side",
        *("node", "label", "block", "size", "own", "bitmap"),
    )


def _generate_tile_candidates(
    batch: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the (set, block) pairs to search. Each tile in the batch must be complete and contiguous."""
    sketches = load_sketches(batch, threshold)
    tiles, sides, nodes, labels, blocks = [
        batch[name].to_numpy() for name in ("tile", "side", "node", "label", "block")
    ]
    block_ids, block_codes = np.unique(blocks, return_inverse=True)
    for start, end in pairwise(lengths_to_offsets(run_lengths(tiles))):
        left_rows, right_rows = [
            start + np.flatnonzero(sides[start:end] != opposite) for opposite in (1, -1)
        ]
        for left, right in sketches.close_pairs(left_rows, right_rows):
            is_candidate = (labels[left] != labels[right]) & (
                block_codes[left] != block_codes[right]
            )
            if is_candidate.any():
                size_diff = sketches.sizes[left] - sketches.sizes[right]
                left_is_probe = (size_diff > 0) | (
                    (size_diff == 0) & (nodes[left] > nodes[right])
                )
                pair_keys = (
                    np.where(left_is_probe, left, right) * len(block_ids)
                    + block_codes[np.where(left_is_probe, right, left)]
                )
                probe_rows, target_codes = np.divmod(
                    np.unique(pair_keys[is_candidate]), len(block_ids)
                )
                probes = batch.select(["node", "size", "label"]).take(probe_rows)
                yield probes.append_column("block", pa.array(block_ids[target_codes]))


def plan_visits(
    postings: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (node, size, label, block) for each block where a set may match a smaller set with a different label.

    ``postings`` has (node, size, shingle, reach, previous, label, block) for the shingles in each set's prefix, and
    ``sketches`` has (node, size, own, bitmap). On a size tie, the set with the greater node id probes the other's block.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            visits
            for batch in align_batches_to_groups(batches, "tile")
            for visits in _generate_tile_candidates(batch, threshold)
        )

    weight = size("bitmap") + _SKETCH_OVERHEAD
    candidates = stage(
        _filter_candidate_postings(postings)
        .join(sketches, "node")
        .withColumn("weight", weight)
    )
    (total_weight,) = candidates.agg(F.sum("weight")).first()
    if not total_weight:
        return candidates.select("node", "size", "label", "block")
    tiles = _assign_tiles(
        candidates,
        group_size_limit(postings.sparkSession, total_weight, WORDS_PER_LANE),
    )
    by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
    return stage(
        by_tile.mapInArrow(
            generate_candidates, "node bigint, size bigint, label bigint, block bigint"
        ).distinct()
    )
