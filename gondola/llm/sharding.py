"""Size-balanced sharding by Karmarkar-Karp differencing, keeping each group of rows in one shard.

Groups are hashed into task-sized batches, and differencing partitions each batch into one bundle per shard.
The bundles become the indivisible items of the next level, until one task can partition all that remain. This
lets a shard-sized group get a shard to itself, which simply concatenating the per-batch results would not.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    sqrt,
    xxhash64,
)

from gondola.llm.frames import pack_row, hash_fraction, text_or_empty, unpack_row
from gondola.operators.ranking import number_rows
from gondola.workspace import stage

ROW_OVERHEAD_BYTES = 16
ITEMS_PER_TASK = 100_000

_LAST_LEVEL_BATCHES = 64


def largest_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Partition items by the largest differencing method and return each item's part index, with 0 the largest part.

    A partial partition lists its non-empty parts as (bytes, root item), largest first. The two partitions with the
    widest spread are merged, pairing the largest part of one with the smallest of the other, until one remains.
    """
    parents = np.arange(len(sizes))
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        first_unpaired = num_parts - len(second)
        second_unpaired = num_parts - len(first)
        merged = first[:first_unpaired] + second[:second_unpaired]
        for (size, item), (other_size, other_item) in zip(
            first[first_unpaired:], second[second_unpaired:][::-1], strict=True
        ):
            parents[other_item] = item
            merged.append((size + other_size, item))
        merged.sort(reverse=True)
        min_size = merged[-1][0] if len(merged) == num_parts else 0
        heapq.heappush(heap, (min_size - merged[0][0], tiebreaker, merged))
    while (parents != parents[parents]).any():
        parents = parents[parents]
    part_by_root = np.zeros(len(sizes), np.int64)
    for part, (_, item) in enumerate(heap[0][2] if heap else []):
        part_by_root[item] = part
    return part_by_root[parents]


def _partition_batches(
    items: DataFrame, num_batches: int, num_shards: int
) -> DataFrame:
    """Add a ``bundle`` column, computed as batch * num_shards + part, to items (item, size)."""

    def partition_batch(table: pa.Table) -> pa.Table:
        table = table.sort_by("item")
        bundles = table["batch"].to_numpy() * num_shards + largest_differencing(
            table["size"].to_pylist(), num_shards
        )
        return table.drop_columns("batch").append_column("bundle", pa.array(bundles))

    # Batch sizes range from near zero to twice the mean, so the next level has small bundles to balance with.
    batch_id = floor(sqrt(hash_fraction("item")) * num_batches)
    by_batch = items.withColumn("batch", batch_id).groupBy("batch")
    return stage(
        by_batch.applyInArrow(
            partition_batch, "item bigint, size bigint, bundle bigint"
        )
    )


def _assign_items_to_shards(
    items: DataFrame, max_items: int, num_shards: int, items_per_task: int
) -> DataFrame:
    """Return (item, shard) assignments for items (item, size). ``max_items`` is an upper bound on the item count."""
    num_batches = max(
        _LAST_LEVEL_BATCHES,
        math.ceil(2 * max_items / max(items_per_task, 4 * num_shards)),
    )
    bundled_items = _partition_batches(items, num_batches, num_shards)
    bundles = bundled_items.groupBy(col("bundle").alias("item")).agg(
        F.sum("size").alias("size")
    )
    if num_batches > _LAST_LEVEL_BATCHES:
        assignments = _assign_items_to_shards(
            bundles, num_batches * num_shards, num_shards, items_per_task
        )
    else:
        assignments = _partition_batches(bundles, 1, num_shards).select(
            "item", col("bundle").cast("int").alias("shard")
        )
    return bundled_items.join(
        assignments.withColumnRenamed("item", "bundle"), "bundle"
    ).select("item", "shard")


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus a fixed per-row overhead."""
    return octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    sort_key: Column,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (the row's position in its shard, by ``sort_key``) to every row.

    Differencing balances the total ``size`` per shard while keeping rows with the same ``group_key`` together.
    Null group keys form one group, a null size counts as 0, and null sort keys come first. Slots have no gaps,
    and ties and duplicate rows get consecutive slots. With fewer groups than shards the last shards are empty,
    and empty input gives empty output. Other columns are preserved; existing ``shard`` and ``slot`` columns are
    replaced. ``df`` is read twice.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = pack_row(
        df,
        item=xxhash64(group_key),
        size=coalesce(size.cast("bigint"), lit(0)),
        order=sort_key,
    )
    groups = stage(packed.groupBy("item").agg(F.sum("size").alias("size")))
    sharded = packed.join(
        _assign_items_to_shards(groups, groups.count(), num_shards, items_per_task),
        "item",
    )
    return unpack_row(
        number_rows(sharded, ["shard"], ["order", "item"], "slot"), "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents (doc_id, text) and their slots as Parquet partitioned by ``shard``. ``path`` must not exist.

    Identical texts of any length go to the same shard; null texts are grouped with empty ones.
    """
    sharded = assign_shards(
        docs, num_shards, stored_size(), text_or_empty(), col("doc_id")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
