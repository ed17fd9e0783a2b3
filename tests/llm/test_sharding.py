import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
from pyspark.sql.functions import col, length

from gondola.llm.queries import balanced_shards
from gondola.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpora import (
    assert_keeps_clashing_columns,
    table,
    with_clashing_columns,
)
from tests.support.rows import collect_rows, read_table_rows


def validated_shard_sizes(rows: list[dict], size_col: str) -> list[int]:
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in ascending order."""
    loads = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        loads[row["shard"]] += row[size_col] or 0
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(loads.values())


def test_differencing_beats_greedy_partitioning_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert np.bincount(largest_differencing(sizes, 2), sizes).tolist() == [16, 14]
    assert np.bincount(largest_differencing(sizes, 3), sizes).tolist() == [11, 11, 8]
    assert largest_differencing(sizes, 1).tolist() == [0] * 5
    assert largest_differencing([], 3).tolist() == []


def reference_differencing_loads(sizes: list[int], num_parts: int) -> list[int]:
    partial_loads = [[size] + [0] * (num_parts - 1) for size in sizes]
    while len(partial_loads) > 1:
        partial_loads.sort(key=lambda loads: loads[0] - loads[-1])
        partial_loads.append(
            sorted(
                map(int.__add__, partial_loads.pop(), reversed(partial_loads.pop())),
                reverse=True,
            )
        )
    return partial_loads[0]


def test_differencing_matches_reference_implementation():
    rng = random.Random(2)
    for _ in range(300):
        sizes = [rng.randint(1, 10**9) for _ in range(rng.randint(1, 60))]
        num_parts = rng.randint(2, 9)
        loads = np.bincount(largest_differencing(sizes, num_parts), sizes, num_parts)
        assert loads.tolist() == reference_differencing_loads(sizes, num_parts)


def test_differencing_stays_within_approximation_bound():
    rng, optimality_gaps = random.Random(3), []
    for num_parts, num_items in [(2, 11), (3, 8), (4, 7)] * 15:
        sizes = np.array([rng.randint(1, 500) for _ in range(num_items)])
        assignments = np.array(list(product(range(num_parts), repeat=num_items)))
        optimum = np.max(
            [(assignments == part) @ sizes for part in range(num_parts)], axis=0
        ).min()
        optimality_gaps.append(
            np.bincount(largest_differencing(sizes.tolist(), num_parts), sizes).max()
            / optimum
            - 1
        )
        assert 0 <= optimality_gaps[-1] <= 1 / 3 - 1 / (3 * num_parts)
    assert np.mean(optimality_gaps) < 0.01


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    rows = collect_rows(balanced_shards(spark, sample_dir))
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )
    loads = validated_shard_sizes(rows, "size")
    max_group_size = max(
        copies * (len(text) + 16) for text, copies in Counter(texts.values()).items()
    )
    assert len(loads) == 40 and loads[-1] <= max(
        max_group_size, 1.002 * sum(loads) / 40
    )


def test_multilevel_sharding_isolates_hot_key_and_balances_other_shards(spark):
    rng = random.Random(1)
    rows = [(i, i, rng.randint(1, 3_000)) for i in range(20_000)] + [
        (None, None, 5_000)
    ] * 3_000
    items_df = with_clashing_columns(
        table(spark, [*rows, (1, 1, None)], "id bigint, family bigint, bytes bigint")
    )
    sharded = collect_rows(
        assign_shards(
            items_df, 8, col("bytes"), col("family"), col("id"), items_per_task=200
        )
    )
    assert_keeps_clashing_columns(sharded)
    *other_sizes, hot_size = validated_shard_sizes(sharded, "bytes")
    assert len(sharded) == len(rows) + 1 and hot_size == 5_000 * 3_000
    assert (
        len(other_sizes) == 7
        and other_sizes[-1] - other_sizes[0] < 0.001 * other_sizes[0]
    )


def test_write_shards_round_trips_edge_case_documents(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "é" * 500_000),
        (4, "twice"),
        (4, "twice"),
        (None, "twice"),
    ]
    write_shards(table(spark, rows), str(tmp_path / "shards"), 5)
    written = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    )
    expected = [(3, 0, 0), (None, 1, 0), (4, 1, 1), (4, 1, 2), (1, 2, 0), (2, 2, 1)]
    assert [(row["doc_id"], row["shard"], row["slot"]) for row in written] == expected
    assert Counter(row["text"] for row in written) == Counter(text for _, text in rows)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(
        table(spark, []), 4, length("text"), col("text"), col("doc_id")
    ).isEmpty()
