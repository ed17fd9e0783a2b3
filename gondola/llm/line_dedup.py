"""Cross-document line deduplication using a sharded minimal perfect hash index.

Each line is identified by a 128-bit hash of its normalised key. Hashes that occur in two or more documents are
partitioned into shards. Within a shard, a perfect hash maps each key to a slot in arrays of fingerprints, document
counts and retained document ids, using about 24 bytes per line. The false positive probability is 2^-64.

Line text is never joined. A small index is broadcast, so the documents are not shuffled at all. For a larger index,
the line hashes are shuffled to the matching shards and the line numbers to drop are joined back to the documents.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from gondola.functions.binding import let
from gondola.llm.arrays import (
    to_list_array,
    iter_byte_slices,
    lengths_to_offsets,
    positions_within_groups,
    run_lengths,
)
from gondola.llm.frames import pack_row, text_or_empty, unpack_row
from gondola.llm.perfect_hash import PerfectHash
from gondola.operators.batches import look_up
from gondola.workspace import broadcast_if_small, stage

MIN_KEY_LENGTH = 20
MIN_DOCUMENTS = 3
KEYS_PER_SHARD = 2**17
PROBES_PER_TASK = 2**19
MAX_BROADCAST_INDEX_BYTES = 32 * 2**20

_HASH_KEYS = ("line's own shard", "line fingerprint")
_NO_ID = -(2**63)
_ARRAYS = {
    "words": "<u8",
    "level_words": "<i8",
    "fingerprints": "<i8",
    "counts": "<i8",
    "keepers": "<i8",
}


class Shard(NamedTuple):
    """An index shard: a perfect hash plus the fingerprint, document count and largest doc_id for each slot."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of_row(cls, row: dict) -> "Shard":
        """Deserialise a shard from a row of ``build_line_index`` output."""
        words, level_words, *slot_arrays = [
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAYS.items()
        ]
        return cls(PerfectHash(words, level_words), *slot_arrays)

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop from their documents."""
        slots = self.perfect_hash.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def _hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, line number and two 64-bit hash halves of each line whose key meets ``min_length``."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    is_long = pc.utf8_length(keys).to_numpy() >= min_length
    key_bytes = keys.filter(is_long).cast(pa.binary()).to_numpy(zero_copy_only=False)
    halves = [
        pd.util.hash_array(key_bytes, hash_key=key, categorize=False)
        for key in _HASH_KEYS
    ]
    line_nums = positions_within_groups(pc.list_value_length(lines).to_numpy()).astype(
        np.int32
    )
    return (
        pc.list_parent_indices(lines).to_numpy()[is_long],
        line_nums[is_long],
        np.column_stack(halves).view(np.int64),
    )


def _to_hash_matrix(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["address"].to_numpy(), rows["fingerprint"].to_numpy()])


def _non_null_doc_id() -> Column:
    return coalesce(col("doc_id").cast("bigint"), lit(_NO_ID))


def _explode_line_hashes(docs: DataFrame, min_length: int, distinct: bool) -> DataFrame:
    """Explode ``text`` into (number, address, fingerprint) per line, or per distinct key, keeping the other columns."""
    base_schema = docs.drop("text").schema

    def explode_slice(rows: pa.RecordBatch) -> pa.RecordBatch:
        doc_idx, line_nums, hashes = _hash_lines(rows["text"], min_length)
        lines = pd.DataFrame(
            {
                "owner": doc_idx,
                "number": line_nums,
                "address": hashes[:, 0],
                "fingerprint": hashes[:, 1],
            }
        )
        if distinct:
            lines = lines.drop_duplicates(["owner", "address", "fingerprint"])
        parent_rows = rows.select(base_schema.names).take(lines.pop("owner").to_numpy())
        return pa.record_batch(
            [*parent_rows.columns, *[lines[name] for name in lines]],
            [*base_schema.names, *lines],
        )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            explode_slice(batch[rows])
            for batch in batches
            for rows in iter_byte_slices(batch["text"])
        )

    return docs.mapInArrow(
        explode_batches,
        f"{base_schema.toDDL()}, number int, address bigint, fingerprint bigint",
    )


def build_line_index(
    docs: DataFrame,
    min_length: int = MIN_KEY_LENGTH,
    keys_per_shard: int = KEYS_PER_SHARD,
) -> DataFrame:
    """Index the line keys of at least ``min_length`` code points found in two or more documents, one row per shard.

    The index works with any ``min_documents`` threshold; see ``find_repeated_lines`` for how input rows are handled.
    It can be saved as Parquet and reused to remove the same lines from new documents.
    """
    hashes_df = _explode_line_hashes(
        docs.select(_non_null_doc_id().alias("doc_id"), text_or_empty().alias("text")),
        min_length,
        True,
    )
    counts_df = hashes_df.groupBy("address", "fingerprint").agg(
        count("*").alias("count"), F.max("doc_id").alias("keeper")
    )
    repeated_df = stage(counts_df.where("count > 1"))
    shards = repeated_df.count() // keys_per_shard + 1

    def build_shard(keys: pa.Table) -> pa.Table:
        perfect_hash = PerfectHash.over(_to_hash_matrix(keys))
        keys_by_slot = keys.take(np.argsort(perfect_hash.slots(_to_hash_matrix(keys))))
        slot_arrays = [
            keys_by_slot[name].to_numpy() for name in ("fingerprint", "count", "keeper")
        ]
        arrays = zip(
            _ARRAYS.items(),
            [perfect_hash.words, perfect_hash.level_words, *slot_arrays],
            strict=True,
        )
        serialised = {
            name: [values.astype(dtype).tobytes()] for (name, dtype), values in arrays
        }
        return pa.table({"shard": keys["shard"][:1], **serialised})

    by_shard = repeated_df.withColumn("shard", pmod("address", lit(shards))).groupBy(
        "shard"
    )
    index_df = by_shard.applyInArrow(
        build_shard,
        ", ".join(["shard bigint", *[f"{name} binary" for name in _ARRAYS]]),
    )
    return stage(
        index_df.withColumns({"shards": lit(shards), "min_length": lit(min_length)})
    )


def _probe_by_broadcast(
    rows: DataFrame, index: DataFrame, shards: int, min_length: int, min_documents: int
) -> DataFrame:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(
        index.toArrow().to_pylist()
    )

    def probe_slice(
        shards_by_id: dict[int, Shard], doc_ids: np.ndarray, texts: pa.Array
    ) -> pa.Array:
        doc_idx, line_nums, hashes = _hash_lines(texts, min_length)
        shard_ids = hashes[:, 0] % shards
        is_dropped = np.zeros(len(doc_idx), bool)
        order = np.argsort(shard_ids)
        for line_idx in np.split(
            order, lengths_to_offsets(run_lengths(shard_ids[order]))
        )[1:-1]:
            if shard := shards_by_id.get(shard_ids[line_idx[0]]):
                is_dropped[line_idx] = shard.drops(
                    hashes[line_idx], doc_ids[doc_idx[line_idx]], min_documents
                )
        return to_list_array(
            line_nums[is_dropped],
            lengths_to_offsets(np.bincount(doc_idx[is_dropped], minlength=len(texts))),
        )

    @arrow_udf("array<int>")
    def probe(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        shards_by_id = {
            row["shard"]: Shard.of_row(row) for row in broadcast_index.value
        }
        ids = doc_ids.to_numpy()
        return pa.concat_arrays(
            [
                probe_slice(shards_by_id, ids[chunk], texts[chunk])
                for chunk in iter_byte_slices(texts)
            ]
        )

    return rows.select("row", probe("doc_id", "text").alias("dropped_lines"))


def _probe_by_shuffle(
    rows: DataFrame, index: DataFrame, shards: int, min_length: int, min_documents: int
) -> DataFrame:
    """Probe the index with a cogroup. To handle skew, hot shards are replicated and their probes salted by ``lane``."""

    def probe(probes: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not (probes and shard_rows):
            return pa.table({})
        shard = Shard.of_row(shard_rows.to_pylist()[0])
        is_dropped = shard.drops(
            _to_hash_matrix(probes), probes["doc_id"].to_numpy(), min_documents
        )
        return probes.select(["doc_id", "text_hash", "number"]).filter(is_dropped)

    rows = rows.withColumn("text_hash", xxhash64("text"))
    join_keys = ["doc_id", "text_hash"]
    probes_df = _explode_line_hashes(
        rows.select(*join_keys, "text"), min_length, distinct=False
    )
    routing_cols = {
        "shard": pmod("address", lit(shards)),
        "serial": monotonically_increasing_id(),
    }
    probes_df = stage(probes_df.withColumns(routing_cols))
    salt_counts_df = broadcast_if_small(
        probes_df.groupBy("shard").agg(
            ceil(count("*") / PROBES_PER_TASK).alias("lanes")
        )
    )
    salted_df = probes_df.join(salt_counts_df, "shard").withColumn(
        "lane", pmod(xxhash64("serial"), "lanes")
    )
    replicas_df = index.join(salt_counts_df, "shard").withColumn(
        "lane", explode(expr("sequence(0L, lanes - 1)"))
    )
    cogrouped = (
        salted_df.drop("serial", "lanes")
        .groupBy("shard", "lane")
        .cogroup(replicas_df.groupBy("shard", "lane"))
    )
    matches_df = cogrouped.applyInArrow(
        probe, "doc_id bigint, text_hash bigint, number int"
    )
    dropped_df = matches_df.groupBy(*join_keys).agg(
        sort_array(collect_set("number")).alias("numbers")
    )
    return look_up(rows, dropped_df, join_keys, "left").select(
        "row", coalesce("numbers", array()).alias("dropped_lines")
    )


def _probe_index(
    docs: DataFrame,
    min_documents: int,
    index: DataFrame | None,
    max_broadcast_bytes: int,
) -> DataFrame:
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents hold it.")
    index = build_line_index(docs) if index is None else index
    total_bytes = F.sum(sum(length(name).cast("bigint") for name in _ARRAYS))
    index_bytes, shards, min_length = index.agg(
        total_bytes, F.max("shards"), F.max("min_length")
    ).first()
    rows = pack_row(docs, doc_id=_non_null_doc_id(), text=text_or_empty())
    if not index_bytes:
        return rows.select("row", array().cast("array<int>").alias("dropped_lines"))
    probe_fn = (
        _probe_by_broadcast if index_bytes <= max_broadcast_bytes else _probe_by_shuffle
    )
    return probe_fn(rows, index, shards, min_length, min_documents)


def find_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_INDEX_BYTES,
) -> DataFrame:
    """Add ``dropped_lines``, the sorted zero-based line numbers to remove, to documents (doc_id, text).

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key is
    in ``index`` and occurs in at least ``min_documents`` documents, all its lines are dropped, except in the document
    with the largest doc_id. ``index`` defaults to ``build_line_index(docs)``.

    Null or empty text counts as one empty line, and long text is not truncated. Each row is a separate document, so
    duplicate rows all count, and rows tied for the largest id all keep the line. Null ids sort lowest. Other columns
    are preserved, but an existing ``dropped_lines`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return unpack_row(
        _probe_index(docs, min_documents, index, max_broadcast_bytes), "dropped_lines"
    )


def remove_lines(text: Column, line_nums: Column) -> Column:
    """Remove the given lines from ``text``. If ``line_nums`` is empty, the text is unchanged, even if null."""

    def join_remaining(lines: Column) -> Column:
        remaining_nums = array_except(sequence(lit(0), size(lines) - 1), line_nums)
        return array_join(
            transform(remaining_nums, lambda line_num: lines[line_num]), "\n"
        )

    return when(size(line_nums) > 0, let(split(text, "\n"), join_remaining)).otherwise(
        text
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    index: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_INDEX_BYTES,
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines``, preserving all rows and columns.

    Text becomes an empty string if all its lines are removed. Null text stays null.
    """
    text = remove_lines(col("row.text"), col("dropped_lines"))
    probed_df = _probe_index(docs, min_documents, index, max_broadcast_bytes)
    return unpack_row(probed_df.select(col("row").withField("text", text).alias("row")))
