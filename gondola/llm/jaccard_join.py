"""Exact Jaccard similarity join on word shingles, for finding pairs and groups of similar documents.

1. Identical sets are deduplicated, and sets with too many unique shingles to have a link are filtered out.
2. The remaining sets are sorted rarest shingle first. Two linked sets must share a shingle in their prefixes.
3. Each set is assigned to a bounded-size block based on its leader, the most typical set among those indexed under
   its prefix shingles. Each block is an inverted index whose members are linked by T-occurrence search.
4. Each set then probes every other block in which a prefix shingle matches a set that is not yet connected to it
   and passes the sketch filter. Near misses are thus rejected by sketch, without shuffling the full sets.

Shingles are compared by 64-bit hash, so the overlap of two sets of n shingles is miscounted with a
probability of about n^2 / 2^64.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gondola.llm.arrays import (
    to_list_array,
    iter_byte_slices,
    lengths_to_offsets,
    run_lengths,
    align_batches_to_groups,
)
from gondola.llm.divide_skip import Tile
from gondola.llm.frames import (
    digest,
    group_size_limit,
    pack_row,
    text_or_empty,
    unpack_row,
)
from gondola.llm.set_sketches import parity_bitmaps
from gondola.llm.shingles import shingle_set, shingle_sets
from gondola.llm.visits import IS_HOST, MAY_MEET_HOST, plan_visits, load_sketches
from gondola.operators.batches import look_up, union_batches
from gondola.operators.graphs import connected_components
from gondola.workspace import broadcast_if_small, stage

SHINGLES_PER_BLOCK = 500_000

# Fraction of shingles sampled for prefiltering, on top of the fraction by which two linked sets may differ.
_SCREENING_MARGIN = 0.12
# Fixed overhead in shingles added to each set's size, which also bounds the number of small sets in a block.
_SET_OVERHEAD = 200
_LINKS_PER_BATCH = 100_000

_LinkFinder = Callable[[Tile, int], Iterator[tuple[int, int, int]]]


def _shingle_profile(text: Column, n: int, sample_fraction: float) -> Column:
    """Return the size and digest of a text's shingle set, plus a hash-based sample of its shingles."""

    def profile_slice(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, n)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()
            for start, end in pairwise(offsets)
        ]
        is_sampled = shingles & 0xFFFF < sample_fraction * 2**16
        sampled = to_list_array(
            shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets]
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), digests, sampled], ["size", "set_key", "screened"]
        )

    @arrow_udf("struct<size: bigint, set_key: binary, screened: array<bigint>>")
    def compute_profiles(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [profile_slice(texts[row_slice]) for row_slice in iter_byte_slices(texts)]
        )

    return compute_profiles(text)


def _max_missing_shingles(threshold: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a linked set."""
    return expr(
        f"size * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )


def _prefilter_documents(docs: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return (doc_id, text_key, size, serial, node, may_link) per document.

    ``node`` is the serial of the representative document for that shingle set.
    """
    profile = _shingle_profile(text_or_empty(), n, 1 - threshold + _SCREENING_MARGIN)
    profiles = stage(
        docs.select(
            "doc_id",
            digest(text_or_empty()).alias("text_key"),
            profile.alias("profile"),
        )
        .select("doc_id", "text_key", "profile.*")
        .withColumn("serial", monotonically_increasing_id())
    )
    unique_counts = (
        profiles.select("serial", explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("serial").alias("serial"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("serial")
        .agg(count("*").alias("own"))
    )
    nodes = (
        profiles.filter("size > 0")
        .groupBy("set_key")
        .agg(F.min("serial").alias("node"))
    )
    joined = look_up(
        profiles.drop("screened").join(unique_counts, "serial", "left"),
        nodes,
        ["set_key"],
        "left",
    )
    may_link = col("node").eqNullSafe(col("serial")) & (
        coalesce("own", lit(0)) <= _max_missing_shingles(threshold)
    )
    node = coalesce("node", "serial").alias("node")
    return stage(
        joined.select(
            "doc_id", "text_key", "size", "serial", node, may_link.alias("may_link")
        )
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Stage (node, size, own, bitmap, oddness, prefix) for the sets that share enough shingles to have a link.

    ``own`` counts the shingles unique to the set, ``bitmap`` is a sketch of its shared shingles, and ``prefix`` lists
    the rarest shared shingles. ``oddness`` is a rarity score, low when even the set's rarest shingles are common.
    """

    @arrow_udf("array<bigint>")
    def compute_bitmaps(shingles: pa.Array, max_missing: pa.Array) -> pa.Array:
        return parity_bitmaps(shingles, max_missing.to_numpy())

    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    ranked = look_up(postings, shared_shingles, ["shingle"]).groupBy("node", "size")
    ranked = ranked.agg(
        sort_array(collect_list(struct("holders", "shingle"))).alias("shared")
    )
    prefixes = (
        ranked.withColumn("own", col("size") - size("shared"))
        .filter(col("own") <= _max_missing_shingles(threshold))
        .withColumn(
            "prefix",
            F.slice(
                "shared",
                1,
                (_max_missing_shingles(threshold) + 1 - col("own")).cast("int"),
            ),
        )
    )
    rarity = aggregate(
        "prefix.holders",
        col("own").cast("double"),
        lambda total, frequency: total + 1 / frequency,
    )
    return stage(
        prefixes.select(
            *("node", "size", "own"),
            compute_bitmaps("shared.shingle", _max_missing_shingles(threshold)).alias(
                "bitmap"
            ),
            (rarity / col("size")).alias("oddness"),
            col("prefix.shingle").alias("prefix"),
        )
    )


def _postings(
    prefixes: DataFrame, threshold: Fraction, *extra_columns: str
) -> DataFrame:
    """Explode each prefix into one row (node, size, shingle, reach, previous) per shingle, plus ``extra_columns``.

    ``reach`` is the size of the largest set that can be linked to this one if ``shingle`` is the rarest they share.
    ``previous`` is the preceding prefix shingle or, for the first shingle, a sentinel unique to the set.
    """
    overlap_ratio = threshold / (1 + threshold)
    max_size_expr = f"(size - own - place) * {overlap_ratio.denominator} div {overlap_ratio.numerator} - size AS reach"
    with_previous = arrays_zip(
        "prefix",
        expr("slice(array_prepend(prefix, node), 1, size(prefix)) AS previous"),
    )
    exploded = prefixes.select(
        "node",
        "size",
        "own",
        *extra_columns,
        posexplode(with_previous).alias("place", "step"),
    )
    return exploded.selectExpr(
        "node",
        "size",
        "step.prefix AS shingle",
        max_size_expr,
        "step.previous",
        *extra_columns,
    )


def _split_large_groups(
    df: DataFrame, group: str, shingles_per_block: int
) -> DataFrame:
    """Add a salt column ``shift`` to staged rows (node, size, group) to split groups exceeding ``group_size_limit``."""
    total_size = F.sum(col("size") + _SET_OVERHEAD)
    limit = group_size_limit(
        df.sparkSession, df.agg(total_size).first()[0] or 0, shingles_per_block
    )
    with_salt_counts = look_up(
        df, df.groupBy(group).agg(ceil(total_size / limit).alias("shifts")), [group]
    )
    return stage(
        with_salt_counts.withColumn("shift", pmod(xxhash64("node"), "shifts")).drop(
            "shifts"
        )
    )


def _assign_blocks(
    prefixes: DataFrame, threshold: Fraction, shingles_per_block: int
) -> DataFrame:
    """Return (node, label, leader, block) for the sets that are indexed (``IS_HOST``) or may match an indexed set.

    Each set's label is initialized to its own node ID.
    """
    postings = _postings(prefixes, threshold, "oddness")
    agg_exprs = [
        "min(struct(oddness, node)) AS leader",
        "min(size) AS host_size",
        "max(reach) AS host_reach",
    ]
    leaders = postings.filter(IS_HOST).groupBy("shingle").agg(*map(expr, agg_exprs))
    candidates = look_up(postings, leaders, ["shingle"]).filter(MAY_MEET_HOST)
    node_leaders = stage(
        candidates.groupBy("node", "size").agg(F.min("leader")["node"].alias("leader"))
    )
    salted = _split_large_groups(node_leaders, "leader", shingles_per_block)
    return salted.select(
        "node",
        col("node").alias("label"),
        "leader",
        xxhash64("leader", "shift").alias("block"),
    )


def _plan_block_probes(
    prefixes: DataFrame, block_members: DataFrame, threshold: Fraction
) -> DataFrame:
    postings = _postings(
        prefixes.join(block_members, "node"), threshold, "label", "block"
    )
    return plan_visits(
        postings, prefixes.select("node", "size", "own", "bitmap"), threshold
    )


def _with_sketches(sets: DataFrame, prefixes: DataFrame) -> DataFrame:
    return sets.join(prefixes.select("node", "own", "bitmap"), "node")


def _search_tiles(
    seats: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    find: _LinkFinder,
    among_members: bool,
) -> DataFrame:
    """Run ``find`` on each tile and return the links (label, other, overlap).

    ``seats`` holds the tile assignments (tile, is_member, node, label).
    """

    def search_tile(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        num_probes = len(batch) - pc.sum(batch["is_member"]).as_py()
        tokens = batch["shingles"].flatten().to_numpy()
        labels = batch["label"].to_numpy()
        tile = Tile(tokens, load_sketches(batch, threshold), labels, num_probes)
        return find(tile, len(batch) if among_members else num_probes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "tile"):
            tile_ranges = pairwise(
                lengths_to_offsets(run_lengths(batch["tile"].to_numpy()))
            )
            links = (
                link
                for start, end in tile_ranges
                for link in search_tile(batch[start:end])
            )
            while chunk := list(islice(links, _LINKS_PER_BATCH)):
                yield pa.record_batch(
                    list(np.array(chunk, np.int64).T), ["label", "other", "overlap"]
                )

    tiles = (
        seats.join(sets, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "is_member")
    )
    return tiles.mapInArrow(
        search_partition, "label bigint, other bigint, overlap bigint"
    )


def _tile_assignments(df: DataFrame, tile: Column, is_member: bool) -> DataFrame:
    return df.select(
        tile.alias("tile"), lit(is_member).alias("is_member"), "node", "label"
    )


def _cross_block_assignments(
    probes: DataFrame, block_members: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Assign cross-block probes to salted tiles, replicating each block's members once per salt value."""
    salted_probes = _split_large_groups(probes, "block", shingles_per_block)
    tile = xxhash64("block", "shift")
    replicated_members = block_members.join(
        salted_probes.select("block", "shift").distinct(), "block"
    )
    return union_batches(
        _tile_assignments(replicated_members, tile, True),
        _tile_assignments(salted_probes, tile, False),
    )


def _propagate_labels(block_members: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links.select("label", "other")).withColumnRenamed(
        "node", "label"
    )
    joined = block_members.join(components, "label", "left")
    return stage(
        joined.select("node", "block", coalesce("component", "label").alias("label"))
    )


def _label_connected_sets(
    sets: DataFrame, threshold: Fraction, shingles_per_block: int
) -> DataFrame:
    """Label sets (node, size, shingles) by connected component as (node, label). Isolated sets may be omitted."""
    prefixes = _build_prefixes(sets, threshold)
    search = partial(
        _search_tiles,
        sets=_with_sketches(sets, prefixes),
        threshold=threshold,
        find=Tile.spanning_links,
    )
    block_members = _assign_blocks(prefixes, threshold, shingles_per_block)
    leaders = block_members.selectExpr(
        "block", "leader AS node", "leader AS label"
    ).distinct()
    within_block = union_batches(
        _tile_assignments(block_members, col("block"), True),
        _tile_assignments(leaders, col("block"), False),
    )
    block_members = _propagate_labels(
        block_members, search(within_block, among_members=True)
    )

    probes = _plan_block_probes(prefixes, block_members, threshold)
    if not probes.isEmpty():
        cross_block = _cross_block_assignments(
            probes, block_members, shingles_per_block
        )
        block_members = _propagate_labels(
            block_members, search(cross_block, among_members=False)
        )
    return block_members.select("node", "label")


def _find_set_links(
    sets: DataFrame, threshold: Fraction, shingles_per_block: int
) -> DataFrame:
    """Return each link (label, other, overlap) between sets (node, size, shingles) once. Labels are node IDs."""
    prefixes = _build_prefixes(sets, threshold)
    search = partial(
        _search_tiles,
        sets=_with_sketches(sets, prefixes),
        threshold=threshold,
        find=Tile.all_links,
    )
    block_members = _assign_blocks(prefixes, threshold, shingles_per_block)
    within_block = _tile_assignments(block_members, col("block"), True)
    cross_block = _cross_block_assignments(
        _plan_block_probes(prefixes, block_members, threshold),
        block_members,
        shingles_per_block,
    )
    return stage(
        union_batches(
            search(within_block, among_members=True),
            search(cross_block, among_members=False),
        )
    )


def _validate_threshold(n: int, similarity: float) -> Fraction:
    if n < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "Shingles need at least one word, and the similarity must lie in (0, 1]."
        )
    return Fraction(similarity).limit_denominator(10**6)


def _build_candidate_sets(docs: DataFrame, profiles: DataFrame, n: int) -> DataFrame:
    """Return (node, size, shingles) for the rows from ``_prefilter_documents`` that may have a link."""
    candidates = broadcast_if_small(
        profiles.filter("may_link").select("text_key", "node", "size")
    )
    texts = docs.select(digest(text_or_empty()).alias("text_key"), "text").join(
        candidates, "text_key"
    )
    return stage(
        texts.dropDuplicates(["node"]).select(
            "node", "size", shingle_set(col("text"), n).alias("shingles")
        )
    )


def _label_documents(
    docs: DataFrame, n: int, similarity: float, shingles_per_block: int
) -> DataFrame:
    """Label each document with its connected component, returning (doc_id, text_key, size, label)."""
    threshold = _validate_threshold(n, similarity)
    profiles = _prefilter_documents(docs, n, threshold)
    labelled = profiles.join(
        _label_connected_sets(
            _build_candidate_sets(docs, profiles, n), threshold, shingles_per_block
        ),
        "node",
        "left",
    )
    return labelled.select(
        "doc_id", "text_key", "size", coalesce("label", "node").alias("label")
    )


class SimilarPairs(NamedTuple):
    """Result of ``find_similar_pairs``.

    ``pairs`` has (class_id, other_class_id, similarity) and ``members`` has (doc_id, n_shingles, class_id, n_links).
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    n: int = 5,
    similarity: float = 0.8,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> SimilarPairs:
    """Return the links that define the groups in ``find_similarity_groups``, with their Jaccard similarities.

    Rows with identical shingle sets form an equivalence class identified by its smallest doc_id, so duplicates are
    never expanded into pairs. Each pair of linked classes appears once, with the smaller ID first. ``n_links`` counts
    the other rows linked to a row, including those in its own class. A row with no words has no class and no links,
    and a class whose doc_ids are all null has a null ID. Other edge cases are handled as in ``find_similarity_groups``.

    Cost grows with the number of pairs returned. If you only need to group many near-duplicates,
    ``find_similarity_groups`` is far cheaper.
    """
    threshold = _validate_threshold(n, similarity)
    profiles = _prefilter_documents(docs, n, threshold)
    links = _find_set_links(
        _build_candidate_sets(docs, profiles, n), threshold, shingles_per_block
    )
    by_set = profiles.filter("size > 0").groupBy("node", "size")
    classes = stage(
        by_set.agg(F.min("doc_id").alias("class_id"), count("*").alias("copies"))
    )

    def alias_classes(join_key: str, struct_name: str) -> DataFrame:
        return classes.select(
            col("node").alias(join_key),
            struct("class_id", "size", "copies").alias(struct_name),
        )

    class_links = links.join(alias_classes("label", "one"), "label").join(
        alias_classes("other", "two"), "other"
    )
    class_ids = sort_array(array("one.class_id", "two.class_id"))
    jaccard = expr("overlap / (one.size + two.size - overlap) AS similarity")
    link_counts = class_links.selectExpr(
        "stack(2, label, two.copies, other, one.copies) AS (node, partners)"
    )
    class_stats = classes.join(
        link_counts.groupBy("node").agg(F.sum("partners").alias("partners")),
        "node",
        "left",
    )
    members = look_up(profiles, class_stats.drop("size"), ["node"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "class_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
    )
    return SimilarPairs(
        class_links.select(
            class_ids[0].alias("class_id"),
            class_ids[1].alias("other_class_id"),
            jaccard,
        ),
        members,
    )


def find_similarity_groups(
    docs: DataFrame,
    n: int = 5,
    similarity: float = 0.8,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Group documents (doc_id, text) by similarity, returning (doc_id, n_shingles, component_id) per input row.

    Two documents are linked if their sets of ``n``-word shingles have a Jaccard similarity greater than or equal to
    ``similarity``. ``component_id`` is the smallest doc_id in the connected component, including the document's own.
    A text that is null or has no words has no shingles and no links; long texts are not truncated.
    Rows are compared by text alone, so duplicate rows are linked but rows that only share an ID are not.
    A row with a null ID can connect other rows but never supplies the component ID. Other columns are ignored, and
    empty input produces empty output.
    """
    labelled = _label_documents(docs, n, similarity, shingles_per_block)
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return look_up(labelled, component_ids, ["label"]).select(
        "doc_id", col("size").alias("n_shingles"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    similarity: float = 0.8,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Deduplicate each group from ``find_similarity_groups`` to one row with the smallest doc_id, keeping all columns.

    Documents with no words belong to no group and are always kept.
    """
    doc_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_key")
    labelled = _label_documents(docs, n, similarity, shingles_per_block).filter(
        "size > 0"
    )
    members = labelled.groupBy("label", doc_key.alias("identity")).agg(
        count("*").alias("rows")
    )
    representatives = members.groupBy("label").agg(F.min("identity").alias("first"))
    flagged = look_up(members, representatives, ["label"]).selectExpr(
        "identity", "rows", "identity = first AS is_first"
    )
    duplicate_keys = broadcast_if_small(
        flagged.filter("NOT is_first OR rows > 1").drop("rows")
    )

    keyed = pack_row(docs, doc_id=col("doc_id"), text_key=digest(text_or_empty()))
    joined = keyed.select("row", doc_key.alias("identity")).join(
        duplicate_keys, "identity", "left"
    )
    return unpack_row(
        joined.filter("is_first IS NULL").unionByName(
            joined.filter("is_first").dropDuplicates(["identity"])
        )
    )
