"""Approximate nearest-neighbour text search by trigram Jaccard similarity, using MinHash LSH (Broder, 1997)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    size,
)

from gondola.functions.text import jaccard_similarity, extract_trigrams
from gondola.operators.batches import with_column_once, look_up, union_batches
from gondola.operators.ranking import first_per_key
from gondola.workspace import materialize

# LSH parameters as (bands, hash counts at which a band emits a bucket key). Nested buckets get progressively narrower
# (Bawa et al., 2005). In loose buckets, a pair collides with probability 0.99 at similarity 0.7 and 0.01 at 0.3.
_NESTED_LSH_PARAMS = (8, (8, 14, 24, 40))
_LOOSE_LSH_PARAMS = (56, (7,))

# Maximum similarity gap allowed between the returned match and the best match.
SIMILARITY_TOLERANCE = 0.05

_SEED = 42


def _assign_lsh_buckets(
    df: DataFrame, num_bands: int, depths: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per LSH ``bucket`` of the text in its first column."""
    multipliers = np.random.default_rng(_SEED).integers(
        2**64, size=(num_bands, max(depths)), dtype="u8"
    ) | np.uint64(1)

    @arrow_udf("array<bigint>")
    def compute_bucket_keys(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        end_offsets = np.cumsum([len(text) for text in texts])
        char_codes = np.frombuffer("".join([*texts, "  "]).encode(), "u1").astype("u8")
        # Pack all trigrams of the batch into one array, dropping the two that span each text boundary.
        trigrams = np.delete(
            char_codes[:-2] << 16 | char_codes[1:-1] << 8 | char_codes[2:],
            np.r_[end_offsets - 2, end_offsets - 1],
        )
        start_offsets = np.r_[0, end_offsets[:-1]] - 2 * np.arange(len(texts))
        trigrams *= multipliers[0, 0]
        trigrams ^= trigrams >> 32
        keys = []
        for band in multipliers:
            key = np.zeros(len(texts), "u8")
            for depth, multiplier in enumerate(band, 1):
                key = key * multiplier + np.minimum.reduceat(
                    trigrams * multiplier, start_offsets
                )
                if depth in depths:
                    keys.append(key)
        flat_keys = np.column_stack(keys).ravel().view("i8")
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_keys) + 1, len(keys)), flat_keys
        )

    return df.withColumn("bucket", explode(compute_bucket_keys(df.columns[0])))


def _select_best_match(pairs: DataFrame) -> DataFrame:
    return first_per_key(pairs, ["form"], [desc("similarity"), "match"])


def _select_best_verified_match(pairs: DataFrame, threshold: float) -> DataFrame:
    with_trigrams = (
        pairs.select("form", "match")
        .distinct()
        .withColumns(
            {"own": extract_trigrams("form"), "other": extract_trigrams("match")}
        )
    )
    scored = with_column_once(
        with_trigrams, "similarity", jaccard_similarity(col("own"), col("other"))
    ).drop("own", "other")
    return _select_best_match(scored.filter(col("similarity") >= threshold))


def find_nearest_texts(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Match each query to a candidate within ``SIMILARITY_TOLERANCE`` of the best, if any reaches ``threshold``.

    Both inputs must have distinct ASCII texts in ``form``, and the threshold should be at least 0.7. Returns form,
    ``match`` and their exact similarity. A match is final only once no candidate can improve on it by more than
    the tolerance:

    1. Exact matches are found with an equi-join.
    2. Each unmatched query is compared with one representative from each of its nested buckets. The cost
       per query is constant, regardless of how many near-duplicates there are.
    3. The remaining queries are compared with every candidate in their loose buckets whose trigram count
       allows a sufficiently better match.
    """
    pending_queries = queries.select("form").filter("length(form) >= 3")
    candidate_texts = candidates.selectExpr("form AS match").filter(
        "length(match) >= 3"
    )
    joined = materialize(
        pending_queries.join(candidate_texts, expr("form = match"), "left")
    )
    exact_matches = joined.filter("match IS NOT NULL").withColumn(
        "similarity", lit(1.0)
    )

    pending_queries = joined.filter("match IS NULL").select("form")
    representatives = (
        _assign_lsh_buckets(candidate_texts, *_NESTED_LSH_PARAMS)
        .groupBy("bucket")
        .agg(F.min("match").alias("match"))
    )
    candidate_pairs = look_up(
        _assign_lsh_buckets(pending_queries, *_NESTED_LSH_PARAMS),
        representatives,
        ["bucket"],
    )
    near_matches = materialize(_select_best_verified_match(candidate_pairs, threshold))

    min_similarity = greatest(
        lit(threshold), col("similarity") + SIMILARITY_TOLERANCE
    ).alias("needed")
    pending_queries = pending_queries.join(near_matches, "form", "left").select(
        "form", min_similarity, size(extract_trigrams("form")).alias("size")
    )
    candidate_texts = candidate_texts.withColumn(
        "match_size", size(extract_trigrams("match"))
    )
    query_buckets = _assign_lsh_buckets(
        pending_queries.filter("needed < 1"), *_LOOSE_LSH_PARAMS
    )
    candidate_buckets = _assign_lsh_buckets(candidate_texts, *_LOOSE_LSH_PARAMS)
    candidate_pairs = query_buckets.join(candidate_buckets, "bucket").filter(
        "least(size, match_size) / greatest(size, match_size) >= needed"
    )
    return _select_best_match(
        union_batches(
            exact_matches,
            near_matches,
            _select_best_verified_match(candidate_pairs, threshold),
        )
    )
