"""Exact similarity join on token sets, using prefix filtering to avoid a cross join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gondola.functions.text import jaccard_similarity
from gondola.operators.batches import with_column_once, look_up
from gondola.workspace import materialize

# Pairs of (maximum set size, tokens per signature); larger sets use single-token signatures. Longer
# signatures are more selective, but a large set would generate too many of them.
_SIGNATURE_LENGTHS = ((24, 4), (60, 3), (250, 2))


def _signature_length(size: Column) -> Column:
    length = lit(1)
    for max_size, token_count in reversed(_SIGNATURE_LENGTHS):
        length = when(size <= max_size, token_count).otherwise(length)
    return length


def _signatures(sorted_tokens: Column, overlap: Column, length: Column) -> Column:
    """Hash every combination of ``length`` tokens that could be the rarest ones shared with a matching set.

    A set that shares ``overlap`` tokens has at most ``size - overlap`` unmatched tokens, so the rarest
    shared tokens lie within a prefix of ``size - overlap + length`` tokens.
    """

    def extend_combinations(acc: Column, token: Column) -> Column:
        extended = transform(
            F.filter(acc, lambda combo: combo["length"] < length),
            lambda combo: struct(
                (combo["length"] + 1).alias("length"),
                xxhash64(combo["hash"], token).alias("hash"),
            ),
        )
        return concat(acc, extended)

    initial = expr(
        "CAST(array(struct(0, 0)) AS array<struct<length int, hash bigint>>)"
    )
    combos = aggregate(
        F.slice(sorted_tokens, 1, F.size(sorted_tokens) - overlap + length),
        initial,
        extend_combinations,
    )
    return F.filter(combos, lambda combo: combo["length"] == length)["hash"]


def _ceil_times(ratio: Fraction, size: Column) -> Column:
    return floor(
        (size * ratio.numerator + ratio.denominator - 1) / ratio.denominator
    ).cast("int")


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by ascending document frequency. ``collect_list`` is bounded by the set's size."""
    occurrences = sets.select("set_id", "owner", explode("tokens").alias("token"))
    return (
        look_up(occurrences, occurrences.groupBy("token").count(), ["token"])
        .groupBy("set_id", "owner")
        .agg(expr("sort_array(collect_list(struct(count, token))).token AS tokens"))
    )


def _generate_candidate_pairs(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (set_a, set_b) that share a signature, where set_a is the smaller set."""
    tokens, size = col("tokens"), F.size("tokens")

    def min_overlap_as_smaller(set_size: Column) -> Column:
        return _ceil_times(2 * threshold / (1 + threshold), set_size)

    def get_signature_length(smaller_size: Column) -> Column:
        return least(
            _signature_length(smaller_size), min_overlap_as_smaller(smaller_size)
        )

    def explode_signatures(
        sets: DataFrame, side: str, overlap: Column, length: Column
    ) -> DataFrame:
        signatures_df = sets.select(
            "set_id", "owner", size, explode(_signatures(tokens, overlap, length))
        )
        return signatures_df.toDF(
            f"set_{side}", f"owner_{side}", f"size_{side}", "signature"
        )

    min_overlap_as_larger = _ceil_times(threshold, size)
    lengths = array_distinct(
        transform(sequence(min_overlap_as_larger, size), get_signature_length)
    )
    smaller_df = explode_signatures(
        sorted_sets, "a", min_overlap_as_smaller(size), get_signature_length(size)
    )
    larger_df = materialize(
        explode_signatures(
            sorted_sets.withColumn("length", explode(lengths)),
            "b",
            min_overlap_as_larger,
            col("length"),
        )
    )
    # Join to each signature's distinct owners first, so that one owner's many near-duplicates are never paired.
    return (
        smaller_df.join(
            larger_df.select("signature", "owner_b").distinct(), "signature"
        )
        .filter("(owner_a = owner_b) IS NOT TRUE")
        .transform(look_up, larger_df, ["signature", "owner_b"])
        .filter("size_a < size_b OR size_a = size_b AND set_a < set_b")
        .filter(col("size_a") >= _ceil_times(threshold, col("size_b")))
        .select("set_a", "set_b")
        .distinct()
    )


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each unordered pair of different sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique ``set_id``, non-empty ``tokens`` without duplicates, and an ``owner``; two sets with
    the same non-null owner are not paired. Returns set_a, set_b and the similarity of the full sets.

    Candidates come from the lossless prefix filter of Bayardo et al. (2007), with multi-token signatures
    (Wang et al., 2012): two sets are compared only if they share several of their rarest tokens, so a token
    that appears in a third of all names generates no candidates by itself.
    """
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    pairs = _generate_candidate_pairs(sorted_sets, threshold)
    for side in "ab":
        pairs = pairs.join(
            sorted_sets.selectExpr(f"set_id AS set_{side}", f"tokens AS tokens_{side}"),
            f"set_{side}",
        )
    scored_df = with_column_once(
        pairs, "similarity", jaccard_similarity(col("tokens_a"), col("tokens_b"))
    )
    return scored_df.filter(col("similarity") >= float(threshold)).select(
        "set_a", "set_b", "similarity"
    )
