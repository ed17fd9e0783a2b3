"""DataFrame helpers and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    regexp_count,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
    zip_with,
)

from gondola.functions.binding import let

ASCII_WHITE_SPACE = " \t\n\v\f\r"

_FRACTION_STEPS = 10**12
_GROUPS_PER_TASK = 4
_MIN_GROUP_SIZE_DIVISOR = 16


def pack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the working ``columns``."""
    return df.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in columns.items()]
    )


def unpack_row(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_row`` and append ``result_columns``, which replace input columns of the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return packed_df.select(
        *[col("row")[name].alias(name) for name in names], *result_columns
    )


def group_size_limit(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Return the size limit for one group: a fraction of the per-task share of ``total_size``, capped at ``max_size``.

    More shuffle partitions give smaller groups, down to a minimum below which splitting costs more than it saves.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max_size,
        max(
            total_size // (_GROUPS_PER_TASK * num_partitions),
            max_size // _MIN_GROUP_SIZE_DIVISOR,
            1,
        ),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace. Null text has a count of 0."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``, for use as a join or grouping key."""
    return unhex(sha2(content, 256))


def hash_fraction(*keys: Column | str) -> Column:
    """Hash ``keys`` to a deterministic, pseudorandom exact decimal in [0, 1)."""
    bucket = pmod(xxhash64(*keys), lit(_FRACTION_STEPS)).cast("decimal(12, 0)")
    return (bucket / lit(_FRACTION_STEPS)).cast("decimal(12, 12)")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array of (start, end) structs, returning them in sorted order."""

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        return zip_with(
            F.filter(
                starts,
                lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
            ),
            F.filter(
                ends,
                lambda end, index: coalesce(get(starts, index + 1) > end, lit(True)),
            ),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def slices_outside_spans(content: Column, spans: Column) -> Column:
    """Return the slices of a string or binary value before, between and after sorted, disjoint (start, end) spans."""

    def extract_slices(value: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(value))
        return zip_with(
            starts, ends, lambda start, end: substring(value, start + 1, end - start)
        )

    return let(content, extract_slices)
