"""Deduplicate, shuffle, sample and slice the categories that a run crawls.

A run's categories come from one response, so a window over a run is bounded by that response's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, md5

from gondola.operators.ranking import top_n_per_group

DEFAULT_SEED = 42
_RUN_KEY = ("run_id",)


def deduplicate_keys(
    df: DataFrame, key: str, position: str, by: Sequence[str] = _RUN_KEY
) -> DataFrame:
    """Return each group's distinct keys, including null, numbered by first occurrence in ``seen_no``."""
    first_positions = df.groupBy(*by, key).agg(F.min(position).alias("_first"))
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("_first"))
    return first_positions.select(*by, key, (row_number - 1).alias("seen_no"))


def with_key_count(keys: DataFrame, by: Sequence[str] = _RUN_KEY) -> DataFrame:
    """Add ``key_count``, the number of keys in each group. Expects distinct keys."""
    return keys.withColumn("key_count", count("*").over(Window.partitionBy(*by)))


def _random_sort_key(key: str, seed: int) -> Column:
    """Return a pseudo-random sort key that depends only on the key and the seed."""
    return md5(concat(lit(f"{seed}:"), key))


def shuffle_keys(
    keys: DataFrame, key: str, seed: int = DEFAULT_SEED, by: Sequence[str] = _RUN_KEY
) -> DataFrame:
    """Add ``visit_no``, a reproducible random permutation of each group's distinct keys."""
    row_number = F.row_number().over(
        Window.partitionBy(*by).orderBy(_random_sort_key(key, seed), key)
    )
    return keys.withColumn("visit_no", row_number - 1)


def sample_keys(
    df: DataFrame,
    key: str,
    n: int,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = _RUN_KEY,
) -> DataFrame:
    """Return the first ``n`` distinct keys of each group in ``shuffle_keys`` order, or all if there are fewer."""
    return top_n_per_group(
        df.select(*by, key).distinct(), by, [_random_sort_key(key, seed), key], n
    ).drop("row_no")


def slice_keys(keys: DataFrame, start: int = 0, stop: int | None = None) -> DataFrame:
    """Return the keys in the Python slice ``[start:stop]``. Negative bounds count back from ``key_count``."""

    def resolve_index(bound: int) -> Column:
        return lit(bound) if bound >= 0 else col("key_count") + bound

    sliced_df = keys.filter(col("seen_no") >= resolve_index(start))
    return (
        sliced_df
        if stop is None
        else sliced_df.filter(col("seen_no") < resolve_index(stop))
    )
