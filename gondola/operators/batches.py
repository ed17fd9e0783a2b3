"""Generic DataFrame helpers: batch unions, skew-tolerant lookup joins and run-over-run comparisons."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, inline, lag, lead, struct


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would parse each body several times. It does not inline through a generator.
    """
    return rows.select("*", explode(array(expression)).alias(name))


def look_up(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with few rows per key. The join is null-safe.

    Spark only splits a skewed key across tasks if both sides of the join come directly from a shuffle,
    which is not true of a table just aggregated by that key. Joining on a struct forces that shuffle. A
    table that turns out to be small is still broadcast.
    """
    join_key = struct(*key).alias("_key")
    return (
        rows.select("*", join_key)
        .join(table.select("*", join_key).drop(*key), "_key", how)
        .drop("_key")
    )


def get_column_bounds(rows: DataFrame) -> dict[str, list]:
    """Return each column's min and max. Unlike a join, a filter on these is pushed down to the Parquet reader."""
    bounds = rows.select(
        *[array(F.min(name), F.max(name)).alias(name) for name in rows.columns]
    )
    return bounds.toArrow().to_pylist()[0]


def compare_consecutive_runs(
    counts: DataFrame, runs: DataFrame, key: Sequence[str], value_col: str = "count"
) -> DataFrame:
    """Compare each run's ``value_col`` per key with the previous run of the same store.

    Returns run_id, previous_run_id, the key, ``before`` and ``now``; a value is null if the key is missing
    from that run. Runs without counts are skipped, and a store's first run produces no rows.
    ``counts`` is read twice, so it should be materialized.
    """
    store_window = Window.partitionBy("retailer", "store_reference").orderBy(
        "started_at", "run_id"
    )
    adjacent_runs = runs.join(counts.select("run_id").distinct(), "run_id").select(
        "run_id",
        lag("run_id").over(store_window).alias("earlier"),
        lead("run_id").over(store_window).alias("later"),
    )
    comparison_rows = expr(
        f"""array(
        named_struct('run_id', run_id, 'previous_run_id', earlier, 'before', NULL, 'now', {value_col}),
        named_struct('run_id', later, 'previous_run_id', run_id, 'before', {value_col}, 'now', NULL))"""
    )
    return (
        counts.join(adjacent_runs, "run_id")
        .select(*key, inline(comparison_rows))
        .dropna(subset=["run_id", "previous_run_id"])
        .groupBy("run_id", "previous_run_id", *key)
        .agg(F.max("before").alias("before"), F.max("now").alias("now"))
    )
