"""Top-N, row numbering, running totals and exact quantiles per group. No operator sends a whole group to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from gondola.operators.batches import look_up, union_batches
from gondola.workspace import broadcast_if_small, materialize, stage

_VALUE_BLOCK_BITS = 12


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 0 in ``row_no``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so a skewed group
    costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        rows.withColumn("row_no", row_number)
        .filter(f"row_no <= {n}")
        .withColumn("row_no", expr("row_no - 1"))
    )


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order``."""
    return top_n_per_group(rows, key, order, 1).drop("row_no")


def number_rows(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Assign 0-based row numbers by ``order`` within each non-null group, scaling to groups of any size.

    The table is range-partitioned and sorted. A row's number is its position within its group and partition
    plus the group's row count in earlier partitions. Duplicate rows are salted with their source partition ID.
    """
    sorted_df = materialize(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*by, *order, "_origin")
        .sortWithinPartitions(*by, *order)
        .withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*by).orderBy("_part")
    ) - col("_size")
    offsets = broadcast_if_small(
        sorted_df.groupBy(*by, "_part")
        .agg(count("*").alias("_size"), F.min("_place").alias("_first"))
        .select(*by, "_part", (preceding_count - col("_first")).alias("_shift"))
    )
    return sorted_df.join(offsets, [*by, "_part"]).select(
        *rows.columns, expr("_place + _shift").alias(name)
    )


def with_running_totals(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
    **measures: Column,
) -> DataFrame:
    """Add each measure's per-group cumulative sum, current row included, scaling to groups of any size.

    The table is split into range partitions of similar size. Each is summed independently, starting from an
    extra row that holds the totals of the preceding partitions. Null keys form a regular group. ``agg_func``
    may be any aggregate that can be reapplied to its own partial results, such as the maximum.
    """
    partitioned_df = stage(
        rows.withColumns({**measures, "_part": spark_partition_id()})
        .repartitionByRange(*by, *order, "_part")
        .withColumn("_part", spark_partition_id())
    )
    prior_window = (
        Window.partitionBy(*by)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*by, "_part")
        .agg(*[agg_func(name).alias(name) for name in measures])
        .withColumns(
            {
                "_is_carry": lit(True),
                **{name: agg_func(name).over(prior_window) for name in measures},
            }
        )
    )
    window = (
        Window.partitionBy(*by, "_part")
        .orderBy(asc_nulls_last("_is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = union_batches(partitioned_df, offsets).withColumns(
        {name: agg_func(name).over(window) for name in measures}
    )
    return totals.filter(isnull("_is_carry")).drop("_part", "_is_carry")


def _histogram(
    rows: DataFrame, by: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    frequency = F.sum(weight) if weight else count("*")
    return (
        rows.filter(isnotnull(value)).groupBy(*by, value).agg(frequency.alias("_rows"))
    )


def _with_percentile_rank(
    bins: DataFrame, by: Sequence[str], percent: int
) -> DataFrame:
    total = F.sum("_rows").over(Window.partitionBy(*by))
    return bins.withColumn("_total", total).withColumn(
        "_rank", expr(f"(_total * {percent} + 99) div 100")
    )


def _find_bin_at_rank(bins: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the bin containing each group's ``_rank``-th row, with ``_rank`` made relative to that bin."""
    preceding_count = F.sum("_rows").over(Window.partitionBy(*by).orderBy(order)) - col(
        "_rows"
    )
    return bins.withColumn("_rank", col("_rank") - preceding_count).filter(
        "_rank BETWEEN 1 AND _rows"
    )


def quantile(
    rows: DataFrame, by: Sequence[str], value: str, percent: int, name: str
) -> DataFrame:
    """Return each group's exact quantile: the ceil(n * percent / 100)-th smallest of its n non-null values.

    Value counts are aggregated before the shuffle, so a task sees only a group's distinct values.
    """
    bins = _with_percentile_rank(_histogram(rows, by, value), by, percent)
    return _find_bin_at_rank(bins, by, value).select(*by, col(value).alias(name))


def wide_quantile(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    percent: int,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``quantile`` for an integer column that may have high cardinality within a group.

    Finds the block of 4,096 consecutive integers that contains the target rank, then sorts only
    that block. ``weight`` names an optional column of frequency weights.
    """
    block_key = [*by, "_block"]
    bucketed_df = rows.withColumn("_block", shiftright(value, _VALUE_BLOCK_BITS))
    blocks = _with_percentile_rank(
        _histogram(bucketed_df, by, "_block", weight), by, percent
    )
    target_blocks = _find_bin_at_rank(blocks, by, "_block").select(*block_key, "_rank")
    bins = look_up(
        _histogram(bucketed_df, block_key, value, weight), target_blocks, block_key
    )
    return _find_bin_at_rank(bins, by, value).select(*by, col(value).alias(name))
