"""Exact column profiles and record counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from gondola.operators.responses import PRODUCT_PAGE_KEY


def profile_columns(
    df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``data_type``, ``row_count``, ``non_null`` and ``distinct_values`` per group and column.

    Distinct counts exclude null. Data is shuffled by group and value, which spreads skewed groups across partitions.
    """
    column_names = columns or df.columns
    dtypes = dict(df.dtypes)
    profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(dtypes[name]).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null"),
            count_distinct(name).alias("distinct_values"),
        )
        for name in column_names
    ]
    return (
        df.groupBy(*group_by)
        .agg(array(*profiles).alias("_profiles"))
        .select(*group_by, inline("_profiles"))
    )


def count_products(pages: DataFrame) -> DataFrame:
    """Sum the ``records`` of product pages by page, category and run, plus a grand total.

    ``grain`` identifies the aggregation level. The total row is returned even if the input is empty.
    """
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'page' WHEN 1 THEN 'category' ELSE 'run' END"
    )
    grouping_sets = [PRODUCT_PAGE_KEY[:prefix_length] for prefix_length in (3, 2, 1)]
    subtotals = pages.groupingSets(grouping_sets, *PRODUCT_PAGE_KEY).agg(
        grain.alias("grain"), F.sum("records").alias("products")
    )
    grand_total = pages.selectExpr(
        "'total' AS grain", "coalesce(sum(records), 0) AS products"
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *PRODUCT_PAGE_KEY, "products"
    )
