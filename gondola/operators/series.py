"""Time series operators for product histories, with one value per product and timestamp.

Raw rows are always reduced to one per product and crawl, day or week before a window function is applied.
A product's window size is therefore bounded by the number of periods, regardless of its raw row count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lead,
    lit,
    unix_micros,
    when,
)

from gondola.functions.local_time import local_date, local_month, local_week
from gondola.operators.batches import look_up
from gondola.operators.ranking import first_per_key

PRODUCT_KEY = ["supermarket", "code"]
SKU_KEY = ["retailer", "sku"]


def filter_valid_prices(listings: DataFrame) -> DataFrame:
    """Return listings with a non-null code and a positive price."""
    return listings.filter("code IS NOT NULL AND price > 0")


def get_lowest_prices(listings: DataFrame, *grain: Column | str) -> DataFrame:
    """Return the lowest valid ``price`` per product and ``grain``, collapsing duplicate listings."""
    return (
        filter_valid_prices(listings)
        .groupBy(*PRODUCT_KEY, *grain)
        .agg(F.min("price").alias("price"))
    )


def get_daily_prices(listings: DataFrame) -> DataFrame:
    """Return the lowest price per product and local ``price_date``."""
    return get_lowest_prices(listings, local_date("ingestion_time").alias("price_date"))


def get_weekly_prices(listings: DataFrame, *by: str) -> DataFrame:
    """Return the lowest price per product, ``by`` columns and local ``week_start``."""
    return get_lowest_prices(
        listings, *by, local_week("ingestion_time").alias("week_start")
    )


def get_month_end_prices(listings: DataFrame) -> DataFrame:
    """Return the last valid price per product and local ``month_start``, breaking ties by lowest price."""
    return (
        filter_valid_prices(listings)
        .groupBy(*PRODUCT_KEY, local_month("ingestion_time").alias("month_start"))
        .agg(expr("max_by(price, struct(ingestion_time, -price)) AS price"))
    )


def get_latest_records(catalog: DataFrame) -> DataFrame:
    """Return the latest catalogue record for each retailer and SKU."""
    return first_per_key(
        catalog.filter("sku IS NOT NULL"),
        SKU_KEY,
        [desc("captured_at"), desc("record_id")],
    )


def deduplicate_captures(catalog: DataFrame) -> DataFrame:
    """Deduplicate catalogue records by retailer, SKU and capture time, keeping the first one loaded."""
    return first_per_key(
        catalog.filter("sku IS NOT NULL"), [*SKU_KEY, "captured_at"], ["record_id"]
    )


def with_previous_values(
    series: DataFrame, key: Sequence[str], time_col: str, **columns: str
) -> DataFrame:
    """Add columns lagged by one row per key. ``columns`` maps each output name to its source column."""
    window = Window.partitionBy(*key).orderBy(time_col)
    return series.withColumns(
        {name: lag(column).over(window) for name, column in columns.items()}
    )


def get_daily_prices_with_previous(listings: DataFrame) -> DataFrame:
    """Return daily prices with ``previous_date`` and ``previous_price``, both null on a product's first day."""
    return with_previous_values(
        get_daily_prices(listings),
        PRODUCT_KEY,
        "price_date",
        previous_date="price_date",
        previous_price="price",
    )


def group_consecutive_values(
    series: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    end_time: str | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value`` into one row per island (gaps and islands).

    Returns the key, the value, ``first_time``, ``last_time``, ``length`` and ``next_time``, the start
    of the next island. All steps share one partitioning by key. An input row may represent ``weight`` rows
    spanning ``time`` to ``end_time``, so that a stored island can be extended incrementally.
    """
    window = Window.partitionBy(*key).orderBy(time)
    island_start = when(~col(value).eqNullSafe(lag(value).over(window)), col(time))
    return (
        series.withColumn("first_time", island_start)
        .withColumn("first_time", F.max("first_time").over(window))
        .groupBy(*key, "first_time", value)
        .agg(
            F.max(end_time or time).alias("last_time"),
            F.sum(weight or lit(1)).alias("length"),
        )
        .withColumn(
            "next_time",
            lead("first_time").over(Window.partitionBy(*key).orderBy("first_time")),
        )
    )


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or touching intervals. Column ``intervals`` counts the distinct ones merged."""
    window = Window.partitionBy(*key).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.select(*key, start, end)
        .distinct()
        .withColumn("_opens", when(previous_max_end >= col(start), 0).otherwise(1))
        .withColumn("_period", F.sum("_opens").over(window))
        .groupBy(*key, "_period")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            count("*").alias("intervals"),
        )
        .drop("_period")
    )


def with_first_event_within(
    df: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time: str,
    tolerance: timedelta,
    name: str,
) -> DataFrame:
    """Add as ``name`` the key's earliest event ``time`` between the row's time and ``tolerance`` later.

    This forward as-of join unions and sorts distinct timestamps instead of using a range join. To spread out
    skewed keys, time is split into buckets of width ``tolerance``, and each event is also replicated to the
    preceding bucket.
    """
    join_key = [*key, time]
    bucket_micros = tolerance // timedelta(microseconds=1)
    bucket = expr(
        f"(unix_micros({time}) - pmod(unix_micros({time}), {bucket_micros})) div {bucket_micros}"
    )
    probe_df = df.select(
        *join_key, bucket.alias("_slot"), lit(False).alias("_is_event")
    )
    event_df = events.select(
        *join_key,
        explode(array(bucket, bucket - 1)).alias("_slot"),
        lit(True).alias("_is_event"),
    )
    lookahead_window = Window.partitionBy(*key, "_slot").orderBy(desc(time))
    matches = (
        probe_df.unionByName(event_df)
        .distinct()
        .withColumn(
            name, F.min(when(col("_is_event"), col(time))).over(lookahead_window)
        )
        .filter(
            ~col("_is_event") & (unix_micros(name) - unix_micros(time) <= bucket_micros)
        )
    )
    return look_up(df, matches.select(*join_key, name), join_key, "left")
