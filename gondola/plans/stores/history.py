"""SCD Type 2 price history with support for late-arriving batches."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, when

from gondola.functions.local_time import local_month
from gondola.operators.batches import union_batches, get_column_bounds
from gondola.operators.series import (
    PRODUCT_KEY,
    get_lowest_prices,
    group_consecutive_values,
    filter_valid_prices,
)
from gondola.sources.tables import read_table
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import resolve_output_folder, stage


def _build_price_periods(
    logged_prices: DataFrame, *prior_periods: DataFrame
) -> DataFrame:
    """Build validity periods from logged prices, which may contain duplicates, extending any ``prior_periods``.

    Prior periods must end before the logged prices. A load has at most one row per product and timestamp, so
    a single shuffle by product covers both deduplication and ordering.
    """
    observations = filter_valid_prices(logged_prices).selectExpr(
        *PRODUCT_KEY,
        "price",
        "ingestion_time AS valid_from",
        "ingestion_time AS last_seen",
        "1L AS observations",
    )
    intervals = (
        union_batches(observations, *prior_periods)
        .repartition(*PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY, "valid_from", "last_seen", "observations")
        .agg(F.min("price").alias("price"))
    )
    return group_consecutive_values(
        intervals, PRODUCT_KEY, "valid_from", "price", "last_seen", "observations"
    ).selectExpr(
        *PRODUCT_KEY,
        "first_time AS valid_from",
        "next_time AS valid_to",
        "last_time AS last_seen",
        "price",
        "length AS observations",
        "next_time IS NULL AS is_current",
    )


def _with_partition_column(periods: DataFrame) -> DataFrame:
    return periods.withColumn(
        "closed_in", coalesce(local_month("valid_to").cast("string"), lit("open"))
    )


def _join_products(
    rows: DataFrame, others: DataFrame, condition: str, how: str
) -> DataFrame:
    """Join on the product key and ``condition``, keeping the key columns from ``rows``."""
    key_aliases = {name: f"other_{name}" for name in PRODUCT_KEY}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    joined = rows.join(
        others.withColumnsRenamed(key_aliases), [*key_conditions, expr(condition)], how
    )
    return joined.drop(*key_aliases.values())


class PriceHistory:
    """Periods of constant price, built from loads of ``get_lowest_prices`` per ingestion time in any order.

    Periods are partitioned by the month in which they closed. A load newer than a product's last observation
    continues from its open period. A late load replaces the periods from its own timestamp onward, rebuilding
    them from the observation log. Merges are idempotent: it is safe to repeat a load or to retry one that
    failed between its two writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = VersionedTable(spark, f"{path}/log")
        self._periods = VersionedTable(spark, path, partition_by=["closed_in"])

    def merge(
        self, observations: DataFrame, load: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Merge a load into the history.

        Returns the affected products, each with its earliest timestamp in the load as ``since``, and their
        periods from that time onward.
        """
        self._log.append(observations, load)
        observation_keys = self._log.read_newest_write().select(
            *PRODUCT_KEY, "ingestion_time"
        )
        affected_products = observation_keys.groupBy(*PRODUCT_KEY).agg(
            F.min("ingestion_time").alias("since")
        )
        if self._periods.exists:
            return affected_products, self._revise(
                affected_products, get_column_bounds(observation_keys)
            )
        periods = stage(_build_price_periods(self._log.read()))
        self._periods.replace(
            affected_products, _with_partition_column(periods), "valid_to"
        )
        return affected_products, periods

    def _revise(
        self, affected_products: DataFrame, bounds: dict[str, list]
    ) -> DataFrame:
        """Rebuild the periods affected by a load, pruning reads of both tables to the load's ``bounds``.

        Every row of the current load is replayed, so it needs no join. Earlier loads are scanned only for
        products with late-arriving data, and only within their supermarkets.
        """
        key_range_filter = reduce(
            and_, [col(name).between(*bounds[name]) for name in PRODUCT_KEY]
        )
        outdated = self._outdated(
            affected_products, key_range_filter, bounds["ingestion_time"][0]
        )
        is_late = col("last_seen") >= col("since")
        summary = outdated.select(
            collect_set("file").alias("files"),
            F.min(when(is_late, col("replay_from"))).alias("start"),
            collect_set(when(is_late, col("supermarket"))).alias("supermarkets"),
        )
        (rebuild_scope,) = summary.toArrow().to_pylist()
        replay_prices = self._log.read_newest_write()
        if rebuild_scope["supermarkets"]:
            replay_filter = col("supermarket").isin(rebuild_scope["supermarkets"]) & (
                col("ingestion_time") >= rebuild_scope["start"]
            )
            logged_prices = self._log.read_earlier_writes().filter(
                key_range_filter & replay_filter
            )
            late_periods = outdated.filter(is_late)
            affected_prices = _join_products(
                logged_prices,
                late_periods.drop("price"),
                "ingestion_time >= replay_from",
                "left_semi",
            )
            replay_prices = replay_prices.unionByName(affected_prices)
        periods = stage(
            _build_price_periods(replay_prices, outdated.filter("last_seen < since"))
        )
        self._periods.replace(
            outdated.select(*affected_products.columns),
            _with_partition_column(periods),
            "valid_to",
            rebuild_scope["files"],
        )
        return periods

    def _outdated(
        self,
        affected_products: DataFrame,
        key_range_filter: Column,
        min_ingestion_time: datetime | None,
    ) -> DataFrame:
        """Return each affected product with the stored periods to replace. Partitions of earlier months are pruned.

        A period that overlaps the load must be replayed from its own start.
        """
        load_start = lit(min_ingestion_time).cast("timestamp")
        closed_earlier = col("closed_in").try_cast("date") < local_month(load_start)
        stored_periods = self._periods.read().withColumn(
            "file", col("_metadata.file_path")
        )
        recent_periods = stored_periods.filter(
            key_range_filter & ~closed_earlier.eqNullSafe(True)
        ).drop("closed_in")
        outdated = _join_products(
            affected_products,
            recent_periods,
            "valid_to IS NULL OR valid_to >= since",
            "left",
        )
        return stage(
            outdated.selectExpr(
                "*",
                "least(since, if(last_seen >= since, valid_from, NULL)) AS replay_from",
            )
        )

    def read(self) -> DataFrame:
        """Return all price periods."""
        return self._periods.read().drop("closed_in")


def price_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a price history with validity periods from the archive, merging one load month at a time.

    A late-arriving batch may split or merge periods that were already stored.
    """
    listings = read_table(spark, data_dir, "price_listings")
    load_month = local_month("loaded_at", "UTC").alias("load_month")
    # Sort by load month so that each load can skip the rows of other months.
    observations = stage(
        get_lowest_prices(listings, "ingestion_time", load_month).sortWithinPartitions(
            "load_month"
        )
    )
    months = sorted(
        row.load_month for row in observations.select("load_month").distinct().collect()
    )
    history = PriceHistory(
        spark, f"{resolve_output_folder(spark, output_dir)}/price_history"
    )
    for load in [
        observations.filter(col("load_month") == month) for month in months
    ] or [observations]:
        history.merge(load.drop("load_month"))
    return history.read()
