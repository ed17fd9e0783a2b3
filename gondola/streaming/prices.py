"""Price tables updated incrementally from listing batches, including late-arriving ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gondola.functions.retail import widen_price
from gondola.operators.series import (
    PRODUCT_KEY,
    get_lowest_prices,
    filter_valid_prices,
    with_previous_values,
)
from gondola.plans.stores.history import PriceHistory
from gondola.sources.tables import stream_table
from gondola.sources.versioned_table import VersionedTable
from gondola.streaming.runner import process_available_batches
from gondola.workspace import resolve_output_folder, stage

ALERT_MOVE_PERCENT = 20


def _read_price_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = filter_valid_prices(stream_table(spark, data_dir, "price_listings"))
    return listings.select(*PRODUCT_KEY, "ingestion_time", "price")


def _aggregate_price_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PRODUCT_KEY).agg(
        F.max("last_seen").alias("last_seen"),
        expr("max_by(price, struct(last_seen, -price)) AS price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each product's latest valid price and price range; a late batch can only widen the range."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/latest_prices"
    table = VersionedTable(spark, f"{folder}/prices")
    observations = _read_price_observations(spark, data_dir).selectExpr(
        *PRODUCT_KEY,
        "ingestion_time AS last_seen",
        "price",
        "price AS min_price",
        "price AS max_price",
    )
    process_available_batches(
        observations,
        folder,
        lambda batch, _: table.upsert(batch, PRODUCT_KEY, _aggregate_price_stats),
    )
    return table.read()


def _detect_large_price_changes(periods: DataFrame) -> DataFrame:
    changes = with_previous_values(
        periods,
        PRODUCT_KEY,
        "valid_from",
        previous_time="last_seen",
        previous_price="price",
    )
    abs_change = F.abs(widen_price("price") - widen_price("previous_price"))
    return changes.filter(
        abs_change * 100 >= widen_price("previous_price") * ALERT_MOVE_PERCENT
    ).selectExpr(
        *PRODUCT_KEY,
        "valid_from AS ingestion_time",
        "price",
        "previous_time",
        "previous_price",
        "if(price > previous_price, 'rise', 'cut') AS direction",
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each large price change, and retract alerts invalidated by late-arriving data."""
    folder = f"{resolve_output_folder(spark, output_dir)}/streams/price_alerts"
    history = PriceHistory(spark, f"{folder}/history")
    alerts = VersionedTable(spark, f"{folder}/alerts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected, periods = history.merge(
            get_lowest_prices(batch, "ingestion_time"), batch_id
        )
        alerts.replace(
            stage(affected), _detect_large_price_changes(periods), "ingestion_time"
        )

    process_available_batches(
        _read_price_observations(spark, data_dir), folder, process_batch
    )
    return alerts.read()
