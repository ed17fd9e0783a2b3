"""Backfill the price archive from the snapshots and CSV exports of earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower

from gondola.functions.local_time import local_date
from gondola.operators.batches import union_batches
from gondola.operators.ranking import first_per_key
from gondola.plans.archive.exports import get_malformed_records, validate_csv_exports
from gondola.plans.archive.replay import validate_snapshots
from gondola.sources.sinks import write_table
from gondola.sources.tables import read_table
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import run_concurrently, resolve_output_folder, stage

DAY_KEY = ["supermarket_key", "code", "price_date"]


def _with_day_key(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid prices keyed by ``DAY_KEY``. The supermarket is lowercased because file names lose its case."""
    valid_products = products.filter("supermarket != '' AND code != '' AND price > 0")
    key_columns = [
        lower("supermarket").alias("supermarket_key"),
        "code",
        local_date("ingestion_time").alias("price_date"),
    ]
    return valid_products.select(*key_columns, "price", *extra_columns)


def _recover_daily_prices(files: DataFrame, folder: str) -> DataFrame:
    """Return the lowest daily prices from valid snapshots and CSV records, and write error reports to ``folder``."""
    spark = files.sparkSession
    snapshots, exports = run_concurrently(
        spark,
        lambda: validate_snapshots(files, "products"),
        lambda: validate_csv_exports(files),
    )
    candidates = _with_day_key(
        union_batches(snapshots.valid, exports.filter("is_valid")), "path", "pos"
    )
    lowest_prices, *_ = run_concurrently(
        spark,
        lambda: stage(first_per_key(candidates, DAY_KEY, ["price", "path", "pos"])),
        lambda: write_table(snapshots.outcomes, f"{folder}/snapshot_files"),
        lambda: write_table(snapshots.errors, f"{folder}/snapshot_rejects"),
        lambda: write_table(
            get_malformed_records(exports, files), f"{folder}/csv_quarantine"
        ),
    )
    return lowest_prices


def _append_missing_prices(table: VersionedTable, prices: DataFrame) -> None:
    if table.exists:
        prices = stage(prices.join(table.read(), DAY_KEY, "left_anti"))
    if not (table.exists and prices.isEmpty()):
        table.append(prices)


def archive_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing daily prices from saved snapshots and CSV exports, and report conflicts with the archive.

    A daily price is a product's lowest price on a local date. ``backfill/daily_prices`` is loaded with the archived
    prices first, then with the recovered ones, which carry the ``path`` and ``pos`` of their source record. Stored
    prices are never updated, so the job is idempotent and safe to interrupt. Returns every recovered price with its
    outcome (added, confirmed or conflict). Conflicts are also written to their own table.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/backfill"
    table = VersionedTable(spark, f"{folder}/daily_prices")

    def store_archived_prices() -> DataFrame:
        listings = _with_day_key(read_table(spark, data_dir, "price_listings"))
        prices = stage(listings.groupBy(*DAY_KEY).agg(F.min("price").alias("price")))
        _append_missing_prices(
            table, prices.selectExpr("*", "string(NULL) AS path", "int(NULL) AS pos")
        )
        return prices.withColumnRenamed("price", "archive_price")

    files = read_table(spark, data_dir, "output_files")
    archived, recovered = run_concurrently(
        spark, store_archived_prices, lambda: _recover_daily_prices(files, folder)
    )
    outcome_expr = "CASE archive_price = price WHEN true THEN 'confirmed' WHEN false THEN 'conflict' ELSE 'added' END"
    reconciled = stage(
        recovered.join(archived, DAY_KEY, "left").withColumn(
            "outcome", expr(outcome_expr)
        )
    )
    run_concurrently(
        spark,
        lambda: _append_missing_prices(
            table, reconciled.filter("outcome = 'added'").select(*recovered.columns)
        ),
        lambda: write_table(
            reconciled.filter("outcome = 'conflict'").drop("outcome"),
            f"{folder}/conflicts",
        ),
    )
    return reconciled
