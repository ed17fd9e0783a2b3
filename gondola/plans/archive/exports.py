"""Convert the product archives between tables, snapshots and CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    row_number,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from gondola.functions.local_time import iso_timestamp
from gondola.functions.retail import parse_price
from gondola.operators.batches import union_batches
from gondola.operators.ranking import number_rows
from gondola.operators.validation import PRODUCT_FIELDS, field_names
from gondola.sources.csv_files import parse_csv_files, read_csv, write_csv
from gondola.sources.sinks import folder_name, write_table
from gondola.sources.snapshots import read_snapshots, snapshot_name, write_snapshots
from gondola.sources.tables import read_table
from gondola.workspace import (
    broadcast_if_small,
    run_concurrently,
    resolve_output_folder,
    stage,
)

_BATCH_KEY = ["supermarket", "ingestion_time"]
_PRODUCT_SCHEMA = "code string, name string, price bigint, category string, supermarket string, ingestion_time timestamp"


def snapshot_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each archived product batch as a raw JSON snapshot, then read it back and count its records.

    Snapshots are never overwritten. If batches share a snapshot name, only the earliest is written. If a
    name already exists in the output folder, the job fails before writing anything.
    """
    root = f"{resolve_output_folder(spark, output_dir)}/snapshots"
    listings = read_table(spark, data_dir, "price_listings")
    name_window = Window.partitionBy("snapshot_name").orderBy(
        "ingestion_time", "supermarket"
    )
    batches = stage(
        listings.select(*_BATCH_KEY)
        .distinct()
        .withColumn(
            "snapshot_name", snapshot_name("supermarket", "products", "ingestion_time")
        )
        .withColumn("iso_time", iso_timestamp("ingestion_time"))
        .withColumn("written", row_number().over(name_window) == 1)
    )
    record = struct(
        "code", "name", "price", "category", col("iso_time").alias("ingestion_time")
    )
    write_snapshots(
        listings.join(broadcast_if_small(batches.filter("written")), _BATCH_KEY),
        root,
        col("snapshot_name"),
        to_json(record, {"ignoreNullFields": "false"}),
        {"retailer": folder_name(lower("supermarket"))},
    )
    snapshot_counts = (
        read_snapshots(spark, root, ["retailer"])
        .groupBy("snapshot")
        .agg(
            count("*").alias("records"),
            expr("count_if(is_variant_null(item:name)) AS null_names"),
        )
    )
    join_condition = col("written") & (
        col("snapshot") == folder_name(col("snapshot_name"))
    )
    return (
        batches.join(snapshot_counts, join_condition, "left")
        .drop("snapshot")
        .fillna(0, ["records", "null_names"])
    )


def listings_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listings as indexed CSV partitioned by supermarket, and return the rows read back from the files.

    Only the partitions of supermarkets in the current export are overwritten.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/listings_csv"
    listings = read_table(spark, data_dir, "price_listings").select(
        *field_names(PRODUCT_FIELDS)
    )
    sort_columns = ["ingestion_time", "category", "code", "name", "price"]
    write_csv(
        number_rows(listings, ["supermarket"], sort_columns, "row_index"),
        folder,
        {"retailer": folder_name(col("supermarket"))},
        field_names(PRODUCT_FIELDS),
        order=["row_index"],
        index="row_index",
        replace=True,
    )
    exported = read_csv(spark, folder, _PRODUCT_SCHEMA, index="row_index")
    return exported.select(
        "supermarket",
        "row_index",
        "code",
        "name",
        "price",
        "category",
        "ingestion_time",
    )


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(col("path").endswith(".csv"))


def validate_csv_exports(files: DataFrame) -> DataFrame:
    """Parse the CSV exports in ``files`` into staged, typed records. Only malformed rows keep the raw ``record``."""
    schema = StructType.fromDDL(f"row_index string, {_PRODUCT_SCHEMA}")
    records = parse_csv_files(_filter_csv_files(files), schema).drop("row_index")
    return stage(records.withColumn("record", expr("if(is_valid, NULL, record)")))


def get_malformed_records(validated_records: DataFrame, files: DataFrame) -> DataFrame:
    """Return (path, pos, record) for rows ``validate_csv_exports`` rejected, and only the path for unreadable files."""
    unreadable_files = _filter_csv_files(files).filter("content IS NULL").select("path")
    return union_batches(
        validated_records.filter("NOT is_valid").select("path", "pos", "record"),
        unreadable_files,
    )


def csv_exports_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load archived CSV exports into a product table, and quarantine malformed records with their source path."""
    folder = f"{resolve_output_folder(spark, output_dir)}/reloaded"
    files = read_table(spark, data_dir, "output_files")
    records = validate_csv_exports(files)
    run_concurrently(
        spark,
        lambda: write_table(
            records.filter("is_valid").drop("record", "is_valid"), f"{folder}/products"
        ),
        lambda: write_table(
            get_malformed_records(records, files), f"{folder}/quarantine"
        ),
    )
    return records.drop("record")


def read_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three product archives into a common schema, with a ``source`` column identifying each row's origin."""
    rest = read_table(spark, data_dir, "price_listings").withColumn(
        "source", lit("rest")
    )
    graphql = read_table(spark, data_dir, "catalog_products").selectExpr(
        "'graphql' AS source",
        "retailer AS supermarket",
        "sku AS code",
        "name",
        "brand",
        "price",
        "get(filter(categories, entry -> entry.level = 1), 0).name AS category",
        "captured_at AS ingestion_time",
    )
    html = read_table(spark, data_dir, "product_cards").select(
        lit("html").alias("source"),
        col("supermercado").alias("supermarket"),
        col("titulo").alias("name"),
        col("marca").alias("brand"),
        parse_price("precio").alias("price"),
        col("categoria_nivel_2").alias("category"),
        "ingestion_time",
    )
    return union_batches(rest, graphql, html).select(
        "source",
        "supermarket",
        "code",
        "name",
        "brand",
        "price",
        "category",
        "ingestion_time",
    )


def unified_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the REST, GraphQL and HTML product archives into one table with numeric prices."""
    listings = read_all_listings(spark, data_dir)
    return write_table(
        listings,
        f"{resolve_output_folder(spark, output_dir)}/unified_listings",
        partition_by=["source"],
    )
