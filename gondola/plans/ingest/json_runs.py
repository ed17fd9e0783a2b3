"""Steps shared by the REST and GraphQL jobs: extract, tag, save raw snapshots, validate and export."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from gondola.operators.batches import union_batches
from gondola.operators.responses import JsonSource
from gondola.operators.scans import (
    get_category_documents,
    scan_categories,
    scan_products,
)
from gondola.operators.validation import (
    CATEGORY_FIELDS,
    PRODUCT_FIELDS,
    Field,
    validate_records,
    default_ingestion_time,
    field_names,
    filter_valid_batches,
    filter_valid_documents,
    is_valid,
    raw_json_if_invalid,
    tag_category,
    tag_retailer,
    explode_validation_errors,
)
from gondola.sources.csv_files import write_csv
from gondola.sources.sinks import new_version_path, run_partition_columns, write_table
from gondola.sources.snapshots import snapshot_name, write_snapshots
from gondola.sources.tables import read_table
from gondola.workspace import run_concurrently, stage

CATEGORY_COLUMNS = ["run_id", "pos", *field_names(CATEGORY_FIELDS)]
PRODUCT_ORDER = ["category", "page_no", "pos"]
PRODUCT_COLUMNS = [
    "run_id",
    *PRODUCT_ORDER,
    "code",
    "name",
    "price",
    "supermarket",
    "ingestion_time",
]


def read_log_and_runs(
    spark: SparkSession, data_dir: str, source: JsonSource
) -> tuple[DataFrame, DataFrame]:
    """Read the response log of ``source`` and the crawl runs table."""
    return read_table(spark, data_dir, source.table), read_table(
        spark, data_dir, "crawl_runs"
    )


def validate_categories(items: DataFrame) -> DataFrame:
    """Tag and validate category records, which must include their run's ``retailer`` and ``started_at``."""
    tagged = default_ingestion_time(
        tag_retailer(items, col("retailer")), col("started_at")
    )
    return validate_records(tagged, CATEGORY_FIELDS).drop("item")


def get_valid_categories(
    responses: DataFrame, runs: DataFrame, source: JsonSource
) -> DataFrame:
    """Return the categories of runs whose entire category list is valid, joined with the run's columns."""
    validated = validate_categories(
        scan_categories(responses, source).join(runs, "run_id")
    )
    return filter_valid_documents(validated, ["run_id"])


def read_valid_categories(
    spark: SparkSession, data_dir: str, source: JsonSource
) -> DataFrame:
    """Apply ``get_valid_categories`` to the tables in ``data_dir``."""
    return get_valid_categories(*read_log_and_runs(spark, data_dir, source), source)


def build_work_list(
    categories: DataFrame, source: JsonSource, *run_columns: str
) -> DataFrame:
    """Return one row per run and ``category_key`` to request products for, including ``run_columns``."""
    return categories.select(
        "run_id", col(source.work_key).alias("category_key"), *run_columns
    ).distinct()


def tag_products(items: DataFrame) -> DataFrame:
    """Tag product records, which must include their run's ``retailer`` and ``started_at``."""
    return tag_category(tag_retailer(items, col("retailer")), col("started_at"))


def stage_validated_products(
    responses: DataFrame, runs: DataFrame, source: JsonSource
) -> DataFrame:
    """Validate and stage all product records of ``runs``, with typed fields, ``errors`` and ``raw_json``."""
    work_list = build_work_list(
        get_valid_categories(responses, runs, source), source, "retailer", "started_at"
    )
    schema = [
        field._replace(alias=source.code_alias) if field.name == "code" else field
        for field in PRODUCT_FIELDS
    ]
    validated = validate_records(
        tag_products(scan_products(responses, source, work_list)), schema
    )
    return stage(validated.select(*PRODUCT_COLUMNS, "errors", raw_json_if_invalid()))


def with_snapshot_name(runs: DataFrame, entity: str) -> DataFrame:
    """Add the ``snapshot`` name of each row's run. Call this before exploding the rows into records."""
    return runs.withColumn("snapshot", snapshot_name("retailer", entity, "started_at"))


def save_raw(
    records: DataFrame, folder: str, json_text: Column, order_by: Sequence[str]
) -> None:
    """Save each run's records as one snapshot under ``folder/raw``."""
    version_path = new_version_path(f"{folder}/raw")
    write_snapshots(
        records,
        version_path,
        col("snapshot"),
        json_text,
        run_partition_columns("retailer"),
        order_by,
    )


def save_raw_during_export(
    records: DataFrame,
    folder: str,
    json_text: Column,
    order_by: Sequence[str],
    export: Callable[[], DataFrame],
) -> DataFrame:
    """Run ``save_raw`` on staged records concurrently with ``export``, and return the export's result.

    All records are saved even if ``export`` rejects some of them or raises.
    """
    _, exported = run_concurrently(
        records.sparkSession,
        lambda: save_raw(records, folder, json_text, order_by),
        export,
    )
    return exported


def export_valid_runs(
    validated: DataFrame,
    valid_records: DataFrame,
    schema: Sequence[Field],
    folder: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Export ``valid_records`` to ``folder/csv`` and return them; write the errors in ``validated`` to ``folder/rejects``."""
    errors = explode_validation_errors(validated, ["run_id", "supermarket", *order_by])
    run_concurrently(
        validated.sparkSession,
        lambda: write_csv(
            valid_records,
            new_version_path(f"{folder}/csv"),
            run_partition_columns("supermarket"),
            field_names(schema),
            order_by,
        ),
        lambda: write_table(errors, f"{folder}/rejects"),
    )
    return valid_records


def stage_category_lists(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Stage the category documents of ``runs``, with the runs' columns and snapshot names.

    Repartitions across all cores, because the lists compress so well that validation would otherwise run in only
    a few tasks.
    """
    documents = get_category_documents(responses).join(
        with_snapshot_name(runs, "categories"), "run_id"
    )
    return stage(
        documents.repartition(
            runs.sparkSession.sparkContext.defaultParallelism, xxhash64("run_id")
        )
    )


def export_categories(items: DataFrame, folder: str) -> DataFrame:
    """Validate the records of staged category lists, then export and return those from fully valid lists."""
    validated = stage(validate_categories(items))
    return export_valid_runs(
        validated,
        filter_valid_documents(validated, ["run_id"]),
        CATEGORY_FIELDS,
        folder,
        ["pos"],
    )


def accept_or_quarantine(validated: DataFrame, folder: str) -> DataFrame:
    """Split the output of ``stage_validated_products`` into ``accepted`` and ``quarantine`` tables; return their union."""
    key_columns = ["run_id", *PRODUCT_ORDER, "supermarket"]
    valid_records = filter_valid_batches(validated, ["run_id"], mode="row").select(
        *PRODUCT_COLUMNS
    )
    invalid_records = validated.filter(~is_valid()).select(
        *key_columns, "raw_json", "errors"
    )
    accepted, quarantined = run_concurrently(
        validated.sparkSession,
        lambda: write_table(valid_records, f"{folder}/accepted").withColumn(
            "outcome", lit("accepted")
        ),
        lambda: write_table(invalid_records, f"{folder}/quarantine").withColumn(
            "outcome", lit("quarantined")
        ),
    )
    return union_batches(accepted, quarantined).select(
        *key_columns, "outcome", "code", "name", "price"
    )
