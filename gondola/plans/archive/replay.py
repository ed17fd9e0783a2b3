"""Rebuild validated tables from saved snapshots without refetching the source data."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from gondola.operators.responses import extract_path, with_parsed_document
from gondola.operators.validation import (
    CATEGORY_FIELDS,
    PRODUCT_FIELDS,
    validate_records,
    default_ingestion_time,
    field_names,
    filter_valid_batches,
    is_valid,
    tag_retailer,
    explode_validation_errors,
)
from gondola.sources.csv_files import write_csv
from gondola.sources.line_ranges import read_lines
from gondola.sources.listing import list_files
from gondola.sources.sinks import (
    list_complete_versions,
    folder_name,
    new_version_path,
    write_table,
)
from gondola.sources.snapshots import (
    parse_snapshot_names,
    snapshot_files,
    count_snapshot_records,
    parse_snapshot_records,
)
from gondola.sources.tables import read_table
from gondola.workspace import (
    broadcast_if_small,
    run_concurrently,
    resolve_output_folder,
    stage,
)

_SCHEMAS = {"categories": CATEGORY_FIELDS, "products": PRODUCT_FIELDS}

_FILE_COLUMNS = ["path", "retailer", "saved_at"]
_LIST_KEY = ["path", "list_no"]
_OUTCOME_EXPR = """CASE
    WHEN list_no IS NULL THEN 'unreadable'
    WHEN records = 0 THEN 'empty'
    WHEN invalid_records > 0 THEN 'rejected'
    ELSE 'loaded' END AS outcome"""


class SnapshotValidationResult(NamedTuple):
    """Valid records, field errors for invalid records, and per-file outcomes with record counts."""

    valid: DataFrame
    errors: DataFrame
    outcomes: DataFrame


def _parse_records_and_list_stats(
    files: DataFrame, entity: str
) -> tuple[DataFrame, DataFrame]:
    """Return all parseable records, conformed to the schema, and the record counts for each list in each file.

    The ``counts`` flag marks the list that determines the file's outcome.
    """
    items = parse_snapshot_records(
        parse_snapshot_names(files).filter(col("entity") == entity)
    )
    tagged = default_ingestion_time(
        tag_retailer(items, col("retailer")), col("saved_at")
    )
    fields = field_names(_SCHEMAS[entity])
    validated = stage(
        validate_records(tagged, _SCHEMAS[entity]).select(
            *_FILE_COLUMNS, "list_no", "pos", *fields, "errors"
        )
    )
    list_stats = validated.groupBy(*_FILE_COLUMNS, "list_no").agg(
        count("pos").cast("int").alias("records"),
        count_if(isnotnull("pos") & ~is_valid()).cast("int").alias("invalid_records"),
        bool_or(isnull("pos")).alias("counts"),
    )
    return validated.filter("pos IS NOT NULL"), stage(list_stats)


def validate_snapshots(files: DataFrame, entity: str) -> SnapshotValidationResult:
    """Validate the ``entity`` snapshots in ``files``, reading each file once.

    Each row of ``files`` needs a path and either a content or a folder. The supermarket and default ingestion time
    come from the file name. A file's outcome is unreadable, empty, rejected (any record is invalid) or loaded.
    Records already parsed from a file that turns out to be unreadable are discarded.
    """
    records, list_stats = _parse_records_and_list_stats(files, entity)
    excluded_lists = broadcast_if_small(
        list_stats.filter("invalid_records > 0 OR NOT counts").select(
            *_LIST_KEY, "counts"
        )
    )
    return SnapshotValidationResult(
        valid=records.join(excluded_lists, _LIST_KEY, "left_anti").select(
            "path", "pos", *field_names(_SCHEMAS[entity])
        ),
        errors=explode_validation_errors(
            records.join(excluded_lists.filter("counts"), _LIST_KEY, "left_semi"),
            ["path", "pos"],
        ),
        outcomes=list_stats.filter("counts").selectExpr(
            *_FILE_COLUMNS, _OUTCOME_EXPR, "records", "invalid_records"
        ),
    )


def salvage_snapshots(files: DataFrame, entity: str) -> SnapshotValidationResult:
    """Recover individual records from only the files that ``validate_snapshots`` marks unreadable or rejected.

    Returns the valid records with their file's ``outcome``, the field errors of invalid records, and the number of
    parseable records per file. Parsing stops at the first JSON error; invalid UTF-8 bytes also discard the whole
    read block that contains them. If a file has several lists, the last non-empty one is used.
    """
    records, list_stats = _parse_records_and_list_stats(files, entity)
    failed_files = (
        list_stats.filter("counts")
        .selectExpr(*_FILE_COLUMNS, _OUTCOME_EXPR)
        .filter("outcome IN ('unreadable', 'rejected')")
    )
    last_list = F.max(struct("list_no", "records", "invalid_records")).alias("last")
    readable_lists = (
        list_stats.filter("records > 0")
        .groupBy("path")
        .agg(last_list)
        .select("path", "last.*")
    )
    file_stats = broadcast_if_small(
        failed_files.join(readable_lists, "path", "left").fillna(
            0, ["records", "invalid_records"]
        )
    )
    recovered = records.join(file_stats.select(*_LIST_KEY, "outcome"), _LIST_KEY)
    return SnapshotValidationResult(
        valid=recovered.filter(is_valid()).select(
            "path", "pos", *field_names(_SCHEMAS[entity]), "outcome"
        ),
        errors=explode_validation_errors(recovered, ["path", "pos"]),
        outcomes=file_stats.drop("list_no"),
    )


def _write_replay_outputs(
    result: SnapshotValidationResult, entity: str, folder: str
) -> DataFrame:
    valid, errors, outcomes = result
    partition_columns = {"retailer": folder_name(col("supermarket"))}
    fields = field_names(_SCHEMAS[entity])
    run_concurrently(
        valid.sparkSession,
        lambda: write_table(outcomes, f"{folder}/files"),
        lambda: write_table(errors, f"{folder}/rejects"),
        lambda: write_csv(
            valid,
            new_version_path(f"{folder}/csv"),
            partition_columns,
            fields,
            ["path", "pos"],
        ),
    )
    return valid


def replay_snapshots(
    files: DataFrame, entity: str, output_dir: str | None = None
) -> DataFrame:
    """Validate snapshots file by file and return the valid rows.

    Writes three outputs under ``replay/<entity>``: the valid rows as CSV partitioned by retailer, the field
    errors of rejected files, and the outcome of every file, including unreadable ones.
    """
    folder = f"{resolve_output_folder(files.sparkSession, output_dir)}/replay/{entity}"
    return _write_replay_outputs(validate_snapshots(files, entity), entity, folder)


def snapshot_products_replay(
    spark: SparkSession, snapshot_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild validated product tables from snapshot files of any size in a directory tree."""
    return replay_snapshots(snapshot_files(spark, snapshot_dir), "products", output_dir)


def snapshot_categories_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild validated category tables from the snapshots in the archived output folder."""
    return replay_snapshots(
        read_table(spark, data_dir, "output_files"), "categories", output_dir
    )


def snapshot_salvage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover valid products from archived snapshots that were truncated or rejected because of other records.

    A snapshot is often the only remaining copy of a run's data, and replay is all-or-nothing per file. Recovered data
    may cover only part of a run, so it is written separately to ``salvage/products``, using the replay layout.
    """
    salvaged = salvage_snapshots(
        read_table(spark, data_dir, "output_files"), "products"
    )
    return _write_replay_outputs(
        salvaged,
        "products",
        f"{resolve_output_folder(spark, output_dir)}/salvage/products",
    )


def rest_products_replay(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Revalidate each run's latest raw product snapshot in ``output_dir``, whichever REST ingestion wrote it.

    This recovers rejected runs after the schema or their snapshots have been fixed, even if the
    original responses are no longer available.
    """
    root = f"{output_dir}/rest/products/raw"
    partition_values = expr("str_to_map(path, '/', '=')")
    files = list_files(spark, root).withColumns(
        {"edition": partition_values["edition"], "run": partition_values["run"]}
    )
    complete_files = stage(
        files.filter(col("edition").isin(*list_complete_versions(spark, root)))
    )
    latest_versions = broadcast_if_small(
        complete_files.groupBy("run").agg(F.max("edition").alias("edition"))
    )
    file_contents = read_lines(
        complete_files.join(latest_versions, ["edition", "run"], "left_semi"), root
    )
    lines = file_contents.withColumn(
        "run_id", partition_values["run"].cast("bigint")
    ).select("run_id", explode("lines").alias("line"))
    items = with_parsed_document(lines, col("line")).select(
        "run_id", extract_path("").alias("item")
    )
    tagged = tag_retailer(
        items.join(read_table(spark, data_dir, "crawl_runs"), "run_id"), col("retailer")
    )
    validated = validate_records(tagged, PRODUCT_FIELDS).select(
        "run_id", *field_names(PRODUCT_FIELDS), "errors"
    )
    return filter_valid_batches(stage(validated), ["run_id"])


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived files and flag the latest readable snapshot per retailer and entity."""
    files = parse_snapshot_names(read_table(spark, data_dir, "output_files"))
    snapshot_content = when(isnotnull("saved_at"), col("content")).alias("content")
    record_counts = stage(
        count_snapshot_records(files.select(*_FILE_COLUMNS, "entity", snapshot_content))
    )
    latest_snapshots = (
        record_counts.filter("records IS NOT NULL")
        .groupBy("retailer", "entity")
        .agg(expr("max(struct(saved_at, path)).path AS path"))
    )
    return record_counts.join(
        latest_snapshots.selectExpr("path", "true AS is_latest"), "path", "left"
    ).selectExpr(
        "path",
        "retailer",
        "entity",
        "saved_at",
        "CASE WHEN saved_at IS NULL THEN 'not_snapshot' WHEN records IS NULL THEN 'unreadable' ELSE 'ok' END AS state",
        "int(records) AS records",
        "is_latest IS NOT NULL AS is_latest",
    )
