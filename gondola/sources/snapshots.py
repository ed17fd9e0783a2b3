"""Raw snapshots: the records for one retailer, entity and timestamp, saved before any validation.

Snapshots are written as directories of JSON Lines files so they can be written and read in parallel.
Single-file snapshots of any size, each a JSON array named ``<retailer>_<entity>_<time>.json``, can also be read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    substring_index,
    when,
)

from gondola.filesystem import Folder
from gondola.functions.local_time import (
    FILE_TIMESTAMP_FORMAT,
    format_local,
    parse_file_stamp,
)
from gondola.operators.responses import extract_path, with_parsed_document
from gondola.sources.json_arrays import split_json_arrays
from gondola.sources.line_files import is_new_local_path, write_lines
from gondola.sources.listing import filter_existing_paths, list_files
from gondola.sources.sinks import folder_name, write_folders
from gondola.sources.tables import UNLIMITED_FILE_AGE, MAX_BYTES_PER_TRIGGER
from gondola.workspace import stage, generate_unique_name

# Capture groups: retailer, entity, timestamp. The retailer may contain underscores; the entity may not.
_FILE_NAME_PATTERN = r"(?s)^(.+)_([^_]+)_(\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d)\.json\z"
_ARRIVAL_SCHEMA = "path string"
# Key of the records array when the top-level JSON value is an object.
_RECORDS_KEY = "items"


def snapshot_name(
    retailer: Column | str, entity: str, saved_at: Column | str
) -> Column:
    """Build ``<retailer>_<entity>_<time>`` from the lowercased retailer and the local time at second precision."""
    return concat(
        lower(retailer),
        lit(f"_{entity}_"),
        format_local(saved_at, FILE_TIMESTAMP_FORMAT),
    )


def write_snapshots(
    records_df: DataFrame,
    root: str,
    name: Column,
    json_text: Column,
    partition_cols: Mapping[str, Column],
    sort_by: Sequence[str] = (),
) -> None:
    """Write each record's ``json_text`` as one line under ``root/<partition_cols>/snapshot=<name>``.

    Raises FileExistsError before writing anything if any of the snapshots already exists. The check looks up only
    the target paths, so partition values must not need escaping, which ``folder_name`` guarantees.
    """
    all_partition_cols = {**partition_cols, "snapshot": folder_name(name)}
    if Folder(records_df.sparkSession, root).exists():
        path_segments = [
            concat(lit(f"{key}="), value.cast("string"))
            for key, value in all_partition_cols.items()
        ]
        target_paths_df = records_df.select(
            concat_ws("/", *path_segments).alias("path")
        ).distinct()
        if conflict := filter_existing_paths(target_paths_df, root).first():
            raise FileExistsError(f"Snapshot {conflict.path} already exists in {root}")
    if is_new_local_path(records_df.sparkSession, root):
        write_lines(records_df, root, all_partition_cols, json_text, "txt", sort_by)
    else:
        write_folders(
            records_df,
            root,
            all_partition_cols,
            "text",
            [json_text.alias("record")],
            sort_by,
        )


def read_snapshots(
    spark: SparkSession, root: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_snapshots``, returning ``partition_cols``, ``snapshot`` and ``item``."""
    all_partition_cols = [*partition_cols, "snapshot"]
    schema = ", ".join(f"{name} string" for name in ["value", *all_partition_cols])
    lines_df = spark.read.schema(schema).text(root)
    if not Folder(spark, root).holds_data():
        # With no snapshots, the text reader treats the partition columns as data columns and rejects the schema.
        lines_df = lines_df.limit(0)
    return with_parsed_document(lines_df, col("value")).select(
        *all_partition_cols, extract_path("").alias("item")
    )


def parse_snapshot_names(files_df: DataFrame) -> DataFrame:
    """Add ``retailer``, ``entity`` and ``saved_at`` parsed from ``path``; all are null for a non-snapshot file name."""
    file_name = substring_index("path", "/", -1)
    retailer, entity, timestamp = (
        regexp_extract(file_name, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    is_snapshot = isnotnull("saved_at")
    return files_df.withColumn("saved_at", parse_file_stamp(timestamp)).withColumns(
        {"retailer": when(is_snapshot, retailer), "entity": when(is_snapshot, entity)}
    )


def _list_json_files(spark: SparkSession, folder: str) -> DataFrame:
    return list_files(spark, folder).filter("endswith(path, '.json')")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (path, folder) for every ``.json`` file under ``folder``, repartitioned by path. No file is opened."""
    files_df = _list_json_files(spark, folder)
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return files_df.select(
        "path", lit(Folder(spark, folder).uri).alias("folder")
    ).repartition(num_partitions, "path")


def snapshot_file_stream(
    spark: SparkSession,
    folder: str,
    manifest_dir: str,
    processed_df: DataFrame | None = None,
) -> DataFrame:
    """Stream the current ``snapshot_files`` rows, emitting each file once and skipping paths in ``processed_df``.

    Spark's file source would load the status of every file onto the driver at each startup. Instead, executors list
    the directory tree and write new paths to manifest files in ``manifest_dir``, which the stream reads. A micro-batch
    takes one manifest per task, and the files they list total at most about ``MAX_BYTES_PER_TRIGGER``.
    """
    source_dir = Folder(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    if not source_dir.exists():
        raise FileNotFoundError(f"No folder to watch at {source_dir.uri}")
    Folder(spark, manifest_dir).create()
    seen_df = spark.read.schema(_ARRIVAL_SCHEMA).parquet(
        manifest_dir, recursiveFileLookup=True
    )
    if processed_df is not None:
        seen_df = seen_df.unionByName(processed_df.select("path"))
    # Force a sort-merge join: paths compress so well that Spark would underestimate their size and broadcast them.
    new_files_df = stage(
        _list_json_files(spark, folder).join(seen_df.hint("merge"), "path", "left_anti")
    )
    if (total_bytes := new_files_df.agg(F.sum("size")).first()[0]) is not None:
        manifest_df = new_files_df.select("path").repartition(
            parallelism * (total_bytes // MAX_BYTES_PER_TRIGGER + 1), "path"
        )
        manifest_df.write.parquet(f"{manifest_dir}/{generate_unique_name()}")
    reader = spark.readStream.schema(_ARRIVAL_SCHEMA).options(
        maxFilesPerTrigger=parallelism, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.parquet(manifest_dir, recursiveFileLookup=True).withColumn(
        "folder", lit(source_dir.uri)
    )


def count_snapshot_records(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` or ``folder`` with a ``records`` count, which is null for unreadable files."""
    trailers_df = split_json_arrays(files_df, _RECORDS_KEY, with_elements=False)
    counts_df = trailers_df.withColumn(
        "records", when(isnotnull("list_no"), col("first_pos"))
    )
    return counts_df.drop("list_no", "first_pos", "elements")


def parse_snapshot_records(files_df: DataFrame) -> DataFrame:
    """Return one (list_no, pos, item) row per record, plus one trailer row per file with a null ``pos``.

    See ``split_json_arrays`` for the input columns and for how the trailer row identifies the valid records. Files may
    be of any size, since records are parsed individually and in parallel.
    """
    chunks_df = split_json_arrays(files_df, _RECORDS_KEY).repartition(
        "path", "first_pos"
    )
    elements_df = chunks_df.select(
        "*", posexplode_outer("elements").alias("place", "text")
    ).drop("elements")
    records_df = with_parsed_document(elements_df, col("text")).withColumn(
        "pos", expr("int(first_pos + place)")
    )
    return records_df.withColumn("item", extract_path("")).drop(
        "first_pos", "place", "text", "document"
    )
