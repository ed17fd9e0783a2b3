"""Writers shared by the jobs.

Each job writes its output as a new version, ``<path>/edition=<time>``, alongside those of earlier
runs. Rerunning a job therefore never overwrites data or mixes old rows with new ones.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, url_encode, when

from gondola.filesystem import NO_CHECKSUM_FS_CONFIG, Folder
from gondola.workspace import generate_unique_name

# File systems limit names to 255 bytes, which must also fit the partition column prefix.
_MAX_FOLDER_NAME_LENGTH = 200


def new_version_path(path: str) -> str:
    """Return the directory for a new version of the output at ``path``."""
    return f"{path}/edition={generate_unique_name()}"


def list_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of the versions at ``path`` that have a ``_SUCCESS`` marker, newest first."""
    output_dir = Folder(spark, path)
    for version_dir in sorted(output_dir.subfolders(), reverse=True):
        if output_dir.has(f"{version_dir}/_SUCCESS"):
            yield version_dir.removeprefix("edition=")


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest complete version at ``path``."""
    for version in list_complete_versions(spark, path):
        return f"{path}/edition={version}"
    raise FileNotFoundError(f"No complete edition in {path}")


def folder_name(text: Column) -> Column:
    """Encode ``text`` as a directory name that is safe on any file system and locale, e.g. "Hiper+Zandur~C3~AD".

    ASCII letters, digits and ``-._`` are unchanged. Empty or overly long values are replaced by their SHA-256 hash.
    """
    encoded = F.replace(
        F.replace(url_encode(text), lit("%"), lit("~")), lit("*"), lit("~2A")
    )
    return when(
        octet_length(encoded).between(1, _MAX_FOLDER_NAME_LENGTH), encoded
    ).otherwise(sha2(text, 256))


def run_partition_columns(retailer_col: str) -> dict[str, Column]:
    """Return the partition columns for a ``retailer=.../run=...`` layout, from ``retailer_col`` and ``run_id``."""
    return {"retailer": folder_name(col(retailer_col)), "run": col("run_id")}


def write_folders(
    df: DataFrame,
    path: str,
    partition_cols: Mapping[str, Column],
    file_format: str,
    columns: Sequence[Column | str],
    order: Sequence[str] = (),
    regroup: bool = True,
    replace: bool = False,
    **options: str | bool,
) -> None:
    """Write ``columns`` of ``df`` partitioned by ``partition_cols``, with each file sorted by ``order``.

    Rows are rebalanced so that a small partition gets one file and a skewed one is split across tasks. Pass
    ``regroup=False`` to skip the shuffle if the data is already distributed that way. ``replace`` enables dynamic
    partition overwrite: only the partitions being written are replaced.
    """
    output_df = df.withColumns(dict(partition_cols))
    (
        (output_df.hint("rebalance", *partition_cols) if regroup else output_df)
        .sortWithinPartitions(*partition_cols, *order)
        .select(*partition_cols, *columns)
        .write.format(file_format)
        .options(partitionOverwriteMode="dynamic", **NO_CHECKSUM_FS_CONFIG, **options)
        .partitionBy(*partition_cols)
        .save(path, mode="overwrite" if replace else "append")
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of a Parquet table and return a DataFrame that reads it back."""
    version_path = new_version_path(path)
    df.write.options(**NO_CHECKSUM_FS_CONFIG).partitionBy(*partition_by).parquet(
        version_path
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(version_path)
    return written_df.select(*df.columns) if partition_by else written_df
