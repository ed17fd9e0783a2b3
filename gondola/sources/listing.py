"""Distributed file listing that avoids collecting paths on the driver.

Executors access files through PyArrow, which supports local and mounted disks, HDFS and the major object stores.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from gondola.filesystem import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "size": pa.int64()})
_REPARTITIONED_LEVELS = 3


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


def _expand_directories(
    entries_df: DataFrame, root_uri: str, recursive: bool
) -> DataFrame:
    """Replace each directory in ``entries_df`` with its contents. Directories are the rows with a null ``size``."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(root_uri)
        for batch in batches:
            yield batch.drop_null().cast(_ENTRY_SCHEMA)
            for directory in batch["path"].filter(batch["size"].is_null()).to_pylist():
                selector = FileSelector(
                    f"{root}/{directory}", allow_not_found=True, recursive=recursive
                )
                file_infos = filesystem.get_file_info(selector)
                sizes = [info.size if info.is_file else None for info in file_infos]
                yield pa.record_batch(
                    [
                        [info.path.removeprefix(f"{root}/") for info in file_infos],
                        sizes,
                    ],
                    _ENTRY_SCHEMA,
                )

    return entries_df.mapInArrow(list_children, "path string, size bigint").filter(
        "NOT path RLIKE '(^|/)[._]'"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` and ``size`` of every file under ``folder``.

    Files and directories whose names start with ``_`` or ``.`` are skipped. The top directory levels are repartitioned
    across tasks, which then list their subtrees recursively.
    """
    root_uri = Folder(spark, folder).uri
    num_partitions = spark.sparkContext.defaultParallelism
    entries_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "bigint(NULL) AS size"
    )
    for _ in range(_REPARTITIONED_LEVELS):
        entries_df = _expand_directories(
            entries_df, root_uri, recursive=False
        ).repartition(num_partitions, "path")
    return _expand_directories(entries_df, root_uri, recursive=True).filter(
        "size IS NOT NULL"
    )


def filter_existing_paths(paths_df: DataFrame, folder: str) -> DataFrame:
    """Return the rows whose ``path`` is an existing file or directory under ``folder``."""
    root_uri = Folder(paths_df.sparkSession, folder).uri

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(root_uri)
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{root}/{path}" for path in batch["path"].to_pylist()]
            )
            yield batch.filter([info.type != FileType.NotFound for info in file_infos])

    return paths_df.mapInArrow(filter_partition, paths_df.schema)
