"""Text writer for outputs with many partition directories on a local or mounted file system.

On these file systems Hadoop spawns a process to set the permissions of every file and directory, and commits a job by
moving directories one at a time. With one partition per crawl run, this takes far longer than the rest of ingestion.
"""

import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from gondola.filesystem import Folder
from gondola.sources.listing import open_folder
from gondola.workspace import generate_unique_name

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Encode partition values in directory names the way Spark's readers expect.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_new_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or mounted disk and does not exist yet, as ``write_lines`` requires."""
    folder = Folder(spark, path)
    return folder.uri.startswith("file:") and not folder.exists()


def _format_partition_dir(key: str, value: str) -> str:
    escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
    return f"{key}={escaped or _HIVE_DEFAULT_PARTITION}"


def _group_lines_by_partition(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (partition directory, concatenated lines) for each group of consecutive rows with equal ``keys``.

    The last column of each batch must contain the line.
    """
    for batch in filter(len, batches):
        *key_arrays, lines = batch.columns
        key_changed = [
            pc.not_equal(array[1:], array[:-1]).to_numpy(zero_copy_only=False)
            for array in key_arrays
        ]
        group_starts = np.append(0, np.flatnonzero(np.any(key_changed, axis=0)) + 1)
        lines = lines.cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        byte_offsets = np.frombuffer(offsets, np.int64)[
            lines.offset + np.append(group_starts, len(lines))
        ].tolist()
        key_values = [array.take(group_starts).to_pylist() for array in key_arrays]
        for (start, end), *partition_values in zip(
            pairwise(byte_offsets), *key_values, strict=True
        ):
            yield "/".join(map(_format_partition_dir, keys, partition_values)), data[
                start:end
            ]


def write_lines(
    df: DataFrame,
    path: str,
    partition_cols: Mapping[str, Column],
    line: Column,
    extension: str,
    sort_by: Sequence[str] = (),
    header: str = "",
) -> None:
    """Write each row's ``line`` using the directory layout of ``write_folders``.

    ``path`` must satisfy ``is_new_local_path``. Every file starts with ``header``. Tasks write to a hidden staging
    directory that is then renamed to ``path``, so the commit is atomic. A retried task overwrites its own files.
    """
    target_dir = Folder(df.sparkSession, path)
    job_id = generate_unique_name()
    keys = list(partition_cols)
    staging_dir = Folder(
        df.sparkSession, f"{target_dir.uri.rpartition('/')[0]}/_draft-{job_id}"
    )
    staging_uri = staging_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), task_context = open_folder(staging_uri), TaskContext.get()
        file_name = f"part-{task_context.partitionId():05}-{job_id}.{extension}"
        for partition_dir, chunks in groupby(
            _group_lines_by_partition(batches, keys), itemgetter(0)
        ):
            filesystem.create_dir(f"{root}/{partition_dir}")
            attempt_path = (
                f"{root}/{partition_dir}/.attempt-{task_context.taskAttemptId()}"
            )
            with filesystem.open_output_stream(
                attempt_path, compression=None
            ) as stream:
                stream.write(header.encode())
                for _, chunk in chunks:
                    stream.write(chunk)
            filesystem.move(attempt_path, f"{root}/{partition_dir}/{file_name}")
        yield from ()

    key_cols = [coalesce(col(key).cast("string"), lit("")).alias(key) for key in keys]
    line_col = concat(coalesce(line, lit("")), lit("\n")).cast("binary").alias("_line")
    sorted_df = (
        df.withColumns(dict(partition_cols))
        .hint("rebalance", *keys)
        .sortWithinPartitions(*keys, *sort_by)
    )
    staging_dir.create()
    sorted_df.select(*key_cols, line_col).mapInArrow(
        write_partition, "path string"
    ).write.format("noop").mode("append").save()
    staging_dir.publish_as(target_dir)
    target_dir.publish_text("_SUCCESS", "", f"_{job_id}")
