"""Read lines from a DataFrame of file paths without collecting the paths on the driver."""

import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from io import BufferedReader

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from gondola.filesystem import Folder
from gondola.sources.listing import open_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 4 * 2**20

_LINES_SCHEMA = pa.schema({"path": pa.string(), "lines": pa.list_(pa.binary())})


def _read_line_range(stream: BufferedReader, start: int, end: int) -> list[bytes]:
    if start:
        stream.seek(start - 1)
        stream.readline(end - start + 1)
    data = stream.read(end - stream.tell())
    if data and not data.endswith(b"\n"):
        data += stream.readline()
    return (data if start else data.removeprefix(BOM_UTF8)).splitlines()


def read_lines(
    files_df: DataFrame, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files into byte ranges of ``range_bytes`` and return one (path, lines) row per range.

    ``files_df`` contains the (path, size) rows that ``list_files`` returns for ``folder``. A line belongs to the range
    in which it starts. The ranges of a large file are read in parallel.
    """
    spark = files_df.sparkSession
    root_uri = Folder(spark, folder).uri

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_folder(root_uri)
        buffer, buffered_bytes = [], 0
        for split in (row for batch in batches for row in batch.to_pylist()):
            with BufferedReader(
                filesystem.open_input_file(f"{root}/{split['path']}")
            ) as stream:
                buffer.append(
                    {
                        "path": split["path"],
                        "lines": _read_line_range(stream, split["start"], split["end"]),
                    }
                )
            buffered_bytes += split["end"] - split["start"]
            if buffered_bytes >= range_bytes:
                yield pa.RecordBatch.from_pylist(buffer, _LINES_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _LINES_SCHEMA)

    start_col = explode(sequence(lit(0), col("size") - 1, lit(range_bytes))).alias(
        "start"
    )
    end_col = least(col("start") + range_bytes, col("size")).alias("end")
    ranges_df = (
        files_df.filter("size > 0")
        .select("path", "size", start_col)
        .select("path", "start", end_col)
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    lines_df = ranges_df.repartition(num_partitions, "path", "start").mapInArrow(
        read_ranges, "path string, lines array<binary>"
    )
    return lines_df.withColumn("lines", col("lines").cast("array<string>"))
