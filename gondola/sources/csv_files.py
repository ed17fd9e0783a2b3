"""CSV exports in the dialect that pandas and spreadsheets expect: a header row, and quotes escaped by doubling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from gondola.functions.local_time import LOCAL_ZONE, parse_iso_timestamp
from gondola.functions.text import label_to_int
from gondola.operators.batches import with_column_once
from gondola.sources.line_files import is_new_local_path, write_lines
from gondola.sources.sinks import write_folders

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": LOCAL_ZONE,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx",
}

# A quote is special only at the start of a field; an unclosed quote runs to the end of a truncated file.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_FIELD_PARSERS = {
    StringType(): lambda text: nullif(text, lit("")),
    LongType(): lambda text: label_to_int(text, "bigint"),
    TimestampType(): lambda text: parse_iso_timestamp(text, zone=None),
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_columns: Mapping[str, Column],
    columns: Sequence[str],
    order: Sequence[str] = (),
    index: str | None = None,
    replace: bool = False,
) -> None:
    """Write ``columns`` as CSV, partitioned by ``partition_columns``; see ``write_folders``.

    ``index`` names a column from ``number_rows``. It is written first with an empty header, and the rows
    keep the partitioning and order from the numbering step.
    """
    has_plain_header = len(columns) > 1 and all(name.isidentifier() for name in columns)
    if (
        has_plain_header
        and not (index or replace)
        and is_new_local_path(df.sparkSession, path)
    ):
        line = to_csv(struct(*columns), {**_CSV_OPTIONS, "emptyValue": ""})
        write_lines(
            df,
            path,
            partition_columns,
            line,
            "csv",
            order,
            header=",".join(columns) + "\n",
        )
        return
    output_columns = [col(index).alias(""), *columns] if index else columns
    write_folders(
        df,
        path,
        partition_columns,
        "csv",
        output_columns,
        order,
        regroup=not index,
        replace=replace,
        emptyValue="",
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, index: str | None = None
) -> DataFrame:
    """Read all files written by ``write_csv`` under ``path``. Empty strings are read as null."""
    reader = spark.read.schema(f"`` bigint, {schema}" if index else schema)
    df = reader.options(
        multiLine=True, recursiveFileLookup=True, enforceSchema=False, **_CSV_OPTIONS
    ).csv(path)
    return df.toDF(index, *df.columns[1:]) if index else df


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    return when(
        field.startswith('"'), F.replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def parse_csv_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse whole CSV files, given as (path, content) rows, into typed records.

    Returns ``path``, ``pos``, the raw ``record``, ``is_valid`` and the schema's columns, which are
    null for a malformed record. Spark's CSV reader cannot report a record's position in its file or
    read file contents from a column, so records are extracted with regular expressions.
    """
    all_records = regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    records = files.select(
        "path", posexplode(all_records).alias("line", "record")
    ).where("line > 0")
    fields = regexp_extract_all(
        concat(lit(","), "record"), lit(f",({_FIELD_PATTERN})"), 1
    )
    parsed = with_column_once(
        records, "fields", transform(fields, _unquote)
    ).withColumns(
        {
            field.name: _FIELD_PARSERS[field.dataType](get("fields", position))
            for position, field in enumerate(schema)
        }
    )
    is_valid = size("fields") == len(schema)
    for field in schema:
        if field.dataType != StringType():
            is_valid &= isnotnull(field.name)
    return parsed.withColumn("is_valid", is_valid).select(
        "path",
        (col("line") - 1).alias("pos"),
        "record",
        "is_valid",
        *[when(col("is_valid"), col(name)).alias(name) for name in schema.names],
    )
