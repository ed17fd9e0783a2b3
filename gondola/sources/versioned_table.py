"""Versioned Parquet tables with atomic appends and upserts."""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, spark_partition_id, struct
from pyspark.sql.types import StructType

from gondola.filesystem import NO_CHECKSUM_FS_CONFIG, Folder
from gondola.operators.batches import get_column_bounds
from gondola.workspace import stage, generate_unique_name


class _Version(NamedTuple):
    number: int = 0
    schema: dict | None = None
    files: Sequence[str] = ()
    small_files: Sequence[str] = ()
    newest_files: Sequence[str] = ()
    last_load: int | None = None


class VersionedTable:
    """A directory of Parquet files with numbered manifests listing the files in each table version.

    A commit writes new data files and then publishes the next manifest, so a job that fails midway leaves
    the previous version readable. Merges are copy-on-write: their output is clustered by key, and only files
    containing a matching key are rewritten. They also compact small files once too many accumulate. Keys must
    not be null. Files are never deleted, and concurrent writers are not supported.
    """

    rows_per_file = 1_000_000
    small_write_bytes = 32 * 2**20
    max_small_files = 32

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._data = f"{path}/data"
        self._partition_by = list(partition_by)
        self._versions = Folder(spark, f"{path}/versions")
        self._version = _Version()

    @property
    def exists(self) -> bool:
        """Whether any version has been committed, even an empty one."""
        return self._current().number > 0

    @property
    def last_load(self) -> int | None:
        """The highest committed load ID."""
        return self._current().last_load

    def read(self) -> DataFrame:
        """Read the current version. Later commits do not affect the returned DataFrame."""
        return self._read(self._current().files)

    def read_newest_write(self) -> DataFrame:
        """Read only the files written by the latest commit. After ``append``, these are the appended rows."""
        return self._read(self._current().newest_files)

    def read_earlier_writes(self) -> DataFrame:
        """Read the current version, excluding the files written by the latest commit."""
        version = self._current()
        return self._read(set(version.files) - set(version.newest_files))

    def read_keys(self, keys_df: DataFrame, time_col: str | None = None) -> DataFrame:
        """Read the rows that match a key in ``keys_df``.

        If ``time_col`` is given, ``keys_df`` must have a ``since`` column, and rows earlier than that are excluded.
        """
        return _filter_by_keys(self.read(), keys_df, time_col)

    def append(self, df: DataFrame, load: int | None = None) -> None:
        """Append ``df``. With increasing ``load`` IDs, a load that is already committed is skipped."""
        if not self._holds(load):
            self._commit(df, set(), load)

    def upsert(
        self,
        updates_df: DataFrame,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        load: int | None = None,
    ) -> None:
        """Upsert ``updates_df``, using ``combine`` to reduce existing and new rows to one row per key.

        If ``combine`` is additive, pass ``load`` IDs as in ``append`` to make retries idempotent.
        """
        if self._holds(load):
            return
        merged_df = combine(updates_df)
        affected_files = set()
        if self._version.files:
            merged_df = stage(merged_df)
            affected_files = self._files_to_rewrite(merged_df.select(*key))
            merged_df = combine(self._read(affected_files).unionByName(merged_df))
        self._commit(self._clustered(merged_df, key), affected_files, load)

    def replace(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        time_col: str | None = None,
        files: list | None = None,
    ) -> None:
        """Replace the rows matched by ``read_keys`` with ``df``. Pass the ``files`` containing them to skip a scan."""
        affected_files = set()
        if self._current().files:
            affected_files = self._files_to_rewrite(keys_df, time_col, files)
            df = _join_keys(
                self._read(affected_files), keys_df, time_col, "left_anti"
            ).unionByName(df)
        self._commit(
            self._clustered(df, _key_column_names(keys_df, time_col)), affected_files
        )

    def _holds(self, load: int | None) -> bool:
        last_load = self.last_load
        return load is not None and last_load is not None and load <= last_load

    def _current(self) -> _Version:
        """Return the latest version, using exponential search to avoid listing a long version history."""
        version_number, step = self._version.number, 1
        while step:
            if self._versions.has(f"{version_number + step}.json"):
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number != self._version.number:
            self._version = _Version(
                **json.loads(self._versions.read_text(f"{version_number}.json"))
            )
        return self._version

    def _read(self, files: Iterable[str]) -> DataFrame:
        if self._version.schema is None:
            raise FileNotFoundError(
                f"No table has been committed at {self._versions.uri}"
            )
        schema = StructType.fromJson(self._version.schema)
        reader = self._spark.read.schema(schema).option("basePath", self._data)
        return reader.parquet(
            *[f"{self._data}/{name}" for name in sorted(files)]
        ).select(*schema.names)

    def _files_to_rewrite(
        self, keys_df: DataFrame, time_col: str | None = None, files: list | None = None
    ) -> set[str]:
        """Return the files with matching keys, found by scanning only key columns, plus any due for compaction."""
        if files is None:
            table_df = self.read().withColumn("_file", col("_metadata.file_path"))
            files = [
                file
                for (file,) in _filter_by_keys(table_df, keys_df, time_col)
                .select("_file")
                .distinct()
                .collect()
            ]
        small_files = (
            self._version.small_files
            if len(self._version.small_files) > self.max_small_files
            else ()
        )
        return {*map(_relative_path, files), *small_files}

    def _clustered(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Range-partition and sort by key so that later merges rewrite few files.

        The source partition ID acts as a salt that splits skewed keys.
        """
        sort_cols = list(dict.fromkeys([*self._partition_by, *key]))
        partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*sort_cols, "_origin")
        return partitioned_df.drop("_origin").sortWithinPartitions(*sort_cols)

    def _commit(
        self, df: DataFrame, removed_files: set[str], load: int | None = None
    ) -> None:
        previous = self._version
        dir_name = f"write={generate_unique_name()}"
        write_path = f"{self._data}/{dir_name}"
        writer = df.write.options(
            maxRecordsPerFile=self.rows_per_file, **NO_CHECKSUM_FS_CONFIG
        )
        writer.partitionBy(*self._partition_by).parquet(write_path)
        added_files = [
            _relative_path(uri)
            for uri in self._spark.read.schema(df.schema)
            .parquet(write_path)
            .inputFiles()
        ]
        is_small = Folder(self._spark, write_path).size() < self.small_write_bytes
        version = _Version(
            number=previous.number + 1,
            schema=df.schema.jsonValue(),
            files=[file for file in previous.files if file not in removed_files]
            + added_files,
            small_files=[
                file for file in previous.small_files if file not in removed_files
            ]
            + (added_files if is_small else []),
            newest_files=added_files,
            last_load=previous.last_load if load is None else load,
        )
        self._versions.publish_text(
            f"{version.number}.json", json.dumps(version._asdict()), f"_{dir_name}"
        )
        self._version = version


def _key_column_names(keys_df: DataFrame, time_col: str | None) -> list[str]:
    return [name for name in keys_df.columns if not (time_col and name == "since")]


def _join_keys(
    table_df: DataFrame, keys_df: DataFrame, time_col: str | None, how: str
) -> DataFrame:
    conditions = [
        col(name) == col(f"_sought.{name}")
        for name in _key_column_names(keys_df, time_col)
    ]
    if time_col:
        conditions.append(isnull(time_col) | (col(time_col) >= col("_sought.since")))
    return table_df.join(keys_df.select(struct("*").alias("_sought")), conditions, how)


def _filter_by_keys(
    table_df: DataFrame, keys_df: DataFrame, time_col: str | None
) -> DataFrame:
    """Semi-join ``table_df`` with ``keys_df`` after filtering on the min/max key values.

    Unlike the join, the range predicates are pushed down to the Parquet reader, which can then skip unrelated files.
    """
    bounds = get_column_bounds(keys_df)
    for name in _key_column_names(keys_df, time_col):
        table_df = table_df.filter(col(name).between(*bounds[name]))
    if time_col:
        table_df = table_df.filter(
            isnull(time_col) | (col(time_col) >= bounds["since"][0])
        )
    return _join_keys(table_df, keys_df, time_col, "left_semi")


def _relative_path(file_uri: str) -> str:
    return unquote(file_uri[file_uri.rindex("/write=") + 1 :])


class DerivedTable:
    """A table derived incrementally, per key, from a log of events that may be late, duplicated or out of order.

    Each load is appended to the log, and only the keys it contains are recomputed from their full history.
    ``derive`` must return the same rows when events are duplicated, which makes it idempotent to replay a
    load or retry one that failed between its two writes. Best suited to keys whose events all arrive within
    a few loads, such as the pages of one crawl.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        derive: Callable[[DataFrame], DataFrame],
    ):
        self._log = VersionedTable(spark, f"{path}/log")
        self._table = VersionedTable(spark, path)
        self._key = list(key)
        self._derive = derive

    def merge(self, events_df: DataFrame, load: int | None = None) -> None:
        """Append ``events_df`` to the log and recompute the affected keys."""
        self._log.append(events_df, load)
        keys_df = stage(self._log.read_newest_write().select(*self._key).distinct())
        history_df = (
            self._log.read_keys(keys_df) if self._table.exists else self._log.read()
        )
        self._table.replace(keys_df, self._derive(history_df))

    def read(self) -> DataFrame:
        """Read the current version of the derived table."""
        return self._table.read()
