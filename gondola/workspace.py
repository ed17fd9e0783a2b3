"""Checkpointing and staging of intermediate results in shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gondola.filesystem import NO_CHECKSUM_FS_CONFIG, Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 4 * 2**20
MAX_BROADCAST_ROWS = 500_000

T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir
            and current_dir.startswith(f"{Folder(spark, configured_dir).uri}/")
        ):
            context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="gondola-"))
    return context.getCheckpointDir()


def generate_unique_name() -> str:
    """Return a unique name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/output-{generate_unique_name()}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_staged(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    folder = f"{get_shared_folder(df.sparkSession)}/staged-{generate_unique_name()}"
    df.write.options(**NO_CHECKSUM_FS_CONFIG).partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder), folder


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet, so downstream reads can use column pruning and predicate pushdown."""
    return _write_staged(df, partition_by)[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage the typically small side of a join and add a broadcast hint if it is within the size limits.

    Broadcasting avoids shuffling the other side. The row count is checked too, since Parquet can compress
    many rows into few bytes. Above either limit, the join falls back to a regular shuffle join.
    """
    staged, folder = _write_staged(df)
    is_small = (
        Folder(df.sparkSession, folder).size() <= MAX_BROADCAST_BYTES
        and staged.count() <= MAX_BROADCAST_ROWS
    )
    return staged.hint("broadcast") if is_small else staged


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
