"""Helpers for running streams with the available-now trigger, so a scheduler can restart them at any time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, current_timestamp, expr

from gondola.filesystem import Folder
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import broadcast_if_small


def process_available_batches(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass all unprocessed input to ``process_batch`` in micro-batches, then stop.

    Progress is checkpointed in ``folder/checkpoint``. An interrupted batch is replayed with the same
    batch ID, so ``process_batch`` must be idempotent. If the stream has never had any input, an empty
    batch with ID -1 is processed so that the output tables exist after the first run.
    """
    spark = stream.sparkSession
    (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    if not Folder(spark, f"{folder}/checkpoint/offsets").size():
        process_batch(spark.createDataFrame([], stream.schema), -1)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream of small rows by key, however late duplicates arrive. Requires update output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. The current timestamp is
    fixed per micro-batch, so a key is new if and only if its min and max arrival timestamps are equal.
    """
    grouped = stream.withColumn("_arrived", current_timestamp()).groupBy(*key)
    value_aggs = [
        any_value(name).alias(name) for name in stream.columns if name not in key
    ]
    return (
        grouped.agg(expr("min(_arrived) = max(_arrived) AS _is_new"), *value_aggs)
        .filter("_is_new")
        .drop("_is_new")
    )


def drop_seen_keys(batch: DataFrame, seen: VersionedTable, key: str) -> DataFrame:
    """Drop rows of a micro-batch whose key is in ``seen``. Intended for rows too large to shuffle twice.

    The caller must add the keys to ``seen`` as the last write of the batch.
    """
    if not seen.exists:
        return batch
    return batch.join(
        broadcast_if_small(seen.read_keys(batch.select(key).distinct())),
        key,
        "left_anti",
    )
