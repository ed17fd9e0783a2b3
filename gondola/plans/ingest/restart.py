"""Incremental load of REST products that can be safely interrupted and restarted at any point."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, every, when

from gondola.operators.responses import REST
from gondola.operators.validation import filter_valid_batches, is_valid
from gondola.plans.ingest.json_runs import stage_validated_products, read_log_and_runs
from gondola.sources.versioned_table import VersionedTable
from gondola.workspace import resolve_output_folder, stage

_INITIAL_LOAD_CUTOFF = datetime(2024, 10, 7, tzinfo=UTC)


class IncrementalProductLoader:
    """Maintains a product table and a ledger of finished runs, regardless of their outcome.

    A run is recorded in the ledger only after its products are written, and the write is idempotent because it
    replaces the run's rows. A failure between the two steps therefore only causes that run to be reprocessed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.products = VersionedTable(spark, f"{folder}/products")
        self.ledger = VersionedTable(spark, f"{folder}/finished_runs")

    def start(self, responses: DataFrame, runs: DataFrame) -> None:
        """Load the ``runs`` that have responses and are not yet in the ledger."""
        outcomes = self.store_products(responses, runs)
        if outcomes is not None:
            self.ledger.append(outcomes)

    def store_products(self, responses: DataFrame, runs: DataFrame) -> DataFrame | None:
        """Write the products of pending runs without updating the ledger (the first step of ``start``).

        Returns the ledger rows to append, or None if the ledger exists and no runs are pending.
        """
        if self.ledger.exists:
            runs = runs.join(self.ledger.read(), "run_id", "left_anti")
        pending_runs = stage(runs.join(responses.select("run_id").distinct(), "run_id"))
        min_run_id, max_run_id = pending_runs.selectExpr(
            "min(run_id)", "max(run_id)"
        ).first()
        if min_run_id is None and self.ledger.exists:
            return None
        # The range predicate is pushed down to the Parquet reader, which skips the response bodies of older runs.
        validated = stage_validated_products(
            responses.filter(col("run_id").between(min_run_id, max_run_id)),
            pending_runs,
            REST,
        ).drop("raw_json")
        self.products.replace(
            pending_runs.select("run_id"), filter_valid_batches(validated, ["run_id"])
        )
        run_outcomes = validated.groupBy("run_id").agg(
            when(every(is_valid()), "loaded").otherwise("rejected").alias("outcome"),
            count("*").alias("collected"),
        )
        return (
            pending_runs.select("run_id")
            .join(run_outcomes, "run_id", "left")
            .fillna({"outcome": "empty", "collected": 0})
        )

    def report(self) -> DataFrame:
        """Return each finished run with its row count and distinct code count in the product table."""
        stored_counts = (
            self.products.read()
            .groupBy("run_id")
            .agg(
                count("*").alias("stored"),
                count_distinct("code").alias("distinct_codes"),
            )
        )
        return (
            self.ledger.read()
            .join(stored_counts, "run_id", "left")
            .fillna(0, ["stored", "distinct_codes"])
        )


def ingest_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_cutoff: datetime = _INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Simulate failure recovery by loading REST products in three passes, interrupting the second.

    The first pass loads the runs before ``initial_cutoff``. The second writes the following week's products but
    does not update the ledger. The third completes the load, and the report shows each run stored exactly once.
    """
    responses, runs = read_log_and_runs(spark, data_dir, REST)
    folder = f"{resolve_output_folder(spark, output_dir)}/rest/product_load"
    started_at = col("started_at")
    IncrementalProductLoader(spark, folder).start(
        responses, runs.filter(started_at < initial_cutoff)
    )
    IncrementalProductLoader(spark, folder).store_products(
        responses, runs.filter(started_at < initial_cutoff + timedelta(weeks=1))
    )
    loader = IncrementalProductLoader(spark, folder)
    loader.start(responses, runs)
    return loader.report()
