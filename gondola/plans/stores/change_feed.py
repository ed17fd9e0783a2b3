"""Change data capture (CDC) for a store's products between consecutive crawl runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gondola.operators.batches import compare_consecutive_runs, union_batches
from gondola.operators.responses import JSON_SOURCES, JsonSource
from gondola.operators.validation import is_valid
from gondola.plans.crawl.planning import read_work_list_progress
from gondola.plans.ingest.json_runs import stage_validated_products, read_log_and_runs
from gondola.sources.sinks import write_table
from gondola.workspace import (
    broadcast_if_small,
    run_concurrently,
    resolve_output_folder,
    stage,
)

_CHANGE_TYPE_EXPR = """CASE
    WHEN before IS NULL THEN if(is_incomplete, 'maybe_added', 'added')
    WHEN now IS NULL THEN if(is_incomplete, 'maybe_removed', 'removed')
    ELSE 'changed' END AS change_type"""


def _detect_offer_changes(
    spark: SparkSession, data_dir: str, source: JsonSource
) -> DataFrame:
    responses, runs = read_log_and_runs(spark, data_dir, source)
    validated = stage_validated_products(responses, runs, source)
    offers = stage(
        validated.filter(is_valid())
        .groupBy("run_id", "code")
        .agg(expr("min(struct(price, name)) AS offer"))
    )
    unfinished_scans = read_work_list_progress(spark, data_dir, source).filter(
        "next_state != 'empty'"
    )
    incomplete_runs = union_batches(
        *[
            df.select("run_id")
            for df in (validated.filter(~is_valid()), unfinished_scans)
        ]
    ).distinct()
    incomplete_runs = broadcast_if_small(
        incomplete_runs.selectExpr("run_id AS run_without_it", "true AS is_incomplete")
    )
    return (
        compare_consecutive_runs(offers, runs, ["code"], "offer")
        .filter("NOT before <=> now")
        .withColumn(
            "run_without_it", expr("if(before IS NULL, previous_run_id, run_id)")
        )
        .join(incomplete_runs, "run_without_it", "left")
        .selectExpr(
            f"'{source.name}' AS source",
            "run_id",
            "code",
            "previous_run_id",
            _CHANGE_TYPE_EXPR,
            "now.name",
            "now.price",
            "before.name AS previous_name",
            "before.price AS previous_price",
        )
    )


def product_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the products that were added, removed or changed between a store's consecutive REST or GraphQL runs.

    A product's absence from a run is inconclusive if that run quarantined a record or left a scan unfinished.
    Such changes are reported as ``maybe_added`` or ``maybe_removed``.
    """
    changes = union_batches(
        *run_concurrently(
            spark,
            *[
                partial(_detect_offer_changes, spark, data_dir, source)
                for source in JSON_SOURCES
            ],
        )
    )
    return write_table(
        changes, f"{resolve_output_folder(spark, output_dir)}/product_changes"
    )
