"""Nightly entry point that ingests every retailer's runs using the jobs for its storefront type."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from gondola.operators.batches import union_batches
from gondola.plans.ingest import graphql, html, rest
from gondola.sources.sinks import write_table
from gondola.sources.tables import read_table
from gondola.workspace import run_concurrently, resolve_output_folder

# Maps each storefront type to its category and product ingestion functions.
_INGEST_STEPS = {
    "rest": (rest.ingest_categories, rest.ingest_products),
    "graphql": (graphql.ingest_categories, graphql.ingest_products),
    "html": (html.ingest_categories, html.ingest_products),
}


def read_runs_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all runs with their retailer's ``source``, which is null if the retailer has no settings."""
    settings = read_table(spark, data_dir, "retailers").select("retailer", "source")
    return read_table(spark, data_dir, "crawl_runs").join(settings, "retailer", "left")


def ingest_runs(
    runs: DataFrame,
    read_responses: Callable[[str], DataFrame],
    output_dir: str,
    keep: Sequence[str] = (),
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Ingest each run from its source's response log and return ``(categories, products)`` keyed by source.

    Response columns listed in ``keep`` are passed through to the products.
    """

    def ingest_source(source: str) -> tuple[DataFrame, DataFrame]:
        ingest_categories, ingest_products = _INGEST_STEPS[source]
        responses = read_responses(source)
        categories = ingest_categories(
            responses, runs.filter(col("source") == source), output_dir
        )
        return categories, ingest_products(responses, categories, output_dir, keep)

    results = run_concurrently(
        runs.sparkSession, *[partial(ingest_source, source) for source in _INGEST_STEPS]
    )
    return dict(zip(_INGEST_STEPS, results, strict=True))


def ingest_all_retailers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the categories and products of all runs, and report the number of rows written per run.

    Output is written under ``<source>/<entity>/``, partitioned by retailer and run. A bad run does not affect others.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    runs = read_runs_with_source(spark, data_dir)
    ingested = ingest_runs(
        runs,
        lambda source: read_table(spark, data_dir, f"{source}_responses"),
        output_dir,
    )
    written_rows = union_batches(
        *[
            categories.selectExpr("run_id", "1 AS category_rows")
            for categories, _ in ingested.values()
        ],
        *[
            products.selectExpr("run_id", "1 AS product_rows")
            for _, products in ingested.values()
        ],
    )
    count_columns = ["category_rows", "product_rows"]
    outcome = (
        when(isnull("source") | ~col("source").isin(*_INGEST_STEPS), "unknown_source")
        .when(col("category_rows") == 0, "no_categories")
        .when(col("product_rows") == 0, "no_products")
        .otherwise("loaded")
    )
    report = (
        runs.join(
            written_rows.groupBy("run_id").agg(
                *[F.sum(name).alias(name) for name in count_columns]
            ),
            "run_id",
            "left",
        )
        .fillna(0, count_columns)
        .select(
            "run_id", "retailer", "source", *count_columns, outcome.alias("outcome")
        )
    )
    return write_table(report, f"{output_dir}/run_report")
