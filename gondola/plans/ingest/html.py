"""Ingestion of HTML storefronts: a three-level menu, then paginated listings of product cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gondola.operators.markup import (
    CARD_FIELD_SELECTORS,
    CARD_FIELD_SELECTORS_WITH_UNIT,
    MENU_LEVEL_SELECTORS,
    extract_menu,
    filter_successful_responses,
    scan_pager_pages,
)
from gondola.operators.responses import SCAN_KEY, get_latest_category_pages
from gondola.operators.work_lists import DEFAULT_SEED, sample_keys
from gondola.sources.csv_files import write_csv
from gondola.sources.sinks import new_version_path, run_partition_columns, write_table
from gondola.sources.tables import read_table
from gondola.workspace import materialize, resolve_output_folder, stage

_LEAF_FIELDS = [*MENU_LEVEL_SELECTORS, "url"]
_CARD_FIELDS = [
    *CARD_FIELD_SELECTORS_WITH_UNIT,
    *MENU_LEVEL_SELECTORS,
    "url_categoria",
    "ingestion_time",
    "supermercado",
]
_CARD_ORDER = ["leaf_pos", "page_no", "pos"]


def extract_menu_leaves(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the menu leaves from each run's latest home page, joined with the run's columns."""
    return extract_menu(
        filter_successful_responses(get_latest_category_pages(responses)).select(
            "run_id", "body"
        )
    ).join(runs, "run_id")


def read_menu_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``extract_menu_leaves`` to the tables in ``data_dir``."""
    return extract_menu_leaves(
        read_table(spark, data_dir, "html_responses"),
        read_table(spark, data_dir, "crawl_runs"),
    )


def extract_cards_with_context(
    responses: DataFrame, leaves: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract each leaf's complete product cards, with their menu path, category URL, ingestion time and retailer."""
    leaf_context = leaves.withColumn("category_key", col("url")).withColumnsRenamed(
        {
            "url": "url_categoria",
            "started_at": "ingestion_time",
            "retailer": "supermercado",
        }
    )
    cards = scan_pager_pages(
        leaf_context, responses, CARD_FIELD_SELECTORS_WITH_UNIT, keep
    )
    return cards.select("run_id", *_CARD_ORDER, *_CARD_FIELDS, *keep)


def ingest_categories(
    responses: DataFrame, runs: DataFrame, output_dir: str
) -> DataFrame:
    """Export the menu leaves of ``runs`` to CSV and return them."""
    leaves = materialize(extract_menu_leaves(responses, runs))
    folder = new_version_path(f"{output_dir}/html/categories/csv")
    write_csv(
        leaves, folder, run_partition_columns("retailer"), _LEAF_FIELDS, ["leaf_pos"]
    )
    return leaves


def ingest_products(
    responses: DataFrame,
    categories: DataFrame,
    output_dir: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Export the product cards of the menu leaves in ``categories`` to CSV and return them.

    Response columns listed in ``keep`` are passed through to the result.
    """
    cards = materialize(extract_cards_with_context(responses, categories, keep))
    folder = new_version_path(f"{output_dir}/html/products/csv")
    write_csv(
        cards, folder, run_partition_columns("supermercado"), _CARD_FIELDS, _CARD_ORDER
    )
    return cards


def html_menu_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each HTML run's three-level home-page menu into one row per leaf."""
    return read_menu_leaves(spark, data_dir).select("run_id", "leaf_pos", *_LEAF_FIELDS)


def html_products_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product cards from all pages of every menu leaf, with their category context."""
    return extract_cards_with_context(
        read_table(spark, data_dir, "html_responses"), read_menu_leaves(spark, data_dir)
    )


def html_sample_crawl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    urls_per_run: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Test the card selectors on a sample of each run's menu URLs, write the card count per run and return the cards."""
    sample = sample_keys(read_menu_leaves(spark, data_dir), "url", urls_per_run, seed)
    sample = stage(sample.withColumn("category_key", col("url")))
    responses = read_table(spark, data_dir, "html_responses").join(
        sample, SCAN_KEY, "left_semi"
    )
    cards = materialize(
        scan_pager_pages(sample, responses, CARD_FIELD_SELECTORS).select(
            "run_id", "url", "page_no", "pos", *CARD_FIELD_SELECTORS
        )
    )
    card_counts = (
        sample.select("run_id")
        .distinct()
        .join(cards.groupBy("run_id").count(), "run_id", "left")
    )
    write_table(
        card_counts.selectExpr("run_id", "coalesce(count, 0) AS cards"),
        f"{resolve_output_folder(spark, output_dir)}/html/sample_counts",
    )
    return cards
