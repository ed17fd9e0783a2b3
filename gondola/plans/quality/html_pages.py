"""Checks that the CSS selectors still match the HTML storefronts' cards, links, menus and pagination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, isnull, when

from gondola.functions.text import display_label
from gondola.operators.batches import compare_consecutive_runs
from gondola.operators.markup import (
    CARD_FIELD_SELECTORS,
    CARD_FIELD_SELECTORS_WITH_UNIT,
    MENU_LEVEL_SELECTORS,
    extract_cards,
    extract_elements,
    max_page,
    plan_pages,
    filter_successful_responses,
)
from gondola.operators.profiling import profile_columns
from gondola.operators.responses import (
    PRODUCT_PAGE_KEY,
    SCAN_KEY,
    get_latest_responses,
    get_latest_product_pages,
)
from gondola.plans.ingest.html import read_menu_leaves
from gondola.sources.tables import read_table
from gondola.workspace import materialize


def card_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing fields of every card on every page, with a display line for usable cards."""
    pages = filter_successful_responses(
        get_latest_responses(read_table(spark, data_dir, "html_responses"))
    )
    missing_fields = [
        when(isnull(field), field) for field in CARD_FIELD_SELECTORS_WITH_UNIT
    ]
    return extract_cards(
        pages.select("response_id", "run_id", "body"), CARD_FIELD_SELECTORS_WITH_UNIT
    ).select(
        "response_id",
        "pos",
        "run_id",
        concat_ws(",", *missing_fields).alias("missing"),
        display_label(" | ", *CARD_FIELD_SELECTORS).alias("display_line"),
    )


def page_link_elements(
    spark: SparkSession,
    data_dir: str,
    selector: str = "li > a[href]",
    attribute: str = "href",
) -> DataFrame:
    """Extract the text and ``attribute`` of each element matching ``selector`` in the stored web pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "html")
    elements = extract_elements(pages, selector, attribute, html="html")
    return elements.selectExpr("page_id", "pos", "text AS link_text", "value AS href")


def menu_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct names at each menu level, and the distinct menu URLs, per run."""
    profile = profile_columns(
        read_menu_leaves(spark, data_dir), ["run_id"], [*MENU_LEVEL_SELECTORS, "url"]
    )
    return profile.selectExpr(
        "run_id", "column_name", "distinct_values", "row_count AS leaves"
    )


def menu_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the category URLs that were added to, removed from or moved within a store's menu between runs."""
    paths = (
        read_menu_leaves(spark, data_dir)
        .groupBy("run_id", "url", *MENU_LEVEL_SELECTORS)
        .count()
    )
    change_type = "CASE WHEN paths_before = 0 THEN 'added' WHEN paths_now = 0 THEN 'removed' ELSE 'moved' END"
    return (
        compare_consecutive_runs(
            materialize(paths),
            read_table(spark, data_dir, "crawl_runs"),
            ["url", *MENU_LEVEL_SELECTORS],
        )
        .groupBy("run_id", "url", "previous_run_id")
        .agg(
            count("before").cast("int").alias("paths_before"),
            count("now").cast("int").alias("paths_now"),
            expr("any(before IS NULL OR now IS NULL) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            "run_id",
            "url",
            "previous_run_id",
            f"{change_type} AS change_type",
            "paths_before",
            "paths_now",
        )
    )


def pager_undercount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HTML categories crawled only in part because sliding-window pagination hid the later page numbers."""
    responses = read_table(spark, data_dir, "html_responses")
    listing_pages = filter_successful_responses(
        get_latest_product_pages(responses.filter("page_no > 0"))
    ).select(*PRODUCT_PAGE_KEY, "body")
    return (
        plan_pages(
            max_page(listing_pages).withColumnRenamed("max_page", "shown"), responses
        )
        .filter("page_no <= max_page AND shown > max_page")
        .groupBy(*SCAN_KEY, col("max_page").alias("planned_pages"))
        .agg(F.max("shown").alias("shown_pages"))
        .withColumn("missed_pages", expr("shown_pages - planned_pages"))
    )
