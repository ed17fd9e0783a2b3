"""Set-based pagination: select the pages a crawler would keep if it stopped at the first unusable page."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit

from gondola.operators.batches import look_up
from gondola.operators.responses import (
    PRODUCT_PAGE_KEY,
    SCAN_KEY,
    JsonSource,
    get_latest_category_pages,
    get_latest_responses,
    get_product_page_states,
    get_latest_product_pages,
    explode_items,
    explode_items_with_json,
    usable_body,
    with_parsed_document,
)
from gondola.workspace import broadcast_if_small, materialize, stage

PAGES_PER_BLOCK = 1024


def expand_pages(df: DataFrame, last_page: Column, first_page: int = 1) -> DataFrame:
    """Repeat each row for every ``page_no`` from ``first_page`` to ``last_page``, dropping rows with an empty range.

    Page numbers are generated in blocks, which are then repartitioned, so that a very large reported page
    count causes neither oversized arrays nor task skew.
    """
    blocks_sql = f"if(_last >= {first_page}, sequence({first_page}, _last, {PAGES_PER_BLOCK}), NULL)"
    pages_sql = f"sequence(_first, least(_first + {PAGES_PER_BLOCK - 1}, _last))"
    return (
        df.withColumn("_last", last_page.cast("bigint"))
        .withColumn("_first", explode(expr(blocks_sql)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_page", explode(expr(pages_sql)))
        .select(*df.columns, col("_page").cast("int").alias("page_no"))
    )


def _merge_contiguous_spans(
    spans: DataFrame, by: Sequence[str], start_page: Column
) -> DataFrame:
    """Aggregate the spans of ``ok`` pages that are contiguous from ``start_page``."""
    prior_window = (
        Window.partitionBy(*by)
        .orderBy("first_page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_contiguous = col("first_page") == start_page + coalesce(
        F.sum("pages_read").over(prior_window), lit(0)
    )
    return (
        spans.withColumn("reached", is_contiguous)
        .groupBy(*by)
        .agg(
            expr("CAST(sum(if(reached, pages_read, 0)) AS int) AS pages_read"),
            expr("sum(if(reached, records, 0)) AS records"),
            expr("max(if(reached, next_state, NULL)) AS next_state"),
        )
    )


def compute_scan_progress(
    page_states: DataFrame, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Compute each scan's progress from one row per product page with its ``state`` and ``records``.

    Returns the scan key, ``pages_read`` (consecutive ok pages from page 1), their ``records``, and
    ``next_state``, the state of the following page or ``missing``. Aggregation runs in two stages, per
    block and then per scan, so that no task sorts all pages of a very long scan.
    """
    pages = page_states.selectExpr(
        *SCAN_KEY,
        f"(greatest(page_no, 1) - 1) div {pages_per_block} * {pages_per_block} + 1 AS block_start",
        "page_no AS first_page",
        "if(state = 'ok' AND page_no > 0, 1, 0) AS pages_read",
        "records",
        "nullif(state, 'ok') AS next_state",
    )
    blocks = _merge_contiguous_spans(
        pages, [*SCAN_KEY, "block_start"], col("block_start")
    )
    scans = _merge_contiguous_spans(
        blocks.withColumnRenamed("block_start", "first_page"), SCAN_KEY, lit(1)
    )
    return scans.fillna("missing", ["next_state"])


def _join_documents(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Join ``pages`` to their responses and parse the bodies. This is the only time bodies are shuffled."""
    response_cols = [
        name
        for name in responses.columns
        if name == "response_id" or name not in pages.columns
    ]
    deduplicated_df = get_latest_responses(responses, ["response_id"]).select(
        *response_cols
    )
    return with_parsed_document(
        deduplicated_df.join(pages.hint("merge"), "response_id"), usable_body()
    )


def scan_products(
    responses: DataFrame, source: JsonSource, work_list: DataFrame | None = None
) -> DataFrame:
    """Return one row per record of every scan, with its response's columns, its ``pos`` in the page and ``item``.

    A scan ends before its first missing, failed or empty page; a partial page does not end it. The
    responses to keep are determined from page states alone.

    ``work_list`` has one row per scan key and filters the scans. Its other columns are passed through.
    """
    pages = summarise_pages(responses, source).select(*PRODUCT_PAGE_KEY, "response_id")
    if work_list is not None:
        pages = pages.join(work_list, SCAN_KEY)
    return explode_items(
        _join_documents(pages, responses), source.product_path, source.bare_list
    ).drop("body")


def _find_pages_after_gap(pages: DataFrame) -> DataFrame:
    """Given distinct product pages, return those outside their scan's contiguous sequence from page 1."""
    stack_sql = "stack(3, 1L, false, page_no + 1L, false, bigint(page_no), true) AS (number, is_there)"
    expected = (
        pages.selectExpr(*SCAN_KEY, stack_sql)
        .groupBy(*SCAN_KEY, "number")
        .agg(expr("any(is_there) AS found"))
    )
    gaps = (
        expected.filter("number > 0 AND NOT found")
        .groupBy(*SCAN_KEY)
        .agg(F.min("number").alias("first_gap"))
    )
    return (
        look_up(pages, gaps, SCAN_KEY)
        .filter("page_no NOT BETWEEN 1 AND first_gap")
        .select(*PRODUCT_PAGE_KEY)
    )


def stage_products(
    responses: DataFrame,
    source: JsonSource,
    work_list: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Stage scanned records for jobs that read them repeatedly, skipping the page-state pass of ``scan_products``.

    ``transform`` receives the records, each with its text as ``item_json``, and returns the rows to stage, including
    the page key and ``pos``. The staged keys are then used to exclude pages past the end of their scan.
    """
    pages = (
        get_latest_product_pages(responses)
        .select(*PRODUCT_PAGE_KEY, "response_id")
        .join(work_list, SCAN_KEY)
    )
    items = explode_items_with_json(
        _join_documents(pages, responses), source.product_path, source.bare_list
    )
    records = stage(transform(items.drop("body")))
    unreachable_pages = _find_pages_after_gap(
        records.filter("pos = 0").select(*PRODUCT_PAGE_KEY)
    )
    return records.join(
        broadcast_if_small(unreachable_pages), PRODUCT_PAGE_KEY, "left_anti"
    )


def summarise_pages(
    responses: DataFrame, source: JsonSource, **summaries: Column
) -> DataFrame:
    """Return the key, ``records`` and ``summaries`` of each page of every scan.

    Summaries may reference ``document`` or ``body``. Intended for reports that need little data per page:
    bodies are parsed once, map-side, and never shuffled.
    """
    pages = materialize(get_product_page_states(responses, source, **summaries))
    scans = compute_scan_progress(pages).select(*SCAN_KEY, "pages_read")
    return look_up(pages, scans, SCAN_KEY).filter("page_no BETWEEN 1 AND pages_read")


def get_category_documents(responses: DataFrame) -> DataFrame:
    """Return each run's latest category response as (run_id, body, document), with a null document on failure."""
    return with_parsed_document(
        get_latest_category_pages(responses), usable_body()
    ).select("run_id", "body", "document")


def scan_categories(responses: DataFrame, source: JsonSource) -> DataFrame:
    """Return one row (run_id, pos, item) per top-level record of each run's latest category response."""
    return explode_items(
        get_category_documents(responses).drop("body"),
        source.category_path,
        source.bare_list,
    )
