"""Extract menus, product cards and pagination from a DataFrame of HTML pages.

Each extractor parses a page once, keeps the page's other columns and drops its HTML.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    struct,
    transform,
)

from gondola.functions.html_elements import ElementQuery, select_elements, filter_within
from gondola.functions.text import label_to_int
from gondola.operators.batches import look_up
from gondola.operators.responses import SCAN_KEY, is_error, get_latest_product_pages

# Storefront CSS selectors for the three menu levels, product cards and their fields, and the pager.
MENU_LEVEL_SELECTORS = {
    "categoria_nivel_1": "li.level1",
    "categoria_nivel_2": "ul > li.level2",
    "categoria_nivel_3": "ul > li.level3",
}
CARD_SELECTOR = "div.producto"
CARD_FIELD_SELECTORS = {
    "titulo": "h2.product-title",
    "marca": "div.product-brand",
    "precio": "span.price-label",
}
CARD_FIELD_SELECTORS_WITH_UNIT = {
    **CARD_FIELD_SELECTORS,
    "unidad_medida": "span.unidad-medida",
}
PAGER_SELECTOR = "div.product-pager-box div"


def filter_successful_responses(responses: DataFrame) -> DataFrame:
    """Keep responses that have a body and no error."""
    return responses.filter(~is_error() & isnotnull("body"))


def _apply_selectors(
    pages: DataFrame, queries: Mapping[str, ElementQuery], html: str = "body"
) -> DataFrame:
    return pages.withColumn("_found", select_elements(html, **queries)).drop(html)


def extract_elements(
    pages: DataFrame,
    selector: str,
    attribute: str | None = None,
    within_first: str | None = None,
    html: str = "body",
) -> DataFrame:
    """Return one row (pos, text, value) per element matching ``selector``; value holds its ``attribute``.

    ``within_first`` keeps only the elements inside the first match of that selector.
    """
    queries = {"wanted": ElementQuery(selector, attribute)}
    matches = col("_found.wanted")
    if within_first:
        queries["scope"] = ElementQuery(within_first, with_text=False)
        matches = filter_within(matches, get("_found.scope", 0))
    elements = _apply_selectors(pages, queries, html).select(
        "*", posexplode(matches).alias("pos", "_match")
    )
    return elements.select("*", "_match.text", "_match.value").drop("_found", "_match")


def extract_menu(
    pages: DataFrame, level_selectors: Mapping[str, str] = MENU_LEVEL_SELECTORS
) -> DataFrame:
    """Return one row per menu leaf with ``leaf_pos``, the name at each level and the leaf's ``url``.

    A branch takes its name from its first link, even if it is at a deeper level. Leaves without an href are skipped.
    """
    *branch_levels, leaf_level = level_selectors
    queries = {
        name: ElementQuery(level_selectors[name], descendant="a")
        for name in branch_levels
    }
    queries[leaf_level] = ElementQuery(
        level_selectors[leaf_level], "href", descendant="a[href]"
    )

    def collect_leaves(ancestors: Sequence[Column]) -> Column:
        items = col("_found")[list(level_selectors)[len(ancestors)]]
        if ancestors:
            items = filter_within(items, ancestors[-1])
        if len(ancestors) < len(branch_levels):
            return flatten(
                transform(items, lambda item: collect_leaves([*ancestors, item]))
            )
        return transform(
            F.filter(items, lambda leaf: leaf["value"].isNotNull()),
            lambda leaf: struct(
                *[
                    item["text"].alias(name)
                    for name, item in zip(
                        level_selectors, [*ancestors, leaf], strict=True
                    )
                ],
                leaf["value"].alias("url"),
            ),
        )

    leaves = _apply_selectors(pages, queries).select(
        "*", posexplode(collect_leaves([])).alias("leaf_pos", "_leaf")
    )
    return leaves.select("*", "_leaf.*").drop("_found", "_leaf")


def with_cards(
    pages: DataFrame,
    field_selectors: Mapping[str, str] = CARD_FIELD_SELECTORS,
    card_selector: str = CARD_SELECTOR,
) -> DataFrame:
    """Add ``cards``, an array with the text of each card's fields. Missing fields are null."""
    parsed = _apply_selectors(
        pages,
        {
            name: ElementQuery(card_selector, descendant=selector)
            for name, selector in field_selectors.items()
        },
    )
    cards = arrays_zip(
        *[col("_found")[name]["text"].alias(name) for name in field_selectors]
    )
    return parsed.withColumn("cards", cards).drop("_found")


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode ``cards`` into one row per card, with its 0-based ``pos`` in the page."""
    cards = pages.select("*", posexplode("cards").alias("pos", "_card"))
    return cards.select("*", "_card.*").drop("cards", "_card")


def extract_cards(
    pages: DataFrame,
    field_selectors: Mapping[str, str] = CARD_FIELD_SELECTORS,
    card_selector: str = CARD_SELECTOR,
) -> DataFrame:
    """Return one row per card, including incomplete cards, with ``pos`` and the text of each field."""
    return explode_cards(with_cards(pages, field_selectors, card_selector))


def filter_complete_cards(
    cards: DataFrame, required_fields: Sequence[str] = tuple(CARD_FIELD_SELECTORS)
) -> DataFrame:
    """Keep cards that have every required field. An empty string counts as present."""
    return cards.dropna(subset=list(required_fields))


def max_page(pages: DataFrame, pager_selector: str = PAGER_SELECTOR) -> DataFrame:
    """Add ``max_page``, the highest page number in the page's first pager, or 1 if there is none."""
    parsed = _apply_selectors(
        pages,
        {
            "pagers": ElementQuery(pager_selector, with_text=False),
            "labels": ElementQuery(f"{pager_selector} a, {pager_selector} span"),
        },
    )
    labels = filter_within(col("_found.labels"), get("_found.pagers", 0))
    max_page_no = array_max(
        transform(labels, lambda label: label_to_int(label["text"]))
    )
    return parsed.withColumn("max_page", coalesce(max_page_no, lit(1))).drop("_found")


def plan_pages(categories: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each category to its landing page's ``max_page`` on the scan key, defaulting to 1 if that page is unusable."""
    landing_pages = filter_successful_responses(
        get_latest_product_pages(responses.filter("page_no = 0"))
    )
    page_counts = max_page(landing_pages.select(*SCAN_KEY, "body"))
    return categories.join(page_counts, SCAN_KEY, "left").fillna(1, ["max_page"])


def scan_pager_pages(
    categories: DataFrame,
    responses: DataFrame,
    field_selectors: Mapping[str, str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the complete cards on pages 1 to ``max_page`` of each category, with that category's columns.

    Missing, failed and empty pages are skipped without stopping pagination. A duplicate scan key in
    ``categories`` produces duplicate cards, although its pages are parsed only once. ``extra_cols`` lists
    additional response columns to include with each card.
    """
    listings = filter_successful_responses(
        get_latest_product_pages(responses.filter("page_no > 0"))
    ).select(*SCAN_KEY, "page_no", "body", *extra_cols)
    category_pages = look_up(
        with_cards(listings, field_selectors),
        plan_pages(categories, responses),
        SCAN_KEY,
    )
    return filter_complete_cards(
        explode_cards(category_pages.filter("page_no <= max_page")),
        list(field_selectors),
    ).drop("max_page")
