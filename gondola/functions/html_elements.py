"""Select elements from a column of HTML by CSS selector.

The Python UDF only locates the elements, once per page. Menus, cards and pagination are assembled from
the matches with Spark expressions; see ``gondola.operators.markup``.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from gondola.functions import html_page
from gondola.functions.html_page import Element, ParsedPage, parse_attributes

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(html_page)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MATCH_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "text": pa.string(), "value": pa.string()}
)
_COMPOUND_SELECTOR_PATTERN = r"(?=[^\s>])([\w-]*+)((?:\.[\w-]+|\[[\w-]+\])*+)"
_TAG_CACHE_SIZE = 4096
_start = attrgetter("start")


class ElementQuery(NamedTuple):
    """Specifies what to extract from each element that matches ``selector``.

    The text and ``attribute`` come from the element itself or, if ``descendant`` is set, from its first
    descendant matching that selector; both are null if there is no such descendant. Use ``with_text=False``
    for containers that only scope other matches, since nested containers would duplicate the text.
    """

    selector: str
    attribute: str | None = None
    descendant: str | None = None
    with_text: bool = True


class _SelectorStep(NamedTuple):
    """A compound selector; ``has_marks`` checks a start tag's markup for the required classes and attributes."""

    is_child: bool
    tag: str
    has_marks: Callable[[str], bool] | None


def _build_selector_step(combinator: str, tag: str, filters: str) -> _SelectorStep:
    classes = set(re.findall(r"\.([\w-]+)", filters))
    attributes = set(re.findall(r"\[([\w-]+)\]", filters.lower()))

    @lru_cache(_TAG_CACHE_SIZE)
    def matches_filters(markup: str) -> bool:
        tag_attrs = parse_attributes(markup)
        return attributes <= tag_attrs.keys() and classes.issubset(
            tag_attrs.get("class", "").split()
        )

    return _SelectorStep(
        bool(combinator), tag.lower(), matches_filters if filters else None
    )


def _parse_selector(selector: str) -> list[_SelectorStep]:
    """Parse a selector into steps. Supports tags, classes, ``[attribute]``, and child and descendant combinators."""
    if not re.fullmatch(
        rf"\s*{_COMPOUND_SELECTOR_PATTERN}(?:(?:\s*>\s*|\s+){_COMPOUND_SELECTOR_PATTERN})*\s*",
        selector,
    ):
        raise ValueError(f"Unsupported selector: {selector!r}")
    return [
        _build_selector_step(*parts)
        for parts in re.findall(rf"(>?)\s*{_COMPOUND_SELECTOR_PATTERN}", selector)
    ]


def _parse_query_selectors(
    queries: list[ElementQuery],
) -> dict[str, list[list[_SelectorStep]]]:
    """Map each selector in ``queries`` to the parsed steps of its comma-separated alternatives."""
    selectors = {
        css
        for query in queries
        for css in (query.selector, query.descendant)
        if css is not None
    }
    return {
        css: [_parse_selector(alternative) for alternative in css.split(",")]
        for css in selectors
    }


def _filter_descendants(
    elements: list[Element], containers: list[Element], children_only: bool
) -> list[Element]:
    """Keep the ``elements`` that are descendants (or only direct children) of any of the sorted ``containers``."""
    if children_only:
        parents = set(containers)
        return [element for element in elements if element.parent in parents]
    max_ends = list(
        accumulate((container.end for container in containers), max, initial=0)
    )
    return [
        element
        for element in elements
        if element.start < max_ends[bisect_left(containers, element.start, key=_start)]
    ]


def _find_matching_elements(
    page: ParsedPage, alternatives: list[list[_SelectorStep]]
) -> list[Element]:
    def match_step(step: _SelectorStep) -> list[Element]:
        candidates = page.by_tag[step.tag] if step.tag else page.elements
        predicate = step.has_marks
        return (
            [element for element in candidates if predicate(element.markup)]
            if predicate
            else candidates
        )

    all_matches = []
    for first_step, *remaining_steps in alternatives:
        matches = match_step(first_step)
        for step in remaining_steps:
            matches = matches and _filter_descendants(
                match_step(step), matches, step.is_child
            )
        all_matches += matches
    return (
        all_matches if len(alternatives) == 1 else sorted(set(all_matches), key=_start)
    )


def _extract_matches(
    page: ParsedPage,
    queries: list[ElementQuery],
    selectors: dict[str, list[list[_SelectorStep]]],
) -> tuple:
    selected = {
        css: _find_matching_elements(page, alternatives)
        for css, alternatives in selectors.items()
    }

    def extract_match(element: Element, query: ElementQuery) -> tuple:
        source = element
        if query.descendant:
            candidates = selected[query.descendant]
            index = bisect_right(candidates, element.start, key=_start)
            if index == len(candidates) or candidates[index].start >= element.end:
                return element.start, element.end, None, None
            source = candidates[index]
        value = (
            parse_attributes(source.markup).get(query.attribute.lower())
            if query.attribute
            else None
        )
        return (
            element.start,
            element.end,
            page.text(source) if query.with_text else None,
            value,
        )

    return tuple(
        [extract_match(element, query) for element in selected[query.selector]]
        for query in queries
    )


def select_elements(html: Column | str, **queries: ElementQuery) -> Column:
    """Return a struct with one array of matches per query, in document order; null for null HTML.

    Each match has ``text``, the attribute's ``value``, and the ``start`` and ``end`` positions used for
    containment checks (see ``filter_within``).
    """
    query_list = list(queries.values())
    _parse_query_selectors(
        query_list
    )  # Fail fast on the driver if a selector is unsupported.
    result_type = pa.struct({name: pa.list_(_MATCH_TYPE) for name in queries})

    @arrow_udf(from_arrow_type(result_type))
    def locate(pages: pa.Array) -> pa.Array:
        selectors = _parse_query_selectors(query_list)
        texts = (page.as_py() for page in pages)
        results = [
            (
                None
                if text is None
                else _extract_matches(ParsedPage(text), query_list, selectors)
            )
            for text in texts
        ]
        return pa.array(results, result_type)

    # Marked nondeterministic only to stop the optimizer from re-parsing the page for every filter.
    return locate.asNondeterministic()(html)


def filter_within(matches: Column, container: Column) -> Column:
    """Keep the ``matches`` that are descendants of the ``container`` match."""
    return F.filter(
        matches,
        lambda match: (match["start"] > container["start"])
        & (match["start"] < container["end"]),
    )
