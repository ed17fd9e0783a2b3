"""Tests for browser-compatible HTML parsing. All pages are synthetic, including the malformed markup."""

import time
from html import escape
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gondola.functions.html_page import ParsedPage, parse_attributes
from gondola.operators.markup import (
    CARD_FIELD_SELECTORS_WITH_UNIT,
    extract_cards,
    extract_elements,
    extract_menu,
    max_page,
)
from tests.support.rows import collect_sorted_tuples
from tests.support.tables import create_df

LINK_CASES = {
    "<LI><A HREF=/x> Gs. <b>15.000</b>&nbsp;</A>": [("Gs.15.000", "/x")],
    "<ul><li><a href='1'>a</a><li><a href=\"2\">b</a></ul><a href=3>c</a>": [
        ("a", "1"),
        ("b", "2"),
    ],
    "<li><p>note<li><a href>empty</a>": [("empty", "")],
    "<li><p>note<div></div><a href=1>a</a>": [("a", "1")],
    "<li><span><a href=1>deep</a></span><a>no href</a><br><a href=2 href=3>b</a>": [
        ("b", "2")
    ],
    "<li><a title='a > b' href=' ?a=1&region=2&amp;b=&#233; '>x &lt; y < z</a>": [
        ("x < y < z", " ?a=1&region=2&b=é ")
    ],
    "<script>'<li><a href=1>no</a>'</script><!-- <li><a href=2>no</a> --><title><li><a href=3></title>": [],
    "<li><a href=1>a </span> b<!-- c --> d</a>": [("a  bd", "1")],
    "<li><a href=1>a<a href=2>b": [("a", "1"), ("b", "2")],
    "<li><div/><a href=1>in the div</a>": [],
    "<li><a href=1>whole</a><a href='cut": [("whole", "1")],
    "<template><li><a href=1>no</a></template><li><a href=2>a<template>no</template></a>": [
        ("a", "2")
    ],
    '<ul><li><svg/><a href="/s">S</a></ul>': [("S", "/s")],
    '<ul><li><a href="/a">A<li>B</ul>': [("A", "/a"), ("B", "/a")],
    '<ul><li><b>x<li><a href="/b">B</a></ul>': [],
    '<template><template></template><ul><li><a href="/t">T</a></ul></template>': [],
    "<li><b>x<li></b><a href=1>ended in time</a>": [("ended in time", "1")],
    "<table><td><b>x</table><![odd]><li><a href=1>cell ends bold &amp": [
        ("cell ends bold &", "1")
    ],
    "<!-- cut <li><a href=1>no</a>": [],
    None: [],
}


def create_pages_df(spark, *bodies):
    return create_df(spark, "page int, body string", list(enumerate(bodies)))


def test_link_extraction_matches_browser_behavior(spark):
    expected = [
        (page, pos, *link)
        for page, links in enumerate(LINK_CASES.values())
        for pos, link in enumerate(links)
    ]
    assert (
        collect_sorted_tuples(
            extract_elements(
                create_pages_df(spark, *LINK_CASES), "li > a[href]", "href"
            )
        )
        == expected
    )


def test_within_first_limits_selection_to_first_container(spark):
    pages_df = create_pages_df(
        spark,
        "<i class=x>0</i><nav><p><b class='y x'>1</b><u>2</u></nav><nav><u>3</u></nav>",
    )
    assert collect_sorted_tuples(
        extract_elements(pages_df, ".x, nav u", within_first="nav"), "pos", "text"
    ) == [(0, "1"), (1, "2")]


@pytest.mark.parametrize(
    "selector", ["", "a >", "a + b", "#id", "a[href=x]", "a:first-child"]
)
def test_unsupported_selectors_fail_fast(spark, selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        extract_elements(create_pages_df(spark, ""), selector)


def test_menu_node_without_link_falls_back_to_first_descendant_name(spark):
    menu = """<li class=level1><span>Almacén</span><div><ul><li class=level2><a>Aceites</a><ul>
        <li class=level3><a>No link</a><li class=level3><a></a><a href=/3>Girasol</a></ul></ul></div>"""
    assert collect_sorted_tuples(extract_menu(create_pages_df(spark, menu))) == [
        (0, 0, "Aceites", "Aceites", "Girasol", "/3")
    ]


def test_card_fields_do_not_leak_between_cards(spark):
    listing = """<div class=producto><div class=product-brand></div></div>
        <div class=producto><h2 class=product-title>Aceite</h2><span class=price-label>18.500</span>
        <span class=price-label>20.000</span><span class=unidad-medida>un.</span></div>"""
    assert collect_sorted_tuples(
        extract_cards(create_pages_df(spark, listing), CARD_FIELD_SELECTORS_WITH_UNIT)
    ) == [
        (0, 0, None, "", None, None),
        (0, 1, "Aceite", None, "18.500", "un."),
    ]


def test_max_page_is_largest_pager_number(spark):
    template = "<div class=product-pager-box><div>{}</div><div><a>9</a></div></div>"
    pagers = [
        template.format(labels)
        for labels in ("<span>1</span><a>2</a><a>...</a>", "<a>0</a>", "<a>&gt;</a>")
    ]
    assert collect_sorted_tuples(
        max_page(create_pages_df(spark, "<a>7</a>", *pagers))
    ) == [(0, 1), (1, 2), (2, 0), (3, 1)]


@pytest.mark.parametrize(
    "nesting", ["<div>", "<span></i>", "<b><div></b>", "<li><i>x", "<div><li></ol>"]
)
def test_deep_nesting_is_parsed_in_linear_time(nesting):
    def measure_parse_time(size: int) -> float:
        start_time = time.thread_time()
        ParsedPage("<p></p>" + nesting * (size // len(nesting)))
        return time.thread_time() - start_time

    assert measure_parse_time(250_000) < 30 * max(measure_parse_time(25_000), 0.05)


def test_max_page_handles_many_unclosed_containers(spark):
    html = "<div class=product-pager-box>" + "<div>x" * 40_000 + "<a>7</a>"
    assert collect_sorted_tuples(max_page(create_pages_df(spark, html))) == [(0, 7)]


@given(st.text(st.characters(exclude_categories=["C"])))
def test_escaped_text_round_trips(text):
    page = ParsedPage(f'<a href="{escape(text)}">{escape(text)}</a>')
    (link,) = page.elements
    assert (page.text(link), parse_attributes(link.markup)) == (
        text.strip(),
        {"href": text},
    )


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                "</",
                ">",
                "a",
                "li",
                "p",
                "div",
                "script",
                "td",
                " x='",
                "<!--",
                "-->",
                "&",
            ]
        )
    )
)
def test_arbitrary_markup_yields_valid_element_ranges(fragments):
    page = ParsedPage("".join(fragments))
    assert all(
        element.start < element.end <= len(page.elements) for element in page.elements
    )


def test_only_irregular_tags_fall_back_to_stdlib_parser(monkeypatch):
    offsets = []
    original_parse = HTMLParser.parse_starttag
    monkeypatch.setattr(
        HTMLParser,
        "parse_starttag",
        lambda parser, offset: offsets.append(offset) or original_parse(parser, offset),
    )
    cards = (
        """<div class="producto"><img src='/1.jpg'><h2 class=product-title>Yerba</h2></div>"""
        * 50
    )
    assert len(ParsedPage(f"{cards}<A HREF = x>{cards}").elements) == 301
    assert offsets == [len(cards)]


class ReferencePageParser(ParsedPage):
    parse_starttag = HTMLParser.parse_starttag


TAGS = "a b body br div h1 h2 li p script span svg table td template ul".split()
HTML_FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{}>", "</{}>", "<{} a='>' b=c d>", "<{}/>")
]


@given(
    st.lists(
        st.sampled_from(HTML_FRAGMENTS)
        | st.sampled_from(["x", " y ", "&amp;", "<", "<!-- c -->"]),
        min_size=30,
    )
)
def test_start_tag_fast_path_matches_reference_parser(fragments):
    def summarize_elements(page: ParsedPage) -> list[tuple]:
        return [
            (
                elem.tag,
                elem.markup,
                elem.parent and elem.parent.start,
                elem.end,
                page.text(elem),
            )
            for elem in page.elements
        ]

    html = "<main><div>" + "".join(fragments)
    assert summarize_elements(ParsedPage(html)) == summarize_elements(
        ReferencePageParser(html)
    )
