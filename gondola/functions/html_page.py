"""Parse a single HTML page into elements. This is the per-row helper behind ``select_elements``.

Simple tags are matched by a regex fast path; all other tokens come from the standard library parser. Errors common
in storefront HTML are handled as a browser would: unclosed tags, unmatched end tags, and markup inside scripts and
templates. This is not a full HTML5 parser; for example, it does not move misplaced content out of tables. Parsing
takes linear time regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

# Element categories from the HTML standard.
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN = ("math", "svg")
_RAW_TEXT = ("iframe", "noembed", "noframes", "script", "style", "xmp")
_ESCAPABLE_TEXT = ("textarea", "title")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
_SCOPE = frozenset("applet caption marquee object table td template th".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_STRUCTURE = _BLOCKS | _SCOPE | _TABLE_PARTS | {"button", "select"}
_NOT_INLINE = (
    _BLOCKS
    | _TABLE_PARTS
    | {*_RAW_TEXT, *_ESCAPABLE_TEXT, "body", "html", "link", "meta", "template"}
)

# Per start tag: the open elements it implicitly closes, and the scope boundaries that stop the search for them.
_ITEM_SHIELDS = _STRUCTURE - {"address", "div", "p"}
_TABLE_SHIELDS = ("table", "template")
_IMPLIED_ENDS = {
    "li": (["li"], _ITEM_SHIELDS),
    "option": (["option"], _STRUCTURE),
    "tr": (["tr"], _TABLE_SHIELDS),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], _ITEM_SHIELDS)),
    **dict.fromkeys(["td", "th"], (["td", "th"], _TABLE_SHIELDS)),
}

# The same mapping for end tags. An unlisted end tag closes its own element unless a structural element is in between.
_EXPLICIT_ENDS = {
    **{tag: ([tag], _SCOPE) for tag in _STRUCTURE | _FORMATTING},
    **{tag: ([tag], _TABLE_SHIELDS) for tag in _TABLE_PARTS},
    **dict.fromkeys(_HEADINGS, (_HEADINGS, _SCOPE)),
    **dict.fromkeys(["body", "html"], ([], [])),
    "li": (["li"], _SCOPE | {"ol", "ul"}),
    "template": (["template"], []),
}

# Tags that may need more than a simple push or pop on the stack of open elements.
_WITH_RULES = _VOID | _SCOPE | {*_IMPLIED_ENDS, "body", "html"}

# Browsers reopen at most this many identical formatting elements.
_MAX_REOPENED = 3

# Unicode whitespace characters.
_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)

_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&#\w+;?|&([a-zA-Z0-9]++(?:;|(?!=)))", re.ASCII)

# Matches text followed by an unambiguous tag. Capture groups: text, end tag, start tag, start tag attributes.
_PLAIN_TAG = re.compile(
    rf"([^<]*+)<(?:/([a-z][a-z0-9]*+)|(?!{'|'.join(_RAW_TEXT + _ESCAPABLE_TEXT)}|plaintext)([a-z][a-z0-9]*+)"
    r"""((?:[ \t\n]++[\w:-]++(?:=(?:"[^"]*+"|'[^']*+'|[\w.-]++))?+)*+[ \t\n]*+))>""",
    re.ASCII,
)


def _decode_entity(entity: re.Match) -> str:
    """Decode only complete entity names, so that the query parameter in "?a=1&region=2" is preserved."""
    return unescape(entity[0]) if entity[1] is None or entity[1] in html5 else entity[0]


def parse_attributes(markup: str) -> dict[str, str]:
    """Parse the attribute markup of a start tag, keeping the first value of a duplicate attribute."""
    return {
        name.lower(): _ATTRIBUTE_ENTITY.sub(
            _decode_entity, double_quoted or single_quoted or unquoted
        )
        for name, double_quoted, single_quoted, unquoted in reversed(
            _ATTRIBUTE.findall(markup)
        )
    }


class Element:
    """An HTML element at index ``start`` in document order; its descendants have indexes below ``end``."""

    __slots__ = ("tag", "markup", "parent", "start", "end", "text_start", "text_end")

    def __init__(
        self,
        tag: str,
        markup: str,
        parent: "Element | None",
        start: int,
        text_start: int,
    ):
        self.tag = tag
        self.markup = markup
        self.parent = parent
        self.start, self.text_start = start, text_start
        self.end = self.text_end = None


class ParsedPage(HTMLParser):
    """The elements and text nodes of a page, both in document order."""

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT + _ESCAPABLE_TEXT

    def __init__(self, html: str):
        super().__init__()
        self.elements: list[Element] = []
        self.by_tag: dict[str, list[Element]] = defaultdict(list)
        self._texts: list[str] = []
        self._text_parts: list[str] = []
        self._open: list[Element] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        # Per open scope, the formatting elements that were implicitly closed but are still active.
        self._interrupted: list[list[Element]] = [[]]
        # The appended "<" flushes trailing text. A truncated tag or comment is ignored, as in a browser.
        self.feed(html.replace("\r\n", "\n").replace("\r", "\n") + "<")
        self._close(0)

    def text(self, element: Element) -> str:
        """Return the element's stripped text nodes, concatenated without a separator."""
        return "".join(self._texts[element.text_start : element.text_end])

    def handle_data(self, data: str) -> None:
        if self._interrupted[-1] and not self.cdata_elem:
            self._reopen_formatting()
        self._text_parts.append(
            unescape(data) if self.cdata_elem in _ESCAPABLE_TEXT else data
        )

    def handle_comment(self, data: str) -> None:
        self._end_text()

    handle_pi = handle_comment

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as HTML requires; the base class would raise on most of these."""
        return self.parse_bogus_comment(i, report)

    def parse_starttag(self, i: int) -> int:
        """Consume consecutive simple tags starting at ``i``, bypassing the base class's attribute parsing."""
        html = self.rawdata
        start_pos = i
        match = _PLAIN_TAG.match
        elements = self.elements
        texts = self._texts
        stack = self._open
        depths = self._depths
        while token := match(html, i):
            i = token.end()
            text, end_tag, tag, markup = token.groups()
            current = stack[-1] if stack else None
            if (
                not current
                or self._text_parts
                or self._interrupted[-1]
                or depths["template"]
            ):
                is_simple = False
            elif end_tag:
                is_simple = (
                    end_tag == current.tag
                    and current.parent
                    and current.parent.end is None
                )
            elif tag in _BLOCKS:
                is_simple = not depths["p"] and current.tag not in _HEADINGS
            else:
                is_simple = tag != "a" or not depths["a"]
            if not is_simple or (end_tag or tag) in _WITH_RULES:
                self._handle_plain(text, end_tag, tag, markup)
                continue
            # Fast path: nothing is pending and the tag is properly nested, so no error recovery is needed.
            if text and (
                text := (unescape(text) if "&" in text else text).strip(_SPACE)
            ):
                texts.append(text)
            if end_tag:
                current.end, current.text_end = len(elements), len(texts)
                depths[end_tag].pop()
                stack.pop()
            else:
                element = Element(tag, markup, current, len(elements), len(texts))
                elements.append(element)
                self.by_tag[tag].append(element)
                depths[tag].append(len(stack))
                stack.append(element)
        return i if i > start_pos else super().parse_starttag(i)

    def _handle_plain(
        self, text: str, end_tag: str | None, tag: str | None, markup: str | None
    ) -> None:
        if text:
            self.handle_data(unescape(text))
        if end_tag:
            self.handle_endtag(end_tag)
        else:
            self._repair_and_start(tag, markup)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._repair_and_start(tag, self.get_starttag_text()[len(tag) + 1 : -1])

    def _repair_and_start(self, tag: str, markup: str) -> None:
        if tag == "a":
            self.handle_endtag(tag)
        elif tag in _IMPLIED_ENDS:
            self._close(self._find_open(*_IMPLIED_ENDS[tag]))
        if tag in _BLOCKS and self._depths["p"]:
            self._close(self._find_open(["p"], _SCOPE))
        if tag in _HEADINGS and self._open and self._open[-1].tag in _HEADINGS:
            self._close(len(self._open) - 1)
        if self._interrupted[-1] and tag not in _NOT_INLINE:
            self._reopen_formatting()
        self._start(tag, markup)
        if tag in _VOID:
            self._close(len(self._open) - 1)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """Honor self-closing syntax only in SVG and MathML."""
        self.handle_starttag(tag, attrs)
        if self._find_open(_FOREIGN, _STRUCTURE) is not None:
            self.handle_endtag(tag)
        elif tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        if pending := [
            element for element in self._interrupted[-1] if element.tag == tag
        ]:
            self._interrupted[-1].remove(pending[-1])
            return
        depth = self._find_open(*(_EXPLICIT_ENDS.get(tag) or ([tag], _STRUCTURE)))
        if depth is None:
            if tag in ("br", "p"):
                self._end_text()
        elif tag in _FORMATTING and self._find_open([tag], _STRUCTURE) is None:
            self._end(self._open[depth])  # Block elements opened inside it remain open.
        else:
            self._close(depth)

    def _find_open(
        self, tags: Iterable[str], boundary_tags: Iterable[str]
    ) -> int | None:
        """Return the depth of the innermost open element in ``tags``; None if absent or a boundary is open inside it."""
        depths, depth = self._depths, -1
        for tag in tags:
            if depths[tag] and depths[tag][-1] > depth:
                depth = depths[tag][-1]
        has_open_child = 0 <= depth < len(self._open) - 1
        if depth < 0 or (
            has_open_child
            and any(depths[tag] and depths[tag][-1] > depth for tag in boundary_tags)
        ):
            return None
        return depth

    def _end_text(self) -> None:
        if self._text_parts:
            text, self._text_parts = "".join(self._text_parts).strip(_SPACE), []
            if text and not self._depths["template"]:
                self._texts.append(text)

    def _start(self, tag: str, markup: str) -> None:
        self._end_text()
        element = Element(
            tag,
            markup,
            self._open[-1] if self._open else None,
            len(self.elements),
            len(self._texts),
        )
        if not self._depths["template"]:
            self.elements.append(element)
            self.by_tag[tag].append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)
        if tag in _SCOPE:
            self._interrupted.append([])

    def _end(self, element: Element) -> None:
        self._end_text()
        element.end, element.text_end = len(self.elements), len(self._texts)
        self._depths[element.tag].pop()
        if element.tag in _SCOPE:
            self._interrupted.pop()

    def _close(self, depth: int | None) -> None:
        """Close the open element at ``depth``, if any, and all of its open descendants."""
        while (
            depth is not None
            and self._open
            and (len(self._open) > depth or self._open[-1].end is not None)
        ):
            element = self._open.pop()
            if element.end is None:
                self._end(element)
                if element.tag in _FORMATTING and len(self._open) > depth:
                    pending = self._interrupted[-1]
                    if (
                        sum(other.tag == element.tag for other in pending)
                        < _MAX_REOPENED
                    ):
                        pending.insert(0, element)

    def _reopen_formatting(self) -> None:
        pending, self._interrupted[-1] = self._interrupted[-1], []
        for element in pending:
            self._start(element.tag, element.markup)
