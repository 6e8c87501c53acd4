"""Extract element text from possibly malformed HTML using ``html.parser`` in Arrow UDFs.

Tag and attribute names are case-insensitive. Comments, scripts and styles produce no elements or
text. An end tag closes the innermost matching open element and its descendants. Start tags never
close elements implicitly, and the end of input closes all open elements. In extracted text, ``br``
tags become spaces, other tags are stripped and entities are decoded.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import suppress
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that have no end tag, and elements whose content is code rather than text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CODE_TAGS = frozenset({"script", "style"})

UNCLOSED = sys.maxsize


class Selector(NamedTuple):
    """Matches elements by lowercase tag name and, optionally, an exact CSS class token."""

    tag: str
    css_class: str | None = None


class _Span:
    """The index range of the text fragments that belong to one element."""

    def __init__(self, start: int):
        self.start = start
        self.stop = UNCLOSED


class _StopParsing(Exception):
    """Raised to stop parsing when the remaining input cannot affect the result."""


class _DocumentParser(HTMLParser):
    """Collects a document's text and the spans of the elements that match each selector.

    Parsing stops early once the first match of every selector in ``until`` has closed.
    """

    def __init__(
        self, html: str, selectors: Sequence[Selector], until: Sequence[Selector]
    ):
        super().__init__()
        self.spans = {selector: [] for selector in selectors}
        self._pieces = []
        self._open = []
        self._open_counts = Counter()
        self._awaited = [self.spans[selector] for selector in until]
        with suppress(_StopParsing):
            self.feed(_sanitize_html(html))
            self.close()

    def text(self, span: _Span) -> str:
        return "".join(self._pieces[span.start : span.stop])

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS:
            return
        span = _Span(len(self._pieces))
        # Append an empty fragment so a child's start index is always greater than its parent's.
        self._pieces.append("")
        self._open.append((tag, span))
        self._open_counts[tag] += 1
        for (selector_tag, css_class), spans in self.spans.items():
            if tag == selector_tag and (
                css_class is None or css_class in _class_tokens(attrs)
            ):
                spans.append(span)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "br":
            self._pieces.append(" ")
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, span = self._open.pop()
            self._open_counts[closed_tag] -= 1
            span.stop = len(self._pieces)
        if self._awaited and all(
            spans and spans[0].stop != UNCLOSED for spans in self._awaited
        ):
            raise _StopParsing

    def handle_data(self, data):
        if not self._open or self._open[-1][0] not in CODE_TAGS:
            self._pieces.append(data)

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on most of them."""
        return self.parse_bogus_comment(i, report)


def _sanitize_html(html: str) -> str:
    """Rewrite two patterns that would stall or crash the parser, preserving their meaning.

    Each ``<`` with no later ``>`` is escaped because it triggers a rescan of the remaining input.
    Numeric character references are truncated to eight significant digits: the parser raises on
    thousands of digits, and an eight-digit code point is equally invalid.
    """
    markup, separator, tail = html.rpartition(">")
    escaped = markup + separator + tail.replace("<", "&lt;")
    return re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", escaped)


def _class_tokens(attrs: list[tuple[str, str | None]]) -> list[str]:
    # Split as bytes so only ASCII whitespace acts as a delimiter.
    classes = next((value for name, value in attrs if name == "class"), None) or ""
    return [token.decode() for token in classes.encode().split()]


def _map_documents(
    html: Column, extract_texts: Callable[[str], list[str | None]]
) -> Column:
    @arrow_udf("array<string>")
    def parse_html(documents: pa.Array) -> pa.Array:
        results = [
            None if doc is None else extract_texts(doc) for doc in documents.to_pylist()
        ]
        return pa.array(results, pa.list_(pa.string()))

    return parse_html(html)


def parse_first_texts(html: Column, selectors: Sequence[Selector]) -> Column:
    """Extract the text of each selector's first match (null if none) in a single pass."""

    def extract_texts(doc: str) -> list[str | None]:
        parser = _DocumentParser(doc, selectors, until=selectors)
        matches = (parser.spans[selector] for selector in selectors)
        return [parser.text(spans[0]) if spans else None for spans in matches]

    return _map_documents(html, extract_texts)


def parse_all_texts(
    html: Column, selector: Selector, within: Selector | None = None
) -> Column:
    """Extract the text of all matches in document order.

    If ``within`` is given, search only inside its first match.
    """

    def extract_texts(doc: str) -> list[str]:
        scope_selectors = [within] if within else []
        parser = _DocumentParser(
            doc, [selector, *scope_selectors], until=scope_selectors
        )
        scope_spans = parser.spans[within][:1] if within else [_Span(-1)]
        return [
            parser.text(span)
            for scope in scope_spans
            for span in parser.spans[selector]
            if scope.start < span.start < scope.stop
        ]

    return _map_documents(html, extract_texts)
