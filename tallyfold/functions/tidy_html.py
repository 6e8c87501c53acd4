"""Element text from tidy HTML, without leaving the JVM.

Most scraped markup is tidy: common tags, double-quoted attributes, balanced inline elements and
no entity but ``&amp;``. There, a regular expression finds exactly what a parser finds. The
patterns are anchored and accept nothing else, so the result is either the parser's or null for
"cannot tell". All repetition is possessive, which keeps matching linear in time and flat in
stack depth however long the document is.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from tallyfold.functions.html_parsing import Selector

# Common elements whose content is ordinary markup, unlike that of a script or a title.
INLINE_TAGS = ("b", "i", "a", "span", "em", "strong", "B", "I")
OTHER_TAGS = ("br", "p", "div", "h1", "h2", "h3", "img", "ul", "li", "html", "body")

_ATTRIBUTES = '(?: [a-zA-Z-]++="[^"<>]*+")*+'
_LINE_BREAK = "<[bB][rR] ?/?>"


def _other_tags_pattern(tags: tuple[str, ...], selector: Selector) -> str:
    return "|".join(tag for tag in tags if tag.lower() != selector.tag)


def _prefix_pattern(selector: Selector) -> str:
    """Text, tags and comments that certainly do not start a match."""
    tags = ["/[a-zA-Z][a-zA-Z0-9]*+"]
    if selector.css_class is not None:
        other_class = rf'(?!{re.escape(selector.css_class)}")[\w-]*+'
        tags.append(f'{selector.tag}(?: class="{other_class}")?')
    tags += [
        f"(?:{_other_tags_pattern(INLINE_TAGS + OTHER_TAGS, selector)}){_ATTRIBUTES}/?",
        "!-- [^-]*+--",
    ]
    return f"[^<]*+(?:<(?:{'|'.join(tags)})>[^<]*+)*+"


def _start_tag_pattern(selector: Selector) -> str:
    if selector.css_class is None:
        return f"<{selector.tag}{_ATTRIBUTES}>"
    return f'<{selector.tag} class="{re.escape(selector.css_class)}">'


def _content_pattern(selector: Selector, depth: int = 2) -> str:
    """Text, line breaks, comments and balanced inline elements. None of them can close a match."""
    markup = [_LINE_BREAK, "&amp;", "<!-- [^<>-]*+-->"]
    if depth:
        name = f"inline{depth}"
        start = (
            f"<(?<{name}>{_other_tags_pattern(INLINE_TAGS, selector)}){_ATTRIBUTES}>"
        )
        markup.insert(
            0, rf"{start}{_content_pattern(selector, depth - 1)}</\k<{name}>>"
        )
    return f"[^<&]*+(?:(?!</)(?:{'|'.join(markup)})[^<&]*+)*+"


def regex_first_element(html: Column, selector: Selector) -> Column:
    """The first match's content and end tag, provided that the document is tidy that far."""
    rest = f"{_content_pattern(selector)}</{selector.tag}>"
    pattern = rf"\A{_prefix_pattern(selector)}{_start_tag_pattern(selector)}({rest})"
    return get(regexp_extract_all(html, lit(pattern), 1), 0)


def regex_scan_elements(html: Column, selector: Selector) -> Column:
    """Each match's content and end tag for as long as the document is tidy.

    Empty strings follow if it is tidy to its end. ``tidy_texts`` reads the result.
    """
    rest = f"{_content_pattern(selector)}</{selector.tag}>"
    pattern = rf"\G{_prefix_pattern(selector)}(?:{_start_tag_pattern(selector)}(?!\z)|\z)({rest}|\z)"
    return regexp_extract_all(html, lit(pattern), 1)


def extract_element_text(element: Column, selector: Selector) -> Column:
    """The text of an element that one of the functions above has found."""
    # Plain replacement of the most frequent tags is several times faster than matching them.
    for tag, text in (
        ("<br/>", " "),
        ("<b>", ""),
        ("</b>", ""),
        (f"</{selector.tag}>", ""),
    ):
        element = replace(element, lit(tag), lit(text))
    element = regexp_replace(regexp_replace(element, _LINE_BREAK, " "), "<[^>]*+>", "")
    return replace(element, lit("&amp;"), lit("&"))


def extract_scanned_texts(scan: Column, selector: Selector) -> Column:
    """The texts of all matches, provided that ``tidy_scan`` reached the end of the document."""
    texts = transform(
        array_remove(scan, ""), lambda element: extract_element_text(element, selector)
    )
    return when(array_contains(scan, ""), texts)
