"""Tests for HTML extraction against fixed cases and a reference parser. All markup is synthetic."""

import html
import random
import re

import pytest
from pyspark.sql.functions import col, isnotnull

from tallyfold.domain.powers import (
    LINK,
    PUBLICATION_NOTE,
    STAT_PARAGRAPH,
    with_keywords,
)
from tallyfold.functions.tidy_html import regex_first_element
from tallyfold.operators.html import with_element_text, with_element_texts
from tallyfold.plans.web_text import PAGE_ELEMENTS, page_element_text
from tests.made_up_tables import make_stat_paragraph
from tests.support import assert_rows, load, tuples

TOKEN_PATTERN = re.compile(
    r"(?is)(?P<hidden><!--.*?-->|<script>.*?</script>|<style>.*?</style>|<!doctype[^>]*>)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:\"[^\"]*\"|[^>])*)>"
    r"|(?P<text>[^<]+)"
)


class Element:
    """A node in the reference parser's document tree."""

    def __init__(self, tag, classes=()):
        self.tag = tag
        self.classes = classes
        self.children = []

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def find(self, selector):
        for child in self.children:
            if isinstance(child, Element):
                if child.tag == selector.tag and selector.css_class in (
                    None,
                    *child.classes,
                ):
                    yield child
                yield from child.find(selector)


def parse_html_tree(source):
    stack = [Element("document")]
    for token in TOKEN_PATTERN.finditer(source):
        tag = (token["tag"] or "").lower()
        if token["text"] or tag == "br":
            stack[-1].children.append(html.unescape(token["text"] or " "))
        elif token["end"]:
            depths = [
                depth for depth, element in enumerate(stack) if element.tag == tag
            ]
            del stack[max(depths, default=len(stack)) :]
        elif tag not in ("", "img", "meta"):
            class_attr = re.search(
                r"""(?i) class=("[^"]*"|'[^']*'|\S+)""", token["attributes"]
            )
            stack.append(
                Element(tag, class_attr[1].strip("\"'").split() if class_attr else ())
            )
            stack[-2].children.append(stack[-1])
    return stack[0]


def generate_random_document(rng, noise_rate):
    """Generate well-formed HTML, adding noise after each token with probability ``noise_rate``."""
    noise = [
        *(
            "<b>",
            "</b>",
            "<i>",
            "</I>",
            "<div>",
            "</div>",
            "<p>",
            "</p>",
            "<a>",
            "</a>",
            "</br>",
        ),
        *(
            '<P CLASS="powerstat">',
            "<p class='x powerstat'>",
            '<p class="powerstat">',
            "<img>",
        ),
        *(
            '<p class="powerstats">',
            "&nbsp;",
            "&lt;b&gt;",
            '<br class="x">',
            '<b title="a>b">',
        ),
        *(
            f"<!-- {make_stat_paragraph('old')} -->",
            f"<script>{make_stat_paragraph('code')}</script>",
            "<!--a-b-->",
        ),
    ]
    inline = [["word "], ["&amp;"], ["amp;"], ["<br/>"], ["<BR />"], ["<!-- x -->"]]
    inline += [
        ["<b>", "bold", "</b>"],
        ['<span class="kw">', "<B>", "deep", "</B>", "</span>"],
    ]
    inline += [['<a href="u?a&b">', "Book", "</a>"]]
    tokens = []
    for _ in range(rng.randrange(5)):
        tokens.append(
            f'<p class="{rng.choice(["powerstat", "flavor", "publishedIn"])}">'
        )
        for fragment in rng.choices(inline, k=rng.randrange(5)):
            tokens += fragment
        tokens.append("</p>")
    return "".join(
        t + (rng.choice(noise) if rng.random() < noise_rate else "") for t in tokens
    )


def test_extracts_keywords_from_malformed_html(spark):
    cases = [
        (
            make_stat_paragraph("<b>Hot</b>  <b>Steel</b>, Rod<br/>\nSize 3")
            + make_stat_paragraph("x"),
            "hot steel rod size 3",
        ),
        ('<p class="wide powerstat">a<br>b &amp; c</p>', "a b & c"),
        ('<p class="powerstats">x</p><p class="Powerstat">y</p>', None),
        ('<div><p class="powerstat">a</div>b', "a"),
        ('<b><p class="powerstat">a</b>b</p>', "a"),
        ('<p class="powerstat">a</div>b<p>c</p>d', "abcd"),
        (
            f"<script>{make_stat_paragraph('code')}</script>{make_stat_paragraph('a<style>p{}</style>b')}",
            "ab",
        ),
        (
            f"<a title='{make_stat_paragraph('quoted')}'>{make_stat_paragraph('real')}",
            "real",
        ),
        (
            make_stat_paragraph("&Eacute;&#x41;&#66; 1 < 2 &unknown; &lt;b&gt;"),
            "éab 1 < 2 &unknown; <b>",
        ),
        (f"<![odd]>{make_stat_paragraph('a<![ b]>c')}", "ac"),
        ('<p class="powerstat"/>after', ""),
        ("<p class>x</p>", None),
        (make_stat_paragraph("<b>x</b> " * 50_000), " ".join(["x"] * 50_000)),
        ("<i>" * 50_000 + '<p class="powerstat">deep' + "</u>" * 50_000, "deep"),
        ('<p class="powerstat">cut' + " <a" * 50_000, "cut" + " <a" * 50_000),
        (make_stat_paragraph(f"&#{'9' * 5000};&#{'0' * 5000}65;"), "\ufffda"),
        (None, None),
    ]
    powers_df = spark.createDataFrame(cases, "description_raw string, expected string")
    for row in with_keywords(powers_df).collect():
        assert row.keywords == row.expected


def test_random_documents_match_reference_parser(spark):
    rng = random.Random(7)
    sources = [
        generate_random_document(rng, noise_rate)
        for noise_rate in (0, 0.03, 0.1, 0.5)
        for _ in range(1500)
    ]
    documents_df = spark.createDataFrame(
        [(source,) for source in sources], "html string"
    )
    extracted_df = with_element_text(documents_df, "html", {"first": STAT_PARAGRAPH})
    extracted_df = with_element_texts(extracted_df, "html", "every", STAT_PARAGRAPH)
    extracted_df = with_element_texts(
        extracted_df, "html", "links", LINK, within=PUBLICATION_NOTE
    )

    for source, first_text, all_texts, links in tuples(extracted_df):
        paragraphs = [
            element.text() for element in parse_html_tree(source).find(STAT_PARAGRAPH)
        ]
        note = next(parse_html_tree(source).find(PUBLICATION_NOTE), Element("p"))
        assert (first_text, all_texts) == (
            next(iter(paragraphs), None),
            paragraphs,
        ), source
        assert links == [element.text() for element in note.find(LINK)], source

    regex_match_count = documents_df.filter(
        regex_first_element(col("html"), STAT_PARAGRAPH).isNotNull()
    ).count()
    assert (
        1000
        < regex_match_count
        < extracted_df.filter(isnotnull("first")).count() - 1000
    )


def test_nearly_all_sample_descriptions_use_jvm_regex_fast_path(spark, sample_dir):
    powers_df = spark.read.parquet(f"{sample_dir}/powers.parquet")
    matched_df = powers_df.filter(
        regex_first_element(col("description_raw"), STAT_PARAGRAPH).isNotNull()
    )
    assert matched_df.count() > 0.95 * powers_df.count()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_page_elements_match_reference_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def extract_first_text(source, selector):
        element = next(parse_html_tree(source or "").find(selector), None)
        return element and re.sub(r"(?a)\s+", " ", element.text()).strip(" ")

    expected = [
        (
            page["page_id"],
            *(extract_first_text(page["html"], s) for s in PAGE_ELEMENTS.values()),
        )
        for page in load(data_dir, "pages")
    ]
    assert_rows(page_element_text(spark, data_dir), expected)
