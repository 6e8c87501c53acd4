"""Queries that apply the HTML and keyword operators to full web pages and long documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyfold.functions.html_parsing import Selector
from tallyfold.functions.text import normalize_terms, split_words, collapse_whitespace
from tallyfold.operators.counting import keyword_counts
from tallyfold.operators.execution import repartition_if_small
from tallyfold.operators.html import with_page_text
from tallyfold.sources.tables import read_table

PAGE_ELEMENTS = {
    "heading": Selector("h1"),
    "paragraph": Selector("p"),
    "ad_text": Selector("div", "ad"),
}


def page_element_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each page's first heading, paragraph and advertisement."""
    pages = with_page_text(
        repartition_if_small(read_table(spark, data_dir, "pages")),
        "html",
        PAGE_ELEMENTS,
    )
    text_columns = (
        collapse_whitespace(col(name)).alias(name) for name in PAGE_ELEMENTS
    )
    return pages.select("page_id", *text_columns)


def document_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents and word occurrences per language and source."""
    documents = repartition_if_small(read_table(spark, data_dir, "documents"))
    words = split_words(normalize_terms(col("text")))
    return keyword_counts(documents, ["lang", "source"], words)
