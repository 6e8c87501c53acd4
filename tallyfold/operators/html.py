"""Extract the text of HTML elements into columns, without a shuffle.

Tidy documents take a regex fast path in the JVM. The rest fall back to the Python parser, which
receives null for documents the fast path has handled. Each document is processed once,
regardless of how the text is used downstream. Whitespace is preserved.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, isnull, when

from tallyfold.functions.html_parsing import (
    Selector,
    parse_first_texts,
    parse_all_texts,
)
from tallyfold.functions.tidy_html import (
    regex_first_element,
    regex_scan_elements,
    extract_element_text,
    extract_scanned_texts,
)
from tallyfold.operators.execution import compute_once


def with_element_text(
    df: DataFrame, html_col: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Add one column per named selector with the text of its first match, or null if none."""
    extracted = df.withColumns(
        {
            name: extract_element_text(
                regex_first_element(col(html_col), selector), selector
            )
            for name, selector in selectors.items()
        }
    )
    fallback_html = when(concat(*selectors).isNull(), col(html_col))
    parsed = extracted.withColumn(
        "_parsed", parse_first_texts(fallback_html, list(selectors.values()))
    )
    texts = {
        name: coalesce(name, get("_parsed", i)) for i, name in enumerate(selectors)
    }
    return compute_once(parsed, **texts).drop("_parsed")


def with_page_text(
    df: DataFrame, html_col: str, selectors: Mapping[str, Selector]
) -> DataFrame:
    """Like ``with_element_text``, but skip the fast path because full pages are rarely tidy."""
    parsed = df.withColumn(
        "_parsed", parse_first_texts(col(html_col), list(selectors.values()))
    )
    texts = {name: get("_parsed", i) for i, name in enumerate(selectors)}
    return compute_once(parsed, **texts).drop("_parsed")


def with_element_texts(
    df: DataFrame,
    html_col: str,
    output_col: str,
    selector: Selector,
    within: Selector | None = None,
) -> DataFrame:
    """Add the texts of all matches as an array in document order, or null if the HTML is null.

    If ``within`` is given, search only inside the first element that matches it.
    """
    scope = regex_first_element(col(html_col), within) if within else col(html_col)
    fallback_html = when(isnull("_tidy"), col(html_col))
    parsed = (
        df.withColumn("_scan", regex_scan_elements(scope, selector))
        .withColumn("_tidy", extract_scanned_texts(col("_scan"), selector))
        .withColumn("_parsed", parse_all_texts(fallback_html, selector, within))
    )
    texts = {output_col: coalesce("_tidy", "_parsed")}
    return compute_once(parsed, **texts).drop("_scan", "_tidy", "_parsed")
