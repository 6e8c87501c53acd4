"""Allow or block pages by URL using explicit rules, falling back to learned path templates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    struct,
    transform,
    when,
)

from tallyfold.llm.columns import unused_name
from tallyfold.llm.path_templates import TemplateTree
from tallyfold.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"

_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^>]*+>?|&#?\w++;"
_SYMBOLS = "!#$%&*@^|~"


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def is_junk_page(
    html: Column, min_bytes: int = 200, max_symbol_ratio: float = 0.05
) -> Column:
    """Return a weak label flagging pages with too little text or too many symbols.

    Returns null for null input.
    """
    text = regexp_replace(html, _MARKUP_PATTERN, "")

    def is_junk_text(visible_text: Column) -> Column:
        n_bytes = octet_length(visible_text)
        n_symbols = regexp_count(visible_text, lit(f"[{_SYMBOLS}]"))
        return (n_bytes < min_bytes) | (n_symbols > max_symbol_ratio * n_bytes)

    return transform(array(text), is_junk_text)[0]


def find_longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the matching rule with the longest host plus path, or null. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    rules_array = array(*(struct(*map(lit, rule)) for rule in sorted_rules))

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule.host) | host.endswith(concat(lit("."), rule.host))
        return host_matches & path.startswith(rule.path)

    rules_schema = "array<struct<verdict: string, host: string, path: string>>"
    return get(F.filter(rules_array.cast(rules_schema), matches_url), 0)


def with_url_verdict(
    df: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    out: str = "judgement",
    min_purity: float = 0.8,
) -> DataFrame:
    """Add a struct column ``out`` with host, path, rule, verdict, template and purity.

    The longest matching rule takes precedence. If none matches, a URL is blocked when its
    template's purity (the smoothed fraction of bad pages) is at least ``min_purity``. URLs that
    match neither a rule nor a template are allowed.

    A URL that is null or lacks ``://`` has an empty host and path. URLs of any length are
    supported, duplicate rows are preserved, and empty input produces empty output.
    """
    temp_col = unused_name(df, "found")
    url_info = col(temp_col)
    host = url_host(col(url)).alias("host")
    path = url_path(col(url)).alias("path")
    template_verdict = when(url_info.purity >= min_purity, BLOCK).otherwise(ALLOW)
    result = struct(
        url_info.host.alias("host"),
        url_info.path.alias("path"),
        concat(url_info.rule.host, url_info.rule.path).alias("rule"),
        coalesce(url_info.rule.verdict, template_verdict).alias("verdict"),
        url_info.template.alias("template"),
        url_info.purity.alias("purity"),
    )
    return (
        tree.with_template(df, col(url), temp_col)
        .withColumn(temp_col, struct(host, path, f"{temp_col}.*"))
        .withColumn(
            temp_col,
            url_info.withField(
                "rule", find_longest_matching_rule(url_info.host, url_info.path, rules)
            ),
        )
        .withColumn(out, result)
        .drop(temp_col)
    )
