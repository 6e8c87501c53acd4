"""Test URL rules against a pure Python reference and path template learning on synthetic sites."""

import re

import pytest
from pyspark.sql.functions import col

from tallyfold.llm.path_templates import fit_template_tree, path_segments
from tallyfold.llm.queries import URL_RULES, url_verdicts
from tallyfold.llm.url_filter import UrlRule, is_junk_page, with_url_verdict
from tallyfold.sources.tables import create_summary_df
from tests.llm.support import (
    collect_ordered_by_key,
    documents,
    prose,
    read_column_by_key,
)
from tests.support import assert_rows, generate_all_strings, get_executed_plan

LABELLED_URL_SCHEMA = "url string, bad boolean"


def brute_force(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    host_rules = (rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}"))
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "allow"


@pytest.fixture(scope="module")
def tree(spark):
    rows = []
    for n, slug in enumerate(generate_all_strings("xyz", 4)[1:61]):
        for segment in ("news", "sport", "arts"):
            rows.append((f"http://a.test/{segment}/{slug}", n % 30 == 0))
        rows += [
            (f"http://a.test/{segment}/{n}.html", True) for segment in ("ads", "promo")
        ]
        rows += [
            (f"http://b.test/{slug}/print", True),
            (f"http://b.test/{slug}/read", False),
        ]
        rows += [
            (f"http://c.test/{segment}/{n}", n % 2 == 0) for segment in ("en", "fr")
        ]
        rows += [(f"http://d.test/ads/{n}", None), (None, None)]
    rows += [("http://e.test/once", True)] * 2
    pages_df = create_summary_df(spark, rows, LABELLED_URL_SCHEMA).selectExpr(
        "*", "1 place", "2 label"
    )
    return fit_template_tree(pages_df, col("bad"))


def test_variable_segments_become_wildcards_and_similar_branches_merge(tree):
    expected = [
        ("a.test", "/{arts and 2 more}/*", 180, 180, 6, (6 + 5 * 126 / 305) / 185),
        (
            "a.test",
            "/{ads and 1 more}/{n}.html",
            120,
            120,
            120,
            (120 + 5 * 126 / 305) / 125,
        ),
        ("b.test", "/*/print", 60, 60, 60, (60 + 5 * 60 / 125) / 65),
        ("b.test", "/*/read", 60, 60, 0, (5 * 60 / 125) / 65),
        ("c.test", "/*/{n}", 120, 120, 60, (60 + 5 * 60 / 125) / 125),
        ("d.test", "/ads/{n}", 60, 0, 0, 0.0),
        ("e.test", "/*", 2, 2, 2, (2 + 5 * 2 / 7) / 7),
        ("", "", 60, 0, 0, 0.0),
    ]
    assert_rows(tree.templates, expected)


def test_new_urls_are_classified_by_rules_then_templates(spark, tree):
    cases = {
        "https://A.test/promo/777.html?x=1": "block",
        "http://a.test/ads/99.html": "allow",
        "http://a.test/news/unseen": "allow",
        "http://b.test/unseen/print/": "block",
        "http://b.test/unseen/print/deeper": "allow",
        "http://d.test/ads/1": "allow",
        "http://e.test/once": "allow",
        "http://unseen.test/ads/1.html": "allow",
    }
    rules = [UrlRule("allow", "a.test", "/ads/9")]
    verdicts_df = with_url_verdict(documents(spark, cases), tree, rules, url="text")
    assert collect_ordered_by_key(verdicts_df, "judgement.verdict") == list(
        cases.values()
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(verdicts_df)
    )


def test_edge_case_urls_match_brute_force(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://org/",
        "x://xorg/",
    ]
    urls += [
        "a://B.Example.ORG/en/12?u=b://c/",
        "a://example.org/EN/1",
        "a://example.org:1/es/",
    ]
    urls += ["a://É.com/de/#/fr/", "a://com?/de/", "a://com/fr/\n" + "x/" * 50_000]
    pages_df = documents(spark, urls).selectExpr(
        "doc_id", "text url", "1 host", "2 judgement"
    )
    tree = fit_template_tree(
        create_summary_df(spark, [], LABELLED_URL_SCHEMA), col("bad")
    )
    verdicts_df = with_url_verdict(pages_df, tree, URL_RULES)
    assert [
        row[:4] for row in collect_ordered_by_key(verdicts_df, "judgement")
    ] == list(map(brute_force, urls))
    assert verdicts_df.columns == pages_df.columns
    assert_rows(with_url_verdict(pages_df.limit(0), tree), [])


def test_path_segments_and_weak_labels(spark):
    paths_df = documents(spark, ["", "//a1//0123456789abcdef-0/", "/a/b/c/d"])
    segments = collect_ordered_by_key(
        paths_df.withColumn("s", path_segments(col("text"), 2)), "s"
    )
    assert segments == [[], ["a{n}", "{id}"], ["a", "b", "**"]]
    pages = [
        None,
        "",
        f"<p>{prose(1, 99)}&amp;<script>{'$' * 99}",
        "<p>" + "buy$$$ " * 99,
    ]
    labelled_df = documents(spark, pages).withColumn("junk", is_junk_page(col("text")))
    assert collect_ordered_by_key(labelled_df, "junk") == [None, True, False, True]


def test_query_matches_brute_force(spark, sample_dir):
    urls = read_column_by_key(sample_dir, "pages", "page_id", "url")
    verdicts_df = url_verdicts(spark, sample_dir).drop("template", "purity")
    assert_rows(
        verdicts_df, [(page_id, *brute_force(url)) for page_id, url in urls.items()]
    )
