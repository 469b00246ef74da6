"""Test URL rules against brute-force matching, and URL templates on synthetic sites with known spam sections."""

import re

import pytest
from pyspark.sql.functions import col

from playmart.llm import queries
from playmart.llm.url_filter import classify_urls, lacks_prose
from playmart.sources.readers import create_local_dataframe
from tests.llm.corpora import (
    lower,
    random_text,
    read_rows,
    sorted_tuples,
    with_conflicting_columns,
)


def run_url_filter(spark, pages, rules=()):
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, pages, "page_id long, url string, spam boolean")
    )
    return classify_urls(
        pages_df,
        col("spam"),
        create_local_dataframe(
            spark, rules, "verdict string, host string, path string"
        ),
    )


def reference_rule_match(page_id, url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, None))[1:]


def collect_rule_verdicts(verdicts_df):
    return sorted_tuples(
        verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
        )
    )


def test_longest_matching_rule_applies_including_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?/en/",
        "x://COM/",
        "https://WWW.Example.com/en/A#b",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/1",
        "http://notexample.com/en/",
        "http://example.com:80/en/",
        "http://example.com/EN/",
        "http://É.net/es/\n?x",
        "http://a.net/fr",
        "a?b://net/fr/?u=http://c.com/",
        "http://" + "a." * 500 + "net/es" + "/b" * 5000,
    ]
    pages = [(n % 5 or None, url, None) for n, url in enumerate(urls)] * 2
    verdicts_df = run_url_filter(
        spark, pages, [*queries.URL_RULES, ("block", None, "/"), (None, "com", "/en/")]
    )
    assert collect_rule_verdicts(verdicts_df) == sorted_tuples(
        reference_rule_match(*page[:2]) for page in pages
    )
    assert sorted_tuples(
        verdicts_df.filter("rule IS NULL").select("verdict", "purity").distinct()
    ) == [("allow", 0.5)]


def test_job_classifies_every_page(spark, corpus_dir):
    expected = (
        reference_rule_match(*page)
        for page in read_rows(corpus_dir, "pages", "page_id", "url")
    )
    assert collect_rule_verdicts(
        queries.url_verdicts(spark, corpus_dir)
    ) == sorted_tuples(expected)


def test_unlabelled_pages_use_template_verdict_unless_rule_matches(spark):
    sections = {
        "a.org/news": False,
        "a.org/blog": False,
        "a.org/tag": True,
        "b.org/tag": False,
        "c.org/shop": True,
    }
    pages = [
        (
            n,
            f"http://{section}/{n}/{random_text(n, 2).replace(' ', '-')}",
            spam if n % 2 else None,
        )
        for section, spam in sections.items()
        for n in range(40)
    ]
    pages += [
        (41, "http://a.org/once/1/x", True),
        (42, "http://c.org/shop/7/wanted", None),
    ]
    rules = [
        ("allow", "c.org", "/shop/7/w"),
        ("allow", "b.org", "/tag/3/"),
        ("block", "org", "/tag/3/ro"),
    ]
    verdicts_df = run_url_filter(
        spark, [*pages, (44, "http://b.org/tag/3/ro", None)], rules
    ).filter("page_id % 2 = 0 OR page_id > 40")
    assert sorted_tuples(
        verdicts_df.selectExpr(
            "host", "split(path, '/')[1]", "template", "verdict", "rule"
        ).distinct()
    ) == [
        ("a.org", "blog", "/*/*/*", "allow", None),
        ("a.org", "news", "/*/*/*", "allow", None),
        ("a.org", "once", "/*/*/*", "allow", None),
        ("a.org", "tag", "/tag/*/*", "block", None),
        ("b.org", "tag", "/*/*/*", "allow", None),
        ("b.org", "tag", "/*/*/*", "block", "org/tag/3/ro"),
        ("c.org", "shop", "/*/*/*", "allow", "c.org/shop/7/w"),
        ("c.org", "shop", "/*/*/*", "block", None),
    ]


def test_deeply_nested_sections_are_classified_separately(spark):
    pages = [
        (
            n,
            f"http://a.org/a/b/c/d/e/f/{section}/{n}",
            section == "spam" if n % 2 else None,
        )
        for section in ("docs", "news", "spam")
        for n in range(40)
    ]
    assert sorted_tuples(
        run_url_filter(spark, pages)
        .selectExpr("split(path, '/')[7]", "template", "verdict")
        .distinct()
    ) == [
        ("docs", "/*/*/*/*/*/*/*/*", "allow"),
        ("news", "/*/*/*/*/*/*/*/*", "allow"),
        ("spam", "/*/*/*/*/*/*/spam/*", "block"),
    ]


def test_unsplittable_path_suffix_is_smoothed_at_every_depth(spark):
    pages = [
        (0, "http://a.org", False),
        (1, "http://a.org/x", False),
        (2, "http://a.org/x/x", True),
    ]
    verdicts = sorted(
        run_url_filter(
            spark, [*pages, (3000, "http://a.org" + "/x" * 3000, True)]
        ).collect()
    )
    assert [row.template for row in verdicts] == [
        "/*" * depth for depth in (0, 1, 2, 3000)
    ]
    assert [row.purity for row in verdicts] == pytest.approx([1 / 2, 4 / 7, 5 / 7, 1])


def test_lacks_prose_uses_only_visible_text(spark):
    text = random_text(1, 80)
    pages = [
        (f"<p class='a'>{text}</p><script>{'x = {1: 2};' * 99}</script>", False),
        (f"<p>Hello</p><style>{text}</style>", True),
        (f"<p>{text.replace(' ', ' $$$ ')}</p>", True),
        (None, None),
    ]
    df = create_local_dataframe(spark, pages, "html string, expected boolean")
    assert (
        df.filter(~lacks_prose(col("html")).eqNullSafe(col("expected"))).collect() == []
    )
