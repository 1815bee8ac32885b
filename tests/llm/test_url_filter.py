"""Tests for URL rules and the path template tree. All URLs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from millrace.llm.queries import URL_RULES
from millrace.llm.url_filter import TreeConfig, filter_urls, seed_labels
from tests.llm.support import (
    collect_by_id,
    create_df,
    uses_python_udf,
    with_conflicting_columns,
)

PAGES_SCHEMA = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/en/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/x://b.org/": ("a.com", "/de/x://b.org/", "com/de/", "block"),
        "://com/fr/\nx": ("com", "/fr/\nx", "com/fr/", "allow"),
        "http://É.org?/": ("É.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.net" + "/1f" * 20_000: ("a.net", "/1f" * 20_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        create_df(spark, [(url, None) for url in expected] * 2, PAGES_SCHEMA),
        "host",
        "leaf",
        "shape",
    )
    classified_df = filter_urls(pages, URL_RULES, col("bad"))
    rows = classified_df.collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert len(rows) == 2 * len(expected) and {
        (row.leaf, row.shape) for row in rows
    } == {("theirs", "theirs")}
    assert not uses_python_udf(classified_df)


def test_templates_merge_similar_branches_and_classify_unlabelled_urls(spark):
    base_url = "https://shop.example"
    rows = [
        (f"{base_url}/{section}/{i}", False)
        for section in ("news", "help", "blog")
        for i in range(60)
    ]
    rows += [(f"{base_url}/tag/{name}-page", True) for name in "abcdefghijkl"]
    rows += [
        (f"https://spam.example/{name}/{i}", True) for name in "ab" for i in range(10)
    ]
    rows += [("https://small.example/once", True)]
    unlabelled_urls = [f"{base_url}/tag/new", f"{base_url}/about/7"]
    unlabelled_urls += [
        "https://spam.example/c/0123456789abcdef0",
        "https://unseen.example/",
    ]
    pages = create_df(
        spark, rows + [(url, None) for url in unlabelled_urls], PAGES_SCHEMA
    )
    actual = collect_by_id(
        filter_urls(pages, [], col("bad"), TreeConfig(z_score=3)), "url"
    )
    assert [(actual[url].template, actual[url].verdict) for url in unlabelled_urls] == [
        ("shop.example/tag/*", "block"),
        ("shop.example/*/*", "allow"),
        ("spam.example/*/*", "block"),
        ("unseen.example/*", "allow"),
    ]
    assert (
        actual[f"{base_url}/news/1"].template
        == actual[f"{base_url}/help/2"].template
        == "shop.example/*/*"
    )
    small_site_row = actual["https://small.example/once"]
    base_rate = 33 / len(rows)
    assert small_site_row.verdict == "allow" and small_site_row.purity == pytest.approx(
        (1 + 2 * (1 + 2 * base_rate) / 3) / 3
    )


@pytest.mark.parametrize("depth", [5, 2000])
def test_blocks_spam_branch_at_any_depth(spark, depth):
    base_url = "https://deep.example/" + "a/" * depth
    rows = [
        (f"{base_url}{section}/{slug}-page", section == "casino")
        for section in ("casino", "news")
        for slug in "abcdefgh"
    ]
    actual = collect_by_id(
        filter_urls(
            create_df(spark, [*rows, (f"{base_url}casino/new", None)], PAGES_SCHEMA),
            [],
            col("bad"),
        ),
        "url",
    )
    assert len(actual) == 17 and all(
        (row.verdict == "block") == ("casino" in url) for url, row in actual.items()
    )
    unlabelled_row = actual[f"{base_url}casino/new"]
    assert unlabelled_row.template == "deep.example/" + "*/" * depth + "casino/*"
    assert unlabelled_row.purity == pytest.approx((8 + 2 * (8 + 2 * 0.5) / 10) / 10)


def test_seed_labels_block_spam_site_but_not_isolated_article(spark):
    urls = [
        f"https://{host}.example.net/en/{i}"
        for host in ("casino-win", "news")
        for i in range(20)
    ]
    pages = create_df(
        spark,
        [(url, None) for url in [*urls, "https://news.example.net/en/casino-closes"]],
        PAGES_SCHEMA,
    )
    verdicts = (
        filter_urls(pages, URL_RULES, seed_labels(URL_RULES))
        .select("host", "verdict")
        .distinct()
    )
    assert sorted(verdicts.collect()) == [
        ("casino-win.example.net", "block"),
        ("news.example.net", "allow"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(create_df(spark, [], PAGES_SCHEMA), URL_RULES, col("bad")).collect()
        == []
    )
