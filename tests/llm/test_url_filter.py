"""All URLs are synthetic test data."""

import pytest

from creditloom.functions.literals import create_literal_df
from creditloom.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns
from tests.support import get_physical_plan

RULES = [
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(ALLOW, "tie.org", "/"),
    SiteRule(BLOCK, "tie.org", "/"),
]
LISTED_URLS = [
    "http://bad.example/a?x=1&y=2",
    "https://example.net/en/1",
    None,
    "",
    "no url",
] * 2
LONG_PATH = "/p" * 50_000
CASES = [
    (
        "https://WWW.Example.NET/en/1?q#f",
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/en/1", "example.net", "/en/1", "example.net/en/", ALLOW),
    ("https://myexample.net/en/1", "myexample.net", "/en/1", "net/", BLOCK),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://a.net?/x", "a.net", "", None, ALLOW),
    ("http://planet/", "planet", "/", None, ALLOW),
    ("http://tie.org/", "tie.org", "/", "tie.org/", BLOCK),
    ("x://ÄB.com/a\nb://c.net/", "Äb.com", "/a\nb://c.net/", None, ALLOW),
    (
        "https://u@www.BAD.example.:443//a/?y=2&x=1",
        "u@www.bad.example.:443",
        "//a/",
        None,
        BLOCK,
    ),
    ("http://bad.example/a?x=1&utm_source=z&y=2#top", "bad.example", "/a", None, BLOCK),
    ("http://bad.example/a?x=1", "bad.example", "/a", None, ALLOW),
    ("http://bad.example/A?x=1&y=2", "bad.example", "/A", None, ALLOW),
    (f"http://long.example{LONG_PATH}", "long.example", LONG_PATH, None, ALLOW),
    ("a.net/b", "", "", None, ALLOW),
    ("no url", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_pages_df(spark, urls):
    rows = [(i % 5 or None, url) for i, url in enumerate(urls)]
    return create_literal_df(spark, rows, "page_id bigint, url string")


@pytest.mark.parametrize("prepare", [lambda df: df, with_clashing_columns])
def test_rules_take_precedence_over_blocklist(spark, prepare):
    pages_df = prepare(make_pages_df(spark, [case[0] for case in CASES * 2]))
    classified_df = classify_urls(pages_df, make_pages_df(spark, LISTED_URLS), RULES)
    assert to_sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_sorted_tuples(CASES * 2)


@pytest.mark.parametrize("max_blocks", [1, 10_000])
def test_exact_join_removes_false_positives(spark, max_blocks, no_automatic_broadcast):
    urls = [f"http://site.example/{i}" for i in range(6_000)]
    pages_df = make_pages_df(spark, urls + urls[:1] * 3_000)
    classified_df = classify_urls(
        pages_df, make_pages_df(spark, urls[::2]), max_blocks=max_blocks
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("url")
    assert to_sorted_tuples(blocked_df) == to_sorted_tuples(
        (url,) for url in urls[::2] + urls[:1] * 3_000
    )
    plan = get_physical_plan(classified_df)
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_empty_tables(spark):
    pages_df = make_pages_df(spark, ["http://a.example/"])
    empty_df = make_pages_df(spark, [])
    assert classify_urls(empty_df, pages_df, RULES).isEmpty()
    assert classify_urls(pages_df, empty_df, RULES).first().verdict == ALLOW


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        SiteRule("maybe", "net", "/")
