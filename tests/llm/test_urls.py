"""URL rules against a plain search of all rules."""

import re

from transitlens.llm.urls import RULES, judge_urls


def expected(url, rules):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_matches_plain_search(spark):
    urls = [None, "", "no scheme", "http://", "https://ORG/", "http://a.example.org/es/1?x=/", "http://example.org/en/12", "http://example.org/en/2",
            "http://notexample.org/es/", "http://b.com/de/#/fr/", "http://b.com?/de/", "http://b.com", "http://x.com/fr/a://b.org/", "ftp://É.com/de/é",
            "http://b.com/de/", "http://b.com/de/", "http://" + "a." * 2000 + "com/de/" + "x" * 9000, "http://b.com/d"]
    pages = spark.createDataFrame([(i, u, "kept", "x") for i, u in enumerate(urls)], "page_id int, url string, prefix string, verdict string")
    rules = [*RULES, ("block", "b.com", "/d"), ("allow", "b.com", "/d")]
    got = judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: expected(u, rules) for i, u in enumerate(urls)}
    assert len(got) == len(urls) and {r.prefix for r in got} == {"kept"}


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id int, url string")
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert [r.verdict for r in judge_urls(pages, none).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), none).collect() == []
