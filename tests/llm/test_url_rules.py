"""URL rules against a plain reading of them."""

from __future__ import annotations

import re

from bidlake.llm import url_rules

# Made-up addresses.
URLS = [None, "", "no scheme.org/", "https://A.Example.ORG/es/1?q=://x.com/de/", "http://example.org", "http://example.org/en/12", "x://example.org/en/2",
        "http://badexample.org/es/", "http://com/de/", "http://.com/fr/a#b", "http://a..com/de/", "http://net/fr/", "http://com.net/de/", "http://b.com?/fr/",
        "http://org/", "http://É.org/es/", "http://example.org/es/" + "a/" * 50_000, "http://" + "a." * 20_000 + "com/fr/", "http://u@x.org:80/", "a\nb://x.org/\nc"]


def plain(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
    fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if ("." + host).endswith("." + h) and host and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts(spark):
    pages = spark.createDataFrame([(i % 15, url, "old") for i, url in enumerate(URLS * 2)], "page_id long, url string, HOST string")
    values = [*url_rules.PAGE_RULES, ("allow", "example.org", "/en/1"), ("block", "", "/never")]
    for rules in (values, url_rules.PAGE_RULES):
        made = url_rules.judge(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
        assert made.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        rows = made.collect()
        assert len(rows) == len(URLS) * 2
        for row in rows:
            assert (row.host, row.path, row.rule, row.verdict) == plain(row.url, rules), str(row.url)[:60]


def test_tables_without_rows(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert [(r.host, r.rule, r.verdict) for r in url_rules.judge(pages, rules, default="block").collect()] == [("a.org", None, "block")]
    assert url_rules.judge(pages.limit(0), rules).count() == 0
