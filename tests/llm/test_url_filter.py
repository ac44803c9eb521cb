import re
import time

import pytest

from retailkit.llm.url_filter import RuleTrie, judge_urls

RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "com", "/fr/ads"), ("allow", "shop.com", ""),
]
URLS = [
    "http://Example.ORG/es/1", "https://www.example.org/en/123?x=1", "https://www.example.org/en/2#top",
    "http://org", "http://org/", "http://notexample.org/es/", "http://a.com/fr/ads.html", "http://a.com/fr/x",
    "http://a.com/de", "http://a.com/de/", "http://b.shop.com/de/", "http://b.shop.com", "http://x.net/",
    "no scheme/x", "", None, "http://", "x://y://com/fr/", "http://com?/fr/", "http://user@a.com:80/fr/",
    "http://A.com/FR/", "line\nhttp://a.com/fr/\nx", "http://a.com/fr//de/",
]


def brute_force(url):
    _, scheme, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if scheme else ""
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [(len(h.split(".")), len(p), h + p, v) for v, h, p in RULES
            if ("." + host).endswith("." + h) and path.startswith(p)]
    rule, verdict = max(fits)[2:] if fits else (None, "block")
    return host, path, rule, verdict


def test_longest_rule_decides(spark):
    rows = [(k, u, "old", "old") for k, u in enumerate(URLS)] + [(0, URLS[0], "old", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, host string")
    found = judge_urls(pages, RuleTrie(RULES), default="block")
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    for r in found.collect():
        assert (r.host, r.path, r.rule, r.verdict) == brute_force(r.url), r.url
    assert judge_urls(pages.limit(0), RuleTrie(RULES)).count() == 0


def test_rules_are_checked():
    assert RuleTrie([("allow", "a.com", "/"), ("block", "a.com", "/")]).match("a.com", "/") == ("block", "a.com/")
    assert RuleTrie([]).match("a.com", "/") is None
    with pytest.raises(ValueError):
        RuleTrie(RULES, max_rules=3)
    with pytest.raises(ValueError):
        RuleTrie([("drop", "a.com", "/")])


def test_many_rules_below_one_host():
    """Rules made here; a URL is looked up by the lengths that occur, not rule by rule."""
    rules = [("block", "example.org", f"/{n}") for n in range(100_000)] + [("allow", "example.org", "/7/open")]
    trie = RuleTrie(rules)
    begin = time.perf_counter()
    for n in range(2_000):
        assert trie.match("www.example.org", f"/{n}/x") == ("block", f"example.org/{n}")
    assert time.perf_counter() - begin < 1
    assert trie.match("example.org", "/7/open/a") == ("allow", "example.org/7/open")
    assert trie.match("example.org", "/x") is None
