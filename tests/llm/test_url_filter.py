"""Rules, redirects and canonical links."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from stormlens.llm import url_filter
from stormlens.llm.url_filter import judge, page_links, page_of, resolve

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
PAGES = [
    (1, "http://a.example.com/x#q", '<LINK href="http://b.net/z" rel=canonical>'),
    (2, "http://B.net/z?q", ""),
    (3, "http://c.com/1", '<meta http-equiv="refresh" content="0; url=/2">'),
    (4, "http://c.com/2", '<link rel="canonical" href="//x.example.net/en/9">'),
    (5, "http://q.net/1", '<link rel="canonical" href="//x.example.net/en/9">'),
    (6, None, None), (7, "no scheme", ""), (8, "https://www.example.com/de/1", ""), (9, "http://xnet/", ""), (9, "http://xnet/", ""),
    (10, "http://a.net", ""), (11, "http://c.com/2#part", ""),
]
WANT = [
    (1, "a.example.com", "/x", None, "block"),  # its canonical page is blocked
    (2, "b.net", "/z", "net/", "block"),
    (3, "c.com", "/1", None, "allow"), (4, "c.com", "/2", None, "allow"),  # an allowed alias outranks the blocked one
    (5, "q.net", "/1", "net/", "block"),  # a page's own rule stands
    (6, "", "", None, "allow"), (7, "", "", None, "allow"), (8, "www.example.com", "/de/1", "example.com/de/", "block"),
    (9, "xnet", "/", None, "allow"), (9, "xnet", "/", None, "allow"), (10, "a.net", "", None, "allow"), (11, "c.com", "/2", None, "allow"),
]


@pytest.mark.parametrize("in_hand", [0, 10_000])
def test_verdicts(spark, monkeypatch, in_hand):
    monkeypatch.setattr(url_filter, "RULES_IN_HAND", in_hand)
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(RULES, "rule string, action string")
    got = judge(pages, "page_id", "url", page_links(pages, "url", "html"), rules)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(WANT, key=str)
    none = pages.limit(0)
    assert judge(none, "page_id", "url", page_links(none, "url", "html"), rules).count() == 0
    free = judge(pages, "page_id", "url", page_links(pages, "url", "html"), rules.limit(0))
    assert {r.verdict for r in free.collect()} == {"allow"}


def test_relative_targets_start_from_the_page(spark):
    want = {
        "g": "http://a/b/c/g", "./g/": "http://a/b/c/g/", "/g": "http://a/g", "//G": "http://g/", "?y": "http://a/b/c/d;p?y",
        "g?y#s": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "..": "http://a/b/", "../g": "http://a/b/g",
        "../..": "http://a/", "../../../g": "http://a/g", "g/../h": "http://a/b/c/h", "g..": "http://a/b/c/g..",
        "HTTP://X.net/Y": "http://x.net/Y", "mailto:g@a": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in want], "target string")
    got = rows.select("target", resolve(F.lit("http://A/b/c/d;p?q"), F.col("target")).alias("url")).withColumn("url", page_of(F.col("url")))
    assert {r.target: r.url for r in got.collect()} == want


def test_aliases_by_relative_links_and_other_spellings(spark):
    pages = spark.createDataFrame([
        (1, "http://a.com/x/1", '<link rel="canonical" href="../index.html">'), (2, "HTTP://A.com/index.html", '<link rel="canonical" href="//b.net/z">'),
        (3, "http://c.com/p?id=1", '<meta http-equiv="refresh" content="0; url=?id=3">'), (4, "http://C.com/p?id=3", '<link rel="canonical" href="http://B.NET/z">'),
        (5, "http://d.com/", '<base href="http://b.net/q/"><link rel="canonical" href="r">'), (6, "http://e.com", '<link rel="canonical" href="r">'),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "rule string, action string")
    got = judge(pages, "page_id", "url", page_links(pages, "url", "html"), rules)
    assert {r.page_id: r.verdict for r in got.collect()} == dict.fromkeys(range(1, 6), "block") | {6: "allow"}


def test_no_path_and_written_out_characters_name_the_same_page(spark):
    pages = spark.createDataFrame([
        (1, "http://a.com", '<link rel="canonical" href="http://b.net">'), (2, "http://a.com/", ""),
        (3, "http://c.com/p?a=1&b=2", ""), (4, "http://d.com/", '<link rel="canonical" href="http://c.com/p?a=1&amp;b=2">'),
        (5, "http://e.net/", '<link rel="canonical" href="http:&#x2F;&#47;c.com/p?a=1&#38;b=2">'),
    ], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "rule string, action string")
    got = judge(pages, "page_id", "url", page_links(pages, "url", "html"), rules)
    assert {r.page_id: r.verdict for r in got.collect()} == dict.fromkeys(range(1, 6), "block")


def test_rules_match_plain_python(spark):
    """Every URL without aliases against the longest rule that fits it."""
    rng = random.Random(1)
    hosts, paths = ["a.example.net", "EXAMPLE.net", "example.com", "x.org", "org", "netx", "net", ""], ["", "/", "/en/", "/en", "/de/x", "/fr/?q", "?en/", "#/en/"]
    urls = [rng.choice(["http://", "//", "x:y://", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(200)]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = judge(pages, "page_id", "url", page_links(pages, "url", "html"), spark.createDataFrame(RULES, "rule string, action string"))
    for row in got.collect():
        _, found, rest = urls[row.page_id].partition("://")
        host = re.split("[/?#]", rest)[0] if found else ""
        path = re.split("[?#]", rest[len(host):])[0] if found else ""
        fits = [(len(r), r, a) for r, a in RULES for h, p in [r.split("/", 1)] if f".{host.lower()}".endswith(f".{h}") and path.startswith("/" + p)]
        rule, action = max(fits)[1:] if fits else (None, "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host.lower(), path, rule, action)
