"""URL parts, rules, and the classifier that judges the rest."""

from ordermart.llm.url_filter import Rule, judge

URLS = [
    ("https://Example.ORG/es/a?b#c", "example.org", "/es/a", "example.org/es/", "block"),
    ("http://www.example.org/en/12", "www.example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://shop.com/de/x", "shop.com", "/de/x", "com/de/", "block"),
    ("http://shop.com/fr/x", "shop.com", "/fr/x", "com/fr/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.net?x=/y", "a.net", "", None, None),
    ("ftp://b.net/p://q", "b.net", "/p://q", None, None),
    ("no scheme/at/all", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
    ("http://c.net/" + "long/" * 20_000, "c.net", "/" + "long/" * 20_000, None, None),
]


def test_parts_and_rules(spark):
    rows = [(i, url, "") for i, (url, *_) in enumerate(URLS)] * 2
    found = judge(spark.createDataFrame(rows, "page_id long, url string, verdict string")).collect()
    assert len(found) == len(rows)
    for r in found:
        _, host, path, rule, verdict = URLS[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_classifier_on_hosts_without_rules(spark):
    rules = [Rule("block", "casino.com/"), Rule("allow", "library.com/")]
    known = [(i, f"http://{'casino' if i % 2 else 'library'}.com/{'slots' if i % 2 else 'books'}/{i}") for i in range(200)]
    fresh = [(1000 + i, f"http://{'casino' if i % 2 else 'library'}{i}.net/{'slots' if i % 2 else 'books'}") for i in range(50)]
    found = judge(spark.createDataFrame(known + fresh, "page_id long, url string"), rules).where("rule is null").collect()
    assert len(found) == 50
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in found) >= 48


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [r.verdict for r in judge(pages).collect()] == ["allow"]
    assert judge(pages.limit(0)).collect() == []
