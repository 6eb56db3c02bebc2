"""URL verdicts: address rules, term boundaries and odd URLs."""

from __future__ import annotations

from rivulet.llm.urls import judge_urls, split_url


def verdicts(spark, urls, **options):
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(judge_urls(rows, **options).collect())]


def test_rules(spark):
    assert verdicts(spark, ["http://Shop.Example.COM/en/casino-poker?x=/de/", "https://www.example.com/en/1",
                            "https://a.www.example.com/en/1", "http://example.com/de/#top", "http://notexample.com/en/",
                            "http://example.com", "x://b.net/es/?q", "x://b.net/es"]) == [
        ("shop.example.com", "/en/casino-poker", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "/de/", "com/", "allow"), ("notexample.com", "/en/", "com/", "allow"),
        ("example.com", "", None, "allow"), ("b.net", "/es/", "net/es/", "block"), ("b.net", "/es", None, "allow")]


def test_terms(spark):
    got = verdicts(spark, ["http://x.org/porn", "http://x.org/PORN-1", "http://x.org/popcorn", "http://x.org/sexton-casinos",
                           "http://x.org/casino", "http://casino.x.org/casino", "http://x.org/casino_poker",
                           "http://x.org/pornography", "http://x.org/épornå"])
    assert [v for *_, v in got] == ["block", "block", "allow", "allow", "allow", "allow", "block", "allow", "allow"]


def test_odd_urls(spark):
    assert verdicts(spark, [None, "", "no scheme", "://", "http://?q=a/b", "http://É.ORG/x"]) == [
        ("", "", None, "allow")] * 5 + [("É.org", "/x", None, "allow")]
    assert verdicts(spark, []) == []
    assert verdicts(spark, ["http://b.com/a"], rules={"com/": "block", "b.com/": "allow"}) == [("b.com", "/a", "b.com/", "allow")]
    assert split_url("a://b#/c?d") == ("b", "")
