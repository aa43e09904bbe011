"""URL verdicts against a direct comparison with every rule."""

from devpulse.llm.url_rules import RULES, default_rules, judge_urls

URLS = [
    None, "", "no scheme.org/", "http://example.org/es/1", "https://A.Example.ORG/en/12?x=://b.com/de/",
    "http://example.org", "http://example.org/", "http://notexample.org/es/", "http://x.com/de/a", "http://x.com/fr/#y",
    "http://x.com/DE/", "http://org/", "http://É.com/de/", "http://com?/de/", "http://example.org:80/es/",
    "//x", "a://b.org/p\nq", "http://x.com/de/a", "http://../de/",
]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), h + p, verdict)
        for h, p, verdict in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_equal_a_plain_reading(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id bigint, url string").selectExpr("*", "1 AS verdict")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, default_rules(spark)).collect()}
    assert got == {i: plain(url) for i, url in enumerate(URLS)}


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.com/de/")], "page_id bigint, url string")
    assert judge_urls(pages, default_rules(spark).limit(0)).first().verdict == "allow"
    assert judge_urls(pages.limit(0), default_rules(spark)).collect() == []


def test_long_hosts_and_equally_long_rules(spark):
    deep = "a." * 20_000
    urls = [f"http://{deep}example.org/es/", f"http://{deep}net/", "http://b.io/x/yz"]
    rules = spark.createDataFrame(
        [("example.org", "/es/", "block"), ("io", "/x/y", "block"), ("b.io", "/x", "allow")], "host string, path string, verdict string"
    )
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {0: ("example.org/es/", "block"), 1: (None, "allow"), 2: ("b.io/x", "allow")}


def test_no_python_runs(spark):
    pages = spark.createDataFrame([(1, "http://x.com/de/")], "page_id bigint, url string")
    plan = judge_urls(pages, default_rules(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
