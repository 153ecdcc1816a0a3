"""URL parts, rules and host reputations."""

from __future__ import annotations

from nightsky.llm import urls

PAGES = "page_id long, url string"
OUTCOMES = "page_id long, bad int"
RULES = [urls.UrlRule("allow", "com"), urls.UrlRule("block", "example.com", "/en/"), urls.UrlRule("allow", "www.example.com", "/en/")]


def test_parts_and_longest_rule(spark):
    cases = {
        "http://WWW.Example.COM/en/a?b#c": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "https://shop.example.com/en/": ("shop.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com?q=/en/": ("example.com", "", None, "allow"),
        "x://a.com#f://b.net/": ("a.com", "", None, "allow"),
        "http://É.com\n/en\n": ("É.com\n", "/en\n", None, "allow"),
        "no url": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], PAGES)
    found = urls.judge_urls(pages, spark.createDataFrame([], OUTCOMES), RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [*cases.values()]


def test_hosts_borrow_from_their_domain_and_suffix(spark):
    rows = [(f"http://h{i % 4}.bad.org/{i}", 1) for i in range(200)] + [(f"http://h{i}.fine.org/{i}", 0) for i in range(200)]
    rows += [(f"http://site{i}.net/", int(i % 10 == 0)) for i in range(300)] + [("http://new.bad.org/", None), ("http://one.net/", 1), ("http://new.fine.org/", None)]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], PAGES)
    found = urls.host_reputations(pages, spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)], OUTCOMES))
    found = {r["host"]: r for r in found.collect()}
    assert found["h1.bad.org"]["verdict"] == "block" and found["new.bad.org"]["mean"] > 0.8
    assert found["new.fine.org"]["mean"] < 0.2 and found["h5.fine.org"]["verdict"] == "allow"
    # One bad page says little where most neighbours are fine.
    assert found["one.net"]["bad"] == found["one.net"]["pages"] == 1 and found["one.net"]["verdict"] == "allow"


def test_a_wholly_bad_host_is_blocked_where_most_pages_are_bad(spark):
    rows = [(f"http://h{i % 50}.org/{i}", int(i % 50 < 10 or i % 9 > 0)) for i in range(5000)]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], PAGES)
    found = urls.host_reputations(pages, spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)], OUTCOMES)).collect()
    assert {r["host"] for r in found if r["verdict"] == "block"} == {f"h{i}.org" for i in range(10)}


def test_names_under_a_shared_suffix_are_judged_apart(spark):
    rows = [(f"http://h{i}.bad.{s}/", 1) for s in ("com.cn", "pages.dev") for i in range(200)]
    rows += [(f"http://www.fine{i}.{s}/", 0) for s in ("com.cn", "pages.dev") for i in range(600)]
    pages = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], PAGES)
    outcomes = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)], OUTCOMES)
    found = urls.judge_urls(pages, outcomes, [], suffixes=["pages.dev"]).collect()
    assert all((r["verdict"] == "block") == (".bad." in r["host"]) for r in found)


def test_domain_and_suffix(spark):
    cases = {"a.b.co.in": ("b.co.in", "co.in"), "x.gov.uk:80": ("x.gov.uk", "gov.uk"), "a.b.de": ("b.de", "de"), "a.com.org": ("com.org", "org"), "a.telco.in": ("telco.in", "in"), "u.v.github.io": ("v.github.io", "github.io"), "": ("", "")}
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    assert {r[0]: (r[1], r[2]) for r in hosts.select("host", *urls._levels(hosts["host"], ["github.io"])).collect()} == cases


def test_repeated_rows_null_ids_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.b/"), (1, "http://a.b/"), (None, "http://a.b/")], PAGES)
    outcomes = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (1, None)], OUTCOMES)
    assert urls.judge_urls(pages, outcomes, RULES).count() == 3
    assert urls.judge_urls(pages.limit(0), outcomes, []).count() == 0
