"""Archive revisits against a direct search for the latest earlier response."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from nightsky.llm import captures

SCHEMA = "record_id string, url string, captured_at timestamp, kind string, status int, headers map<string,string>, payload string, refers_to string"
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def record(name, url, minutes, kind, headers=None, status=200, payload=None):
    at = None if minutes is None else START + timedelta(minutes=minutes)
    return name, url, at, kind, status, headers, payload, "clash"


def test_latest_earlier_response_of_each_page(spark):
    pick = random.Random(5)
    # A third of all records belongs to one page.
    rows = [
        record(f"r{i:03}", f"http://a.example/{pick.choice((0, 0, 0, 1, 2, 3, 4, 5, 6))}", pick.randint(0, 400), pick.choice(("response", "revisit")), {}, pick.choice((200, 200, 404)), f"body {i}")
        for i in range(600)
    ]
    full = [r for r in rows if r[3] == "response" and r[4] == 200]
    expected = {
        r[0]: max(((f[2], f[0]) for f in full if f[1] == r[1] and f[2] < r[2]), default=(None, None))[1] for r in rows if r[3] == "revisit"
    }
    found = {r["record_id"]: r for r in captures.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r["refers_to"] for k, r in found.items()} == expected
    bodies = {r[0]: r[6] for r in rows}
    assert all(r["payload"] == bodies.get(r["refers_to"]) for r in found.values())


def test_validators_and_headers(spark):
    old = {"ETag": "1", "Last-Modified": "mon", "Content-Type": "text/html", "Date": "mon"}
    rows = [
        record("a", "http://Site.example:80/x/?b=2&a=1&utm_source=z#top", 0, "response", old, payload="body"),
        record("same", "https://site.example/x?a=1&b=2", 1, "revisit", {"etag": "1", "date": "tue", "Content-Type": "text/plain"}, 304),
        record("other tag", "http://site.example/x?a=1&b=2", 2, "revisit", {"etag": "2", "last-modified": "mon"}, 304),
        record("other date", "http://site.example/x?a=1&b=2", 2, "revisit", {"last-modified": "tue"}, 304),
        record("no headers", "http://site.example/x?a=1&b=2", 2, "revisit", None, 304),
        record("no time", "http://site.example/x?a=1&b=2", None, "revisit", {}, 304), record("no url", None, 3, "revisit", {}, 304),
    ]
    table = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    found = {r["record_id"]: r for r in captures.resolve_revisits(table).collect()}
    assert {k: r["outcome"] for k, r in found.items()} == {
        "same": "resolved", "other tag": "changed", "other date": "changed", "no headers": "resolved", "no time": "no_response", "no url": "no_response"
    }
    assert found["same"]["headers"] == {"etag": "1", "last-modified": "mon", "content-type": "text/html", "date": "tue"}
    assert (found["same"]["status"], found["same"]["payload"], found["other tag"]["payload"]) == (200, "body", None)
    assert captures.resolve_revisits(table.where(F.lit(False))).count() == 0
