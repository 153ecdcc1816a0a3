"""Fills in web-archive records that only say "not modified since the last visit".

A crawler that revisits an unchanged page stores headers without a body.  Such a record is completed from the
latest earlier full response of the same page: an as-of join on the canonical URL.  The join runs on ids and
times alone, in blocks of time, so a page with very many captures is spread over tasks; bodies move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightsky.llm.columns import let
from nightsky.plans.workspace import checkpointed
from nightsky.llm.urls import host

BLOCK_SECONDS = 3600
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|ref)(=.*)?$"
#: Headers that a "not modified" answer may update on the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, default port, closing slash, fragment and tracking parameters; the rest sorted."""
    bare_host = F.regexp_replace(host(url), ":(80|443)$", "")
    page = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), "/+$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(bare_host, page, let(kept, lambda k: F.when(F.size(k) > 0, F.concat(F.lit("?"), F.array_join(k, "&"))).otherwise("")))


def latest_earlier_response(records: DataFrame) -> DataFrame:
    """``record_id`` of each revisit and ``refers_to``: the last full response of its URL before it, or null.

    Of several responses at that same moment the one with the largest id counts.
    """
    time = F.unix_micros("captured_at")
    rows = records.select("record_id", F.xxhash64(canonical_url(F.col("url"))).alias("page"), time.alias("at"), (F.col("kind") == "revisit").alias("open"))
    rows = rows.withColumn("block", F.floor(F.col("at") / (BLOCK_SECONDS * 1_000_000)))
    full = F.when(~F.col("open"), F.struct("at", "record_id"))
    blocks = rows.groupBy("page", "block").agg(F.max(full).alias("last"))
    earlier_blocks = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("page", "block", F.max("last").over(earlier_blocks).alias("before"))
    earlier = Window.partitionBy("page", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("here", F.max(full).over(earlier)).where("open").join(blocks, ["page", "block"])
    return rows.select("record_id", F.coalesce("here.record_id", "before.record_id").alias("refers_to"))


def _lower_keys(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(let(entries, lambda all_: F.filter(all_, lambda e, i: ~F.exists(F.slice(all_, F.lit(1), i), lambda o: o["key"] == e["key"]))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Each revisit with the response it stands for: ``refers_to``, ``outcome``, ``status``, ``headers``, ``payload``.

    ``records`` has ``record_id`` (repeated rows are the same record), ``url``, ``captured_at``, ``kind`` (``response`` or ``revisit``),
    ``status``, ``headers`` (a map) and ``payload``; only responses with status 200 are full ones.  An ETag,
    or without one a Last-Modified date, that both sides give must agree.  ``outcome`` is ``resolved``,
    ``changed`` when they don't, or ``no_response`` without an earlier one; the last two keep the revisit's
    own headers and have no payload.  Revisits without a URL or time find no response.  Header names are lower-cased.
    """
    usable = records.where("url is not null and captured_at is not null and (kind = 'revisit' or (kind = 'response' and status = 200))")
    found = checkpointed(latest_earlier_response(usable).where("refers_to is not null").dropDuplicates(["record_id"]))
    empty = F.create_map().cast("map<string,string>")
    revisits = records.where("kind = 'revisit'").select("record_id", "url", "captured_at", F.coalesce(_lower_keys(F.col("headers")), empty).alias("own"))
    # A revisit without a response looks for its own id, which spreads such rows over all tasks and finds nothing.
    rows = revisits.join(found, "record_id", "left").withColumn("_look_up", F.coalesce("refers_to", "record_id"))
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("_look_up"), "status", _lower_keys(F.col("headers")).alias("stored"), F.col("payload"))
    bodies = bodies.groupBy("_look_up").agg(*(F.first(c).alias(c) for c in ("status", "stored", "payload")))
    rows = rows.join(bodies, "_look_up", "left")
    old, new = (lambda key: F.col("stored")[key]), (lambda key: F.col("own")[key])
    by_tag, by_date = old("etag") == new("etag"), old("last-modified") == new("last-modified")
    same = F.coalesce(by_tag, by_date, F.lit(True))
    outcome = F.when(F.col("refers_to").isNull(), "no_response").when(same, "resolved").otherwise("changed")
    updates = F.map_filter("own", lambda key, _: key.isin(*PERMITTED_HEADERS))
    stored = F.map_filter(F.coalesce("stored", empty), lambda key, _: ~F.map_contains_key(updates, key))
    resolved = F.col("outcome") == "resolved"
    return rows.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome",
        F.when(resolved, F.col("status")).alias("status"),
        F.when(resolved, F.map_concat(stored, updates)).otherwise(F.col("own")).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )
