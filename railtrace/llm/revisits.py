"""Resolve the "not modified" revisits of a web archive to the responses they stand for.

A crawler that revisits an unchanged page stores no body, only the fact. Each
such revisit is joined as of its time, by canonical address, to the latest
earlier full response. The validators of both must agree, and the headers that a
"not modified" answer may update are merged over the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtrace.session import storage_root

#: Stored headers that a "not modified" answer replaces, in lower case.
UPDATED_HEADERS = ["age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]

#: Query parameters that always mark where a visitor came from, never which page is meant.
TRACKING = "utm_[a-z]+|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page.

    The scheme, a default port, the fragment, tracking parameters and a trailing
    slash go, the host is lower-cased, and parameters are sorted. Null stays null.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(plain, "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, "^[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.filter(
        F.split(F.regexp_extract(rest, "\\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")
    )
    query = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(asked), "&"))).otherwise("")
    return F.concat(host, path, query)


def _validators(mine: Column, stored: Column) -> Column:
    """``matched``, ``differ`` or ``none``: entity tags decide (weakly), else the modification time."""
    tag, stored_tag = (F.regexp_replace(h["etag"], "^W/", "") for h in (mine, stored))
    time, stored_time = (h["last-modified"] for h in (mine, stored))
    return (
        F.when(tag.isNotNull() & stored_tag.isNotNull(), F.when(tag == stored_tag, "matched").otherwise("differ"))
        .when(time.isNotNull() & stored_time.isNotNull(), F.when(time == stored_time, "matched").otherwise("differ"))
        .otherwise("none")
    )


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ in case only, the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    lowered = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(lowered, lambda e: e["key"])
    return F.map_from_entries(F.filter(lowered, lambda e, i: F.array_position(names, e["key"]) == i + 1))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit in ``captures``.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``) and ``headers`` (a string map); other columns
    and kinds are ignored. Returned are ``record_id``, ``page`` (the canonical
    address), ``captured_at``, ``outcome``, and for resolved revisits
    ``refers_to``, ``refers_to_date`` and the merged ``headers``. The outcome is
    ``resolved``, ``validators_differ``, ``no_validators`` or
    ``no_earlier_response``; the last also stands for a null address or time.
    A response at the very same time counts as earlier; of several the one with
    the largest record id is taken.

    Captures are sorted by page and time over range partitions, so a page with a
    third of all captures spans many tasks. Each task carries its last response
    along; a page's first revisits in a task take it from the tasks before.
    """
    storage_root(captures.sparkSession)
    is_response = F.col("kind") == "response"
    rows = captures.where(F.col("kind").isin("response", "revisit")).select(
        F.col("record_id"),
        canonical_url(F.col("url")).alias("page"),
        F.col("captured_at"),
        F.when(is_response, 0).otherwise(1).alias("order"),
        _lower_keys(F.col("headers")).alias("own"),
    )
    placed = (
        rows.where("page IS NOT NULL AND captured_at IS NOT NULL")
        .repartitionByRange("page", "captured_at", "order", "record_id")
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    response = F.when(
        F.col("order") == 0,
        F.struct("captured_at", "record_id", F.col("own").alias("headers")),
    )
    so_far = (
        Window.partitionBy("page", "task")
        .orderBy("captured_at", "order", "record_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = placed.withColumn("here", F.last(response, ignorenulls=True).over(so_far)).where("order = 1")
    by_task = placed.groupBy("page", "task").agg(
        F.max_by(response, F.when(F.col("order") == 0, F.struct("captured_at", "record_id"))).alias("last")
    )
    before = Window.partitionBy("page").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = by_task.select("page", "task", F.last("last", ignorenulls=True).over(before).alias("carried"))
    carried = carried.where("carried IS NOT NULL")
    joined = latest.join(carried, ["page", "task"], "left").withColumn("found", F.coalesce("here", "carried"))
    verdict = _validators(F.col("own"), F.col("found.headers"))
    outcome = (
        F.when(F.col("found").isNull(), "no_earlier_response")
        .when(verdict == "matched", "resolved")
        .when(verdict == "differ", "validators_differ")
        .otherwise("no_validators")
    )
    updates = F.map_filter("own", lambda name, _: name.isin(UPDATED_HEADERS))
    kept = F.map_filter("found.headers", lambda name, _: ~F.array_contains(F.map_keys(updates), name))
    resolved = F.col("outcome") == "resolved"
    done = joined.withColumn("outcome", outcome).select(
        "record_id",
        "page",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("found.record_id")).alias("refers_to"),
        F.when(resolved, F.col("found.captured_at")).alias("refers_to_date"),
        F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
    )
    lost = rows.where("order = 1 AND (page IS NULL OR captured_at IS NULL)").select(
        "record_id", "page", "captured_at", F.lit("no_earlier_response").alias("outcome")
    )
    return done.unionByName(lost, allowMissingColumns=True)
