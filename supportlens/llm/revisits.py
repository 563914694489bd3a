"""Not-modified records of a web archive, resolved to the response they stand for.

A revisit record (status 304) says that a page hadn't changed. It is joined to
the latest earlier full response of the same canonical URL; validators tell
whether that is the version it means, and the headers that a 304 may update
replace those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.session import reliable_checkpoint

#: Headers that a not-modified answer updates in the stored response.
PERMITTED_HEADERS = (
    "age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary",
)


def canonical_url(url: Column) -> Column:
    """A key for pages that differ only in ways that don't name another page.

    Drops scheme, ``www.``, default port, fragment and a closing slash, lower-cases
    the host and sorts the query's parts. Null stays null.
    """
    parts = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)([^?#]*)(?:\?([^#]*))?.*$"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, parts, 3), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    """A header's value whatever the case of its name; null without it."""
    found = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.get(found, F.lit(0))["value"]


def _merged(stored: Column, update: Column) -> Column:
    """Headers of the response with those that the revisit may update; names in lower case."""
    entries = lambda m: F.coalesce(F.map_entries(m), F.array().cast("array<struct<key:string,value:string>>"))
    lower = lambda m: F.transform(entries(m), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    new = F.filter(lower(update), lambda e: e["key"].isin(*PERMITTED_HEADERS))
    every = F.concat(new, lower(stored))
    names = F.array_distinct(F.transform(every, lambda e: e["key"]))
    first = lambda name: F.get(F.filter(every, lambda e: e["key"] == name), F.lit(0))["value"]
    return F.map_from_arrays(names, F.transform(names, first))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record with the response that it stands for.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status`` and
    ``headers`` (a map of strings); bodies aren't read, ``response_id`` refers to
    the record that holds the body. A full response has status 200, a revisit 304;
    other records, and those without id, URL or time, are left out. ``resolution`` is

    - ``matched``: entity tags are equal (weakly), or, where one is missing, the
      last-modified dates are;
    - ``unchecked``: the two records have no validator in common;
    - ``changed``: the validators differ, so the version it means isn't archived;
      there is no ``response_id`` then, and ``headers`` are the revisit's own;
    - ``missing``: there is no earlier response.

    A response of the same instant isn't earlier; of several at one instant the
    largest id counts. Repeated revisits are resolved each by itself. A URL may have
    any number of records: they are cut into ranges of time, and each range
    passes its last response on.
    """
    headers = F.col("headers")
    rows = records.where("status in (200, 304) and record_id is not null and fetched_at is not null").select(
        "record_id", "fetched_at", (F.col("status") == 304).alias("revisit"), canonical_url(F.col("url")).alias("page"), headers
    )
    rows = rows.where("page is not null")
    ranged = rows.repartitionByRange("page", "fetched_at").withColumn("range", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    response = F.when(~F.col("revisit"), F.struct("record_id", "fetched_at", "headers"))
    # Revisits come first within an instant, so a response of the same instant isn't seen.
    in_range = Window.partitionBy("page", "range").orderBy("fetched_at", F.desc("revisit"), "record_id")
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("near", F.last(response, ignorenulls=True).over(before))
    by_instant = F.struct("fetched_at", "record_id")
    lasts = ranged.groupBy("page", "range").agg(F.max_by(response, F.when(~F.col("revisit"), by_instant)).alias("last"))
    earlier = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select("page", "range", F.last("last", ignorenulls=True).over(earlier).alias("far"))
    found = seen.where("revisit").join(lasts, ["page", "range"])
    etag = lambda h: F.regexp_replace(_header(h, "etag"), "^W/", "")
    tags = etag(headers) == etag(F.col("source.headers"))
    dates = _header(headers, "last-modified") == _header(F.col("source.headers"), "last-modified")
    resolution = (
        F.when(F.col("source").isNull(), "missing")
        .when(F.coalesce(tags, dates).isNull(), "unchecked")
        .when(F.coalesce(tags, dates), "matched")
        .otherwise("changed")
    )
    resolved = found.withColumn("source", F.coalesce("near", "far")).withColumn("resolution", resolution)
    usable = F.col("resolution").isin("matched", "unchecked")
    return resolved.select(
        "record_id",
        "page",
        "fetched_at",
        "resolution",
        F.when(usable, F.col("source.record_id")).alias("response_id"),
        F.when(usable, _merged(F.col("source.headers"), headers)).otherwise(headers).alias("headers"),
    )
