"""Filtering of web captures by lists that change over time.

A list names hosts, each with the day it was added or removed.  Consecutive entries of a host become intervals in
which it was listed, and every capture is judged by the intervals that hold its fetch time.  A list of today thus
never decides about a page fetched last year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one host or domain are dealt out in.
SHARES = 16


def listed_intervals(entries: DataFrame) -> DataFrame:
    """``host``, ``category``, ``since`` and ``until`` of every stretch in which a list held a host.

    ``entries`` has ``host``, ``category``, ``listed`` (false for a removal) and ``at``.  ``until`` isn't part of the
    interval and null while the host is still listed.  Of entries at the same time a removal counts last; entries
    without a host or time are left out.
    """
    rows = entries.where(F.col("host").isNotNull() & F.col("at").isNotNull()).select(
        F.rtrim(F.lower(F.btrim("host")), F.lit(".")).alias("host"), F.coalesce("category", F.lit("")).alias("category"), F.coalesce("listed", F.lit(True)).alias("listed"), "at"
    )
    order = Window.partitionBy("host", "category").orderBy("at", F.desc("listed"))
    changes = rows.distinct().withColumn("was", F.lag("listed", 1, False).over(order)).where("listed != was")
    spans = changes.withColumn("until", F.lead("at").over(order)).where("listed")
    return spans.where("until IS NULL OR until > at").select("host", "category", F.col("at").alias("since"), "until")


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without the dot that may end it; empty if the URL has none."""
    return F.rtrim(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1), F.lit("."))


def host_and_parents(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def filtered_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture was on a list when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``.  Returns one row per row: these three, ``listed`` and
    ``categories``, the sorted categories in which the host or a domain above it was listed.  Captures without a
    host or a fetch time aren't listed.

    The domains above a host are looked up once for each host.  Many hosts share a domain, and many captures a host, so
    both are dealt out in ``SHARES`` and the few listed rows go to each.
    """
    rows = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("name"))
    shares = F.explode(F.array(*map(F.lit, range(SHARES)))).alias("share")
    share = lambda *of: F.pmod(F.hash(*of), F.lit(SHARES)).alias("share")
    names = rows.where("name != ''").select("name").distinct()
    domains = names.select("name", share("name"), F.explode(host_and_parents(F.col("name"))).alias("host"))
    spans = domains.join(listed_intervals(entries).select("*", shares), ["host", "share"]).drop("host", "share")
    asked = rows.where("name != '' AND fetched_at IS NOT NULL").select("name", "fetched_at").distinct().select("*", share("fetched_at"))
    then = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    active = asked.join(spans.select("*", shares), ["name", "share"]).where(then)
    found = active.groupBy("name", "fetched_at").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    none = F.array().cast("array<string>")
    return rows.join(found, ["name", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("categories").isNotNull().alias("listed"), F.coalesce("categories", none).alias("categories")
    )
