"""URL filters whose lists change over time.

A list is kept as dated entries: on some day a host, domain or address was
added, on another it was taken off.  Each entry's history becomes intervals in
which it was active, and a capture is judged by the entries that were active
when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import inside, save_table, sealed


def without_scheme(url: Column) -> Column:
    """Host and path in one string: lower-case host, no scheme, user, port, query or fragment."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://", ""),
                            r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|\.?(:\d*)?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/]*(/.*)$", 1), "/+$", "")
    return F.concat(F.lower(host), path)


def listed_keys(url: Column) -> Column:
    """Everything a list may name a capture by: its address, its host and all parent domains."""
    address = without_scheme(url)
    labels = F.split(F.substring_index(address, "/", 1), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.array_append(domains, address))


def active_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` from dated additions and removals.

    ``entries`` has ``list``, ``entry``, ``listed`` (true when added) and ``at``.
    An entry stays active until its next removal, or for good (``until`` null).
    If several changes carry the same date, the addition wins.  Rows with a null
    entry, date or direction are left out.
    """
    changes = (entries.select("list", without_scheme(F.col("entry")).alias("entry"), "listed", "at")
               .dropna(subset=["entry", "listed", "at"])
               .groupBy("list", "entry", "at").agg(F.max("listed").alias("listed")))
    history = Window.partitionBy("list", "entry").orderBy("at")
    return (changes.withColumn("was", F.lag("listed", 1, False).over(history))
            .filter(F.col("listed") != F.col("was"))
            .withColumn("until", F.lead("at").over(history))
            .filter("listed").select("list", "entry", F.col("at").alias("since"), "until"))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                    fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists`` (names of the lists that hold them) and ``blocked``.

    Columns of these names are replaced.  A capture without an address or fetch
    time is on no list.
    """
    active = save_table(active_intervals(entries))
    hits = (captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at")).distinct()
            .withColumn("entry", F.explode(listed_keys(F.col("_url"))))
            .join(active, "entry")
            .filter((F.col("since") <= F.col("_at"))
                    & (F.col("until").isNull() | (F.col("_at") < F.col("until"))))
            .groupBy("_url", "_at").agg(F.array_sort(F.collect_set("list")).alias("_lists")))
    joined = sealed(captures).join(hits, (F.col(inside(url)) == F.col("_url"))
                                   & (F.col(inside(fetched_at)) == F.col("_at")), "left")
    lists = F.coalesce(F.col("_lists"), F.array().cast("array<string>"))
    kept = [F.col(inside(c)).alias(c) for c in captures.columns if c not in ("lists", "blocked")]
    return joined.select(*kept, lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
