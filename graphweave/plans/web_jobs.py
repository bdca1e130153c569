"""Jobs over the web link graph (``web_pages`` and ``web_links``).

Vertices are every crawled page plus every link end; edges are the link
rows with exact repeated rows counted once (distinct rows with the same ends
are parallel edges).  Stored weights and scores play no part in HITS.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..graph import Graph
from ..operators.degrees import in_out_degrees, ranked_top
from ..operators.ranking import hits
from ..sources.follow import edge_ends
from ..storage import job_dir, write_table
from .tables import table_path

log = logging.getLogger(__name__)


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "web_pages"))


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    """Link rows with exact repeats collapsed, as ``src, dst`` plus link columns."""
    links = spark.read.parquet(table_path(base, "web_links")).distinct()
    return links.withColumnRenamed("src_page", "src").withColumnRenamed("dst_page", "dst")


def web_vertex_ids(spark: SparkSession, base: str, edges: DataFrame) -> DataFrame:
    return (_pages(spark, base).select(F.col("page_id").alias("id"))
            .unionByName(edges.select(F.explode(F.array("src", "dst")).alias("id")))
            .distinct())


WEB_GRAPH_SQL = """
WITH l AS (SELECT DISTINCT * FROM web_links),
e AS (SELECT src_page AS src, dst_page AS dst FROM l),
v AS (SELECT page_id AS id FROM web_pages UNION SELECT src FROM e UNION SELECT dst FROM e)
"""


def web_graph_load(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Vertex table of the link graph with link counts; writes vertex and edge tables.

    Crawled pages keep ``url`` and ``http_status``; linked pages never crawled
    get nulls and ``crawled = false``.
    """
    edges = link_edges(spark, base)
    pages = _pages(spark, base).select(F.col("page_id").alias("id"), "url", "http_status",
                                       F.lit(True).alias("crawled"))
    uncrawled = (edge_ends(edges).join(pages.select("id"), "id", "left_anti")
                 .select("id", F.lit(None).cast("string").alias("url"),
                         F.lit(None).cast("int").alias("http_status"),
                         F.lit(False).alias("crawled")))
    d = in_out_degrees(edges)
    table = (pages.unionByName(uncrawled).join(d, "id", "left")
             .select(F.col("id").alias("page_id"), "url", "http_status", "crawled",
                     F.coalesce("in_degree", F.lit(0)).alias("in_links"),
                     F.coalesce("out_degree", F.lit(0)).alias("out_links")))
    if not write:
        return table
    out = job_dir(spark, "web_graph_load", {}, [table_path(base, "web_pages"),
                                                table_path(base, "web_links")])
    write_table(edges.withColumnRenamed("src", "src_page").withColumnRenamed("dst", "dst_page"),
                f"{out}/edges")
    return write_table(table, f"{out}/vertices")


WEB_GRAPH_LOAD_SQL = WEB_GRAPH_SQL + """,
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src)
SELECT v.id AS page_id, p.url, p.http_status, p.page_id IS NOT NULL AS crawled,
       CAST(coalesce(i.n, 0) AS BIGINT) AS in_links, CAST(coalesce(o.n, 0) AS BIGINT) AS out_links
FROM v LEFT JOIN web_pages p ON p.page_id = v.id LEFT JOIN i ON i.id = v.id
LEFT JOIN o ON o.id = v.id
"""


def hits_start_state(spark: SparkSession, base: str) -> DataFrame:
    """Pages touching any link start HITS at 1.0; others keep their stored scores."""
    links = spark.read.parquet(table_path(base, "web_links")).select(
        F.col("src_page").alias("src"), F.col("dst_page").alias("dst"))
    ends = edge_ends(links).withColumn("incident", F.lit(True))
    pages = _pages(spark, base).select(F.col("page_id").alias("id"), "hub", "authority")
    allv = pages.join(ends, "id", "full_outer")
    inc = F.coalesce(F.col("incident"), F.lit(False))
    return allv.select(F.col("id").alias("page_id"), inc.alias("incident"),
                       F.when(inc, F.lit(1.0)).otherwise(F.col("hub")).alias("hub"),
                       F.when(inc, F.lit(1.0)).otherwise(F.col("authority")).alias("authority"))


HITS_START_STATE_SQL = WEB_GRAPH_SQL + """,
ends AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT v.id AS page_id, ends.id IS NOT NULL AS incident,
       CASE WHEN ends.id IS NOT NULL THEN 1.0 ELSE p.hub END AS hub,
       CASE WHEN ends.id IS NOT NULL THEN 1.0 ELSE p.authority END AS authority
FROM v LEFT JOIN ends ON ends.id = v.id LEFT JOIN web_pages p ON p.page_id = v.id
"""


def _hits(spark: SparkSession, base: str, num_iter: int | None, tol: float | None,
          max_iter: int = 1000):
    edges = link_edges(spark, base).select("src", "dst").persist()
    ids = web_vertex_ids(spark, base, edges)
    job = "hits_until_stable" if tol is not None else "hits"
    scores, rounds = hits(ids, edges, num_iter=num_iter, tol=tol, max_iter=max_iter, job=job)
    edges.unpersist()
    return scores, rounds


def hits_scores(spark: SparkSession, base: str, num_iter: int = 20) -> DataFrame:
    """Hub and authority of every page after ``num_iter`` HITS rounds."""
    scores, _ = _hits(spark, base, num_iter, None)
    return scores.select(F.col("id").alias("page_id"), "hub", "authority")


def hits_until_stable(spark: SparkSession, base: str, tol: float = 1e-9,
                      max_iter: int = 1000) -> DataFrame:
    """HITS repeated until no score moves by more than ``tol``.

    The number of rounds run is logged as a warning, which is shown by default; the
    job raises if ``max_iter`` rounds pass without settling.
    """
    scores, rounds = _hits(spark, base, None, tol, max_iter)
    log.warning("HITS settled after %d rounds", rounds)
    return scores.select(F.col("id").alias("page_id"), "hub", "authority")


def hits_top_authorities(spark: SparkSession, base: str, n: int = 10,
                         num_iter: int = 20) -> DataFrame:
    """The ``n`` pages with the highest authority after ``num_iter`` rounds, with urls."""
    scores, _ = _hits(spark, base, num_iter, None)
    top = ranked_top(scores, "authority", "id", n)
    pages = _pages(spark, base).select(F.col("page_id").alias("id"), "url")
    return (top.join(pages, "id", "left")
            .select("position", F.col("id").alias("page_id"), "url", "authority"))


def hits_all_ones(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex of the link graph, isolated ones too, with hub and authority set to 1.0.

    The first step of HITS as a projection over all vertices; other columns
    of crawled pages are kept.
    """
    edges = link_edges(spark, base).select("src", "dst")
    ids = web_vertex_ids(spark, base, edges)
    pages = _pages(spark, base).select(F.col("page_id").alias("id"), "url")
    g = Graph(ids.join(pages, "id", "left"), edges)
    g = g.map_vertices(hub=F.lit(1.0), authority=F.lit(1.0))
    return g.vertices.select(F.col("id").alias("page_id"), "url", "hub", "authority")


HITS_ALL_ONES_SQL = WEB_GRAPH_SQL + """
SELECT v.id AS page_id, p.url, 1.0 AS hub, 1.0 AS authority
FROM v LEFT JOIN web_pages p ON p.page_id = v.id
"""


def site_of(url: str) -> Column:
    """The host part of an address in lower case; null if there is none."""
    site = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.when(site != "", site)


def web_site_report(spark: SparkSession, base: str) -> DataFrame:
    """The link graph seen by site: pages, internal links, and links to and from other sites.

    Pages are merged into their sites.  The edges between sites, with the number of
    links behind each, are written as a table of their own (``src, dst, edges``).
    """
    pages = _pages(spark, base).select(F.col("page_id").alias("id"), site_of("url").alias("site"))
    sites = Graph(pages, link_edges(spark, base)).contract("site")
    out = job_dir(spark, "web_site_report", {}, [table_path(base, "web_pages"),
                                                 table_path(base, "web_links")])
    links = write_table(sites.edges, f"{out}/site_edges")
    inside = F.col("src") == F.col("dst")

    def end(site: str, internal: Column, leaving: Column, coming: Column) -> Column:
        return F.struct(F.col(site).alias("id"), internal.alias("internal_links"),
                        leaving.alias("links_out"), coming.alias("links_in"),
                        (coming > 0).cast("long").alias("linking_sites"))

    n, none = F.col("edges"), F.lit(0).cast("long")
    ends = F.array(end("src", F.when(inside, n).otherwise(none), F.when(~inside, n).otherwise(none),
                       none),
                   end("dst", none, none, F.when(~inside, n).otherwise(none)))
    names = ["internal_links", "links_out", "links_in", "linking_sites"]
    counts = links.select(F.inline(ends)).groupBy("id").agg(*[F.sum(c).alias(c) for c in names])
    return sites.vertices.join(counts, "id", "left").select(
        F.col("id").alias("site"), F.col("size").alias("pages"),
        *[F.coalesce(c, none).alias(c) for c in names])


WEB_SITE_REPORT_SQL = r"""
WITH p AS (SELECT page_id, nullif(lower(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's')), '') AS site
           FROM web_pages),
l AS (SELECT s.site AS a, d.site AS b FROM (SELECT DISTINCT * FROM web_links) k
      JOIN p s ON s.page_id = k.src_page JOIN p d ON d.page_id = k.dst_page
      WHERE s.site IS NOT NULL AND d.site IS NOT NULL)
SELECT site, count(*) AS pages,
       (SELECT count(*) FROM l WHERE a = site AND b = site) AS internal_links,
       (SELECT count(*) FROM l WHERE a = site AND b <> site) AS links_out,
       (SELECT count(*) FROM l WHERE b = site AND a <> site) AS links_in,
       (SELECT count(DISTINCT a) FROM l WHERE b = site AND a <> site) AS linking_sites
FROM p WHERE site IS NOT NULL GROUP BY site
"""
