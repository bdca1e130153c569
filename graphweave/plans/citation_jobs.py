"""Jobs over the citation graph delivered as raw edge-list lines.

The lines table holds ``line_id, file_name, line_no, line``.  Parsing rules
are those of ``sources.edge_list``: comment and blank lines are skipped,
each good data line is one edge from the citing to the cited paper.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import degrees as deg
from ..operators.paths import chain_counts, longest_path_depth
from ..operators.ranking import pagerank_converged, pagerank_fixed
from ..operators.similar import most_similar
from ..sources.edge_list import (canonical, classify_lines, good_edges, load_edges,
                                 malformed_lines, read_graph)
from ..sources.follow import edge_ends
from ..storage import ScratchTables, job_dir, write_table
from .tables import table_path


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "edge_list_lines"))


def citation_edges(spark: SparkSession, base: str) -> DataFrame:
    """Edges of the well-formed lines; malformed lines are skipped."""
    return good_edges(_lines(spark, base).select("line"))


# SQL for the good edges of the lines table.
CITATION_EDGES_SQL = r"""
WITH t AS (SELECT line_id, file_name, line_no, trim(line, ' ' || chr(9) || chr(13)) AS tl
           FROM edge_list_lines),
d AS (SELECT *, regexp_split_to_array(tl, '\s+') AS fs FROM t
      WHERE tl <> '' AND NOT starts_with(tl, '#')),
c AS (SELECT line_id, file_name, line_no,
             len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+')
               AND regexp_full_match(fs[2], '[+-]?[0-9]+')
               AND try_cast(fs[1] AS BIGINT) IS NOT NULL
               AND try_cast(fs[2] AS BIGINT) IS NOT NULL AS ok,
             try_cast(fs[1] AS BIGINT) AS a, try_cast(fs[2] AS BIGINT) AS b FROM d),
g AS (SELECT line_id, a AS src, b AS dst FROM c WHERE ok)
"""


def edge_list_load(spark: SparkSession, base: str) -> DataFrame:
    """All data lines as edges ``src, dst, attr``; fails naming any malformed line."""
    return load_edges(_lines(spark, base).select("file_name", "line_no", "line"))


def edge_list_quarantine(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Every data line with its status; good lines become an edge table and bad
    lines, with file and line number, a quarantine table."""
    lines = _lines(spark, base).select("line_id", "file_name", "line_no", "line")
    classified = classify_lines(lines).select("line_id", "file_name", "line_no", "src", "dst",
                                              "status", "line")
    if write:
        out = job_dir(spark, "edge_list_quarantine", {}, [table_path(base, "edge_list_lines")])
        classified = write_table(classified, f"{out}/classified")
        write_table(classified.filter(F.col("status") == "ok")
                    .select("line_id", "src", "dst", F.lit(1).alias("attr")), f"{out}/edges")
        write_table(classified.filter(F.col("status") == "malformed")
                    .select("line_id", "file_name", "line_no", "line"), f"{out}/quarantine")
    return classified.drop("line")


EDGE_LIST_QUARANTINE_SQL = CITATION_EDGES_SQL + """
SELECT line_id, file_name, line_no, CASE WHEN ok THEN a END AS src, CASE WHEN ok THEN b END AS dst,
       CASE WHEN ok THEN 'ok' ELSE 'malformed' END AS status FROM c
"""


def edge_list_canonical(spark: SparkSession, base: str) -> DataFrame:
    """Good edges with ends ordered ``src <= dst``, for undirected use."""
    return canonical(citation_edges(spark, base))


EDGE_LIST_CANONICAL_SQL = CITATION_EDGES_SQL + """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, 1 AS attr FROM g
"""


def citation_graph_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every paper in a folder of citation files, with the citations it makes and receives.

    Writes the graph's edge and vertex tables, and the malformed lines with
    their file and line number as a quarantine table.
    """
    out = job_dir(spark, "citation_graph_from_files", {}, [folder])
    edges = write_table(read_graph(spark, folder).edges, f"{out}/edges")
    write_table(malformed_lines(spark, folder), f"{out}/quarantine")
    return write_table(deg.in_out_degrees(edges).select(
        F.col("id").alias("paper_id"), F.lit(1).alias("attr"),
        F.col("out_degree").alias("cites"), F.col("in_degree").alias("cited_by")),
        f"{out}/vertices")


def citation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Citations received by each cited paper."""
    d = deg.in_degrees(citation_edges(spark, base))
    return d.select(F.col("id").alias("paper_id"), F.col("in_degree").alias("citations"))


CITATION_COUNTS_SQL = CITATION_EDGES_SQL + """
SELECT dst AS paper_id, CAST(count(*) AS BIGINT) AS citations FROM g GROUP BY dst
"""


def citation_depth_and_rank(spark: SparkSession, base: str, num_iter: int = 100,
                            reset_prob: float = 0.01) -> DataFrame:
    """Per paper: the longest citation chain ending at it, and fixed-round PageRank.

    The two iterations are independent, so they run at the same time from two
    driver threads and Spark interleaves their jobs.  Fails if the citation
    graph has a cycle (the depths never settle).
    """
    e = citation_edges(spark, base).persist()
    ids = edge_ends(e)
    with ThreadPoolExecutor(max_workers=2) as pool:
        depth_job = pool.submit(longest_path_depth, ids, e, job="citation_depth")
        rank_job = pool.submit(pagerank_fixed, ids, e, num_iter, reset_prob,
                               job="citation_pagerank")
        depth, _ = depth_job.result()
        rank = rank_job.result()
    e.unpersist()
    return depth.join(rank, "id").select(F.col("id").alias("paper_id"), "depth", "rank")


def depth_round_changes(spark: SparkSession, base: str) -> DataFrame:
    """Total change of the depth propagation in each round, down to the first zero."""
    e = citation_edges(spark, base)
    _, changes = longest_path_depth(edge_ends(e), e, job="citation_depth")
    return changes.select("round", "total_change")


def citation_rank_report(spark: SparkSession, base: str, tol: float = 0.001,
                         reset_prob: float = 0.15) -> DataFrame:
    """Most-cited paper and top converged-PageRank paper; ties to the smallest id."""
    e = citation_edges(spark, base)
    ids = edge_ends(e)
    top_cited = deg.top_by(deg.in_degrees(e), "in_degree", "id", 1)
    ranks, _ = pagerank_converged(ids, e, tol, reset_prob, job="citation_pagerank_converged")
    top_rank = deg.top_by(ranks, "rank", "id", 1)
    return spark.range(1).select(
        top_cited.select("id").scalar().alias("top_cited_id"),
        top_cited.select("in_degree").scalar().alias("top_cited_in_degree"),
        top_rank.select("id").scalar().alias("top_rank_id"),
        top_rank.select("rank").scalar().alias("top_rank"))


def related_papers(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """For every cited paper, the ``n`` papers most alike to it by who cites them together."""
    return most_similar(citation_edges(spark, base), n).select(
        F.col("id").alias("paper_id"), "position", F.col("similar").alias("related_id"),
        "shared", "similarity")


RELATED_PAPERS_SQL = CITATION_EDGES_SQL + """,
p AS (SELECT DISTINCT src, dst FROM g WHERE src <> dst),
n AS (SELECT dst, count(*) AS n FROM p GROUP BY dst),
s AS (SELECT x.dst AS a, y.dst AS b, count(*) AS shared FROM p x JOIN p y ON x.src = y.src
      WHERE x.dst <> y.dst GROUP BY x.dst, y.dst),
r AS (SELECT a, b, shared, shared / (na.n + nb.n - shared) AS similarity
      FROM s JOIN n na ON na.dst = a JOIN n nb ON nb.dst = b)
SELECT a AS paper_id, CAST(row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS INT)
       AS position, b AS related_id, shared, similarity
FROM r QUALIFY position <= 10
"""


def citation_main_paths(spark: SparkSession, base: str) -> DataFrame:
    """For every citation, how many complete citation chains run through it, and their share.

    A complete chain leads from a paper that nobody cites to one that cites nobody.  Fails
    if citations form a cycle, or if there are more chains than a double can hold.
    """
    edges = ScratchTables(spark, "main_paths").save(
        citation_edges(spark, base).select("src", "dst").distinct())
    ids = edge_ends(edges)
    turned = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    with ThreadPoolExecutor(max_workers=2) as pool:
        above = pool.submit(chain_counts, ids, edges, "citation_chains_to")
        below = pool.submit(chain_counts, ids, turned, "citation_chains_from")
        to, onward = above.result(), below.result()
    citing = edges.select(F.col("src").alias("id")).distinct()
    total = to.join(citing, "id", "left_anti").agg(F.sum("chains")).first()[0]
    if total == float("inf"):
        raise OverflowError("more citation chains than a double can hold")
    return (edges.join(to.select(F.col("id").alias("src"), F.col("chains").alias("before")), "src")
            .join(onward.select(F.col("id").alias("dst"), F.col("chains").alias("after")), "dst")
            .select(F.col("src").alias("citing_id"), F.col("dst").alias("cited_id"),
                    (F.col("before") * F.col("after")).alias("chains"))
            .withColumn("share", F.col("chains") / F.lit(total)))
