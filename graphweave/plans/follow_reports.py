"""Reports over the social follow graph (``members`` and ``follows``).

Each job takes the session and the folder holding the tables and returns a
lazy DataFrame.  Jobs whose result is a maintained table also write it under
the session's work folder and return it read back from storage.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import contains_text, sentence
from ..graph import Graph
from ..operators import degrees as deg
from ..operators.neighbors import neighbour_range, older_followers as older_followers_op
from ..operators.neighbors import with_truncated_mean
from ..sources.follow import (FollowGraph, clean_edges, current_members, edge_ends,
                              load_follow_graph, quarantined_edges, read_follows, read_members)
from ..storage import job_dir, path_exists, write_table
from .tables import table_path


def stored_members(spark: SparkSession, path: str) -> DataFrame:
    """The current members as a table of their own, written once per state of ``path``.

    A join to a stored table is one that adaptive execution can split at an account
    with very many followers.
    """
    members = current_members(read_members(spark, path))
    stored = f"{job_dir(spark, 'current_members', {}, [path])}/members"
    if path_exists(spark, f"{stored}/_SUCCESS"):
        return spark.read.schema(members.schema).parquet(stored)
    return write_table(members, stored)


def follow_graph(spark: SparkSession, base: str, edge_columns: list[str] | None = None
                 ) -> FollowGraph:
    """The follow graph; its current members are stored when a report first reads them."""
    path = table_path(base, "members")
    return load_follow_graph(spark, path, table_path(base, "follows"), edge_columns,
                             lambda: stored_members(spark, path))


def _edges(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    return clean_edges(read_follows(spark, table_path(base, "follows")), cols)


# Shared SQL: the current member row and the clean edge set.
CURRENT_MEMBERS_SQL = """
cur AS (
  SELECT member_id, name, title, age, kind, price, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC,
      title ASC NULLS FIRST, age ASC NULLS FIRST, name ASC NULLS FIRST,
      price ASC NULLS FIRST) AS rn
    FROM members) WHERE rn = 1),
e AS (
  SELECT edge_id, any_value(src) AS src, any_value(dst) AS dst, any_value(rel) AS rel,
         any_value(weight) AS weight, any_value(created_at) AS created_at
  FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY edge_id),
v AS (
  SELECT member_id AS id FROM members UNION SELECT src FROM e UNION SELECT dst FROM e)
"""


# ------------------------------------------------------------------ older followers
def older_follower_report(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Per member: followers strictly older than them, and those followers' mean age.

    The mean is truncated toward zero.  Ids absent from ``members`` have no
    age and never count.  The report is written as a table and returned
    read back.
    """
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    g = fg.member_graph(["age", "name"])
    counts = older_followers_op(g)
    report = (with_truncated_mean(counts)
              .join(fg.members.select("id", "name"), "id", "left")
              .select(F.col("id").alias("member_id"), "name", "num", "avg_age"))
    if not write:
        return report
    out = job_dir(spark, "older_follower_report", {}, [table_path(base, "members"),
                                                       table_path(base, "follows")])
    return write_table(report, f"{out}/report")


OLDER_FOLLOWER_REPORT_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
agg AS (
  SELECT e.dst AS member_id, count(*) AS num, sum(s.age) AS age_sum
  FROM e JOIN cur s ON s.member_id = e.src JOIN cur d ON d.member_id = e.dst
  WHERE s.age > d.age GROUP BY e.dst)
SELECT agg.member_id, cur.name, CAST(agg.num AS BIGINT) AS num,
       CAST(agg.age_sum // agg.num AS BIGINT) AS avg_age
FROM agg JOIN cur ON cur.member_id = agg.member_id
"""


def older_followers(spark: SparkSession, base: str) -> DataFrame:
    """Per member: count and age sum of in-edges from strictly older followers."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    return (older_followers_op(fg.member_graph(["age"]))
            .select(F.col("id").alias("member_id"), "num", "age_sum"))


OLDER_FOLLOWERS_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT e.dst AS member_id, CAST(count(*) AS BIGINT) AS num, CAST(sum(s.age) AS BIGINT) AS age_sum
FROM e JOIN cur s ON s.member_id = e.src JOIN cur d ON d.member_id = e.dst
WHERE s.age > d.age GROUP BY e.dst
"""


def older_followers_left_join(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with its name and, where it has any, its older-follower count."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    counts = older_followers_op(fg.member_graph(["age"])).select("id", "num")
    named = fg.vertex_ids.join(fg.members.select("id", "name"), "id", "left")
    return (named.join(counts, "id", "left")
            .select(F.col("id").alias("vertex_id"), "name", "num"))


OLDER_FOLLOWERS_LEFT_JOIN_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
agg AS (
  SELECT e.dst AS id, count(*) AS num
  FROM e JOIN cur s ON s.member_id = e.src JOIN cur d ON d.member_id = e.dst
  WHERE s.age > d.age GROUP BY e.dst)
SELECT v.id AS vertex_id, cur.name, CAST(agg.num AS BIGINT) AS num
FROM v LEFT JOIN cur ON cur.member_id = v.id LEFT JOIN agg ON agg.id = v.id
"""


def neighbour_age_range(spark: SparkSession, base: str) -> DataFrame:
    """Per vertex, youngest and oldest neighbour age, messages sent both ways."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    r = neighbour_range(fg.member_graph(["age"]), "age")
    return r.select(F.col("id").alias("vertex_id"), "min_age", "max_age", "messages")


NEIGHBOUR_AGE_RANGE_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
m AS (
  SELECT e.dst AS id, s.age AS age FROM e JOIN cur s ON s.member_id = e.src WHERE s.age IS NOT NULL
  UNION ALL
  SELECT e.src AS id, d.age FROM e JOIN cur d ON d.member_id = e.dst WHERE d.age IS NOT NULL)
SELECT id AS vertex_id, min(age) AS min_age, max(age) AS max_age,
       CAST(count(*) AS BIGINT) AS messages
FROM m GROUP BY id
"""


# ------------------------------------------------------------------ loading
def member_vertex_load(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Vertex table: current row per member, plus default rows for unknown edge ends.

    Member rows carry their attributes as stored and ``known = true``; edge
    ends missing from ``members`` get null attributes and ``known = false``.
    Ids are checked to be non-null, and unique by construction.
    """
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    attrs = ["name", "title", "age", "kind", "price"]
    known = fg.members.select("id", *attrs, F.lit(True).alias("known"))
    g = Graph.build(known, fg.edges, defaults={"known": False}, keep="first_row")
    table = g.vertices.withColumnRenamed("id", "vertex_id")
    if not write:
        return table
    out = job_dir(spark, "member_vertex_load", {}, [table_path(base, "members"),
                                                    table_path(base, "follows")])
    return write_table(table, f"{out}/vertices")


MEMBER_VERTEX_LOAD_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT member_id AS vertex_id, name, title, age, kind, price, true AS known FROM cur
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, false FROM v WHERE id NOT IN (SELECT member_id FROM cur)
"""


def follow_edge_load(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Clean edge table: one row per edge id with both ends; bad rows quarantined.

    Rows with a null end go to a quarantine table with the reason; repeated
    deliveries collapse to one row.  Returns the edge table read back.
    """
    follows = read_follows(spark, table_path(base, "follows"))
    edges = clean_edges(follows)
    if not write:
        return edges
    out = job_dir(spark, "follow_edge_load", {}, [table_path(base, "follows")])
    write_table(quarantined_edges(follows), f"{out}/quarantine")
    return write_table(edges, f"{out}/edges")


FOLLOW_EDGE_LOAD_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT edge_id, src, dst, rel, weight, created_at FROM e
"""


# ------------------------------------------------------------------ filters and views
def edge_filter(spark: SparkSession, base: str) -> DataFrame:
    """Edges whose label contains a lower-case ``a``, case-sensitively, untrimmed."""
    e = _edges(spark, base, ["edge_id", "src", "dst", "rel"])
    return e.filter(contains_text("rel", "a"))


EDGE_FILTER_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT edge_id, src, dst, rel FROM e WHERE contains(rel, 'a')
"""


def vertex_filter(spark: SparkSession, base: str) -> DataFrame:
    """Members whose current title is exactly ``intern``."""
    m = current_members(spark.read.parquet(table_path(base, "members")))
    return (m.filter(F.col("title") == F.lit("intern"))
            .select(F.col("id").alias("member_id"), "name", "age"))


VERTEX_FILTER_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT member_id, name, age FROM cur WHERE title = 'intern'
"""


def _intern_subgraph(spark: SparkSession, base: str):
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    g = fg.member_graph(["title"])
    return g.subgraph(vertex_pred=F.col("title") == F.lit("intern"))


def intern_subgraph(spark: SparkSession, base: str) -> DataFrame:
    """Intern vertices (isolated ones too) and the edges with both ends interns."""
    sub = _intern_subgraph(spark, base)
    v = sub.vertices.select(F.lit("vertex").alias("element"), "id",
                            F.lit(None).cast("long").alias("src"),
                            F.lit(None).cast("long").alias("dst"))
    e = sub.edges.select(F.lit("edge").alias("element"), F.col("edge_id").alias("id"),
                         "src", "dst")
    return v.unionByName(e)


INTERN_SUBGRAPH_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
i AS (SELECT member_id FROM cur WHERE title = 'intern')
SELECT 'vertex' AS element, member_id AS id, CAST(NULL AS BIGINT) AS src,
       CAST(NULL AS BIGINT) AS dst FROM i
UNION ALL
SELECT 'edge', edge_id, src, dst FROM e
WHERE src IN (SELECT member_id FROM i) AND dst IN (SELECT member_id FROM i)
"""


def intern_subgraph_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Total degree of each intern inside the intern subgraph, zero when isolated."""
    sub = _intern_subgraph(spark, base)
    d = sub.vertices.select("id").join(deg.degrees(sub.edges), "id", "left")
    return d.select(F.col("id").alias("member_id"),
                    F.coalesce("degree", F.lit(0)).cast("long").alias("degree"))


INTERN_SUBGRAPH_DEGREES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
i AS (SELECT member_id FROM cur WHERE title = 'intern'),
k AS (SELECT * FROM e WHERE src IN (SELECT member_id FROM i) AND dst IN (SELECT member_id FROM i)),
ends AS (SELECT src AS id FROM k UNION ALL SELECT dst FROM k)
SELECT i.member_id, CAST(count(ends.id) AS BIGINT) AS degree
FROM i LEFT JOIN ends ON ends.id = i.member_id GROUP BY i.member_id
"""


def graph_tour_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row: vertices, edges, edges labelled with an ``a``, interns, intern edges."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst", "rel"])
    interns = fg.members.filter(F.col("title") == F.lit("intern")).select("id")
    ie = (fg.edges.join(interns.withColumnRenamed("id", "src"), "src", "left_semi")
          .join(interns.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    edge_stats = fg.edges.agg(F.count(F.lit(1)).alias("n_edges"),
                              F.count_if(contains_text("rel", "a")).alias("edges_with_a"))
    return spark.range(1).select(
        fg.vertex_ids.agg(F.count(F.lit(1))).scalar().alias("n_vertices"),
        edge_stats.select("n_edges").scalar().alias("n_edges"),
        edge_stats.select("edges_with_a").scalar().alias("edges_with_a"),
        interns.agg(F.count(F.lit(1))).scalar().alias("interns"),
        ie.agg(F.count(F.lit(1))).scalar().alias("intern_edges"))


GRAPH_TOUR_SUMMARY_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
i AS (SELECT member_id FROM cur WHERE title = 'intern')
SELECT (SELECT CAST(count(*) AS BIGINT) FROM v) AS n_vertices,
       (SELECT CAST(count(*) AS BIGINT) FROM e) AS n_edges,
       (SELECT CAST(count(*) AS BIGINT) FROM e WHERE contains(rel, 'a')) AS edges_with_a,
       (SELECT CAST(count(*) AS BIGINT) FROM i) AS interns,
       (SELECT CAST(count(*) AS BIGINT) FROM e WHERE src IN (SELECT member_id FROM i)
          AND dst IN (SELECT member_id FROM i)) AS intern_edges
"""


def follow_triplets(spark: SparkSession, base: str) -> DataFrame:
    """Every edge with both ends' name, title and age side by side."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst", "rel", "weight"])
    t = fg.member_graph(["name", "title", "age"]).triplets()
    return t.select("edge_id", "src", "dst", "rel", "weight", "src_name", "src_title",
                    "src_age", "dst_name", "dst_title", "dst_age")


FOLLOW_TRIPLETS_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT e.edge_id, e.src, e.dst, e.rel, e.weight, s.name AS src_name, s.title AS src_title,
       s.age AS src_age, d.name AS dst_name, d.title AS dst_title, d.age AS dst_age
FROM e LEFT JOIN cur s ON s.member_id = e.src LEFT JOIN cur d ON d.member_id = e.dst
"""


def triplet_sentences(spark: SparkSession, base: str) -> DataFrame:
    """``'<source name> is the <label> of <target name>'`` for every edge."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst", "rel"])
    t = fg.member_graph(["name"]).triplets()
    return t.select("edge_id", sentence("src_name", "rel", "dst_name").alias("sentence"))


TRIPLET_SENTENCES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT e.edge_id, coalesce(s.name, 'null') || ' is the ' || coalesce(e.rel, 'null') || ' of '
       || coalesce(d.name, 'null') AS sentence
FROM e LEFT JOIN cur s ON s.member_id = e.src LEFT JOIN cur d ON d.member_id = e.dst
"""


def reversed_triplet_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Triplet sentences of the reversed graph: each edge read from target to source."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst", "rel"])
    t = fg.member_graph(["name"]).reverse().triplets()
    return t.select("edge_id", sentence("src_name", "rel", "dst_name").alias("sentence"))


REVERSED_TRIPLET_SENTENCES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT e.edge_id, coalesce(d.name, 'null') || ' is the ' || coalesce(e.rel, 'null') || ' of '
       || coalesce(s.name, 'null') AS sentence
FROM e LEFT JOIN cur s ON s.member_id = e.src LEFT JOIN cur d ON d.member_id = e.dst
"""


def first_follows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` edges with the smallest edge id."""
    e = _edges(spark, base, ["edge_id", "src", "dst", "rel", "weight"])
    return e.orderBy("edge_id").limit(n)


FIRST_FOLLOWS_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT edge_id, src, dst, rel, weight FROM e ORDER BY edge_id LIMIT 10
"""


# ------------------------------------------------------------------ degrees
def degrees(spark: SparkSession, base: str) -> DataFrame:
    """Total degree of every vertex touching an edge; a self-loop adds 2."""
    d = deg.degrees(_edges(spark, base, ["edge_id", "src", "dst"]))
    return d.select(F.col("id").alias("vertex_id"), "degree")


DEGREES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT id AS vertex_id, CAST(count(*) AS BIGINT) AS degree
FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id
"""


def in_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Edges arriving at each vertex that has any."""
    d = deg.in_degrees(_edges(spark, base, ["edge_id", "src", "dst"]))
    return d.select(F.col("id").alias("vertex_id"), "in_degree")


IN_DEGREES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT dst AS vertex_id, CAST(count(*) AS BIGINT) AS in_degree FROM e GROUP BY dst
"""


def out_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Edges leaving each vertex that has any."""
    d = deg.out_degrees(_edges(spark, base, ["edge_id", "src", "dst"]))
    return d.select(F.col("id").alias("vertex_id"), "out_degree")


OUT_DEGREES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT src AS vertex_id, CAST(count(*) AS BIGINT) AS out_degree FROM e GROUP BY src
"""


def max_in_degree(spark: SparkSession, base: str) -> DataFrame:
    """The vertex with the most incoming edges; ties go to the smallest id."""
    d = deg.in_degrees(_edges(spark, base, ["edge_id", "src", "dst"]))
    return deg.top_by(d, "in_degree", "id", 1).select(F.col("id").alias("vertex_id"),
                                                      "in_degree")


MAX_IN_DEGREE_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT dst AS vertex_id, CAST(count(*) AS BIGINT) AS in_degree FROM e GROUP BY dst
ORDER BY in_degree DESC, vertex_id LIMIT 1
"""


def member_degree_profile(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex with in- and out-degree (zeros filled) and its role."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    p = deg.degree_profile(fg.vertex_ids, fg.edges)
    return p.select(F.col("id").alias("vertex_id"), "in_degree", "out_degree", "role")


MEMBER_DEGREE_PROFILE_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst),
o AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
p AS (SELECT v.id, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree,
             CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree
      FROM v LEFT JOIN i ON i.id = v.id LEFT JOIN o ON o.id = v.id)
SELECT id AS vertex_id, in_degree, out_degree,
       CASE WHEN in_degree = 0 AND out_degree = 0 THEN 'isolated'
            WHEN out_degree = 0 THEN 'sink' WHEN in_degree = 0 THEN 'source'
            ELSE 'inner' END AS role
FROM p
"""


def degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many vertices have each total degree, isolated vertices at 0."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    return deg.degree_histogram(fg.vertex_ids, fg.edges)


DEGREE_HISTOGRAM_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
d AS (SELECT id, count(*) AS n FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e)
      GROUP BY id)
SELECT CAST(coalesce(d.n, 0) AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS vertices
FROM v LEFT JOIN d ON d.id = v.id GROUP BY 1
"""


def unknown_endpoints(spark: SparkSession, base: str) -> DataFrame:
    """Edge ends with no member row, with how many edges leave and reach each."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    members = spark.read.parquet(table_path(base, "members")).select(
        F.col("member_id").alias("id"))
    unknown = edge_ends(fg.edges).join(members, "id", "left_anti")
    return deg.end_counts(fg.edges, unknown).select(
        F.col("id").alias("vertex_id"), "as_src", "as_dst")


UNKNOWN_ENDPOINTS_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
u AS (SELECT id FROM (SELECT src AS id FROM e UNION SELECT dst FROM e)
      WHERE id NOT IN (SELECT member_id FROM members))
SELECT u.id AS vertex_id,
       CAST((SELECT count(*) FROM e WHERE e.src = u.id) AS BIGINT) AS as_src,
       CAST((SELECT count(*) FROM e WHERE e.dst = u.id) AS BIGINT) AS as_dst
FROM u
"""


def parallel_edge_groups(spark: SparkSession, base: str) -> DataFrame:
    """Ordered pairs joined by two or more distinct edges, with label counts."""
    return deg.parallel_edge_groups(_edges(spark, base, ["edge_id", "src", "dst", "rel"]))


PARALLEL_EDGE_GROUPS_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT src, dst, CAST(count(*) AS BIGINT) AS edges, CAST(count(DISTINCT rel) AS BIGINT) AS labels
FROM e GROUP BY src, dst HAVING count(*) >= 2
"""


def rel_label_summary(spark: SparkSession, base: str) -> DataFrame:
    """Edges, distinct sources and distinct targets per label as stored."""
    return deg.label_summary(_edges(spark, base, ["edge_id", "src", "dst", "rel"]))


REL_LABEL_SUMMARY_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT rel, CAST(count(*) AS BIGINT) AS edges, CAST(count(DISTINCT src) AS BIGINT) AS sources,
       CAST(count(DISTINCT dst) AS BIGINT) AS targets
FROM e GROUP BY rel
"""


# ------------------------------------------------------------------ sketches
def approx_distinct_followers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct followers per followed vertex.

    Counted exactly from the distinct (target, follower) pairs: on a
    power-law graph most targets have few followers, and a distinct pair
    (16 bytes) is far smaller than a per-group cardinality sketch.
    """
    rows = (read_follows(spark, table_path(base, "follows"))
            .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .select("dst", "src").distinct())
    return (rows.groupBy(F.col("dst").alias("vertex_id"))
            .agg(F.count(F.lit(1)).cast("double").alias("followers")))


APPROX_DISTINCT_FOLLOWERS_SQL = """
SELECT dst AS vertex_id, CAST(count(DISTINCT src) AS DOUBLE) AS followers
FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst
"""

DEGREE_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_degree_quantiles(spark: SparkSession, base: str,
                            quantiles: list[float] | None = None) -> DataFrame:
    """Approximate in-degree quantiles over vertices that have followers.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so
    only small summaries cross the shuffle; its rank error is 1/accuracy.
    """
    qs = quantiles or DEGREE_QUANTILES
    d = deg.in_degrees(_edges(spark, base, ["edge_id", "src", "dst"]))
    p = d.agg(F.percentile_approx("in_degree", qs, 10000).alias("v"))
    return (p.select(F.posexplode("v").alias("i", "in_degree"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]),
                                 F.col("i") + 1).alias("q"),
                    F.col("in_degree").cast("long").alias("in_degree")))


def approx_top_followed(spark: SparkSession, base: str, min_share: float = 0.01) -> DataFrame:
    """Vertices receiving at least ``min_share`` of all edges, with their share.

    In-degrees are counted with a map-side combine, so the count itself is
    exact and cheap; the edge total is a scalar subquery.
    """
    e = _edges(spark, base, ["edge_id", "src", "dst"])
    d = deg.in_degrees(e)
    total = e.agg(F.count(F.lit(1))).scalar()
    return (d.select(F.col("id").alias("vertex_id"),
                     (F.col("in_degree") / total).alias("share"))
            .filter(F.col("share") >= F.lit(min_share)))


APPROX_TOP_FOLLOWED_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT dst AS vertex_id, count(*) / (SELECT count(*) FROM e) AS share
FROM e GROUP BY dst HAVING count(*) / (SELECT count(*) FROM e) >= 0.01
"""
