"""Iterative jobs over the follow graph: PageRank, paths and label propagation.

Vertices are every member id plus every edge end; edges are the clean
follow edges (one per edge id, both ends present, parallel edges kept).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import INFINITY
from ..operators.degrees import ranked_top
from ..operators.paths import shortest_paths
from ..operators.propagate import min_label, propagate
from ..operators.ranking import pagerank_converged, pagerank_fixed
from ..operators.ranking import transition_weights as transition_weights_op
from .follow_reports import CURRENT_MEMBERS_SQL, follow_graph

# The most active follower account of the delivered follow data: the source
# of the path jobs.
ACTIVE_ACCOUNT = 1300000000000131536


def follow_pagerank_fixed(spark: SparkSession, base: str, num_iter: int = 100,
                          reset_prob: float = 0.01) -> DataFrame:
    """PageRank after ``num_iter`` rounds from ``reset_prob``, no rescaling."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"]).cached()
    r = pagerank_fixed(fg.vertex_ids, fg.edges, num_iter, reset_prob,
                       job="follow_pagerank_fixed")
    fg.release()
    return r.select(F.col("id").alias("vertex_id"), "rank")


def follow_pagerank_normalized(spark: SparkSession, base: str, num_iter: int = 10,
                               reset_prob: float = 0.15) -> DataFrame:
    """PageRank after ``num_iter`` rounds from 1.0, rescaled to sum to the vertex count."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"]).cached()
    r = pagerank_fixed(fg.vertex_ids, fg.edges, num_iter, reset_prob, initial_rank=1.0,
                       normalize=True, job="follow_pagerank_normalized")
    fg.release()
    return r.select(F.col("id").alias("vertex_id"), "rank")


def pagerank_resume_check(spark: SparkSession, base: str, num_iter: int = 100,
                          reset_prob: float = 0.01) -> DataFrame:
    """Ranks of an unbroken PageRank run beside those of one stopped halfway and resumed.

    Both runs are new ones at every call.  The second stops after half of its rounds;
    another call then reads the tables again and goes on from the last saved round.
    """
    run = f"pagerank_resume_check/{uuid.uuid4().hex}"

    def ranks(name: str, stop_after: int | None = None) -> DataFrame:
        fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
        return pagerank_fixed(fg.vertex_ids, fg.edges, num_iter, reset_prob, job=f"{run}/{name}",
                              stop_after=stop_after)

    def stopped_and_resumed() -> DataFrame:
        ranks("resumed", stop_after=num_iter // 2)
        return ranks("resumed")

    with ThreadPoolExecutor(max_workers=2) as pool:
        whole, resumed = pool.submit(ranks, "unbroken"), pool.submit(stopped_and_resumed)
        return whole.result().join(
            resumed.result().withColumnRenamed("rank", "resumed_rank"), "id", "full").select(
            F.col("id").alias("vertex_id"), "rank", "resumed_rank")


def transition_weights(spark: SparkSession, base: str) -> DataFrame:
    """Each edge weighted one over its source's out-degree."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    return transition_weights_op(fg.edges).select("edge_id", "src", "dst", "weight")


TRANSITION_WEIGHTS_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT edge_id, src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e
"""


def _converged(spark: SparkSession, base: str, tol: float, reset_prob: float):
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"]).cached()
    ranks, rounds = pagerank_converged(fg.vertex_ids, fg.edges, tol, reset_prob,
                                       job="follow_pagerank_converged")
    fg.release()
    return fg, ranks, rounds


def follow_pagerank_converged(spark: SparkSession, base: str, tol: float = 0.001,
                              reset_prob: float = 0.15) -> DataFrame:
    """Delta PageRank until no vertex has a change above ``tol`` to pass on."""
    _, ranks, _ = _converged(spark, base, tol, reset_prob)
    return ranks.select(F.col("id").alias("vertex_id"), "rank")


def top_ranked_members(spark: SparkSession, base: str, n: int = 10, tol: float = 0.001,
                       reset_prob: float = 0.15) -> DataFrame:
    """The ``n`` highest converged ranks with names; ties to the smaller id."""
    fg, ranks, _ = _converged(spark, base, tol, reset_prob)
    top = ranked_top(ranks, "rank", "id", n)
    return (top.join(fg.members.select("id", "name"), "id", "left")
            .select("position", F.col("id").alias("vertex_id"), "name", "rank"))


def _weighted_edges(spark: SparkSession, base: str):
    fg = follow_graph(spark, base, ["edge_id", "src", "dst", "weight"]).cached()
    usable = fg.edges.filter(F.col("weight").isNotNull() & ~F.isnan("weight"))
    return fg, usable


def follow_shortest_paths(spark: SparkSession, base: str,
                          source: int = ACTIVE_ACCOUNT) -> DataFrame:
    """Least total weight of a directed path from ``source``; +Infinity if none.

    Edges with a null or NaN weight are left out.
    """
    fg, usable = _weighted_edges(spark, base)
    d, _ = shortest_paths(fg.vertex_ids, usable, source, "weight",
                          job="follow_shortest_paths")
    fg.release()
    return d.select(F.col("id").alias("vertex_id"), "dist")


def follow_hop_distances(spark: SparkSession, base: str,
                         source: int = ACTIVE_ACCOUNT) -> DataFrame:
    """Fewest edges on a directed path from ``source``; weights ignored."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"]).cached()
    d, _ = shortest_paths(fg.vertex_ids, fg.edges, source, None, job="follow_hop_distances")
    fg.release()
    return d.select(F.col("id").alias("vertex_id"), F.col("dist").alias("hops"))


def reachable_summary(spark: SparkSession, base: str,
                      source: int = ACTIVE_ACCOUNT) -> DataFrame:
    """Vertex count, how many ``source`` reaches by weighted paths, and the farthest."""
    fg, usable = _weighted_edges(spark, base)
    d, _ = shortest_paths(fg.vertex_ids, usable, source, "weight",
                          job="follow_shortest_paths")
    fg.release()
    finite = F.col("dist") < F.lit(INFINITY)
    return d.agg(F.count(F.lit(1)).alias("vertices"),
                 F.count_if(finite).alias("reached"),
                 F.max(F.when(finite, F.col("dist"))).alias("farthest"))


def min_label_propagation(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Least vertex id reaching each vertex within ``k`` directed hops (itself included)."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"]).cached()
    out = min_label(fg.vertex_ids, fg.edges, k, job="min_label_propagation")
    fg.release()
    return out.select(F.col("id").alias("vertex_id"), "label")


# Three rounds of least-id propagation, one CTE per round.
MIN_LABEL_PROPAGATION_SQL = "WITH" + CURRENT_MEMBERS_SQL + """,
l0 AS (SELECT id, id AS label FROM v),
l1 AS (SELECT v.id, least(v.label, min(u.label)) AS label FROM l0 v
       LEFT JOIN e ON e.dst = v.id LEFT JOIN l0 u ON u.id = e.src GROUP BY v.id, v.label),
l2 AS (SELECT v.id, least(v.label, min(u.label)) AS label FROM l1 v
       LEFT JOIN e ON e.dst = v.id LEFT JOIN l1 u ON u.id = e.src GROUP BY v.id, v.label),
l3 AS (SELECT v.id, least(v.label, min(u.label)) AS label FROM l2 v
       LEFT JOIN e ON e.dst = v.id LEFT JOIN l2 u ON u.id = e.src GROUP BY v.id, v.label)
SELECT id AS vertex_id, label FROM l3
"""


def custom_propagation(spark: SparkSession, base: str) -> DataFrame:
    """Oldest age among the members that reach each vertex along follow edges.

    A worked use of the generic propagation: each vertex starts with its own
    age (null when unknown); an edge passes its source's value on when it is
    greater than the target's; values merge by ``max``.  It runs until no
    messages remain.  ``rounds`` reports how many rounds that took.
    """
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    g = fg.graph(["age"])
    values, rounds = propagate(
        g.vertices.select("id", "age"), fg.edges.select("src", "dst"),
        initial=F.col("age"),
        send=F.when(F.col("src_value").isNotNull()
                    & (F.col("dst_value").isNull() | (F.col("src_value") > F.col("dst_value"))),
                    F.col("src_value")),
        merge=F.max("msg"), update=F.greatest(F.col("value"), F.col("msg")),
        job="custom_propagation", value_type="int")
    return values.select(F.col("id").alias("vertex_id"), F.col("value").alias("oldest_reaching_age"),
                         F.lit(rounds).alias("rounds"))


def lognormal_graph(spark: SparkSession, base: str, mu: float = 4.0, sigma: float = 1.3,
                    seed: int = 42) -> DataFrame:
    """Edges of a random log-normal graph as large as the follow graph.

    A synthetic companion for load tests: it has as many vertices as the
    follow graph and the out-degree distribution of a social graph.
    """
    from ..sources.generators import lognormal_graph as generate
    n = follow_graph(spark, base, ["edge_id", "src", "dst"]).vertex_ids.count()
    _, edges = generate(spark, n, mu, sigma, seed)
    return edges


def shortest_path_start(spark: SparkSession, base: str,
                        source: int = ACTIVE_ACCOUNT) -> DataFrame:
    """Start state of the path jobs: 0.0 at ``source``, +Infinity at every other vertex.

    A vertex map over the follow graph (id and old value in, new value out).
    """
    fg = follow_graph(spark, base, ["edge_id", "src", "dst"])
    g = fg.graph([]).map_vertices(dist=F.when(F.col("id") == F.lit(source).cast("long"),
                                              F.lit(0.0)).otherwise(F.lit(INFINITY)))
    return g.vertices.select(F.col("id").alias("vertex_id"), "dist")


SHORTEST_PATH_START_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT id AS vertex_id, CASE WHEN id = 1300000000000131536 THEN 0.0
       ELSE CAST('inf' AS DOUBLE) END AS dist FROM v
"""


def unit_weight_edges(spark: SparkSession, base: str) -> DataFrame:
    """Every follow edge with its weight replaced by 1.0: the edge map behind hop counts."""
    fg = follow_graph(spark, base, ["edge_id", "src", "dst", "weight"])
    g = fg.graph([]).map_edges(weight=F.lit(1.0))
    return g.edges.select("edge_id", "src", "dst", "weight")


UNIT_WEIGHT_EDGES_SQL = "WITH" + CURRENT_MEMBERS_SQL + """
SELECT edge_id, src, dst, 1.0 AS weight FROM e
"""
