"""Operators on small hand-built graphs with known answers, and edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from graphweave.functions.columns import sentence
from graphweave.graph import Graph
from graphweave.operators import degrees as deg
from graphweave.operators.compare import compare_scores
from graphweave.operators.iterate import DidNotSettle, PartitionedEdges
from graphweave.operators.lines import line_frequency, line_stats
from graphweave.operators.ranking import (hits, pagerank_converged, pagerank_fixed,
                                          transition_weights)


@pytest.fixture(scope="module")
def workplace(spark):
    v = spark.createDataFrame(
        [(1, "rxin", "intern", 23), (2, "Tin", "intern", 26), (3, "franklin", "intern", 24),
         (5, "tommy", "intern", 22), (7, "grace", "mentor", 40)],
        "id long, name string, title string, age int")
    # "Collegue" is spelled this way on purpose: the label filter looks for an 'a'.
    e = spark.createDataFrame(
        [(1, 3, "Collegue"), (1, 2, "Collegue"), (3, 5, "Collegue"), (7, 5, "advisor"),
         (2, 3, "Collegue")], "src long, dst long, rel string")
    return Graph.build(v, e)


@pytest.fixture(scope="module")
def social(spark):
    v = spark.createDataFrame([(1, "Ann"), (2, "Bill"), (3, "Charles"), (4, "Diane"),
                               (5, "Went to gym this morning")], "id long, name string")
    e = spark.createDataFrame([(1, 2, "is-friends-with"), (2, 3, "is-friends-with"),
                               (3, 4, "is-friends-with"), (4, 5, "Likes-status"),
                               (3, 5, "Wrote-status")], "src long, dst long, rel string")
    return Graph.build(v, e)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def kv(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_workplace_filters(workplace):
    g = workplace
    assert rows(g.edges.filter(F.col("rel").contains("a")), "src", "dst") == [(7, 5)]
    assert sorted(r.id for r in g.vertices.filter(F.col("title") == "intern").collect()) == \
        [1, 2, 3, 5]
    sub = g.subgraph(vertex_pred=F.col("title") == "intern")
    assert sub.vertices.count() == 4 and sub.edges.count() == 4
    assert (7, 5) not in rows(sub.edges, "src", "dst")


def test_workplace_sentences(workplace):
    t = workplace.triplets().select(sentence("src_name", "rel", "dst_name").alias("s"))
    got = {r.s for r in t.collect()}
    assert len(got) == 5 and "grace is the advisor of tommy" in got
    rt = workplace.reverse().triplets().select(sentence("src_name", "rel", "dst_name").alias("s"))
    assert "tommy is the advisor of grace" in {r.s for r in rt.collect()}


def test_workplace_degrees(workplace):
    e = workplace.edges
    assert kv(deg.degrees(e), "id", "degree") == {1: 2, 2: 2, 3: 3, 5: 2, 7: 1}
    assert kv(deg.in_degrees(e), "id", "in_degree") == {2: 1, 3: 2, 5: 2}
    assert kv(deg.out_degrees(e), "id", "out_degree") == {1: 2, 2: 1, 3: 1, 7: 1}
    top = deg.top_by(deg.in_degrees(e), "in_degree", "id", 1).first()
    assert (top.id, top.in_degree) == (3, 2)


def test_social_pagerank(social):
    ids = social.vertices.select("id")
    fixed = kv(pagerank_fixed(ids, social.edges, 100, 0.01), "id", "rank")
    want = {1: 0.01, 2: 0.0199, 3: 0.029701, 4: 0.024701995, 5: 0.04915697005}
    for k, v in want.items():
        assert abs(fixed[k] - v) < 1e-9
    norm = kv(pagerank_fixed(ids, social.edges, 100, 0.01, initial_rank=1.0, normalize=True),
              "id", "rank")
    want = {1: 0.374644186, 2: 0.745541931, 3: 1.112730698, 4: 0.925445881, 5: 1.841637304}
    for k, v in want.items():
        assert abs(norm[k] - v) < 1e-6
    conv, _ = pagerank_converged(ids, social.edges, 0.001, 0.15)
    want = {1: 0.15, 2: 0.2775, 3: 0.385875, 4: 0.313996875, 5: 0.58089421875}
    got = kv(conv, "id", "rank")
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9
    w = {(r.src, r.dst): r.weight for r in transition_weights(social.edges).collect()}
    assert w[(3, 4)] == 0.5 and w[(3, 5)] == 0.5 and w[(1, 2)] == 1.0


def test_links_hits(spark):
    ids = spark.range(1, 8).select(F.col("id").cast("long"))
    e = spark.createDataFrame([(1, 3, 0.0), (3, 6, 0.0), (5, 1, 0.0), (5, 2, 0.0), (2, 1, 0.0),
                               (4, 7, 0.0)], "src long, dst long, weight double")
    one, _ = hits(ids, e, num_iter=1, job="hits_links_1")
    got = {r.id: (r.hub, r.authority) for r in one.collect()}
    want = {1: (0.25, 0.707107), 2: (0.5, 0.353553), 3: (0.25, 0.353553), 4: (0.25, 0),
            5: (0.75, 0), 6: (0, 0.353553), 7: (0, 0.353553)}
    for k, (h, a) in want.items():
        assert abs(got[k][0] - h) < 1e-6 and abs(got[k][1] - a) < 1e-6
    lim, rounds = hits(ids, e, num_iter=None, tol=1e-9, job="hits_links_limit")
    got = {r.id: (r.hub, r.authority) for r in lim.collect()}
    want = {1: (0, 0.850651), 2: (0.525731, 0.525731), 5: (0.850651, 0), 3: (0, 0)}
    for k, (h, a) in want.items():
        assert abs(got[k][0] - h) < 1e-5 and abs(got[k][1] - a) < 1e-5
    assert rounds > 1


def test_build_fills_missing_ends_and_collapses_duplicates(spark):
    v = spark.createDataFrame([(1, None), (4, "b"), (4, "a")], "id long, x string")
    e = spark.createDataFrame([(1, 2)], "src long, dst long")
    g = Graph.build(v, e, defaults={"x": "x"})
    assert rows(g.vertices, "id", "x") == [(1, None), (2, "x"), (4, "a")]


def test_build_rejects_null_ends(spark):
    v = spark.createDataFrame([(1,)], "id long")
    e = spark.createDataFrame([(1, None)], "src long, dst long")
    with pytest.raises(Exception, match="null end"):
        Graph.build(v, e).edges.collect()


def test_multigraph_degrees_and_weights(spark):
    e = spark.createDataFrame([(1, 1), (1, 2), (1, 2)], "src long, dst long")
    assert kv(deg.degrees(e), "id", "degree") == {1: 4, 2: 2}
    assert all(abs(r.weight - 1 / 3) < 1e-12 for r in transition_weights(e).collect())


def test_isolated_vertex(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    e = spark.createDataFrame([(1, 2)], "src long, dst long")
    assert 3 not in kv(deg.degrees(e), "id", "degree")
    r = kv(pagerank_fixed(ids, e, 5, 0.15), "id", "rank")
    assert r[3] == 0.15
    prof = kv(deg.degree_profile(ids, e), "id", "role")
    assert prof == {1: "source", 2: "sink", 3: "isolated"}


def test_score_compare_non_finite(spark):
    inf, nan = float("inf"), float("nan")
    left = spark.createDataFrame([(1, inf), (2, nan), (3, 1.0), (4, None), (5, 1.0)],
                                 "id long, score double")
    right = spark.createDataFrame([(1, inf), (2, nan), (3, 1.0), (4, 2.0), (6, 1.0)],
                                  "id long, score double")
    got = kv(compare_scores(left, right), "id", "status")
    assert got == {1: "changed", 2: "changed", 3: "equal", 4: "changed", 5: "left_only",
                   6: "right_only"}
    near = spark.createDataFrame([(1, 1.6180339631667064)], "id long, score double")
    near2 = spark.createDataFrame([(1, 1.6180339985218035)], "id long, score double")
    assert compare_scores(near, near2).first().status == "changed"
    assert compare_scores(near, near2, tol=1e-7).first().status == "equal"


def test_words(spark):
    w = spark.createDataFrame([("Acfun",), ("Apple",), ("Boolean",), ("Bite",), ("Karry",)],
                              "line string")
    s = line_stats(w).first()
    assert (s.with_a, s.with_upper_b, s.with_b, s.total_length) == (2, 2, 0, 26)
    assert {r.occurrences for r in line_frequency(w).collect()} == {1}


def test_hot_sources_are_split(spark):
    # A star: vertex 0 is the source of most edges, so it is split off.
    edges = spark.range(1, 400).select(F.lit(0).cast("long").alias("src"),
                                       F.col("id").alias("dst"))
    edges = edges.unionByName(spark.range(1, 399).select(
        F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    ids = spark.range(0, 400).select(F.col("id").cast("long"))
    pe = PartitionedEdges(edges, "src", num_partitions=4, min_hot_edges=10)
    assert pe.n_hot == 1
    state = ids.withColumn("x", F.lit(1.0))
    got = pe.gather(state).groupBy("dst").agg(F.sum("x").alias("s"))
    want = edges.groupBy("dst").agg(F.count(F.lit(1)).cast("double").alias("s"))
    assert rows(got, "dst", "s") == rows(want, "dst", "s")
    pe.release()


def test_hits_round_limit_raises(spark):
    ids = spark.range(1, 5).select(F.col("id").cast("long"))
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 1), (1, 3)], "src long, dst long")
    with pytest.raises(DidNotSettle):
        hits(ids, e, num_iter=None, tol=1e-15, max_iter=2, job="hits_limit")
