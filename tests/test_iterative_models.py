"""Iterative jobs agree with plain-Python versions of their definitions."""

import math

import duckdb
import pytest

import models
from graphweave.plans import citation_jobs, follow_ranking, follow_reports, web_jobs
from oracle import duck


def _follow(base):
    con = duck(base)
    edges = con.execute("""
        SELECT src, dst, any_value(weight) FROM follows
        WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY edge_id, src, dst""").fetchall()
    ids = {r[0] for r in con.execute("""
        SELECT member_id FROM members UNION SELECT src FROM follows WHERE src IS NOT NULL
          AND dst IS NOT NULL UNION SELECT dst FROM follows WHERE src IS NOT NULL
          AND dst IS NOT NULL""").fetchall()}
    return ids, edges


def _close(got: dict, want: dict, tol=1e-9):
    assert set(got) == set(want)
    for k, v in want.items():
        g = got[k]
        if math.isinf(v):
            assert math.isinf(g), (k, g, v)
        else:
            assert abs(g - v) <= tol * max(1.0, abs(v)), (k, g, v)


@pytest.fixture(scope="module")
def follow_small(small):
    return _follow(small)


def test_pagerank_fixed(spark, small, follow_small):
    ids, edges = follow_small
    want = models.pagerank_fixed(ids, [(s, d) for s, d, _ in edges], 100, 0.01)
    got = {r[0]: r[1] for r in follow_ranking.follow_pagerank_fixed(spark, small).collect()}
    _close(got, want)


def test_pagerank_normalized(spark, small, follow_small):
    ids, edges = follow_small
    want = models.pagerank_fixed(ids, [(s, d) for s, d, _ in edges], 10, 0.15, start=1.0,
                                 normalize=True)
    got = {r[0]: r[1] for r in follow_ranking.follow_pagerank_normalized(spark, small).collect()}
    _close(got, want)
    assert abs(sum(got.values()) - len(ids)) < 1e-6


def test_pagerank_converged(spark, small, follow_small):
    ids, edges = follow_small
    want, _ = models.pagerank_delta(ids, [(s, d) for s, d, _ in edges], 0.001, 0.15)
    got = {r[0]: r[1] for r in follow_ranking.follow_pagerank_converged(spark, small).collect()}
    _close(got, want)
    top = follow_ranking.top_ranked_members(spark, small).collect()
    order = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [r["vertex_id"] for r in top] == [k for k, _ in order]
    assert [r["position"] for r in top] == list(range(1, 11))


def test_shortest_paths_and_hops(spark, small, follow_small):
    ids, edges = follow_small
    src = follow_ranking.ACTIVE_ACCOUNT
    usable = [(s, d, w) for s, d, w in edges if w is not None and not math.isnan(w)]
    want = models.dijkstra(ids, usable, src)
    got = {r[0]: r[1] for r in follow_ranking.follow_shortest_paths(spark, small).collect()}
    _close(got, want)
    hops = models.dijkstra(ids, [(s, d, 1.0) for s, d, _ in edges], src)
    got = {r[0]: r[1] for r in follow_ranking.follow_hop_distances(spark, small).collect()}
    _close(got, hops)
    summary = follow_ranking.reachable_summary(spark, small).first()
    finite = [v for v in want.values() if not math.isinf(v)]
    assert (summary["vertices"], summary["reached"], summary["farthest"]) == (
        len(ids), len(finite), max(finite))


def test_min_label(spark, small, follow_small):
    ids, edges = follow_small
    want = models.min_label(ids, [(s, d) for s, d, _ in edges], 3)
    got = {r[0]: r[1] for r in follow_ranking.min_label_propagation(spark, small).collect()}
    assert got == want


def _citations(base):
    con = duck(base)
    rows = con.execute(citation_jobs.CITATION_EDGES_SQL + " SELECT src, dst FROM g").fetchall()
    ids = {x for e in rows for x in e}
    return ids, rows


def test_citation_depth_rank_and_changes(spark, small):
    ids, edges = _citations(small)
    depth, changes = models.longest_path_rounds(ids, edges)
    rank = models.pagerank_fixed(ids, edges, 100, 0.01)
    got = {r[0]: (r[1], r[2]) for r in citation_jobs.citation_depth_and_rank(spark, small).collect()}
    assert {k: v[0] for k, v in got.items()} == depth
    _close({k: v[1] for k, v in got.items()}, rank)
    rows = sorted(tuple(r) for r in citation_jobs.depth_round_changes(spark, small).collect())
    assert rows == changes


def test_citation_rank_report(spark, small):
    ids, edges = _citations(small)
    rank, _ = models.pagerank_delta(ids, edges, 0.001, 0.15)
    indeg = {}
    for _, d in edges:
        indeg[d] = indeg.get(d, 0) + 1
    top_cited = min(indeg.items(), key=lambda kv: (-kv[1], kv[0]))
    top_rank = min(rank.items(), key=lambda kv: (-kv[1], kv[0]))
    r = citation_jobs.citation_rank_report(spark, small).first()
    assert (r["top_cited_id"], r["top_cited_in_degree"]) == top_cited
    assert r["top_rank_id"] == top_rank[0]
    assert abs(r["top_rank"] - top_rank[1]) < 1e-9


def _web(base):
    con = duck(base)
    edges = con.execute("SELECT src_page, dst_page FROM (SELECT DISTINCT * FROM web_links)"
                        ).fetchall()
    ids = {r[0] for r in con.execute(
        "SELECT page_id FROM web_pages UNION SELECT src_page FROM web_links "
        "UNION SELECT dst_page FROM web_links").fetchall()}
    return ids, edges


def test_hits(spark, small):
    ids, edges = _web(small)
    hub, auth = models.hits(ids, edges, 20)
    got = {r[0]: (r[1], r[2]) for r in web_jobs.hits_scores(spark, small).collect()}
    _close({k: v[0] for k, v in got.items()}, hub)
    _close({k: v[1] for k, v in got.items()}, auth)
    top = web_jobs.hits_top_authorities(spark, small).collect()
    order = sorted(auth.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [r["page_id"] for r in top] == [k for k, _ in order]


def test_hits_until_stable(spark, small):
    ids, edges = _web(small)
    hub, auth = models.hits(ids, edges, 300)
    got = {r[0]: (r[1], r[2]) for r in web_jobs.hits_until_stable(spark, small).collect()}
    for k in ids:
        assert abs(got[k][0] - hub[k]) < 1e-5 and abs(got[k][1] - auth[k]) < 1e-5


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]


def test_custom_propagation_finds_the_oldest_that_reaches_each_member(spark, small):
    current = follow_reports.stored_members(spark, f"{small}/members.parquet")
    ages = {r["id"]: r["age"] for r in current.select("id", "age").collect()}
    rows = spark.read.parquet(f"{small}/follows.parquet").select("src", "dst").dropna().collect()
    followed = {}
    for src, dst in rows:
        followed.setdefault(src, set()).add(dst)
        ages.setdefault(src, None)
        ages.setdefault(dst, None)
    oldest = {}
    # From the oldest down, whoever is reached first has found its greatest age.
    for start in sorted((v for v, a in ages.items() if a is not None), key=lambda v: -ages[v]):
        stack = [start]
        while stack:
            v = stack.pop()
            if v not in oldest:
                oldest[v] = ages[start]
                stack += followed.get(v, ())
    got = {r["vertex_id"]: r["oldest_reaching_age"]
           for r in follow_ranking.custom_propagation(spark, small).collect()}
    assert got == {v: oldest.get(v) for v in ages}
