"""Growth of groups, likeness of papers, chains, vectors, erasure and resumed runs."""

import random
from collections import Counter, defaultdict

import pytest

import models
from graphweave.operators.growth import group_growth
from graphweave.operators.similar import most_similar
from graphweave.plans import (citation_jobs, follow_history, follow_ranking,
                              member_jobs)
from oracle import assert_same, duck
from test_components import by_hand as components_by_hand


def test_a_second_erasure_finds_nothing(spark, small, tmp_path):
    first, again = tmp_path / "once", tmp_path / "again"
    removed = member_jobs.deleted_member_purge(spark, small, str(first)).collect()
    assert sum(r["rows_removed"] for r in removed) > 0
    for name in member_jobs.MEMBER_REFERENCES:
        (first / name).rename(first / f"{name}.parquet")
    for r in member_jobs.deleted_member_purge(spark, str(first), str(again)).collect():
        assert r["rows_removed"] == 0


def growth_by_hand(edges, steps):
    out = []
    for t in range(steps):
        groups = components_by_hand([(a, b) for a, b, s in edges if s <= t])
        sizes = Counter(groups.values())
        out.append((t, len(groups) - len(sizes), max(sizes.values(), default=1)))
    return out


@pytest.mark.parametrize("steps", [1, 7, 30])
def test_groups_after_every_step(spark, steps):
    rng = random.Random(steps)
    edges = [(rng.randrange(60), rng.randrange(60), rng.randrange(steps)) for _ in range(50)]
    df = spark.createDataFrame(edges, "src long, dst long, step int")
    assert sorted(map(tuple, group_growth(df, steps).collect())) == growth_by_hand(edges, steps)
    assert [tuple(r) for r in group_growth(df.limit(0), 1).collect()] == [(0, 0, 1)]


@pytest.mark.parametrize("which", ["odd", "medium"])
def test_growth_of_the_follow_graph(spark, request, which):
    base = request.getfixturevalue(which)
    rows = duck(base).execute("""
        SELECT DISTINCT edge_id, src, dst, date_trunc('month', created_at)::DATE FROM follows
        WHERE src IS NOT NULL AND dst IS NOT NULL""").fetchall()
    got = sorted(follow_history.follow_graph_growth(spark, base).collect())
    months = [r["month"] for r in got]
    assert (months[0], months[-1]) == (min(r[3] for r in rows), max(r[3] for r in rows))
    assert len(months) == (months[-1].year - months[0].year) * 12 + months[-1].month - months[0].month + 1
    for r in got[::5] + got[-1:]:
        edges = [e[1:3] for e in rows if e[3] <= r["month"]]
        groups = components_by_hand(edges)
        sizes = Counter(groups.values())
        assert tuple(r)[1:] == (len(groups), len(edges), len(sizes), max(sizes.values()))


def chains_by_hand(edges):
    after, before = defaultdict(list), defaultdict(list)
    for a, b in edges:
        after[a].append(b)
        before[b].append(a)

    def count(v, step, known):
        if v not in known:
            known[v] = sum(count(u, step, known) for u in step.get(v, ())) or 1
        return known[v]

    up, down = {}, {}
    through = {(a, b): count(a, before, up) * count(b, after, down) for a, b in edges}
    return through, sum(count(v, after, down) for v in after if v not in before)


def test_citation_chains(spark, medium):
    edges = set(duck(medium).execute(
        citation_jobs.CITATION_EDGES_SQL + "SELECT DISTINCT src, dst FROM g").fetchall())
    through, total = chains_by_hand(edges)
    got = citation_jobs.citation_main_paths(spark, medium).collect()
    assert {(r["citing_id"], r["cited_id"]): r["chains"] for r in got} == pytest.approx(through)
    assert {(r["citing_id"], r["cited_id"]): r["share"] for r in got} == pytest.approx(
        {e: n / total for e, n in through.items()})


def test_a_list_longer_than_a_block_still_gives_every_pair(spark):
    # Vertex 0 points at 1,500 others, vertex 1 at two of them and itself.
    edges = [(0, i) for i in range(10, 1510)] + [(1, 10), (1, 1509), (1, 1509), (1, 1)]
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = most_similar(df, 1500).persist()
    assert rows.count() == 1500 * 1499
    some = {(r["id"], r["similar"]): r for r in rows.filter("id IN (10, 1509)").collect()}
    assert some[10, 1509]["position"] == 1 and some[10, 1509]["similarity"] == 1.0
    assert some[1509, 11]["shared"] == 1 and some[1509, 11]["similarity"] == 0.5
    rows.unpersist()


def test_a_resumed_ranking_equals_an_unbroken_one(spark, small):
    rows = duck(small).execute("SELECT DISTINCT edge_id, src, dst FROM follows "
                               "WHERE src IS NOT NULL AND dst IS NOT NULL").fetchall()
    edges = [r[1:] for r in rows]
    ids = {v for e in edges for v in e} | {
        r[0] for r in duck(small).execute("SELECT member_id FROM members").fetchall()}
    want = models.pagerank_fixed(ids, edges, 10, 0.01)
    got = follow_ranking.pagerank_resume_check(spark, small, num_iter=10).collect()
    assert {r["vertex_id"]: r["rank"] for r in got} == pytest.approx(want)
    assert {r["vertex_id"]: r["resumed_rank"] for r in got} == pytest.approx(want)
