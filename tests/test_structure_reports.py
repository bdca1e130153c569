"""Reports on groups, circles and history agree with SQL or plain Python."""

import datetime
import random
from collections import Counter, defaultdict

import pytest

import models
from graphweave.operators.as_of import as_of_join
from graphweave.operators.communities import communities
from graphweave.operators.recommend import recommend
from oracle import assert_same, duck


def relation_edges(spark, base):
    out = defaultdict(list)
    for r in spark.read.parquet(f"{base}/follows.parquet").select("rel", "src", "dst").collect():
        if None not in tuple(r):
            out[r["rel"]].append((r["src"], r["dst"]))
    return out


def communities_by_hand(edges, rounds):
    near = defaultdict(set)
    for a, b in edges:
        near[a] |= {a, b}
        near[b] |= {a, b}
    state = {v: v for v in near}
    for _ in range(rounds):
        votes = {v: Counter(state[u] for u in us) for v, us in near.items()}
        state = {v: min(c, key=lambda x: (-c[x], x)) for v, c in votes.items()}
    return state


def test_two_dense_groups_with_one_bridge_stay_apart(spark):
    edges = [(a + g, b + g) for g in (0, 10) for a in range(5) for b in range(a)] + [(4, 10), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["community"] for r in communities(df).collect()}
    assert got == {**{i: 0 for i in range(5)}, **{i: 10 for i in range(10, 15)}, 7: 7}


def test_accounts_between_very_many_others_are_dealt_out_in_blocks(spark):
    # Account 0 is followed by 3,000 accounts and follows 2,000.
    edges = [(i, 0) for i in range(1, 3001)] + [(0, i) for i in range(5000, 7000)] + [(1, 5000)]
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = recommend(df, 3).collect()
    assert len(rows) == 9000 and {r["shared"] for r in rows} == {1}
    assert [r["suggested"] for r in sorted(rows)[:3]] == [5001, 5002, 5003]


def test_a_hub_shares_one_list_of_suggestions_with_all_its_followers(spark):
    # Account 0 has 200,000 followers and follows 100,000: 20 billion paths, too many to count.
    followers = spark.range(1, 200_001).selectExpr("id AS src", "0L AS dst")
    followed = spark.range(300_000, 400_000).selectExpr("0L AS src", "id AS dst")
    # Account 1 follows 3,000 of them already, and one that follows another of them.
    more = spark.range(300_000, 303_000).selectExpr("1L AS src", "id AS dst").union(
        spark.createDataFrame([(1, 5), (5, 399_999)], "src long, dst long"))
    found = recommend(followers.union(followed).union(more), 3)
    assert found.count() == 3 * 200_000
    got = {i: [(r["suggested"], r["shared"]) for r in found.filter(f"id = {i}").orderBy("position").collect()]
           for i in (1, 2)}
    assert got == {1: [(399_999, 2), (303_000, 1), (303_001, 1)],
                   2: [(300_000, 1), (300_001, 1), (300_002, 1)]}


@pytest.mark.parametrize("slot", ["day", "hour", "year"])
def test_latest_event_before_a_row_whatever_the_slots(spark, slot):
    rng = random.Random(1)
    start = datetime.datetime(2024, 12, 30)

    def moments(n):
        return [start + datetime.timedelta(hours=rng.randrange(120)) for _ in range(n)]

    # One hot account with many versions, and a few others.
    events = sorted({(rng.choice([1, 1, 1, 2, 3]), t) for t in moments(150)})
    rows = [(i, rng.choice([1, 1, 1, 2, 4, None]), t) for i, t in enumerate(moments(600))]
    expected = {i: max((e for k, e in events if k == key and e <= t), default=None)
                for i, key, t in rows}
    got = as_of_join(
        spark.createDataFrame(rows, "n long, id long, at timestamp"),
        spark.createDataFrame([(k, t, (t,)) for k, t in events],
                              "id long, at timestamp, event struct<since: timestamp>"), slot=slot)
    assert {r["row"]["n"]: r["event"] and r["event"]["since"] for r in got.collect()} == expected


def follow_rows(base):
    return duck(base).execute("SELECT DISTINCT src, dst, created_at FROM follows "
                              "WHERE src IS NOT NULL AND dst IS NOT NULL").fetchall()


def vertices_of(base):
    return {r[0] for r in duck(base).execute("SELECT member_id FROM members").fetchall()} | {
        v for s, d, _ in follow_rows(base) for v in (s, d)}


def cores_by_hand(pairs, ids):
    near = {v: set() for v in ids}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        low = [v for v, us in near.items() if len(us) <= k]
        k += not low
        for v in low:
            core[v] = k
            for u in near.pop(v):
                near[u].discard(v)
    return core
