import random

from graphweave.operators import components
from graphweave.operators.components import connected_components, numbered_within


def by_hand(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(1000, 1200)]                      # a long chain
    edges += [(5, i) for i in range(300, 500)]                           # a star
    edges += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)]
    edges += [(7, 7), (None, 8), (9, None), (-3, 2**40), (300, 5), (5, 300)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(df).collect()}
    assert got == by_hand(edges)
    assert connected_components(df.limit(0)).count() == 0


def test_vertices_within_labels_become_numbers_in_the_order_of_their_ids(spark):
    edges = spark.createDataFrame([("x", 5, 3), ("x", 3, 9), ("y", 9, 5), (None, 1, 2), ("y", None, 5)],
                                  "rel string, src long, dst long")
    links, vertices = numbered_within(edges, "rel")
    assert dict(links.dtypes) == {"a": "bigint", "b": "bigint"} and links.count() == 3
    ordered = [(r["label"], r["id"]) for r in vertices.orderBy("number").collect()]
    assert ordered == [("x", 3), ("x", 5), ("x", 9), ("y", 5), ("y", 9)]


def test_neighbours_are_compared_without_sorting(spark, monkeypatch):
    plans = []
    write = components.write_table

    def planned(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(components, "write_table", planned)
    edges = spark.createDataFrame([(1, 2), (3, 2), (5, 5)], "src long, dst long")
    got = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5}
    assert plans and not any("SortAggregate" in plan for plan in plans)
