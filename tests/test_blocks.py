"""Rankings whose edges are spread over many cells, with the vertices' numbers in blocks."""

import random

import pytest
from test_skew import settings

import models
from graphweave.operators.ranking import hits, pagerank_converged, pagerank_fixed
from graphweave.storage import RoundStore


@pytest.fixture()
def graph(spark):
    # One source and one target with very many edges, parallel edges, loops and lone vertices.
    rng = random.Random(5)
    edges = [(1, rng.randrange(90)) for _ in range(300)] + [(rng.randrange(90), 2) for _ in range(300)]
    edges += [(rng.randrange(90), rng.randrange(90)) for _ in range(300)]
    return (range(100), edges, spark.range(100),
            spark.createDataFrame(edges, "src long, dst long"))


@pytest.fixture()
def saved_rows(monkeypatch):
    """How many rows each saved round has."""
    rows = []
    save = RoundStore.save

    def counted(self, r, df, name="state", metrics=None):
        out = save(self, r, df, name, metrics)
        if name != "result":
            rows.append((out[0] if metrics else out).count())
        return out

    monkeypatch.setattr(RoundStore, "save", counted)
    return rows


def _close(got, want):
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_pagerank_fixed_saves_a_row_per_block(spark, graph, saved_rows):
    ids, edges, v, e = graph
    with settings(spark, **{"spark.graphweave.edgesPerCell": "100"}):
        ranks = {r.id: r.rank for r in pagerank_fixed(v, e, 4, 0.15, job="cells_fixed").collect()}
    _close(ranks, models.pagerank_fixed(ids, edges, 4, 0.15))
    assert max(saved_rows) <= 9


def test_pagerank_converged_saves_a_row_per_block(spark, graph, saved_rows):
    ids, edges, v, e = graph
    with settings(spark, **{"spark.graphweave.edgesPerCell": "100"}):
        ranks, _ = pagerank_converged(v, e, 0.01, 0.15, job="cells_converged")
        ranks = {r.id: r.rank for r in ranks.collect()}
    _close(ranks, models.pagerank_delta(ids, edges, 0.01, 0.15)[0])
    assert max(saved_rows) <= 9


def test_hits_saves_a_row_per_block(spark, graph, saved_rows):
    ids, edges, v, e = graph
    with settings(spark, **{"spark.graphweave.edgesPerCell": "100"}):
        scores = hits(v, e, 2, job="cells_hits")[0].collect()
    hub, authority = models.hits(ids, edges, 2)
    _close({r.id: r.hub for r in scores}, hub)
    _close({r.id: r.authority for r in scores}, authority)
    assert max(saved_rows) <= 9
