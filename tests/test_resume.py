"""Iterative jobs stopped part-way resume from their last saved round.

A stop is simulated by making the save of one round fail; the rerun must
start after the last saved round and end with the uninterrupted result.
"""

import pytest
from pyspark.sql import functions as F

from graphweave import storage
from graphweave.operators.ranking import pagerank_converged, pagerank_fixed


class Stop(RuntimeError):
    pass


@pytest.fixture()
def graph(spark):
    ids = spark.range(0, 60).select(F.col("id").cast("long"))
    edges = spark.range(0, 60).select(
        F.col("id").alias("src"), ((F.col("id") * 7 + 3) % 60).alias("dst"),
        (F.col("id") % 5 + 1).cast("double").alias("weight"))
    more = spark.range(0, 60).select(
        F.col("id").alias("src"), ((F.col("id") + 1) % 60).alias("dst"),
        F.lit(2.0).alias("weight"))
    return ids, edges.unionByName(more)


def stop_at(monkeypatch, name, round_no):
    """Fail the save of ``round_no`` of table ``name``; record every saved round."""
    saved = []
    armed = [True]
    real = storage.RoundStore.save

    def save(self, r, df, n="state", metrics=None):
        if armed[0] and n == name and r == round_no:
            armed[0] = False
            raise Stop(f"stopped before saving round {r}")
        saved.append((n, r))
        return real(self, r, df, n, metrics)

    monkeypatch.setattr(storage.RoundStore, "save", save)
    return saved


def _ranks(df):
    return {r.id: round(r.rank, 12) for r in df.collect()}


def test_pagerank_fixed_resumes(spark, graph, monkeypatch):
    ids, e = graph
    want = _ranks(pagerank_fixed(ids, e, 12, 0.15, job="resume_ref"))
    saved = stop_at(monkeypatch, "state", 8)
    with pytest.raises(Stop):
        pagerank_fixed(ids, e, 12, 0.15, job="resume_pr")
    assert ("state", 7) in saved
    saved.clear()
    got = _ranks(pagerank_fixed(ids, e, 12, 0.15, job="resume_pr"))
    assert [r for n, r in saved if n == "state"] == [8, 9, 10, 11, 12]
    assert got == want


def test_pagerank_converged_resumes(spark, graph, monkeypatch):
    ids, e = graph
    want, n = pagerank_converged(ids, e, 0.001, 0.15, job="resume_prc_ref")
    want = _ranks(want)
    saved = stop_at(monkeypatch, "state", 4)
    with pytest.raises(Stop):
        pagerank_converged(ids, e, 0.001, 0.15, job="resume_prc")
    saved.clear()
    got, m = pagerank_converged(ids, e, 0.001, 0.15, job="resume_prc")
    assert min(r for name, r in saved if name == "state") == 4
    assert m == n and _ranks(got) == want
