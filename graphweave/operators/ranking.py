"""PageRank and HITS, with one sum over the edges per round (two for HITS).

PageRank walks each edge with weight ``1 / out_degree(src)``; parallel edges
count separately and rank reaching a sink is lost.  Three forms:

* ``pagerank_fixed``: a set number of rounds of
  ``r'(v) = p + (1 - p) * sum(r(u) / out_degree(u))`` over in-edges, starting
  from ``p`` (or ``initial_rank``), optionally rescaled to sum to the vertex
  count at the end.
* ``pagerank_converged``: the delta form.  Every vertex starts with
  ``rank = delta = p``; each round only vertices whose delta exceeds ``tol``
  send, receivers take ``delta = (1 - p) * sum`` and add it to their rank.
  Only the frontier sends, and rank and delta are the state of a round.
* ``hits``: hub and authority scores (Kleinberg), both vectors scaled to unit
  Euclidean norm each round.

Every function takes the vertex ids (once each, edge ends included) and the edges as
DataFrames and returns a DataFrame over the final saved round.  A saved round has one
array of numbers for each block of vertices; their ids are saved once (see ``blocks``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ..session import work_root
from .blocks import EdgeCells, block_vertices, by_vertex, filled
from .degrees import out_degrees
from .iterate import DidNotSettle, Rounds, loop_settings


def transition_weights(edges: DataFrame) -> DataFrame:
    """Each edge with ``weight = 1 / out_degree(src)``; a source's weights sum to 1.

    The degrees are checkpointed first: next to a finished table, adaptive
    execution can split the join at a source with very many edges.
    """
    work_root(edges.sparkSession)
    od = out_degrees(edges).withColumnRenamed("id", "src").checkpoint()
    return edges.join(od, "src").withColumn("weight", F.lit(1.0) / F.col("out_degree")) \
        .drop("out_degree")


def _vertices(rounds: Rounds, vertex_ids: DataFrame) -> DataFrame:
    """The job's vertices in blocks, saved once, so that a resumed run has the same order."""
    return rounds.store.once("vertices", lambda: block_vertices(vertex_ids, *rounds.rows))


def _numbers(table: DataFrame, column: str) -> DataFrame:
    return table.select("block", F.col(column).alias("numbers"))


def pagerank_fixed(vertex_ids: DataFrame, edges: DataFrame, num_iter: int,
                   reset_prob: float = 0.15, initial_rank: float | None = None,
                   normalize: bool = False, job: str = "pagerank_fixed",
                   stop_after: int | None = None) -> DataFrame:
    """PageRank after ``num_iter`` synchronous rounds; returns ``id, rank``.

    Starts at ``reset_prob`` unless ``initial_rank`` is given.  With
    ``normalize`` the final ranks are scaled to sum to the vertex count.
    Each round is saved; a rerun on the same inputs resumes after the last
    saved round.  ``stop_after`` ends the run early after that round, with the ranks so
    far; a later call without it goes on from there.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst")
    params = {"num_iter": num_iter, "reset": reset_prob, "initial": initial_rank}
    rounds = Rounds(spark, job, params, [vertex_ids, e])
    start = initial_rank if initial_rank is not None else reset_prob
    if num_iter == 0 or stop_after == 0:
        return vertex_ids.select("id", F.lit(float(start)).alias("rank"))
    r0 = rounds.latest() or 0
    last = max(r0, num_iter if stop_after is None else min(stop_after, num_iter))
    vertices = _vertices(rounds, vertex_ids)
    if r0 < last:
        def renew(received: np.ndarray, _) -> dict:
            return {"rank": (reset_prob + (1.0 - reset_prob) * received).tobytes()}

        with EdgeCells(e, vertices, shared=True) as cells, loop_settings(spark) as loop:
            loop.follow(cells)
            state = rounds.load(r0) if r0 else filled(vertices, float(start), "rank")
            for r in range(r0 + 1, last + 1):
                state = rounds.save(r, cells.sums(_numbers(state, "rank"), renew, "rank binary"))
    out = by_vertex(vertices.join(rounds.load(last), "block"), rank="rank").select("id", "rank")
    if normalize:
        total = out.agg(F.sum("rank")).scalar()
        count = out.agg(F.count(F.lit(1))).scalar()
        out = out.select("id", (F.col("rank") * count / total).alias("rank"))
    return out


def pagerank_converged(vertex_ids: DataFrame, edges: DataFrame, tol: float,
                       reset_prob: float = 0.15, max_iter: int = 1000,
                       job: str = "pagerank_converged") -> tuple[DataFrame, int]:
    """Delta PageRank until no vertex has a delta above ``tol``.

    Returns ``(ranks, rounds)`` where ``ranks`` is ``id, rank`` over every
    vertex.  Each round saves the rank and the last delta of every vertex, and only the
    newest two rounds are kept.  How many deltas still exceed ``tol`` is observed while
    a round is written, so the stopping test costs no extra job.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst")
    rounds = Rounds(spark, job, {"tol": tol, "reset": reset_prob, "state": "rank and delta"},
                    [vertex_ids, e])
    vertices = _vertices(rounds, vertex_ids)
    waiting = F.coalesce(F.sum("waiting"), F.lit(0)).alias("active")

    def ranks(state: DataFrame) -> DataFrame:
        return by_vertex(vertices.join(state, "block"), rank="rank").select("id", "rank")

    def renew(received: np.ndarray, rank: bytes) -> dict:
        delta = (1.0 - reset_prob) * received
        return {"rank": (np.frombuffer(rank) + delta).tobytes(), "delta": delta.tobytes(),
                "waiting": int((delta > tol).sum())}

    def sent(delta: np.ndarray) -> np.ndarray:
        return np.where(delta > tol, delta, 0.0)

    r = rounds.latest()
    if r is None:
        first = filled(vertices, float(reset_prob), "rank", "delta").join(
            vertices.select("block", "size"), "block").select(
            "block", "rank", "delta",
            F.when(F.lit(reset_prob > tol), F.col("size")).otherwise(0).cast("long").alias("waiting"))
        r, (state, m) = 0, rounds.save(0, first, metrics=[waiting])
        active = m["active"]
    else:
        state = rounds.load(r)
        active = state.agg(waiting).first()[0]
    if not active:
        return ranks(state), r
    with EdgeCells(e, vertices, shared=True) as cells, loop_settings(spark) as loop:
        loop.follow(cells)
        while active:
            if r >= max_iter:
                raise DidNotSettle(f"PageRank did not settle within {max_iter} rounds")
            r += 1
            state, m = rounds.save(r, cells.sums(
                _numbers(state, "delta"), renew, "rank binary, delta binary, waiting long",
                carried=state.select("block", F.col("rank").alias("carried")), prepare=sent),
                metrics=[waiting])
            active = m["active"]
    return ranks(state), r


def hits(vertex_ids: DataFrame, edges: DataFrame, num_iter: int | None = 20,
         tol: float | None = None, max_iter: int = 1000,
         job: str = "hits") -> tuple[DataFrame, int]:
    """Hub and authority scores; returns ``(scores, rounds)``.

    Each round: ``authority(v) = sum(hub(u))`` over edges ``u -> v``, then
    ``hub(u) = sum(authority(v))`` over the new authorities, each vector
    scaled to unit Euclidean norm (a zero vector stays zero).  Scaling hub
    after summing unscaled authorities gives the same direction, so a round
    saves the unscaled sums, and their norms are observed while they are written.  Runs ``num_iter`` rounds, or with
    ``tol`` until no score moves by more than ``tol`` (raising after
    ``max_iter`` rounds).
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst")
    params = {"num_iter": num_iter, "tol": tol}
    rounds = Rounds(spark, job, params, [vertex_ids, e])
    meta = rounds.meta() or {}
    if meta.get("done") and rounds.has_result():
        return rounds.load(0, "result"), meta["rounds"]
    vertices = _vertices(rounds, vertex_ids)
    limit = num_iter if tol is None else max_iter
    length = F.sqrt(F.coalesce(F.sum("squares"), F.lit(0.0))).alias("length")
    r = rounds.latest() or 0

    def renew(received: np.ndarray, _) -> dict:
        return {"score": received.tobytes(), "squares": float(received @ received)}

    def scaled(rr: int) -> DataFrame:
        """``id, hub, authority`` of every vertex after round ``rr``."""
        if rr == 0:
            return vertex_ids.select("id", F.lit(1.0).alias("hub"), F.lit(1.0).alias("authority"))
        names, raw = ("hub", "authority"), vertices
        for name, table in zip(names, ("state", "authority")):
            raw = raw.join(_numbers(rounds.load(rr, table), "score").withColumnRenamed(
                "numbers", name), "block")
        return by_vertex(raw, **{name: name for name in names}).select("id", *[
            (F.col(name) * F.lit(1.0 / norm if norm else 0.0)).alias(name)
            for name, norm in zip(names, norms[rr])])

    norms = {}
    if r:
        norms[r] = tuple(rounds.load(r, table).agg(length).first()[0]
                         for table in ("state", "authority"))
    state = rounds.load(r) if r else filled(vertices, 1.0, "score")
    done = False
    with (EdgeCells(e, vertices) as forward, EdgeCells(e, vertices, "dst", "src") as backward,
          loop_settings(spark) as loop):
        while not done:
            if tol is None and r >= limit:
                break
            if r >= limit:
                raise DidNotSettle(f"HITS did not settle within {max_iter} rounds")
            norm = norms[r][0] if r else 1.0

            def unit(hub: np.ndarray, scale: float = 1.0 / norm if norm else 0.0) -> np.ndarray:
                return hub * scale

            loop.follow(forward)
            authority, a = rounds.save(
                r + 1, forward.sums(_numbers(state, "score"), renew, "score binary, squares double",
                                    prepare=unit), "authority", metrics=[length])
            loop.follow(backward)
            state, h = rounds.save(
                r + 1, backward.sums(_numbers(authority, "score"), renew,
                                     "score binary, squares double"), metrics=[length])
            norms[r + 1] = (h["length"], a["length"])
            if tol is not None:
                before = scaled(r).select("id", F.col("hub").alias("h0"), F.col("authority").alias("a0"))
                moved = scaled(r + 1).join(before, "id").agg(F.max(F.greatest(
                    F.abs(F.col("hub") - F.col("h0")), F.abs(F.col("authority") - F.col("a0"))))
                ).first()[0]
                done = (moved or 0.0) <= tol
            r += 1
    scores = rounds.result(scaled(r))
    rounds.finish(done=True, rounds=r)
    return scores, r
