"""Which pairs are linked over a vertex in between.

Laying out all vertices in between would cost the product of two degrees at a vertex with
very many edges on both sides.  Each pair is instead looked up from the side that has
fewer candidates, which bounds the work by the edges times the square root of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..storage import ScratchTables


def linked_through(pairs: DataFrame, first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows ``a, c`` of ``pairs`` for which some b has ``a, b`` in ``first`` and ``b, c`` in ``second``.

    All three tables must have distinct rows.  Rows with a null are never linked.
    """
    tables = ScratchTables(pairs.sparkSession, "through")
    steps_out = tables.save(first.groupBy("a").agg(F.count(F.lit(1)).alias("n_out")))
    steps_in = tables.save(second.groupBy("c").agg(F.count(F.lit(1)).alias("n_in")))
    asked = tables.save(pairs.select("a", "c").join(steps_out, "a").join(steps_in, "c"))
    forwards = asked.filter("n_out <= n_in").join(first, "a").join(second, ["b", "c"], "left_semi")
    backwards = asked.filter("n_out > n_in").join(second, "c").join(first, ["a", "b"], "left_semi")
    return forwards.select("a", "c").unionByName(backwards.select("a", "c")).distinct()
