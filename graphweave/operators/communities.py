"""Communities by label propagation: every vertex joins the community of most neighbours.

Connected groups of a social graph soon hold nearly everybody; communities are the
close-knit circles inside them.  All vertices move at once, so a run always gives the
same result.  Votes are added up before they are shuffled, so a vertex with very many
neighbours receives one row for each community and map task, not one for each neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..storage import ScratchTables
from .triangles import neighbour_pairs


def communities(edges: DataFrame, rounds: int = 10, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id`` and ``community`` for every vertex with an edge, after ``rounds`` rounds.

    Each vertex starts in a community named by its own id.  In a round it moves to the
    most frequent one among its neighbours and itself, the smallest on equal votes.
    Direction, parallel edges and loops play no part; rows with a null end are left out.
    """
    tables = ScratchTables(edges.sparkSession, "communities")
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    pairs = neighbour_pairs(ends, "a", "b")
    ids = ends.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    votes = tables.save(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
                        .unionByName(ids.withColumn("b", F.col("a"))))
    state = tables.save(ids.select(F.col("a").alias("id"), F.col("a").alias("community")))
    for _ in range(rounds):
        counts = (votes.join(state.withColumnRenamed("id", "a"), "a")
                  .groupBy(F.col("b").alias("id"), "community").agg(F.count(F.lit(1)).alias("n")))
        moved = tables.save(
            counts.groupBy("id").agg(F.min(F.struct(-F.col("n"), "community"))["community"]
                                     .alias("community")))
        tables.drop(state)
        state = moved
    return state
