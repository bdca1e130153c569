"""The targets most alike by who points at them.

Two targets are alike as far as the same vertices point at both.  Every vertex that
points at many others brings them together in pairs, so its list is cut into blocks and
each two blocks are a piece of work of their own, dealt out evenly.  A pair is counted
once and only then given to both of its sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..storage import ScratchTables
from .recommend import listed_in_blocks


def most_similar(edges: DataFrame, n: int = 10, src: str = "src", dst: str = "dst") -> DataFrame:
    """The ``n`` targets most similar to each: ``id, position, similar, shared, similarity``.

    ``shared`` counts the vertices that point at both, ``similarity`` is their share of
    those that point at either.  On equal similarity the smaller id comes first.
    Parallel edges count once, loops and rows with a null end not at all.
    """
    tables = ScratchTables(edges.sparkSession, "similar")
    pairs = tables.save(edges.filter(F.col(src) != F.col(dst)).select(
        F.col(src).alias("by"), F.col(dst).alias("id")).distinct())
    sizes = tables.save(pairs.groupBy("id").agg(F.count(F.lit(1)).alias("size")))
    lists = tables.save(listed_in_blocks(pairs, "by", "id"))
    blocks = tables.save(lists.join(lists.withColumnRenamed("id", "other"), "by")
                         .filter(F.array_min("id") < F.array_max("other")).drop("by"))
    together = (blocks.repartition(edges.sparkSession.sparkContext.defaultParallelism * 4)
                .select(F.explode("id").alias("id"), "other")
                .select("id", F.explode("other").alias("other")).filter("id < other")
                .groupBy("id", "other").agg(F.count(F.lit(1)).alias("shared")))
    either = F.col("size") + F.col("other_size") - F.col("shared")
    scored = (tables.save(together).join(sizes, "id")
              .join(sizes.select(F.col("id").alias("other"), F.col("size").alias("other_size")), "other")
              .select("id", "other", "shared", (F.col("shared") / either).alias("similarity")))
    sides = F.array(*[F.struct(F.col(a).alias("id"), F.col(b).alias("similar"))
                      for a, b in (("id", "other"), ("other", "id"))])
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar")
    return (scored.select(F.inline(sides), "shared", "similarity")
            .withColumn("position", F.row_number().over(best).cast("int"))
            .filter(F.col("position") <= n)
            .select("id", "position", "similar", "shared", "similarity"))
