"""How the connected groups of a graph merge as its edges arrive.

Finding the groups anew after every step would read all edges as often as there are
steps.  Steps are therefore put into about as many blocks as each block has steps.  One
run finds the groups at the start of every block, a second one those after every step of
a block, over the groups found first instead of single vertices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from ..storage import ScratchTables
from .components import components_within


def group_growth(edges: DataFrame, steps: int, src: str = "src", dst: str = "dst",
                 step: str = "step") -> DataFrame:
    """``step, merges, largest`` for every step from 0 to ``steps - 1``.

    ``merges`` is the number of times so far that an edge joined two groups, so the
    number of groups is that of the vertices less ``merges``.  ``largest`` is the size of
    the largest group so far, 1 if nothing has merged.  ``edges`` has the step in which
    each edge arrives; direction, parallel edges and loops play no part.
    """
    tables = ScratchTables(edges.sparkSession, "growth")
    width = max(1, math.ceil(math.sqrt(steps)))
    last = (steps - 1) // width
    block = F.floor(F.col("step") / width).cast("int").alias("block")
    ends = [F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")]
    first = tables.save(edges.filter(F.col(src) != F.col(dst)).groupBy(*ends)
                        .agg(F.min(step).cast("int").alias("step")).select("*", block))

    before = tables.save(components_within(
        first.filter(F.col("block") < last)
        .withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.lit(last)))), "block", "a", "b"))
    sizes = tables.save(before.groupBy("block", F.col("component").alias("id"))
                        .agg(F.count(F.lit(1)).alias("size")))

    def group_of(end: str) -> DataFrame:
        return before.select("block", F.col("id").alias(end), F.col("component").alias(f"group_{end}"))

    a, b = (F.coalesce(f"group_{end}", end) for end in "ab")
    inside = (first.join(group_of("a"), ["block", "a"], "left").join(group_of("b"), ["block", "b"], "left")
              .select("block", "step", F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
              .filter("a != b").groupBy("block", "a", "b").agg(F.min("step").alias("step")))
    block_end = F.least((F.col("block") + 1) * width, F.lit(steps)) - 1
    after = components_within(
        inside.select(F.explode(F.sequence("step", block_end)).alias("step"), "a", "b"),
        "step", "a", "b")
    grown = (after.withColumn("block", block).join(sizes, ["block", "id"], "left")
             .groupBy("block", "step", "component")
             .agg((F.count(F.lit(1)) - 1).alias("merges"),
                  F.sum(F.coalesce("size", F.lit(1))).alias("size"))
             .groupBy("step").agg(F.sum("merges").alias("merges"), F.max("size").alias("size")))

    # One row a step from here on.
    every = edges.sparkSession.range(steps).select(F.col("id").cast("int").alias("step"))
    merges = F.coalesce("merges", F.lit(0))
    new = merges - F.lag(merges, 1, 0).over(Window.partitionBy("block").orderBy("step"))
    so_far = Window.orderBy("step")
    return (every.join(grown, "step", "left").withColumn("block", block).withColumn("new", new)
            .select("step", F.sum("new").over(so_far).alias("merges"),
                    F.coalesce(F.max("size").over(so_far), F.lit(1)).cast("long").alias("largest")))
