"""Random graphs with a log-normal out-degree distribution.

Vertices are ``0 .. n-1``.  Each vertex draws an out-degree from
``floor(exp(mu + sigma * z))`` with ``z`` standard normal, keeping the first
of 32 draws that is below ``n`` (or ``n - 1`` if none is), and links to that
many targets drawn uniformly from all vertices; parallel edges and
self-loops may occur.  The vertex attribute is the out-degree and the edge
attribute is 1.

Every random number is a hash of ``seed:vertex:draw``: the first 8 hex
digits of its MD5 give ``h`` and the uniform value is ``(h + 0.5) / 2^32``.
The result is therefore the same however the work is partitioned, and the
whole generator is built-in column expressions over ``spark.range``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

TRIES = 32


def uniform(*parts: Column | str) -> Column:
    """A uniform value in (0, 1) from the hash of the parts joined with ``:``."""
    key = F.concat_ws(":", *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(2.0 ** 32)


def lognormal_graph(spark: SparkSession, n: int, mu: float = 4.0, sigma: float = 1.3,
                    seed: int = 42, num_partitions: int | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Vertices ``id, degree`` and edges ``src, dst, attr`` of a random graph on ``n`` vertices."""
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(n)
    vid = F.col("id").cast("string")

    def draw(t: Column) -> Column:
        u1 = uniform(str(seed), vid, F.lit("d1"), t.cast("string"))
        u2 = uniform(str(seed), vid, F.lit("d2"), t.cast("string"))
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
        return F.floor(F.exp(F.lit(mu) + F.lit(sigma) * z))

    tries = F.transform(F.sequence(F.lit(0), F.lit(TRIES - 1)), draw)
    below = F.filter(tries, lambda d: d < F.lit(n))
    degree = F.when(F.size(below) > 0, F.element_at(below, 1)).otherwise(F.lit(n - 1))
    vertices = ids.select("id", degree.cast("long").alias("degree"))
    slots = vertices.filter(F.col("degree") > 0).select(
        F.col("id").alias("src"), F.explode(F.sequence(F.lit(1), F.col("degree"))).alias("j"))
    target = F.floor(uniform(str(seed), F.col("src").cast("string"), F.lit("t"),
                             F.col("j").cast("string")) * F.lit(n)).cast("long")
    edges = slots.select("src", target.alias("dst"), F.lit(1).alias("attr"))
    return vertices, edges
