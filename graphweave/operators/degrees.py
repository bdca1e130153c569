"""Degree counts and the structural reports built on them.

All counts are hash aggregations with a map-side partial step, so a hot
vertex (one target of a tenth of all edges, say) costs one partial row per
map task rather than one task holding all its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..graph import Graph


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree`` for every vertex that is the target of an edge."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree`` for every vertex that is the source of an edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``id, degree``: in plus out; a self-loop counts twice; isolated vertices absent."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


def in_out_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree`` in one pass over the edges (sparse)."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")))).alias("e"))
    return (ends.groupBy(F.col("e.id").alias("id"))
            .agg(F.sum("e.i").cast("long").alias("in_degree"),
                 F.sum("e.o").cast("long").alias("out_degree")))


def degree_profile(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with both degrees (0 when none) and its role.

    Role is ``isolated`` with no edges, ``sink`` with no out-edges,
    ``source`` with no in-edges, else ``inner``.
    """
    g = Graph(vertex_ids.select("id"), edges).outer_join_vertices(
        in_out_degrees(edges), defaults={"in_degree": 0, "out_degree": 0})
    d = g.vertices.select("id", F.col("in_degree").cast("long").alias("in_degree"),
                          F.col("out_degree").cast("long").alias("out_degree"))
    role = (F.when((F.col("in_degree") == 0) & (F.col("out_degree") == 0), F.lit("isolated"))
            .when(F.col("out_degree") == 0, F.lit("sink"))
            .when(F.col("in_degree") == 0, F.lit("source"))
            .otherwise(F.lit("inner")))
    return d.withColumn("role", role)


def degree_histogram(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``degree, vertices``: how many vertices have each total degree, zeros included."""
    d = vertex_ids.join(degrees(edges), "id", "left").select(
        F.coalesce("degree", F.lit(0)).alias("degree"))
    return d.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_by(df: DataFrame, value: str, key: str = "id", n: int = 1) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties to the smallest ``key``.

    Spark plans this as a per-partition top-n and a final merge of n rows per
    partition, never a global sort of the input.
    """
    return df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)


def ranked_top(df: DataFrame, value: str, key: str, n: int, position: str = "position",
               ascending_value: bool = False) -> DataFrame:
    """Top ``n`` rows by ``value`` (ties: smallest ``key``) numbered 1..n.

    The limit runs first, so the numbering window only sees ``n`` rows.
    """
    order = [F.col(value).asc() if ascending_value else F.col(value).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(position, F.row_number().over(w).cast("int"))


def parallel_edge_groups(edges: DataFrame, label: str = "rel") -> DataFrame:
    """Ordered pairs joined by two or more edges, with edge and distinct-label counts."""
    return (edges.groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("edges"), F.countDistinct(label).alias("labels"))
            .filter(F.col("edges") >= 2))


def label_summary(edges: DataFrame, label: str = "rel") -> DataFrame:
    """Per label as stored (null is its own group): edges, distinct sources, distinct targets."""
    return (edges.groupBy(label)
            .agg(F.count(F.lit(1)).alias("edges"),
                 F.countDistinct("src").alias("sources"),
                 F.countDistinct("dst").alias("targets")))


def end_counts(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, as_src, as_dst`` for the given ids, counted over the edges (0 when none)."""
    d = in_out_degrees(edges)
    return ids.join(d, "id", "left").select(
        "id", F.coalesce("out_degree", F.lit(0)).alias("as_src"),
        F.coalesce("in_degree", F.lit(0)).alias("as_dst"))
