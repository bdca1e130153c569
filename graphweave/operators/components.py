"""Connected components of an undirected graph, by repeated contraction.

In each round every vertex points to one vertex of its neighbourhood: the one
with the smallest hash, itself included.  Edges are then redrawn between those
targets, which removes a constant share of the vertices on average, whatever
the shape of the graph.  When no edge is left, the pointers of all rounds are
followed back.  Every round works on tables that shrink, and nothing but the
number of remaining edges reaches the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, functions as F

from ..session import work_root
from ..storage import ScratchTables, delete_path, write_table


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id`` and ``component`` for every vertex that has an edge.

    ``component`` is the smallest id among all vertices reachable from ``id``,
    whichever way the edges point.  Rows with a null end are left out; a vertex
    with nothing but a loop is a component of its own.
    """
    spark = edges.sparkSession
    root = f"{work_root(spark)}/components/{uuid.uuid4().hex}"

    def save_edges(df: DataFrame, r: int) -> tuple[DataFrame, int]:
        seen = Observation()
        links = (df.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .distinct().observe(seen, F.count_if(F.col("a") != F.col("b")).alias("n")))
        return write_table(links, f"{root}/edges-{r}"), seen.get["n"]

    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna()
    links, left = save_edges(ends, 0)
    pointers = []
    while left or not pointers:
        r = len(pointers)

        def rank(c: str):
            return F.xxhash64(F.col(c), F.lit(r))

        # Two plain numbers per vertex: Spark sorts the rows to find the smallest struct.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = (both.groupBy(F.col("a").alias("id"))
              .agg(F.min_by("b", rank("b")).alias("best"), F.min(rank("b")).alias("rank"))
              .select("id", F.least(
                  F.struct("rank", F.col("best").alias("to")),
                  F.struct(rank("id").alias("rank"), F.col("id").alias("to")))["to"].alias("to")))
        to = write_table(to, f"{root}/to-{r}")
        pointers.append(to)
        moved = (links.filter("a != b")
                 .join(to.select(F.col("id").alias("a"), F.col("to").alias("ta")), "a")
                 .join(to.select(F.col("id").alias("b"), F.col("to").alias("tb")), "b")
                 .select(F.col("ta").alias("a"), F.col("tb").alias("b")).filter("a != b"))
        links, left = save_edges(moved, r + 1)
        delete_path(spark, f"{root}/edges-{r}")
    rounds = len(pointers)
    labels = pointers.pop().select("id", F.col("to").alias("label"))
    while pointers:
        labels = (pointers.pop().alias("p")
                  .join(labels.alias("l"), F.col("p.to") == F.col("l.id"), "left")
                  .select("p.id", F.coalesce("l.label", "p.to").alias("label")))
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    result = write_table(labels.join(smallest, "label").select("id", "component"),
                         f"{root}/result")
    for name in [f"edges-{rounds}", *(f"to-{r}" for r in range(rounds))]:
        delete_path(spark, f"{root}/{name}")
    return result


def numbered_within(edges: DataFrame, label: str, src: str = "src", dst: str = "dst"
                    ) -> tuple[DataFrame, DataFrame]:
    """Many graphs as a single one whose vertices are plain numbers: ``(links, vertices)``.

    Every value of ``label`` is a graph of its own, and a vertex is one in each of them.
    ``vertices`` has ``number, label, id``, numbered in the order of the ids within each
    label; ``links`` has the edges as numbers ``a, b``.  Numbers are joined, grouped and
    sent far faster than pairs of label and id.  Rows with a null label or end are left out.
    """
    tables = ScratchTables(edges.sparkSession, "numbered")
    keyed = edges.dropna(subset=[label, src, dst]).select(
        F.col(label).alias("label"), F.col(src).alias("a_id"), F.col(dst).alias("b_id"))
    vertices = tables.save(
        keyed.select("label", F.explode(F.array("a_id", "b_id")).alias("id")).distinct()
        .repartitionByRange("label", "id").sortWithinPartitions("label", "id")
        .select(F.monotonically_increasing_id().alias("number"), "label", "id"))

    def end(c: str) -> DataFrame:
        return vertices.select("label", F.col("id").alias(f"{c}_id"), F.col("number").alias(c))

    links = tables.save(keyed.join(end("a"), ["label", "a_id"]).join(end("b"), ["label", "b_id"])
                        .select("a", "b"))
    return links, vertices


def named_again(found: DataFrame, group: str, vertices: DataFrame, label: str) -> DataFrame:
    """``label, id`` and ``group`` for ``found``, which has numbers in ``id`` and ``group``."""
    first = vertices.select(F.col("number").alias(group), F.col("id").alias("_group"))
    return (found.withColumnRenamed("id", "number").join(vertices, "number").join(first, group)
            .select(F.col("label").alias(label), "id", F.col("_group").alias(group)))


def components_within(edges: DataFrame, label: str, src: str = "src", dst: str = "dst"
                      ) -> DataFrame:
    """Connected components of many graphs in one run: ``label, id, component``.

    Every value of ``label`` is a graph of its own, and a vertex is one in each of them.
    Rows with a null label or end are left out.
    """
    links, vertices = numbered_within(edges, label, src, dst)
    return named_again(connected_components(links, "a", "b"), "component", vertices, label)
