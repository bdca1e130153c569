"""Loading the social follow graph from its delivered tables.

``members`` is the vertex export: a member id may appear as exact copies and
as conflicting versions, so the current row is the one with the latest
``updated_at`` (ties: smallest title, then age, then name, then price, nulls
first).  ``follows`` is the edge delivery: rows repeat when an edge is
delivered again (copies share ``edge_id``), a few rows lack an end, and
distinct edge ids may share both ends, which are real parallel edges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.columns import latest_row
from ..graph import Graph

MEMBER_TIES = ["title", "age", "name", "price"]
MEMBER_PAYLOAD = ["name", "title", "age", "kind", "price", "updated_at"]
EDGE_COLUMNS = ["edge_id", "src", "dst", "rel", "weight", "created_at"]


def read_members(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_follows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current_members(members: DataFrame) -> DataFrame:
    """One row per ``member_id``: its latest version, renamed to ``id``.

    A map-side ``min`` over a struct picks the winner, so repeated rows and
    members with many versions are combined before the shuffle.
    """
    win = (members.groupBy("member_id")
           .agg(latest_row("updated_at", MEMBER_TIES, MEMBER_PAYLOAD).alias("_v")))
    return win.select(F.col("member_id").alias("id"),
                      *[F.col("_v")[c].alias(c) for c in MEMBER_PAYLOAD])


def valid_edge_rows(follows: DataFrame) -> DataFrame:
    return follows.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())


def clean_edges(follows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per delivered ``edge_id`` with both ends present.

    Copies of an edge id are identical rows, so the distinct rows are the
    distinct edges.  ``columns`` must include ``edge_id``.
    """
    return valid_edge_rows(follows).select(*(columns or EDGE_COLUMNS)).distinct()


def quarantined_edges(follows: DataFrame) -> DataFrame:
    """Rows with a missing end, with the reason, as delivered."""
    reason = (F.when(F.col("src").isNull() & F.col("dst").isNull(), F.lit("null src and dst"))
              .when(F.col("src").isNull(), F.lit("null src"))
              .otherwise(F.lit("null dst")))
    return (follows.filter(F.col("src").isNull() | F.col("dst").isNull())
            .withColumn("reason", reason))


def edge_ends(edges: DataFrame) -> DataFrame:
    """Distinct ids at either end of the edges (combined map-side)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def vertex_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Every member id plus every edge end, once each."""
    return (members.select(F.col("member_id").alias("id"))
            .unionByName(edges.select(F.explode(F.array("src", "dst")).alias("id")))
            .distinct())


class FollowGraph:
    """The follow graph's parts, all lazy.

    ``edges`` are the clean edges, one per edge id; ``member_ids`` has the ``id`` of every
    members row, repeats included.  ``members`` has the current version of each member,
    keyed ``id``; ``load_members`` is called when a report first asks for it.
    """

    def __init__(self, load_members: Callable[[], DataFrame], edges: DataFrame,
                 member_ids: DataFrame):
        self._load_members = load_members
        self.edges = edges
        self.member_ids = member_ids

    @cached_property
    def members(self) -> DataFrame:
        return self._load_members()

    @property
    def vertex_ids(self) -> DataFrame:
        """Member ids plus edge ends, once each."""
        return (self.member_ids.unionByName(
            self.edges.select(F.explode(F.array("src", "dst")).alias("id"))).distinct())

    def cached(self) -> "FollowGraph":
        """The same graph with the clean edges persisted, for jobs that read them often."""
        return FollowGraph(lambda: self.members, self.edges.persist(StorageLevel.MEMORY_AND_DISK),
                           self.member_ids)

    def release(self) -> None:
        self.edges.unpersist()

    def graph(self, attrs: list[str] | None = None) -> Graph:
        """Graph over every vertex id with the chosen member attributes.

        Ends that have no member row get null attributes.
        """
        attrs = attrs if attrs is not None else ["name", "title", "age"]
        if not attrs:
            return Graph(self.vertex_ids, self.edges)
        vs = self.vertex_ids.join(self.members.select("id", *attrs), "id", "left")
        return Graph(vs, self.edges)

    def member_graph(self, attrs: list[str]) -> Graph:
        """Graph whose vertex table holds members only; other ends join as nulls."""
        return Graph(self.members.select("id", *attrs), self.edges)


def load_follow_graph(spark: SparkSession, members_path: str, follows_path: str,
                      edge_columns: list[str] | None = None,
                      load_members: Callable[[], DataFrame] | None = None) -> FollowGraph:
    """The graph of two delivered tables; ``load_members`` may give a stored current version."""
    members = read_members(spark, members_path)
    edges = clean_edges(read_follows(spark, follows_path), edge_columns)
    return FollowGraph(load_members or (lambda: current_members(members)), edges,
                       members.select(F.col("member_id").alias("id")))
