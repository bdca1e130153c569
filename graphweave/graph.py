"""The property graph: a pair of DataFrames.

``vertices`` has a BIGINT ``id`` column, unique and never null, plus any
attribute columns.  ``edges`` has BIGINT ``src`` and ``dst`` columns plus any
attribute columns; parallel edges and self-loops are kept.  Every method is a
lazy composition of built-in DataFrame operations, so Catalyst prunes columns,
pushes filters to the scan and picks the join strategy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _attrs(df: DataFrame, keys: tuple[str, ...]) -> list[str]:
    return [c for c in df.columns if c not in keys]


class Graph:
    """Directed property multigraph over vertex and edge DataFrames."""

    def __init__(self, vertices: DataFrame, edges: DataFrame):
        if "id" not in vertices.columns:
            raise ValueError("vertices need an 'id' column")
        if "src" not in edges.columns or "dst" not in edges.columns:
            raise ValueError("edges need 'src' and 'dst' columns")
        self.vertices = vertices
        self.edges = edges

    # ----------------------------------------------------------------- build
    @classmethod
    def build(cls, vertices: DataFrame, edges: DataFrame, defaults: dict | None = None,
              merge: dict[str, Column] | None = None, validate: bool = True,
              keep: str = "smallest") -> "Graph":
        """Combine vertices and edges into a graph.

        Edge ends missing from ``vertices`` become vertices whose attributes
        are ``defaults`` (null where not given); stored nulls stay null.
        Duplicate vertex ids collapse to one row: by default the smallest
        attribute struct, or per column by the aggregates in ``merge``.  With
        ``keep="first_row"`` the caller promises ids are already unique (say,
        the output of a grouping by id) and any duplicate raises instead.
        A null id or edge end raises when ``validate`` is on.
        """
        vertices = vertices.withColumn("id", F.col("id").cast("long"))
        edges = (edges.withColumn("src", F.col("src").cast("long"))
                 .withColumn("dst", F.col("dst").cast("long")))
        if validate:
            vertices = vertices.filter(F.when(F.col("id").isNull(), F.raise_error(
                F.lit("vertex table holds a null id"))).otherwise(F.lit(True)))
            edges = edges.filter(F.when(F.col("src").isNull() | F.col("dst").isNull(),
                                        F.raise_error(F.lit("edge table holds a null end")))
                                 .otherwise(F.lit(True)))
        attrs = _attrs(vertices, ("id",))
        if keep == "first_row":
            repeated = F.raise_error(F.lit("vertex table repeats an id"))
            unique = (vertices.groupBy("id")
                      .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in attrs])
                      .filter(F.when(F.col("_n") > 1, repeated).otherwise(F.lit(True)))
                      .drop("_n"))
        elif merge:
            unique = vertices.groupBy("id").agg(*[merge[c].alias(c) if c in merge
                                                  else F.min(c).alias(c) for c in attrs])
        elif attrs:
            unique = (vertices.groupBy("id")
                      .agg(F.min(F.struct(*attrs)).alias("_v"))
                      .select("id", *[F.col("_v")[c].alias(c) for c in attrs]))
        else:
            unique = vertices.select("id").distinct()
        ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        missing = ends.join(unique.select("id"), "id", "left_anti")
        defaults = defaults or {}
        fill = [F.lit(defaults.get(c)).cast(unique.schema[c].dataType).alias(c) for c in attrs]
        added = missing.select("id", *fill)
        return cls(unique.unionByName(added), edges)

    # ----------------------------------------------------------------- views
    def counts(self) -> DataFrame:
        """One row: ``n_vertices``, ``n_edges``."""
        return one_row(n_vertices=self.vertices.agg(F.count(F.lit(1))),
                       n_edges=self.edges.agg(F.count(F.lit(1))))

    def vertex_attrs(self) -> list[str]:
        return _attrs(self.vertices, ("id",))

    def edge_attrs(self) -> list[str]:
        return _attrs(self.edges, ("src", "dst"))

    # ------------------------------------------------------------- transforms
    def subgraph(self, vertex_pred: Column | None = None,
                 edge_pred: Column | None = None) -> "Graph":
        """Vertices passing ``vertex_pred``; edges passing ``edge_pred`` with both ends kept.

        ``edge_pred`` may use edge columns and ``src_<attr>`` / ``dst_<attr>``
        triplet columns.  Vertices left without edges stay in the graph.
        """
        vs = self.vertices if vertex_pred is None else self.vertices.filter(vertex_pred)
        es = self.edges
        if edge_pred is not None:
            es = Graph(self.vertices, es).triplets().filter(edge_pred).select(*self.edges.columns)
        ids = vs.select("id")
        es = (es.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
              .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
              .select(*self.edges.columns))
        return Graph(vs, es)

    def reverse(self) -> "Graph":
        """Every edge flipped, attributes kept."""
        cols = [F.col("dst").alias("src"), F.col("src").alias("dst")]
        cols += [F.col(c) for c in self.edge_attrs()]
        return Graph(self.vertices, self.edges.select(*cols))

    def map_vertices(self, **exprs: Column) -> "Graph":
        """Replace or add vertex attributes; the expressions may read ``id``."""
        return Graph(self.vertices.withColumns(exprs), self.edges)

    def map_edges(self, **exprs: Column) -> "Graph":
        """Replace or add edge attributes; the structure is unchanged."""
        return Graph(self.vertices, self.edges.withColumns(exprs))

    def contract(self, by: str) -> "Graph":
        """Merge all vertices with an equal value in the column ``by`` into one.

        The new vertices have that value as ``id`` and the number merged as ``size``; the
        new edges have the number of old ones as ``edges``, with those inside a vertex as
        its loop.  Vertices with a null value vanish, with all their edges.
        """
        named = self.vertices.filter(F.col(by).isNotNull()).select("id", F.col(by).alias("to"))
        merged = (self.edges.select("src", "dst")
                  .join(named.select(F.col("id").alias("src"), F.col("to").alias("new_src")), "src")
                  .join(named.select(F.col("id").alias("dst"), F.col("to").alias("new_dst")), "dst")
                  .groupBy(F.col("new_src").alias("src"), F.col("new_dst").alias("dst"))
                  .agg(F.count(F.lit(1)).alias("edges")))
        return Graph(named.groupBy(F.col("to").alias("id")).agg(F.count(F.lit(1)).alias("size")),
                     merged)

    def outer_join_vertices(self, other: DataFrame, on: str = "id",
                            defaults: dict | None = None) -> "Graph":
        """Left join a per-vertex table onto the vertices, keeping the edges.

        ``other`` must be unique on ``on``.  Ids only in ``other`` are dropped;
        vertices without a match get ``defaults`` (null where not given).
        """
        other = other.withColumnRenamed(on, "id") if on != "id" else other
        joined = self.vertices.join(other, "id", "left")
        for c, v in (defaults or {}).items():
            joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
        return Graph(joined, self.edges)

    # --------------------------------------------------------------- triplets
    def triplets(self, src_cols: list[str] | None = None,
                 dst_cols: list[str] | None = None) -> DataFrame:
        """One row per edge with both ends' attributes.

        Columns are the edge columns plus ``src_<attr>`` and ``dst_<attr>``.
        Only the listed attributes are joined; an empty list skips that join.
        An end with no vertex row gets nulls, and the edge is kept.
        The join on ``dst`` runs first so that, when the caller aggregates by
        ``dst`` afterwards, adaptive execution can still split a hot target.
        """
        attrs = self.vertex_attrs()
        src_cols = attrs if src_cols is None else src_cols
        dst_cols = attrs if dst_cols is None else dst_cols
        out = self.edges
        if dst_cols:
            dv = self.vertices.select(F.col("id").alias("dst"),
                                      *[F.col(c).alias(f"dst_{c}") for c in dst_cols])
            out = out.join(dv, "dst", "left")
        if src_cols:
            sv = self.vertices.select(F.col("id").alias("src"),
                                      *[F.col(c).alias(f"src_{c}") for c in src_cols])
            out = out.join(sv, "src", "left")
        first = ["src", "dst"] + self.edge_attrs()
        return out.select(*first, *[c for c in out.columns if c not in first])


def one_row(**aggregates: DataFrame) -> DataFrame:
    """One row holding several one-value aggregates as scalar subqueries."""
    spark = next(iter(aggregates.values())).sparkSession
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in aggregates.items()])
