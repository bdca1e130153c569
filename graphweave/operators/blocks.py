"""Sums over edges for rankings, with the vertices' numbers kept together in blocks.

A ranking asks the same question in every round: given one number for each vertex, what
do the numbers add up to along the edges?  With a row for each message, ids and row headers
outweigh the numbers, and all edges are joined again in each round.  Here the vertices are
dealt into a few blocks by the hash of their id, and a block's numbers travel as one array
in the order of its ids.  The edges are stored once, as positions in these arrays, in cells
that each hold the edges from one block.  A round sends each block to its cells, and each
cell sends one sum for every vertex that its edges enter.

A block with more edges than a cell should hold, say one with a very active account, is
spread over several cells.  No task holds more than some cells and one block's sums.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

# The functions below run inside tasks, where this package need not be installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Session setting: how many edges one cell, and how many vertices one block, should hold.
EDGES_PER_CELL_CONF = "spark.graphweave.edgesPerCell"
MIN_BLOCKS = 4
SUMS = "block int, size int, entered binary, sums binary, carried binary"


def edges_per_cell(spark: SparkSession) -> int:
    return int(spark.conf.get(EDGES_PER_CELL_CONF, "16000000"))


def block_vertices(vertex_ids: DataFrame, n_vertices: int, n_edges: int) -> DataFrame:
    """``block, size, ids``: the sorted ids of each block, as one array of 64-bit numbers."""
    n = max(MIN_BLOCKS, math.ceil(max(n_vertices, n_edges) / edges_per_cell(vertex_ids.sparkSession)))

    def together(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(rows["id"].to_numpy(np.int64))
        return pd.DataFrame({"block": [key[0]], "size": [len(ids)], "ids": [ids.tobytes()]})

    return (vertex_ids.select(F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("block"), "id")
            .groupBy("block").applyInPandas(together, "block int, size int, ids binary"))


def filled(blocks: DataFrame, value: float, *names: str) -> DataFrame:
    """``block`` and, for each name, an array with ``value`` for every vertex of the block."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            arrays = [np.full(size, value).tobytes() for size in batch["size"]]
            yield pd.DataFrame({"block": batch["block"], **{name: arrays for name in names}})

    return blocks.select("block", "size").mapInPandas(
        fill, ", ".join(["block int", *[f"{name} binary" for name in names]]))


def by_vertex(blocks: DataFrame, **values: str) -> DataFrame:
    """``id, block, at`` for every vertex, and a double for each array column in ``values``."""
    def apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids = np.frombuffer(row["ids"], np.int64)
                arrays = {name: np.frombuffer(row[c]) for name, c in values.items()}
                for i in range(0, len(ids), 1_000_000):
                    part = slice(i, i + 1_000_000)
                    yield pd.DataFrame({
                        "id": ids[part], "block": np.int32(row["block"]),
                        "at": np.arange(i, i + len(ids[part]), dtype=np.int32),
                        **{name: a[part] for name, a in arrays.items()}})

    return blocks.mapInPandas(apart, ", ".join(["id long, block int, at int",
                                                *[f"{name} double" for name in values]]))


def pack_edges(rows: pd.DataFrame) -> bytes:
    """The edges of one cell, by the block and then the vertex that they enter."""
    degree = None
    if "degree" in rows:
        degree = np.ones(rows["at"].max() + 1, np.int32)
        degree[rows["at"]] = rows["degree"]
    rows = rows.sort_values(["to_block", "to"], kind="stable")
    parts = []
    for block, part in rows.groupby("to_block", sort=False):
        to = part["to"].to_numpy()
        first = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
        entered = np.zeros(to[-1] + 1, bool)
        entered[to[first]] = True
        parts.append((int(block), part["at"].to_numpy(np.int32), first, np.packbits(entered).tobytes()))
    return pickle.dumps((degree, parts))


def sender(prepare: Callable[[np.ndarray], np.ndarray] | None) -> Callable:
    """For each block that a cell's edges enter, which vertices they enter and their sums."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for edges, numbers in zip(batch["edges"], batch["numbers"]):
                degree, parts = pickle.loads(edges)
                values = np.frombuffer(numbers)
                values = values if prepare is None else prepare(values)
                if degree is not None:
                    values = values[:len(degree)] / degree
                for block, at, first, entered in parts:
                    yield pd.DataFrame({"block": [block], "size": [None], "entered": [entered],
                                        "sums": [np.add.reduceat(values[at], first).tobytes()],
                                        "carried": [None]})
    return send


def receive(rows: pd.DataFrame) -> tuple[np.ndarray, bytes | None]:
    """The sums that entered one block, and what its own row carried."""
    own = rows[rows["size"].notna()]
    total = np.zeros(int(own["size"].iloc[0]))
    for entered, sums in zip(rows["entered"], rows["sums"]):
        if entered is not None:
            total[np.flatnonzero(np.unpackbits(np.frombuffer(entered, np.uint8)))] += np.frombuffer(sums)
    return total, own["carried"].iloc[0]


class EdgeCells:
    """The edges as cached cells; ``sums`` adds up numbers along them, from ``src`` to ``dst``.

    ``vertices`` is the stored result of ``block_vertices``.  Edges with an end that is no
    vertex carry nothing.  With ``shared``, a vertex divides its number among its edges.
    """

    def __init__(self, edges: DataFrame, vertices: DataFrame, src: str = "src", dst: str = "dst",
                 shared: bool = False):
        self.vertices = vertices
        places = by_vertex(vertices)
        start = places.withColumnRenamed("id", src)
        if shared:
            start = start.join(edges.groupBy(src).agg(F.count(F.lit(1)).cast("int").alias("degree")), src)
        end = places.select(F.col("id").alias(dst), F.col("block").alias("to_block"),
                            F.col("at").alias("to"))
        placed = edges.select(src, dst).join(start, src).join(end, dst).drop(src, dst).persist(
            StorageLevel.MEMORY_AND_DISK)
        most = edges_per_cell(edges.sparkSession)
        # How many cells each block's edges fill: one row per block.
        spread = {r["block"]: math.ceil(r["n"] / most)
                  for r in placed.groupBy("block").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.spread = F.create_map(*[F.lit(x) for kv in (spread or {-1: 1}).items() for x in kv])
        self.n = max(1, sum(spread.values()))

        def cell(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"block": [key[0]], "cell": [key[1]], "edges": [pack_edges(rows)]})

        self.cells = (placed.withColumn("cell", F.pmod(F.xxhash64("to_block", "to"),
                                                       self.spread[F.col("block")]).cast("int"))
                      .groupBy("block", "cell").applyInPandas(cell, "block int, cell int, edges binary")
                      .repartition(self.n, "block", "cell").sortWithinPartitions("block", "cell")
                      .persist(StorageLevel.MEMORY_AND_DISK))
        self.cells.count()
        placed.unpersist()

    def sums(self, numbers: DataFrame, update: Callable[[np.ndarray, bytes | None], dict],
             columns: str, carried: DataFrame | None = None,
             prepare: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
        """One row per block: ``block`` and what ``update`` makes of the sums that enter it.

        ``numbers`` has ``block`` and an array of doubles in ``numbers``, which ``prepare``
        may change before they are sent.  ``carried``, with ``block`` and ``carried``, gives
        ``update`` an array of the receiving block as well.
        """
        cells = self.spread[F.col("block")]
        to_cells = numbers.filter(cells.isNotNull()).withColumn(
            "cell", F.explode(F.sequence(F.lit(0), cells - 1)))
        sent = self.cells.join(to_cells, ["block", "cell"]).select("edges", "numbers").mapInPandas(
            sender(prepare), SUMS)
        none = F.lit(None).cast("binary")
        own = self.vertices.select("block", "size")
        own = own.withColumn("carried", none) if carried is None else own.join(carried, "block")
        schema = f"block int, {columns}"
        names = [c.split()[0] for c in schema.split(", ")]

        def renew(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([{"block": key[0], **update(*receive(rows))}], columns=names)

        return (sent.unionByName(own.select("block", "size", none.alias("entered"),
                                            none.alias("sums"), "carried"))
                .groupBy("block").applyInPandas(renew, schema))

    def release(self) -> None:
        self.cells.unpersist()

    def __enter__(self) -> "EdgeCells":
        return self

    def __exit__(self, *error) -> None:
        self.release()
