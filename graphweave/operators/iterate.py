"""Building blocks of iterative graph jobs.

``PartitionedEdges`` holds the edges once, hash-partitioned by the end that
messages leave from and cached, so a round only moves vertex-sized data:
the per-vertex state joins the edges where they already sit, and the
messages are combined map-side before the one shuffle to their receivers.

A vertex with more edges than an average partition holds (a hot source) would
make one task do a disproportionate share of every round.  Such vertices are
split off: their edges are spread evenly over all partitions and join a
broadcast copy of just their state rows.  A vertex is hot only when it has
more than ``edges / partitions`` edges, so there are at most ``partitions``
hot vertices, which bounds the broadcast.

``Rounds`` saves every finished round as a Parquet dataset under the work
folder and resumes from the newest one when the same job is run again on the
same inputs.  Reading a saved round back also cuts the lineage, so the plan
of round 100 is as small as that of round 1.
"""

from __future__ import annotations

import hashlib
import json
import math
import threading
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import shuffle_partitions
from ..storage import STATE_VERSION, RoundStore, content_key


# Session setting: the fewest edges at one end that can make it hot.
HOT_EDGES_CONF = "spark.graphweave.hotEdgeMin"
# Session setting: how many edges one cached partition of a loop should hold.
EDGES_PER_PARTITION_CONF = "spark.graphweave.edgesPerPartition"


def loop_partitions(spark: SparkSession, edge_count: int) -> int:
    """Partitions for the edges and shuffles of an iterative job.

    Enough that no partition holds more than ``edgesPerPartition`` edges
    (default two million), and never fewer than the session can run at once
    (the smaller of its shuffle partitions and its default parallelism), so a
    small graph is not cut into hundreds of near-empty tasks per round.
    """
    target = int(spark.conf.get(EDGES_PER_PARTITION_CONF, "2000000"))
    floor = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(math.ceil(edge_count / target), floor, 1)


def edge_counts(edges: DataFrame, by: str) -> tuple[DataFrame, int]:
    """Edges at each id in ``by`` (``edge_count``), cached, and their total: one pass over them."""
    counts = edges.groupBy(by).agg(F.count(F.lit(1)).alias("edge_count")).persist(
        StorageLevel.MEMORY_AND_DISK)
    return counts, counts.agg(F.sum("edge_count")).first()[0] or 0


def hot_ends(counts: DataFrame, by: str, total: int, partitions: int,
             min_hot_edges: int | None = None) -> tuple[DataFrame, int]:
    """Ids in ``by`` with more edges than an average partition, and how many there are.

    There are at most ``partitions`` of them, which bounds their broadcast.
    """
    if min_hot_edges is None:
        min_hot_edges = int(counts.sparkSession.conf.get(HOT_EDGES_CONF, "10000"))
    threshold = max(math.ceil(total / partitions), min_hot_edges)
    hot = counts.filter(F.col("edge_count") > threshold).select(by).persist(
        StorageLevel.MEMORY_AND_DISK)
    return hot, hot.count()


class PartitionedEdges:
    """Edges cached and partitioned by ``by`` (``src`` or ``dst``), hot ends split off.

    ``counts`` has the number of edges at each end, from the one pass that sizes the loop.
    """

    def __init__(self, edges: DataFrame, by: str = "src", num_partitions: int | None = None,
                 min_hot_edges: int | None = None):
        self.by = by
        # Counted map-side, before any edge is moved.
        self.counts, total = edge_counts(edges, by)
        self.n = num_partitions or loop_partitions(edges.sparkSession, total)
        self.hot, self.n_hot = hot_ends(self.counts, by, total, self.n, min_hot_edges)
        self.spread = None
        if self.n_hot:
            spread = edges.join(F.broadcast(self.hot), by, "left_semi")
            # Round-robin: parallel edges that are equal in every column are spread too.
            self.spread = spread.repartition(self.n).persist(StorageLevel.MEMORY_AND_DISK)
            edges = edges.join(F.broadcast(self.hot), by, "left_anti")
        self.normal = edges.repartition(self.n, by).persist(StorageLevel.MEMORY_AND_DISK)

    def edges(self) -> DataFrame:
        """All the edges again, from the cached partitions."""
        return self.normal if self.spread is None else self.normal.unionByName(self.spread)

    def gather(self, state: DataFrame, key: str = "id") -> DataFrame:
        """Edges joined with ``state`` rows on the partitioning end.

        ``state`` has one row per vertex id in ``key``; edges whose end has no
        state row are left out (an inner join).
        """
        s = state.withColumnRenamed(key, self.by)
        out = self.normal.join(s, self.by)
        if self.spread is not None:
            hot_state = s.join(F.broadcast(self.hot), self.by, "left_semi")
            out = out.unionByName(self.spread.join(F.broadcast(hot_state), self.by))
        return out

    def release(self) -> None:
        self.normal.unpersist()
        self.hot.unpersist()
        self.counts.unpersist()
        if self.spread is not None:
            self.spread.unpersist()

    def __enter__(self) -> "PartitionedEdges":
        return self

    def __exit__(self, *error) -> None:
        self.release()


class Rounds:
    """Durable, resumable round state of one iterative job run.

    The job is identified by its name, its parameters and the content of its
    inputs.  Running the same job again, in this process or another, continues
    from the newest saved round; with other rows in an input it starts afresh.
    """

    def __init__(self, spark: SparkSession, job: str, params: dict, inputs: list[DataFrame],
                 keep: int | None = 2):
        keys = [content_key(df) for df in inputs]
        self.rows = [key[0] for key in keys]  # of each input
        ident = json.dumps({"params": params, "version": STATE_VERSION,
                            "inputs": [[df.columns, key] for df, key in zip(inputs, keys)]},
                           sort_keys=True, default=str)
        digest = hashlib.sha1(ident.encode()).hexdigest()[:16]
        self.store = RoundStore(spark, job, {"run": digest}, [], keep=keep if keep else 10 ** 9)
        self.spark = spark

    def latest(self, name: str = "state") -> int | None:
        return self.store.latest(name)

    def load(self, r: int, name: str = "state") -> DataFrame:
        return self.store.load(r, name)

    def save(self, r: int, df: DataFrame, name: str = "state", metrics=None):
        return self.store.save(r, df, name, metrics)

    def meta(self) -> dict | None:
        return self.store.read_meta()

    def finish(self, **meta) -> None:
        self.store.write_meta(meta)

    def result(self, df: DataFrame, name: str = "result") -> DataFrame:
        """Write the job's final table and return it read back."""
        return self.store.save(0, df, name)

    def has_result(self, name: str = "result") -> bool:
        return self.store.latest(name) is not None


class LoopPartitions:
    """Handle given by ``loop_settings``: aligns the loop's shuffles with its edges."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def follow(self, edges: "PartitionedEdges | int") -> None:
        """Make every shuffle inside the loop use the edges' partition count."""
        self.spark.conf.set("spark.sql.shuffle.partitions", str(getattr(edges, "n", edges)))


_LOOPS_LOCK = threading.Lock()
_LOOPS = {"active": 0, "saved": None}


@contextmanager
def loop_settings(spark: SparkSession):
    """Settings for the rounds of an iterative job, restored afterwards.

    Adaptive re-planning is switched off inside the loop: the edges are
    already partitioned and their hot ends split, so re-planning every stage
    would only add latency per round.  Automatic broadcasts are off too: each
    would send a round's state through the driver, which adds up over hundreds
    of rounds.  Only the few hot ends are still broadcast.
    Inside the loop every shuffle uses the partition count of the loop's edges
    (``follow``), so the messages' shuffle lines up with the cached edges.
    Loops running at the same time in other threads share the settings; the
    last one to finish restores them.
    """
    keys = ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions",
            "spark.sql.autoBroadcastJoinThreshold")
    with _LOOPS_LOCK:
        if _LOOPS["active"] == 0:
            _LOOPS["saved"] = {k: spark.conf.get(k) for k in keys}
            spark.conf.set(keys[0], "false")
            spark.conf.set(keys[2], "-1")
        _LOOPS["active"] += 1
    try:
        yield LoopPartitions(spark)
    finally:
        with _LOOPS_LOCK:
            _LOOPS["active"] -= 1
            if _LOOPS["active"] == 0:
                for k, v in _LOOPS["saved"].items():
                    spark.conf.set(k, v)


class DidNotSettle(RuntimeError):
    """An iteration reached its round limit without reaching its stopping condition."""
