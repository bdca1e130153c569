"""Session settings and the shared work folder.

Iterative jobs and streaming jobs keep durable state (finished rounds, stream
checkpoints, written tables) under one folder that every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and never invented there.  Only a local session with no
such setting (a test or a laptop run) gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "graphweave", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the graph jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for durable job state: the session's ``spark.checkpoint.dir``.

    A local session without that setting gets a private folder, which is also
    registered as the checkpoint directory.  A cluster session without it is
    an error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; graph jobs need a shared folder "
            "for round state and stream checkpoints")
    root = tempfile.mkdtemp(prefix="graphweave-")
    sc.setCheckpointDir(root)
    _LOCAL_ROOTS[app] = root
    return root


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to pre-partition edges."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
