"""Durable tables and per-round state under the shared work folder.

Every path goes through Hadoop's FileSystem, so the same code works on a
local disk, HDFS or an object store.  Iterative jobs save each finished round
as a Parquet dataset with a ``_SUCCESS`` marker; a rerun with the same inputs
and parameters finds the newest finished round and resumes from it.  Reading a
saved round back also cuts the lineage, so plans stay the same size no matter
how many rounds run.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from .session import work_root


# Raised when the format or the meaning of saved rounds changes.
STATE_VERSION = 3


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Record a small text value from the driver without deleting anything.

    Each write adds a numbered file under ``path``; ``read_text`` returns the
    newest.  A file appears under its final name by rename only when complete.
    """
    fs, folder = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    names = [n for n in list_names(spark, path) if n.endswith(".txt")]
    seq = max((int(n.split(".")[0]) for n in names), default=0) + 1
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}/_{seq:012d}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{path}/{seq:012d}.txt"))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The newest value written by ``write_text`` at ``path``, or ``None``."""
    names = sorted(n for n in list_names(spark, path) if n.endswith(".txt"))
    if not names:
        return None
    fs, _ = _fs(spark, path)
    stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{names[-1]}"))
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
            stream, "UTF-8"))
    finally:
        stream.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> list:
    """What tells one state of the input tables from another, to key written tables.

    The files' number, sizes and modification times are listed and combined by
    Spark, so a table of very many files needs no call per file.
    """
    out = []
    for p in paths:
        if not path_exists(spark, p):
            out.append([p, None])
            continue
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
                 .select("path", "length", "modificationTime"))
        out.append([p, *content_key(files)])
    return out


def content_key(df: DataFrame) -> list:
    """Row count and two sums of row hashes: equal for equal rows in any order or session."""
    sums = [F.sum(F.pmod(F.xxhash64(F.lit(i), *df.columns), F.lit(2 ** 31))) for i in (1, 2)]
    return list(df.agg(F.count(F.lit(1)), *sums).first())


def job_dir(spark: SparkSession, job: str, params: dict, inputs: list[str]) -> str:
    """Folder for one job run, keyed by its parameters and input files."""
    key = json.dumps({"job": job, "params": params,
                      "inputs": input_fingerprint(spark, inputs)}, sort_keys=True, default=str)
    digest = hashlib.sha1(key.encode()).hexdigest()[:16]
    return f"{work_root(spark)}/graphweave/{job}/{digest}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RoundStore:
    """Saved rounds of one iterative job.

    ``save(r, df)`` writes round ``r`` and returns it read back, which is the
    lineage cut.  ``latest()`` gives the newest finished round, or ``None``.
    Rounds this process wrote and that are two or more behind the newest are
    removed; rounds found from an earlier run are left in place.
    """

    def __init__(self, spark: SparkSession, job: str, params: dict, inputs: list[str],
                 keep: int = 2):
        self.spark = spark
        self.root = job_dir(spark, job, params, inputs)
        self.keep = keep
        self._written: dict[str, list[int]] = {}

    def _path(self, name: str, r: int) -> str:
        return f"{self.root}/{name}/round={r:06d}"

    def latest(self, name: str = "state") -> int | None:
        done = []
        for entry in list_names(self.spark, f"{self.root}/{name}"):
            if entry.startswith("round=") and path_exists(
                    self.spark, f"{self.root}/{name}/{entry}/_SUCCESS"):
                done.append(int(entry.split("=", 1)[1]))
        return max(done) if done else None

    def load(self, r: int, name: str = "state") -> DataFrame:
        return self.spark.read.parquet(self._path(name, r))

    def save(self, r: int, df: DataFrame, name: str = "state",
             metrics: list[Column] | None = None):
        """Write round ``r``; with ``metrics``, also return them as a dict.

        The metrics are aggregates observed while the round is written, so
        they cost no extra pass over the data.
        """
        obs = None
        if metrics:
            obs = Observation(f"{name}_{r}")
            df = df.observe(obs, *metrics)
        out = write_table(df, self._path(name, r))
        written = self._written.setdefault(name, [])
        written.append(r)
        for x in [x for x in written if x <= r - self.keep]:
            delete_path(self.spark, self._path(name, x))
            written.remove(x)
        if obs is not None:
            return out, dict(obs.get)
        return out

    def once(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A table that all rounds read: written by the first run, read by those that resume."""
        if self.latest(name) is None:
            return write_table(make(), self._path(name, 0))
        return self.load(0, name)

    def write_meta(self, meta: dict) -> None:
        write_text(self.spark, f"{self.root}/meta.json", json.dumps(meta, sort_keys=True))

    def read_meta(self) -> dict | None:
        text = read_text(self.spark, f"{self.root}/meta.json")
        return json.loads(text) if text else None


class ScratchTables:
    """Tables of one run of a job, in a new folder; reading them back cuts the lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
        self.tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        return self.save_counting(df)[0]

    def save_counting(self, df: DataFrame, condition: Column | None = None
                      ) -> tuple[DataFrame, int]:
        """The stored table, and how many of its rows meet ``condition`` (by default all)."""
        seen = Observation()
        counted = F.count(F.lit(1)) if condition is None else F.count_if(condition)
        path = f"{self.root}/{len(self.tables)}"
        table = write_table(df.observe(seen, counted.alias("n")), path)
        self.tables.append((table, path))
        return table, seen.get["n"]

    def drop(self, *done: DataFrame) -> None:
        """Delete tables of this run that nothing reads any more."""
        for path in [p for t, p in self.tables if any(t is d for d in done)]:
            delete_path(self.spark, path)
