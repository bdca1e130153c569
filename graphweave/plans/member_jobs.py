"""Keeping the member table current from change records.

Each member's events are its ``members`` rows (time ``updated_at``) and its
``member_changes`` rows (time ``changed_at``).  The winner is the latest
event; on equal times a change beats a member row and a larger
``change_id`` beats a smaller one, and among member rows the smallest
(title, age, name) wins, nulls first.  A winning delete removes the member.
The winner is a map-side ``min`` over one ordering struct, so a member that
changes very often still costs one partial row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..storage import job_dir, write_table
from .tables import table_path


def member_row_events(members: DataFrame) -> DataFrame:
    """Member rows as events: time ``updated_at``, an upsert, no change id."""
    return members.select(
        "member_id", F.col("updated_at").alias("t"), F.lit(0).alias("is_change"),
        F.lit(None).cast("long").alias("change_id"), F.lit("upsert").alias("op"),
        "name", "title", "age")


def change_events(changes: DataFrame) -> DataFrame:
    """Change records as events: time ``changed_at``."""
    return changes.select(
        "member_id", F.col("changed_at").alias("t"), F.lit(1).alias("is_change"),
        "change_id", "op", "name", "title", "age")


def member_events(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Both kinds of event in one shape."""
    return member_row_events(members).unionByName(change_events(changes))


def winning_events(events: DataFrame) -> DataFrame:
    """The one event per member that decides, deletes included, in the shape of ``events``."""
    order = F.struct((-F.unix_micros("t")).alias("k1"), (-F.col("is_change")).alias("k2"),
                     (-F.col("change_id")).alias("k3"), F.col("title").alias("k4"),
                     F.col("age").alias("k5"), F.col("name").alias("k6"),
                     F.struct(*events.columns).alias("event"))
    return events.groupBy("member_id").agg(F.min(order)["event"].alias("w")).select("w.*")


def merge_events(events: DataFrame) -> DataFrame:
    """The current members: winning events without those deleted."""
    return (winning_events(events).filter(F.col("op") != F.lit("delete"))
            .select("member_id", "name", "title", "age", F.col("t").alias("changed_at")))


def member_changes_merge(spark: SparkSession, base: str, write: bool = True) -> DataFrame:
    """Current member table after applying every change by event time.

    Written as a table (replaced on rerun, so rerunning with the same changes
    gives the same table) and returned read back.
    """
    members = spark.read.parquet(table_path(base, "members"))
    changes = spark.read.parquet(table_path(base, "member_changes"))
    merged = merge_events(member_events(members, changes))
    if not write:
        return merged
    out = job_dir(spark, "member_changes_merge", {}, [table_path(base, "members"),
                                                      table_path(base, "member_changes")])
    return write_table(merged, f"{out}/members")


MEMBER_CHANGES_MERGE_SQL = """
WITH ev AS (
  SELECT member_id, updated_at AS t, 0 AS is_change, CAST(NULL AS BIGINT) AS change_id,
         'upsert' AS op, name, title, age FROM members
  UNION ALL
  SELECT member_id, changed_at, 1, change_id, op, name, title, age FROM member_changes),
w AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY t DESC, is_change DESC,
        change_id DESC NULLS LAST, title ASC NULLS FIRST, age ASC NULLS FIRST,
        name ASC NULLS FIRST) AS rn FROM ev)
SELECT member_id, name, title, age, t AS changed_at FROM w WHERE rn = 1 AND op <> 'delete'
"""


def deleted_members(members: DataFrame, changes: DataFrame) -> DataFrame:
    """``member_id`` of every member whose latest event is a delete."""
    return (winning_events(member_events(members, changes))
            .filter(F.col("op") == F.lit("delete")).select("member_id"))


# The columns that refer to a member, in each table of the follow graph.
MEMBER_REFERENCES = {"members": ["member_id"], "follows": ["src", "dst"],
                     "member_changes": ["member_id"], "score_runs": ["vertex_id"]}


def deleted_member_purge(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every table without the rows that refer to deleted members; count what went.

    An edge goes if either end is deleted.  The stored tables are not touched: the
    cleaned ones are written under ``folder`` (by default the job's own work folder),
    with the columns, order of columns and repeated rows of the stored ones.
    """
    stored = {name: spark.read.parquet(table_path(base, name)) for name in MEMBER_REFERENCES}
    folder = folder or job_dir(spark, "deleted_member_purge", {},
                               [table_path(base, name) for name in MEMBER_REFERENCES])
    gone = write_table(deleted_members(stored["members"], stored["member_changes"]),
                       f"{folder}/deleted")
    counts = []
    for name, keys in MEMBER_REFERENCES.items():
        kept = stored[name]
        for key in keys:
            kept = kept.join(gone.withColumnRenamed("member_id", key), key, "left_anti")
        kept = write_table(kept.select(*stored[name].columns), f"{folder}/{name}")
        # Parquet knows its row counts, so neither count reads a column.
        before = stored[name].agg(F.count(F.lit(1)).alias("rows"))
        counts.append(kept.agg(F.count(F.lit(1)).alias("rows_kept")).join(before).select(
            F.lit(name).alias("table_name"), (F.col("rows") - F.col("rows_kept")).alias("rows_removed"),
            "rows_kept"))
    return reduce(DataFrame.unionByName, counts)


DELETED_MEMBER_PURGE_SQL = """
WITH ev AS (SELECT member_id, updated_at AS t, 0 AS is_change, NULL AS change_id, 'upsert' AS op
            FROM members UNION ALL
            SELECT member_id, changed_at, 1, change_id, op FROM member_changes),
last AS (SELECT * FROM ev QUALIFY row_number() OVER (
           PARTITION BY member_id ORDER BY t DESC, is_change DESC, change_id DESC NULLS LAST) = 1),
gone AS (SELECT member_id FROM last WHERE op = 'delete'),
marked AS (
  SELECT 'members' AS table_name, member_id IN (FROM gone) AS hit FROM members UNION ALL
  SELECT 'follows', coalesce(src IN (FROM gone), false) OR coalesce(dst IN (FROM gone), false)
  FROM follows UNION ALL
  SELECT 'member_changes', member_id IN (FROM gone) FROM member_changes UNION ALL
  SELECT 'score_runs', vertex_id IN (FROM gone) FROM score_runs)
SELECT table_name, count_if(hit) AS rows_removed, count_if(NOT hit) AS rows_kept
FROM marked GROUP BY table_name
"""
