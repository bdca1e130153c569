"""The follow graph as it was: edges with what was true of their ends at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.as_of import as_of_join
from ..operators.growth import group_growth
from ..sources.follow import clean_edges, read_follows, read_members
from ..storage import ScratchTables
from .tables import table_path


def attribute_events(members: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, at, event``: the title and age of a member from that moment on, one row each.

    A change record beats a member row of the same time, and the one with the larger
    number beats others; among member rows the smallest title and age count, nulls first.
    A delete leaves both null.
    """
    state = F.struct("title", "age").alias("event")
    stored = members.select("member_id", F.col("updated_at").alias("at"), state).groupBy(
        "member_id", "at").agg(F.min("event").alias("event"))
    is_upsert = F.col("op") != "delete"
    changed = changes.select(
        "member_id", F.col("changed_at").alias("at"), "change_id",
        F.struct(F.when(is_upsert, F.col("title")).alias("title"),
                 F.when(is_upsert, F.col("age")).alias("age")).alias("event"))
    both = stored.withColumn("change_id", F.lit(None).cast("long")).unionByName(changed)
    # Nulls, and so member rows, are the smallest.
    return (both.groupBy(F.col("member_id").alias("id"), "at")
            .agg(F.max(F.struct("change_id", "event"))["event"].alias("event")))


def follow_attributes_at_time(spark: SparkSession, base: str) -> DataFrame:
    """Every follow edge with the title and age that both ends had when it was made.

    Later changes never show, so the table can feed models without leaking the future.
    """
    edges = clean_edges(read_follows(spark, table_path(base, "follows")),
                        ["edge_id", "src", "dst", "created_at"])
    events = attribute_events(read_members(spark, table_path(base, "members")),
                              spark.read.parquet(table_path(base, "member_changes")))
    ends = edges.select(
        "edge_id", "src", "dst", F.col("created_at").alias("at"),
        F.explode(F.array(*[F.struct(F.lit(e).alias("end"), F.col(e).alias("id"))
                            for e in ("src", "dst")])).alias("e")).select(
        "edge_id", "src", "dst", "at", "e.end", "e.id")
    known = as_of_join(ends, events).select("row.*", "event")

    def of(end: str, field: str):
        return F.max(F.when(F.col("end") == end, F.col("event")[field])).alias(f"{end}_{field}")

    return (known.groupBy("edge_id", "src", "dst", F.col("at").alias("created_at"))
            .agg(of("src", "title"), of("src", "age"), of("dst", "title"), of("dst", "age")))


FOLLOW_ATTRIBUTES_AT_TIME_SQL = """
WITH e AS (SELECT DISTINCT edge_id, src, dst, created_at FROM follows
           WHERE src IS NOT NULL AND dst IS NOT NULL),
ev AS (
  SELECT member_id AS id, updated_at AS t, 0 AS is_change, NULL AS change_id, title, age
  FROM members
  UNION ALL
  SELECT member_id, changed_at, 1, change_id, CASE WHEN op <> 'delete' THEN title END,
         CASE WHEN op <> 'delete' THEN age END FROM member_changes),
one AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY is_change DESC,
          change_id DESC NULLS LAST, title NULLS FIRST, age NULLS FIRST) = 1)
SELECT e.edge_id, e.src, e.dst, e.created_at, s.title AS src_title, s.age AS src_age,
       d.title AS dst_title, d.age AS dst_age
FROM e ASOF LEFT JOIN one s ON s.id = e.src AND s.t <= e.created_at
       ASOF LEFT JOIN one d ON d.id = e.dst AND d.t <= e.created_at
"""


def follow_graph_growth(spark: SparkSession, base: str) -> DataFrame:
    """Accounts, edges, connected groups and the largest group at the end of every month.

    Months run from the first edge to the last one, those without new edges included.
    """
    created = F.trunc(F.to_utc_timestamp("created_at", spark.conf.get("spark.sql.session.timeZone")),
                      "month")
    edges = ScratchTables(spark, "growth_edges").save(
        clean_edges(read_follows(spark, table_path(base, "follows")),
                    ["edge_id", "src", "dst", "created_at"])
        .select("src", "dst", created.alias("month")))
    first, last = edges.agg(F.min("month"), F.max("month")).first()
    months = 0 if first is None else (last.year - first.year) * 12 + last.month - first.month + 1
    step = F.months_between("month", F.lit(first)).cast("int")
    numbered = edges.select("src", "dst", step.alias("step"))
    joined = (numbered.select(F.explode(F.array("src", "dst")).alias("id"), "step")
              .groupBy("id").agg(F.min("step").alias("step"))
              .groupBy("step").agg(F.count(F.lit(1)).alias("accounts")))
    made = numbered.groupBy("step").agg(F.count(F.lit(1)).alias("edges"))
    so_far = Window.orderBy("step")  # one row a month
    return (group_growth(numbered, months).join(joined, "step", "left").join(made, "step", "left")
            .select(F.add_months(F.lit(first), F.col("step")).alias("month"),
                    F.sum("accounts").over(so_far).alias("accounts"),
                    F.sum("edges").over(so_far).alias("edges"), "merges", "largest")
            .select("month", "accounts", "edges", (F.col("accounts") - F.col("merges")).alias("groups"),
                    F.col("largest").alias("largest_group")))
