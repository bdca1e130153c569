"""Joining rows to what was true at their time.

The latest event at or before a row's time is found by sorting both together, but never
a whole key at once: time is cut into slots, each slot starts with the last event of the
slots before, and only a slot's rows are sorted together.  A celebrity's edges of ten
years are some thousand small sorts instead of one large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..storage import ScratchTables


def as_of_join(rows: DataFrame, events: DataFrame, key: str = "id", at: str = "at",
               slot: str = "day") -> DataFrame:
    """``row`` (a struct of the columns of ``rows``) and its ``event``.

    Both tables have the columns ``key`` and ``at`` (a timestamp); ``events`` has one row
    for each pair of them, and its struct ``event`` tells what is true from then on.
    ``event`` is null if none came before, or if the row's key or time is null.
    ``slot`` is a unit of ``date_trunc``: take a shorter one for more rows a day.
    """
    tables = ScratchTables(rows.sparkSession, "as_of")
    kind = events.schema["event"].dataType
    start = F.date_trunc(slot, F.col(at)).alias("slot")
    events = tables.save(events.select(key, F.col(at).alias("at"), "event", start))
    rows = rows.select(F.struct("*").alias("row"), key, F.col(at).alias("at"), start)

    last = (events.groupBy(key, "slot").agg(F.max_by("event", "at").alias("event"))
            .withColumn("asked", F.lit(False)))
    asked = rows.select(key, "slot").distinct().select(
        key, "slot", F.lit(None).cast(kind).alias("event"), F.lit(True).alias("asked"))
    # One row a slot and table, however many rows the slot holds.
    earlier = Window.partitionBy(key).orderBy("slot", F.desc("asked")).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = (last.unionByName(asked)
               .withColumn("event", F.last("event", ignorenulls=True).over(earlier))
               .filter("asked AND event IS NOT NULL")
               .select(key, F.col("slot").alias("at"), "event", "slot"))

    no_row = F.lit(None).cast(rows.schema["row"].dataType).alias("row")
    points = (rows.select(key, "slot", "at", F.lit(2).alias("turn"), "row",
                          F.lit(None).cast(kind).alias("event"))
              .unionByName(events.select(key, "slot", "at", F.lit(1).alias("turn"), no_row, "event"))
              .unionByName(carried.select(key, "slot", "at", F.lit(0).alias("turn"), no_row, "event")))
    so_far = Window.partitionBy(key, "slot").orderBy("at", "turn").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (points.withColumn("event", F.last("event", ignorenulls=True).over(so_far))
            .filter("turn = 2").select("row", "event"))
