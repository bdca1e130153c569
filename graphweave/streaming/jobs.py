"""Structured Streaming jobs that keep the graph tables current as rows arrive.

Every job reads its table as a file stream, keeps its progress in a
checkpoint under the session's work folder, and writes each micro-batch to a
folder named by the batch id with ``overwrite``.  A batch that is replayed
after a stop therefore replaces its own output instead of adding to it, so a
restart neither loses nor repeats rows.  Each job runs with the
``availableNow`` trigger (all data present now, in as many batches as the
source limits allow) and returns its result table read back as a batch.

Repeated deliveries are dropped with streaming deduplication on ``edge_id``;
its state holds one key per edge id ever seen, spread over the shuffle
partitions (a RocksDB state store keeps it on local disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.lines import line_stats
from ..plans.follow_reports import stored_members
from ..plans.member_jobs import (change_events, member_row_events, merge_events,
                                 winning_events)
from ..plans.tables import table_path
from ..sources.edge_list import classify_lines
from ..sources.follow import EDGE_COLUMNS
from ..storage import is_directory, job_dir, path_exists, read_text, write_text


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` of folder ``base`` as a file stream.

    A table stored as a folder of Parquet files streams from that folder; a
    table stored as one file streams from its parent folder filtered to it.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


# Versions above 1 of the jobs' checkpoints and outputs.
STATE_VERSIONS = {"member_changes_stream_upsert": 3, "streaming_older_followers": 2}


def stream_dir(spark: SparkSession, job: str, base: str) -> str:
    """Folder of one streaming job over one source folder (checkpoint and outputs).

    A job whose state format changes gets a higher version and rebuilds its
    outputs from the source; any other change of the library goes on from the
    last batch.
    """
    return job_dir(spark, job, {"source": base.rstrip("/"),
                                "version": STATE_VERSIONS.get(job, 1)}, [])


def run_until_caught_up(stream: DataFrame, checkpoint: str, batch_fn, mode: str = "append"):
    """Process everything available now, batch by batch, then stop.

    A batch is computed once, however many tables ``batch_fn`` writes from it.
    """
    def once(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            batch_fn(df, batch_id)
        finally:
            df.unpersist()

    q = (stream.writeStream.outputMode(mode).foreachBatch(once)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def _batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch folders under ``path`` as one table with ``batch_id``."""
    full = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ------------------------------------------------------------------ follows ingest
def ingest_follows(stream: DataFrame, out: str) -> None:
    """Append new edges to ``out/edges``; rows with a null end go to ``out/quarantine``."""
    deduped = stream.dropDuplicates(["edge_id"])

    def batch(df: DataFrame, batch_id: int) -> None:
        valid = df.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        bad = df.filter(F.col("src").isNull() | F.col("dst").isNull()).withColumn(
            "reason", F.when(F.col("src").isNull() & F.col("dst").isNull(),
                             F.lit("null src and dst"))
            .when(F.col("src").isNull(), F.lit("null src")).otherwise(F.lit("null dst")))
        _write_batch(valid.select(*EDGE_COLUMNS), f"{out}/edges", batch_id)
        _write_batch(bad, f"{out}/quarantine", batch_id)

    run_until_caught_up(deduped, f"{out}/checkpoint", batch)


def follow_stream_ingest(spark: SparkSession, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Edge table kept current from the follow deliveries, one row per edge id."""
    out = stream_dir(spark, "follow_stream_ingest", base)
    stream = table_stream(spark, base, "follows", max_files_per_trigger)
    ingest_follows(stream, out)
    schema = StructType([stream.schema[c] for c in EDGE_COLUMNS])
    return _batches(spark, f"{out}/edges", schema).select(*EDGE_COLUMNS)


# ------------------------------------------------------------------ running counts
def _publish_updates(agg: DataFrame, out: str) -> None:
    """Write each batch's changed rows (update mode) to ``out/updates``."""
    run_until_caught_up(agg, f"{out}/checkpoint",
                        lambda df, bid: _write_batch(df, f"{out}/updates", bid), mode="update")


def _latest(spark: SparkSession, out: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Newest published value per key, compacted into a snapshot.

    The snapshot written after the previous run holds the newest value per key
    up to some batch; only update batches after it are read (the batch id is
    a partition column, so older folders are pruned) and folded in, and the
    result becomes the next snapshot.  Reads therefore grow with the keys and
    the new batches, not with the whole history.
    """
    vals = [c for c in schema.fieldNames() if c not in keys]
    upto_text = read_text(spark, f"{out}/snapshot_upto")
    upto = int(upto_text) if upto_text else -1
    ups = _batches(spark, f"{out}/updates", schema).filter(F.col("batch_id") > upto)
    parts = [ups]
    if upto >= 0:
        parts.append(spark.read.schema(ups.schema).parquet(f"{out}/snapshots/upto={upto}"))
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals, "batch_id"), "batch_id").alias("_v"))
    table = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in vals + ["batch_id"]])
    newest = ups.agg(F.max("batch_id")).first()[0]
    if newest is None:
        if upto < 0:
            return table.drop("batch_id")
        return spark.read.parquet(f"{out}/snapshots/upto={upto}").select(*keys, *vals)
    table.write.mode("overwrite").parquet(f"{out}/snapshots/upto={newest}")
    write_text(spark, f"{out}/snapshot_upto", str(newest))
    return spark.read.parquet(f"{out}/snapshots/upto={newest}").select(*keys, *vals)


def _valid_unique_follows(stream: DataFrame) -> DataFrame:
    return (stream.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
            .dropDuplicates(["edge_id"]))


def streaming_in_degrees(spark: SparkSession, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """In-degree per vertex, republished for the vertices each batch touches."""
    out = stream_dir(spark, "streaming_in_degrees", base)
    stream = table_stream(spark, base, "follows", max_files_per_trigger)
    agg = (_valid_unique_follows(stream).groupBy(F.col("dst").alias("vertex_id"))
           .agg(F.count(F.lit(1)).alias("in_degree")))
    _publish_updates(agg, out)
    return _latest(spark, out, agg.schema, ["vertex_id"])


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86400000000))
                                 .cast("int"))


def streaming_daily_follows(spark: SparkSession, base: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """New edges per UTC day of creation; late rows update their own day."""
    out = stream_dir(spark, "streaming_daily_follows", base)
    stream = table_stream(spark, base, "follows", max_files_per_trigger)
    agg = (_valid_unique_follows(stream).groupBy(utc_day("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("new_edges")))
    _publish_updates(agg, out)
    return _latest(spark, out, agg.schema, ["day"])


def older_follower_sums(edges: DataFrame, ages: DataFrame) -> DataFrame:
    """``member_id, num, age_sum`` over ``edges`` from strictly older followers.

    Followers are counted by age before anything is shuffled by the followed account, so
    a celebrity takes part in the second join with one row for each age.
    """
    by_age = (edges.join(ages.select(F.col("id").alias("src"), F.col("age").alias("src_age")), "src")
              .groupBy("dst", "src_age").agg(F.count(F.lit(1)).alias("n")))
    return (by_age.join(ages.select(F.col("id").alias("dst"), F.col("age").alias("dst_age")), "dst")
            .filter(F.col("src_age") > F.col("dst_age")).groupBy(F.col("dst").alias("member_id"))
            .agg(F.sum("n").alias("num"),
                 F.sum(F.col("n") * F.col("src_age")).cast("long").alias("age_sum")))


def streaming_older_followers(spark: SparkSession, base: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Older-follower count and age sum per member, updated as edges arrive.

    Every batch writes the sums over its own edges, and the result adds them up.  The
    current members are stored once, not worked out again in every batch.
    """
    out = stream_dir(spark, "streaming_older_followers", base)
    ages = stored_members(spark, table_path(base, "members")).select("id", "age")
    stream = table_stream(spark, base, "follows", max_files_per_trigger)
    run_until_caught_up(
        _valid_unique_follows(stream).select("src", "dst"), f"{out}/checkpoint",
        lambda df, batch_id: _write_batch(older_follower_sums(df, ages), f"{out}/sums", batch_id))
    schema = StructType().add("member_id", "long").add("num", "long").add("age_sum", "long")
    return _batches(spark, f"{out}/sums", schema).groupBy("member_id").agg(
        F.sum("num").alias("num"), F.sum("age_sum").alias("age_sum"))


LATEST_DAYS = 60  # deliveries later than this never count


def streaming_weekly_leaders(spark: SparkSession, base: str, n: int = 10, finish: bool = True,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``n`` accounts that gained most follows in each week, from Monday to Sunday in UTC.

    A week is published once, when no delivery can change it any more: 60 days after its
    end.  Its counts and edge ids are then forgotten, so the state holds some ten weeks
    however long the stream runs.  ``finish`` ends the stream: once all deliveries have
    been read, the open weeks are closed and published too, and what arrives afterwards
    is too late.
    """
    out = stream_dir(spark, "streaming_weekly_leaders", base)
    columns = ["edge_id", "src", "dst", "created_at", "ingested_at"]
    follows = table_stream(spark, base, "follows", max_files_per_trigger).select(*columns)
    # A row without ends in a folder of its own moves the stream's clock when it is to end.
    end = f"{out}/end"
    if not path_exists(spark, end):
        spark.createDataFrame([], follows.schema).write.parquet(end)
    late = F.col("ingested_at") > F.col("created_at") + F.make_dt_interval(F.lit(LATEST_DAYS))
    # Tested together with the time, the ends are not filtered before the clock has seen a row.
    counts = F.when(F.col("created_at").isNotNull(),
                    F.col("src").isNotNull() & F.col("dst").isNotNull() & ~late)
    # The epoch was a Thursday, so Mondays are four days off.
    closed = (follows.unionByName(spark.readStream.schema(follows.schema).parquet(end))
              .withWatermark("created_at", f"{LATEST_DAYS} days").filter(counts)
              .dropDuplicates(["edge_id", "created_at"])
              .groupBy(F.window("created_at", "7 days", startTime="4 days").alias("week"),
                       F.col("dst").alias("account_id"))
              .agg(F.count(F.lit(1)).alias("new_follows")))
    best = Window.partitionBy("week_start").orderBy(F.desc("new_follows"), "account_id")

    def publish(df: DataFrame, batch_id: int) -> None:
        ranked = df.withColumn("week_start", utc_day("week.start")).withColumn(
            "position", F.row_number().over(best).cast("int"))
        _write_batch(ranked.filter(F.col("position") <= n).select(
            "week_start", "position", "account_id", "new_follows"), f"{out}/weeks", batch_id)

    run_until_caught_up(closed, f"{out}/checkpoint", publish)
    if finish:
        last = spark.read.parquet(table_path(base, "follows")).agg(
            F.max("created_at").alias("created_at"))
        after = F.col("created_at") + F.make_dt_interval(F.lit(LATEST_DAYS + 8))
        last.filter("created_at IS NOT NULL").select(*[
            (after if c == "created_at" else F.lit(None).cast(follows.schema[c].dataType)).alias(c)
            for c in columns]).write.mode("append").parquet(end)
        run_until_caught_up(closed, f"{out}/checkpoint", publish)
    schema = (StructType().add("week_start", "date").add("position", "integer")
              .add("account_id", "long").add("new_follows", "long"))
    return _batches(spark, f"{out}/weeks", schema).drop("batch_id")


STREAMING_WEEKLY_LEADERS_SQL = """
WITH e AS (SELECT DISTINCT edge_id, dst, CAST(date_trunc('week', created_at) AS DATE) AS week_start
           FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL
           AND ingested_at <= created_at + INTERVAL 60 DAY),
c AS (SELECT week_start, dst AS account_id, count(*) AS new_follows FROM e GROUP BY ALL)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start
       ORDER BY new_follows DESC, account_id) AS INT) AS position, account_id, new_follows
FROM c QUALIFY position <= 10
"""


def text_line_stream_stats(spark: SparkSession, base: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals of the text-line report."""
    out = stream_dir(spark, "text_line_stream_stats", base)
    stream = table_stream(spark, base, "text_lines", max_files_per_trigger)
    agg = line_stats(stream.select("line")).withColumn("_k", F.lit(0))
    _publish_updates(agg, out)
    return _latest(spark, out, agg.schema, ["_k"]).drop("_k")


# ------------------------------------------------------------------ edge-list lines
def edge_list_stream_load(spark: SparkSession, base: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Good edge-list lines appended as edges; malformed lines quarantined."""
    out = stream_dir(spark, "edge_list_stream_load", base)
    stream = table_stream(spark, base, "edge_list_lines", max_files_per_trigger)
    classified = classify_lines(stream.select("line_id", "file_name", "line_no", "line"))

    def batch(df: DataFrame, batch_id: int) -> None:
        _write_batch(df.filter(F.col("status") == "ok").select("line_id", "src", "dst"),
                     f"{out}/edges", batch_id)
        _write_batch(df.filter(F.col("status") == "malformed")
                     .select("line_id", "file_name", "line_no", "line"),
                     f"{out}/quarantine", batch_id)

    run_until_caught_up(classified, f"{out}/checkpoint", batch)
    schema = StructType().add("line_id", "long").add("src", "long").add("dst", "long")
    return _batches(spark, f"{out}/edges", schema).select("line_id", "src", "dst")


# ------------------------------------------------------------------ member upserts
EVENT_SCHEMA = (StructType().add("member_id", "long").add("t", "timestamp")
                .add("is_change", "integer").add("change_id", "long").add("op", "string")
                .add("name", "string").add("title", "string").add("age", "integer"))


def upsert_member_stream(spark: SparkSession, members: DataFrame, changes: DataFrame,
                         out: str) -> DataFrame:
    """Merge a stream of changes into the member table; returns the current table.

    Each batch adds the newest change of every member it touches, deletes included, so a
    late, older change cannot bring a member back.  A replayed batch replaces its own
    rows.  The current table is one grouping over the members and these changes.
    """
    run_until_caught_up(changes, f"{out}/checkpoint", lambda df, batch_id: _write_batch(
        winning_events(change_events(df)), f"{out}/changes", batch_id))
    newest = _batches(spark, f"{out}/changes", EVENT_SCHEMA).drop("batch_id")
    return merge_events(member_row_events(members).unionByName(newest))


def member_changes_stream_upsert(spark: SparkSession, base: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Member table kept current from the change stream, by event time."""
    out = stream_dir(spark, "member_changes_stream_upsert", base)
    members = spark.read.parquet(table_path(base, "members"))
    changes = table_stream(spark, base, "member_changes", max_files_per_trigger)
    return upsert_member_stream(spark, members, changes, out)


__all__ = ["follow_stream_ingest", "streaming_in_degrees", "streaming_daily_follows",
           "streaming_older_followers", "streaming_weekly_leaders", "text_line_stream_stats", "edge_list_stream_load",
           "member_changes_stream_upsert"]
