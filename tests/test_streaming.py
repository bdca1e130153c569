"""Streaming jobs: restarts lose and repeat nothing, and the final tables equal the batch jobs.

Each test copies a table set into a fresh folder, delivers the streamed
table in three parts with a restart after each, runs once more with nothing
new, and compares with the batch job over the whole table.
"""

import datetime
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from graphweave.plans import citation_jobs, follow_reports, member_jobs, text_jobs
from graphweave.streaming import jobs as sj
from oracle import duck, rows_of

STATIC = ["members", "follows", "member_changes", "edge_list_lines", "text_lines"]


def rows(df):
    return rows_of([tuple(r) for r in df.collect()], 9)


@pytest.fixture()
def staged(spark, odd):
    """A folder where ``stream_table`` is delivered part by part."""
    base = tempfile.mkdtemp(prefix="stream-")

    def setup(stream_table):
        for t in STATIC:
            src = spark.read.parquet(os.path.join(odd, f"{t}.parquet"))
            if t == stream_table:
                continue
            src.write.parquet(os.path.join(base, f"{t}.parquet"))
        src = spark.read.parquet(os.path.join(odd, f"{stream_table}.parquet"))
        # Split in stored order into three deliveries, so repeated rows can
        # land in different parts.
        n = src.count()
        numbered = src.withColumn("_i", F.monotonically_increasing_id())
        cuts = [r[0] for r in numbered.select("_i").orderBy("_i").collect()]
        bounds = [cuts[0], cuts[n // 3], cuts[2 * n // 3], cuts[-1] + 1]
        parts = [numbered.filter((F.col("_i") >= bounds[k]) & (F.col("_i") < bounds[k + 1]))
                 .drop("_i") for k in range(3)]
        return base, parts

    return setup


def one_file(base):
    """The delivered follows in a single file, for SQL."""
    folder = tempfile.mkdtemp(prefix="copy-")
    pq.write_table(pq.read_table(os.path.join(base, "follows.parquet")),
                   os.path.join(folder, "follows.parquet"))
    return folder


def deliver(part, base, table):
    part.coalesce(1).write.mode("append").parquet(os.path.join(base, f"{table}.parquet"))


def _run_in_parts(spark, staged, table, job):
    base, parts = staged(table)
    deliver(parts[0], base, table)
    first = job(spark, base).count()
    for p in parts[1:]:
        deliver(p, base, table)
        job(spark, base)
    final = job(spark, base)
    again = job(spark, base)
    assert rows(final) == rows(again)
    assert first <= final.count()
    return base, final


def test_follow_ingest(spark, staged):
    base, final = _run_in_parts(spark, staged, "follows", sj.follow_stream_ingest)
    want = follow_reports.follow_edge_load(spark, base, write=False)
    assert rows(final) == rows(want)


def test_in_degrees(spark, staged):
    base, final = _run_in_parts(spark, staged, "follows", sj.streaming_in_degrees)
    assert rows(final) == rows(follow_reports.in_degrees(spark, base))


def test_daily_follows(spark, staged):
    base, final = _run_in_parts(spark, staged, "follows", sj.streaming_daily_follows)
    e = follow_reports.follow_edge_load(spark, base, write=False)
    want = e.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    assert rows(final) == rows(want)


def test_older_followers(spark, staged):
    base, final = _run_in_parts(spark, staged, "follows", sj.streaming_older_followers)
    assert rows(final) == rows(follow_reports.older_followers(spark, base))


def test_text_stats(spark, staged):
    base, final = _run_in_parts(spark, staged, "text_lines", sj.text_line_stream_stats)
    assert rows(final) == rows(text_jobs.text_line_report(spark, base))


def test_edge_list(spark, staged):
    base, final = _run_in_parts(spark, staged, "edge_list_lines", sj.edge_list_stream_load)
    want = citation_jobs.edge_list_quarantine(spark, base, write=False).filter(
        F.col("status") == "ok").select("line_id", "src", "dst")
    assert rows(final) == rows(want)


def test_member_upsert(spark, staged):
    base, final = _run_in_parts(spark, staged, "member_changes", sj.member_changes_stream_upsert)
    assert rows(final) == rows(member_jobs.member_changes_merge(spark, base, write=False))


def test_weekly_leaders(spark, staged):
    base, parts = staged("follows")
    rows_in = parts[0].unionByName(parts[1]).unionByName(parts[2])
    arrived = F.date_format("ingested_at", "yyyy")
    for year in ("2024", "2025", "2026", "2027"):
        deliver(rows_in.filter(arrived == year), base, "follows")
        early = sj.streaming_weekly_leaders(spark, base, finish=False)
    final = sj.streaming_weekly_leaders(spark, base)
    want = rows_of(duck(one_file(base)).execute(sj.STREAMING_WEEKLY_LEADERS_SQL).fetchall(), 9)
    assert rows(final) == want
    assert rows(sj.streaming_weekly_leaders(spark, base, finish=False)) == want
    assert set(rows(early)) <= set(want)


def test_closed_weeks_are_published_once_and_forgotten(spark):
    """Made-up follows, one a day for forty weeks, delivered week by week."""
    base, start = tempfile.mkdtemp(prefix="weeks-"), datetime.datetime(2024, 1, 1)
    schema = "edge_id long, src long, dst long, created_at timestamp, ingested_at timestamp"
    for i in range(0, 40, 4):
        days = [start + datetime.timedelta(days=7 * i + d) for d in range(28)]
        deliver(spark.createDataFrame([(7 * i + d, 1, 2, t, t) for d, t in enumerate(days)], schema),
                base, "follows")
        found = sj.streaming_weekly_leaders(spark, base, finish=False)
    assert {r["new_follows"] for r in found.collect()} == {7}
    assert 29 <= found.count() <= 32
    out = sj.stream_dir(spark, "streaming_weekly_leaders", base)
    state = spark.read.format("statestore").load(f"{out}/checkpoint")
    assert state.count() <= 70
