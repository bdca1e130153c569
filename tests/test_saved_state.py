"""Saved rounds and stored tables follow the data and outlive the process."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from graphweave.graph import Graph
from graphweave.plans import follow_ranking, follow_reports, member_jobs
from graphweave.plans.tables import table_path
from graphweave.streaming.jobs import upsert_member_stream, table_stream

STOP_AND_RESUME = """
import sys
from pyspark.sql import functions as F
from graphweave import storage
from graphweave.operators.ranking import pagerank_fixed
from graphweave.session import build_session
spark = build_session("local[2]", 2, extra={"spark.checkpoint.dir": sys.argv[1]})
ids = spark.range(40).select("id")
edges = ids.select(F.col("id").alias("src"), ((F.col("id") * 3 + 1) % 40).alias("dst")).persist()
save = storage.RoundStore.save
def traced(self, r, df, *args, **kw):
    if r > int(sys.argv[2]):
        raise SystemExit(0)
    print("saved", r, flush=True)
    return save(self, r, df, *args, **kw)
storage.RoundStore.save = traced
pagerank_fixed(ids, edges, 6, 0.15)
"""


def test_a_second_process_resumes_after_the_last_round():
    work = tempfile.mkdtemp(prefix="resume-")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    rounds = []
    for last in (3, 6):
        out = subprocess.run([sys.executable, "-c", STOP_AND_RESUME, work, str(last)], cwd=root,
                             capture_output=True, text=True, timeout=300).stdout
        rounds.append([int(x.split()[1]) for x in out.splitlines() if x.startswith("saved")])
    assert rounds == [[1, 2, 3], [4, 5, 6]]


def test_changed_edges_give_a_new_answer(spark, small, tmp_path):
    for name in ("members", "follows"):
        spark.read.parquet(table_path(small, name)).write.parquet(f"{tmp_path}/{name}.parquet")
    before = follow_ranking.reachable_summary(spark, str(tmp_path)).first()
    fewer = spark.read.parquet(table_path(small, "follows")).filter("edge_id % 6 = 0")
    fewer.write.mode("overwrite").parquet(f"{tmp_path}/follows.parquet")
    after = follow_ranking.reachable_summary(spark, str(tmp_path)).first()
    assert after["reached"] < before["reached"]


def test_a_member_stream_goes_on_where_it_stopped(spark, small, tmp_path):
    members = spark.read.parquet(table_path(small, "members"))
    want = sorted(map(str, member_jobs.member_changes_merge(spark, small, write=False).collect()))
    for _ in range(2):
        table = upsert_member_stream(spark, members, table_stream(spark, small, "member_changes"),
                                     f"{tmp_path}/table")
        assert sorted(map(str, table.collect())) == want


def test_repeated_vertex_ids_raise(spark):
    vertices = spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string")
    edges = spark.createDataFrame([(1, 2)], "src long, dst long")
    with pytest.raises(Exception, match="repeats an id"):
        Graph.build(vertices, edges, keep="first_row").vertices.count()


def model(ids, edges, active):
    """Smallest id within reach, messages both ways, by active ends."""
    value, on = {i: i for i in ids}, dict.fromkeys(ids, True)
    test = {"out": lambda s, d: on[s], "in": lambda s, d: on[d],
            "either": lambda s, d: on[s] or on[d], "both": lambda s, d: on[s] and on[d]}[active]
    while any(on.values()):
        got = {}
        for s, d in edges:
            if test(s, d):
                for a, b in ((s, d), (d, s)):
                    if value[a] < value[b]:
                        got[b] = min(got.get(b, value[a]), value[a])
        value.update({k: min(value[k], v) for k, v in got.items()})
        on = {i: i in got for i in ids}
    return value


@pytest.mark.parametrize("job", [follow_ranking.transition_weights, follow_ranking.unit_weight_edges,
                                 follow_ranking.shortest_path_start,
                                 follow_reports.member_degree_profile])
def test_reports_without_member_columns_store_no_members(spark, small, monkeypatch, job):
    def refuse(*_):
        raise AssertionError("members were read")

    monkeypatch.setattr(follow_reports, "stored_members", refuse)
    assert job(spark, small).count() > 0
