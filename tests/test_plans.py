"""Plan shape: built-in expressions only, no all-pairs joins, filters reach the scan."""

import pytest
from pyspark.sql import functions as F

from graphweave.operators.iterate import PartitionedEdges
from graphweave.plans import citation_jobs, follow_reports, text_jobs, web_jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]

JOBS = [
    (follow_reports, "older_follower_report"), (follow_reports, "graph_tour_summary"),
    (follow_reports, "follow_triplets"), (follow_reports, "member_degree_profile"),
    (follow_reports, "approx_top_followed"), (citation_jobs, "citation_counts"),
    (text_jobs, "document_line_report"), (web_jobs, "web_graph_load"),
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_no_python_or_all_pairs(spark, small, module, name):
    fn = getattr(module, name)
    df = fn(spark, small, write=False) if "write" in fn.__code__.co_varnames else fn(spark, small)
    plan = plan_text(df)
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = plan_text(follow_reports.in_degrees(spark, small))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<edge_id:bigint,src:bigint,dst:bigint>" in plan


def test_round_plans_do_not_grow(spark, small, tmp_path):
    edges = follow_reports.follow_graph(spark, small, ["edge_id", "src", "dst"]).edges \
        .select("src", "dst")
    pe = PartitionedEdges(edges, "src")
    state = edges.select(F.col("src").alias("id")).distinct().withColumn("x", F.lit(1.0))
    sizes = []
    for r in range(4):
        nxt = pe.gather(state).groupBy(F.col("dst").alias("id")).agg(F.sum("x").alias("x"))
        path = str(tmp_path / f"r{r}")
        nxt.write.parquet(path)
        state = spark.read.schema(nxt.schema).parquet(path)
        sizes.append(len(plan_text(pe.gather(state).groupBy("dst").agg(F.sum("x")))))
    pe.release()
    assert max(sizes) - min(sizes) < 200, sizes
