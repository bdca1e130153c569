"""Hot vertices: results stay exact when hot ends are split or skewed joins are divided.

The follow tables have one account that is the target of about a tenth of
all edges and one that is the source of about two percent.
"""

import contextlib

import models
from graphweave.operators.iterate import PartitionedEdges, loop_settings
from graphweave.plans import follow_ranking, follow_reports, web_jobs
from graphweave.session import work_root
from graphweave.storage import write_table
from oracle import assert_same, duck
from test_iterative_models import _close, _follow, _web


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


SKEWED_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
}


# Small loop partitions and a low floor make the busiest ends of the small tables hot.
HOT = {"spark.graphweave.hotEdgeMin": "5", "spark.graphweave.edgesPerPartition": "30"}


def test_hot_ends_are_found(spark, small):
    from graphweave.operators.iterate import PartitionedEdges
    fg = follow_reports.follow_graph(spark, small, ["edge_id", "src", "dst"])
    with settings(spark, **HOT):
        by_src = PartitionedEdges(fg.edges.select("src", "dst"), "src")
        by_dst = PartitionedEdges(fg.edges.select("src", "dst"), "dst")
    assert by_src.n_hot >= 1 and by_dst.n_hot >= 1
    by_src.release()
    by_dst.release()


def test_skew_join_split_keeps_reports_exact(spark, medium):
    with settings(spark, **SKEWED_JOINS):
        for name, sql in [("older_follower_report", follow_reports.OLDER_FOLLOWER_REPORT_SQL),
                          ("follow_triplets", follow_reports.FOLLOW_TRIPLETS_SQL),
                          ("neighbour_age_range", follow_reports.NEIGHBOUR_AGE_RANGE_SQL)]:
            df = getattr(follow_reports, name)(spark, medium) if name != "older_follower_report" \
                else follow_reports.older_follower_report(spark, medium, write=False)
            assert_same(df, duck(medium), sql)


def test_hot_split_pagerank_and_paths(spark, small):
    ids, edges = _follow(small)
    with settings(spark, **HOT):
        got = {r[0]: r[1] for r in follow_ranking.follow_pagerank_normalized(spark, small)
               .collect()}
        hops = {r[0]: r[1] for r in follow_ranking.follow_hop_distances(spark, small).collect()}
    want = models.pagerank_fixed(ids, [(s, d) for s, d, _ in edges], 10, 0.15, start=1.0,
                                 normalize=True)
    _close(got, want)
    _close(hops, models.dijkstra(ids, [(s, d, 1.0) for s, d, _ in edges],
                                 follow_ranking.ACTIVE_ACCOUNT))


def test_hot_split_hits(spark, small):
    ids, edges = _web(small)
    with settings(spark, **HOT):
        got = {r[0]: (r[1], r[2]) for r in web_jobs.hits_scores(spark, small, num_iter=5)
               .collect()}
    hub, auth = models.hits(ids, edges, 5)
    _close({k: v[0] for k, v in got.items()}, hub)
    _close({k: v[1] for k, v in got.items()}, auth)


def test_a_join_at_a_hot_account_is_split(spark, medium):
    # Kept apart, the small table's partitions come from several tasks, as large ones would.
    with settings(spark, **SKEWED_JOINS, **{"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = follow_reports.follow_triplets(spark, medium)
        df.collect()
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_rounds_send_no_state_through_the_driver(spark):
    edges = spark.range(1000).selectExpr("id AS src", "id + 1 AS dst")
    state = write_table(spark.range(1000).selectExpr("id", "id AS value"),
                        f"{work_root(spark)}/small_state_of_a_round")
    with loop_settings(spark), PartitionedEdges(edges, "src") as pe:
        plan = pe.gather(state)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
