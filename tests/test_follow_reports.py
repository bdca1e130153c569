"""Follow-graph reports agree with their SQL statements on clean and odd tables."""

import pytest

from graphweave.plans import follow_reports as fr
from oracle import assert_same, duck

CASES = [
    ("older_follower_report", fr.OLDER_FOLLOWER_REPORT_SQL),
    ("older_followers", fr.OLDER_FOLLOWERS_SQL),
    ("older_followers_left_join", fr.OLDER_FOLLOWERS_LEFT_JOIN_SQL),
    ("neighbour_age_range", fr.NEIGHBOUR_AGE_RANGE_SQL),
    ("member_vertex_load", fr.MEMBER_VERTEX_LOAD_SQL),
    ("follow_edge_load", fr.FOLLOW_EDGE_LOAD_SQL),
    ("edge_filter", fr.EDGE_FILTER_SQL),
    ("vertex_filter", fr.VERTEX_FILTER_SQL),
    ("intern_subgraph", fr.INTERN_SUBGRAPH_SQL),
    ("intern_subgraph_degrees", fr.INTERN_SUBGRAPH_DEGREES_SQL),
    ("graph_tour_summary", fr.GRAPH_TOUR_SUMMARY_SQL),
    ("follow_triplets", fr.FOLLOW_TRIPLETS_SQL),
    ("triplet_sentences", fr.TRIPLET_SENTENCES_SQL),
    ("reversed_triplet_sentences", fr.REVERSED_TRIPLET_SENTENCES_SQL),
    ("first_follows", fr.FIRST_FOLLOWS_SQL),
    ("degrees", fr.DEGREES_SQL),
    ("in_degrees", fr.IN_DEGREES_SQL),
    ("out_degrees", fr.OUT_DEGREES_SQL),
    ("max_in_degree", fr.MAX_IN_DEGREE_SQL),
    ("member_degree_profile", fr.MEMBER_DEGREE_PROFILE_SQL),
    ("degree_histogram", fr.DEGREE_HISTOGRAM_SQL),
    ("unknown_endpoints", fr.UNKNOWN_ENDPOINTS_SQL),
    ("parallel_edge_groups", fr.PARALLEL_EDGE_GROUPS_SQL),
    ("rel_label_summary", fr.REL_LABEL_SUMMARY_SQL),
    ("approx_distinct_followers", fr.APPROX_DISTINCT_FOLLOWERS_SQL),
    ("approx_top_followed", fr.APPROX_TOP_FOLLOWED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(fr, name)(spark, base), duck(base), sql)


def test_approx_degree_quantiles(spark, medium):
    con = duck(medium)
    degs = sorted(r[0] for r in con.execute(
        "SELECT count(DISTINCT edge_id) FROM follows WHERE src IS NOT NULL AND dst IS NOT NULL "
        "GROUP BY dst").fetchall())
    n = len(degs)
    got = {r.q: r.in_degree for r in fr.approx_degree_quantiles(spark, medium).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, v in got.items():
        lo, hi = max(0, int((q - 0.01) * n)), min(n - 1, int((q + 0.01) * n))
        assert v in degs[lo:hi + 1]
