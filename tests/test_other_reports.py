"""Citation, text, score, web and member jobs agree with their SQL statements."""

import pytest

from graphweave.plans import (citation_jobs, follow_ranking, member_jobs, score_jobs,
                              text_jobs, web_jobs)
from oracle import assert_same, duck

CASES = [
    (citation_jobs, "edge_list_quarantine", citation_jobs.EDGE_LIST_QUARANTINE_SQL),
    (citation_jobs, "edge_list_canonical", citation_jobs.EDGE_LIST_CANONICAL_SQL),
    (citation_jobs, "citation_counts", citation_jobs.CITATION_COUNTS_SQL),
    (text_jobs, "text_line_report", text_jobs.TEXT_LINE_REPORT_SQL),
    (text_jobs, "line_frequency", text_jobs.LINE_FREQUENCY_SQL),
    (text_jobs, "line_frequency_top", text_jobs.LINE_FREQUENCY_TOP_SQL),
    (text_jobs, "text_scan", text_jobs.TEXT_SCAN_SQL),
    (text_jobs, "document_line_report", text_jobs.DOCUMENT_LINE_REPORT_SQL),
    (score_jobs, "score_compare", score_jobs.SCORE_COMPARE_SQL),
    (score_jobs, "score_compare_tolerant", score_jobs.SCORE_COMPARE_TOLERANT_SQL),
    (score_jobs, "score_run_delta", score_jobs.SCORE_RUN_DELTA_SQL),
    (member_jobs, "member_changes_merge", member_jobs.MEMBER_CHANGES_MERGE_SQL),
    (web_jobs, "web_graph_load", web_jobs.WEB_GRAPH_LOAD_SQL),
    (web_jobs, "hits_start_state", web_jobs.HITS_START_STATE_SQL),
    (follow_ranking, "transition_weights", follow_ranking.TRANSITION_WEIGHTS_SQL),
    (follow_ranking, "min_label_propagation", follow_ranking.MIN_LABEL_PROPAGATION_SQL),
    (follow_ranking, "shortest_path_start", follow_ranking.SHORTEST_PATH_START_SQL),
    (follow_ranking, "unit_weight_edges", follow_ranking.UNIT_WEIGHT_EDGES_SQL),
    (web_jobs, "hits_all_ones", web_jobs.HITS_ALL_ONES_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "medium"])
def test_matches_sql(spark, request, which, module, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, base), duck(base), sql)


def test_edge_list_load_names_the_bad_line(spark, medium):
    with pytest.raises(Exception, match="malformed edge-list line .*:[0-9]+"):
        citation_jobs.edge_list_load(spark, medium).collect()


def test_edge_list_load_clean(spark, small):
    con = duck(small)
    want = con.execute(citation_jobs.CITATION_EDGES_SQL + " SELECT count(*) FROM g").fetchall()
    assert citation_jobs.edge_list_load(spark, small).count() == want[0][0]


def test_approx_distinct_lines(spark, medium):
    exact = duck(medium).execute("SELECT count(DISTINCT line) FROM text_lines").fetchall()[0][0]
    got = text_jobs.approx_distinct_lines(spark, medium).first()[0]
    assert abs(got - exact) <= 0.02 * exact
