"""Jobs comparing two ranking runs stored in ``score_runs``.

Run 1 is the left (old) side and run 2 the right (new) side.  Exact repeated
rows are copies, so each (vertex, run) pair holds one score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.compare import compare_scores, delta, total_change
from .tables import table_path


def _runs(spark: SparkSession, base: str):
    s = (spark.read.parquet(table_path(base, "score_runs"))
         .select("vertex_id", "run_no", "score").dropDuplicates(["vertex_id", "run_no"]))
    return s.filter(F.col("run_no") == 1), s.filter(F.col("run_no") == 2)


def score_compare(spark: SparkSession, base: str) -> DataFrame:
    """Each vertex's two scores and whether their difference is exactly 0."""
    left, right = _runs(spark, base)
    return compare_scores(left, right, key="vertex_id")


SCORE_RUNS_SQL = """
WITH s AS (SELECT DISTINCT vertex_id, run_no, score FROM score_runs),
l AS (SELECT vertex_id, score FROM s WHERE run_no = 1),
r AS (SELECT vertex_id, score FROM s WHERE run_no = 2)
"""

SCORE_COMPARE_SQL = SCORE_RUNS_SQL + """
SELECT coalesce(l.vertex_id, r.vertex_id) AS vertex_id, l.score AS left_score,
       r.score AS right_score,
       CASE WHEN r.vertex_id IS NULL THEN 'left_only' WHEN l.vertex_id IS NULL THEN 'right_only'
            WHEN coalesce(l.score - r.score = 0 AND NOT isnan(l.score - r.score), false)
            THEN 'equal' ELSE 'changed' END AS status
FROM l FULL OUTER JOIN r ON l.vertex_id = r.vertex_id
"""


def score_compare_tolerant(spark: SparkSession, base: str, tol: float = 1e-7) -> DataFrame:
    """Each vertex marked equal when its two scores differ by at most ``tol``."""
    left, right = _runs(spark, base)
    return compare_scores(left, right, key="vertex_id", tol=tol).select("vertex_id", "status")


SCORE_COMPARE_TOLERANT_SQL = SCORE_RUNS_SQL + """
SELECT coalesce(l.vertex_id, r.vertex_id) AS vertex_id,
       CASE WHEN r.vertex_id IS NULL THEN 'left_only' WHEN l.vertex_id IS NULL THEN 'right_only'
            WHEN coalesce(abs(l.score - r.score) <= 1e-7 AND NOT isnan(l.score - r.score), false)
            THEN 'equal' ELSE 'changed' END AS status
FROM l FULL OUTER JOIN r ON l.vertex_id = r.vertex_id
"""


def score_run_delta(spark: SparkSession, base: str) -> DataFrame:
    """New minus old score per vertex in both runs, and the total of finite differences."""
    left, right = _runs(spark, base)
    d = delta(left, right, key="vertex_id")
    return d.select("vertex_id", "delta", total_change(d).scalar().alias("total_change"))


SCORE_RUN_DELTA_SQL = SCORE_RUNS_SQL + """,
d AS (SELECT l.vertex_id, r.score - l.score AS delta FROM l JOIN r ON l.vertex_id = r.vertex_id)
SELECT vertex_id, delta,
       (SELECT coalesce(sum(delta) FILTER (WHERE NOT isnan(delta) AND NOT isinf(delta)), 0.0)
        FROM d) AS total_change
FROM d
"""
