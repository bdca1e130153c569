"""Comparing two versions of per-vertex values.

``compare_scores`` marks each id ``equal``, ``changed``, ``left_only`` or
``right_only``.  Exact comparison tests whether ``left - right`` is 0, which
is false for two infinities and for two NaNs, unlike ``=``.  ``delta`` gives
``new - old`` per id present in both, and ``total_change`` sums the finite
differences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import exact_difference_is_zero, within_tolerance


def compare_scores(left: DataFrame, right: DataFrame, key: str = "id", value: str = "score",
                   tol: float = 0.0) -> DataFrame:
    """Full outer join of two ``key, value`` tables with a status per key.

    Both sides must be unique on ``key``.  A stored null on either side is
    ``changed``.  ``tol = 0`` is the exact test; otherwise ``abs(l - r) <= tol``.
    """
    l = left.select(F.col(key).alias("_k"), F.lit(True).alias("_l"),
                    F.col(value).alias("left_score"))
    r = right.select(F.col(key).alias("_k"), F.lit(True).alias("_r"),
                     F.col(value).alias("right_score"))
    j = l.join(r, "_k", "full_outer")
    same = (exact_difference_is_zero("left_score", "right_score") if tol == 0
            else within_tolerance("left_score", "right_score", tol))
    status = (F.when(F.col("_r").isNull(), F.lit("left_only"))
              .when(F.col("_l").isNull(), F.lit("right_only"))
              .when(same, F.lit("equal"))
              .otherwise(F.lit("changed")))
    return j.select(F.col("_k").alias(key), "left_score", "right_score", status.alias("status"))


def delta(old: DataFrame, new: DataFrame, key: str = "id", value: str = "score") -> DataFrame:
    """``key, delta`` = new minus old for keys in both, by IEEE arithmetic."""
    o = old.select(F.col(key).alias("_k"), F.col(value).alias("_o"))
    n = new.select(F.col(key).alias("_k"), F.col(value).alias("_n"))
    return o.join(n, "_k").select(F.col("_k").alias(key), (F.col("_n") - F.col("_o")).alias("delta"))


def total_change(deltas: DataFrame, col: str = "delta") -> DataFrame:
    """One row: the sum of the finite differences (0 when there are none)."""
    finite = F.col(col).isNotNull() & ~F.isnan(col) & (F.abs(F.col(col)) < F.lit(float("inf")))
    return deltas.agg(F.coalesce(F.sum(F.when(finite, F.col(col))), F.lit(0.0))
                      .alias("total_change"))
