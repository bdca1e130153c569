"""Scalar column helpers shared by the operators.

All of them return built-in Spark expressions, so they stay inside
whole-stage code generation and never run row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INFINITY = float("inf")

# Characters trimmed from both ends of a raw edge-list line: space, tab, carriage return.
EDGE_LINE_TRIM = " \t\r"

# A base-10 integer field of an edge-list line: optional sign, then digits.
INTEGER_FIELD = r"^[+-]?[0-9]+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(c, needle: str) -> Column:
    """Case-sensitive substring test; a null value never matches."""
    return F.coalesce(col_of(c).contains(F.lit(needle)), F.lit(False))


def null_as_text(c) -> Column:
    """The value as text, with null written as the four letters ``null``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("null"))


def sentence(src_name, label, dst_name) -> Column:
    """``'<src> is the <label> of <dst>'`` with nulls printed as ``null``."""
    return F.concat(null_as_text(src_name), F.lit(" is the "), null_as_text(label),
                    F.lit(" of "), null_as_text(dst_name))


def exact_difference_is_zero(a, b) -> Column:
    """True when ``a - b`` is exactly 0.

    Unlike ``a == b`` this is false for two infinities and for two NaNs,
    because their difference is NaN; it is also false when either is null.
    """
    return F.coalesce((col_of(a) - col_of(b)) == F.lit(0.0), F.lit(False))


def within_tolerance(a, b, tol: float) -> Column:
    """True when ``abs(a - b) <= tol``; NaN, two infinities and nulls give false."""
    diff = F.abs(col_of(a) - col_of(b))
    return F.coalesce((diff <= F.lit(tol)) & ~F.isnan(diff), F.lit(False))


def trim_chars(c, chars: str = EDGE_LINE_TRIM) -> Column:
    """Strip the given characters from both ends."""
    return F.trim(col_of(c), F.lit(chars))


def latest_row(time_col: str, tie_cols: list[str], payload: list[str]) -> Column:
    """Aggregate that keeps the row with the latest ``time_col``.

    Ties go to the smallest ``tie_cols`` in order, nulls first.  It is a plain
    ``min`` over a struct, so Spark combines it map-side before the shuffle and
    a member with many versions never gathers into one task.
    """
    fields = [(-F.unix_micros(F.col(time_col))).alias("_neg_time")]
    fields += [F.col(c).alias(c) for c in tie_cols]
    fields += [F.col(c).alias(c) for c in payload if c not in tie_cols]
    return F.min(F.struct(*fields))
