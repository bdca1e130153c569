"""Statistics over text lines (one row per line, column ``line``).

Lines are compared exactly as stored: case, blanks, tabs and carriage
returns matter and no Unicode normalisation is applied.  Lengths count
Unicode code points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import contains_text

# The substrings whose lines the line report counts.
REPORT_NEEDLES = {"with_a": "a", "with_b": "b", "with_upper_b": "B"}


def line_stats(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row: line count, lines containing each needle, total length.

    A single pass over the lines with one aggregate per measure.
    """
    aggs = [F.count(F.lit(1)).alias("n_lines")]
    aggs += [F.count_if(contains_text(col, needle)).alias(name)
             for name, needle in REPORT_NEEDLES.items()]
    aggs.append(F.coalesce(F.sum(F.length(col)), F.lit(0)).cast("long").alias("total_length"))
    return lines.agg(*aggs)


def line_frequency(lines: DataFrame, col: str = "line") -> DataFrame:
    """``line, occurrences`` for every distinct whole line."""
    return lines.groupBy(F.col(col).alias("line")).agg(F.count(F.lit(1)).alias("occurrences"))


def split_lines(texts: DataFrame, text: str = "text", keys: list[str] | None = None
                ) -> DataFrame:
    """One row per line of each text: ``keys``, ``line_no`` (1-based), ``line``.

    Splits at every newline only, so ``k`` newlines give ``k + 1`` lines and a
    carriage return stays in its line.  Null texts give no rows.
    """
    keys = keys or []
    parts = texts.filter(F.col(text).isNotNull()).select(
        *keys, F.posexplode(F.split(F.col(text), "\n", -1)).alias("pos", "line"))
    return parts.select(*keys, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
