"""Jobs over text: stored text lines and document texts split into lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.degrees import ranked_top
from ..operators.lines import line_frequency as line_frequency_op
from ..operators.lines import line_stats, split_lines
from .tables import table_path


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "text_lines"))


def text_line_report(spark: SparkSession, base: str) -> DataFrame:
    """Lines, lines containing 'a', 'b' and 'B', and total length in code points."""
    return line_stats(_lines(spark, base).select("line"))


TEXT_LINE_REPORT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE contains(line, 'a')) AS BIGINT) AS with_a,
       CAST(count(*) FILTER (WHERE contains(line, 'b')) AS BIGINT) AS with_b,
       CAST(count(*) FILTER (WHERE contains(line, 'B')) AS BIGINT) AS with_upper_b,
       CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total_length
FROM text_lines
"""


def line_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each distinct whole line."""
    return line_frequency_op(_lines(spark, base).select("line"))


LINE_FREQUENCY_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS occurrences FROM text_lines GROUP BY line
"""


def line_frequency_top(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` most repeated lines; ties to the line first in code-point order."""
    freq = line_frequency_op(_lines(spark, base).select("line"))
    top = ranked_top(freq, "occurrences", "line", n, position="rank")
    return top.select("rank", "line", "occurrences")


LINE_FREQUENCY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, line) AS INT) AS rank, line,
       CAST(count(*) AS BIGINT) AS occurrences
FROM text_lines GROUP BY line ORDER BY rank LIMIT 20
"""


def approx_distinct_lines(spark: SparkSession, base: str, rsd: float = 0.0075) -> DataFrame:
    """Estimated number of distinct lines (HyperLogLog++, relative standard error ``rsd``).

    One sketch for the whole table, merged across partitions, so memory stays
    fixed however many lines there are.  At the default the estimate's
    standard error is about 0.6%, so a 2% error is a 3.5-sigma event; the
    sketch grows with ``1 / rsd**2``, so a smaller ``rsd`` costs memory and time.
    """
    return _lines(spark, base).agg(
        F.approx_count_distinct("line", rsd).cast("double").alias("distinct_lines"))


def text_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every document text split into lines: ``doc_id, line_no, line``."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    return split_lines(docs, "text", ["doc_id"])


TEXT_SCAN_SQL = """
SELECT doc_id, CAST(generate_subscripts(parts, 1) AS INT) AS line_no, unnest(parts) AS line
FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text IS NOT NULL)
"""


def document_line_report(spark: SparkSession, base: str) -> DataFrame:
    """The line report over document texts split into lines, plus distinct lines."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    lines = split_lines(docs, "text").select("line")
    stats = line_stats(lines)
    distinct = lines.distinct().agg(F.count(F.lit(1)))
    return stats.select("*", distinct.scalar().alias("distinct_lines"))


DOCUMENT_LINE_REPORT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents
           WHERE text IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count(*) FILTER (WHERE contains(line, 'a')) AS BIGINT) AS with_a,
       CAST(count(*) FILTER (WHERE contains(line, 'b')) AS BIGINT) AS with_b,
       CAST(count(*) FILTER (WHERE contains(line, 'B')) AS BIGINT) AS with_upper_b,
       CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS total_length,
       CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines
FROM l
"""
