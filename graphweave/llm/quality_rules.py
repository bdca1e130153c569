"""Quality rules: a table of thresholds compiled into one projection.

Every signal is a built-in expression over the text of one row, so a document
is judged where it is read, without a shuffle and without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import WORD, let, read_table, split_words, text_or_empty

# Frequent function words of English, French, German and Spanish, and the codes of these languages.
LISTED_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au aux dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "als auf das dem den der die ein eine im ist mit nicht sich und von zu "
    "como con del el es las los más no para por se su una y").split()

# A document is dropped when a signal lies outside its bounds, for documents of
# enough words to judge it by: (signal, least, most, from how many words).
THRESHOLDS = [
    ("mean_word_chars", 2.0, 14.0, 10),
    ("symbols_per_word", None, 0.3, 10),
    ("stop_word_ratio", 0.04, None, 30),
    ("dup_line_ratio", None, 0.5, 10),
]

WINDOW = 5
MAX_REPEAT_PERCENT = 20


def repeated_window_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a ``width``-word window found twice or more in ``words``."""
    def of_starts(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, j: F.when(
            j + 1 < F.size(starts), F.least(F.lit(width), F.get(starts, j + 1) - s))
            .otherwise(width))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def of_sorted(order: Column) -> Column:
        same = F.filter(order, lambda s, j: F.coalesce(
            (F.get(order, j - 1)["h"] == s["h"]) | (F.get(order, j + 1)["h"] == s["h"]),
            F.get(order, j + 1)["h"] == s["h"], F.get(order, j - 1)["h"] == s["h"],
            F.lit(False)))
        return let(F.sort_array(F.transform(same, lambda s: s["i"])), of_starts)

    def of_hashes(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(F.transform(
                hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), of_sorted))

    def of_word_hashes(h: Column) -> Column:
        return let(F.transform(F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(
            *[F.get(h, i + k) for k in range(width)])), of_hashes)

    def of_words(w: Column) -> Column:
        return F.when(F.size(w) < width, 0).otherwise(
            let(F.transform(w, lambda x: F.xxhash64(x)), of_word_hashes))

    return let(words, of_words)


def with_quality_signals(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with the counts and ratios that the rules look at.

    Columns of these names are replaced.  A null or empty text has no words,
    all its counts are 0 and its ratios are null.  ``stop_word_ratio`` is also null where
    ``lang`` is null or names a language without a list of stop words; without such a
    column, all texts are taken to be in one of the listed languages.
    """
    t = text_or_empty(text)
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(WORD))
    counted = docs.withColumn("_signals", let(split_words(t), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
        repeated_window_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))))
    s = F.col("_signals")
    n = F.nullif(s["n_words"], F.lit(0))
    listed = F.col(lang).isin(*LISTED_LANGUAGES) if lang in docs.columns else F.lit(True)
    return counted.withColumns({
        **{c: s[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                             "n_repeat_words")},
        "mean_word_chars": s["word_chars"] / n,
        "symbols_per_word": s["n_symbols"] / n,
        "stop_word_ratio": F.when(listed, s["n_stop_words"] / n),
        "dup_line_ratio": s["n_dup_lines"] / F.nullif(s["n_lines"], F.lit(0)),
    }).drop("_signals")


def compile_rules(thresholds=THRESHOLDS) -> Column:
    """One boolean expression that is true for a row within all bounds."""
    tests = []
    for signal, least, most, from_words in thresholds:
        too_short = F.col("n_words") < from_words
        if least is not None:
            tests.append(too_short | (F.col(signal) >= least))
        if most is not None:
            tests.append(too_short | (F.col(signal) <= most))
    return reduce(lambda a, b: a & b, [F.coalesce(t, F.lit(True)) for t in tests], F.lit(True))


def judge_quality(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS,
                  lang: str = "lang") -> DataFrame:
    """``docs`` with the signals, ``base_failed`` and the verdict ``kept``.

    The base rules drop documents of fewer than ten words and those with over
    a fifth of their words in repeated five-word windows.
    """
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (with_quality_signals(docs, text, lang)
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds)))


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """The quality signals and verdict of every document."""
    return judge_quality(read_table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "stop_word_ratio", "symbols_per_word", "dup_line_ratio")
