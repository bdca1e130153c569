"""Helpers shared by the corpus operators: words, row keys, saved tables, bit filters."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import work_root

# Words are runs of anything but blank, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def sealed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``document``, so that no name can clash; ``inside`` names a field."""
    return docs.select(F.struct("*").alias("document"))


def inside(column: str) -> str:
    return f"document.`{column}`"


def split_words(text: Column, gap: str = GAP) -> Column:
    """The words of ``text`` as an array; no words for an empty text."""
    return F.array_remove(F.split(text, gap), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def save_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    real size, so that it broadcasts the table only while that is small.
    """
    path = f"{work_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    work_root(df.sparkSession)
    return df.checkpoint()


def bit_filter(keys: DataFrame, column: str, log2_bits: int = 20) -> Callable[[Column], Column]:
    """A test that is true for every hash in ``keys[column]`` and for few others.

    The hashes set bits in one array of ``2 ** log2_bits`` bits, whose size
    does not depend on the data.  It reaches the tasks as the value of a scalar
    subquery, so rows are filtered before any shuffle.  A true result still
    needs the exact join.
    """
    words = 1 << (log2_bits - 6)

    def slot(h: Column) -> Column:
        return h.bitwiseAND(F.lit((words - 1) << 6))

    set_bits = (keys.select(
                    F.shiftright(slot(F.col(column)), 6).cast("int").alias("word"),
                    F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    every_word = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"))
    bits = (every_word.join(set_bits, "word", "left")
            .agg(F.sort_array(F.collect_list(F.struct(
                "word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("a"))
            .select(F.col("a.bits").alias("bits")))
    table = save_table(bits)

    def test(h: Column) -> Column:
        word = table.scalar()[F.shiftright(slot(h), 6).cast("int")]
        return F.getbit(word, h.bitwiseAND(F.lit(63)).cast("int")) == 1

    return test


def text_runs(texts: list[str], most_chars: int = 1_000_000) -> Iterator[list[str]]:
    """``texts`` in runs of about ``most_chars`` characters, to bound what is split at once."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most_chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]
