"""Mixing sources to target weights, by budgets of words.

Every document draws a random key from its id and text.  Within a source, documents are
taken in the order of these keys until the source's budget is used up; a budget
above the size of the source takes whole passes over it first.  The order is
never laid out as one sorted list: the key range of a source is cut into 4096
equal pieces, whose sums give the prefix sum at each piece, and only the piece
in which the budget ends is sorted.  A source that holds a third of all rows is
therefore spread like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .common import (WORD, checkpointed, inside, read_table, save_table, sealed,
                     text_or_empty)

PIECE_BITS = 12
MAX_PASSES = 3


def cycle_weights(totals: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating, over the sources in code-point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return totals.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)


def source_targets(totals: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycle_weights,
                   max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from each source: shares of the whole by weight, none above its cap.

    ``totals`` has one row (``source``, ``source_size``) per source.  A target
    stops at ``max_passes`` times the size of its source; what is left over is
    shared by weight among the others.  With the sources sorted by cap per unit
    of weight, the first that stays below its cap gives the common level.
    """
    cap = F.lit(float(max_passes)) * F.col("source_size")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    capped_before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything)
              - F.coalesce(F.sum(cap).over(capped_before), F.lit(0.0)))
             / F.sum("weight").over(from_here))
    leveled = (weigh(totals).withColumn("full_at", cap / F.col("weight"))
               .withColumn("level", level)
               .withColumn("common", F.first(F.when(F.col("level") <= F.col("full_at"),
                                                    F.col("level")), ignorenulls=True)
                           .over(everything)))
    target = F.least(cap, F.coalesce(F.col("common") * F.col("weight"), cap))
    return leveled.select("source", "source_size", "weight", target.alias("target"))


def draw(doc_id: str, text: str, seed: int) -> Column:
    """The random key of a document: a hash of its id and text, the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))


def mixing_plan(sized: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycle_weights,
                max_passes: int = MAX_PASSES) -> DataFrame:
    """One row per source: how many whole passes to take, and where the last one ends.

    ``sized`` has ``source``, ``size``, ``draw`` and ``row``, a number that orders rows of
    equal id and text.  Documents whose draw and row are below ``cut`` are taken once
    more; a null ``cut`` takes all.  The document on which the budget ends is taken if at
    least half of it fits.
    """
    piece = F.shiftright("draw", 64 - PIECE_BITS).alias("piece")
    pieces = checkpointed(sized.groupBy("source", piece).agg(F.sum("size").alias("piece_size")))
    totals = pieces.groupBy("source").agg(F.sum("piece_size").alias("source_size"))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))),
                        F.lit(0))
    targets = save_table(source_targets(totals, weigh, max_passes)
                         .withColumn("passes", passes.cast("int"))
                         .withColumn("rest", F.col("target")
                                     - F.col("passes") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("piece")
    same_source = F.col("p.source").eqNullSafe(F.col("t.source"))
    last = (pieces.withColumn("end", F.sum("piece_size").over(running)).alias("p")
            .join(targets.alias("t"), same_source)
            .filter(F.col("end") > F.col("rest"))
            .groupBy("p.source").agg(F.min(F.struct(
                "piece", (F.col("end") - F.col("piece_size")).alias("before"), "rest"))
                .alias("last"))
            .select("source", "last.*"))
    last = save_table(last)
    in_piece = Window.partitionBy("p.source", "p.piece").orderBy("draw", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_piece) - F.col("size") / 2
    cuts = (sized.withColumn("piece", piece).alias("p")
            .join(last.alias("t"), same_source & (F.col("p.piece") == F.col("t.piece")))
            .select("p.source", "p.piece", F.struct("draw", "row").alias("at"), (middle > F.col("rest")).alias("out"))
            .groupBy("source", "piece").agg(F.min(F.when(F.col("out"), F.col("at"))).alias("cut"))
            # Nothing left out of this piece: the next piece is the first one out.
            .select("source", F.coalesce("cut", F.when(
                F.col("piece") < (1 << (PIECE_BITS - 1)) - 1,
                F.struct(F.shiftleft(F.col("piece") + 1, 64 - PIECE_BITS).alias("draw"),
                         F.lit(0).cast("long").alias("row")))).alias("cut")))
    return save_table(targets.alias("p").join(cuts.alias("t"), same_source, "left").select(
        "p.source", "source_size", "weight", "target", "passes", "cut"))


def with_copies(docs: DataFrame, plan: DataFrame, source: str) -> DataFrame:
    """``docs`` joined to their source's plan, as column ``mix`` with the field ``copies``."""
    plan = plan.select(F.struct(*plan.columns).alias("mix"))
    joined = docs.join(plan, F.col(source).eqNullSafe(F.col("mix.source")))
    copies = (F.col("mix.passes")
              + F.coalesce(F.struct("draw", "row") < F.col("mix.cut"), F.lit(True)).cast("int"))
    return joined.withColumn("mix", F.col("mix").withField("copies", copies))


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                  text: str = "text", seed: int = 17,
                  weigh: Callable[[DataFrame], DataFrame] = cycle_weights) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it.

    The columns are those of ``docs``.  A null source is a source of its own; a
    null or empty text has size 0.  Ids may be null or repeated: such rows draw by
    their text, and rows equal in both are taken one by one.
    """
    rows = save_table(sealed(docs).withColumns({
        "size": word_count(inside(text)), "draw": draw(inside(doc_id), inside(text), seed),
        "row": F.monotonically_increasing_id()}))
    plan = mixing_plan(rows.select(F.col(inside(source)).alias("source"), "size", "draw", "row"),
                       weigh)
    return (with_copies(rows, plan, inside(source)).filter(F.col("mix.copies") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))))
            .select("document.*"))


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def document_mix(spark: SparkSession, base: str, seed: int = 17) -> DataFrame:
    """For every document, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, base, "documents")
    sized = checkpointed(docs.select(
        "doc_id", "source", word_count().alias("size"), draw("doc_id", "text", seed).alias("draw"),
        F.monotonically_increasing_id().alias("row")))
    mixed = with_copies(sized, mixing_plan(sized), "source")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target",
                        (F.col("size") * F.col("mix.copies")).alias("taken"),
                        sized["source"], "mix.weight")
