"""Suggestions by shared choice: what those that I follow do follow.

A path of two steps leads from an account over one that it follows to a candidate.  A hub
that millions follow and that itself follows thousands makes billions of paths, which all
say the same: whoever follows the hub has the same candidates from it.  Paths over hubs
are therefore never laid out.  All accounts that follow the same hubs share one list of
what these hubs follow, best first, and each takes only its head: what it follows already
can keep no more candidates from it than it follows.  All other paths are counted one by
one, sent as lists to the account that they start from.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import shuffle_partitions
from ..storage import ScratchTables

BLOCK_BITS = 10  # a block lists at most 2 ** 10 accounts
MOST_HUBS = 62  # a set of hubs is kept in the bits of one long
PATHS_PER_PARTITION = 2_000_000


def listed_in_blocks(pairs: DataFrame, key: str, value: str, *more: str) -> DataFrame:
    """``key`` and ``value`` (a list) in blocks, from distinct pairs; so are the columns in ``more``.

    Rows sorted over all partitions are cut by their place, so a key with very many
    values gets many short lists without being counted first.
    """
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    rows = (pairs.repartitionByRange(key, value).sortWithinPartitions(key, value)
            .select(key, value, *more, block).groupBy(key, "block"))
    if not more:
        return rows.agg(F.collect_list(value).alias(value)).drop("block")
    listed = rows.agg(F.collect_list(F.struct(value, *more)).alias("listed"))
    return listed.select(key, *[F.col("listed")[c].alias(c) for c in (value, *more)])


def _over_hubs(hubs: DataFrame, choices: DataFrame, follows: DataFrame, n: int) -> DataFrame:
    """For followers of hubs, the head of what their hubs follow: ``id, hubs, suggested, by``.

    ``hubs`` has a ``bit`` for each; ``choices`` (``middle, suggested``) is what they follow.
    ``follows`` has ``id``, the bits of the hubs it follows, and ``choices``, how many
    accounts it follows.  The lists are ordered by the number of hubs, then by id.
    """
    heads = follows.withColumn("head", F.col("choices") + 1 + n)
    sets = heads.groupBy("hubs").agg(F.max("head").alias("longest"))
    best_first = Window.partitionBy("hubs").orderBy(F.desc(F.bit_count("by")), "suggested")
    block = F.shiftright(F.col("place"), BLOCK_BITS).alias("block")
    lists = (sets.join(F.broadcast(hubs), F.col("hubs").bitwiseAND(F.col("bit")) != 0)
             .join(choices, "middle").groupBy("hubs", "longest", "suggested")
             .agg(F.bit_or("bit").alias("by"))
             .withColumn("place", F.row_number().over(best_first) - 1).filter("place < longest")
             .groupBy("hubs", block)
             .agg(F.sort_array(F.collect_list(F.struct("place", "suggested", "by"))).alias("listed")))
    last = F.shiftright(F.col("head") - 1, BLOCK_BITS).cast("int")
    wanted = heads.select("id", "hubs", "head", F.explode(F.sequence(F.lit(0), last)).alias("block"))
    taken = F.least(F.col("head") - F.shiftleft("block", BLOCK_BITS), F.lit(1 << BLOCK_BITS))
    return (wanted.join(lists, ["hubs", "block"])
            .select("id", "hubs", F.slice("listed", F.lit(1), taken.cast("int")).alias("listed"))
            .select("id", "hubs", F.col("listed.suggested").alias("suggested"),
                    F.col("listed.by").alias("by")))


def recommend(edges: DataFrame, n: int = 10, src: str = "src", dst: str = "dst") -> DataFrame:
    """The ``n`` best candidates of every account: ``id, position, suggested, shared``.

    A candidate is followed by at least one account that ``id`` follows, but not by
    ``id``, and is not ``id`` itself.  ``shared`` counts the accounts in between, all of
    them; on equal counts the smaller id comes first.  Parallel edges count once, loops
    and rows with a null end not at all.
    """
    spark = edges.sparkSession
    tables = ScratchTables(spark, "recommend")
    pairs, n_pairs = tables.save_counting(edges.filter(F.col(src) != F.col(dst)).select(
        F.col(src).alias("id"), F.col(dst).alias("middle")).distinct())
    choices = pairs.select(F.col("id").alias("middle"), F.col("middle").alias("suggested"))
    chosen = tables.save(choices.groupBy("middle").agg(F.count(F.lit(1)).alias("choices")))
    paths = tables.save(pairs.groupBy("middle").agg(F.count(F.lit(1)).alias("followers"))
                        .join(chosen, "middle")
                        .select("middle", (F.col("followers") * F.col("choices")).alias("paths")))
    # A hub has more paths than the graph has edges.  Past the greatest hubs, paths are counted.
    greatest = Window.orderBy(F.desc("paths"), "middle")
    hubs = tables.save(
        paths.filter(F.col("paths") > n_pairs).orderBy(F.desc("paths"), "middle").limit(MOST_HUBS)
        .select("middle", F.pow(F.lit(2.0), F.row_number().over(greatest) - 1).cast("long").alias("bit")))
    hub = F.broadcast(hubs)
    n_paths = paths.join(hub, "middle", "left_anti").agg(F.sum("paths")).first()[0] or 0

    of_hubs = tables.save(choices.join(hub, "middle"))
    by_hubs = of_hubs.groupBy("suggested").agg(F.bit_or("bit").alias("by"))
    follows = tables.save(pairs.join(hub, "middle").groupBy("id").agg(F.bit_or("bit").alias("hubs"))
                          .join(chosen.withColumnRenamed("middle", "id"), "id", "left")
                          .select("id", "hubs", "choices"))

    none = F.lit(0).cast("long")
    lists = tables.save(listed_in_blocks(
        choices.join(hub, "middle", "left_anti").join(by_hubs, "suggested", "left")
        .select("middle", "suggested", F.coalesce("by", none).alias("by")), "middle", "suggested", "by"))

    def ways(rows: DataFrame, hubs: Column, suggested: Column, by: Column, counted: int,
             known: bool) -> DataFrame:
        return rows.select("id", hubs.alias("hubs"), suggested.alias("suggested"), by.alias("by"),
                           F.lit(counted).alias("counted"), F.lit(known).alias("known"))

    with_hubs = pairs.join(follows.select("id", "hubs"), "id", "left")
    given = F.col("hubs"), F.col("suggested"), F.col("by")
    counted = ways(with_hubs.join(lists, "middle"), F.coalesce("hubs", none), *given[1:], 1, False)
    shared_lists = ways(_over_hubs(hubs, of_hubs.drop("bit"), follows, n), *given, 0, False)
    # Accounts followed already meet their paths in the same grouping, without a join.
    known = ways(pairs, none, F.array("middle"), F.array(none), 0, True)
    parts = max(math.ceil(n_paths / PATHS_PER_PARTITION), shuffle_partitions(spark))
    counts = (counted.unionByName(shared_lists).unionByName(known).repartition(parts, "id")
              .select("id", "hubs", "counted", "known", F.inline(F.arrays_zip("suggested", "by")))
              .filter("id != suggested").groupBy("id", "suggested")
              .agg((F.sum("counted") + F.max(F.bit_count(F.col("hubs").bitwiseAND(F.col("by")))))
                   .alias("shared"), F.max("known").alias("known"))
              .filter("NOT known"))
    best = Window.partitionBy("id").orderBy(F.desc("shared"), "suggested")
    return (counts.withColumn("position", F.row_number().over(best).cast("int"))
            .filter(F.col("position") <= n).select("id", "position", "suggested", "shared"))
