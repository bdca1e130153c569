"""Sharding: documents in near equal shards by bytes, from sampled splitters.

Rows are ordered by the hash of their text, so equal texts stand together.  A
sample drawn in proportion to size gives quantiles that split this order into
many ranges of similar weight.  Each range is then measured exactly.  In one that
is overfull, a text with very many copies gets a range of its own, which is
subdivided by document id; the other texts are subdivided by their hash, so
their copies stay together.  With the sums of all ranges known, every row's place in the whole order
follows from its place in its range, and so do its shard and its slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import read_table, save_table, text_or_empty

SHARDS = 24
RANGES_PER_SHARD = 8
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 20
ROW_BYTES = 8
# Equal texts share a shard if together they fill at most this part of one.
WHOLE_GROUP_SHARE = 0.02


def sample_splitters(sized: DataFrame, total: int, n_ranges: int) -> np.ndarray:
    """Keys that split the rows into ``n_ranges`` of similar size, from a bounded sample."""
    wanted = n_ranges * SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    keys = sized.filter(draw * total < F.col("size") * wanted).select("key").toPandas()["key"]
    ordered = np.sort(keys.to_numpy(np.int64))
    return np.unique(ordered[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text (0 if null) plus 8 bytes.  Shards
    run from 0 to ``shards - 1`` and are equal in bytes up to about one
    document or small group of copies.  Slots count from 0 in each shard.
    """
    body = text_or_empty(text)
    sized = save_table(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("key")))
    whole = sized.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("b"))
    n, total = whole.first()
    n_ranges = max(shards * RANGES_PER_SHARD, n // ROWS_PER_RANGE)
    splitters = sample_splitters(sized, total, n_ranges)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, keys.to_numpy(), side="right").astype("int32"))

    rows = save_table(sized.withColumn("range", range_of("key")))

    def parts_of(rows: DataFrame) -> DataFrame:
        measured = rows.groupBy("range").agg(F.sum("size").alias("bytes"))
        return save_table(measured.select("range", F.ceil(
            F.col("bytes") * n_ranges / F.lit(2 * max(total, 1))).cast("int").alias("parts")))

    # Few texts can be this large, so numbering them in one task is cheap.
    large = save_table(
        rows.join(parts_of(rows).filter(F.col("parts") > 1), "range", "left_semi")
        .groupBy("key").agg(F.sum("size").alias("bytes"))
        .filter(F.col("bytes") > WHOLE_GROUP_SHARE * total / shards)
        .select("key", (F.row_number().over(Window.orderBy("key")) + n_ranges).alias("own_range")))
    rows = (rows.join(large, "key", "left")
            .withColumn("range", F.coalesce("own_range", "range")).drop("own_range"))
    parts = parts_of(rows)
    spread_by = F.when(F.col("range") > n_ranges, F.xxhash64("doc_id", F.lit("part"))).otherwise(
        F.xxhash64("key", F.lit("part")))
    part = F.pmod(spread_by, F.col("parts")).cast("int")
    rows = rows.join(parts, "range").withColumn("part", part).drop("parts")

    before = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = save_table(
        rows.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
        .select("range", "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))
    order = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    copies = Window.partitionBy("range", "part", "key")
    end = F.col("bytes_before") + F.sum("size").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_shard = total / shards
    middle = F.when(F.col("group_size") <= WHOLE_GROUP_SHARE * per_shard,
                    F.col("group_end") - F.col("group_size") / 2).otherwise(
        F.col("end") - F.col("size") / 2)
    placed = save_table(
        rows.join(offsets, ["range", "part"])
        .withColumn("end", end)
        .withColumn("place", F.col("rows_before") + F.row_number().over(order) - 1)
        .withColumn("group_size", F.sum("size").over(copies))
        .withColumn("group_end", F.max("end").over(copies))
        .withColumn("shard", F.least(F.floor(middle / F.lit(per_shard or 1.0)),
                                     F.lit(shards - 1)).cast("int"))
        .select("doc_id", "size", "text_crc32", "shard", "place"))
    first = save_table(placed.groupBy("shard").agg(F.min("place").alias("first")))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal bytes."""
    return shard_documents(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
