import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from conftest_llm import texts_of
from graphweave.llm.sharding import shard_documents


def test_shards_are_even_and_slots_gapless(spark):
    # Half of all rows are copies of one text.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 2 == 0, F.expr("repeat('hot ', 60)")).otherwise(
        F.expr("repeat(concat(id div 6, ' '), cast(id % 90 as int))")).alias("text"))
    rows = shard_documents(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(6000))
    size, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert set(size) == set(range(24))
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 24
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(h) > 1 for h in homes.values()) == 1  # only the hot text is split


def test_pairs_beside_a_hot_text_stay_together(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 == 0, F.lit("hot text 00000")).otherwise(
        F.format_string("pair text %05d", F.expr("id div 3"))).alias("text"))
    homes = defaultdict(set)
    for r in shard_documents(docs).collect():
        homes[r["text_crc32"]].add(r["shard"])
    assert len(homes) == 3001
    assert [h for h in homes if len(homes[h]) > 1] == [zlib.crc32(b"hot text 00000")]


def test_odd_rows(spark, odd_docs):
    texts = texts_of(odd_docs)
    rows = shard_documents(odd_docs, shards=3).collect()
    assert len(rows) == len(texts)
    for r in rows:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
    assert shard_documents(odd_docs.limit(0)).count() == 0
