from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from graphweave.llm.mixing import (draw, mix_documents, mixing_plan, source_targets, with_copies,
                                   word_count)


def targets_by_hand(sizes, cap=3):
    """Share by weight; fix every source above its cap, share the rest again."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > cap * sizes[s] + 1e-9]
        if not over:
            return fixed | share
        fixed |= {s: cap * sizes[s] for s in over}


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 5, None: 40}, {"a": 7, "b": 7, "c": 7},
                  {"é": 500, "z": 1, "Z": 0, None: 3}, {"only": 9}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        want = targets_by_hand(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want), (got, want)


@pytest.mark.parametrize("ids", ["unique", "null", "one id and one text"])
def test_words_taken_come_near_the_targets(spark, ids):
    docs = spark.range(3000).select(
        F.when(F.lit(ids == "unique"), F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 7 > 0, F.concat(
            F.lit("s"), (F.col("id") % 5).cast("string"))).alias("source"),
        F.expr("repeat('w ', 18)" if ids.startswith("one") else
               "repeat('w ', cast(id % 37 as int)) || if(id % 37 = 0, '', string(id))").alias("text"),
        F.col("id").alias("row"))
    sized = docs.select("doc_id", "source", word_count().alias("size"),
                        draw("doc_id", "text", 1).alias("draw"), "row")
    rows = with_copies(sized, mixing_plan(sized), "source").collect()
    assert len(rows) == 3000
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r["mix"]["copies"] <= 3
        taken[r["source"]] += r["size"] * r["mix"]["copies"]
        target[r["source"]] = r["mix"]["target"]
    for s, t in target.items():
        assert abs(taken[s] - t) <= 19, (s, taken[s], t)


def test_mixed_rows_keep_their_columns_and_reruns_agree(odd_docs):
    a, b = mix_documents(odd_docs), mix_documents(odd_docs)
    assert a.columns == odd_docs.columns
    ids = sorted(r["doc_id"] for r in a.collect())
    assert ids == sorted(r["doc_id"] for r in b.collect())
    assert mix_documents(odd_docs.limit(0)).count() == 0
