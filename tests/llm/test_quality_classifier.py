import random

import numpy as np
from pyspark.sql import functions as F

from conftest_llm import prose
from graphweave.llm.quality_classifier import (WordCodes, held_out, keep_good_documents, quality_score,
                                               train_quality_model)


def labelled(spark, n=900):
    """Made-up documents: prose is good; shouting, symbols and stuck words are bad."""
    rng, rows = random.Random(2), []
    for i in range(n):
        text = prose(i, rng.randrange(5, 200))
        if i % 4 == 0:
            text = [text.upper().replace(" ", "!! "), text.replace(" ", "### "),
                    " ".join([text.split()[0]] * 40)][i // 4 % 3]
        rows.append((i, text, int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality")


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    scored = (docs.withColumn("score", quality_score(train_quality_model(docs, labels)))
              .join(labels, "doc_id").filter(held_out()).collect())
    right = sum((r["score"] >= 0.7) == bool(r["quality"]) for r in scored)
    assert len(scored) > 150 and right / len(scored) > 0.95


def test_held_out_labels_have_no_influence(spark):
    docs, labels = labelled(spark, 400)
    flipped = labels.withColumn("quality", F.when(held_out(), 1 - F.col("quality"))
                                .otherwise(F.col("quality")))
    a, b = (train_quality_model(docs, x) for x in (labels, flipped))
    assert (a.weights == b.weights).all() and (a.slope, a.offset) == (b.slope, b.offset)


def test_odd_rows_and_missing_labels(spark, odd_docs):
    _, labels = labelled(spark, 100)
    kept = keep_good_documents(odd_docs, labels.limit(0), least=0.0)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    nulls = labels.withColumn("quality", F.lit(None).cast("int"))
    model = train_quality_model(odd_docs, nulls)
    scores = [r["s"] for r in odd_docs.select(quality_score(model).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)


def test_few_or_rare_bad_labels_still_reject_bad_texts(spark):
    docs, labels = labelled(spark, 2400)
    bad = (F.col("quality") == 0) & ~held_out()
    few = labels.filter((F.col("quality") == 1) & (F.col("doc_id") < 90) | bad & (F.col("doc_id") < 40))
    rare = labels.filter((F.col("quality") == 1) | bad & (F.col("doc_id") < 120))
    assert 2 < few.filter(bad).count() < 10
    for some, max_rows in ((few, 20_000), (rare, 300)):
        model = train_quality_model(docs, some, max_rows=max_rows)
        scored = docs.join(labels, "doc_id").filter(held_out()).groupBy("quality").agg(
            F.avg((quality_score(model) >= 0.7).cast("int")).alias("kept"))
        kept = {r["quality"]: r["kept"] for r in scored.collect()}
        assert kept[1] > 0.8 and kept[0] < 0.4, kept


def test_scores_do_not_depend_on_how_much_of_each_class_is_sampled(spark):
    # Made-up texts: three in a hundred are bad, and a word tells them only most of the time.
    rng = np.random.default_rng(1)
    bad = rng.random(4000) < 0.03
    texts = [" ".join([f"w{rng.integers(50)}" for _ in range(12)]
                      + ["spam" if rng.random() < (0.9 if b else 0.02) else "calm"]) for b in bad]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(not b)) for i, b in enumerate(bad)],
                                   "doc_id long, quality int")
    means = []
    for most in (100_000, 1000):
        model, codes = train_quality_model(docs, labels, max_rows=most), WordCodes()
        means.append(np.mean([model.score(t, codes) for t in texts]))
    assert abs(means[0] - 0.97) < 0.02 and abs(means[1] - means[0]) < 0.03
