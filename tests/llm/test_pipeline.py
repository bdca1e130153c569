import functools
import operator
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from graphweave.llm.common import read_table, save_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")


def test_stages_keep_the_columns_and_narrow_the_corpus(spark, small):
    docs = read_table(spark, small, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and 0 < sizes[-1] < sizes[0]


def test_stages_pass_on_columns_of_any_name(spark, small):
    names = ["overlap", "mix", "key", "_key", "repeats", "group", "doc", "document", "draw", "row"]
    docs = read_table(spark, small, "documents")
    docs = docs.unionByName(docs.limit(20)).unionByName(docs.limit(5).withColumns(
        {c: F.lit(None).cast(t) for c, t in docs.dtypes if c != "source"}))
    docs = docs.withColumns({name: F.xxhash64("doc_id", F.lit(name)) for name in names})
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = save_table(stage(spark, docs, small))
        assert docs.columns[-len(names):] == names, name
        changed = functools.reduce(operator.or_, [
            F.col(n) != F.xxhash64("doc_id", F.lit(n)) for n in names])
        assert docs.count() > 0 and docs.filter(changed).isEmpty(), name


def test_whole_run(spark, small):
    rows = corpus_pipeline.run(spark, small).collect()
    assert rows and all(r["n_tokens"] >= 1 for r in rows)
    assert max(r["start"] + r["n_tokens"] for r in rows) == sum(r["n_tokens"] for r in rows)
