"""From raw documents to token files: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept and returns its own
selection with the same columns; the last one writes the token files and lists
what they hold.  Every stage is saved as Parquet and read back, so a lost
executor never repeats more than one stage.

All stages read a null text as an empty one, keep the columns whatever their names are,
and return an empty table for an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from graphweave.llm.common import read_table, save_table, tokenizer_folder
from graphweave.llm.decontamination import remove_contaminated
from graphweave.llm.mixing import mix_documents
from graphweave.llm.near_duplicates import keep_one_per_group
from graphweave.llm.quality_classifier import keep_good_documents
from graphweave.llm.token_files import TOKENIZER_FILE, read_token_files, write_token_files


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Rows of equal text share their fate.  Empty texts are scored like any other.
    """
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates.

    The smallest id stays, null ids last; of rows equal in id and text, one stays.  All
    texts without words are one group.
    """
    return keep_one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Repeated rows all stay or all go.  Without a benchmark, and without words, a text stays.
    """
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources by weight; some appear up to three times, some not at all.

    A null source is one of its own.  Rows with equal or null ids are drawn one by one.
    """
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixed corpus, listed document by document as read back.

    Documents stand in the order of their ids, null ids first, repeated ones side by side.
    """
    path = os.path.join(tokenizer_folder(None), TOKENIZER_FILE)
    return read_token_files(write_token_files(docs, path))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir))
    return docs
