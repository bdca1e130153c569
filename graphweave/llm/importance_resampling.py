"""Drawing documents that resemble a target corpus, by importance resampling.

Both corpora are described by how often hashed word runs fall into each of a
fixed number of buckets.  A document whose runs are more frequent in the target
than in the corpus gets a high weight, and the draw adds Gumbel noise to the
weights, which samples without replacement in proportion to them.

Texts are read as UTF-8 bytes.  One 256-byte table lower-cases A-Z and blanks
every other ASCII byte that is no letter or digit, so ``bytes.split`` gives the
words, and the CRC of a longer run continues from that of the run before it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import read_table, save_table

BUCKETS = 10_000
LONGEST_RUN = 2
LEAST_WORDS = 20
SHARE_PERCENT = 25
SEED = 7
# Words of a text are listed piece by piece, so that a very long text needs little memory.
PIECE_BYTES = 1 << 20
# monotonically_increasing_id keeps the row's place in its partition in the low 33 bits.
PLACE_BITS = 33

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                   for b in range(256))


def run_hashes(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """The CRC-32 of every run of 1 to ``longest`` words, joined by one space.

    Comes in pieces, each with the number of words that end in it.
    """
    clean = text.translate(WORD_BYTES)
    start, carried = 0, []
    while start < len(clean):
        end = clean.find(b" ", start + PIECE_BYTES)
        end = len(clean) if end < 0 else end
        words = carried + clean[start:end].split()
        spaced = [b" " + w for w in words]
        hashes, seeds = [], list(map(crc32, words))
        for n in range(1, longest + 1):
            if n > 1:
                seeds = list(map(crc32, spaced[n - 1:], seeds))
            # Runs that end among the carried words were counted with the piece before.
            hashes += seeds[max(0, len(carried) - n + 1):]
        yield len(words) - len(carried), hashes
        carried = words[len(words) - longest + 1:] if longest > 1 else []
        start = end


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> dict[int, int]:
    """How many word runs of all ``texts`` (one binary column) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, hashes in run_hashes(text.as_py(), longest):
                    total.update([h % buckets for h in hashes])
        yield pa.RecordBatch.from_pydict({"bucket": list(total), "n": list(total.values())},
                                         pa.schema([("bucket", pa.int64()), ("n", pa.int64())]))

    # At most ``buckets`` rows reach the driver.
    counted = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    return dict(map(tuple, counted.collect()))


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Per bucket, 1000 times the log of its smoothed share in the target over that in the corpus."""
    in_corpus = float(sum(corpus.values()) + buckets)
    in_target = float(sum(target.values()) + buckets)
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * in_corpus
                                       / ((corpus.get(b, 0) + 1) * in_target)))
            for b in range(buckets)]


def weigher(gains: list[int], longest: int) -> Callable:
    """Adds ``n_words``, ``n_features`` and ``weight`` to batches whose last column is the text."""
    buckets = len(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(batch.num_columns - 1):
                words = features = gain = 0
                for n, hashes in run_hashes(text.as_py(), longest):
                    words += n
                    features += len(hashes)
                    gain += sum([gains[h % buckets] for h in hashes])
                rows.append((words, features, gain // features if features else 0))
            added = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + added,
                names=batch.schema.names[:-1] + ["n_words", "n_features", "weight"])

    return weigh


def rank_documents(docs: DataFrame, target: DataFrame, keep: list[str] | None = None,
                   doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
                   share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
                   longest: int = LONGEST_RUN, buckets: int = BUCKETS,
                   seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every row of ``docs`` against the texts of ``target``.

    Returns ``document`` (a struct of the columns in ``keep``, by default all, so
    that no name can clash), ``n_features``, ``weight``, ``score`` and ``rank``.
    The best ``share_percent`` of the rows with at least ``least_words`` words are
    drawn and ranked from 1; the rank of all others is null.  A null text has no
    words, and a text without words has weight 0.  Equal scores are ordered by
    id, nulls last.  Repeated rows share their score and are drawn one by one.
    With an empty target every text is weighed against an even spread.
    """
    def body(df: DataFrame, column: str):
        return F.coalesce(df[column], F.lit("")).cast("binary").alias("text")

    gains = bucket_gains(bucket_counts(docs.select(body(docs, text)), buckets, longest),
                         bucket_counts(target.select(body(target, target_text)), buckets, longest),
                         buckets)
    rows = docs.select(F.struct(*[docs[c] for c in keep or docs.columns]).alias("document"),
                       docs[doc_id].alias("doc_id"), body(docs, text))
    schema = StructType(rows.schema.fields[:-1] + [
        StructField(c, LongType()) for c in ("n_words", "n_features", "weight")])
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = save_table(
        rows.mapInArrow(weigher(gains, longest), schema)
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw))))
        .withColumn("eligible", F.col("n_words") >= least_words)
        .withColumn("row", F.monotonically_increasing_id()))

    # No two rows have an equal key, so the ranges are even whatever the scores are.
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    placed = save_table(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                        .withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", PLACE_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy(part.alias("part"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible_rows"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("eligible_rows").over(Window.partitionBy()).alias("n_eligible")))
    rank = (F.col("rows_before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1)
    drawn = F.floor(F.col("n_eligible") * share_percent / 100)
    return placed.withColumn("part", part).join(save_table(offsets), "part").select(
        "document", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """The drawn rows of ``docs``, with their own columns; options as in ``rank_documents``."""
    return rank_documents(docs, target, **options).filter("rank IS NOT NULL").select("document.*")


def document_resampling(spark: SparkSession, base: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, its score, and its rank if drawn."""
    ranked = rank_documents(read_table(spark, base, "documents"),
                            read_table(spark, base, "benchmark"), keep=["doc_id"])
    return ranked.select("document.doc_id", "n_features", "weight", "score", "rank")
