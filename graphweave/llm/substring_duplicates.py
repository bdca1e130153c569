"""Repeated passages across documents, found through fixed-block anchors.

Every text is cut into blocks of ten words that do not overlap.  A repeated
passage of twenty words holds one such block whole, wherever the cuts fall, so
a rolling ten-word window of any other copy equals it.  Blocks and windows meet
by hash; only the passages around their hits are looked at again.  There, all
twenty-word windows are compared, and consecutive repeated windows make up the
maximal repeats.  The first copy of a passage stays.

Windows travel as packed arrays, one row per task chunk and hash range, and
repeats inside a chunk are settled before anything is sent.  A passage that
stands in a third of all documents therefore costs one entry per chunk.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import shuffle_partitions
from .common import bit_filter, inside, read_table, save_table, sealed, text_or_empty

WINDOW = 20
BLOCK = WINDOW // 2
CHUNK_WORDS = 2_000_000
ROWS_PER_RANGE = 5_000
NULL_ID = -(1 << 63)
PACKED = "range int, chunk long, a binary, b binary, c binary, d binary"


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "surrogatepass").split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    n = max(len(words) - width + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    out ^= out >> np.uint64(31)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ out >> np.uint64(32)


def near_pieces(pieces: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` twenty-word windows hold a ten-word piece that starts at ``pieces``."""
    change = np.zeros(n + WINDOW + 1, np.int32)
    np.add.at(change, np.maximum(pieces - (WINDOW - BLOCK), 0), 1)
    np.add.at(change, pieces + 1, -1)
    return np.cumsum(change)[:n] > 0


class Repeats:
    """One exchange of windows: which of them occur elsewhere (``anchors``) or earlier."""

    def __init__(self, anchors: bool, ranges: int):
        self.anchors, self.ranges = anchors, ranges
        self.step = (1 << 64) // ranges + 1

    def pack(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send the first copy of each window of a chunk; keep what is settled inside it."""
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                words = word_hashes(row.text)
                held.append((row.doc_id, row.key, words, None if self.anchors else row.pieces))
                size += len(words)
                if size >= CHUNK_WORDS:
                    yield self.pack_chunk(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield self.pack_chunk(number, held)

    def pack_chunk(self, number: int, docs: list[tuple]) -> pd.DataFrame:
        docs.sort(key=lambda d: d[:2])
        hashes = [rolling(d[2], BLOCK if self.anchors else WINDOW) for d in docs]
        sizes = np.array([len(h) for h in hashes])
        starts = np.cumsum(sizes) - sizes
        ids, keys = (np.array([d[i] for d in docs], np.int64) for i in (0, 1))
        h = np.concatenate(hashes)
        at = np.arange(len(h), dtype=np.uint32)
        if not self.anchors:
            at = at[np.concatenate([near_pieces(np.frombuffer(d[3], np.uint32).astype(np.int64), n)
                                    for d, n in zip(docs, sizes)])] if len(h) else at
        of = np.repeat(np.arange(len(docs)), sizes)
        distinct, first, back, count = np.unique(
            h[at], return_index=True, return_inverse=True, return_counts=True)
        first = at[first]
        twins = np.empty((0, 2), np.uint32)
        if self.anchors:
            settled = at[count[back] > 1]
            blocks = np.zeros(len(distinct), bool)
            blocks[back[(at - starts[of[at]]) % BLOCK == 0]] = True
            extra, sent = blocks.astype(np.uint8), (distinct & np.uint64(0xFFFFFFFF)).astype("<u4")
        else:
            one = first[back]
            leads = at == one  # the first copy in its row
            if len(np.unique(ids)) < len(ids):
                leads[np.unique(back * len(docs) + of[at], return_index=True)[1]] = True
            same_id = ids[of[at]] == ids[of[one]]
            settled = at[~(same_id & leads)]
            # Other rows with the id of the sent copy share its verdict.
            twin = same_id & leads & (at != one)
            twins = np.stack([one[twin], at[twin]], axis=1)
            extra, sent = ids[of[first]], distinct
        cuts = np.searchsorted(distinct, np.array(
            [min(r * self.step, (1 << 64) - 1) for r in range(1, self.ranges)], np.uint64))
        rows = [(-1 - number % self.ranges, number, keys.tobytes(), starts.astype("<i8").tobytes(),
                 settled.astype("<u4").tobytes(), twins.astype("<u4").tobytes())]
        for r, (s, f, e) in enumerate(zip(*(np.split(x, cuts) for x in (sent, first, extra)))):
            if len(s):
                rows.append((r, number, s.tobytes(), f.astype("<u4").tobytes(), e.tobytes(), b""))
        return pd.DataFrame(rows, columns=["range", "chunk", "a", "b", "c", "d"])

    def judge(self, rows: pd.DataFrame) -> pd.DataFrame:
        """For the windows of one hash range, the positions that are repeats."""
        if rows["range"].iloc[0] < 0:
            return rows
        h, e = (np.concatenate([np.frombuffer(x, t) for x in rows[c]]) for c, t in (
            ("a", "<u4" if self.anchors else "<u8"), ("c", np.uint8 if self.anchors else "<i8")))
        order = np.argsort(h, kind="stable")
        begin = np.flatnonzero(np.r_[True, h[order][1:] != h[order][:-1]])
        sizes = np.diff(np.r_[begin, len(h)])
        repeated = np.empty(len(h), bool)
        if self.anchors:
            repeated[order] = np.repeat((np.maximum.reduceat(e[order], begin) > 0) & (sizes > 1), sizes)
        else:
            repeated[order] = e[order] > np.repeat(np.minimum.reduceat(e[order], begin), sizes)
        ends = np.cumsum([len(x) // 4 for x in rows["b"]])
        found = [np.frombuffer(b, "<u4")[hit].tobytes()
                 for b, hit in zip(rows["b"], np.split(repeated, ends[:-1]))]
        return rows.assign(a=b"", b=found, c=b"")

    @staticmethod
    def unpack(rows: pd.DataFrame) -> pd.DataFrame:
        """The repeated positions of a chunk, by document."""
        head = rows[rows["range"] < 0].iloc[0]
        keys, starts = np.frombuffer(head["a"], "<i8"), np.frombuffer(head["b"], "<i8")
        judged = np.frombuffer(b"".join(rows.loc[rows["range"] >= 0, "b"]), "<u4")
        twins = np.frombuffer(head["d"], "<u4").reshape(-1, 2)
        at = np.unique(np.concatenate([np.frombuffer(head["c"], "<u4"), judged, twins[
            np.isin(twins[:, 0], judged), 1]])).astype(np.int64)
        of = np.searchsorted(starts, at, side="right") - 1
        docs, first = np.unique(of, return_index=True)
        return pd.DataFrame({"key": keys[docs], "pieces": [
            (x - starts[d]).astype("<u4").tobytes() for d, x in zip(docs, np.split(at, first[1:]))]})


def find_repeats(docs: DataFrame, anchors: bool, ranges: int) -> DataFrame:
    """``key`` and the packed positions ``pieces`` of each document that has repeats."""
    exchange = Repeats(anchors, ranges)
    judged = save_table(docs.mapInPandas(exchange.pack, PACKED).groupBy("range")
                        .applyInPandas(lambda rows: exchange.judge(rows), PACKED))
    found = judged.groupBy("chunk").applyInPandas(exchange.unpack, "key long, pieces binary")
    # Rows that are equal in id and text share a key and a result.
    lists = found.groupBy("key").agg(F.collect_set("pieces").alias("lists"))
    union = F.unhex(F.array_join(F.array_distinct(F.flatten(F.transform("lists", lambda p: (
        F.regexp_extract_all(F.hex(p), F.lit("(.{8})")))))), ""))
    return save_table(lists.select("key", F.when(F.size("lists") == 1, F.col("lists")[0])
                                   .otherwise(union).alias("pieces")))


def keep_first_copies(text: str, repeats: bytes | None) -> tuple[int, int, str]:
    """Words, removed words and the remaining text, its words joined by one blank."""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    if repeats:
        starts = np.frombuffer(repeats, "<u4").astype(np.int64)
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
        words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")


def with_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: packed starts of the windows that also occur earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    A null id counts as the smallest.  Texts of fewer than twenty words, empty
    and null ones have no windows.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NULL_ID)).alias("doc_id"),
                       key.alias("key"), text_or_empty(text).alias("text"))
    ranges = max(shuffle_partitions(docs.sparkSession), math.ceil(docs.count() / ROWS_PER_RANGE))
    pieces = find_repeats(rows, True, ranges)
    has_pieces = bit_filter(pieces, "key", log2_bits=23)
    repeats = find_repeats(rows.filter(has_pieces(F.col("key"))).join(pieces, "key"), False, ranges)
    repeats = repeats.select(F.col("key").alias("_key"), F.col("pieces").alias("repeats"))
    has_repeats = bit_filter(repeats, "_key", log2_bits=23)
    # Only the texts of documents with repeats take part in the join.
    clean = docs.filter(~has_repeats(key)).withColumn("repeats", F.lit(None).cast("binary"))
    return docs.filter(has_repeats(key)).join(repeats, key == F.col("_key"), "left").drop(
        "_key").unionByName(clean)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   digest: Callable[[str], str] | None = None) -> DataFrame:
    """``docs`` with ``kept``: ``n_words``, ``n_removed`` and the ``text`` that stays.

    With ``digest``, its value for the remaining text is returned instead.  A column
    ``kept`` in ``docs`` is replaced.
    """
    @F.pandas_udf("n_words long, n_removed long, text string")
    def of(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = [keep_first_copies(t, r) for t, r in zip(texts, repeats)]
        return pd.DataFrame([(n, r, digest(t) if digest else t) for n, r, t in rows],
                            columns=["n_words", "n_removed", "text"])

    found = with_repeats(sealed(docs.drop("kept")), inside(doc_id), inside(text))
    return found.select("document.*", of(text_or_empty(inside(text)), F.col("repeats")).alias("kept"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how many words repeat earlier passages, and a hash of the rest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = remove_repeats(docs, digest=lambda t: hashlib.sha256(
        t.encode("utf-8", "surrogatepass")).hexdigest())
    return kept.select("doc_id", "kept.n_words", "kept.n_removed",
                       F.col("kept.text").alias("kept_sha256"))
