"""Near-duplicate documents: SimHash fingerprints, linked through Golay-code keys.

A fingerprint has 64 bits, cut into three segments.  If two fingerprints differ
in at most four bits, two of the segments together differ in at most two: one
bit in each, or two in one and none in the other.  Nearest codewords of the
Golay code turn both cases into equal keys (see ``golay``), so every linked
pair meets under at least one key, and comparing the fingerprints that share a
key finds all links and no others.

Copies with equal fingerprints are merged first.  Under a key, only enough links
to hold its linked fingerprints together are passed on, never all pairs, so a
group of any size costs as many rows as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..operators.components import connected_components
from .common import inside, read_table, save_table, sealed, text_or_empty
from .golay import error_table, nearest, with_parity

SHINGLE = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros((8, 8), np.int64)  # byte of the number, bit of the byte
    rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    rows[:len(hashes)] = hashes
    rows = rows.reshape(-1, 255)  # one byte holds the count of 255 bits
    for bit in range(8):
        sums = (rows >> np.uint64(bit) & LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of a text's lower-cased (A-Z) word shingles; 0 for a text without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last)],
                                  np.uint64))


def fingerprints(text, shingle: int = SHINGLE):
    """A column with the fingerprint of each text, as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64)
                         .view(np.int64))

    return of(text)


def code_keys(prints: np.ndarray,
              table: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All keys of each fingerprint: the keys, and the fingerprint each belongs to."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.uint32)
             for at, n in SEGMENTS]
    one_off = [nearest(p, table) for p in parts]
    two_off = [nearest(with_parity(p), table) for p in parts]
    keys, owners = [], []

    def add(kind: int, i: int, j: int, first, second) -> None:
        (a, use_a), (b, use_b) = first, second
        tag = np.uint64(kind << 4 | i << 2 | j) << np.uint64(40)
        all_keys = tag | a[:, :, None] << np.uint64(12) | b[:, None, :]
        used = use_a[:, :, None] & use_b[:, None, :]
        keys.append(all_keys[used])
        owners.append(np.nonzero(used)[0])

    for i, j in ((0, 1), (0, 2), (1, 2)):
        add(0, i, j, one_off[i], one_off[j])
        for exact, other in ((i, j), (j, i)):
            whole = parts[exact].astype(np.uint64)[:, None]
            add(1, exact, other, (whole, np.ones_like(whole, bool)), two_off[other])
    return np.concatenate(keys), prints[np.concatenate(owners)]


def spanning_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one key just as all links among them would."""
    links, rest = [], members
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                links += [(at, x) for x in found]
                frontier += list(found)
                rest = rest[~near]
    return links


def links_by_key(keys: np.ndarray, prints: np.ndarray, max_bits: int,
                 small: int = 12) -> np.ndarray:
    """Links within each run of equal ``keys``, as rows of two fingerprints."""
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    size = np.diff(np.r_[first, len(keys)])
    out = [np.empty((0, 2), np.uint64)]
    for step in range(1, small):
        # Positions in small runs that have a partner ``step`` rows further on.
        runs = (size > step) & (size <= small)
        n = size[runs] - step
        at = np.repeat(first[runs] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        a, b = prints[at], prints[at + step]
        near = np.bitwise_count(a ^ b) <= max_bits
        out.append(np.stack([a[near], b[near]], axis=1))
    for f, n in zip(first[size > small], size[size > small]):
        found = spanning_links(prints[f:f + n], max_bits)
        if found:
            out.append(np.array(found, np.uint64))
    return np.unique(np.concatenate(out), axis=0)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct numbers in ``print``.  Two of them end up connected,
    directly or through others, exactly if a chain of such steps joins them.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find links of up to {MAX_BITS} bits")

    table = error_table()

    def to_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, owners = code_keys(batch["print"].to_numpy().view(np.uint64), table)
            yield pd.DataFrame({"key": keys.view(np.int64), "print": owners.view(np.int64)})

    def to_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [np.empty((0, 2), np.int64)]
        for batch in batches:
            rows = batch[["key", "print"]].to_numpy()
            if not len(rows):
                continue
            whole = np.searchsorted(rows[:, 0], rows[-1, 0])  # the last key may go on
            if whole:
                yield found(np.concatenate([*held, rows[:whole]]))
                held = []
            held.append(rows[whole:])
        yield found(np.concatenate(held))

    def found(rows: np.ndarray) -> pd.DataFrame:
        if len(rows) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        links = links_by_key(rows[:, 0], rows[:, 1].copy().view(np.uint64), max_bits)
        return pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    keyed = prints.select("print").mapInPandas(to_keys, "key long, print long")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInPandas(to_links, "a long, b long"))


def row_key(doc_id: str, text: str) -> Column:
    """One number for a row's id and text."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among all documents that can be reached
    over links of at most ``max_bits`` differing fingerprint bits.  Texts that
    are null, empty or blank have fingerprint 0 and are linked like any other.
    """
    return grouped_rows(docs, doc_id, text, shingle, max_bits).select(
        "doc_id", "print", "component_id")


def grouped_rows(docs: DataFrame, doc_id: str, text: str, shingle: int,
                 max_bits: int) -> DataFrame:
    """The groups with each row's ``key`` and with ``group``, which null ids do not blur."""
    marked = save_table(docs.select(F.col(doc_id).alias("doc_id"), row_key(doc_id, text).alias("key"),
                                    fingerprints(text_or_empty(text), shingle).alias("print")))
    distinct = save_table(marked.groupBy("print").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")))
    groups = connected_components(link_fingerprints(distinct, max_bits), "a", "b")
    # Fingerprints without a link are a group of their own.
    grouped = distinct.join(groups, distinct["print"] == groups["id"], "left").select(
        "print", "first", F.col("component"), "n")
    smallest = (grouped.filter(F.col("component").isNotNull()).groupBy("component")
                .agg(F.min("first").alias("component_id")))
    known = save_table(
        grouped.join(smallest, "component", "left")
        .filter(F.col("component").isNotNull() | (F.col("n") > 1))
        .select("print", "component", F.coalesce("component_id", "first").alias("component_id")))
    return (marked.join(known, "print", "left")
            .select("doc_id", "key", "print", F.coalesce("component", "print").alias("group"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id, null ids last."""
    docs, doc_id, text = sealed(docs), inside(doc_id), inside(text)
    rows = grouped_rows(docs, doc_id, text, shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    stay = save_table(rows.groupBy("group").agg(F.min(order).alias("first"))
                      .select(F.col("first.key").alias("_key")))
    repeated = save_table(rows.groupBy("key").count().filter(F.col("count") > 1)
                          .join(stay, F.col("key") == F.col("_key"), "left_semi").select("key"))
    key = row_key(doc_id, text)
    if repeated.isEmpty():
        return docs.join(stay, key == F.col("_key"), "left_semi").select("document.*")
    # Rows equal in id and text share a key; one of them stays.
    once = stay.join(repeated, F.col("_key") == F.col("key"), "left_anti")
    one_of_many = (docs.withColumn("_row_key", key)
                   .join(repeated, F.col("_row_key") == F.col("key"), "left_semi")
                   .dropDuplicates(["_row_key"]).drop("_row_key"))
    return docs.join(once, key == F.col("_key"), "left_semi").unionByName(
        one_of_many).select("document.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, base, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         "component_id")
