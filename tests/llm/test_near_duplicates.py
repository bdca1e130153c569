import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from conftest_llm import prose, texts_of
from graphweave.llm.golay import error_table
from graphweave.llm.near_duplicates import (code_keys, fingerprint, keep_one_per_group,
                                            link_fingerprints, near_duplicate_groups)
from graphweave.operators.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Component of each number by comparing all pairs."""
    label = dict.fromkeys(prints)
    for start in sorted(label):
        todo = [start] if label[start] is None else []
        while todo:
            x = todo.pop()
            if label[x] is None:
                label[x] = start
                todo += [y for y in label if label[y] is None and (x ^ y).bit_count() <= max_bits]
    return label


def test_fingerprints_match_a_plain_model(odd_docs):
    for text in texts_of(odd_docs).values():
        assert fingerprint(text or "") == plain_fingerprint(text)


def test_linked_fingerprints_always_share_a_key():
    rng, table = np.random.default_rng(3), error_table()
    for _ in range(300):
        a = int(rng.integers(0, 2**63))
        b = a
        for bit in rng.choice(64, 4, replace=False):
            b ^= 1 << int(bit)
        keys = [set(code_keys(np.array([x], np.uint64), table)[0].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_components_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    prints = [int(x) for x in rng.integers(0, 2**63, 60)]
    for base, n in ((prints[0], 250), (prints[1], 40), (prints[2], 3)):  # chains of small steps
        for _ in range(n):
            base ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
            prints.append(base)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "print long")
    links = link_fingerprints(df)
    got = {r["id"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    want, groups = components(prints, 4), {}
    for p, s in zip(prints, signed):
        groups.setdefault(want[p], set()).add(s)
    for members in groups.values():
        assert len({got.get(s, s) for s in members}) == 1
    assert len({got.get(s, s) for s in signed}) == len(groups)


def test_copies_are_grouped_and_one_stays(spark, odd_docs):
    text = prose(50, 600)
    extra = spark.createDataFrame(
        [(200, text), (201, text), (199, text + " end"), (202, prose(51, 600))],
        "doc_id long, text string")
    docs = odd_docs.unionByName(extra, allowMissingColumns=True)
    group = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    assert len(group) == docs.count()
    assert group[0] == group[1] == group[2] == 0  # null, empty and blank texts
    assert group[4] == group[5] == 4
    assert group[200] == group[201] == group[199] == 199
    assert group[202] == 202
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert near_duplicate_groups(docs.filter(F.lit(False))).count() == 0


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    a, b, c = prose(60, 400), prose(61, 400), prose(62, 400)
    rows = [(1, a), (1, a), (2, a), (1, b), (3, b), (None, c), (None, c), (None, prose(63, 400)),
            (4, prose(64, 400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, a), (1, b), (None, c), *rows[7:]], key=str)
