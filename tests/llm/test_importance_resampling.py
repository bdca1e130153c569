import hashlib
import math
import re
import zlib
from collections import Counter

from graphweave.llm import importance_resampling as resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def ranks_by_hand(docs, target, percent, least_words, buckets=10_000):
    """The whole draw in plain Python: {doc_id: (n_features, weight, score, rank)}."""
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t)[1])

    s, t = counts(d for _, d in docs), counts(target)
    in_s, in_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    out, eligible = {}, []
    for doc_id, text in docs:
        n_words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * in_s / ((s[b] + 1) * in_t)))
                 for b in (zlib.crc32(f.encode()) % buckets for f in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n_words >= least_words:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:percent * len(eligible) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def as_dict(ranked):
    return {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"])
            for r in ranked.select("document.doc_id", "n_features", "weight", "score", "rank")
            .collect()}


def test_draw_equals_plain_python_on_odd_texts(spark, odd_docs, monkeypatch):
    target = spark.createDataFrame([("the and stone river",), (None,), ("Light É walks",)],
                                   "text string")
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    expected = ranks_by_hand(docs, [r["text"] for r in target.collect()], 50, 3)
    assert as_dict(resampling.rank_documents(
        odd_docs, target, share_percent=50, least_words=3)) == expected


def test_pieces_of_a_long_text_give_the_same_runs(monkeypatch):
    text = " ".join(f"w{i % 97} é{i}" for i in range(500)).encode()
    whole = [list(resampling.run_hashes(text, n)) for n in (1, 2, 3)]
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    for n, pieces in zip((1, 2, 3), whole):
        cut = list(resampling.run_hashes(text, n))
        assert len(cut) > 10
        assert sum(c[0] for c in cut) == pieces[0][0] == 1000
        assert sorted(h for c in cut for h in c[1]) == sorted(pieces[0][1])


def test_documents_equal_plain_python(spark, small):
    docs = [(r["doc_id"], r["text"]) for r in
            spark.read.parquet(f"{small}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    got = {r[0]: tuple(r)[1:] for r in resampling.document_resampling(spark, small).collect()}
    assert got == ranks_by_hand(docs, target, 25, 20)


def test_drawn_rows_keep_their_columns_and_lean_to_the_target(spark):
    rows = [(i, ("stone river " if i % 4 == 0 else "tin roof ") * 15, i, "a", 0.5)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int, document string, "
                                       "weight double")
    target = spark.createDataFrame([("stone river stone river",)] * 50, "text string")
    drawn = resampling.resample(docs, target)
    assert drawn.schema == docs.schema
    kept = drawn.collect()
    assert len(kept) == 100
    assert sum(r["text"].startswith("stone") for r in kept) >= 90


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 2, schema)
    ranked = resampling.rank_documents(docs, docs.limit(0), share_percent=100).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 9))
    assert len({r["score"] for r in ranked if r["document"]["doc_id"] == 1}) == 1
    assert resampling.rank_documents(docs.limit(0), docs).count() == 0
