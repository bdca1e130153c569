import re
import time

from pyspark.sql import functions as F

from conftest_llm import prose, texts_of
from graphweave.llm.decontamination import find_contamination, remove_contaminated


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, width=10):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        w = words_of(body)
        size = min(width, len(w))
        for j in range(len(w) - size + 1 if w else 0):
            for i in range(len(words) - size + 1):
                if words[i:i + size] == w[j:j + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_brute_force(spark, odd_docs):
    passages = [(10, prose(1, 25).upper()), (9, prose(2, 260)), (9, prose(2, 260)), (7, "É A b"),
                (2, None), (3, "!!"), (4, prose(77, 40)), (5, "w"), (6, "w " * 14),
                (11, prose(3, 12) + " " + prose(5, 9))]
    planted = spark.createDataFrame(
        [(100, "start " + prose(77, 40)[30:200] + " end"), (101, "É a É, a! b?"),
         (102, prose(3, 12).replace(" ", " - ") + "."), (103, "w")], "doc_id long, text string")
    docs = odd_docs.unionByName(planted, allowMissingColumns=True)
    bench = spark.createDataFrame(passages, "item_id long, text string")
    rows = find_contamination(docs, bench).collect()
    texts = texts_of(docs)
    assert len(rows) == len(texts)
    for r in rows:
        o = r["overlap"]
        assert (o["n_words"], o["n_hit"], o["items"]) == brute_force(
            texts[r["doc_id"]], passages), r["doc_id"]


def test_removal_keeps_clean_rows_and_columns(spark, odd_docs):
    bench = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    kept = remove_contaminated(odd_docs, bench)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in odd_docs.collect()} - {r["doc_id"] for r in kept.collect()} == {4, 5}
    assert remove_contaminated(odd_docs, bench.limit(0)).count() == odd_docs.count()
    assert remove_contaminated(odd_docs.filter(F.lit(False)), bench).count() == 0


def test_passages_with_small_changes_are_near_matches(spark):
    passage, other = prose(21, 45).split(), prose(22, 45).split()

    def every(n, change):
        return " ".join(x for i, w in enumerate(passage) for x in (change(w) if i % n == n // 2 else [w]))

    texts = [every(8, lambda w: [w, "extra"]), every(8, lambda w: []), every(8, lambda w: ["other"]),
             every(5, lambda w: ["Other"]).upper(), " ".join(passage), every(2, lambda w: ["other"]),
             " ".join(sorted(passage)), " ".join(passage[:6] + other[:6]), None]
    docs = spark.createDataFrame(
        [(i, t and f"{prose(i, 30)} {t} {prose(i + 50, 30)}") for i, t in enumerate(texts)],
        "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(passage)), (2, "w")], "item_id long, text string")
    found = {r["doc_id"]: r["overlap"] for r in find_contamination(docs, bench).collect()}
    assert [i for i in found if found[i]["items"]] == [4]
    assert sorted(i for i in found if found[i]["near_items"] == ["1"]) == [0, 1, 2, 3]
    assert all(not found[i]["near_items"] for i in range(4, 9))
    kept = remove_contaminated(docs, bench).collect()
    assert sorted(r["doc_id"] for r in kept) == [5, 6, 7, 8]


def test_repetitive_texts_take_time_in_proportion_to_their_length(spark):
    texts = ["same " * 100_000, "a b " * 50_000, "same " * 9 + "x " + "same " * 9, prose(1, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, "same " * 60), (2, "a b " * 200), (3, "the"), (4, "a")],
                                  "item_id long, text string")
    started = time.monotonic()
    found = {r["doc_id"]: r["overlap"] for r in find_contamination(docs, bench).collect()}
    assert time.monotonic() - started < 90
    assert [found[i]["n_hit"] for i in range(4)] == [100_000, 100_000, 0, 0]
    assert [found[i]["items"] for i in range(4)] == [["1"], ["2", "4"], [], []]
    assert found[2]["near_items"] == ["1"]
