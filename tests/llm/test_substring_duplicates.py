import re

from pyspark.sql import functions as F

from conftest_llm import prose, texts_of
from graphweave.llm.substring_duplicates import remove_repeats


def by_hand(texts, width=20):
    seen, out = set(), {}
    for key in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[key] or "")
        covered = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i:i + width])
            if window in seen:
                covered.update(range(i, i + width))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in covered]
        out[key] = (len(words), len(covered), " ".join(kept))
    return out


def check(docs):
    want = by_hand(texts_of(docs))
    rows = remove_repeats(docs).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert tuple(r["kept"]) == want[r["doc_id"]], r["doc_id"]


def test_matches_brute_force(spark, odd_docs):
    passage, other = prose(90, 53), prose(91, 20)
    texts = [f"{prose(i, i * 3)} {passage if i % 2 else other} {prose(i + 500, 30)}"
             for i in range(40)]
    texts += [prose(92, 19), prose(92, 19), prose(93, 25) + "\n" + prose(93, 25),
              passage[9:], " ".join(passage.split()[7:30]), "a " * 45]
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(300 - i, t) for i, t in enumerate(texts)], "doc_id long, text string"),
        allowMissingColumns=True)
    check(docs.repartition(3, "doc_id"))


def test_repeated_rows_keep_their_text(spark):
    docs = spark.createDataFrame([(1, prose(1, 50)), (1, prose(1, 50)), (None, prose(2, 30))],
                                 "doc_id long, text string").repartition(2)
    assert {r["kept"]["n_removed"] for r in remove_repeats(docs).collect()} == {0}
    assert remove_repeats(docs.filter(F.lit(False))).count() == 0


def test_rows_that_share_an_id_all_lose_a_repeated_passage(spark):
    passage = prose(95, 30)
    first = spark.createDataFrame([(1, passage)], "doc_id long, text string").coalesce(1)
    later = spark.createDataFrame([(5, f"{prose(i, 25)} {passage}") for i in (96, 97, 97)],
                                  "doc_id long, text string").coalesce(1)
    rows = remove_repeats(first.unionByName(later)).collect()
    assert sorted((r["doc_id"], r["kept"]["n_removed"]) for r in rows) == [(1, 0)] + [(5, 30)] * 3
