import re
from collections import Counter

from graphweave.llm.quality_rules import judge_quality
from conftest_llm import texts_of


def signals(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) for k in range(5)
                if grams[tuple(words[i:i + 5])] > 1}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_signals_match_a_plain_model(odd_docs):
    rows = judge_quality(odd_docs).collect()
    texts = texts_of(odd_docs)
    assert len(rows) == len(texts)
    for r in rows:
        want = signals(texts[r["doc_id"]])
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"],
               r["n_repeat_words"])
        assert got == want, r["doc_id"]
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["kept"] and r["base_failed"])


def test_rules_drop_junk_and_keep_prose(spark):
    clean = "the old bridge of the town was built by hand and it still stands near a mill " \
            "where the river turns to the south and runs under trees that were planted for shade"
    junk = " ".join(w + "###" for w in clean.split())
    loud = " ".join(w.upper() + "!!" for w in clean.split())
    docs = spark.createDataFrame([(1, clean), (2, junk), (3, loud)], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(docs).collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_empty_table(odd_docs):
    assert judge_quality(odd_docs.limit(0)).count() == 0


def test_stop_words_count_only_where_the_language_has_a_list(spark):
    polish = "rzeka płynie wolno pod starym mostem gdzie deszcz pada cicho "
    texts = [(1, polish + "a".join(map(str, range(9))) + " " + " ".join(f"słowo{i}" for i in range(40)), lang)
             for lang in ("pl", None, "en")]
    texts.append((1, " ".join(f"THE word{i}" for i in range(40)), "en"))
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert [r["kept"] for r in judge_quality(docs).collect()] == [True, True, False, True]
    assert judge_quality(docs.drop("lang")).filter("kept").count() == 1
