import math
from collections import Counter
from functools import cache

import pytest

from conftest_llm import texts_of
from graphweave.llm.token_counts import WORD_START, TokenCounter, corpus_scores, token_count

SCORES = {WORD_START: -3.0, WORD_START + "th": -2.0, "e": -1.5, "he": -2.2, "t": -2.0, "h": -2.1,
          "the": -2.5, WORD_START + "the": -4.1, "r": -2.0, "ere": -3.0, "b": -1.0, "bb": -2.5}


def by_recursion(word, scores):
    word, unknown = WORD_START + word, min(scores.values()) - 10

    @cache
    def best(end):
        if end == 0:
            return 0.0, 0
        size = len(word[end - 1].encode())
        options = [(best(end - 1)[0] + size * unknown, best(end - 1)[1] - size)]
        options += [(best(s)[0] + scores[word[s:end]], best(s)[1] - 1)
                    for s in range(end) if word[s:end] in scores]
        return max(options)
    return -best(len(word))[1]


def test_counts_match_a_word_by_word_search():
    words = ["the", "there", "then", "th", "t", "bbbb", "b", "été", "日本", "thethethe", "x"]
    counter = TokenCounter(SCORES)
    counter.learn(set(words))
    assert counter.known == {w: by_recursion(w, SCORES) for w in words}


def test_texts(spark, odd_docs):
    counts = {r["doc_id"]: r["n"] for r in odd_docs.select(
        "doc_id", token_count(SCORES).alias("n")).collect()}
    for key, text in texts_of(odd_docs).items():
        if len(text or "") < 3000:
            assert counts[key] == sum(by_recursion(w, SCORES) for w in (text or "").split())


def splits(word, scores):
    """Every way to cut a word into pieces of the vocabulary."""
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in scores:
            yield from ([word[:end], *rest] for rest in splits(word[end:], scores))


def test_probabilities_come_from_the_best_splits_of_all_words(spark):
    texts = ["the there\tthere", None, "", "  bbb the\n", "ether bb be", "the there"]
    docs = spark.createDataFrame([(t,) for t in texts], "body string").repartition(3)
    scores = SCORES
    for rounds in (1, 2):
        used = Counter()
        for word in " ".join(t or "" for t in texts).split():
            used.update(max(splits(WORD_START + word, scores),
                            key=lambda s: (sum(scores[p] for p in s), -len(s))))
        total = sum(used.values()) + len(SCORES)
        scores = {p: math.log((used[p] + 1) / total) for p in SCORES}
        assert corpus_scores(docs, SCORES, rounds, "body") == pytest.approx(scores)


def test_without_words_all_pieces_are_equally_likely(spark):
    empty = spark.createDataFrame([], "text string")
    assert corpus_scores(empty, SCORES) == pytest.approx(dict.fromkeys(SCORES, -math.log(len(SCORES))))
