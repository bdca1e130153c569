"""Token counts under a unigram model, with work shared between words.

The model splits a word into the pieces of greatest total log probability.  The
best score up to each character depends only on the characters before, so words
with a common prefix share it.  The distinct words of a batch form a trie; it
is walked depth first, which is the order of the sorted words, and the scores
of the current path stay on a stack.  Only the length of the best split is
stored per word.

The pieces come from a given vocabulary, their probabilities from the corpus: its
distinct words are split by the present scores, and the pieces counted in these splits
give the next ones.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import shuffle_partitions
from .common import read_table, save_table, text_or_empty, text_runs, tokenizer_folder

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
CACHED_WORDS = 1_000_000
ROUNDS = 2


def zipf_scores(model_path: str) -> dict[str, float]:
    """Log probability of every piece of a sentencepiece vocabulary, by its rank.

    The vocabulary lists its pieces from the most to the least useful; by
    Zipf's law the probability falls with the inverse of the rank.  This is where the
    estimate from a corpus starts.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ids, 1)}


class TokenCounter:
    """Counts the tokens of words; a character in no piece costs one token per UTF-8 byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # The longest piece for each ending of three characters; few starts remain to be tried.
        self.longest: dict[str, int] = {}
        for piece in scores:
            if len(piece) > 2:
                self.longest[piece[-3:]] = max(self.longest.get(piece[-3:], 0), len(piece))
        self.unknown = min(scores.values(), default=0.0) - 10
        self.known: dict[str, int] = {}

    def walk(self, words: Iterable[str]) -> Iterator[tuple[str, int, list[int]]]:
        """Every word with its tokens and where the last piece up to each character starts.

        The words are walked as a trie, depth first, so a shared prefix is scored once.
        The list of starts is reused for the next word.
        """
        path, best, last = "", [(0.0, 0)], [0]  # score and -tokens up to each character
        get = self.scores.get
        for word in sorted(WORD_START + w for w in words):
            shared = len(os.path.commonprefix((path, word)))
            del best[shared + 1:], last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                score, tokens = best[end - 1]
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                top, since = (score + size * self.unknown, tokens - size), end - 1
                longest = self.longest.get(word[max(0, end - 3):end], 2)
                for start in range(max(0, end - longest), end):
                    piece = get(word[start:end])
                    if piece is not None:
                        score, tokens = best[start]
                        if (score + piece, tokens - 1) > top:
                            top, since = (score + piece, tokens - 1), start
                best.append(top)
                last.append(since)
            path = word
            yield word, -best[-1][1], last

    def learn(self, words: set[str]) -> None:
        """Store the token count of every word."""
        for word, tokens, _ in self.walk(words):
            self.known[word[1:]] = tokens

    def pieces(self, words: dict[str, int]) -> Counter:
        """How often each piece is used in the best splits of ``words``, given with their counts."""
        used = Counter()
        for word, _, last in self.walk(words):
            n, end = words[word[1:]], len(word)
            while end:
                piece = word[last[end]:end]
                if piece in self.scores:
                    used[piece] += n
                end = last[end]
        return used

    def count(self, texts: list[str]) -> list[int]:
        return [n for run in text_runs(texts) for n in self._count_run(run)]

    def _count_run(self, texts: list[str]) -> list[int]:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        split = [t.split() for t in texts]
        self.learn({w for s in split for w in s}.difference(self.known))
        return [sum(map(self.known.__getitem__, s)) for s in split]


def token_count(scores: dict[str, float], text: str = "text") -> Column:
    """Tokens of each text under the unigram model ``scores``; 0 for a null or blank text."""
    counters = {}

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        counter = counters.setdefault("one", TokenCounter(scores))
        return pd.Series(counter.count(texts.tolist()), dtype="int64")

    return of(text_or_empty(text))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` for every distinct word of all texts, counted in each task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in text_runs(batch["text"].tolist(), 10_000_000):
                found = Counter(w for t in run for w in t.split())
                yield pd.DataFrame({"word": list(found), "n": list(found.values())}).astype(
                    {"word": object, "n": "int64"})

    return (docs.select(text_or_empty(text).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def corpus_scores(docs: DataFrame, start: dict[str, float], rounds: int = ROUNDS,
                  text: str = "text") -> dict[str, float]:
    """Log probability of every piece in ``start``, estimated from all words of ``docs``.

    Each round splits the distinct words by the scores so far and counts the pieces, one
    added to each so that none becomes impossible.  Only these counts, one row a piece of
    the vocabulary, reach the driver.  Null and empty texts add nothing; without any
    word, all pieces are equally likely.
    """
    # Sorted over all partitions, neighbouring words share the longest prefixes.
    words = save_table(word_counts(docs, text).repartitionByRange(
        shuffle_partitions(docs.sparkSession), "word").sortWithinPartitions("word"))
    scores = start
    for _ in range(rounds):
        counter = TokenCounter(scores)

        def use(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                used = counter.pieces(dict(zip(batch["word"], batch["n"])))
                yield pd.DataFrame({"piece": list(used), "n": list(used.values())}).astype(
                    {"piece": object, "n": "int64"})

        found = words.mapInPandas(use, "piece string, n long").groupBy("piece").agg(F.sum("n"))
        used = {piece: int(n) for piece, n in found.collect()}
        total = math.log(sum(used.values()) + len(start))
        scores = {piece: math.log(used.get(piece, 0) + 1) - total for piece in start}
    return scores


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How many tokens every document has under a unigram model fitted to all documents."""
    docs = read_table(spark, base, "documents")
    scores = corpus_scores(docs, zipf_scores(os.path.join(tokenizer_folder(tokenizers), VOCABULARY_FILE)))
    return docs.select("doc_id", token_count(scores).alias("n_tokens"))
