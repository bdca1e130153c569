"""Quality classifier: a linear model over n-gram indicators scaled by class ratios.

A text is described by which n-grams it has: its words, and runs of one to
three word shapes (case, digits and punctuation, with letters left out).  Each
indicator is scaled by the log ratio of its frequency in good and bad texts,
and a linear support vector machine is fitted on the scaled indicators by dual
coordinate descent.  A logistic curve, fitted on rows the machine has not
seen, turns its margin into a score from 0 to 1.

The model is fitted on a bounded sample of labelled rows; scoring runs where
the texts are read, with a weight table of fixed size.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import read_table, save_table, text_or_empty

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 20_000
MIN_TEXTS = 4  # an n-gram must occur in so many training texts
FOLDS = 3
RARE_CLASS_SHARE = 0.1  # of the training rows, kept for a class with few labels
CACHED_WORDS = 500_000
KEEP_SCORE = 0.7


def word_shape(word: str) -> str:
    """``word`` with its letters as A or a, its digits as 0, and runs cut to one sign."""
    if word.isalpha():
        if word.islower():
            return "a"
        if word[1:].islower():
            return "Aa"
    signs = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else
                   "Aa" if m[0].istitle() else "a", re.sub(r"\d+", "0", word))
    return re.sub(r"(.)\1+", r"\1", signs)


class WordCodes(dict):
    """Code of each word: the hash of its shape in the low half, of the word in the high half."""

    def __missing__(self, word: str) -> int:
        code = zlib.crc32(word.encode("utf-8", "surrogatepass")) << 32 | zlib.crc32(
            word_shape(word).encode("utf-8", "surrogatepass"))
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = code
        return code


def ngrams(text: str, codes: WordCodes) -> np.ndarray:
    """The distinct hashed n-grams of a text."""
    words = np.fromiter(map(codes.__getitem__, text.split()), np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    shape = (words & np.uint64(0xFFFFFFFF)) * mix
    repeat = np.r_[False, words[1:] == words[:-1]][:len(words)].astype(np.uint64)
    shape = shape + repeat * np.uint64(0xD6E8FEB86659FD93)  # the same word again
    two = (shape[:-1] ^ (shape[1:] >> np.uint64(7))) * mix
    three = (two[:-1] ^ (shape[2:] >> np.uint64(11))) * mix
    grams = np.concatenate([(words >> np.uint64(32)) * mix, shape * mix, two, three])
    return np.unique(grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str, codes: WordCodes) -> float:
        margin = margin_of(self.weights, ngrams(text, codes))
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -50, 50))))


def margin_of(weights: np.ndarray, grams: np.ndarray) -> float:
    return float(weights[grams].sum() / np.sqrt(max(len(grams), 1)))


def class_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each n-gram's share among the good and the bad texts; 0 for rare ones."""
    size = 1 << FEATURE_BITS
    counts = np.zeros((2, size))
    for row, is_good in zip(rows, good):
        counts[int(not is_good)][row] += 1
    share = [(c + 1.0) / (n + 2.0) for c, n in zip(counts, (good.sum(), (~good).sum()))]
    return np.where(counts[0] + counts[1] >= MIN_TEXTS, np.log(share[0] / share[1]), 0.0)


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of the scaled indicators, by coordinate descent on the dual problem."""
    weights = np.zeros(len(scale))
    duals = np.zeros(len(rows))

    def values(i: int) -> np.ndarray:
        return scale[rows[i]] / np.sqrt(max(len(rows[i]), 1))

    norms = np.array([values(i) @ values(i) for i in range(len(rows))])
    sign = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in total.
    most = cost * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(np.flatnonzero(norms)):
            row = values(i)
            slack = sign[i] * (weights[rows[i]] @ row) - 1
            new = min(max(duals[i] - slack / norms[i], 0.0), most[i])
            if new != duals[i]:
                weights[rows[i]] += (new - duals[i]) * sign[i] * row
                duals[i] = new
    return weights * scale


def fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    beta = np.array([1.0, 0.0])
    # Labels drawn in a little keep the curve finite where the classes are apart.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -50, 50)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, x.T @ (target - p) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


def fit_model(rows: list[np.ndarray], labels: list[int],
              sizes: dict[int, int] | None = None) -> QualityModel:
    """Fit on the n-grams of labelled texts.

    The curve is fitted on the margins that each part of the texts gets from a model of
    the others.  ``sizes`` has the number of all labels by class where ``rows`` are a
    sample with other shares; the scores then refer to all labels.  With texts of one
    class only, every score is the share of good ones.
    """
    good = np.array(labels, dtype=bool)
    fewest = min(good.sum(), (~good).sum())
    if not fewest:
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), 0.0,
                            float(np.log(share / (1 - share))))
    fold = np.zeros(len(rows), int)
    for of_class in (good, ~good):
        fold[of_class] = np.arange(of_class.sum()) % FOLDS

    def fit(seen: np.ndarray) -> np.ndarray:
        known = [r for r, s in zip(rows, seen) if s]
        return fit_hinge(known, good[seen], class_ratios(known, good[seen]))

    def margins(weights: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.array([margin_of(weights, r) for r, o in zip(rows, of) if o])

    weights = fit(np.ones(len(rows), bool))
    crossed = np.zeros(len(rows))
    for k in range(FOLDS):
        unseen = fold == k
        if unseen.any():
            # The only text of a class cannot be left out.
            both = len(set(good[~unseen])) == 2
            crossed[unseen] = margins(fit(~unseen) if both else weights, unseen)
    slope, offset = fit_curve(crossed, good)
    if sizes:
        offset += float(np.log(sizes[1] / sizes[0]) - np.log(good.sum() / (~good).sum()))
    return QualityModel(weights.astype(np.float32), slope, offset)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                        text: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on at most about ``max_rows`` labelled documents outside the held-out quarter.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are left
    out).  If there are more labels, a random part of the ids is used, with a
    larger part of a rare class; scores still refer to the mix of all labels.
    """
    usable = labels.filter(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    labelled = save_table(usable.groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    sizes = dict(labelled.groupBy("label").count().collect())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1_000_000))
    chosen = F.lit(False)
    for label, size in sizes.items():
        share = max(max_rows / sum(sizes.values()), RARE_CLASS_SHARE * max_rows / size)
        chosen = chosen | ((F.col("label") == label) & (draw < int(share * 1_000_000)))
    sample = save_table(labelled.filter(chosen))
    rows = (docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
            .join(sample, "doc_id").select("doc_id", packed_ngrams("text").alias("grams"), "label")
            .toPandas().sort_values(["doc_id", "grams"]))
    return fit_model([np.frombuffer(g, np.int32) for g in rows["grams"]], rows["label"].tolist(),
                     sizes)


def packed_ngrams(text: str) -> Column:
    """The n-grams of each text as packed 32-bit numbers, found where the text is read."""
    codes = {}

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        known = codes.setdefault("words", WordCodes())
        return pd.Series([ngrams(t, known).tobytes() for t in texts], dtype=object)

    return of(F.col(text))


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """The score of each text, from 0 to 1; higher means that a good label is likelier."""
    codes = {}

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        known = codes.setdefault("words", WordCodes())
        return pd.Series([model.score(t, known) for t in texts], dtype="float64")

    return of(text_or_empty(text))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE,
                        doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``."""
    model = train_quality_model(docs, labels, doc_id, text)
    return docs.filter(quality_score(model, text) >= least)


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, base, "documents")
    model = train_quality_model(docs, read_table(spark, base, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
