"""A quality classifier: logistic regression over hashed word n-grams.

Trained with follow-the-regularised-leader updates on a bounded sample of labelled texts,
one learner per slice of the sample, whose weights are averaged.  A text's score is a sparse
dot product of its n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shape(word: str) -> str:
    """How a word is written: runs of capitals, small letters, digits and each other sign."""
    out = []
    for c in word:
        kind = "X" if c.isupper() else "x" if c.isalpha() else "0" if c.isdigit() else c
        if not out or out[-1] != kind:
            out.append(kind)
    return "".join(out[:8])


class NgramHasher(dict):
    """Word -> (hash of the lower-cased word, hash of its shape), remembered up to a bound."""

    def __init__(self, most_words: int = 500_000):
        super().__init__()
        self.most_words = most_words

    def __missing__(self, word: str) -> tuple[int, int]:
        self[word] = found = (crc32(word.lower().encode()), crc32(_shape(word).encode()) | 1 << 32)
        return found

    def ngrams(self, text: str | None) -> np.ndarray:
        """Hashed single words, word pairs, shapes and shape pairs; a repeated word has a shape of its own."""
        words = (text or "").split()
        if not words:
            return np.zeros(0, np.int64)
        if len(self) > self.most_words:
            self.clear()
        both = np.array([self[w] for w in words], np.uint64)
        both[1:, 1][both[1:, 0] == both[:-1, 0]] = 7
        pairs = (both[:-1] * np.uint64(3) + both[1:]) ^ np.uint64(1 << 40)
        return (np.concatenate([both.ravel(), pairs.ravel()]) * _MIX >> np.uint64(64 - BITS)).astype(np.int64)


def dot(weights: np.ndarray, ngrams: np.ndarray) -> float:
    """The weights' sum over the n-grams by their frequency; the last weight is the intercept."""
    return float(weights[-1]) + (float(weights[ngrams].mean()) * SCALE if len(ngrams) else 0.0)


#: Frequencies are small; this brings them to the size of the intercept's feature.
SCALE = 8.0


def ftrl(examples: list[tuple[np.ndarray, int]], passes: int, alpha: float = 0.5, beta: float = 1.0,
         l1: float = 0.001, l2: float = 0.001) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader (proximal) weights after some passes over the examples."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray) -> np.ndarray:
        strong = np.abs(z[at]) > l1
        return np.where(strong, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    sparse = []
    for ngrams, label in examples:
        at, counts = np.unique(ngrams, return_counts=True)
        sparse.append((np.append(at, size - 1), np.append(counts * SCALE / max(1, len(ngrams)), 1.0), label))
    for _ in range(passes):
        for at, x, label in sparse:
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(np.arange(size))


def trained(docs: DataFrame, labels: DataFrame, most_examples: int = 24_000, learners: int = 8,
            passes: int = 4) -> np.ndarray:
    """Weights learned from ``labels`` (doc_id, label 0/1) and the texts of ``docs``.

    About ``most_examples`` labelled documents are drawn by a hash of their id, so the cost
    does not grow with the corpus.  Null labels are left out; without labels all weights are 0.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int")).where("label in (0, 1)")
    share = most_examples / max(1, labels.count())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1 << 30)) < int(min(1.0, share) * (1 << 30))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where(drawn)
    sample = texts.join(labels.where(drawn), "doc_id").withColumn("learner", F.pmod(F.hash("doc_id"), F.lit(learners)))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        hasher = NgramHasher()
        order = rows.assign(turn=[crc32(str(i).encode()) for i in rows.doc_id]).sort_values(["turn", "doc_id"])
        found = ftrl([(hasher.ngrams(t), y) for t, y in zip(order.text, order.label, strict=True)], passes)
        return pd.DataFrame({"weights": [found.astype("<f4").tobytes()]})

    learned = sample.groupBy("learner").applyInPandas(learn, "weights binary").collect()  # one row per learner
    if not learned:
        return np.zeros((1 << BITS) + 1, np.float32)
    return np.mean([np.frombuffer(r.weights, "<f4") for r in learned], axis=0)


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; null and empty texts get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # always 2**BITS + 1 numbers

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = NgramHasher()
        for batch in batches:
            sums = np.array([dot(shared.value, hasher.ngrams(t.as_py())) for t in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id bigint, score double")


def held_out() -> Column:
    """The quarter of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def good_documents(docs: DataFrame, weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, least = NgramHasher(), np.log(threshold / (1 - threshold))
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text"))
            good = [dot(shared.value, hasher.ngrams(t.as_py())) >= least for t in texts]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
