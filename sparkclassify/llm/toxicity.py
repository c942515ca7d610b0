"""Toxicity scores from positive-unlabelled learning.

Confirmed toxic documents and documents nobody has judged train a linear classifier
over hashed words and word beginnings. Treating the unjudged documents as clean would punish the toxic
ones among them, so the loss on them is corrected by the class prior: with ``p`` the
share of toxic documents,

    risk = loss(toxic as 1) + max(0, loss(unlabelled as 0) - p * loss(toxic as 0)) / (1 - p)

The second term estimates the loss on clean documents and cannot be negative. Both
classes weigh the same, or a rare class would be given up at the start. When a
step drives it below zero, the next one goes the other way on that term alone. The
loss is the sigmoid of the logit towards the wrong side, which stays bounded for
confident scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.llm.words import word_list

BUCKETS = 1 << 18
CACHED_WORDS = 1 << 18
STEM_BYTES = (5, 7, 9)


class _WordBuckets(dict):
    """Buckets of a word and of its beginnings, which inflected forms share; kept up to a bound."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        forms = [word, *(b"^" + word[:n] for n in STEM_BYTES if len(word) > n)]
        value = self[word] = tuple(zlib.crc32(form) & (BUCKETS - 1) for form in forms)
        return value


def text_buckets(text: str | None, known: _WordBuckets) -> np.ndarray:
    """The distinct buckets of a whole text."""
    found = set(chain.from_iterable(map(known.__getitem__, set(word_list(text)))))
    return np.fromiter(found, dtype=np.int32, count=len(found))


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def word_buckets(texts: pd.Series) -> pd.Series:
    """The distinct buckets of each text."""
    known = _WordBuckets()
    return texts.map(lambda text: text_buckets(text, known))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by bucket; a text's logit is the bias plus the weight of each distinct bucket."""

    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability-like score in 0..1 of the whole text; NULL and empty texts get
        the score of a text without words."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _WordBuckets()
            for texts in batches:
                logits = np.array([bias + float(weights[text_buckets(t, known)].sum())
                                   for t in texts], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -40, 40))))

        return toxicity(text)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
        steps: int = 200, rate: float = 0.5, sparsity: float = 0.04,
        min_documents: int = 4) -> ToxicityModel:
    """Minimise the non-negative risk twice by adaptive gradient steps: once with soft
    thresholding to find the telling words, then without it on those words alone.

    ``toxic`` and ``unlabelled`` hold the distinct word buckets per document. Buckets
    seen in fewer than ``min_documents`` toxic documents keep weight zero, and the
    threshold ``sparsity``, divided by the root of their number, drops words that carry little, so that long clean texts do
    not add up to a toxic score. Without toxic examples every score is near zero.
    """
    weights = np.zeros(BUCKETS, dtype=np.float32)
    if not toxic:
        return ToxicityModel(weights, -10.0)
    prior = min(max(prior, 1e-4), 0.9)
    seen = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    kept = np.flatnonzero(seen >= min(min_documents, len(toxic)))
    slot = np.full(BUCKETS, -1, dtype=np.int32)
    slot[kept] = np.arange(len(kept))

    def matrix(documents):
        """Row and column numbers of the entries, document by document, so that buckets
        without a slot take no room."""
        columns = [found[found >= 0] for found in (slot[d] for d in documents)]
        rows = np.repeat(np.arange(len(documents)), [len(c) for c in columns])
        return rows, np.concatenate(columns).astype(np.int64), len(documents)

    def logits(data, w):
        rows, columns, n = data
        return w[-1] + np.bincount(rows, weights=w[columns], minlength=n)

    def gradient(data, slope):
        rows, columns, n = data
        return np.append(np.bincount(columns, weights=slope[rows], minlength=len(kept)) / n, slope.mean())

    def sigmoid(x):
        return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

    positive, other = matrix(toxic), matrix(unlabelled or [np.zeros(0, np.int32)])

    def minimise(allowed, penalty):
        """Weights of the allowed slots; the last slot is the bias, which has no penalty."""
        w, mean, square = np.zeros((3, len(kept) + 1))
        for step in range(1, steps + 1):
            on_toxic, on_other = sigmoid(logits(positive, w)), sigmoid(logits(other, w))
            toward_one = gradient(positive, on_toxic * (1 - on_toxic))
            clean = (gradient(other, on_other * (1 - on_other)) - prior * toward_one) / (1 - prior)
            below_zero = on_other.mean() < prior * on_toxic.mean()
            slope = np.where(allowed, -clean if below_zero else clean - toward_one, 0)
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope ** 2
            pace = rate / step ** 0.5 / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            w = w - pace * mean / (1 - 0.9 ** step)
            w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - pace[:-1] * penalty, 0)
        return w

    telling = minimise(np.full(len(kept) + 1, True), sparsity / len(toxic) ** 0.5) != 0
    telling[-1] = True
    w = minimise(telling, 0.0)
    weights[kept], bias = w[:-1], float(w[-1])
    return ToxicityModel(weights, bias)


def learn(documents: DataFrame, labels: DataFrame, sample: int = 6000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", prior: float | None = None) -> ToxicityModel:
    """Fit the model on at most ``sample`` toxic and ``2 * sample`` unlabelled documents.

    Both samples are drawn in the order of a hash of the id, the unlabelled one from all
    documents whether judged or not. The class prior defaults to the toxic share among
    judged documents. Only the samples' word buckets reach the driver.
    """
    key = F.col(id_col)
    judged = labels.where(F.col(label_col).isNotNull() & key.isNotNull())
    totals = judged.agg(F.count("*").alias("n"), F.sum((F.col(label_col) == 1).cast("long")).alias("toxic")).first()
    if prior is None:
        prior = (totals["toxic"] or 0) / totals["n"] if totals["n"] else 0.0
    positive_ids = (judged.where(F.col(label_col) == 1).select(id_col).distinct()
                    .orderBy(F.xxhash64(key), key).limit(sample))
    unlabelled_ids = (documents.select(id_col).where(key.isNotNull())
                      .orderBy(F.xxhash64(key, F.lit("unlabelled")), key).limit(2 * sample))
    chosen = (positive_ids.select(id_col, F.lit(True).alias("is_toxic"))
              .unionByName(unlabelled_ids.select(id_col, F.lit(False).alias("is_toxic"))))
    rows = (documents.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col)
            .select("is_toxic", word_buckets("text").alias("buckets")).toArrow())
    is_toxic = rows["is_toxic"].to_numpy()
    buckets = [np.asarray(b) for b in rows["buckets"].to_numpy()]
    return fit([b for b, t in zip(buckets, is_toxic) if t],
               [b for b, t in zip(buckets, is_toxic) if not t], prior)
