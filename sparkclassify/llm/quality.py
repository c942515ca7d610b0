"""Text quality from hashed word n-grams and follow-the-regularised-leader updates.

Words are reduced to what tells prose from junk: a word repeated at once becomes a
repeat mark, a word in capitals or with symbols glued on becomes its shape, any other
word stays itself in lower case. Each distinct 1- to 3-gram of that sequence is one
binary feature, so a long text is judged by what occurs in it, not by its length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 20
CACHED_WORDS = 1 << 19
SENTENCE_MARKS = ".,;:!?"
_SYMBOLS = re.compile(r"[\w\s]+")
_REPEAT = np.uint64(zlib.crc32(b"<repeat>"))


class _WordCodes(dict):
    """Hash of each word's reduced form, kept up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = word[:-1] if word[-1] in SENTENCE_MARKS else word
        if not plain.isalnum():
            form = "<symbols>" + _SYMBOLS.sub("w", word)
        elif len(plain) > 2 and plain.isupper():
            form = "<capitals>"
        else:
            form = plain.lower()
        code = self[word] = zlib.crc32(form.encode("utf-8", "replace"))
        return code


def _ngram_buckets(text: str | None, codes: _WordCodes) -> np.ndarray:
    words = text.split() if text else []
    if not words:
        return np.zeros(0, dtype=np.int64)
    ones = np.fromiter(map(codes.__getitem__, words), dtype=np.uint64, count=len(words))
    ones[1:][ones[1:] == ones[:-1]] = _REPEAT
    grams = [ones]
    for _ in range(2):
        longer = grams[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + ones[len(ones) - len(grams[-1]) + 1:]
        grams.append(longer ^ (longer >> np.uint64(29)))
    mixed = np.concatenate(grams) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(44)).astype(np.int64)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def ngram_buckets(texts: pd.Series) -> pd.Series:
    """The distinct hashed n-grams of each text, in ascending order."""
    codes = _WordCodes()
    return texts.map(lambda text: np.unique(_ngram_buckets(text, codes)).astype(np.int32))


@dataclass(frozen=True)
class QualityModel:
    """Sparse n-gram weights of a logistic regression."""

    weights: np.ndarray
    bias: float

    def _weigh(self, buckets: np.ndarray) -> float:
        """Dot product with the distinct buckets; only those with a weight need sorting out."""
        return float(self.weights[np.unique(buckets[self.weights[buckets] != 0])].sum())

    def score(self, text: Column) -> Column:
        """Probability in 0..1 that the whole text is of good quality; NULL and empty
        texts get the bias alone."""
        bias = self.bias

        @F.pandas_udf("double")
        def quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codes = _WordCodes()
            for texts in batches:
                logits = np.array([bias + self._weigh(_ngram_buckets(t, codes))
                                   for t in texts], dtype=float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -40, 40))))

        return quality(text)


def fit(examples: list[np.ndarray], labels: np.ndarray, passes: int = 2, alpha: float = 0.1,
        beta: float = 1.0, l1: float = 1.0, l2: float = 1.0) -> QualityModel:
    """One logistic model by FTRL-proximal updates, example by example in the given order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    bias_slot = np.array([BUCKETS])

    def weights_at(i):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - np.where(i == BUCKETS, 0.0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for _ in range(passes):
        for buckets, label in zip(examples, labels):
            i = np.concatenate([buckets, bias_slot])
            w = weights_at(i)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -40, 40))) - label
            if slope:
                grown = np.sqrt(n[i] + slope * slope)
                z[i] += slope - (grown - np.sqrt(n[i])) / alpha * w
                n[i] += slope * slope
    w = weights_at(np.arange(BUCKETS + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def learn(documents: DataFrame, labels: DataFrame, sample: int = 12000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``sample`` labelled documents, taken in the order of a hash of the id.

    Only the sample's n-gram buckets reach the driver; without labels every score is 0.5.
    """
    key = F.col(id_col)
    chosen = (labels.where(F.col(label_col).isNotNull() & key.isNotNull())
              .groupBy(id_col).agg(F.max(label_col).alias("label"))
              .orderBy(F.xxhash64(key), key).limit(sample))
    rows = (documents.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col)
            .select(F.xxhash64(key).alias("place"), key.alias("id"), "label", ngram_buckets("text").alias("buckets"))
            .toArrow().sort_by([("place", "ascending"), ("id", "ascending")]))
    examples = [np.asarray(b) for b in rows["buckets"].to_numpy()]
    return fit(examples, rows["label"].to_numpy())
