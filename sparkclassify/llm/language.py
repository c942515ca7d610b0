"""Language identification from averaged subword embeddings.

A text is lower-cased, everything but letters becomes a space, and every 2-, 3- and
4-byte piece that does not run across a space is hashed to a row of an embedding table.
The mean of those rows feeds a linear softmax over the languages. Both are trained
together by stochastic gradient descent. As the classifier is linear in the mean, each
row's contribution to every language is worked out once before scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
# ASCII letters in lower case, bytes of other characters as they are, the rest spaces.
_LETTER_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32
                      for c in range(256))
BLOCK_BYTES = 1 << 20


def _pieces(data: np.ndarray) -> np.ndarray:
    """Hashed pieces of a byte array whose words are set apart by single spaces."""
    b = data.astype(np.uint32)
    space = data == 32
    found = []
    code = b
    for size in (2, 3, 4):
        code = code[:-1] * np.uint32(0x01000193) ^ b[size - 1:]
        inside = ~space[1:len(b) - size + 2]  # a space may only open or close a piece
        for k in range(2, size - 1):
            inside = inside[:len(code)] & ~space[k:k + len(code)]
        mixed = code * np.uint32(0x9E3779B1) >> np.uint32(16)
        found.append(mixed[inside[:len(code)]] if size > 2 else mixed)
    return np.concatenate(found).astype(np.int64)


def _blocks(text: str) -> Iterator[np.ndarray]:
    """Pieces of the whole text, a bounded block of it at a time."""
    words = b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTER_BYTES).split())
    data = np.frombuffer(b" " + words + b" ", dtype=np.uint8)
    for start in range(0, max(len(data) - 3, 1) if words else 0, BLOCK_BYTES):
        yield _pieces(data[start:start + BLOCK_BYTES + 3])


def _has_letter(text: str | None) -> bool:
    return bool(text) and _LETTER.search(text) is not None


@F.pandas_udf(T.StructType([T.StructField("buckets", T.ArrayType(T.IntegerType())),
                            T.StructField("shares", T.ArrayType(T.FloatType()))]))
def piece_shares(texts: pd.Series) -> pd.DataFrame:
    """Distinct piece buckets of each text with their shares of all its pieces."""
    rows = []
    for text in texts:
        counts = np.zeros(BUCKETS)
        for pieces in _blocks(text) if _has_letter(text) else ():
            counts += np.bincount(pieces, minlength=BUCKETS)
        found = np.flatnonzero(counts)
        rows.append((found.astype(np.int32), (counts[found] / max(1, counts.sum())).astype(np.float32)))
    return pd.DataFrame(rows, columns=["buckets", "shares"])


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket contribution to each language's logit, with the calibration."""

    languages: list[str]
    contributions: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def identify(self, text: Column) -> Column:
        """Struct of ``lang`` (most likely language, ``und`` for a text that is NULL or has
        no letter), ``score`` (its calibrated probability, 0 for ``und``) and ``accepted``
        (whether the score reaches the calibrated rejection threshold)."""
        model = self

        @F.pandas_udf(T.StructType([T.StructField("lang", T.StringType()),
                                    T.StructField("score", T.DoubleType()),
                                    T.StructField("accepted", T.BooleanType())]))
        def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([model._identify(t) for t in texts],
                                   columns=["lang", "score", "accepted"])

        return language(text)

    def _identify(self, text: str | None) -> tuple[str, float, bool]:
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0, False
        total, n = np.zeros(len(self.languages)), 0
        for pieces in _blocks(text):
            total += self.contributions.take(pieces, axis=0).sum(axis=0, dtype=np.float64)
            n += len(pieces)
        chances = _softmax(self.sharpness * (total / max(n, 1) + self.bias))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], languages: list[str],
        size: int = 16, passes: int = 4, rate: float = 2.0, target_accuracy: float = 0.99,
        seed: int = 7) -> LanguageModel:
    """Train on four fifths of the examples and calibrate on the rest.

    Calibration picks the softmax sharpness with the best likelihood, then the lowest
    score from which predictions are right at least ``target_accuracy`` of the time.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    target = np.array([names.index(lang) for lang in languages])
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    output, bias = random.normal(0, 0.1, (size, len(names))), np.zeros(len(names))
    order = random.permutation(len(target))
    checked, trained = order[:len(order) // 5], order[len(order) // 5:]
    for turn in range(passes):
        pace = rate * (1 - turn / passes)
        for k in random.permutation(trained):
            mean = shares[k] @ embedding[buckets[k]]
            error = _softmax(mean @ output + bias)
            error[target[k]] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            bias -= 0.01 * pace * error
            embedding[buckets[k]] -= np.outer(shares[k], pace * back).astype(np.float32)
    contributions = (embedding @ output).astype(np.float32)
    checked = checked if len(checked) else trained
    logits = np.array([shares[k] @ contributions[buckets[k]] + bias for k in checked])
    right_one = target[checked]
    grid = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
    likelihood = [np.log(_softmax(s * logits)[np.arange(len(checked)), right_one] + 1e-9).mean() for s in grid]
    sharpness = grid[int(np.argmax(likelihood))]
    chances = _softmax(sharpness * logits)
    top, right = chances.max(axis=1), chances.argmax(axis=1) == right_one
    falling = np.argsort(-top)
    accuracy = np.cumsum(right[falling]) / np.arange(1, len(top) + 1)
    good = np.flatnonzero(accuracy >= target_accuracy)
    least = float(top[falling][good[-1]]) if len(good) else 1.0
    return LanguageModel(names, contributions, bias, sharpness, least)


def learn(documents: DataFrame, sample: int = 4000, least: int = 50, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of the documents with a known language: every language gets the
    same share of ``sample``, and ``least`` documents at least, so that rare ones are learned too.

    Within a language, documents are taken in the order of a hash of the id. Those without an
    id or letters are not learned from, those with a repeated id all are, and other columns are
    ignored. Only the sample's piece shares reach the driver."""
    key = F.col(id_col)
    known = (documents.where(key.isNotNull() & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
             .select(key.alias("id"), F.col(lang_col).alias("lang")))
    n_languages = known.agg(F.count_distinct("lang")).first()[0]
    share = max(least, sample // max(n_languages, 1))
    # Ids are chosen before texts are read, so that only the sample's texts are cut to pieces.
    # No filter may follow on the pieces: Spark would move it, and the cutting, to every text.
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= share).select("id", "lang")
    # The chosen ids are as many as the sample at most.
    rows = (documents.select(key.alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen.distinct()), "id")
            .select("id", "lang", piece_shares("text").alias("pieces"))
            .select("id", "lang", "pieces.*").toArrow().sort_by([("id", "ascending"), ("lang", "ascending")]))
    examples = [(np.asarray(b), np.asarray(s), lang) for b, s, lang in zip(
        rows["buckets"].to_numpy(), rows["shares"].to_numpy(), rows["lang"].to_pylist()) if len(b)]
    return fit(*map(list, zip(*examples))) if examples else fit([], [], [])
