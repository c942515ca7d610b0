"""Token counts of a unigram vocabulary without building the tokens.

Of all ways to cut a text into vocabulary pieces, a unigram tokenizer takes the one with
the highest sum of scores. For a count it is enough to carry, for every position, the
best score and its number of pieces. An Aho-Corasick automaton lists the pieces that end
at each position. Rules shared with the tokenizer: of equal scores the longest last
piece wins; a character that is no piece by itself scores 10 below the worst piece and
counts as one piece for each of its UTF-8 bytes.

Where no vocabulary piece has a space or a mark after any other character, the best cut of
a text always has a boundary there. The text then falls into words, each with the spaces and
marks before it, and a word's count is kept for its next occurrence.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from math import inf

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 18


def read_vocabulary(folder: str | None = None) -> list[tuple[str, float]]:
    """Pieces with scores from the model file of ``folder`` (default: TOKENIZER_DIR),
    without control, unknown and byte pieces."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def _word_pattern(vocabulary: tuple[tuple[str, float], ...]) -> re.Pattern:
    """Splits a text before each run of spaces and marks that no piece has inside it."""
    marks, before = set(), set(string.punctuation + string.whitespace + SPACE)
    pairs = {pair for piece, _ in vocabulary for pair in pairwise(piece)}
    while marks != before:
        marks, before = before, before - {b for a, b in pairs if a not in before}
    if not marks:
        return re.compile(r"(?s).+")
    group = re.escape("".join(sorted(marks)))
    return re.compile(f"[{group}]*[^{group}]+|[{group}]+$")


class PieceCounter(dict):
    """Piece count by word, worked out on first use and kept up to a bound."""

    def __init__(self, vocabulary: tuple[tuple[str, float], ...]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.characters = {piece for piece, _ in vocabulary if len(piece) == 1}
        self.words = _word_pattern(vocabulary).findall

    def count(self, text: str | None) -> int:
        """Pieces of the whole text, with one space put before it; 0 if it is empty."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        pieces = self._best_cut(word)
        if len(word) < 64:
            self[word] = pieces
        return pieces

    def _best_cut(self, word: str) -> int:
        """Viterbi over the word, keeping a score and a count for each position."""
        matches = self.automaton.iter(word) if len(self.automaton) else ()
        if not self.characters.issuperset(word):
            unknown = ((at, (1, self.unknown, len(char.encode("utf-8", "replace"))))
                       for at, char in enumerate(word) if char not in self.characters)
            matches = sorted(chain(matches, unknown), key=lambda match: (match[0], -match[1][0]))
        scores, counts = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score, pieces) in matches:  # of one end, longer pieces come first
            start, end = last + 1 - length, last + 1
            score += scores[start]
            if score > scores[end]:
                scores[end], counts[end] = score, counts[start] + pieces
        return counts[-1]


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def count_pieces(spark: SparkSession, text: Column, vocabulary: list[tuple[str, float]]) -> Column:
    """Number of vocabulary pieces in the whole text; NULL and empty texts have 0."""
    shared = spark.sparkContext.broadcast(tuple(vocabulary))  # tens of thousands of pieces

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield texts.map(counter.count).astype("int64")

    return count(text)
