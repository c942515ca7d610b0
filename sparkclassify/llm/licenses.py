"""License notices in running text, exact and with small errors.

Texts are reduced to lower-case words joined by single spaces, so line breaks and
punctuation inside a notice do not matter. Exact phrases are counted where they stand.
For notices with up to ``k`` errors each notice is split into ``k + 1`` parts: at least
one part must then occur unchanged, so a plain substring search for the parts finds
every candidate place, and only there does a bounded-error match verify the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.llm.words import word_list

# Phrases that name a license, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Short notices also searched with errors: text, label and the most edits allowed.
NOTICES = [
    ("gnu general public license", "gpl", 3),
    ("gnu lesser general public license", "lgpl", 3),
    ("licensed under the apache license", "apache", 3),
    ("released under the mit license", "mit", 3),
    ("mozilla public license", "mpl", 2),
    ("creative commons attribution", "cc-by", 3),
    ("redistribution and use in source and binary forms", "bsd", 4),
    ("permission is hereby granted free of charge", "mit", 4),
]

SPAN = T.StructType([T.StructField("label", T.StringType()), T.StructField("first_word", T.LongType()),
                     T.StructField("n_words", T.LongType()), T.StructField("edits", T.IntegerType()),
                     T.StructField("similarity", T.DoubleType())])
RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("exact", T.ArrayType(SPAN)),
    T.StructField("fuzzy", T.ArrayType(SPAN))])


@cache
def _parts(notice: bytes, edits: int) -> list[tuple[bytes, int]]:
    """``edits + 1`` parts of the notice with their offsets."""
    cuts = [len(notice) * k // (edits + 1) for k in range(edits + 2)]
    return [(notice[a:b], a) for a, b in zip(cuts, cuts[1:])]


@cache
def _pattern(notice: bytes, edits: int):
    return regex.compile(rb"(?e)(?<= )(?:" + regex.escape(notice) + rb"){e<=%d}(?= )" % edits)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def _exact(text: bytes, spaces: np.ndarray, phrases: dict[str, str]) -> list[tuple]:
    """``spaces`` holds the places of all spaces, so that a place's word is looked up, not counted."""
    found = []
    for phrase, label in phrases.items():
        places = list(_places(text, b" " + phrase.encode() + b" "))
        for word in np.searchsorted(spaces, places).tolist():
            found.append((label, word, phrase.count(" ") + 1, 0, 1.0))
    return sorted(found, key=lambda span: (span[1], span[0]))


def _fuzzy(text: bytes, spaces: np.ndarray, notices: list[tuple[str, str, int]]) -> list[tuple]:
    found = set()
    for notice, label, edits in notices:
        wanted = notice.encode()
        done = -1  # end of the last verified stretch: overlapping candidates are one
        starts = sorted({max(0, at - offset - edits - 1)
                         for part, offset in _parts(wanted, edits) for at in _places(text, part)})
        k = 0
        while k < len(starts):
            begin = max(starts[k], done)
            end = starts[k] + len(wanted) + 3 * edits + 3
            while k + 1 < len(starts) and starts[k + 1] < end:
                k += 1
                end = starts[k] + len(wanted) + 3 * edits + 3
            for match in _pattern(wanted, edits).finditer(text, begin, end):
                cost = sum(match.fuzzy_counts)
                first = int(np.searchsorted(spaces, match.start())) - 1
                found.add((label, first, match[0].count(b" ") + 1, cost, 1 - cost / len(wanted)))
                done = match.end()
            k += 1
    return sorted(found, key=lambda span: (span[1], span[0]))


def license_spans(text: Column, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str, int]] | None = None) -> Column:
    """Struct of ``n_words``, ``exact`` and ``fuzzy``: the license places of the whole text.

    Each span has its label, first word (from 0), length in words, number of edits and
    similarity (1 minus edits over the notice's length). NULL and empty texts have no
    words and no spans; repeated notices give one span each.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices

    @F.pandas_udf(RESULT)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                words = word_list(value)
                joined = b" " + b" ".join(words) + b" "
                spaces = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
                rows.append((len(words), _exact(joined, spaces, phrases), _fuzzy(joined, spaces, notices)))
            yield pd.DataFrame(rows, columns=["n_words", "exact", "fuzzy"])

    return scan(text)
