"""Byte-level BPE encoding and decoding by a tree of text halves.

A text longer than a leaf is cut in the middle, each half is encoded by itself, and the
two id lists are joined: only ids near the cut can differ from those of the whole text.
The join re-encodes a window around the cut that grows until it starts and ends at
places where a token always ends, whatever stands around them: between a character that
is no white space and a plain space or line feed after it. The split pattern puts white
space only at the start of a piece and never looks back, so the ids outside such a
window are final. Decoding joins the bytes of the halves in the same way.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pieces that are encoded separately: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 1 << 13
FIRST_WINDOW = 32
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


class TreeCodec:
    """Encodes and decodes whole texts with one table of ranked byte strings."""

    def __init__(self, rank_lines: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.leaf_chars = max(2, leaf_chars)
        self.leaf = tiktoken.Encoding("ranked_bytes", pat_str=SPLIT_PATTERN,
                                      mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.bytes_of = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.leaf(text)
        middle = len(text) // 2
        return self._join(self.encode(text[:middle]), text[:middle],
                          self.encode(text[middle:]), text[middle:])

    def _join(self, left_ids: list[int], left: str, right_ids: list[int], right: str) -> list[int]:
        tail, head = self._last_cut(left), self._first_cut(right)
        n_left = len(self.encode_window(left[tail:]))
        n_right = len(self.encode_window(right[:head]))
        return (left_ids[:len(left_ids) - n_left]
                + self.encode_window(left[tail:] + right[:head]) + right_ids[n_right:])

    def encode_window(self, text: str) -> list[int]:
        return self.leaf(text) if text else []

    @staticmethod
    def _last_cut(text: str) -> int:
        """Start of the shortest grown window before the text's end that begins at a safe
        cut; 0 if there is none."""
        size = FIRST_WINDOW
        while size < len(text):
            cut = _SAFE_CUT.search(text, len(text) - size)
            if cut:
                return cut.start()
            size *= 2
        return 0

    @staticmethod
    def _first_cut(text: str) -> int:
        """End of the shortest grown window from the text's start that ends at a safe cut;
        the text's length if there is none."""
        size = FIRST_WINDOW
        while size < len(text):
            cut = _SAFE_CUT.search(text, 1, size)
            if cut:
                return cut.start()
            size *= 2
        return len(text)

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> TreeCodec:
    return TreeCodec(rank_lines)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode_text(spark: SparkSession, text: Column, ranks: bytes) -> Column:
    """Token ids of the whole text, without special tokens; NULL and empty texts have none."""
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary file of about 1 MB

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for texts in batches:
            ids, ends = array("i"), array("i", [0])
            for text in texts:
                ids.extend(codec.encode(text.as_py() or ""))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(*(pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])
                                             for values in (ends, ids)))

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for; NULL has none."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf(T.BinaryType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for lists in batches:
            yield pa.array((codec.decode(one.values.to_numpy().tolist()) if one.is_valid else b"" for one in lists),
                           pa.binary())

    return decode(ids)
