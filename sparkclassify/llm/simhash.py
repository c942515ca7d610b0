"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A fingerprint bit is 1 if it is set in over half of the hashes of a text's word shingles.
Two texts are linked if their fingerprints differ in few bits. The 64 bits are cut into
``max_bits + 2`` blocks: fingerprints within ``max_bits`` agree on at least two blocks, so
each distinct fingerprint goes to one shard for every pair of blocks and meets all its
neighbours there. A shard of more than one fingerprint becomes a BK-tree, in which a child
hangs on the edge of its Hamming distance to the parent; a search only follows edges within
the radius. Shards report each fingerprint's link to its group, not all pairs. A crowded
shard is divided first: of ``max_bits + 1`` interleaved parts of the bits, neighbours agree on
at least one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.llm.components import component_roots
from sparkclassify.sources.scratch import materialize

SEED = 42
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints in a shard from which it is divided. A tree search costs more the denser they lie.
CROWDED = 1000


def fingerprint_of(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of the whole text: ASCII letters in lower case, words set
    apart by ASCII white space, repeated shingles counted each time. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        count = min(SHINGLES_AT_ONCE, n - start)
        shifted = (words[start + k:start + k + count] for k in range(shingle_words))
        shingles = map(b" ".join, zip(*shifted)) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id and ``code``, the fingerprint as a signed 64-bit number."""

    @F.pandas_udf(T.LongType())
    def code(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return documents.select(F.col(id_col), code(F.col(text_col)).alias("code"))


class BKTree:
    """Codes by Hamming distance: the child on edge ``d`` and all below it differ from the
    parent in exactly ``d`` bits."""

    def __init__(self, root: int):
        self.codes, self.children = [root], [{}]

    def add(self, code: int) -> None:
        at = 0
        while distance := (self.codes[at] ^ code).bit_count():
            if distance not in self.children[at]:
                self.children[at][distance] = len(self.codes)
                self.codes.append(code)
                self.children.append({})
                return
            at = self.children[at][distance]

    def within(self, code: int, radius: int) -> list[int]:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        found, open_nodes = [], [0]
        while open_nodes:
            at = open_nodes.pop()
            distance = (self.codes[at] ^ code).bit_count()
            if distance <= radius:
                found.append(at)
            open_nodes.extend(child for edge, child in self.children[at].items()
                              if abs(edge - distance) <= radius)
        return found


def group_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join each code to the first one of its group: as few as possible, yet
    every two codes within the radius end up in one group."""
    tree, parent = BKTree(codes[0]), [0]

    def root(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for code in codes[1:]:
        roots = {root(k) for k in tree.within(code, radius)}
        mine = len(tree.codes)
        tree.add(code)
        parent.append(mine)
        for other in roots:
            parent[max(root(mine), other)] = min(root(mine), other)
    return [(code, tree.codes[root(k)]) for k, code in enumerate(tree.codes) if root(k) != k]


def _shard_keys(code: str, max_bits: int) -> F.Column:
    """One key for every pair of blocks, made of the pair's number and its bits."""
    n = max_bits + 2
    edges = [64 * k // n for k in range(n + 1)]
    blocks = [F.shiftrightunsigned(code, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
              for lo, hi in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(k), blocks[i], blocks[j])
                     for k, (i, j) in enumerate(combinations(range(n), 2))])


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def shards(codes: DataFrame, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """``key`` and ``code``: every two fingerprints within ``max_bits`` bits share a key."""
    keyed = codes.select("code", F.explode(_shard_keys("code", max_bits)).alias("key"))
    full = materialize(keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded), label="crowded_shards")
    masks = [_signed(sum(1 << bit for bit in range(part, 64, max_bits + 1))) for part in range(max_bits + 1)]
    parts = F.array(*[F.xxhash64("key", F.lit(k), F.col("code").bitwiseAND(F.lit(mask))) for k, mask in enumerate(masks)])
    return (keyed.join(full, "key", "left")
            .select("code", F.explode(F.when(F.col("n").isNull(), F.array("key")).otherwise(parts)).alias("key")))


def near_links(codes: DataFrame, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``code``) whose components
    are those of all pairs that differ in at most ``max_bits`` bits."""

    def link_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept_codes = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(keys, values):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
            ends = np.r_[starts[1:], len(keys)]
            found = []
            for lo, hi in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                found += group_links([int(c) & (1 << 64) - 1 for c in values[lo:hi]], max_bits)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:  # rows come sorted by key; the last shard may go on in the next batch
            keys = np.r_[kept_keys, batch["key"].to_numpy()]
            values = np.r_[kept_codes, batch["code"].to_numpy()]
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield links(keys[:whole], values[:whole])
            kept_keys, kept_codes = keys[whole:], values[whole:]
        yield links(kept_keys, kept_codes)

    return (shards(codes, max_bits, crowded)
            .repartition("key").sortWithinPartitions("key", "code")
            .select("key", "code").mapInArrow(link_shards, "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that it reaches over links of at most ``max_bits`` differing bits.

    Texts that are NULL, empty or without words share fingerprint 0 and are linked like any
    others. Copies meet as one fingerprint, however many there are. ``component_id`` is NULL
    only for a group in which every id is.
    """
    coded = materialize(fingerprints(documents.select(id_col, text_col), shingle_words, id_col, text_col),
                        label="fingerprints")
    codes = materialize(coded.groupBy("code").agg(F.min(id_col).alias("first_id")), label="codes")
    roots = component_roots(near_links(codes.select("code"), max_bits))
    rooted = (codes.join(roots, codes["code"] == roots["node"], "left")
              .select("code", "first_id", F.coalesce("root", "code").alias("root")))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(rooted.join(first, "root").select("code", "component_id"), label="groups")
    return (coded.join(groups, "code")
            .select(id_col, F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"))
