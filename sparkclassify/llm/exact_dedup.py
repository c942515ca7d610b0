"""Exact duplicates by a sharded cuckoo-filter index of live text digests.

The index holds every live text once, under the SHA-256 of its UTF-8 bytes. Digests fall
into shards; a shard has a cuckoo filter of short fingerprints beside its stored contents
(the whole digests, the id that stays and the number of copies). A digest the filter does
not know is new; a hit is checked against the stored contents, because different digests
can share a fingerprint. Unlike a Bloom filter the index can forget a text again. If a
filter overflows, it is built anew at twice the size from the stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclassify.sources.scratch import materialize

SLOTS = 4
MOST_MOVES = 200
TEXTS_PER_SHARD = 1000
NO_ID = -(1 << 63)  # stands for a missing id, so that any other id is larger
SHARD_SCHEMA = ("shard long, slots binary, digests array<binary>, keep_ids array<long>, "
                "copies array<long>")


class CuckooFilter:
    """16-bit fingerprints in buckets of four, each in one of two possible buckets."""

    def __init__(self, buckets: int = 64, slots: bytes | None = None):
        self.slots = np.frombuffer(slots, np.uint16).tolist() if slots else [0] * (buckets * SLOTS)
        self.mask = len(self.slots) // SLOTS - 1

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "big") or 1
        first = int.from_bytes(digest[2:8], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def __contains__(self, digest: bytes) -> bool:
        mark, *buckets = self._places(digest)
        return any(mark in self.slots[b * SLOTS:(b + 1) * SLOTS] for b in buckets)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for at in range(bucket * SLOTS, (bucket + 1) * SLOTS):
            if self.slots[at] == old:
                self.slots[at] = new
                return True
        return False

    def add(self, digest: bytes) -> bool:
        """False if no room was found; one earlier fingerprint may then be lost, so the
        filter must be built anew."""
        mark, bucket, other = self._places(digest)
        if self._swap(bucket, 0, mark) or self._swap(other, 0, mark):
            return True
        for move in range(MOST_MOVES):
            at = bucket * SLOTS + move % SLOTS
            mark, self.slots[at] = self.slots[at], mark
            bucket = self._other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
        return False

    def remove(self, digest: bytes) -> bool:
        mark, *buckets = self._places(digest)
        return any(self._swap(b, mark, 0) for b in buckets)

    def to_bytes(self) -> bytes:
        return np.array(self.slots, np.uint16).tobytes()


class Shard:
    """One shard's filter with the contents that back it."""

    def __init__(self, slots: bytes | None = None, contents: dict[bytes, list[int]] | None = None):
        self.filter, self.contents = CuckooFilter(slots=slots), contents or {}

    def add(self, digest: bytes, doc_id: int, copies: int) -> None:
        if digest in self.filter and digest in self.contents:
            entry = self.contents[digest]
            entry[0], entry[1] = max(entry[0], doc_id), entry[1] + copies
            return
        self.contents[digest] = [doc_id, copies]
        if not self.filter.add(digest):
            self._grow()

    def remove(self, digest: bytes) -> None:
        if digest in self.filter and self.contents.pop(digest, None):
            self.filter.remove(digest)

    def _grow(self) -> None:
        buckets = 2 * (self.filter.mask + 1)
        self.filter = CuckooFilter(buckets)
        while not all(map(self.filter.add, self.contents)):
            buckets *= 2
            self.filter = CuckooFilter(buckets)


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, unchanged; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merges the copies within each batch, so that a text with very many copies reaches
    its shard as a few rows."""
    for rows in batches:
        yield rows.groupby(["shard", "digest"], as_index=False).agg(
            doc_id=("doc_id", "max"), copies=("doc_id", "size"))


@dataclass(frozen=True)
class DigestIndex:
    """Index of live texts: one row per shard (``SHARD_SCHEMA``) in a fixed number of shards."""

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark, n_shards: int) -> DigestIndex:
        return cls(spark.createDataFrame([], SHARD_SCHEMA), n_shards)

    def _sharded(self, digests: DataFrame) -> DataFrame:
        return digests.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(self.n_shards)))

    def update(self, added: DataFrame | None = None, removed: DataFrame | None = None) -> DigestIndex:
        """A new index without the texts in ``removed`` (column ``digest``; all copies go) and
        then with those in ``added`` (``digest``, ``doc_id``). Unknown removals are ignored."""
        changes = []
        if removed is not None:
            changes.append(self._sharded(removed.select("digest").distinct()).select(
                "shard", "digest", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("copies")))
        if added is not None:
            changes.append(self._sharded(added.select("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"))).select("shard", "digest", "doc_id")
                           .mapInPandas(_combine, "shard long, digest binary, doc_id long, copies long"))
        if not changes:
            return self
        rows = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])

        def apply(key, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
            shard = Shard()
            for row in old.itertuples():
                shard = Shard(row.slots, {bytes(d): [int(i), int(n)] for d, i, n
                                          in zip(row.digests, row.keep_ids, row.copies)})
            for digest in new["digest"][new["copies"] == 0]:
                shard.remove(digest)
            added_rows = new[new["copies"] > 0]
            for digest, doc_id, copies in zip(added_rows["digest"], added_rows["doc_id"], added_rows["copies"]):
                shard.add(digest, doc_id, copies)
            kept = shard.contents
            return pd.DataFrame({"shard": [key[0]], "slots": [shard.filter.to_bytes()], "digests": [list(kept)],
                                 "keep_ids": [[e[0] for e in kept.values()]],
                                 "copies": [[e[1] for e in kept.values()]]})

        shards = (self.shards.groupBy("shard").cogroup(rows.groupBy("shard"))
                  .applyInPandas(apply, SHARD_SCHEMA))
        return DigestIndex(materialize(shards, label="digest-index"), self.n_shards)

    def texts(self) -> DataFrame:
        """Live texts: ``digest``, ``keep_id`` (largest id) and ``group_size`` (copies)."""
        entry = F.explode(F.arrays_zip("digests", "keep_ids", "copies")).alias("entry")
        return self.shards.select(entry).select(
            F.col("entry.digests").alias("digest"), F.nullif(F.col("entry.keep_ids"), F.lit(NO_ID)).alias("keep_id"),
            F.col("entry.copies").alias("group_size"))


def mark_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (largest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256``. NULL counts as the empty text, and as the
    smallest id. Rows that repeat both id and text are kept or dropped together.

    Texts are read once; afterwards only digests and ids move. The join of documents with
    live texts is between two written tables, so Spark splits a text with very many copies.
    """
    digests = materialize(documents.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest")),
                          label="digests")
    n_shards = max(1, digests.count() // TEXTS_PER_SHARD)
    index = DigestIndex.empty(documents.sparkSession, n_shards).update(added=digests)
    return digests.join(index.texts(), "digest").select(
        F.col("doc_id").alias(id_col), "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
