"""Long byte strings that occur more than once in a corpus, found and cut out exactly.

Every string of ``least`` bytes is filed under the smallest hash among its inner pieces.
Equal strings have the same smallest hash, so they meet under it wherever they stand.
Neighbouring starts with one hash form a stretch. Most stretches are settled by counts
alone: a hash with a single stretch has no repeats, and a stretch that occurs twice as a
whole is repeated throughout. The rest, where passages begin, end or were edited, is
gathered in shards of bounded size. A hash with more distinct stretches than a shard should
hold, as under a footer of very many documents, is divided first: its strings are filed anew
by longer pieces, in the end by the whole string, so that different surroundings part and
equal strings still meet. In each shard a Burrows-Wheeler transform is searched by
backward extension, breadth first: strings grow by one byte per round, each round gives
the places where neighbouring suffixes share exactly that many bytes, and the search stops
at ``least``. Suffixes without such a place by then share at least ``least`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.llm.rows import ROW_ID, document_rows
from sparkclassify.sources.scratch import materialize

BLOCK_BYTES = 1 << 18
STRETCH_STARTS = 1024
SHARD_BYTES = 2 << 20
KEYS_PER_SHARD = 8  # at least; a hash with more bytes than its part of a shard is divided
BOUNDARY = 0xFF  # never part of UTF-8 text
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _piece_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of every ``size`` consecutive bytes, built from halves."""
    powers, total, length = {1: _BYTE_VALUES[data]}, None, 0
    width = 1
    while width * 2 <= size:
        half = powers[width]
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        powers[width * 2] = half[:-width] * factor + half[width:]
        width *= 2
    for width in sorted(powers, reverse=True):
        if size - length >= width:
            part = powers[width]
            if total is None:
                total = part
            else:
                rest = part[length:]
                total = total[:len(rest)] * np.uint64(pow(_BASE, width, 1 << 64)) + rest
            length += width
    mixed = (total ^ total >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(29)


def _sliding_least(values: np.ndarray, window: int) -> np.ndarray:
    least, width = values, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(values) - window + 1], least[window - width:])


def _stretches(texts: list[bytes], least: int, piece: int) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """Text number, first start, number of starts, smallest hash, hash of the stretch's bytes
    and whether it may repeat within itself, for all stretches of the texts."""
    window = least - piece + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < least:
        return
    hashes = _piece_hashes(data, piece)
    smallest = _sliding_least(hashes, window)
    starts = np.arange(len(smallest))
    owner = np.searchsorted(ends, starts, side="right")
    whole = starts + least <= ends[owner]
    new = np.r_[True, (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])]
    first = np.flatnonzero(new)
    lengths = np.diff(np.r_[first, len(new)])
    view = memoryview(data)
    for at, n in zip(first[whole[first]].tolist(), lengths[whole[first]].tolist()):
        value, text = smallest[at], int(owner[at])
        before = int(ends[text]) - len(texts[text])
        for begin in range(at, at + n, STRETCH_STARTS):
            count = min(STRETCH_STARTS, at + n - begin)
            inner = np.count_nonzero(hashes[begin:begin + count + window - 1] == value) > 1
            yield (text, begin - before, count, int(value.view(np.int64)),
                   xxhash.xxh3_64_intdigest(view[begin:begin + count + least - 1]) - (1 << 63), inner)


def find_stretches(documents: DataFrame, least: int, piece: int) -> DataFrame:
    """All stretches of all texts (columns ``doc_id``, ``text``), filed by pieces of ``piece`` bytes."""
    names = ["doc_id", "start", "n_starts", "key", "content", "inner"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, ids, offsets, size = [], [], [], 0

            def rows():
                found = list(_stretches(block, least, piece))
                columns = list(zip(*found)) if found else [[]] * 6
                return pa.RecordBatch.from_arrays([
                    pa.array([ids[k] for k in columns[0]], pa.int64()),
                    pa.array([offsets[k] + s for k, s in zip(columns[0], columns[1])], pa.int64()),
                    pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()), pa.array(columns[5], pa.bool_())], names)

            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                value = text.as_buffer().to_pybytes() if text.is_valid else b""
                # A long text goes in parts that overlap by one byte less than a string.
                for at in range(0, len(value) - least + 1, BLOCK_BYTES):
                    part = value[at:at + BLOCK_BYTES + least - 1]
                    block.append(part)
                    ids.append(doc_id)
                    offsets.append(at)
                    size += len(part)
                    if size >= BLOCK_BYTES:
                        yield rows()
                        block, ids, offsets, size = [], [], [], 0
            if block:
                yield rows()

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, start long, n_starts long, key long, content long, inner boolean")


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the cyclic suffixes in the order of their first ``depth`` or more bytes."""
    key = np.zeros(len(data), np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(data, -k).astype(np.uint64)
    width = 8
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.r_[False, ranked[1:] != ranked[:-1]]
        if width >= depth or new[1:].all():
            return order
        rank = np.empty(len(data), np.uint64)
        rank[order] = np.cumsum(new)
        key = rank * np.uint64(len(data)) + np.roll(rank, -width)
        width *= 2


def repeated_starts(data: np.ndarray, least: int) -> np.ndarray:
    """True for each start whose (cyclic) string of ``least`` bytes has another start."""
    n = len(data)
    order = suffix_order(data, least)
    last_bytes = data[order - 1]
    by_byte = np.argsort(last_bytes, kind="stable")
    step = np.empty(n, np.int64)  # from a suffix to the one that starts a byte earlier
    step[by_byte] = np.arange(n)
    same = np.r_[False, last_bytes[by_byte][1:] == last_bytes[by_byte][:-1]]
    previous, following = np.full(n, -1), np.full(n, n)  # nearest suffix after the same byte
    previous[by_byte[same]] = by_byte[np.flatnonzero(same) - 1]
    following[by_byte[np.flatnonzero(same) - 1]] = by_byte[same]
    open_place = np.ones(n + 1, bool)  # no shared length known yet with the suffix before
    open_place[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        if not len(low):
            break
        sizes = high - low
        inside = np.arange(sizes.sum()) + np.repeat(low - np.r_[0, np.cumsum(sizes)[:-1]], sizes)
        firsts = inside[previous[inside] < np.repeat(low, sizes)]
        lasts = inside[following[inside] >= np.repeat(high, sizes)]
        # The extended intervals do not overlap, so sorted bounds belong together.
        low, high = np.sort(step[firsts]), np.sort(step[lasts]) + 1
        unset = open_place[high]
        low, high = low[unset], high[unset]
        open_place[high] = False
    shared = np.flatnonzero(open_place)
    repeated = np.zeros(n, bool)
    repeated[order[shared]] = repeated[order[shared - 1]] = True
    return repeated


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First position and length of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


SPANS = T.ArrayType(T.StructType([T.StructField("at", T.LongType()), T.StructField("n", T.LongType())]))


def _stretch_bytes(documents: DataFrame, samples: DataFrame, least: int) -> DataFrame:
    """The sampled stretches read from their documents: ``key``, ``content``, ``copies``, ``bytes``."""
    wanted = samples.groupBy("doc_id").agg(F.collect_list(F.struct("key", "content", "copies", "start", "n_starts")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted_here in zip(batch["text"], batch["wanted"].to_pylist()):
                value = text.as_buffer()
                rows = [(w["key"], w["content"], w["copies"],
                         value.slice(w["start"], w["n_starts"] + least - 1).to_pybytes()) for w in wanted_here]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["key", "content", "copies", "bytes"])

    return (documents.join(wanted, "doc_id").select("text", "wanted")
            .mapInArrow(cut, "key long, content long, copies long, bytes binary"))


def _settle(documents: DataFrame, unclear: DataFrame, least: int, piece: int) -> DataFrame:
    """Repeated starts of the unclear stretches: ``key``, ``content`` and ``runs``, relative to
    the stretch. Each distinct stretch is read from one document and searched once.

    The search is not written as a table of its own: within one query Spark moves the texts once
    for it and for whatever joins them by ``doc_id`` afterwards."""
    samples = materialize(
        unclear.groupBy("key", "content").agg(F.count("*").alias("copies"),
                                              F.min(F.struct("doc_id", "start", "n_starts")).alias("at"))
        .select("key", "content", "copies", "at.*"), label="stretch-samples")
    sizes = samples.groupBy("key").agg(F.sum(F.col("n_starts") + least - 1).alias("bytes"))
    # Under the hash of a whole string only runs of a single byte differ, by their lengths.
    large = F.col("bytes") > (SHARD_BYTES // KEYS_PER_SHARD) if piece < least else F.lit(False)
    total = sizes.agg(F.sum(F.when(~large, F.col("bytes"))).alias("small"), F.count_if(large).alias("n_large")).first()
    small = samples
    if total["n_large"]:
        large_keys = materialize(sizes.where(large).select("key"), label="large-keys")
        small = samples.join(large_keys, "key", "left_anti")

    n_shards = 1 + (total["small"] or 0) // SHARD_BYTES
    pieces = _stretch_bytes(documents, small, least).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(n_shards)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        joined = bytes([BOUNDARY]).join(rows["bytes"]) + bytes([BOUNDARY])
        repeated = repeated_starts(np.frombuffer(joined, np.uint8), least)
        found, at = [], 0
        for value, copies in zip(rows["bytes"], rows["copies"]):
            n_starts = len(value) - least + 1
            found.append([(0, n_starts)] if copies > 1 else _runs(repeated[at:at + n_starts]))
            at += len(value) + 1
        return pd.DataFrame({"key": rows["key"], "content": rows["content"], "runs": found})

    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("content", T.LongType()),
                           T.StructField("runs", SPANS)])
    runs = pieces.groupBy("shard").applyInPandas(search, schema).where(F.size("runs") > 0)
    if not total["n_large"]:
        return runs
    # Written first: Spark then sees how small it is, and need not move the texts to join them with it.
    large_samples = materialize(samples.join(large_keys, "key", "left_semi"), label="large-samples")
    divided = _divide(documents, large_samples, least, piece)
    return runs.unionByName(divided)


def _divide(documents: DataFrame, samples: DataFrame, least: int, piece: int) -> DataFrame:
    """What ``_settle`` returns, for hashes with too many distinct stretches for one shard: the
    stretches are taken as texts of their own, whose strings are filed by longer pieces."""
    texts = materialize(_stretch_bytes(documents, samples, least)
                        .select(F.monotonically_increasing_id().alias("doc_id"), "key", "content", "copies",
                                F.col("bytes").alias("text")), label="large-stretches")
    longer = least + 1 - max(1, (least - piece + 1) // 16)

    @F.pandas_udf(SPANS)
    def joined(runs: pd.Series) -> pd.Series:
        """Fewest runs over the same bytes."""
        return pd.Series([[(a, b - a - least + 1) for a, b in _merge(found, least)] for found in runs])

    found = (_repeated_runs(texts.select("doc_id", "text"), least, longer)
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))
             .select("doc_id", joined("runs").alias("runs")))
    throughout = F.array(F.struct(F.lit(0).cast("long").alias("at"),
                                  (F.octet_length("text") - (least - 1)).cast("long").alias("n")))
    return (texts.join(found, "doc_id", "left")
            .select("key", "content", F.when(F.col("copies") > 1, throughout).otherwise(F.col("runs")).alias("runs"))
            .where(F.col("runs").isNotNull()))


def _repeated_runs(texts: DataFrame, least: int, piece: int) -> DataFrame:
    """Starts of all strings of ``least`` bytes that have another start in the texts, as runs:
    ``doc_id``, first start ``at`` and number of starts ``n``."""
    stretches = materialize(find_stretches(texts, least, piece), label="stretches")
    shared = (stretches.groupBy("key").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"), F.max("inner").alias("inner"))
        .where("n > 1 or inner").select("key", (F.col("mixed") | F.col("inner")).alias("unclear")))
    shared = materialize(stretches.join(materialize(shared, label="shared-keys"), "key"), label="shared-stretches")
    unclear = shared.where("unclear")
    runs = _settle(texts, unclear, least, piece)
    return (shared.where("not unclear").select("doc_id", F.col("start").alias("at"), F.col("n_starts").alias("n"))
            .unionByName(unclear.join(runs, ["key", "content"])
                         .select("doc_id", "start", F.explode("runs").alias("run"))
                         .select("doc_id", (F.col("start") + F.col("run.at")).alias("at"), F.col("run.n").alias("n"))))


def _merge(runs: list, least: int) -> list[list[int]]:
    """Byte spans under the strings that start in the runs, joined where they touch."""
    spans: list[list[int]] = []
    for run in sorted(runs, key=lambda r: r["at"]):
        begin, end = run["at"], run["at"] + run["n"] + least - 1
        if spans and begin <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([begin, end])
    return spans


def remove_repeats(documents: DataFrame, least: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Texts as UTF-8 bytes without every byte that lies in a string of ``least`` bytes with
    another start anywhere in the corpus, the same document included.

    One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (binary). All copies are removed, judged on the texts as given. NULL and short
    texts lose nothing. Rows with a missing or repeated id are documents of their own.
    """
    rows = document_rows(documents, id_col)
    # No row id is NULL. Saying so makes all joins of the texts alike, so that they share one shuffle.
    texts = rows.documents.select(F.col(ROW_ID).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    by_document = _repeated_runs(texts, least, least // 2).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    result = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])

    @F.pandas_udf(result)
    def cut_out(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for value, found in zip(text, runs):
            data = value.encode("utf-8", "replace") if value else b""
            spans = _merge(found, least) if found is not None else []
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cut = (texts.join(by_document, "doc_id", "left")
           .select(F.col("doc_id").alias(id_col), cut_out("text", "runs").alias("cut"))
           .select(id_col, "cut.*"))
    return rows.restore(cut, id_col)
