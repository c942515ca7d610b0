"""Packing of token sequences of fixed length with little padding.

Documents become token ids with an end mark, and documents longer than a sequence are cut
into full sequences and a rest. How the pieces share sequences is a cutting-stock problem:
a pattern says how many pieces of each length class stand in one sequence, and a linear
program over the numbers of pieces per class finds how often to use each pattern. Patterns are
made as needed: a knapsack over the program's prices yields the pattern that would help most,
until none helps. Only the class counts reach the driver, at most one per length class.

The program's counts are rounded to whole sequences. Pieces are then numbered within their
class, and the number tells each piece its sequence. The few pieces left by the rounding are
laid end to end and cut into full sequences. What remains of them is cut into sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.llm.byte_bpe import TreeCodec
from sparkclassify.sources.scratch import fresh_folder, materialize

SEQUENCE_TOKENS = 2048
CLASS_TOKENS = 8
ID_BYTES = 4
GOOD_ENOUGH = 1e-3
SLOT_SCHEMA = "class int, first_rank long, end_rank long, per_sequence long, first_sequence long, slot int"


def token_bytes(spark: SparkSession, text: Column, ranks: bytes, end_id: int) -> Column:
    """Token ids of the whole text and the end mark, as little-endian 32-bit numbers."""
    shared = spark.sparkContext.broadcast(ranks)  # a vocabulary file of about 1 MB

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = TreeCodec(shared.value)
        for texts in batches:
            yield pa.array((np.array([*codec.encode(t.as_py() or ""), end_id], dtype="<u4").tobytes() for t in texts),
                           pa.binary())

    return encode(text)


# ---------------------------------------------------------------------------
# Patterns
# ---------------------------------------------------------------------------

def _dearest_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The pattern of classes 1..len(prices), a sequence holding len(prices) units, with the
    highest total price (unbounded knapsack by dynamic programming)."""
    room = len(prices)
    best, chosen = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for size in range(1, room + 1):
        totals = best[size - 1::-1] + prices[:size]  # class c leaves size - c units
        c = int(totals.argmax())
        best[size], chosen[size] = (totals[c], c + 1) if totals[c] > best[size - 1] else (best[size - 1], 0)
    pattern, left = np.zeros(room), room
    while left:
        if chosen[left]:
            pattern[chosen[left] - 1] += 1
        left -= max(chosen[left], 1)
    return float(best[room]), pattern


def fractional_patterns(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, in fractions, so that all pieces are placed in
    nearly as few sequences as any fractions allow. ``counts[c]`` pieces take ``c + 1`` units."""
    room = len(counts)
    patterns = np.diag(room // np.arange(1, room + 1)).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    uses = inverse @ counts
    for step in range(1, 40 * room):
        prices = inverse.sum(axis=0)  # prices @ pattern is 1 for every pattern in use
        worth, pattern = _dearest_pattern(prices)
        if worth <= 1 + GOOD_ENOUGH:
            break
        change = inverse @ pattern
        ratios = np.where(change > 1e-9, uses / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * change, 0)
        uses[out] = ratios[out]
        patterns[out] = pattern
        if step % 200:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        else:
            inverse = np.linalg.inv(patterns.T)  # clears gathered rounding errors
    return patterns, uses


def whole_patterns(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of uses that need no more pieces than there are."""
    patterns, uses = fractional_patterns(counts)
    left, chosen = counts.astype(np.int64), []
    patterns = patterns.astype(np.int64)

    def use(pattern: np.ndarray, most: int) -> None:
        taken = pattern > 0
        times = min(most, int((left[taken] // pattern[taken]).min()))
        if times > 0:
            left[:] -= times * pattern
            chosen.append((pattern, times))

    for k in np.argsort(-uses):
        use(patterns[k], math.floor(uses[k] + 1e-6))
    for k in np.argsort(np.floor(uses) - uses):
        use(patterns[k], 1)
    while left.any():  # what the rounding left: largest pieces first, as long as sequences get full
        room, pattern = len(counts), np.zeros(len(counts), dtype=np.int64)
        for c in np.flatnonzero(left)[::-1]:
            pattern[c] = min(left[c], room // (c + 1))
            room -= pattern[c] * (c + 1)
        if room:
            break
        use(pattern, len(counts) ** 2)
    return chosen


def _slots(counts: np.ndarray) -> tuple[list[tuple], np.ndarray, int]:
    """Which numbers of each class stand where; the first number not placed; the sequences used."""
    placed, n_sequences, rows = np.zeros(len(counts), dtype=np.int64), 0, []
    for pattern, times in whole_patterns(counts):
        slot = 0
        for c in np.flatnonzero(pattern)[::-1]:
            n = int(pattern[c])
            rows.append((int(c) + 1, int(placed[c]), int(placed[c]) + n * times, n, n_sequences, slot))
            placed[c] += n * times
            slot += n
        n_sequences += times
    return rows, placed, n_sequences


# ---------------------------------------------------------------------------
# Pieces
# ---------------------------------------------------------------------------

def _numbered(pieces: DataFrame) -> DataFrame:
    """Pieces with their number within their class. They are numbered by writing task and the
    tasks' totals added up, so that a class that most pieces belong to is shared by many tasks."""
    keyed = pieces.withColumn("part", F.shiftright("piece", 33))
    totals = keyed.groupBy("class", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("class", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("class", "part").orderBy("piece"))
    return (keyed.withColumn("place", place).join(starts, ["class", "part"])
            .select("piece", "class", "length", (F.col("before") + F.col("place") - 1).alias("number")))


def _cut_leftovers(leftovers: DataFrame, first_sequence: int, tokens: int) -> DataFrame:
    """Lays pieces end to end and cuts them at full sequences, the rest at powers of two."""
    order = Window.orderBy("class", "number")
    total = F.sum("length").over(Window.partitionBy())
    laid = leftovers.select("piece", (F.sum("length").over(order) - F.col("length")).alias("a"),
                            F.sum("length").over(order).alias("b"), total.alias("total"))
    rest, full = F.col("total") % tokens, F.col("total") - F.col("total") % tokens
    powers = range(tokens.bit_length() - 1)
    borders = F.array((F.floor(F.col("a") / tokens) + 1) * tokens,
                      *[full + F.shiftleft(F.shiftright(rest, k), k) for k in powers])
    inside = F.filter(borders, lambda c: (c > F.col("a")) & (c < F.col("b")))
    starts = F.array_sort(F.array_distinct(F.concat(F.array("a"), inside)))
    cut = laid.select("piece", "a", "b", full.alias("full"), rest.alias("rest"), starts.alias("starts"),
                      F.posexplode(starts).alias("k", "start"))
    end = F.coalesce(F.get("starts", F.col("k") + 1), F.col("b"))
    in_rest = F.array_max(F.filter(F.array(F.lit(0).cast("long"), *[F.shiftleft(F.shiftright(F.col("rest"), k), k) for k in powers]),
                                   lambda c: F.col("full") + c <= F.col("start")))
    border = F.when(F.col("start") < F.col("full"), F.col("start") - F.col("start") % tokens).otherwise(F.col("full") + in_rest)
    return (cut.withColumn("border", border).select(
        "piece", (F.col("start") - F.col("a")).alias("skip"), (end - F.col("start")).alias("length"),
        (F.floor(F.col("border") / tokens) + F.bit_count(F.col("border") % tokens) + first_sequence).alias("sequence_id"),
        (F.col("start") - F.col("border")).alias("offset")))


def place_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, class_tokens: int = CLASS_TOKENS) -> DataFrame:
    """``sequence_id`` and ``offset`` for pieces given by ``piece`` (a unique number whose high bits
    name the task that wrote it) and ``length`` (1 to ``tokens``).

    A piece cut once more has several rows, with ``skip`` tokens before each and its own ``length``."""
    spark = pieces.sparkSession
    classed = pieces.select("piece", F.col("length").cast("long").alias("length"),
                            F.ceil(F.col("length") / class_tokens).cast("int").alias("class"))
    counts = np.zeros(tokens // class_tokens, dtype=np.int64)
    for row in classed.groupBy("class").count().collect():
        counts[row["class"] - 1] = row["count"]
    slots, placed, n_sequences = _slots(counts)
    numbered = materialize(_numbered(classed), label="numbered-pieces")
    ends = F.get(F.array(*[F.lit(int(n)) for n in placed]), F.col("class") - 1)
    inside = (F.col("number") >= F.col("first_rank")) & (F.col("number") < F.col("end_rank"))
    at = F.col("number") - F.col("first_rank")
    table = spark.createDataFrame(slots, SLOT_SCHEMA).withColumnRenamed("class", "slot_class")
    regular = (numbered.where(F.col("number") < ends).join(table, (F.col("class") == F.col("slot_class")) & inside)
               .select("piece", "length", (F.col("first_sequence") + F.floor(at / F.col("per_sequence"))).alias("sequence_id"),
                       (F.col("slot") + at % F.col("per_sequence")).alias("slot")))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    regular = regular.select("piece", F.lit(0).cast("long").alias("skip"), "length", "sequence_id", offset)
    return regular.unionByName(_cut_leftovers(numbered.where(F.col("number") >= ends), n_sequences, tokens))


def pack(documents: DataFrame, ranks: bytes, end_id: int = 1, tokens: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence: the id, ``start`` (tokens of the document
    before it), ``length``, ``doc_tokens`` (the document's tokens with the end mark),
    ``sequence_id``, ``offset`` and ``token_bytes`` (little-endian 32-bit ids).

    Pieces of a sequence follow each other without gaps. NULL and empty texts have the end mark
    alone. Rows with missing or repeated ids are documents of their own; other columns are ignored;
    an empty table has no sequences. ``tokens`` is a power of two from 16 on."""
    spark = documents.sparkSession
    coded = documents.select(F.col(id_col), token_bytes(spark, F.col(text_col), ranks, end_id).alias("bytes"))
    size = F.length("bytes") / ID_BYTES
    starts = F.sequence(F.lit(0).cast("long"), (size - 1).cast("long"), F.lit(tokens).cast("long"))
    cut = (coded.select(F.col(id_col), size.cast("long").alias("doc_tokens"), "bytes", F.explode(starts).alias("start"))
           .select(id_col, "doc_tokens", "start", F.substring("bytes", F.col("start") * ID_BYTES + 1, F.lit(tokens * ID_BYTES)).alias("bytes"))
           .withColumn("piece", F.monotonically_increasing_id()))
    path = fresh_folder(spark, "token-pieces")
    cut.withColumn("length", (F.length("bytes") / ID_BYTES).cast("int")).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)
    places = materialize(place_pieces(pieces.select("piece", "length"), tokens), label="piece-places")
    return (pieces.drop("length").join(places.hint("shuffle_hash"), "piece").select(
        id_col, (F.col("start") + F.col("skip")).alias("start"), "length", "doc_tokens", "sequence_id", "offset",
        F.substring("bytes", (F.col("skip") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int")).alias("token_bytes")))
