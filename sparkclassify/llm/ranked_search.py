"""Ranked search: the best documents for each of many queries, by exact integer term weights.

The index is cut into fragments of bounded text size. A fragment holds, for each of its terms,
the documents and the number of occurrences, with documents numbered by rising id. Every
fragment finds its own best documents for all queries, and the best of those are the result.

Within a fragment, lists are merged in two ways. Short lists are worked off term by term into
one array of summed scores. That array then stands for a single list, with a bound per block
of documents like the long lists have, and all of them are read side by side in the order of
the documents. A block is skipped when its bounds together cannot beat the worst of the best
documents so far, which for most queries leaves few blocks of the long lists to read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkclassify.llm.decontaminate import exact_words
from sparkclassify.llm.words import WORD_BYTES
from sparkclassify.sources.scratch import materialize

FRAGMENT_BYTES = 8 << 20
SPLIT_BYTES = 1 << 20
BLOCK_DOCUMENTS = 128
QUERY_TERMS = 1 << 20  # terms of all queries that are searched at once
INDEX_SCHEMA = "fragment long, term string, docs array<int>, counts array<int>, ids array<long>"


class _TermNumbers(dict):
    """Numbers terms in the order of their first occurrence."""

    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


def _terms(text: str, numbers: _TermNumbers) -> np.ndarray:
    """Term numbers of the whole text, split a bounded stretch at a time."""
    data, found, at = text.encode("utf-8", "replace").translate(WORD_BYTES), [], 0
    while at < len(data):
        end = data.find(b" ", at + SPLIT_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def _fragment(number: int, ids: list[int | None], texts: list[np.ndarray], terms: _TermNumbers) -> Iterator[pa.RecordBatch]:
    """Index rows of some documents. The row of the empty term holds their ids and lengths."""
    order = sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0))
    lengths = np.array([len(texts[k]) for k in order], dtype=np.int64)
    codes = np.concatenate([texts[k] for k in order]).astype(np.int64)
    pairs, counts = np.unique(codes * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    ends = np.searchsorted(pairs, np.arange(len(terms) + 1) * len(ids))
    none = np.zeros(len(terms) + 1, dtype=np.int32)
    yield pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int64()), pa.array([""]), _lists(np.arange(len(ids)), np.array([0, len(ids)]), pa.int32()),
         _lists(lengths, np.array([0, len(ids)]), pa.int32()), pa.array([[ids[k] for k in order]], pa.list_(pa.int64()))],
        ["fragment", "term", "docs", "counts", "ids"])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(terms), number)), pa.array(list(terms), pa.binary()).cast(pa.string()),
         _lists(pairs % len(ids), ends, pa.int32()), _lists(counts, ends, pa.int32()),
         _lists(np.zeros(0), none, pa.int64())],
        ["fragment", "term", "docs", "counts", "ids"])


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes and returns the index of all terms of all documents that have any."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        ids, texts, terms, size = [], [], _TermNumbers(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = _terms(text.as_py() or "", terms)
                if len(found):
                    ids.append(doc_id.as_py())
                    texts.append(found)
                    size += 6 * len(found)
                if size >= FRAGMENT_BYTES:
                    yield from _fragment(number, ids, texts, terms)
                    number += 1
                    ids, texts, terms, size = [], [], _TermNumbers(), 0
        if ids:
            yield from _fragment(number, ids, texts, terms)

    rows = documents.select(F.col(id_col).cast("long"), F.col(text_col))
    return materialize(rows.mapInArrow(index, INDEX_SCHEMA), label="term-index")


class _Fragment:
    """Postings of one fragment, sorted by term and document, with bounds per block of documents."""

    def __init__(self, rows: pa.Table, n_documents: int, n_terms: int):
        terms = rows["term"].to_pylist()
        head = terms.index("")
        self.ids = rows["ids"].combine_chunks()[head].values
        lengths = rows["counts"].combine_chunks()[head].values.to_numpy()
        self.place = {term: k for k, term in enumerate(terms) if k != head}
        docs, counts = rows["docs"].combine_chunks(), rows["counts"].combine_chunks()
        sizes = docs.value_lengths().to_numpy()
        self.docs = docs.flatten().to_numpy()
        times = counts.flatten().to_numpy().astype(np.int64)
        allowance = np.array([25 + 75 * n * n_documents // n_terms for n in lengths.tolist()], dtype=np.int64)
        self.gain = 1_000_000_000 * times // (1000 * times + 8 * allowance[self.docs])
        self.n = len(lengths)
        self.n_blocks = -(-self.n // BLOCK_DOCUMENTS)
        self.ends = np.append(0, np.cumsum(sizes))
        cells = np.repeat(np.arange(len(terms)), sizes) * self.n_blocks + self.docs // BLOCK_DOCUMENTS
        self.cuts = np.searchsorted(cells, np.arange(len(terms) * self.n_blocks + 1))
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        self.bounds = np.zeros((len(terms), self.n_blocks), dtype=np.int64)
        self.bounds.ravel()[cells[starts]] = np.maximum.reduceat(self.gain, starts)

    def best(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``k`` highest scores above 0, best first, and their scores."""
        sizes = self.ends[places + 1] - self.ends[places]
        order = np.argsort(sizes, kind="stable")
        places, weights, sizes = places[order], weights[order], sizes[order]
        n_short = int(np.searchsorted(np.cumsum(sizes), self.n))  # together no longer than one full list
        summed = np.zeros(self.n_blocks * BLOCK_DOCUMENTS, dtype=np.int64)
        for place, weight in zip(places[:n_short], weights[:n_short]):
            a, b = self.ends[place], self.ends[place + 1]
            summed[self.docs[a:b]] += weight * self.gain[a:b]
        long, long_weights = places[n_short:], weights[n_short:]
        bound = summed.reshape(self.n_blocks, -1).max(axis=1) + long_weights @ self.bounds[long]
        # The k-th highest sum of the short lists alone is reached by k documents already.
        worst = max(0, int(np.partition(summed, -k)[-k]) - 1) if len(summed) >= k else 0
        docs, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for block in range(self.n_blocks):
            if bound[block] <= worst:
                continue
            first = block * BLOCK_DOCUMENTS
            here = summed[first:first + BLOCK_DOCUMENTS].copy()
            for place, weight in zip(long, long_weights):
                a, b = self.cuts[place * self.n_blocks + block:][:2]
                here[self.docs[a:b] - first] += weight * self.gain[a:b]
            better = np.flatnonzero(here > worst)
            docs, scores = np.append(docs, better + first), np.append(scores, here[better])
            kept = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[kept], scores[kept]
            if len(scores) == k:
                worst = max(worst, int(scores[-1]))
        return docs, scores


def _search(index: DataFrame, wanted: pa.Table, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The best documents of every fragment for the given query terms."""
    wanted = wanted.sort_by("query")
    queries, starts = np.unique(wanted["query"].to_numpy(), return_index=True)
    ends, terms, weights = np.append(starts[1:], len(wanted)), wanted["term"].to_pylist(), wanted["weight"].to_numpy()

    def search(rows: pa.Table) -> pa.Table:
        fragment = _Fragment(rows, n_documents, n_terms)
        found = [([], [], [])]
        for query, a, b in zip(queries, starts, ends):
            here = [(fragment.place[terms[i]], weights[i]) for i in range(a, b) if terms[i] in fragment.place]
            if here:
                docs, scores = fragment.best(*map(np.array, zip(*here)), k)
                found.append((np.full(len(docs), query), docs, scores))
        query, docs, scores = (np.concatenate(column).astype(np.int64) for column in zip(*found))
        return pa.table({"query": query, "doc_id": fragment.ids.take(pa.array(docs)), "score": scores})

    return index.groupBy("fragment").applyInArrow(search, "query long, doc_id long, score long")


def search_index(index: DataFrame, items: DataFrame, k: int = 10, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Up to ``k`` documents with a score above 0 for each item: the item's id, ``rank`` (from
    1), ``doc_id`` and ``score``; equal scores by rising document id, missing ids last.

    Items are taken as often as they differ in id or text; items without terms have no rows.
    Queries are searched in blocks, so that a task holds one fragment and one block of them."""
    queries = materialize(items.select(F.col(id_col), F.col(text_col).alias("text")).distinct()
                          .withColumn("query", F.monotonically_increasing_id()), label="queries")
    terms = materialize(queries.select("query", F.explode(exact_words(F.col("text"))).alias("term"))
                        .groupBy("query", "term").agg(F.count("*").alias("times")), label="query-terms")
    totals = index.where("term = ''").agg(
        F.sum(F.size("docs")).alias("documents"),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("terms")).first()
    n_documents, n_terms = totals["documents"] or 0, totals["terms"] or 0
    used = materialize(index.join(terms.select("term").distinct(), "term", "left_semi")
                       .unionByName(index.where("term = ''")), label="query-postings")
    frequency = used.where("term <> ''").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    rarity = F.floor(1000 * F.ln(F.lit(2.0 * n_documents + 2) / (2 * F.col("df") + 1)))
    weighted = materialize(terms.join(frequency, "term").select("query", "term", (F.col("times") * rarity).alias("weight"))
                           .where("weight > 0"), label="query-weights")
    n_blocks = max(1, math.ceil(weighted.count() / QUERY_TERMS))
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    found = None
    for number in range(n_blocks):
        part = _search(used, weighted.where(block == number).toArrow(), n_documents, n_terms, k)
        found = part if found is None else found.unionByName(part)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .join(queries.select("query", F.col(id_col)), "query").select(id_col, "rank", "doc_id", "score"))
