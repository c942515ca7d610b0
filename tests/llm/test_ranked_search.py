"""Ranked search against SQL over the same tables and against scores worked out one by one."""

import math
import re
from collections import Counter

import duckdb
import pytest

from sparkclassify.llm import jobs, ranked_search, reference_sql

DOCUMENTS = "doc_id long, text string, score long, rank int"  # the last two clash with result columns
ITEMS = "item_id long, text string, doc_id long"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rows_equal_reference_sql(spark, data_root, scale):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_root}/{scale}/{name}.parquet')")
    found = jobs.ranked_documents(spark, f"{data_root}/{scale}").select("item_id", "rank", "doc_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(reference_sql.RANKED_DOCUMENTS).fetchall())


def brute_force(documents, items, k):
    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counted = [(doc_id, Counter(words(text))) for doc_id, text in documents if words(text)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    result = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in words(text) if c[t])
            if score:
                scores.append((-score, doc_id))
        result[item_id] = [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]
    return result


def test_fragments_and_skipping_lose_no_document(spark):
    """Many documents of few words give long lists, ties and several blocks per fragment."""
    documents = [(k, " ".join(f"w{(k * j * j + j) % (7 + j * 11)}" for j in range(1, 2 + k % 9))) for k in range(900)]
    documents += [(2000, None), (2001, ""), (2002, "?!"), (2003, "w1 " * 30000), (2004, "É w2 É w3"), (2005, "É w2 É w3")]
    items = [(1, "w1 w2 w3"), (2, "w5 W5 w5 w9"), (3, None), (4, "unknown words"), (5, "É"), (6, " ".join(f"w{k}" for k in range(60)))]
    index = ranked_search.build_index(spark.createDataFrame([(*d, 5, 6) for d in documents], DOCUMENTS).repartition(3))
    found = {}
    for r in ranked_search.search_index(index, spark.createDataFrame([(*i, 7) for i in items], ITEMS), k=7).orderBy("rank").collect():
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
    assert found == {item: best for item, best in brute_force(documents, items, 7).items() if best}


def test_missing_ids_come_last_among_equals(spark):
    documents = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (9, "c c d")], "doc_id long, text string")
    index = ranked_search.build_index(documents)
    found = ranked_search.search_index(index, spark.createDataFrame([(None, "a"), (None, "a")], "item_id long, text string"))
    assert [(r.item_id, r["rank"], r.doc_id) for r in found.orderBy("rank").collect()] == [(None, 1, 3), (None, 2, 3), (None, 3, None)]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search_index(ranked_search.build_index(none), items).count() == 0
    some = ranked_search.build_index(spark.createDataFrame([(1, "a")], "doc_id long, text string"))
    assert ranked_search.search_index(some, items.where("false")).count() == 0
