"""Operators and pipeline stages on rows whose ids are missing or repeated."""

from collections import Counter

import pytest

import corpus_pipeline
from sparkclassify.llm import decontaminate, exact_dedup, repeats, simhash

PHRASE = " ".join(f"w{k}" for k in range(12))
GARDEN = "unrelated words about a green garden and its quiet pond"
RIVER = "the quick brown fox jumps over a lazy dog near old river banks"
# Made-up rows: (id, text). Ids 7 and 8 stand in two rows each.
ROWS = [(None, None), (None, "alpha beta gamma delta"), (None, f"x {PHRASE} y"), (None, GARDEN),
        (7, RIVER), (7, RIVER), (8, "first text of eight is here"), (8, f"{PHRASE} q"), (9, "something entirely other")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, PHRASE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(7, 0), (None, 1), (8, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "en", None, len(t or "")) for k, t in ROWS],
                                 "doc_id long, text string, lang string, source string, n_chars int")


def test_each_row_is_judged_by_its_own_text(spark, docs):
    items = spark.createDataFrame([(1, PHRASE)], "item_id long, text string")
    found = decontaminate.contamination(docs, items).collect()
    assert Counter((r.doc_id, r.n_hit) for r in found) == Counter((k, 12 if PHRASE in (t or "") else 0) for k, t in ROWS)
    cut = repeats.remove_repeats(docs, least=30).collect()
    twice = {RIVER: len(RIVER), f"x {PHRASE} y": len(PHRASE) + 1, f"{PHRASE} q": len(PHRASE) + 1}
    assert Counter((r.doc_id, r.n_removed) for r in cut) == Counter((k, twice.get(t, 0)) for k, t in ROWS)


def test_copies_with_missing_ids(spark):
    big = (1 << 60) + 1
    rows = spark.createDataFrame([(None, "a"), (big, "a"), (None, "b"), (5, "c")], "doc_id long, text string")
    marks = exact_dedup.mark_copies(rows).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in marks) == Counter(
        [(None, big, 2, False), (big, big, 2, True), (None, None, 1, True), (5, 5, 1, True)])
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(rows).collect()) == Counter(
        [(None, big), (big, big), (None, None), (5, 5)])


def test_stages_keep_clean_rows_and_one_of_each_copy(spark, docs, tables):
    stages = dict(corpus_pipeline.STAGES)
    every = Counter(ROWS)
    want = {"toxicity": every, "exact_dedup": Counter(set(ROWS)), "simhash_near_dedup": Counter(set(ROWS)),
            "benchmark_decontamination": Counter(row for row in ROWS if PHRASE not in (row[1] or ""))}
    for name, rows in want.items():
        result = stages[name](spark, docs, tables)
        assert result.columns == docs.columns
        assert Counter((r.doc_id, r.text) for r in result.collect()) == rows, name
    assert stages["byte_bpe"](spark, docs, tables).where("lossless").count() == len(ROWS)


def test_stages_on_an_empty_table(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
