"""Turns the documents table into token ids for training, in five filtering steps.

Each stage takes the session, the documents that the stage before it kept and the folder
of tables, and decides on its own input alone. All but the last return the columns of
documents. Every row is judged by itself, also where ids are missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.llm import byte_bpe, decontaminate, exact_dedup, simhash, toxicity
from sparkclassify.llm.rows import ROW_ID, document_rows
from sparkclassify.llm.words import held_out
from sparkclassify.sources.scratch import materialize
from sparkclassify.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.learn(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    return docs.where(model.score(F.col("text")) < 0.5)


def _without(rows: DataFrame, dropped: DataFrame, columns: list[str]) -> DataFrame:
    """Few rows are dropped as a rule, so their ids are what is sent around, not the texts."""
    return rows.join(dropped.select(ROW_ID), ROW_ID, "left_anti").select(*columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text the one with the largest id."""
    rows = document_rows(docs).documents
    return _without(rows, exact_dedup.mark_copies(rows, ROW_ID).where("not kept"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group the document with the smallest id."""
    rows = document_rows(docs).documents
    groups = simhash.near_duplicate_groups(rows, shingle_words=3, max_bits=3, id_col=ROW_ID)
    return _without(rows, groups.where(F.col(ROW_ID) != F.col("component_id")), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    rows = document_rows(docs).documents
    found = decontaminate.contamination(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW_ID)
    return _without(rows, found.where("contaminated"), docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document; ``lossless`` tells whether they decode to its text."""
    ranks = byte_bpe.read_ranks()
    coded = docs.withColumn("token_ids", byte_bpe.encode_text(spark, F.col("text"), ranks))
    decoded = byte_bpe.decode_ids(spark, F.col("token_ids"), ranks)
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (decoded == F.coalesce("text", F.lit("")).cast("binary")).alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), label=name)
    return STAGES[-1][1](spark, docs, sf_dir)
