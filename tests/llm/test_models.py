"""Toxicity, quality and language models: held-out accuracy and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkclassify.llm import jobs, language, quality, toxicity
from sparkclassify.llm.words import held_out, word_list

ODD_TEXTS = [(1, None), (2, ""), (3, "  \n"), (4, "12 34"), (5, "word " * 60000), (6, "x")]


def accuracy(scores, labels, column):
    joined = scores.where("held_out").join(labels, "doc_id").where(F.col(column).isNotNull())
    return joined.agg(F.avg((F.col("predicted") == F.col(column)).cast("double"))).first()[0]


def test_words_split_at_ascii_marks_only():
    assert word_list("Ab-c1 É_é x") == [b"ab", b"c1", "É".encode(), "é x".encode()]
    assert word_list(None) == word_list("") == []


def test_held_out_fold_is_a_fifth_by_checksum(spark):
    import zlib

    rows = spark.range(200).select("id", held_out("id").alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


def test_toxicity_finds_held_out_toxic_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = jobs.toxicity_scores(spark, folder)
    assert accuracy(scores, spark.read.parquet(f"{folder}/labels.parquet"), "toxic") > 0.97
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_toxicity_risk_allows_for_toxic_documents_among_the_unlabelled():
    # Bucket 7 marks toxic documents; a tenth of the unlabelled ones hold it too.
    toxic = [np.array([7, k % 5]) for k in range(50)]
    unlabelled = [np.array([k % 5, 7] if k % 10 == 0 else [k % 5]) for k in range(500)]
    model = toxicity.fit(toxic, unlabelled, prior=0.1)
    assert model.bias + model.weights[7] > 0 > model.bias + model.weights[:5].max()


def test_quality_is_learned_from_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = jobs.quality_scores(spark, folder)
    assert accuracy(scores, spark.read.parquet(f"{folder}/labels.parquet"), "quality") > 0.97


def test_language_of_held_out_documents(spark, small_dir):
    found = jobs.document_languages(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


@pytest.mark.parametrize("model", [
    toxicity.fit([], [], 0.0), quality.fit([], np.zeros(0)), language.fit([], [], [])])
def test_models_without_examples_still_score_every_text(spark, model):
    texts = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    column = model.identify(F.col("text"))["score"] if hasattr(model, "identify") else model.score(F.col("text"))
    scores = [r.score for r in texts.select(column.alias("score")).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def test_texts_without_letters_have_no_language(spark):
    shares = [np.array([1.0])] * 10
    model = language.fit([np.array([k % 2]) for k in range(10)], shares, ["a", "b"] * 5)
    texts = spark.createDataFrame([*ODD_TEXTS, (7, "½ ² ①")], "doc_id long, text string")
    found = {r.doc_id: r.found.lang for r in texts.select("doc_id", model.identify(F.col("text")).alias("found")).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 7)] == ["und"] * 5 and {found[5], found[6]} <= {"a", "b"}


def test_a_rare_language_is_learned(spark):
    """Three documents among 1,500 are more than a sample of 40 over all languages would hold."""
    rows = [(k, f"the house and the garden {k}", "en") for k in range(1500)]
    rows += [(k, "дом и сад у реки", "ru") for k in range(2000, 2003)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=40, least=20)
    assert model.languages == ["en", "ru"]
