"""Tokens, hashed counts, IDF, encoding, and the fitted models' optimality and quality."""

import contextlib
import io
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkclassify.functions import text
from sparkclassify.functions.vectors import vector_entries
from sparkclassify.operators import cleaning
from sparkclassify.operators.features import fit_tabular_encoder
from sparkclassify.plans import census, comments, heart


def test_tokens_follow_single_whitespace_rules(spark):
    cases = [("A  b\nC, d ", ["a", "", "b", "c,", "d"]), (" x", ["", "x"]), ("", [""]), ("   ", []),
             (None, [""]), ("a b\tC\r\n", ["a b", "c"]), ("x\x0by\x0cz", ["x", "y", "z"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r["tokens"] for r in df.select(text.tokens(F.col("t")).alias("tokens")).collect()]
    assert got == [want for _, want in cases]


def test_hashing_matches_murmur3_buckets(spark):
    # MurmurHash3 x86-32, seed 42, UTF-8, modulo 2^18.
    df = spark.createDataFrame([(["a"],), (["abcd"],), (["héllo"],), ([""],)], "tokens array<string>")
    tf = text.add_term_counts(df)
    buckets = [r["tf"].indices.tolist() for r in tf.collect()]
    assert buckets == [[107107], [58828], [78331], [249180]]


def test_tfidf_example(spark):
    docs = spark.createDataFrame([("1", ["a", "a", "b"]), ("2", ["b"]), ("3", ["b", "c"])], "id string, tokens array<string>")
    tf = text.add_term_counts(docs)
    idf = text.fit_idf(tf)
    vals = {(r["id"], r["bucket"]): r["value"]
            for r in vector_entries(idf.transform(tf), "tfidf", ["id"], "bucket", "value", drop_zeros=False).collect()}
    a, b, c = 107107, tf.where("id = '2'").first()["tf"].indices[0], tf.where("id = '3'").first()["tf"].indices.tolist()
    assert round(vals[("1", a)], 4) == 1.3863
    assert vals[("2", b)] == 0.0
    c_bucket = [x for x in c if x != b][0]
    assert round(vals[("3", c_bucket)], 4) == 0.6931
    table = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in text.idf_table(tf).collect()}
    weights = idf.idf.toArray()
    for bucket, (df_, w) in table.items():
        assert math.isclose(weights[bucket], w) and df_ == idf.docFreq[bucket]
    assert math.isclose(weights[5], text.unseen_bucket_idf(3))


def test_index_and_one_hot_example(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "x string")
    enc = fit_tabular_encoder(train, ["x"], [])
    assert enc.categories["x"] == ["c", "a", "b"]
    test = spark.createDataFrame([("c",), ("b",), ("z",), (None,)], "x string")
    rows = enc.transform(test, with_label=False).collect()
    assert [r["x__index"] for r in rows] == [0.0, 2.0, 3.0, 3.0]
    assert [r["features"].size for r in rows] == [3] * 4
    assert [r["features"].toArray().tolist() for r in rows] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 0, 0]]


def test_label_index_rejects_unseen_class(spark):
    train = spark.createDataFrame([("x", "<=50K"), ("y", "<=50K"), ("x", ">50K")], "c string, income string")
    enc = fit_tabular_encoder(train, ["c"], [], "income")
    assert enc.label_classes == ["<=50K", ">50K"]
    bad = spark.createDataFrame([("x", "maybe")], "c string, income string")
    with pytest.raises(Exception):
        enc.transform(bad).collect()


def _objective_gradient(X, y, w, b, reg):
    std = X.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(X @ w + b)))
    g_w = X.T @ (p - y) / len(y) + reg * w * std ** 2
    g_b = np.mean(p - y)
    return np.concatenate([g_w, [g_b]])


def test_risk_model_is_the_regularized_optimum(spark, small_dir):
    fit = heart.fit_risk_model(cleaning.drop_incomplete(heart.checkups(spark, small_dir)))
    rows = fit.train.select("features", "label").collect()
    X = np.array([r["features"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows])
    g = _objective_gradient(X, y, fit.model.coefficients.toArray(), fit.model.intercept, heart.RISK_REG)
    assert np.linalg.norm(g) < 1e-6


def test_text_model_gradient_is_near_zero(spark, small_dir):
    valid = comments.valid_comments(spark, small_dir)
    tm = comments.fit_text_models(valid, ["toxic"])
    fit_ids = comments.cap_training_rows(spark, small_dir).select("id")
    rows = tm.features(valid.join(fit_ids, "id")).select("tfidf", "toxic").collect()
    X = np.array([r["tfidf"].toArray() for r in rows])
    y = np.array([float(r["toxic"]) for r in rows])
    used = X.std(axis=0, ddof=1) > 0
    model = tm.models["toxic"]
    w = model.coefficients.toArray()
    assert np.all(w[~used] == 0)
    g = _objective_gradient(X[:, used], y, w[used], model.intercept, comments.TEXT_REG)
    assert np.linalg.norm(g) < 1e-4


def test_single_class_label_scores_that_class(spark):
    docs = spark.createDataFrame([(f"{i:016x}", f"word{i % 5} text", 0, 1) for i in range(40)],
                                 "id string, comment_text string, never int, always int")
    tm = comments.fit_text_models(docs, ["never", "always"], n_buckets=1 << 10)
    scored = tm.score(docs).collect()
    assert {(r["label"], r["probability"], r["prediction"]) for r in scored} == {("never", 0.0, 0.0),
                                                                                ("always", 1.0, 1.0)}


def test_queue_scores_ignore_case(spark):
    docs = spark.createDataFrame([(f"{i:016x}", "Bad words here" if i % 3 == 0 else "kind words", i % 3 == 0)
                                  for i in range(60)], "id string, comment_text string, flag boolean")
    docs = docs.withColumn("flag", F.col("flag").cast("int"))
    tm = comments.fit_text_models(docs, ["flag"], n_buckets=1 << 12)
    q = spark.createDataFrame([("x1", "BAD WORDS HERE"), ("x2", "bad words here")], "id string, comment_text string")
    p = [r["probability"] for r in tm.score(q).orderBy("id").collect()]
    assert p[0] == p[1] and p[0] > 0.5


def test_plans_stay_in_the_jvm(spark, small_dir):
    """No Python UDF evaluation in the physical plans of the heavy queries."""
    for q in [comments.tokenize_comments, comments.term_bucket_counts, comments.idf_weights,
              census.census_feature_vectors, heart.keyed_train_test_split]:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            q(spark, small_dir).explain(mode="formatted")
        plan = buf.getvalue()
        assert "Scan parquet" in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_staging_refuses_targets_inside_sources(spark, small_dir, tmp_path):
    from sparkclassify.plans import inputs
    with pytest.raises(ValueError):
        inputs.stage_raw_inputs(spark, small_dir, {"heart_checkups": os.path.join(small_dir, "heart_checkups.parquet", "x")})
    target = str(tmp_path / "heart")
    first = inputs.stage_raw_inputs(spark, small_dir, {"heart_checkups": target}).first()
    again = inputs.stage_raw_inputs(spark, small_dir, {"heart_checkups": target}).first()
    assert first == again and first["n_rows"] == spark.read.parquet(target).count()


def test_model_comparison_and_forest_importance(spark, small_dir):
    comp = census.income_model_comparison(spark, small_dir).collect()
    assert sorted(r["model"] for r in comp) == ["decision_tree", "logistic_regression", "random_forest"]
    test = census.encode_survey(spark, small_dir).test
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    for r in comp:
        assert r["n_test"] == test.count() and r["accuracy"] > majority
        assert math.isclose(r["weighted_recall"], r["accuracy"])
    imp = census.forest_feature_importance(spark, small_dir).cache()
    names = census.feature_slot_names(spark, small_dir)
    assert imp.count() == names.count()
    assert math.isclose(imp.agg(F.sum("importance")).first()[0], 1.0, rel_tol=1e-9)
    assert sorted(r["rank"] for r in imp.collect()) == list(range(1, names.count() + 1))
    assert imp.select("slot", "name", "source_column").exceptAll(names).count() == 0


def test_depth_one_tree_matches_exhaustive_gini_search(spark, small_dir):
    """The root split of a depth-1 tree is the best Gini split over every feature and threshold."""
    import re
    from sparkclassify.operators import models as model_ops
    from sparkclassify.operators.features import assemble

    feats = ["age", "education", "male", "prevalentHyp", "currentSmoker", "diabetes"]
    complete = cleaning.drop_incomplete(heart.checkups(spark, small_dir))
    # A balanced label derived from the rows: older patients plus a key-based offset.
    data = complete.select(*[F.col(c).cast("double").alias(c) for c in feats],
                           ((F.col("age") + F.col("patient_id") % 17) > 58).cast("double").alias("label"))
    tree = model_ops.decision_tree(max_depth=1, max_bins=64).fit(assemble(data, feats))
    found = re.search(r"If \(feature (\d+) <= ([-0-9.E]+)\)", tree.toDebugString)
    assert found, tree.toDebugString
    spark_feature, spark_threshold = int(found.group(1)), float(found.group(2))

    rows = np.array(data.select(*feats, "label").collect(), dtype=float)
    X, y = rows[:, :-1], rows[:, -1]

    def gini(labels):
        if len(labels) == 0:
            return 0.0
        p = labels.mean()
        return 1 - p * p - (1 - p) * (1 - p)

    best = (-1.0, None, None)
    for j in range(X.shape[1]):
        for t in np.unique(X[:, j])[:-1]:
            left = X[:, j] <= t
            gain = gini(y) - left.mean() * gini(y[left]) - (1 - left.mean()) * gini(y[~left])
            if gain > best[0] + 1e-12:
                best = (gain, j, t)
    gain, j, t = best
    left_spark = X[:, spark_feature] <= spark_threshold
    spark_gain = gini(y) - left_spark.mean() * gini(y[left_spark]) - (1 - left_spark.mean()) * gini(y[~left_spark])
    assert math.isclose(spark_gain, gain, rel_tol=1e-9)
    assert spark_feature == j and np.array_equal(left_spark, X[:, j] <= t)


def test_tokens_split_only_at_the_six_separators_and_in_linear_time(spark):
    texts = ["a \u0085", "a \u2028", "a\u2029", "x" + " " * 80_000 + "y"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    got = {r.k: r.n for r in df.select("k", F.size(text.tokens(F.col("t"))).alias("n")).collect()}
    assert got == {0: 2, 1: 2, 2: 1, 3: 80_001}
