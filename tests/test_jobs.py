"""End-to-end jobs: quality bars, side tables and agreement with MLlib evaluators."""

import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from sparkclassify.operators import cleaning
from sparkclassify.plans import comments, heart
from sparkclassify.sources.scratch import fresh_folder
from sparkclassify.sources.tables import COMMENT_LABELS


def test_comment_job_quality_and_side_tables(spark, small_dir):
    out = fresh_folder(spark, "comment_job_test")
    scores = comments.comment_toxicity_job(spark, small_dir, out).cache()
    valid = comments.valid_comments(spark, small_dir)
    assert scores.count() == valid.count() * len(COMMENT_LABELS)
    assert scores.select("id", "label").distinct().count() == scores.count()
    fitted = scores.join(comments.cap_training_rows(spark, small_dir), "id")
    for label in COMMENT_LABELS:
        rows = fitted.where(F.col("label") == label)
        n = rows.count()
        acc = rows.where(F.col("actual") == F.col("prediction")).count() / n
        majority = max(rows.where(F.col("actual") == 1).count(), rows.where(F.col("actual") == 0).count()) / n
        assert acc >= majority - 0.02, label
    assert scores.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    n_rows = comments.talk_comments(spark, small_dir).count()
    assert quarantine.agg(F.sum("n_rows")).first()[0] + valid.count() == n_rows
    assert spark.read.parquet(f"{out}/hierarchy_violations").count() == \
        comments.label_hierarchy_violations(spark, small_dir).count()
    idf = spark.read.parquet(f"{out}/idf_weights")
    assert idf.where(F.col("doc_freq") > valid.count()).count() == 0


def test_queue_auc_beats_chance(spark, small_dir):
    m = comments.queue_label_metrics(spark, small_dir).collect()
    assert len(m) == len(COMMENT_LABELS)
    for r in m:
        if r["n_positive"] >= 20 and r["n_rated"] - r["n_positive"] >= 20:
            assert r["auc"] > 0.5, r["label"]
        assert math.isclose(r["weighted_recall"], r["accuracy"])


def test_heart_job_metrics_equal_mllib(spark, small_dir):
    out = fresh_folder(spark, "heart_job_test")
    row = heart.heart_risk_job(spark, small_dir, out).first()
    raw = heart.checkups(spark, small_dir)
    assert row["n_rows"] == raw.count()
    assert row["n_complete"] == cleaning.drop_incomplete(raw).count()
    assert row["n_train"] + row["n_test"] == row["n_complete"]
    fit = heart.fit_risk_model(cleaning.drop_incomplete(raw))
    scored = fit.model.transform(fit.test)
    for name, col in [("accuracy", "accuracy"), ("f1", "weighted_f1"),
                      ("weightedPrecision", "weighted_precision"), ("weightedRecall", "weighted_recall")]:
        want = MulticlassClassificationEvaluator(metricName=name).evaluate(scored)
        assert math.isclose(row[col], want, rel_tol=1e-9), name
    ranking = spark.read.parquet(f"{out}/coefficients")
    assert sorted(r["rank"] for r in ranking.collect()) == list(range(1, 16))
    audit = spark.read.parquet(f"{out}/null_audit")
    assert audit.agg(F.sum("n_null")).first()[0] == row["n_null_cells"]


def test_scores_need_no_refit_for_repeats(spark, small_dir):
    """Copies of a patient share a fold, so test rows never reach the fit."""
    folds = heart.keyed_train_test_split(spark, small_dir)
    assert folds.groupBy("patient_id").count().where("count > 1").count() == 0
    scored = heart.score_checkups(spark, small_dir)
    train_ids = folds.where(F.col("fold") == "train").select("patient_id")
    assert scored.join(train_ids, "patient_id").count() == 0
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert scored.where(F.abs(F.col("probability") - F.col("positive_probability")) > 1e-6).count() == 0


def test_queue_auc_equals_pairwise_count(spark, small_dir):
    """The distributed AUC equals a brute-force count over all (positive, negative) pairs."""
    scores = comments.queue_scoring_job(spark, small_dir)
    truth = comments.rated_labels(comments.queue_labels(spark, small_dir), comments.comment_queue(spark, small_dir))
    got = {r["label"]: r["auc"] for r in comments.label_metrics(scores, truth).collect()}
    joined = scores.join(truth, ["id", "label"]).select("label", "probability", "actual").collect()
    for label in COMMENT_LABELS:
        pos = [r["probability"] for r in joined if r["label"] == label and r["actual"] == 1]
        neg = [r["probability"] for r in joined if r["label"] == label and r["actual"] == 0]
        if not pos or not neg:
            assert got[label] is None
            continue
        want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert math.isclose(got[label], want, rel_tol=1e-12), label


def test_a_label_without_ratings_keeps_its_row(spark):
    scores = spark.createDataFrame([("a", c, 0.9, 1.0) for c in COMMENT_LABELS],
                                   "id string, label string, probability double, prediction double")
    ratings = spark.createDataFrame([("a", *[-1 if c == "threat" else 1 for c in COMMENT_LABELS])],
                                    "id string, " + ", ".join(f"{c} int" for c in COMMENT_LABELS))
    rows = comments.label_metrics(scores, comments.rated_labels(ratings, scores)).collect()
    assert {r.label: (r.n_rated, r.n_positive, r.accuracy) for r in rows} == {
        c: (0, 0, None) if c == "threat" else (1, 1, 1.0) for c in COMMENT_LABELS}


def test_random_split_query_bounds(spark, small_dir):
    from sparkclassify.plans import census
    counts = {r["fold"]: r["n_rows"] for r in census.random_split_unkeyed(spark, small_dir).collect()}
    n = census.census_train(spark, small_dir).count()
    assert set(counts) == {"train", "validation"} and sum(counts.values()) == n
    assert abs(counts["validation"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_approx_quartiles_have_near_exact_ranks(spark, small_dir):
    approx = {r["column_name"]: r for r in heart.describe_checkups_approx(spark, small_dir).collect()}
    exact = {r["column_name"]: r for r in heart.describe_checkups(spark, small_dir).collect()}
    raw = heart.checkups(spark, small_dir)
    assert set(approx) == set(exact)
    for name, row in approx.items():
        assert row["count"] == exact[name]["count"]
        for stat in ["mean", "stddev", "min", "max"]:
            assert math.isclose(row[stat], exact[name][stat], rel_tol=1e-9), (name, stat)
        values = sorted(v for (v,) in raw.select(F.col(name).cast("double")).collect()
                        if v is not None and v == v)
        n = len(values)
        for p, q in [(0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])]:
            assert q in values
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1, (name, p)


def test_income_jobs_counts_and_quality(spark, small_dir):
    from sparkclassify.plans import census
    from sparkclassify.sources.csv import parse_record_lines, quarantine_lines
    row = census.income_logistic_job(spark, small_dir).first()
    raw = census.census_train(spark, small_dir)
    assert row["n_train"] + row["n_skipped_train"] == raw.count()
    assert row["n_test"] == census.prepare(parse_record_lines(census.census_lines(spark, small_dir))).count()
    assert row["n_bad_test_lines"] == quarantine_lines(census.census_lines(spark, small_dir)) \
        .where(F.col("reason") == "field_count").count()
    test = census.encode_survey(spark, small_dir).test
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert row["accuracy"] > majority
    trees = {r["model"]: r for r in census.income_tree_comparison_job(spark, small_dir).collect()}
    assert set(trees) == {"random_forest", "decision_tree"}
    for r in trees.values():
        assert r["n_test"] == row["n_test"] and r["accuracy"] >= majority
        assert math.isclose(r["weighted_recall"], r["accuracy"])


def test_standardized_ranking_uses_fit_row_deviation(spark, small_dir):
    ranking = {r["feature"]: r for r in heart.standardized_coefficient_ranking(spark, small_dir).collect()}
    coefs = {r["feature"]: r["coefficient"] for r in heart.logistic_checkups(spark, small_dir).collect()}
    fit = heart.fit_risk_model(cleaning.drop_incomplete(heart.checkups(spark, small_dir)))
    for name, r in ranking.items():
        std = fit.train.agg(F.stddev_samp(F.col(name).cast("double"))).first()[0]
        assert math.isclose(r["std"], std, rel_tol=1e-12)
        assert math.isclose(r["coefficient"], coefs[name], rel_tol=1e-9)
        assert math.isclose(r["importance"], abs(r["coefficient"]) * std, rel_tol=1e-12)
    ordered = sorted(ranking.values(), key=lambda r: r["rank"])
    assert all(a["importance"] >= b["importance"] for a, b in zip(ordered, ordered[1:]))
