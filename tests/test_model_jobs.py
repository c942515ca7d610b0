"""Tuning, retraining, rankings and the arrangement of rows for model fits."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from sparkclassify.operators import models, sampling
from sparkclassify.operators.running import running_totals
from sparkclassify.plans import census, comments, heart, retraining, risk, survey
from sparkclassify.sources.scratch import fresh_folder
from sparkclassify.sources.tables import COMMENT_LABELS


def test_running_totals_equal_a_plain_sum(spark):
    random = np.random.default_rng(1)
    rows = [(g, float(v), int(random.integers(0, 9))) for g in "ab" for v in np.unique(random.normal(size=500))]
    found = running_totals(spark.createDataFrame(rows, "g string, v double, n long").repartition(7), ["v"], ["n"], by=["g"])
    want = {(g, v): sum(n for h, w, n in rows if h == g and w <= v) for g, v, _ in rows}
    assert {(r.g, r.v): r.n_upto for r in found.collect()} == want


def test_fit_rows_do_not_depend_on_their_arrangement(spark):
    """A row that makes up a third of the table is spread over the partitions too."""
    rows = [(k % 50, f"c{k % 7}") if k % 3 else (1, "same") for k in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string")

    def arranged(df):
        placed = sampling.fit_partitions(df, 3000).withColumn("p", F.spark_partition_id())
        return [tuple(r) for r in placed.withColumn("i", F.monotonically_increasing_id()).orderBy("i").drop("i").collect()]

    first = arranged(df.repartition(2))
    assert first == arranged(df.orderBy(F.desc("a")).repartition(9)) and sorted(r[:2] for r in first) == sorted(rows)
    sizes = np.bincount([r[2] for r in first])
    assert sizes.max() < 1.5 * sizes.min()


def test_only_tables_in_few_partitions_are_moved_before_a_fit(spark):
    cores = spark.sparkContext.defaultParallelism
    assert sampling.spread(spark.range(99).coalesce(1)).rdd.getNumPartitions() == cores
    wide = spark.range(0, 99, 1, 3 * cores)
    assert sampling.spread(wide) is wide


def test_sums_for_the_driver_come_from_a_bounded_number_of_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert sampling.gathered(spark.range(0, 99, 1, 9 * cores)).rdd.getNumPartitions() == 2 * cores


def test_folds_are_written_without_sorting_the_rows(spark, tiny_dir, tmp_path):
    found = {r.fold: r.n_rows for r in census.random_split_unkeyed(spark, tiny_dir, str(tmp_path / "out")).collect()}
    drawn = spark.read.parquet(f"{tmp_path}/out/drawn")
    assert {r.fold: r["count"] for r in drawn.groupBy("fold").count().collect()} == found
    for fold in found:
        rows = spark.read.parquet(f"{tmp_path}/out/folds/fold={fold}")
        assert rows.exceptAll(drawn.where(F.col("fold") == fold).drop("fold")).isEmpty() and rows.count() == found[fold]


def fitted(spark, coefficients, classes=2):
    # Labels follow the features with the given weights, so that the fit finds them in this order.
    random = np.random.default_rng(2)
    x = random.normal(size=(600, len(coefficients)))
    y = (x @ np.array(coefficients) + random.normal(size=600) > 0).astype(float) + (classes > 2) * (x[:, 0] > 1)
    rows = spark.createDataFrame([(Vectors.dense(v), float(c)) for v, c in zip(x.tolist(), y)], ["features", "label"])
    from pyspark.ml.classification import LogisticRegression
    return LogisticRegression(regParam=0.1).fit(rows)


def test_coefficients_are_ranked_by_size(spark):
    found = models.coefficient_ranking(spark, fitted(spark, [0.5, -3.0, 1.5]), ["small", "large", "middle"])
    assert [r.feature for r in found.orderBy("rank").collect()] == ["large", "middle", "small"]
    tied = models.coefficient_ranking(spark, fitted(spark, [1.0]), ["x"]).first()
    assert tied["rank"] == 1 and tied.abs_coefficient == abs(tied.coefficient)


def test_equal_coefficients_are_ranked_by_name(spark):
    rows = spark.createDataFrame([(Vectors.dense([v, v]), float(v > 0)) for v in (-2.0, -1.0, 1.0, 2.0)], ["features", "label"])
    model = models.logistic(reg=0.5).fit(rows)
    found = models.coefficient_ranking(spark, model, ["b", "a"]).orderBy("rank").collect()
    if found[0].abs_coefficient == found[1].abs_coefficient:
        assert [r.feature for r in found] == ["a", "b"]


def test_models_with_more_classes_have_no_ranking(spark):
    with pytest.raises(ValueError, match="classes"):
        models.coefficient_ranking(spark, fitted(spark, [1.0, 2.0], classes=3), ["a", "b"])


def test_tuning_judges_training_patients_and_saves_the_choice(spark, tiny_dir):
    out = fresh_folder(spark, "tuning_test")
    rows = {r.reg_param: r for r in risk.risk_tuning_job(spark, tiny_dir, out).collect()}
    best = min(rows.values(), key=lambda r: (r.cv_log_loss, -r.reg_param))
    assert set(rows) == {0.001, 0.01, 0.1, 1.0} and [r.selected for r in rows.values()].count(True) == 1 and best.selected
    assert {r.reg_param for r in rows.values() if r.test_auc is not None} == {best.reg_param}
    judged = spark.read.parquet(f"{out}/out_of_part_scores").where(F.col("reg_param") == best.reg_param).collect()
    assert len(judged) == best.n_train == spark.read.parquet(f"{out}/rows").where("fold = 'train'").count()
    loss = -sum(math.log(r.probability if r.label else 1 - r.probability) for r in judged) / len(judged)
    assert math.isclose(loss, best.cv_log_loss, rel_tol=1e-9)
    positive = [r.probability for r in judged if r.label]
    negative = [r.probability for r in judged if not r.label]
    pairs = sum((a > b) + 0.5 * (a == b) for a in positive for b in negative)
    assert math.isclose(pairs / len(positive) / len(negative), best.cv_auc, rel_tol=1e-9)
    assert LogisticRegressionModel.load(f"{out}/model").numFeatures == 15


def test_thresholds_and_tenths_cover_the_scored_patients(spark, tiny_dir):
    scored = heart.score_checkups(spark, tiny_dir).collect()
    n_cases = sum(r.TenYearCHD for r in scored)
    for r in risk.risk_threshold_report(spark, tiny_dir).collect():
        flagged = [s for s in scored if s.probability > r.threshold_pct / 100]
        assert (r.n_patients, r.n_cases, r.n_flagged, r.n_found) == (
            len(scored), n_cases, len(flagged), sum(s.TenYearCHD for s in flagged))
    groups = risk.risk_calibration_report(spark, tiny_dir).orderBy("risk_group").collect()
    scored.sort(key=lambda s: (s.probability, s.patient_id))
    for r in groups:
        part = [s for i, s in enumerate(scored) if 10 * i // len(scored) + 1 == r.risk_group]
        assert (r.n_patients, r.n_cases) == (len(part), sum(s.TenYearCHD for s in part))
        assert math.isclose(r.mean_predicted, sum(s.probability for s in part) / len(part), rel_tol=1e-9)


def test_retraining_adds_early_ratings_and_saves_the_models(spark, tiny_dir):
    out = fresh_folder(spark, "retraining_test")
    rows = {(r.label, r.model_set): r for r in retraining.comment_retraining_job(spark, tiny_dir, out).collect()}
    assert set(rows) == {(c, s) for c in COMMENT_LABELS for s in ("base", "retrained")}
    rated = retraining.rated_comments(comments.comment_queue(spark, tiny_dir), comments.queue_labels(spark, tiny_dir))
    early = rated.where("date_trunc('day', posted_at) < '2026-12-01'").count()
    one = rows["toxic", "retrained"]
    assert one.n_fitted == rows["toxic", "base"].n_fitted + early and one.n_test == rated.count() - early
    again = comments.TextModels.load(f"{out}/models").score(rated)
    assert again.count() == 6 * rated.count()


def test_group_errors_add_up_to_the_holdout(spark, tiny_dir):
    rows = survey.income_group_audit(spark, tiny_dir).collect()
    totals = {c: (sum(r.n_test for r in rows if r.column_name == c), sum(r.accuracy * r.n_test for r in rows if r.column_name == c))
              for c in ("sex", "race")}
    assert totals["sex"][0] == totals["race"][0] and math.isclose(totals["sex"][1], totals["race"][1])
