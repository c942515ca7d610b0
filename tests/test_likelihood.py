"""Unpenalized logistic regressions: optimum, limits and features without a coefficient."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from sparkclassify.plans import census, heart, risk
from sparkclassify.sources.tables import CHECKUP_FEATURES, CHECKUP_KEY


def table(spark, x, y):
    rows = [(Vectors.dense(v), float(c)) for v, c in zip(x.tolist(), y)]
    return spark.createDataFrame(rows, ["features", "label"]).repartition(3).cache()


def plain_newton(x, y, steps=30):
    """Coefficients (the intercept first) and standard errors on rows that do not separate."""
    x, b = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ b))
        inverse = np.linalg.inv((x * (p * (1 - p))[:, None]).T @ x)
        b = b + inverse @ (x.T @ (y - p))
    return b, np.sqrt(np.diag(inverse))


@pytest.fixture(scope="module")
def sample():
    random = np.random.default_rng(4)
    x = np.c_[random.normal(50, 9, 900), random.normal(size=900) * 1e-3, random.integers(0, 2, 900)]
    y = (random.random(900) < 1 / (1 + np.exp(4 - 0.06 * x[:, 0] - 300 * x[:, 1]))).astype(float)
    return x, y


def test_odds_ratios_do_not_depend_on_units_or_copies(spark, small_dir):
    raw = heart.checkups(spark, small_dir)
    found = {r.feature: r for r in risk.odds_ratios(raw).collect()}
    assert list(found) == CHECKUP_FEATURES
    scaled = raw.withColumn("glucose", raw["glucose"] / 18).union(raw.withColumn("glucose", raw["glucose"] / 18))
    for r in risk.odds_ratios(scaled).collect():
        factor = 18 if r.feature == "glucose" else 1
        assert np.isclose(np.log(r.odds_ratio), factor * np.log(found[r.feature].odds_ratio), rtol=1e-6, atol=1e-9)
        assert np.isclose(r.std_error, factor * found[r.feature].std_error, rtol=1e-6)
        assert r.ci_low < r.odds_ratio < r.ci_high


def test_odds_ratios_are_null_where_all_patients_share_an_outcome(spark, small_dir):
    healthy = heart.checkups(spark, small_dir).where("TenYearCHD = 0")
    assert {tuple(r)[1:] for r in risk.odds_ratios(healthy).collect()} == {(None,) * 4}
    assert CHECKUP_KEY not in risk.odds_ratios(healthy.limit(0)).columns


def test_no_column_less_beats_the_whole_income_model(spark, small_dir):
    rows = {r.left_out: r for r in census.income_column_ablation_job(spark, small_dir).collect()}
    assert len(rows) == 15 and rows["none"].log_loss_increase == 0
    assert min(r.log_loss_increase for r in rows.values()) > -1e-9
    accuracy = census.income_logistic_job(spark, small_dir).first()["accuracy"]
    assert abs(rows["none"].test_accuracy - accuracy) < 0.02


def test_the_income_model_holds_no_rows_in_memory(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *a: pytest.fail("rows are cached"))
    encoded = census.encode_survey(spark, tiny_dir)
    fit = census.fit_logistic(encoded)
    scored = fit.transform(encoded.test).select("label", "prediction", "probability").toPandas()
    assert ((scored["prediction"] == 1) == (scored["probability"].map(lambda p: p[1]) > 0.5)).all()
    assert (scored["label"] == scored["prediction"]).mean() > 0.6


def test_the_survey_is_not_copied_before_it_is_encoded(spark, tiny_dir, tmp_path):
    census.prepare_survey(spark, tiny_dir, str(tmp_path / "work"))
    assert [p.name for p in (tmp_path / "work").iterdir()] == ["parsed_lines"]
