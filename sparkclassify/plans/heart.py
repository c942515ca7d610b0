"""Heart-study checkups: missing-value audit, complete cases, keyed split, risk model.

The risk model is L2 logistic regression (strength 0.1) on the 15 checkup
measurements, fitted on complete checkups of the train fold; patients go to
train or test by a seeded md5 of their id, so every copy of a patient shares a
fold and the split never depends on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.operators import cleaning, metrics, models, profiling, sampling
from sparkclassify.operators.features import assemble
from sparkclassify.functions.vectors import vector_entries
from sparkclassify.sources.scratch import fresh_folder, materialize, write_tables
from sparkclassify.sources.tables import (CHECKUP_FEATURES, CHECKUP_GAPPY, CHECKUP_KEY, CHECKUP_LABEL,
                                          read_table)

RISK_REG = 0.1
SEED = sampling.DEFAULT_SEED


def checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "heart_checkups")


def checkup_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkups missing (NULL or NaN) any gappy measurement, naming which ones."""
    return cleaning.rows_with_missing(checkups(spark, data_dir), CHECKUP_GAPPY)


def complete_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkups with no NULL or NaN anywhere; repeated rows kept; nothing imputed."""
    return cleaning.drop_incomplete(checkups(spark, data_dir))


def complete_case_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.complete_case_retention(checkups(spark, data_dir))


def dedupe_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per patient with the number of exported copies."""
    return cleaning.dedupe_copies(checkups(spark, data_dir), CHECKUP_KEY)


def describe_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = cleaning.select_columns(checkups(spark, data_dir), exclude=[CHECKUP_KEY])
    return profiling.describe_numeric(measures, measures.columns, exact=True)


def describe_checkups_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = cleaning.select_columns(checkups(spark, data_dir), exclude=[CHECKUP_KEY])
    return profiling.describe_numeric(measures, measures.columns, exact=False)


def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """(patient_id, fold, n_rows): the fold of every patient and its input row count."""
    return (checkups(spark, data_dir).groupBy(CHECKUP_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(CHECKUP_KEY, sampling.keyed_fold(F.col(CHECKUP_KEY), SEED).alias("fold"), "n_rows"))


def with_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", sampling.keyed_fold(F.col(CHECKUP_KEY), SEED))


def assemble_checkups(df: DataFrame) -> DataFrame:
    """Checkups with the 15-slot feature vector and a double label."""
    return assemble(df, CHECKUP_FEATURES).withColumn("label", F.col(CHECKUP_LABEL).cast("double"))


def assemble_checkup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(patient_id, slot, value) of each complete patient's feature vector, zeros left out."""
    complete = cleaning.drop_incomplete(checkups(spark, data_dir)).dropDuplicates([CHECKUP_KEY])
    return vector_entries(assemble_checkups(complete), "features", [CHECKUP_KEY])


@dataclass
class RiskFit:
    model: LogisticRegressionModel
    train: DataFrame
    test: DataFrame


def fit_risk_model(complete: DataFrame, max_iter: int = 200, tol: float = 1e-12) -> RiskFit:
    """Fit on the train fold of complete checkups; test rows never reach the fit."""
    folded = with_fold(complete)
    train = assemble_checkups(folded.where(F.col("fold") == "train"))
    test = assemble_checkups(folded.where(F.col("fold") == "test"))
    model = models.logistic(reg=RISK_REG, max_iter=max_iter, tol=tol).fit(train)
    return RiskFit(model, train, test)


def complete_rows(raw: DataFrame) -> DataFrame:
    """Complete checkups, arranged so that a fit uses every core however few files there are."""
    return sampling.fit_partitions(cleaning.drop_incomplete(raw), raw.count())


def _risk_fit(spark: SparkSession, data_dir: str) -> RiskFit:
    return fit_risk_model(complete_rows(checkups(spark, data_dir)))


def logistic_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, coefficient) of the risk model, with '(intercept)'."""
    fit = _risk_fit(spark, data_dir)
    return models.coefficient_table(spark, fit.model, CHECKUP_FEATURES)


def score_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete test-fold patients (one row each) with probability and predicted class."""
    fit = _risk_fit(spark, data_dir)
    test = fit.test.dropDuplicates([CHECKUP_KEY])
    return fit.model.transform(test).select(CHECKUP_KEY, CHECKUP_LABEL, *models.scored_columns())


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _risk_fit(spark, data_dir)
    return models.coefficient_ranking(spark, fit.model, CHECKUP_FEATURES).select(
        "feature", "coefficient", "abs_coefficient", "rank")


def standardized_coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _risk_fit(spark, data_dir)
    stds = models.feature_stds(fit.train, CHECKUP_FEATURES)
    return models.coefficient_ranking(spark, fit.model, CHECKUP_FEATURES, stds).select(
        "feature", "coefficient", "std", "importance", "rank")


def heart_risk_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit, clean, split, fit and evaluate; side tables written under ``output_dir``."""
    return risk_report(checkups(spark, data_dir), output_dir or fresh_folder(spark, "heart_risk_job"))


def risk_report(raw: DataFrame, out: str) -> DataFrame:
    """The risk job over checkups from any source.

    Writes ``null_audit`` (per-column NULL counts), ``retention``, ``coefficients``
    (ranking) and ``metrics``; returns the metrics row read back from storage.
    """
    spark = raw.sparkSession
    write_tables({f"{out}/null_audit": profiling.column_null_counts(raw, "heart_checkups"),
                  f"{out}/retention": profiling.complete_case_retention(raw),
                  f"{out}/complete": complete_rows(raw)})
    audit = spark.read.parquet(f"{out}/null_audit")
    retention = spark.read.parquet(f"{out}/retention")
    complete = spark.read.parquet(f"{out}/complete")
    fit = fit_risk_model(complete)
    models.coefficient_ranking(spark, fit.model, CHECKUP_FEATURES) \
        .write.mode("errorifexists").parquet(f"{out}/coefficients")

    scored = fit.model.transform(fit.test)
    m = metrics.classification_metrics(scored, "label", "prediction")
    n_complete = retention.select("n_complete").scalar()
    n_train = complete.select(F.count_if(sampling.keyed_fold(F.col(CHECKUP_KEY), SEED) == "train")).scalar()
    return materialize(m.select(
        retention.select("n_rows").scalar().alias("n_rows"), audit.select(F.sum("n_null")).scalar().cast("long").alias("n_null_cells"),
        n_complete.alias("n_complete"), n_train.alias("n_train"), (n_complete - n_train).alias("n_test"),
        "accuracy", "weighted_f1", "weighted_precision", "weighted_recall"), f"{out}/metrics")
