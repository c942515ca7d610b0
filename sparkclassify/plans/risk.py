"""Choosing, judging and explaining the heart-risk model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.functions.columns import any_missing, null_safe_double
from sparkclassify.operators import cleaning, metrics, models
from sparkclassify.operators.likelihood import fit_logits
from sparkclassify.operators.running import running_totals
from sparkclassify.plans import heart
from sparkclassify.sources.scratch import fresh_folder, materialize
from sparkclassify.sources.tables import CHECKUP_FEATURES, CHECKUP_KEY, CHECKUP_LABEL

STRENGTHS = (0.001, 0.01, 0.1, 1.0)
PARTS = 5
FITS_AT_ONCE = 4
THRESHOLDS = range(5, 100, 5)


def _part(key: Column) -> Column:
    """A row's part in the cross-validation, by a hash of its key."""
    head = F.substring(F.md5(F.concat(F.lit("cv:"), key.cast("string"))), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % PARTS).cast("int")


def _log_loss(margin: Column, label: Column) -> Column:
    """Minus the logarithm of the probability that a logit gives to the true class."""
    wrong_way = F.when(label == 1, -margin).otherwise(margin)
    return F.greatest(wrong_way, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong_way)))


def risk_tuning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    strengths: tuple[float, ...] = STRENGTHS) -> DataFrame:
    """One row per regularization strength with its cross-validated log-loss and AUC.

    Every training patient is judged by models fitted without their part of the rows. The
    strength with the smallest log-loss (ties: the largest) is ``selected``, fitted on all training rows,
    measured once on the held-out patients and saved under ``model``; ``comparison`` holds the rows.
    """
    out = output_dir or fresh_folder(spark, "risk_tuning_job")
    folded = heart.assemble_checkups(heart.with_fold(heart.complete_rows(heart.checkups(spark, data_dir))))
    rows = materialize(folded.select("fold", _part(F.col(CHECKUP_KEY)).alias("part"), "features", "label"), f"{out}/rows")
    train = rows.where("fold = 'train'")

    def fit(strength: float, part: int | None = None):
        chosen = train if part is None else train.where(F.col("part") != part)
        return models.logistic(reg=strength, max_iter=200, tol=1e-10).fit(chosen)

    tasks = [(strength, part) for part in range(PARTS) for strength in strengths]
    with ThreadPoolExecutor(max_workers=FITS_AT_ONCE) as pool:
        fitted = dict(zip(tasks, pool.map(lambda task: fit(*task), tasks)))
    judged = None
    for (strength, part), model in fitted.items():
        scored = model.transform(train.where(F.col("part") == part)).select(
            F.lit(strength).alias("reg_param"), "label", vector_to_array("rawPrediction")[1].alias("margin"),
            vector_to_array("probability")[1].alias("probability"))
        judged = scored if judged is None else judged.unionByName(scored)
    judged = materialize(judged, f"{out}/out_of_part_scores")
    losses = judged.groupBy("reg_param").agg(F.count("*").alias("n_train"), F.avg(_log_loss(F.col("margin"), F.col("label"))).alias("cv_log_loss"))
    found = losses.join(metrics.roc_auc(judged, "label", "probability", by=["reg_param"]), "reg_param").collect()
    best = min(found, key=lambda r: (r["cv_log_loss"], -r["reg_param"]))["reg_param"]
    model = fit(best)
    model.save(f"{out}/model")
    scored = model.transform(rows.where("fold = 'test'")).select("label", vector_to_array("probability")[1].alias("probability"))
    held_out = metrics.roc_auc(scored, "label", "probability").first()
    table = [(r["reg_param"], r["n_train"], r["cv_log_loss"], r["auc"], r["reg_param"] == best,
              held_out["auc"] if r["reg_param"] == best else None) for r in found]
    schema = "reg_param double, n_train long, cv_log_loss double, cv_auc double, selected boolean, test_auc double"
    return materialize(spark.createDataFrame(table, schema), f"{out}/comparison")


def risk_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per risk threshold in percent: held-out patients flagged above it and cases found,
    counted for all thresholds in one pass over the scores."""
    scored = heart.score_checkups(spark, data_dir)
    case = F.col(CHECKUP_LABEL) == 1
    counts = [F.count("*").alias("n_patients"), F.count_if(case).alias("n_cases")]
    for t in THRESHOLDS:
        flagged = F.col("probability") > t / 100
        counts += [F.count_if(flagged).alias(f"flagged{t}"), F.count_if(flagged & case).alias(f"found{t}")]
    rows = F.array(*[F.struct(F.lit(t).alias("threshold_pct"), F.col(f"flagged{t}").alias("n_flagged"),
                              F.col(f"found{t}").alias("n_found")) for t in THRESHOLDS])
    return (scored.agg(*counts).select("n_patients", "n_cases", F.inline(rows))
            .select("threshold_pct", "n_patients", "n_cases", "n_flagged", "n_found",
                    F.try_divide("n_found", "n_flagged").alias("precision"), F.try_divide("n_found", "n_cases").alias("recall")))


def risk_calibration_report(spark: SparkSession, data_dir: str, groups: int = 10) -> DataFrame:
    """Mean predicted risk and observed share of cases by tenth of the held-out patients,
    from the lowest probabilities to the highest; groups differ by one patient at most."""
    scored = heart.score_checkups(spark, data_dir).select(CHECKUP_KEY, "probability", CHECKUP_LABEL, F.lit(1).alias("one"))
    ranked = running_totals(scored, ["probability", CHECKUP_KEY], ["one"])
    total = ranked.select(F.max("one_upto")).scalar()
    group = F.floor(groups * (F.col("one_upto") - 1) / total).cast("int") + 1
    return (ranked.groupBy(group.alias("risk_group"))
            .agg(F.count("*").alias("n_patients"), F.count_if(F.col(CHECKUP_LABEL) == 1).alias("n_cases"),
                 F.avg("probability").alias("mean_predicted"))
            .withColumn("observed_share", F.col("n_cases") / F.col("n_patients")))


def complete_case_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every checkup column the means of patients kept and dropped for missing values, and
    their difference in units of the standard deviation; one pass over one row per patient."""
    raw = heart.checkups(spark, data_dir)
    patients = cleaning.dedupe_copies(raw, CHECKUP_KEY).drop("n_copies").withColumn("_dropped", any_missing(raw))
    columns = cleaning.select_columns(raw, exclude=[CHECKUP_KEY]).columns
    stats = []
    for i, name in enumerate(columns):
        for group, here in (("kept", ~F.col("_dropped")), ("dropped", F.col("_dropped"))):
            value = F.when(here, null_safe_double(raw, name))
            stats += [F.count(value).alias(f"n_{group}{i}"), F.avg(value).alias(f"mean_{group}{i}"),
                      F.var_samp(value).alias(f"var_{group}{i}")]
    fields = [f"{stat}_{group}" for group in ("kept", "dropped") for stat in ("n", "mean", "var")]
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"), *[F.col(f"{f}{i}").alias(f) for f in fields])
                     for i, name in enumerate(columns)])
    spread = F.sqrt((F.col("var_kept") + F.col("var_dropped")) / 2)
    return (patients.agg(*stats).select(F.inline(rows)).select(
        "column_name", "n_kept", "n_dropped", "mean_kept", "mean_dropped",
        F.when((F.least("n_kept", "n_dropped") > 1) & (spread > 0),
               (F.col("mean_dropped") - F.col("mean_kept")) / spread).alias("std_difference")))


def risk_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much one unit more of each measurement multiplies the odds of heart disease, with
    95 % confidence limits, from all complete patients and without any penalty.

    A measurement that is constant, or whose coefficient grows without bound because it rules
    an outcome in or out, has no odds ratio: its values are NULL, the others keep theirs.
    """
    return odds_ratios(heart.checkups(spark, data_dir))


def odds_ratios(raw: DataFrame) -> DataFrame:
    """``risk_odds_ratios`` over checkups from any source; copies of a patient count once."""
    spark = raw.sparkSession
    patients = heart.assemble_checkups(cleaning.drop_incomplete(raw).dropDuplicates([CHECKUP_KEY]))
    rows = materialize(patients.select("features", "label"), label="patients")
    table = [(name, None, None, None, None) for name in CHECKUP_FEATURES]
    if rows.select(F.count_distinct("label")).first()[0] == 2:
        fit = fit_logits(rows, [range(len(CHECKUP_FEATURES))])[0]
        for k in np.flatnonzero(fit.determined):
            b, error = fit.coefficients[k], fit.std_errors[k]
            limits = np.exp([b, b - 1.96 * error, b + 1.96 * error]).tolist()
            table[k] = (CHECKUP_FEATURES[k], limits[0], float(error), *limits[1:])
    return spark.createDataFrame(table, "feature string, odds_ratio double, std_error double, ci_low double, ci_high double")
