"""Refitting the comment models when people have rated comments from the queue."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.operators import metrics
from sparkclassify.plans import comments
from sparkclassify.sources.scratch import fresh_folder, materialize
from sparkclassify.sources.tables import COMMENT_LABELS

FEEDBACK_UNTIL = datetime(2026, 12, 1, tzinfo=timezone.utc)


def rated_comments(queue: DataFrame, ratings: DataFrame) -> DataFrame:
    """The latest delivery of every queued comment that is rated for all labels, with the ratings."""
    rated = ratings.where(" and ".join(f"{c} in (0, 1)" for c in COMMENT_LABELS)).select("id", *COMMENT_LABELS)
    return comments.distinct_queue(queue).join(rated, "id")


def _label_counts(rows: DataFrame, count: str, positive: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("y")) for c in COMMENT_LABELS])
    wide = rows.agg(F.count("*").alias(count), *[F.count_if(F.col(c) == 1).alias(c) for c in COMMENT_LABELS])
    return wide.select(count, F.inline(cells)).select("label", count, F.col("y").alias(positive))


def comment_retraining_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           feedback_until: datetime = FEEDBACK_UNTIL) -> DataFrame:
    """Compares models fitted with and without rated queue comments on ratings of later ones.

    Comments posted before ``feedback_until`` join the labeled ones in the model set
    'retrained'; 'base' is fitted on the labeled ones alone. Both are fitted on all their rows,
    with their own term weights, and measured on the remaining rated comments. The retrained
    models are saved under ``models`` (``TextModels.load`` reads them), ``comparison`` holds the rows.
    """
    out = output_dir or fresh_folder(spark, "comment_retraining_job")
    base = materialize(comments.valid_comments(spark, data_dir), f"{out}/base")
    rated = materialize(rated_comments(comments.comment_queue(spark, data_dir), comments.queue_labels(spark, data_dir)),
                        f"{out}/rated")
    early = F.unix_micros("posted_at") < int(feedback_until.timestamp()) * 1_000_000
    test = rated.where(~early)
    counts, scores = None, None
    for name, rows in (("base", base), ("retrained", base.unionByName(rated.where(early).select(base.columns)))):
        fitted = comments.fit_text_models(rows, n_cap=None, work_dir=f"{out}/{name}_fit")
        if name == "retrained":
            fitted.save(f"{out}/models")
        part = fitted.score(test, actual=True).withColumn("model_set", F.lit(name))
        scores = part if scores is None else scores.unionByName(part)
        fitted_on = _label_counts(rows, "n_fitted", "n_fitted_positive").withColumn("model_set", F.lit(name))
        counts = fitted_on if counts is None else counts.unionByName(fitted_on)
    auc = metrics.roc_auc(materialize(scores, f"{out}/test_scores"), "actual", "probability", by=["model_set", "label"])
    result = (counts.join(_label_counts(test, "n_test", "n_test_positive"), "label").join(auc, ["model_set", "label"], "left")
              .select("label", "model_set", "n_fitted", "n_fitted_positive", "n_test", "n_test_positive", "auc"))
    return materialize(result, f"{out}/comparison")
