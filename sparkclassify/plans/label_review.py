"""Labeled comments whose labels are most likely wrong, for people to check again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkclassify.functions.vectors import vector_element
from sparkclassify.plans import comments
from sparkclassify.sources.scratch import fresh_folder, materialize, write_tables
from sparkclassify.sources.tables import COMMENT_LABELS

PARTS = 5
REVIEWED = 50


def review_part(key: Column) -> Column:
    """A comment's part, by a hash of its id: it is judged by models that never saw that part."""
    head = F.substring(F.md5(F.concat(F.lit("review:"), key)), 1, 8)
    return (F.conv(head, 16, 10).cast("long") % PARTS).cast("int")


def label_doubts(valid: DataFrame, work: str) -> DataFrame:
    """``id``, ``label``, ``actual`` and ``doubt`` of every comment and label: the probability of the
    opposite value by a model fitted on all comments of the other parts, with their own term weights.

    If those comments all have one value, the model is sure of it.
    """
    tf = materialize(comments.featurize(valid).select("id", *COMMENT_LABELS, review_part(F.col("id")).alias("part"), "tf"),
                     f"{work}/tf")
    # From the margin, since a small probability is lost when it is taken as one minus a large one.
    doubts = F.array(*[F.struct(
        F.lit(c).alias("label"), F.col(c).cast("int").alias("actual"),
        (1 / (1 + F.exp(vector_element(f"{c}__raw", 1) * (2 * F.col(c) - 1)))).alias("doubt")) for c in COMMENT_LABELS])
    judged = {}
    for part in range(PARTS):
        mine = F.col("part") == part
        fitted = comments.fit_term_counts(tf.where(~mine), f"{work}/fit_{part}", n_cap=None)
        judged[f"{work}/doubts/judged={part}"] = (fitted.with_margins(fitted.idf.transform(tf.where(mine)))
                                                  .select("id", F.inline(doubts)))
    write_tables(judged, max_parallel=2)
    return valid.sparkSession.read.parquet(f"{work}/doubts").drop("judged")


def label_error_review_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           n: int = REVIEWED) -> DataFrame:
    """The ``n`` most doubtful comments of each label and value, the most doubtful first.

    Rejected rows go to ``quarantine`` with their reason, the list to ``review``. The largest
    doubts are picked in every task before they meet, and only their comments are read again.
    """
    out = output_dir or fresh_folder(spark, "label_error_review_job")
    v = comments.validation(spark, data_dir)
    write_tables({f"{out}/quarantine": v.quarantine, f"{out}/valid": v.valid})
    valid = spark.read.parquet(f"{out}/valid")
    most_doubtful = Window.partitionBy("label", "actual").orderBy(F.desc("doubt"), "id")
    ranked = (label_doubts(valid, f"{out}/work").withColumn("rank", F.row_number().over(most_doubtful))
              .where(F.col("rank") <= n))
    return materialize(valid.select("id", "comment_text").join(ranked, "id")
                       .select("label", "actual", "rank", "id", "comment_text", "doubt"), f"{out}/review")
