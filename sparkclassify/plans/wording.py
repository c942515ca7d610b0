"""What comments say: words that tell labels apart, and queue wording the models never saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkclassify.functions.text import tokens
from sparkclassify.plans import comments
from sparkclassify.sources.scratch import materialize
from sparkclassify.sources.tables import COMMENT_LABELS


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)


def telling_terms_by_label(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` words that most set apart the comments carrying each label, by the
    likelihood ratio of word and label; words rarer among those comments do not count.

    A word is counted once per comment, for all labels in one pass. The best words are picked
    in every task before they meet, so no task ranks the whole vocabulary.
    """
    valid = materialize(comments.valid_comments(spark, data_dir), label="valid_comments")
    flags = [F.col(c).cast("long").alias(c) for c in COMMENT_LABELS]
    sums = [F.sum(c).alias(c) for c in COMMENT_LABELS]
    words = F.array_remove(F.array_distinct(tokens(F.col("comment_text"))), "")
    per_word = valid.select(*flags, F.explode(words).alias("token")).groupBy("token").agg(F.count("*").alias("with_word"), *sums)
    totals = valid.select(*flags).agg(F.count("*").alias("n"), *[F.sum(c).alias(f"{c}_all") for c in COMMENT_LABELS])
    entries = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("n_positive"), F.col(f"{c}_all").alias("positives"))
                        for c in COMMENT_LABELS])
    # The totals are a single row.
    counts = (per_word.join(F.broadcast(totals)).select("token", "with_word", "n", F.inline(entries))
              .withColumn("n_negative", F.col("with_word") - F.col("n_positive"))
              .withColumn("negatives", F.col("n") - F.col("positives"))
              .where("positives > 0 and negatives > 0 and n_positive * negatives > n_negative * positives"))
    score = F.lit(0.0)
    for seen, total in (("n_positive", "positives"), ("n_negative", "negatives")):
        score = score + _surprise(F.col(seen), F.col(total) * F.col("with_word") / F.col("n"))
        score = score + _surprise(F.col(total) - F.col(seen), F.col(total) * (F.col("n") - F.col("with_word")) / F.col("n"))
    best_first = Window.partitionBy("label").orderBy(F.desc("score"), "token")
    return (counts.withColumn("score", 2 * score).withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= n).select("label", "rank", "token", "n_positive", "n_negative", "score"))


def queue_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of posting: the queue's comments, their words, how many of them no labeled
    comment holds, and how many of those appear for the first time."""
    known = (comments.tokenize_comments(spark, data_dir).select(F.explode("tokens").alias("token")).distinct())
    # Days are counted from 1970-01-01, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("posted_at") / 86400).cast("int"))
    queue = comments.distinct_queue(comments.comment_queue(spark, data_dir)).select(
        day.alias("day"), F.array_remove(tokens(F.col("comment_text")), "").alias("words"))
    queue = materialize(queue, label="queue_words")
    unseen = materialize(queue.select("day", F.explode("words").alias("token")).groupBy("day", "token").agg(F.count("*").alias("n"))
                         .join(known, "token", "left_anti"), label="unseen_words")
    per_day = unseen.groupBy("day").agg(F.sum("n").alias("n_unseen"))
    new = unseen.groupBy("token").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("n_new_words"))
    none = F.lit(0).cast("long")
    return (queue.groupBy("day").agg(F.count("*").alias("n_comments"), F.sum(F.size("words")).alias("n_words"))
            .join(per_day, "day", "left").join(new, "day", "left")
            .select("day", "n_comments", "n_words", F.coalesce("n_unseen", none).alias("n_unseen"),
                    F.try_divide(F.coalesce("n_unseen", none), "n_words").alias("unseen_share"),
                    F.coalesce("n_new_words", none).alias("n_new_words")))
