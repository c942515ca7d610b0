"""Labeled comments: audit, validation, TF-IDF features and six per-label text models.

Validation quarantines spilled fragments (ids that are not 16 hex characters),
unlabeled rows, bad labels, ids with conflicting contents and exact repeats; the
remaining rows, one per id, are the valid comments every model and statistic
uses. Text becomes hashed term counts (2^18 buckets) weighted by IDF fitted once
on all valid comments. One L2 logistic model per label is fitted on the same
order-independent cap of 5,000 valid comments and applied to any table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.functions import text
from sparkclassify.functions.vectors import positive_probability, vector_entries
from sparkclassify.operators import cleaning, metrics, models, profiling, sampling
from sparkclassify.sources.scratch import fresh_folder, materialize, write_tables
from sparkclassify.sources.tables import CHILD_LABELS, COMMENT_LABELS, PARENT_LABEL, read_table

TEXT_REG = 1.0
CAP = 5000
FITS_AT_ONCE = 3
SEED = sampling.DEFAULT_SEED


def talk_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "talk_comments")


def comment_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_queue")


def queue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_labels")


def lookup_comment_by_id(spark: SparkSession, data_dir: str, value: str = "More") -> DataFrame:
    """Every labeled row whose id equals ``value`` byte for byte."""
    return cleaning.lookup_by_key(talk_comments(spark, data_dir), "id", value)


def comments_with_label(spark: SparkSession, data_dir: str, label: str = "toxic") -> DataFrame:
    """Labeled rows where ``label`` is 1."""
    return cleaning.filter_by_label(talk_comments(spark, data_dir), label, COMMENT_LABELS)


def label_hierarchy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with toxic = 0 but some child label = 1, naming the positive children."""
    return cleaning.label_hierarchy_violations(talk_comments(spark, data_dir), PARENT_LABEL, CHILD_LABELS)


def validation(spark: SparkSession, data_dir: str) -> cleaning.Validation:
    return cleaning.validate_labeled_rows(talk_comments(spark, data_dir), "id", COMMENT_LABELS)


def validate_comments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """(reason, n_rows, n_ids) for every quarantine reason that occurs, and 'valid'.

    The quarantined rows, with their reason and the number of input rows each
    stands for, and the valid rows are written under ``output_dir``.
    """
    out = output_dir or fresh_folder(spark, "validate_comments")
    v = validation(spark, data_dir)
    write_tables({f"{out}/quarantine": v.quarantine, f"{out}/valid": v.valid})
    return v.summary


def valid_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation(spark, data_dir).valid


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n labeled rows by id, text and labels (NULL first), with their rank."""
    df = talk_comments(spark, data_dir)
    return sampling.preview_rows(df, n, ["id", "comment_text"] + COMMENT_LABELS)


def cap_training_rows(spark: SparkSession, data_dir: str, n: int = CAP) -> DataFrame:
    """(id, cap_rank) of the valid comments the text models are fitted on."""
    return sampling.cap_rows(valid_comments(spark, data_dir).select("id"), "id", n, SEED)


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive share per label among valid comments and among rated queue comments."""
    return (profiling.positive_rates(valid_comments(spark, data_dir), "talk_comments", COMMENT_LABELS)
            .unionByName(profiling.positive_rates(queue_labels(spark, data_dir), "queue_labels",
                                                  COMMENT_LABELS, skip_value=-1)))


def queue_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated, unrated and other values per label, plus ids missing on either side."""
    labels = queue_labels(spark, data_dir)
    queue_ids = comment_queue(spark, data_dir).select("id").distinct()
    label_ids = labels.select("id").distinct()
    unlabeled = queue_ids.join(label_ids, "id", "left_anti").select(F.count(F.lit(1))).scalar()
    orphans = label_ids.join(queue_ids, "id", "left_anti").select(F.count(F.lit(1))).scalar()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(COMMENT_LABELS):
        aggs += [F.count_if(F.col(c).isin(0, 1)).alias(f"r{i}"), F.count_if(F.col(c) == -1).alias(f"u{i}")]
    wide = labels.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("label"), F.col("n_rows"), F.col(f"r{i}").alias("n_rated"),
                        F.col(f"u{i}").alias("n_unrated"),
                        (F.col("n_rows") - F.col(f"r{i}") - F.col(f"u{i}")).alias("n_other"))
               for i, c in enumerate(COMMENT_LABELS)]
    return (wide.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")
                .select("label", "n_rows", "n_rated", "n_unrated", "n_other",
                        unlabeled.alias("n_unlabeled_ids"), orphans.alias("n_orphan_labels")))


# ---------------------------------------------------------------------------
# Text features
# ---------------------------------------------------------------------------

def featurize(df: DataFrame, n_buckets: int = text.N_BUCKETS, text_col: str = "comment_text") -> DataFrame:
    """Adds tokens and raw term counts (``tf``)."""
    return text.add_term_counts(text.add_tokens(df, text_col), n_buckets)


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.add_tokens(valid_comments(spark, data_dir)).select("id", "tokens")


def term_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.term_bucket_rows(featurize(valid_comments(spark, data_dir)).select("id", "tf"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.idf_table(featurize(valid_comments(spark, data_dir)).select("id", "tf"))


def distinct_queue(queue: DataFrame) -> DataFrame:
    """One row per queued id: its latest delivery (ties by text, then posting time).

    Deliveries of an id normally share text and posting time; when they do not,
    the latest one wins, as in the upserted stream tables.
    """
    latest = F.max(F.struct("received_at", "comment_text", "posted_at")).alias("r")
    return queue.groupBy("id").agg(latest).select("id", "r.comment_text", "r.posted_at", "r.received_at")


@dataclass
class TextModels:
    """IDF weights and one logistic model per label, all fitted on valid comments."""

    idf: IDFModel
    models: dict[str, LogisticRegressionModel]
    n_buckets: int

    def features(self, df: DataFrame, text_col: str = "comment_text") -> DataFrame:
        return self.idf.transform(featurize(df, self.n_buckets, text_col))

    def score(self, df: DataFrame, keep=("id",), actual: bool = False,
              text_col: str = "comment_text") -> DataFrame:
        """One row per input row and label: keep..., label, [actual], probability, prediction."""
        return self.score_vectors(self.features(df, text_col), keep, actual)

    def score_term_counts(self, tf_df: DataFrame, keep=("id",), actual: bool = False) -> DataFrame:
        """As ``score``, for rows that already carry their term counts (``tf``)."""
        return self.score_vectors(self.idf.transform(tf_df), keep, actual)

    def score_vectors(self, featured: DataFrame, keep=("id",), actual: bool = False) -> DataFrame:
        """Score rows carrying ``tfidf``: one row per input row and label."""
        return self._stack(featured, actual).select(*keep, F.explode("scores").alias("_s")).select(*keep, "_s.*")

    def with_scores(self, df: DataFrame, text_col: str = "comment_text") -> DataFrame:
        """The rows with the array ``scores`` of (label, probability, prediction)."""
        return self._stack(self.features(df, text_col), False)

    def wide_scores(self, df: DataFrame, keep=("id",), text_col: str = "comment_text") -> DataFrame:
        """The ``keep`` columns and one column per label with its positive-class probability."""
        return self.with_scores(df, text_col).select(
            *keep, *[F.col("scores")[i]["probability"].alias(label) for i, label in enumerate(self.models)])

    def with_margins(self, featured: DataFrame) -> DataFrame:
        """Each label's model adds its columns ``<label>__p``, ``__raw`` and ``__y`` to rows carrying ``tfidf``."""
        out = featured
        for label, model in self.models.items():
            m = model.copy()
            m.setProbabilityCol(f"{label}__p").setRawPredictionCol(f"{label}__raw").setPredictionCol(f"{label}__y")
            out = m.transform(out)
        return out

    def _stack(self, featured: DataFrame, actual: bool) -> DataFrame:
        """The rows with ``scores``, which gathers the results of all models."""
        out = self.with_margins(featured)
        entries = []
        for label in self.models:
            fields = [F.lit(label).alias("label")]
            if actual:
                fields.append(F.col(label).cast("int").alias("actual"))
            fields += [positive_probability(f"{label}__p").alias("probability"),
                       F.col(f"{label}__y").alias("prediction")]
            entries.append(F.struct(*fields))
        return out.withColumn("scores", F.array(*entries))

    def save(self, path: str) -> None:
        """Write the models under ``path``, which must not hold any yet."""
        self.idf.save(f"{path}/idf")
        for label, model in self.models.items():
            model.save(f"{path}/{label}")

    @classmethod
    def load(cls, path: str, labels=COMMENT_LABELS) -> TextModels:
        idf = IDFModel.load(f"{path}/idf")
        return cls(idf, {l: LogisticRegressionModel.load(f"{path}/{l}") for l in labels}, idf.idf.size)


def fit_text_models(valid: DataFrame, labels=COMMENT_LABELS, n_cap: int | None = CAP, seed: int = SEED,
                    reg: float = TEXT_REG, n_buckets: int = text.N_BUCKETS, work_dir: str | None = None,
                    max_iter: int = 200, tol: float = 1e-9) -> TextModels:
    """IDF on all valid rows, then one logistic model per label on the capped rows (on all
    rows with ``n_cap=None``).

    The featurized rows are written once and shared by every label's fit.
    """
    work = work_dir or fresh_folder(valid.sparkSession, "text_models")
    tf = materialize(featurize(valid, n_buckets).select("id", *labels, "tf"), f"{work}/tf")
    return fit_term_counts(tf, work, labels, n_cap, seed, reg, n_buckets, max_iter, tol)


def fit_term_counts(tf: DataFrame, work: str, labels=COMMENT_LABELS, n_cap: int | None = CAP, seed: int = SEED,
                    reg: float = TEXT_REG, n_buckets: int = text.N_BUCKETS, max_iter: int = 200,
                    tol: float = 1e-9) -> TextModels:
    """As ``fit_text_models``, for rows that already carry their term counts (``tf``).

    A few fits run at a time as separate Spark jobs: each holds some fifty megabytes of
    gradients on the driver.
    """
    idf = text.fit_idf(sampling.gathered(tf))
    chosen = tf if n_cap is None else tf.join(sampling.cap_rows(tf.select("id"), "id", n_cap, seed).select("id"), "id")
    fit_rows = idf.transform(chosen).select(
        "id", "tfidf", *[F.col(c).cast("double").alias(f"{c}__y") for c in labels])
    fit_rows = sampling.gathered(materialize(fit_rows, f"{work}/fit_rows"))

    def fit_one(label):
        est = models.logistic(reg=reg, max_iter=max_iter, tol=tol, features_col="tfidf", label_col=f"{label}__y")
        return label, est.fit(fit_rows)

    with ThreadPoolExecutor(max_workers=min(FITS_AT_ONCE, len(labels))) as pool:
        fitted = dict(pool.map(fit_one, labels))
    return TextModels(idf, {l: fitted[l] for l in labels}, n_buckets)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, id, bucket, value) for valid comments and distinct queued comments."""
    valid = valid_comments(spark, data_dir)
    tf = featurize(valid).select("id", "tf")
    idf = text.fit_idf(tf)
    queue = featurize(distinct_queue(comment_queue(spark, data_dir))).select("id", "tf")
    frames = [vector_entries(idf.transform(df).select("id", "tfidf"), "tfidf", ["id"], "bucket", "value")
              .select(F.lit(name).alias("dataset"), "id", "bucket", "value")
              for name, df in [("talk_comments", tf), ("comment_queue", queue)]]
    return frames[0].unionByName(frames[1])


def logistic_comment_label(spark: SparkSession, data_dir: str, label: str = "toxic") -> DataFrame:
    """(id, actual, probability, prediction) of one label's model over every valid comment."""
    valid = materialize(valid_comments(spark, data_dir), label="valid_comments")
    tm = fit_text_models(valid, [label])
    return tm.score(valid, actual=True).select("id", "actual", "probability", "prediction")


def comment_toxicity_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate, audit, featurize, fit six models and score every valid comment.

    Writes ``quarantine`` (rejected rows with reason and row count),
    ``hierarchy_violations``, ``idf_weights`` and ``scores`` under ``output_dir``;
    returns the scores read back from storage.
    """
    out = output_dir or fresh_folder(spark, "comment_toxicity_job")
    v = validation(spark, data_dir)
    v.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    label_hierarchy_violations(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/hierarchy_violations")
    valid = materialize(v.valid, f"{out}/valid")
    tm = fit_text_models(valid, work_dir=f"{out}/work")
    term_counts = spark.read.parquet(f"{out}/work/tf")
    write_tables({f"{out}/idf_weights": text.idf_table(term_counts),
                  f"{out}/scores": tm.score_term_counts(term_counts, actual=True)})
    return spark.read.parquet(f"{out}/scores")


def score_queue(tm: TextModels, queue: DataFrame) -> DataFrame:
    """(id, label, posted_at, probability, prediction) for each distinct queued comment."""
    return tm.score(distinct_queue(queue), keep=("id", "posted_at")).select(
        "id", "label", "posted_at", "probability", "prediction")


def queue_scoring_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit on labeled comments, score each distinct queued comment, write the scores table."""
    out = output_dir or fresh_folder(spark, "queue_scoring_job")
    valid = materialize(valid_comments(spark, data_dir), f"{out}/valid")
    tm = fit_text_models(valid, work_dir=f"{out}/work")
    score_queue(tm, comment_queue(spark, data_dir)).write.mode("errorifexists").parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def rated_labels(labels: DataFrame, queue: DataFrame) -> DataFrame:
    """(id, label, actual) for ratings of 0 or 1 on ids present in the queue."""
    entries = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).alias("actual")) for c in COMMENT_LABELS])
    long = labels.select("id", F.explode(entries).alias("_e")).select("id", "_e.label", "_e.actual")
    return (long.where(F.col("actual").isin(0, 1))
                .join(queue.select("id").distinct(), "id", "left_semi"))


def label_metrics(scores: DataFrame, truth: DataFrame) -> DataFrame:
    """(label, n_rated, n_positive, auc, accuracy, weighted_*) of scores against ratings, one row
    per comment label; without any rating its counts are 0 and its metrics NULL."""
    joined = scores.join(truth, ["id", "label"]).withColumnRenamed("label", "label_name")
    auc = metrics.roc_auc(joined, "actual", "probability", by=["label_name"])
    m = metrics.classification_metrics(joined, "actual", "prediction", by=["label_name"])
    labels = scores.sparkSession.createDataFrame([(c,) for c in COMMENT_LABELS], "label_name string")
    none = F.lit(0).cast("long")
    return (labels.join(auc.join(m, "label_name"), "label_name", "left")
               .select(F.col("label_name").alias("label"), F.coalesce("n", none).alias("n_rated"),
                       F.coalesce("n_pos", none).alias("n_positive"), "auc", "accuracy", "weighted_f1", "weighted_precision", "weighted_recall"))


def queue_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six comment models measured on rated queue comments."""
    scores = queue_scoring_job(spark, data_dir)
    truth = rated_labels(queue_labels(spark, data_dir), comment_queue(spark, data_dir))
    return label_metrics(scores, truth)
