"""Income survey: parse and audit both files, encode on train, fit and compare models.

The training file is typed; the holdout arrives as raw text lines which are
parsed with Spark SQL string functions, malformed lines going to a quarantine
table. Strings are trimmed, periods are removed from the income label, rows with
a NULL in any of the 15 fields are not used, and '?' stays an ordinary category.
All encoding state (category dictionaries, label classes) is fitted on train and
only applied to test.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.functions.vectors import vector_entries
from sparkclassify.operators import cleaning, metrics, models, profiling, sampling
from sparkclassify.operators.features import (TabularEncoder, category_dictionary, fit_tabular_encoder,
                                              label_dictionary)
from sparkclassify.operators.forest import Forest, PackedRows, fit_forest, pack_rows
from sparkclassify.operators.likelihood import LogitFit, accuracies, coded_rows, fit_logits
from sparkclassify.sources.csv import parse_lines, parse_record_lines, quarantine_lines, records_of, rejects_of
from sparkclassify.sources.scratch import fresh_folder, materialize, write_tables
from sparkclassify.sources.tables import (CENSUS_CATEGORICAL, CENSUS_COLUMNS, CENSUS_LABEL, CENSUS_NUMERIC,
                                          CENSUS_STRINGS, read_table)

SEED = sampling.DEFAULT_SEED
FOLDS = ("train", "validation")


def census_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_train")


def census_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_test_lines")


def census_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, 15 named fields) for every well-formed record line of the holdout (lazy)."""
    return parse_record_lines(census_lines(spark, data_dir))


def read_census_test_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the holdout: parsed records and quarantined malformed lines written as tables.

    Returns the parsed records read back from ``<output_dir>/records``; the rejected
    lines and their reasons are in ``<output_dir>/quarantined_lines``.
    """
    out = output_dir or fresh_folder(spark, "census_test_lines")
    parsed = materialize(parse_lines(census_lines(spark, data_dir)), f"{out}/parsed_lines")
    write_tables({f"{out}/records": records_of(parsed), f"{out}/quarantined_lines": rejects_of(parsed)})
    return spark.read.parquet(f"{out}/records")


def census_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, line, n_fields, reason) for malformed holdout record lines."""
    return quarantine_lines(census_lines(spark, data_dir))


def prepare(df: DataFrame) -> DataFrame:
    """Strings trimmed, every period removed from income, rows with any NULL left out."""
    trimmed = cleaning.trim_strings(df, CENSUS_STRINGS)
    cleaned = trimmed.withColumn(CENSUS_LABEL, cleaning.clean_label_text(F.col(CENSUS_LABEL)))
    return cleaning.drop_incomplete(cleaned, CENSUS_COLUMNS)


def clean_income_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, income, n_rows) per cleaned label value, NULL a value of its own."""
    train = census_train(spark, data_dir).select(F.lit("train").alias("dataset"), CENSUS_LABEL)
    test = census_test(spark, data_dir).select(F.lit("test").alias("dataset"), CENSUS_LABEL)
    both = train.unionByName(test)
    return (both.select("dataset", cleaning.clean_label_text(F.col(CENSUS_LABEL)).alias("income"))
                .groupBy("dataset", "income").agg(F.count(F.lit(1)).alias("n_rows")))


def random_split_unkeyed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """(fold, n_rows) of a seeded 80/20 train/validation split of rows with no key.

    The rows are written with their fold (``<output_dir>/drawn``), so no later reader can draw a
    different split, and from there each fold as its own table (``<output_dir>/folds/fold=train`` and
    ``fold=validation``). A single write that divides them would sort the rows of every task by fold.
    """
    out = output_dir or fresh_folder(spark, "census_random_split")
    labeled, _ = sampling.random_split(census_train(spark, data_dir), (0.8, 0.2), FOLDS, SEED)
    drawn = materialize(labeled, f"{out}/drawn")
    write_tables({f"{out}/folds/fold={fold}": drawn.where(F.col("fold") == fold).drop("fold") for fold in FOLDS})
    return (spark.read.parquet(f"{out}/folds").groupBy("fold")
                 .agg(F.count(F.lit(1)).alias("n_rows")))


def placeholder_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.placeholder_counts(
        {"train": census_train(spark, data_dir), "test": census_test(spark, data_dir)},
        CENSUS_STRINGS, "?")


def unseen_test_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    train = cleaning.trim_strings(census_train(spark, data_dir), CENSUS_STRINGS)
    return profiling.unseen_categories(train, census_test(spark, data_dir), CENSUS_CATEGORICAL)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training dictionary of every categorical column."""
    return category_dictionary(prepare(census_train(spark, data_dir)), CENSUS_CATEGORICAL)


# ---------------------------------------------------------------------------
# Encoding and models
# ---------------------------------------------------------------------------

@dataclass
class Prepared:
    """Prepared train and test rows and the encoder fitted on train.

    ``raw_train`` and ``parsed`` are both files before preparation: the training rows as
    read and every holdout line with its fields or the reason why it was rejected."""

    raw_train: DataFrame
    parsed: DataFrame
    train: DataFrame
    test: DataFrame
    encoder: TabularEncoder
    n_train: int
    n_skipped_train: int

    @property
    def n_bad_test_lines(self) -> int:
        return self.parsed.where(F.col("reason") == "field_count").count()


def prepare_frames(raw_train: DataFrame, lines: DataFrame, work_dir: str) -> Prepared:
    """Prepares the training rows and the holdout lines (column ``line``, other columns are kept).

    The parsed lines are written once, so no line is parsed twice. Training rows are prepared as they
    are read: that costs little, and a copy would take as much disk as the table itself.
    """
    parsed, train = materialize(parse_lines(lines), f"{work_dir}/parsed_lines"), prepare(raw_train)
    test = prepare(records_of(parsed, keep=[c for c in lines.columns if c != "line"]))
    encoder = fit_tabular_encoder(train, CENSUS_CATEGORICAL, CENSUS_NUMERIC, CENSUS_LABEL)
    n_train = train.count()
    return Prepared(raw_train, parsed, train, test, encoder, n_train, raw_train.count() - n_train)


def prepare_survey(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> Prepared:
    return prepare_frames(census_train(spark, data_dir), census_lines(spark, data_dir),
                          work_dir or fresh_folder(spark, "census_prepared"))


def index_income_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(income, n_train, label_index); a test class unknown to train fails the query."""
    p = prepare_survey(spark, data_dir)
    known = label_dictionary(p.train, CENSUS_LABEL)
    unknown = (p.test.join(known.select(CENSUS_LABEL), CENSUS_LABEL, "left_anti")
                     .select(F.count(F.lit(1))).scalar())
    checked = F.when(unknown > 0, F.raise_error(F.lit("test income class not seen in train"))) \
               .otherwise(F.col("label_index"))
    return known.select(CENSUS_LABEL, "n_train", checked.cast("int").alias("label_index"))


def one_hot_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, column_name, category, category_index, slot, width) per test row and column."""
    p = prepare_survey(spark, data_dir)
    enc = p.encoder
    indexed = enc.index(p.test)
    widths = enc.widths()
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category"),
                               F.col(f"{c}__index").cast("int").alias("category_index"),
                               F.lit(widths[c]).alias("width"))
                      for c in enc.categorical])
    return (indexed.select("line_no", F.explode(cells).alias("_c"))
                   .select("line_no", "_c.column_name", "_c.category", "_c.category_index",
                           F.when(F.col("_c.category_index") < F.col("_c.width"),
                                  F.col("_c.category_index")).alias("slot"),
                           F.col("_c.width").cast("int").alias("width")))


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, slot, value) of every test row's feature vector, zeros left out."""
    p = prepare_survey(spark, data_dir)
    return vector_entries(p.encoder.transform(p.test, with_label=False), "features", ["line_no"])


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slot, name, source_column) of the survey feature vector."""
    p = prepare_survey(spark, data_dir)
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("source_column", T.StringType())])
    return spark.createDataFrame(p.encoder.slot_names(), schema)


@dataclass
class Encoded:
    prepared: Prepared
    test: DataFrame

    @cached_property
    def packed(self) -> PackedRows:
        """The training rows that the forest and the tree share, written when the first of them is fitted."""
        p = self.prepared
        return pack_rows(p.train, p.encoder, p.n_train)


def encode(p: Prepared, work_dir: str) -> Encoded:
    """Test rows with ``features`` and ``label`` beside their other columns. Training rows stay as they
    are: each model packs what it needs of them."""
    test = materialize(p.encoder.transform(p.test).select(*p.test.columns, "features", "label"), f"{work_dir}/test")
    return Encoded(p, test)


def encode_survey(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> Encoded:
    work = work_dir or fresh_folder(spark, "census_encoded")
    return encode(prepare_survey(spark, data_dir, f"{work}/prepared"), work)


def fit_logistic(e: Encoded) -> LogitFit:
    """The logistic model without penalty. Where all training rows are of one class, it is sure of that class."""
    p = e.prepared
    if len(p.encoder.label_classes) == 1:
        return LogitFit.sure_of_0(len(p.encoder.slot_names()))
    return fit_logits(coded_rows(p.train, p.encoder), [range(len(p.encoder.slot_names()))])[0]


def income_forest(e: Encoded) -> Forest:
    """The random forest fitted on the training rows."""
    return fit_forest(e.packed, e.prepared.encoder, e.prepared.n_train)


def income_tree(e: Encoded) -> Forest:
    """A single tree that sees every training row and all features."""
    return fit_forest(e.packed, e.prepared.encoder, e.prepared.n_train, n_trees=1, bootstrap=False)


def _scored_rows(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select("line_no", "label", *models.scored_columns()[:1], "prediction")


def logistic_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, label, probability, prediction) from unregularized logistic regression."""
    e = encode_survey(spark, data_dir)
    return _scored_rows(fit_logistic(e), e.test)


def decision_tree_income(spark: SparkSession, data_dir: str) -> DataFrame:
    e = encode_survey(spark, data_dir)
    return _scored_rows(income_tree(e), e.test)


def random_forest_income(spark: SparkSession, data_dir: str) -> DataFrame:
    e = encode_survey(spark, data_dir)
    return _scored_rows(income_forest(e), e.test)


def audit(p: Prepared, out: str) -> None:
    """NULL and '?' audit of both files, and the quarantined holdout lines."""
    datasets = {"census_train": p.raw_train, "census_test": records_of(p.parsed, keep=())}
    write_tables({f"{out}/null_audit": profiling.profile_datasets(datasets),
                  f"{out}/placeholder_audit": profiling.placeholder_counts(datasets, CENSUS_STRINGS, "?"),
                  f"{out}/quarantined_lines": rejects_of(
                      p.parsed, keep=[c for c in p.parsed.columns if c == "line_no"])})


def compare_on_holdout(e: Encoded, fits: dict[str, Callable[[Encoded], object]]) -> DataFrame:
    """(model, n_test, accuracy, weighted_f1, weighted_precision, weighted_recall) of the model that each
    named function fits on ``e``: one confusion group-by measures them all."""
    fitted = {name: fit(e) for name, fit in fits.items()}
    m = metrics.compare_models({name: model.transform(e.test) for name, model in fitted.items()})
    return m.select("model", F.col("n").alias("n_test"), "accuracy", "weighted_f1", "weighted_precision", "weighted_recall")


def income_logistic_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit, encode, fit the logistic income model and write its held-out metrics."""
    out = output_dir or fresh_folder(spark, "income_logistic_job")
    e = encode_survey(spark, data_dir, f"{out}/encoded")
    p = e.prepared
    audit(p, out)
    result = compare_on_holdout(e, {"income_logistic": fit_logistic}).select(
        F.lit(p.n_train).cast("long").alias("n_train"), "n_test",
        F.lit(p.n_skipped_train).cast("long").alias("n_skipped_train"),
        F.lit(p.n_bad_test_lines).cast("long").alias("n_bad_test_lines"),
        "accuracy", "weighted_f1", "weighted_precision", "weighted_recall")
    return materialize(result, f"{out}/metrics")


def income_tree_comparison_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forest against tree on features encoded once; metrics per model written as a table."""
    out = output_dir or fresh_folder(spark, "income_tree_comparison_job")
    e = encode_survey(spark, data_dir, f"{out}/encoded")
    audit(e.prepared, out)
    return materialize(compare_on_holdout(e, {"random_forest": income_forest,
                                              "decision_tree": income_tree}), f"{out}/metrics")


def income_model_comparison(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Logistic regression, random forest and decision tree measured on one encoded holdout."""
    out = output_dir or fresh_folder(spark, "income_model_comparison")
    e = encode_survey(spark, data_dir, f"{out}/encoded")
    return materialize(compare_on_holdout(e, {"logistic_regression": fit_logistic,
                                              "random_forest": income_forest,
                                              "decision_tree": income_tree}), f"{out}/metrics")


def income_column_ablation_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What the income model loses without each survey column: one row per column left out, and
    'none' for the model with all of them.

    Encoding stays the same throughout; a string column leaves with all its slots. The models
    have no penalty and are fitted side by side, so every step reads the training rows once.
    """
    out = output_dir or fresh_folder(spark, "income_column_ablation_job")
    e = encode_survey(spark, data_dir, f"{out}/encoded")
    audit(e.prepared, out)
    train = coded_rows(e.prepared.train, e.prepared.encoder, f"{out}/train")
    slots = e.prepared.encoder.slot_names()
    left_out = ["none", *CENSUS_CATEGORICAL, *CENSUS_NUMERIC]
    fits = fit_logits(train, [[slot for slot, _, source in slots if source != name] for name in left_out])
    rows = [(name, fit.log_loss, fit.log_loss - fits[0].log_loss, right)
            for name, fit, right in zip(left_out, fits, accuracies(e.test, fits))]
    schema = "left_out string, train_log_loss double, log_loss_increase double, test_accuracy double"
    return materialize(spark.createDataFrame(rows, schema), f"{out}/comparison")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """(slot, name, source_column, importance, rank): the forest's Gini importance per named slot.

    Importances are the forest's normalized impurity decrease per feature (they sum
    to 1); names come from the training dictionaries, so a one-hot slot reads as
    'column=category'. Rank 1 is the most important; ties go by name.
    """
    from pyspark.sql import Window

    e = encode_survey(spark, data_dir)
    weights = income_forest(e).importances
    rows = [(slot, name, source, float(weights[slot])) for slot, name, source in e.prepared.encoder.slot_names()]
    schema = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("name", T.StringType()),
                           T.StructField("source_column", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    table = spark.createDataFrame(rows, schema)
    order = Window.orderBy(F.col("importance").desc(), F.col("name").asc())
    return table.withColumn("rank", F.row_number().over(order).cast("int"))
