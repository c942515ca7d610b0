"""Row selection, missing-value handling, label cleaning and row validation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclassify.functions.columns import any_missing, missing_names
from sparkclassify.sources.scratch import materialize


def select_columns(df: DataFrame, keep: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Named columns in the given order, or every column but the excluded ones, in table order."""
    if keep is not None:
        return df.select(*keep)
    missing = [c for c in exclude if c not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns {missing}")
    return df.select(*[c for c in df.columns if c not in set(exclude)])


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value`` exactly (no trimming or case folding)."""
    return df.where(F.col(key) == F.lit(value))


def filter_by_label(df: DataFrame, label: str, allowed: Sequence[str]) -> DataFrame:
    """Rows where ``label`` equals 1; NULL never matches."""
    if label not in allowed:
        raise ValueError(f"unknown label {label!r}; expected one of {list(allowed)}")
    return df.where(F.col(label) == 1)


def label_hierarchy_violations(df: DataFrame, parent: str, children: Sequence[str],
                               out_col: str = "violated_labels") -> DataFrame:
    """Rows where the parent label is 0 but some child label is 1.

    ``out_col`` lists the children equal to 1 in the given order. A NULL parent
    never violates and NULL children are ignored.
    """
    positives = F.filter(
        F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in children]), lambda x: x.isNotNull())
    return (df.withColumn(out_col, positives)
              .where((F.col(parent) == 0) & (F.size(F.col(out_col)) > 0)))


def rows_with_missing(df: DataFrame, cols: Sequence[str], out_col: str = "missing_columns",
                      include_nan: bool = True) -> DataFrame:
    """Rows missing (NULL, or NaN) any listed column, naming which ones."""
    return (df.withColumn(out_col, missing_names(df, cols, include_nan))
              .where(F.size(F.col(out_col)) > 0))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no NULL or NaN in the listed columns (default: all); never imputes."""
    return df.where(~any_missing(df, cols))


def remove_periods(c: Column) -> Column:
    """Every period removed, not only a trailing one, so '>50K.' and '>50K' agree."""
    return F.regexp_replace(c, r"\.", "")


def clean_label_text(c: Column) -> Column:
    """Label spelling normalized: periods removed, then surrounding spaces trimmed."""
    return F.trim(remove_periods(c))


def trim_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Leading and trailing spaces removed from the listed (default: all string) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(cols)
    return df.select(*[F.trim(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def dedupe_copies(df: DataFrame, key: str, count_col: str = "n_copies") -> DataFrame:
    """One row per key, for tables whose rows with equal keys are exact copies.

    A group-by with map-side partial aggregation, so a key held by a large share
    of the rows is combined within each task before the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
              .agg(F.first(F.struct(*others)).alias("_row"), F.count(F.lit(1)).alias(count_col))
              .select(key, *[F.col(f"_row.{c}").alias(c) for c in others], count_col))


# ---------------------------------------------------------------------------
# Validation of labeled comments
# ---------------------------------------------------------------------------

HEX_ID_PATTERN = r"^[0-9a-f]{16}\z"


@dataclass
class Validation:
    """Outcome of validating a labeled table.

    ``valid``: one row per accepted id, the input columns unchanged.
    ``quarantine``: rejected rows with their ``reason``; ``n_rows`` is how many
    input rows each entry stands for (exact copies are written once with their
    count, so a heavily repeated row never becomes a heavy group).
    ``summary``: (reason, n_rows, n_ids) for every reason that occurs.
    """

    valid: DataFrame
    quarantine: DataFrame
    summary: DataFrame


def validate_labeled_rows(df: DataFrame, id_col: str, labels: Sequence[str],
                          id_pattern: str = HEX_ID_PATTERN) -> Validation:
    """Give each row the first matching reason and split valid rows from the rest.

    bad_id: id does not match ``id_pattern``; missing_label: a label is NULL;
    bad_label: a label is neither 0 nor 1; conflicting_id: another row has this
    id with different contents; repeat: every copy but one of an exact repeat.

    Exact copies are first combined by a group-by on the whole row (partial
    aggregation before the shuffle); ids with more than one distinct content are
    found by a second group-by over those contents, so no step gathers all rows of
    one key into a single task. Another row with the same id and different
    contents makes a row conflicting even when that other row was rejected for a
    row-local reason.
    """
    cols = df.columns
    row_reason = (F.when(F.col(id_col).isNull() | ~F.col(id_col).rlike(id_pattern), F.lit("bad_id"))
                   .when(any_missing(df, labels, include_nan=False), F.lit("missing_label"))
                   .when(F.exists(F.array(*[~F.col(c).isin(0, 1) for c in labels]), lambda x: x),
                         F.lit("bad_label")))
    # One row per distinct content; the row-local reason depends on content only,
    # so it is a grouping key. Written once: every branch below reads this copy.
    contents = (df.withColumn("_row_reason", row_reason)
                  .groupBy(*cols, "_row_reason").agg(F.count(F.lit(1)).alias("n_rows")))
    contents = materialize(contents, label="validation_contents")
    row_rejects = (contents.where(F.col("_row_reason").isNotNull())
                           .select(*cols, F.col("_row_reason").alias("reason"), "n_rows"))
    # Distinct contents per id over all rows: another row with this id and other
    # contents (even one rejected above) makes the id conflicting.
    versions = contents.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n_versions"))
    candidates = contents.where(F.col("_row_reason").isNull()).join(versions, id_col)

    def entry(reason, n):
        return F.struct(F.lit(reason).alias("reason"), n.cast("long").alias("n_rows"))

    # A conflicting content is quarantined whole; otherwise one copy is valid and
    # the other copies are repeats.
    entries = (F.when(F.col("_n_versions") > 1, F.array(entry("conflicting_id", F.col("n_rows"))))
                .when(F.col("n_rows") > 1, F.array(entry("valid", F.lit(1)),
                                                   entry("repeat", F.col("n_rows") - 1)))
                .otherwise(F.array(entry("valid", F.lit(1)))))
    decided = (candidates.select(*cols, F.explode(entries).alias("_e"))
                         .select(*cols, "_e.reason", "_e.n_rows"))
    labeled = row_rejects.unionByName(decided)

    quarantine = labeled.where(F.col("reason") != "valid")
    valid = labeled.where(F.col("reason") == "valid").select(*cols)
    summary = (labeled.groupBy("reason")
                      .agg(F.sum("n_rows").alias("n_rows"), F.count_distinct(id_col).alias("n_ids")))
    return Validation(valid=valid, quarantine=quarantine, summary=summary)
