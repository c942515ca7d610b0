"""Tabular features: category dictionaries, one-hot blocks, label index, assembly.

Category dictionaries are computed as a distributed count per (column, value)
with map-side partial aggregation, numbered by falling training frequency with
ties by ascending binary string order. Only the dictionaries reach the driver: they
have one entry per coefficient of a model fitted on them, which stands there as well.
Encoding is the standard MLlib chain (one string indexer for all columns, one-hot encoder,
vector assembler), which numbers categories in the same way, so every row is transformed
inside the JVM.

Unseen values and NULL index to k (one past the last category); the one-hot
encoder drops that last slot, so an unseen category is an all-zero block while
every training category keeps its slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkclassify.operators.profiling import category_cells


def category_dictionary(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, category, n_train, category_index, n_categories) from training rows.

    NULL is not a category. The numbering window runs over the per-category
    counts, one partition per column, never over raw rows.
    """
    counts = (category_cells(train, cols).where(F.col("category").isNotNull())
              .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n_train")))
    order = Window.partitionBy("column_name").orderBy(F.col("n_train").desc(), F.col("category").asc())
    return (counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))
                  .withColumn("n_categories", F.count(F.lit(1)).over(Window.partitionBy("column_name"))
                              .cast("int")))


@dataclass
class TabularEncoder:
    """Fitted encoding state: category lists, label classes and the MLlib chain."""

    categorical: list[str]
    numeric: list[str]
    categories: dict[str, list[str]]
    indexer: StringIndexerModel | None = None
    label_col: str | None = None
    label_classes: list[str] = field(default_factory=list)
    features_col: str = "features"

    def index_cols(self) -> list[str]:
        return [f"{c}__index" for c in self.categorical]

    def onehot_cols(self) -> list[str]:
        return [f"{c}__onehot" for c in self.categorical]

    def widths(self) -> dict[str, int]:
        return {c: len(self.categories[c]) for c in self.categorical}

    def index(self, df: DataFrame) -> DataFrame:
        """Adds each column's category index; unseen values and NULL map to k."""
        return self.indexer.transform(df) if self.categorical else df

    def label_indexer(self, output_col: str = "label", keep_unseen_label: bool = False) -> StringIndexerModel:
        """Label classes 0..k-1; an unseen value is an error, or class k with ``keep_unseen_label``.

        Keeping unseen labels adds an empty extra class, which turns a two-class
        problem into a three-class one for every model fitted on it.
        """
        return StringIndexerModel.from_labels(self.label_classes, inputCol=self.label_col, outputCol=output_col,
                                              handleInvalid="keep" if keep_unseen_label else "error")

    def transform(self, df: DataFrame, with_label: bool = True, label_output: str = "label") -> DataFrame:
        indexed = self.index(df)
        ohe_model = (OneHotEncoder(inputCols=self.index_cols(), outputCols=self.onehot_cols(), dropLast=True)
                     .fit(indexed.limit(0)))
        encoded = ohe_model.transform(indexed)
        assembled = VectorAssembler(inputCols=self.onehot_cols() + list(self.numeric),
                                    outputCol=self.features_col, handleInvalid="error").transform(encoded)
        if with_label and self.label_col:
            assembled = self.label_indexer(label_output).transform(assembled)
        return assembled

    def slot_names(self) -> list[tuple[int, str, str]]:
        """(slot, name, source_column): 'column=category' for one-hot slots, then numeric names."""
        out, slot = [], 0
        for c in self.categorical:
            for cat in self.categories[c]:
                out.append((slot, f"{c}={cat}", c))
                slot += 1
        for c in self.numeric:
            out.append((slot, c, c))
            slot += 1
        return out


def label_dictionary(train: DataFrame, label_col: str) -> DataFrame:
    """(label value, n_train, label_index): 0 for the most frequent class, ties by string."""
    counts = train.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(F.count(F.lit(1)).alias("n_train"))
    order = Window.orderBy(F.col("n_train").desc(), F.col(label_col).asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int"))


def fit_tabular_encoder(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                        label_col: str | None = None) -> TabularEncoder:
    """Fit dictionaries (and label classes) on training rows only."""
    encoder = TabularEncoder(list(categorical), list(numeric), {}, label_col=label_col)
    if categorical:
        encoder.indexer = StringIndexer(inputCols=encoder.categorical, outputCols=encoder.index_cols(),
                                        stringOrderType="frequencyDesc", handleInvalid="keep").fit(train)
        encoder.categories = dict(zip(encoder.categorical, map(list, encoder.indexer.labelsArray)))
    if label_col:
        encoder.label_classes = list(StringIndexer(inputCol=label_col, outputCol="label").fit(train).labels)
    return encoder


def assemble(df: DataFrame, cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Numeric columns concatenated in order into one vector; NULL or NaN is an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out_col, handleInvalid="error").transform(df)
