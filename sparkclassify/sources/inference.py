"""CSV files whose column types nobody declared."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.sources.csv import WHOLE_PATTERN, rename_columns

DECIMAL_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
# Narrowest first: a column gets the first type that all its values fit.
NUMBER_TYPES = {"int": WHOLE_PATTERN, "bigint": WHOLE_PATTERN, "double": DECIMAL_PATTERN}


@dataclass(frozen=True)
class InferredTable:
    """``rows`` under the types found, and the type and number of missing values per column."""

    rows: DataFrame
    types: dict[str, str]
    n_missing: dict[str, int]


def _value(name: str, null_token: str | None) -> Column:
    """The trimmed field; NULL if it is empty or the token."""
    text = F.trim(F.col(name))
    return F.when((text != "") & (text != F.lit(null_token or "")), text)


def read_inferred_csv(spark: SparkSession, path: str, names: Sequence[str] | None = None,
                      null_token: str | None = None, comment: str | None = None) -> InferredTable:
    """Reads CSV with a header, or without one under ``names``, and finds each column's type.

    A type is int, bigint or double if all values of the column fit it, else string, as is a
    column without values. Every record counts, in one pass over the file. Blank lines, lines
    that begin with ``comment`` and records with another number of fields are left out.
    """
    reader = spark.read.option("columnPruning", False).option("header", names is None)
    reader = reader.option("comment", comment) if comment else reader
    strings = reader.csv(path)
    strings = rename_columns(strings, names) if names is not None else strings
    raw = reader.option("mode", "DROPMALFORMED").schema(strings.schema).csv(path)
    values = {name: _value(name, null_token) for name in raw.columns}
    checks = []
    for i, value in enumerate(values.values()):
        checks.append(F.count_if(value.isNull()).alias(f"missing{i}"))
        checks += [F.bool_and(F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(kind).isNotNull())).alias(f"{kind}{i}")
                   for kind, pattern in NUMBER_TYPES.items()]
    found = raw.agg(*checks).first()
    types = {name: next((kind for kind in NUMBER_TYPES if found[f"{kind}{i}"]), "string") for i, name in enumerate(values)}
    rows = raw.select(*[value.cast(types[name]).alias(name) for name, value in values.items()])
    return InferredTable(rows, types, {name: found[f"missing{i}"] for i, name in enumerate(values)})
