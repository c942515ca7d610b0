"""Vector helpers: read MLlib vectors as rows without a Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_entries(df: DataFrame, vector_col: str, keep: Sequence[str],
                   slot_name: str = "slot", value_name: str = "value",
                   drop_zeros: bool = True) -> DataFrame:
    """One row per stored vector entry: the ``keep`` columns, slot and value.

    Works for sparse and dense vectors alike by unwrapping the vector struct
    (type, size, indices, values) instead of expanding it to a full array, so a
    2^18-wide sparse vector costs only its non-zero entries.
    """
    u = F.unwrap_udt(F.col(vector_col))
    # Dense vectors carry no indices; their positions are 0 .. size-1.
    idx = F.when(u["type"] == 1, F.sequence(F.lit(0), F.size(u["values"]) - 1)).otherwise(u["indices"])
    entries = F.arrays_zip(idx.alias("i"), u["values"].alias("v"))
    out = (df.select(*keep, F.explode(entries).alias("e"))
             .select(*keep, F.col("e.i").cast("int").alias(slot_name),
                     F.col("e.v").alias(value_name)))
    if drop_zeros:
        out = out.where(F.col(value_name) != 0)
    return out


def vector_element(vector_col: str, index: int = 1, dtype: str = "float64") -> Column:
    """Element ``index`` of a vector column, as float64 or float32."""
    return vector_to_array(F.col(vector_col), dtype)[index]


def positive_probability(probability_col: str = "probability") -> Column:
    """Probability of class 1 as float, the second slot of the probability vector."""
    return vector_element(probability_col, 1, "float32")
