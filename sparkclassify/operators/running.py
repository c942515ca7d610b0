"""Running totals over a whole table without one task that sorts all of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkclassify.sources.scratch import materialize


def running_totals(df: DataFrame, order: Sequence[str | Column], values: Sequence[str],
                   by: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``<value>_upto`` for each of ``values``: its sum over this row and all earlier
    ones in ``order``, within each group of ``by``. ``by`` columns must not be NULL.

    Rows are dealt out by ranges that Spark takes from the data, and written, so that the ranges
    stay as they are. Each task adds up its own range, and the sums of the ranges before it, of
    which there are few, come on top. Rows equal in ``order`` need not be summed in a stated
    sequence, so reduce them to one row first.
    """
    by = list(by)
    ranged = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, label="value-ranges")
    sums = ranged.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_{v}_sum") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, "_range", *[F.coalesce(F.sum(f"_{v}_sum").over(earlier), F.lit(0)).alias(f"_{v}_before")
                                          for v in values])
    within = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select("*", *[F.sum(v).over(within).alias(f"_{v}_within") for v in values])
    return summed.join(before, [*by, "_range"]).select(
        *df.columns, *[(F.col(f"_{v}_before") + F.col(f"_{v}_within")).alias(f"{v}_upto") for v in values])
