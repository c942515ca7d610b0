"""Table profiling: shapes, NULL audits, placeholder counts and numeric summaries.

Each profile reads its table once: all per-column counts are computed in one
global aggregate (partial aggregation in every task, one small final merge) and
the single result row is then turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkclassify.functions.columns import any_missing, is_missing, null_safe_double
from sparkclassify.operators.running import running_totals


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _rows_from_wide(wide: DataFrame, entries: Sequence[dict]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry.

    Each entry maps output column names to Columns over ``wide``.
    """
    structs = [F.struct(*[v.alias(k) for k, v in e.items()]) for e in entries]
    return wide.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, n_rows, n_cols) per table; all rows count, NULLs and repeats included."""
    return _union_all([
        df.agg(F.count(F.lit(1)).alias("n_rows"))
          .select(F.lit(name).alias("dataset"), "n_rows",
                  F.lit(len(df.columns)).cast("int").alias("n_cols"))
        for name, df in tables.items()])


def column_null_counts(df: DataFrame, dataset: str, include_nan: bool = False) -> DataFrame:
    """(dataset, position, column_name, data_type, n_rows, n_null) in one scan of ``df``."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(df, c, include_nan)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [{
        "dataset": F.lit(dataset),
        "position": F.lit(i + 1).cast("int"),
        "column_name": F.lit(f.name),
        "data_type": F.lit(f.dataType.simpleString()),
        "n_rows": F.col("n_rows"),
        "n_null": F.col(f"n{i}"),
    } for i, f in enumerate(df.schema.fields)]
    return _rows_from_wide(wide, entries)


def column_profile(tables: Mapping[str, DataFrame], include_nan: bool = False) -> DataFrame:
    """(dataset, position, column_name, data_type, n_null) for every column of every table."""
    return _union_all([column_null_counts(df, name, include_nan) for name, df in tables.items()]) \
        .select("dataset", "position", "column_name", "data_type", "n_null")


def profile_datasets(datasets: Mapping[str, DataFrame], include_nan: bool = False) -> DataFrame:
    """(dataset, column_name, n_rows, n_null) over several named datasets of any shape."""
    return _union_all([column_null_counts(df, name, include_nan) for name, df in datasets.items()]) \
        .select("dataset", "column_name", "n_rows", "n_null")


def null_summary(tables: Mapping[str, DataFrame], include_nan: bool = False) -> DataFrame:
    """(dataset, total_nulls, n_rows, null_ratio): NULL cells over rows, NULL for no rows.

    The ratio is an upper bound on the share of incomplete rows and can exceed 1.
    """
    frames = []
    for name, df in tables.items():
        total = F.lit(0).cast("long")
        for c in df.columns:
            total = total + F.count_if(is_missing(df, c, include_nan))
        frames.append(
            df.agg(total.alias("total_nulls"), F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("dataset"), "total_nulls", "n_rows",
                      F.try_divide(F.col("total_nulls").cast("double"), F.col("n_rows")).alias("null_ratio")))
    return _union_all(frames)


def complete_case_retention(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(n_rows, n_complete, n_incomplete, retention) where complete means no NULL or NaN."""
    return (df.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_if(~any_missing(df, cols)).alias("n_complete"))
              .select("n_rows", "n_complete", (F.col("n_rows") - F.col("n_complete")).alias("n_incomplete"),
                      F.try_divide(F.col("n_complete").cast("double"), F.col("n_rows")).alias("retention")))


def placeholder_counts(datasets: Mapping[str, DataFrame], cols: Sequence[str],
                       token: str = "?", trim: bool = True) -> DataFrame:
    """(dataset, column_name, n_rows, n_placeholder): cells equal to ``token``.

    With ``trim`` the cell is compared after removing surrounding spaces, so the
    ' ?' of comma-space files counts; NULL never counts.
    """
    frames = []
    for name, df in datasets.items():
        def cell(c):
            return F.trim(F.col(c)) if trim else F.col(c)
        wide = df.agg(F.count(F.lit(1)).alias("n_rows"),
                      *[F.count_if(cell(c) == F.lit(token)).alias(f"p{i}") for i, c in enumerate(cols)])
        frames.append(_rows_from_wide(wide, [{
            "dataset": F.lit(name), "column_name": F.lit(c),
            "n_rows": F.col("n_rows"), "n_placeholder": F.col(f"p{i}")} for i, c in enumerate(cols)]))
    return _union_all(frames)


QUARTILES = [0.25, 0.5, 0.75]


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """(column_name, q0, q1, ...): linearly interpolated quantiles at position p * (count - 1).

    NULL and NaN are skipped. Values are first counted per (column, value) with
    map-side partial aggregation; a running count over each column's distinct values,
    shared by tasks that each take a range of values, then locates the two values
    around every position.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), null_safe_double(df, c).alias("v")) for c in cols])
    counts = (df.select(F.explode(cells).alias("_c")).select("_c.*").where(F.col("v").isNotNull())
                .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c")))
    summed = running_totals(counts, ["v"], ["c"], by=["column_name"]).withColumnRenamed("c_upto", "upto")
    ranked = summed.join(summed.groupBy("column_name").agg(F.max("upto").alias("n")), "column_name")
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        # The value at 0-based rank r is the smallest v whose running count exceeds r.
        aggs += [F.min(F.when(F.col("upto") > F.floor(pos), F.col("v"))).alias(f"lo{i}"),
                 F.min(F.when(F.col("upto") > F.ceil(pos), F.col("v"))).alias(f"hi{i}"),
                 F.first(pos - F.floor(pos)).alias(f"frac{i}")]
    wide = ranked.groupBy("column_name").agg(*aggs)
    return wide.select("column_name", *[
        (F.col(f"lo{i}") + F.col(f"frac{i}") * (F.col(f"hi{i}") - F.col(f"lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))])


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """(column_name, count, mean, stddev, min, q1, median, q3, max) per column.

    NULL and NaN are missing and skipped. ``stddev`` is the sample deviation.
    With ``exact`` the quartiles interpolate linearly between sorted values at
    position p * (count - 1) (``exact_quantiles``); otherwise ``percentile_approx``
    returns values of the column whose rank is within count / ``accuracy`` of the
    exact one, in one pass with bounded memory.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = null_safe_double(df, c)
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if not exact:
            aggs.append(F.percentile_approx(v, QUARTILES, accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    stats = _rows_from_wide(wide, [{
        "column_name": F.lit(c),
        "count": F.col(f"c{i}"),
        "mean": F.col(f"m{i}"),
        "stddev": F.col(f"s{i}"),
        "min": F.col(f"lo{i}"),
        "q1": F.col(f"q{i}")[0].cast("double") if not exact else F.lit(None).cast("double"),
        "median": F.col(f"q{i}")[1].cast("double") if not exact else F.lit(None).cast("double"),
        "q3": F.col(f"q{i}")[2].cast("double") if not exact else F.lit(None).cast("double"),
        "max": F.col(f"hi{i}"),
    } for i, c in enumerate(cols)])
    if not exact:
        return stats
    quartiles = exact_quantiles(df, cols, QUARTILES)
    return (stats.drop("q1", "median", "q3").join(quartiles, "column_name", "left")
                 .select("column_name", "count", "mean", "stddev", "min", F.col("q0").alias("q1"),
                         F.col("q1").alias("median"), F.col("q2").alias("q3"), "max"))


def positive_rates(df: DataFrame, dataset: str, labels: Sequence[str],
                   skip_value: int | None = None) -> DataFrame:
    """(dataset, label, n_rows, n_positive, positive_share) per 0/1 label.

    Rows whose label equals ``skip_value`` (for example -1 for "not rated") or is
    NULL are not counted for that label.
    """
    aggs = []
    for i, c in enumerate(labels):
        counted = F.col(c).isNotNull() if skip_value is None else (F.col(c) != F.lit(skip_value))
        aggs += [F.count_if(counted).alias(f"n{i}"), F.count_if(counted & (F.col(c) == 1)).alias(f"p{i}")]
    wide = df.agg(*aggs)
    return _rows_from_wide(wide, [{
        "dataset": F.lit(dataset), "label": F.lit(c),
        "n_rows": F.col(f"n{i}"), "n_positive": F.col(f"p{i}"),
        "positive_share": F.try_divide(F.col(f"p{i}").cast("double"), F.col(f"n{i}")),
    } for i, c in enumerate(labels)])


def category_cells(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, category): one row per categorical cell, NULLs included."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category"))
                      for c in cols])
    return df.select(*keep, F.explode(cells).alias("_c")).select(*keep, "_c.column_name", "_c.category")


def unseen_categories(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, category, n_test_rows) for test categories absent from that train column.

    Both sides are reduced to distinct (column, category) pairs with partial
    aggregation before the anti-join, so the join is over dictionaries, not rows.
    """
    seen = category_cells(train, cols).where(F.col("category").isNotNull()).distinct()
    tested = (category_cells(test, cols).where(F.col("category").isNotNull())
              .groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n_test_rows")))
    return tested.join(seen, ["column_name", "category"], "left_anti")
