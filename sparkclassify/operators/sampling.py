"""Ordered previews, order-independent caps and seeded train/test splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkclassify.functions.columns import md5_fraction_below, seeded_md5

DEFAULT_SEED = 20250510


def top_n_ranked(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a top-k (each task keeps its best n, one task
    merges them), so at most n rows per task move; the rank window then runs
    over those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first n rows in a stated order (default: every column ascending, NULL first)."""
    cols = list(order_by or df.columns)
    return top_n_ranked(df, [F.col(c).asc_nulls_first() for c in cols], n)


def cap_rows(df: DataFrame, key: str, n: int | None = 5000, seed: int = DEFAULT_SEED,
             rank_col: str = "cap_rank") -> DataFrame:
    """At most n rows chosen by the smallest md5('<seed>:<key>'), then the key.

    The choice depends only on the keys, never on file order or partitioning.
    ``n=None`` returns all rows as they are, unranked. The capped rows are spread back over the
    default parallelism so a later fit does not run in one task.
    """
    h = seeded_md5(F.col(key), seed)
    if n is None:
        return df
    order = [h, F.col(key)]
    capped = top_n_ranked(df, order, n, rank_col)
    return capped.repartition(df.sparkSession.sparkContext.defaultParallelism)


def keyed_fold(key: Column, seed: int = DEFAULT_SEED, train_fraction: float = 0.8,
               names: tuple[str, str] = ("train", "test")) -> Column:
    """'train' when the first 8 hex digits of md5('<seed>:<key>') fall below fraction * 2^32.

    Every copy of a key lands in the same fold, and the fold never depends on
    partitioning, row order or the other rows.
    """
    return F.when(md5_fraction_below(key, seed, train_fraction), F.lit(names[0])).otherwise(F.lit(names[1]))


def keyed_split(df: DataFrame, key: str, weights=(0.8, 0.2), seed: int = DEFAULT_SEED):
    """(train, test) by the seeded key hash; disjoint and complete."""
    frac = weights[0] / (weights[0] + weights[1])
    fold = keyed_fold(F.col(key), seed, frac)
    return df.where(fold == "train"), df.where(fold == "test")


def random_fold(weights: Sequence[float], names: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """A fold name drawn per row from a seeded uniform stream, for tables with no key.

    Deterministic for a given input partitioning; a repeated row may land in
    different folds.
    """
    total = float(sum(weights))
    u = F.rand(seed)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for b, name in zip(bounds, names):
        expr = F.when(u < b, F.lit(name)) if expr is None else expr.when(u < b, F.lit(name))
    return expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])


def random_split(df: DataFrame, weights=(0.8, 0.2), names=("train", "validation"),
                 seed: int = DEFAULT_SEED, fold_col: str = "fold"):
    """(labeled, [fold frames]): every row gets exactly one fold in one pass.

    The labeled frame is the single source of truth; the folds are filters of it,
    so materializing it once keeps the folds disjoint and complete.
    """
    labeled = df.withColumn(fold_col, random_fold(weights, names, seed))
    return labeled, [labeled.where(F.col(fold_col) == n).drop(fold_col) for n in names]


def spread(df: DataFrame) -> DataFrame:
    """The rows in at least as many partitions as the cluster works on at once, for fits that add up
    their rows and so give the same model in any arrangement. Large tables are not moved."""
    wanted = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= wanted else df.repartition(wanted, F.rand(DEFAULT_SEED))


def gathered(df: DataFrame) -> DataFrame:
    """The rows in at most twice as many partitions as the cluster works on at once. In fits over very
    many features, groups of partitions send sums of that size to the driver, which would otherwise
    get more of them the larger the table is."""
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


def fit_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """The rows in an arrangement that depends on their content alone, for models that draw
    samples per partition: the same rows then give the same model on any cluster and for any
    layout of the files.

    Equal rows are counted before they are moved and then dealt out evenly, so that a row that
    makes up much of the table does not fill one partition. The number of partitions follows
    from ``n_rows``: 40,000 rows each, and a million each in large tables.
    """
    cols = df.columns
    copies = (df.groupBy(*cols).agg(F.count("*").alias("_copies"))
              .select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("_copy")))
    n = max(4, min(n_rows // 40_000, 64 + n_rows // 1_000_000))
    return copies.repartition(n, *cols, "_copy").sortWithinPartitions(*cols, "_copy").drop("_copy")
