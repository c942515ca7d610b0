"""Small column-expression builders: missing-value tests and seeded key hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, name: str, include_nan: bool = True) -> Column:
    """True when the cell is NULL, or NaN for a floating-point column."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if include_nan and isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, names: Iterable[str] | None = None,
                include_nan: bool = True) -> Column:
    """True when any listed column (default: all) is missing."""
    names = list(df.columns if names is None else names)
    cond = F.lit(False)
    for n in names:
        cond = cond | is_missing(df, n, include_nan)
    return cond


def missing_names(df: DataFrame, names: Iterable[str], include_nan: bool = True) -> Column:
    """Array of the listed column names that are missing in this row, in list order."""
    names = list(names)
    flagged = F.array(*[F.when(is_missing(df, n, include_nan), F.lit(n)) for n in names])
    return F.filter(flagged, lambda x: x.isNotNull())


def null_safe_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN mapped to NULL, so aggregates skip it."""
    c = F.col(name).cast("double")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    return c


def seeded_md5(key: Column, seed: int | str) -> Column:
    """Lowercase hex md5 of the text '<seed>:<key>'; a stable, partition-free row hash."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def md5_fraction_below(key: Column, seed: int | str, fraction: float) -> Column:
    """True when the first 8 hex digits of ``seeded_md5`` fall below fraction * 2^32.

    The threshold is ceil(fraction * 2^32); for 0.8 that is 0xcccccccd.
    """
    import math

    threshold = math.ceil(fraction * (1 << 32))
    head = F.conv(F.substring(seeded_md5(key, seed), 1, 8), 16, 10).cast("long")
    return head < F.lit(threshold)


def require_not_null(c: Column, message: str) -> Column:
    """Pass the value through, failing the query when it is NULL."""
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)
