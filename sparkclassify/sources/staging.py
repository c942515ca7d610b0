"""Stage raw inputs as Parquet datasets, one target folder per input.

Raw inputs (CSV, text lines) are read row by row and multi-line CSV cannot be
split; staging each input once to Parquet gives later jobs column pruning,
predicate pushdown and splittable files. Each write replaces only its own target;
a target that equals, lies inside, or contains any source is refused before
anything is written.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _normalize(path: str) -> str:
    """Comparable form of a path: qualified by its file system, local links resolved."""
    spark = SparkSession.active()
    given = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = given.getFileSystem(spark._jsc.hadoopConfiguration())
    whole = store.makeQualified(given).toUri()
    if whole.getScheme() == "file":
        return "file:" + os.path.realpath(whole.getPath())
    return f"{whole.getScheme()}://{whole.getAuthority() or ''}{posixpath.normpath(whole.getPath())}"


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent.rstrip("/") + "/")


def check_targets(sources: Mapping[str, str], targets: Mapping[str, str]) -> None:
    """Raise when a target overlaps any source or another target."""
    src = {n: _normalize(p) for n, p in sources.items()}
    tgt = {n: _normalize(p) for n, p in targets.items()}
    for name, t in tgt.items():
        for sname, s in src.items():
            if _inside(t, s) or _inside(s, t):
                raise ValueError(f"target of {name!r} ({targets[name]}) overlaps source "
                                 f"{sname!r} ({sources[sname]}); refusing to write")
        for other, t2 in tgt.items():
            if other != name and (_inside(t, t2) or _inside(t2, t)):
                raise ValueError(f"targets of {name!r} and {other!r} overlap")


def stage_tables(spark: SparkSession, sources: Mapping[str, str], targets: Mapping[str, str],
                 source_format: str = "parquet", reader_options: Mapping[str, str] | None = None) -> DataFrame:
    """Copy each source into Parquet at its own target and report (dataset, n_rows, n_columns).

    Rows, NULLs, NaNs and strings are copied unchanged. Running again replaces each
    target's content (never appends); no other folder is touched. The report is
    read back from the written targets, so it counts what landed.
    """
    missing = set(sources) ^ set(targets)
    if missing:
        raise ValueError(f"sources and targets differ in names: {sorted(missing)}")
    check_targets(sources, targets)
    report = None
    for name in sources:
        df = spark.read.format(source_format).options(**(reader_options or {})).load(sources[name])
        df.write.mode("overwrite").parquet(targets[name])
        written = spark.read.parquet(targets[name])
        row = written.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("dataset"), "n_rows", F.lit(len(written.columns)).cast("int").alias("n_columns"))
        report = row if report is None else report.unionByName(row)
    return report

