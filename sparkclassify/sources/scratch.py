"""Shared working folders for intermediate tables and checkpoints.

Jobs write intermediate tables and cut lineage under the folder the cluster names
in ``spark.checkpoint.dir`` (shared storage, so any executor can read back what
another wrote). Each run takes a fresh sub-folder, so nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, or the folder
    given to ``setCheckpointDir`` where that setting is missing."""
    root = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for "
                           "intermediate tables in the session configuration")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/sparkclassify/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str | None = None, label: str = "stage", rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    Survives executor loss (the data sits on shared storage, not executor
    memory or local disk) and lets several later steps reuse one computation.
    With ``rows_per_file`` a task writes several files, which later tasks can share out.
    """
    spark = df.sparkSession
    path = path or fresh_folder(spark, label)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    (writer.option("maxRecordsPerFile", rows_per_file) if rows_per_file else writer).parquet(path)
    return spark.read.parquet(path)


def write_tables(tables: dict[str, DataFrame], max_parallel: int = 4) -> None:
    """Write independent tables (path -> DataFrame) as Parquet, several jobs at a time.

    Each write is its own Spark job; submitting them from a few threads lets the
    scheduler overlap small jobs instead of running them one after another.
    Existing paths are never overwritten.
    """
    from concurrent.futures import ThreadPoolExecutor

    def write(item):
        path, df = item
        df.write.mode("errorifexists").parquet(path)

    with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(tables)))) as pool:
        list(pool.map(write, tables.items()))
