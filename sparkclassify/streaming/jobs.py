"""Runnable stream jobs: read a queue folder as a stream and append to a table.

Each job takes the folder the queue files arrive in, the folder of its table and a
checkpoint folder for its progress (by default both new ones under the session's
``spark.checkpoint.dir``) and returns the table. Calling a job again with the same folders
resumes from the saved progress and processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkclassify.plans import comments
from sparkclassify.sources.scratch import fresh_folder, materialize
from sparkclassify.sources.tables import QUEUE_SCHEMA
from sparkclassify.streaming.queue import (SCORED_SCHEMA, append_stream, first_deliveries, read_queue_stream,
                                           score_deliveries)


def _append(rows: DataFrame, schema, table: str | None, checkpoint_dir: str | None) -> DataFrame:
    spark = rows.sparkSession
    table = table or fresh_folder(spark, "stream_table")
    append_stream(rows, table, checkpoint_dir or f"{table.rstrip('/')}_checkpoint")
    return spark.read.schema(schema).parquet(table)


def stream_deliveries(spark: SparkSession, source_dir: str, table: str | None = None,
                      checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Every delivery; reduce it with ``latest_comments`` or ``volume_by_hour``."""
    return _append(read_queue_stream(spark, source_dir, files_per_batch), QUEUE_SCHEMA, table, checkpoint_dir)


def stream_first_deliveries(spark: SparkSession, source_dir: str, table: str | None = None,
                            checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Every comment once, at its first delivery."""
    return _append(first_deliveries(read_queue_stream(spark, source_dir, files_per_batch)), QUEUE_SCHEMA,
                   table, checkpoint_dir)


def fit_comment_models(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> comments.TextModels:
    """The six text models, fitted once on valid labeled comments."""
    work = work_dir or fresh_folder(spark, "comment_models")
    valid = materialize(comments.valid_comments(spark, data_dir), f"{work}/valid")
    return comments.fit_text_models(valid, work_dir=f"{work}/fit")


def stream_scores(spark: SparkSession, models: comments.TextModels, source_dir: str, table: str | None = None,
                  checkpoint_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Every delivery with its scores; reduce it with ``latest_scores``. A new process
    resumes with the same models by ``TextModels.load``."""
    return _append(score_deliveries(read_queue_stream(spark, source_dir, files_per_batch), models), SCORED_SCHEMA,
                   table, checkpoint_dir)
