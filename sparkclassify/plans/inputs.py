"""Profiles of all six inputs, and staging them as Parquet datasets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sparkclassify.operators import profiling
from sparkclassify.sources.csv import parse_record_lines
from sparkclassify.sources.scratch import fresh_folder
from sparkclassify.sources.staging import stage_tables
from sparkclassify.sources.tables import INPUT_TABLES, read_inputs, read_table, table_path


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, n_rows, n_cols) of every input table as stored."""
    return profiling.table_shape(read_inputs(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, position, column_name, data_type, n_null); one scan per table."""
    return profiling.column_profile(read_inputs(spark, data_dir))


def null_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dataset, total_nulls, n_rows, null_ratio) of every input table."""
    return profiling.null_summary(read_inputs(spark, data_dir))


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL audit of the survey's train and parsed test files and the comment tables."""
    datasets = {
        "census_train": read_table(spark, data_dir, "census_train"),
        "census_test": parse_record_lines(read_table(spark, data_dir, "census_test_lines")).drop("line_no"),
        "talk_comments": read_table(spark, data_dir, "talk_comments"),
        "comment_queue": read_table(spark, data_dir, "comment_queue"),
        "queue_labels": read_table(spark, data_dir, "queue_labels"),
    }
    return profiling.profile_datasets(datasets)


def stage_raw_inputs(spark: SparkSession, data_dir: str, targets: Mapping[str, str] | None = None) -> DataFrame:
    """Copy each input table to its own target Parquet folder; (dataset, n_rows, n_columns).

    Without ``targets`` each table goes to its own folder under a fresh staging
    folder in the session's checkpoint folder.
    """
    if targets is None:
        root = fresh_folder(spark, "staged_inputs")
        targets = {n: f"{root}/{n}" for n in INPUT_TABLES}
    sources = {n: table_path(data_dir, n) for n in INPUT_TABLES if n in targets}
    return stage_tables(spark, sources, dict(targets))
