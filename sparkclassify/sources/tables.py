"""The six input tables, their declared schemas and column roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Labeled comments: the parent label first, then its five children.
COMMENT_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
PARENT_LABEL = "toxic"
CHILD_LABELS = COMMENT_LABELS[1:]

# Heart-study checkups: every column except the key and the outcome is a feature.
CHECKUP_KEY = "patient_id"
CHECKUP_LABEL = "TenYearCHD"
CHECKUP_FEATURES = ["male", "age", "education", "currentSmoker", "cigsPerDay", "BPMeds",
                    "prevalentStroke", "prevalentHyp", "diabetes", "totChol", "sysBP", "diaBP",
                    "BMI", "heartRate", "glucose"]
# Measurements known to have gaps, in reporting order.
CHECKUP_GAPPY = ["education", "cigsPerDay", "BPMeds", "totChol", "BMI"]

# Income survey: the 15 fields of a record in file order.
CENSUS_COLUMNS = ["age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
                  "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                  "hours_per_week", "native_country", "income"]
CENSUS_CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship",
                      "race", "sex", "native_country"]
CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_LABEL = "income"
CENSUS_STRINGS = CENSUS_CATEGORICAL + [CENSUS_LABEL]

COMMENTS_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("comment_text", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in COMMENT_LABELS])

NEW_COMMENTS_SCHEMA = T.StructType(COMMENTS_SCHEMA.fields[:2])
SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())] + [T.StructField(c, T.FloatType()) for c in COMMENT_LABELS])

QUEUE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("comment_text", T.StringType()),
    T.StructField("posted_at", T.TimestampType()), T.StructField("received_at", T.TimestampType())])

_CHECKUP_DOUBLES = {"cigsPerDay", "sysBP", "diaBP", "BMI"}
CHECKUPS_SCHEMA = T.StructType(
    [T.StructField(CHECKUP_KEY, T.LongType())]
    + [T.StructField(c, T.DoubleType() if c in _CHECKUP_DOUBLES else T.IntegerType())
       for c in CHECKUP_FEATURES]
    + [T.StructField(CHECKUP_LABEL, T.IntegerType())])

CENSUS_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in CENSUS_NUMERIC else T.StringType())
     for c in CENSUS_COLUMNS])

INPUT_TABLES = ["talk_comments", "comment_queue", "queue_labels", "heart_checkups",
                "census_train", "census_test_lines"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """The input tables by name, in the listed order."""
    return {n: read_table(spark, data_dir, n) for n in (names or INPUT_TABLES)}
