"""CSV dialects of the three inputs, and the raw holdout-line parser.

* Headed CSV whose quoted fields hold newlines, commas and doubled quotes.
* Headed CSV where a token (``NA``) marks a missing value.
* Headerless comma-space CSV, named by position, optionally skipping comment lines.
* Raw text lines of the income holdout, parsed and quarantined with Spark SQL.

Multi-line CSV cannot be split inside a file, so each such file is read by one
task; stage it to Parquet once (``sources.staging``) and read that afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.sources.tables import CENSUS_COLUMNS, CENSUS_NUMERIC


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name all columns by position; a count mismatch is an error."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


# Stands for "no value": only an empty unquoted field becomes this marker, and so NULL.
UNQUOTED_EMPTY_MARKER = "\u0000"


def read_multiline_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV with quoted multi-line fields and quotes escaped by doubling.

    Nothing is trimmed; an empty quoted field reads as '' and an empty unquoted
    field as NULL (the NULL marker is set to a control character no text holds,
    which keeps Spark from also reading '""' as NULL). With ``schema`` no
    inference pass is made.

    Line breaks inside quoted values are kept byte for byte when records end in LF
    (as Spark's CSV writer produces). For files whose records end in CR LF the
    parser detects that separator and reads a quoted CR LF as LF.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("nullValue", UNQUOTED_EMPTY_MARKER)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_null_token_csv(spark: SparkSession, path: str, null_token: str = "NA",
                        schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV where ``null_token`` (and an empty field) is NULL; numbers stay numeric.

    ``NaN`` stays a floating-point NaN, distinct from NULL.
    """
    reader = (spark.read.option("header", True).option("nullValue", null_token)
              .option("nanValue", "NaN").option("mode", "FAILFAST"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str] = CENSUS_COLUMNS,
                        int_columns: Sequence[str] = CENSUS_NUMERIC, trim: bool = True,
                        comment: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Headerless CSV named by position; fields trimmed; ``int_columns`` cast to int.

    ``schema`` gives names and types instead of ``names`` and ``int_columns``, so that
    fractional and long numbers arrive as numbers. A record with more or fewer fields
    than names is an error, whichever columns are read.

    Every field is read as a string first, so padded numbers (' 39') never turn a
    column into double, and the name list is checked against the field count.
    ``comment`` skips lines starting with that character. ``trim=False`` keeps
    fields exactly as written.
    """
    reader = (spark.read.option("header", False).option("inferSchema", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if comment:
        reader = reader.option("comment", comment)
    types = ({f.name: f.dataType for f in schema.fields} if schema is not None
             else {n: T.IntegerType() if n in set(int_columns) else T.StringType() for n in names})
    names = list(types)
    strings = rename_columns(reader.csv(path), names).schema
    raw = reader.option("mode", "FAILFAST").option("columnPruning", False).schema(strings).csv(path)
    cols = []
    for n in names:
        c = F.trim(F.col(n)) if trim else F.col(n)
        c = F.when(c == "", F.lit(None)).otherwise(c)
        cols.append(c.cast(types[n]).alias(n))
    return raw.select(*cols)


# How a number may be written: digits with an optional sign, and for fractions a point and an exponent.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"
FRACTION_PATTERN = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def _misfit(name: str, kind: T.DataType, null_token: str) -> Column:
    """What is wrong with a text field that should be a ``kind``; NULL for nothing."""
    text = F.coalesce(F.col(name), F.lit(""))
    fits = F.lit(True) if isinstance(kind, T.StringType) else text.try_cast(kind).isNotNull()
    if isinstance(kind, T.IntegralType):
        fits = fits & text.rlike(WHOLE_PATTERN)
    elif isinstance(kind, T.FractionalType):
        fits = fits & text.rlike(FRACTION_PATTERN)
    return F.when((text != null_token) & ~fits, F.concat(
        F.lit(f"column {name} is declared {kind.simpleString()}, but a record holds '"), text, F.lit("'")))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, null_token: str = "NA",
                   header: bool = False) -> DataFrame:
    """CSV under declared column names and types, refusing anything that does not fit them.

    ``null_token`` is NULL and ``NaN`` a floating-point NaN. A record with more or fewer
    fields than the schema has, or with a value that is not written as its type, makes the
    read fail, also when only some columns or the number of rows are asked for: every field
    takes part in a filter, which Spark cannot leave out. Nothing is trimmed.
    """
    strings = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.schema(strings).option("header", header).option("mode", "FAILFAST").option("columnPruning", False)
           .option("escape", '"').option("nullValue", UNQUOTED_EMPTY_MARKER)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    misfit = F.coalesce(*[_misfit(f.name, f.dataType, null_token) for f in schema.fields])
    checked = raw.where(F.when(misfit.isNull(), F.lit(True)).otherwise(F.raise_error(misfit).cast("boolean")))
    text = {f.name: F.coalesce(F.col(f.name), F.lit("")) for f in schema.fields}
    return checked.select(*[F.when(text[f.name] != null_token, text[f.name].try_cast(f.dataType)).alias(f.name)
                            for f in schema.fields])


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file's lines in the column ``line``, a carriage return at the end kept."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


# ---------------------------------------------------------------------------
# Raw holdout lines
# ---------------------------------------------------------------------------

INTEGER_PATTERN = "^[+-]?[0-9]+$"


def _line_fields(lines: DataFrame, line_col: str) -> DataFrame:
    """Adds the cleaned line (trailing CR removed), its kind and its ','-separated fields.

    The cleaned text and the field array come out of a one-row generator, so
    later filters on the fields cannot be pushed below it and re-split the line
    once per field they test: every line is split exactly once.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    once = F.inline(F.array(F.struct(text.alias("_text"), F.split(text, ",", -1).alias("_fields"))))
    df = lines.select("*", once)
    kind = (F.when(F.col("_text").startswith("|"), F.lit("comment"))
             .when(F.col("_text").rlike("^\\s*$"), F.lit("blank"))
             .otherwise(F.lit("record")))
    return df.withColumn("_kind", kind)


def _reject_reason(names: Sequence[str], int_columns: Sequence[str]):
    n_fields = F.size(F.col("_fields"))
    bad_number = F.lit(False)
    for i, n in enumerate(names):
        if n in int_columns:
            v = F.trim(F.col("_fields")[i])
            bad_number = bad_number | ((v != "") & (~v.rlike(INTEGER_PATTERN) | v.try_cast("int").isNull()))
    return (F.when(n_fields != len(names), F.lit("field_count"))
             .when(bad_number, F.lit("bad_number")))


def classify_lines(lines: DataFrame, line_col: str = "line", names: Sequence[str] = CENSUS_COLUMNS,
                   int_columns: Sequence[str] = CENSUS_NUMERIC) -> DataFrame:
    """Every line with ``kind`` (comment, blank, record) and ``reason`` (NULL when well formed)."""
    df = _line_fields(lines, line_col)
    reason = F.when(F.col("_kind") == "record", _reject_reason(names, set(int_columns)))
    return df.withColumn("kind", F.col("_kind")).withColumn("reason", reason)


def parse_lines(lines: DataFrame, line_col: str = "line", names: Sequence[str] = CENSUS_COLUMNS,
                int_columns: Sequence[str] = CENSUS_NUMERIC) -> DataFrame:
    """Every line with its other columns, ``kind``, ``n_fields``, ``reason`` and the named, trimmed,
    typed fields, which are NULL unless the line is a well-formed record.

    Write this table to use records, rejects and counts without parsing again. A field that is
    empty after trimming is NULL.
    """
    ints = set(int_columns)
    df = classify_lines(lines, line_col, names, int_columns)
    good = (F.col("kind") == "record") & F.col("reason").isNull()
    cols = []
    for i, n in enumerate(names):
        v = F.trim(F.get(F.col("_fields"), i))
        v = F.when(good & (v != ""), v)
        cols.append((v.try_cast("int") if n in ints else v).alias(n))
    return df.select(*lines.columns, "kind", F.size("_fields").cast("int").alias("n_fields"), "reason", *cols)


def records_of(parsed: DataFrame, keep: Sequence[str] = ("line_no",), names: Sequence[str] = CENSUS_COLUMNS) -> DataFrame:
    """The well-formed records of ``parse_lines``."""
    return parsed.where((F.col("kind") == "record") & F.col("reason").isNull()).select(*keep, *names)


def rejects_of(parsed: DataFrame, keep: Sequence[str] = ("line_no",), line_col: str = "line") -> DataFrame:
    """The malformed record lines of ``parse_lines`` as stored, with ``n_fields`` and ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line_col, "n_fields", "reason")


def parse_record_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_no",),
                       names: Sequence[str] = CENSUS_COLUMNS,
                       int_columns: Sequence[str] = CENSUS_NUMERIC) -> DataFrame:
    """Well-formed record lines split into named, trimmed, typed fields.

    Comment lines ('|') and blank lines are skipped; lines with another field count
    or a non-integer numeric field are left out (see ``quarantine_lines``).
    """
    return records_of(parse_lines(lines, line_col, names, int_columns), keep, names)


def quarantine_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("line_no",),
                     names: Sequence[str] = CENSUS_COLUMNS,
                     int_columns: Sequence[str] = CENSUS_NUMERIC) -> DataFrame:
    """Malformed record lines: keep..., the line as stored, n_fields and reason."""
    return rejects_of(parse_lines(lines, line_col, names, int_columns), keep, line_col)
