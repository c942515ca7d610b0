"""CSV dialects and raw-line parsing on small files the tests write themselves."""


import pytest
from pyspark.sql.types import StructType

from sparkclassify.sources import csv, staging
from sparkclassify.sources.tables import CENSUS_COLUMNS, CHECKUPS_SCHEMA


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_headerless_skips_comment_lines_and_trims(spark, tmp_path):
    # Made-up survey records in the comma-space layout, with a comment line first.
    text = ("|made-up extract\n"
            "50, ?, 8, Bachelor, 13, Single, Sales, Child, Group-A, Male, 0, 0, 40, Avalonia, >50K.\n"
            "39, Corporate, 77, Master, 14, Married, Trades, Spouse, Group-B, Female, 99999, 0, 20, ?, <=50K\n")
    path = _write(tmp_path, "census.csv", text)
    df = csv.read_headerless_csv(spark, path, comment="|")
    rows = df.collect()
    assert df.columns == CENSUS_COLUMNS and len(rows) == 2
    assert rows[0]["age"] == 50 and rows[0]["workclass"] == "?" and rows[0]["income"] == ">50K."
    assert dict(df.dtypes)["capital_gain"] == "int"
    raw = csv.read_headerless_csv(spark, path, comment="|", trim=False).collect()
    assert raw[0]["workclass"] == " ?" and raw[0]["income"] == " >50K."


def test_name_count_must_match(spark, tmp_path):
    path = _write(tmp_path, "short.csv", "1,2,3\n")
    with pytest.raises(ValueError):
        csv.read_headerless_csv(spark, path, names=["a", "b"], int_columns=[])


def test_null_token_keeps_numbers_numeric_and_nan_apart(spark, tmp_path):
    header = ",".join(f.name for f in CHECKUPS_SCHEMA.fields)
    line = ["7", "1", "50", "NA", "0", "NaN", "0", "0", "1", "0", "NA", "120.5", "80.0", "NaN", "NA", "90", "1"]
    path = _write(tmp_path, "checkups.csv", header + "\n" + ",".join(line) + "\n")
    declared = csv.read_null_token_csv(spark, path, "NA", CHECKUPS_SCHEMA).first()
    inferred_df = csv.read_null_token_csv(spark, path, "NA")
    assert declared["education"] is None and declared["totChol"] is None
    assert declared["BMI"] != declared["BMI"] and declared["cigsPerDay"] != declared["cigsPerDay"]
    types = dict(inferred_df.dtypes)
    assert types["sysBP"] == "double" and types["age"] == "int"


def test_multiline_csv_keeps_text_byte_for_byte(spark, tmp_path):
    # Made-up comments with an embedded line break, quotes, a comma and surrounding spaces.
    text = ('id,comment_text,n\n'
            '"a","line one\r\nline ""two"", end ",1\n'
            '"b","",0\n'
            'c,,\n')
    path = _write(tmp_path, "comments.csv", text)
    rows = {r["id"]: r for r in csv.read_multiline_csv(spark, path, "id string, comment_text string, n int").collect()}
    assert rows["a"]["comment_text"] == 'line one\r\nline "two", end '
    assert rows["b"]["comment_text"] == "" and rows["c"]["comment_text"] is None and rows["c"]["n"] is None


def test_multiline_csv_with_crlf_records_normalizes_quoted_line_breaks(spark, tmp_path):
    """Records ending in CR LF make the parser read a quoted CR LF as LF (documented limit)."""
    path = _write(tmp_path, "crlf.csv", 'id,comment_text\r\n"a","x\r\ny"\r\n')
    row = csv.read_multiline_csv(spark, path, "id string, comment_text string").first()
    assert row["comment_text"] == "x\ny"


def test_holdout_lines_are_parsed_skipped_or_quarantined(spark):
    lines = spark.createDataFrame([
        (0, "|made-up header comment"),
        (1, "25, Corporate, 100, Bachelor, 13, Single, Sales, Child, Group-A, Male, 0, 0, 40, Avalonia, <=50K.\r"),
        (2, "   "),
        (3, "25, Corporate, 100, Bachelor, 13, Single, Sales, Child, Group-A, Male, 0, 0, 40"),
        (4, "2x, Corporate, 100, Bachelor, 13, Single, Sales, Child, Group-A, Male, 0, 0, 40, Avalonia, >50K."),
        (5, ", , 100, Bachelor, 13, Single, Sales, Child, Group-A, Male, 0, 0, 40, Avalonia, >50K."),
    ], "line_no long, line string")
    parsed = {r["line_no"]: r for r in csv.parse_record_lines(lines).collect()}
    assert sorted(parsed) == [1, 5]
    assert parsed[1]["income"] == "<=50K." and parsed[1]["age"] == 25
    assert parsed[5]["age"] is None and parsed[5]["workclass"] is None
    bad = {r["line_no"]: (r["n_fields"], r["reason"]) for r in csv.quarantine_lines(lines).collect()}
    assert bad == {3: (13, "field_count"), 4: (15, "bad_number")}


@pytest.mark.parametrize("record", ["1,2,3,4", "1,2"])
def test_headerless_records_of_another_width_are_an_error(spark, tmp_path, record):
    path = _write(tmp_path, "ragged.csv", f"1,2,3\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        csv.read_headerless_csv(spark, path, names=["a", "b", "c"], int_columns=[]).select("a").collect()


def test_headerless_types_can_be_declared(spark, tmp_path):
    path = _write(tmp_path, "typed.csv", "1.5, 5000000000,x\n")
    row = csv.read_headerless_csv(spark, path, schema=StructType.fromDDL("a double, b long, c string")).first()
    assert tuple(row) == (1.5, 5_000_000_000, "x")


def test_only_one_trailing_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([(1, "a\r\r")], "line_no long, line string")
    assert csv.classify_lines(lines).first()["_text"] == "a\r"


def test_staging_refuses_other_names_of_a_source(spark, tmp_path, monkeypatch):
    source = tmp_path / "source"
    source.mkdir()
    (tmp_path / "link").symlink_to(source)
    monkeypatch.chdir(tmp_path)
    for target in (tmp_path / "link", f"file:{source}", f"{tmp_path}/x/../source/inner"):
        with pytest.raises(ValueError, match="overlaps source"):
            staging.check_targets({"t": str(source)}, {"t": str(target)})
