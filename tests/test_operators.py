"""Operators on small hand-built rows, including the awkward ones."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sparkclassify.operators import cleaning, profiling, sampling
from sparkclassify.sources.tables import COMMENT_LABELS

LABELED = "id string, comment_text string, toxic int, severe_toxic int, obscene int, threat int, insult int, identity_hate int"


def test_null_and_nan_are_missing_for_drop_but_only_null_is_counted(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert cleaning.drop_incomplete(df).count() == 1
    prof = profiling.column_profile({"t": df}).first()
    assert prof["n_null"] == 1 and prof["data_type"] == "double"
    ret = profiling.complete_case_retention(df).first()
    assert (ret["n_rows"], ret["n_complete"], ret["n_incomplete"]) == (3, 1, 2)


def test_empty_table_gives_null_ratios(spark):
    df = spark.createDataFrame([], "x int")
    s = profiling.null_summary({"t": df}).first()
    assert s["n_rows"] == 0 and s["total_nulls"] == 0 and s["null_ratio"] is None
    assert profiling.complete_case_retention(df).first()["retention"] is None


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = profiling.describe_numeric(df, ["x"]).first()
    assert (r["count"], r["q1"], r["median"], r["q3"]) == (4, 1.75, 2.5, 3.25)
    assert math.isclose(r["stddev"], 1.2909944487358056)
    one = profiling.describe_numeric(spark.createDataFrame([(5,)], "x int"), ["x"]).first()
    assert one["stddev"] is None


def test_approx_quartiles_are_values_of_the_column(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("x"))
    r = profiling.describe_numeric(df, ["x"], exact=False).first()
    for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
        assert q == int(q) and abs(q - p * 1000) <= 0.001 * 1000 + 1


def test_hierarchy_violations_ignore_null_parent(spark):
    rows = [("a" * 16, "t", 0, 0, 1, 0, 1, 0), ("b" * 16, "t", None, 1, 0, 0, 0, 0),
            ("c" * 16, "t", 1, 1, 0, 0, 0, 0), ("d" * 16, "t", 0, None, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, LABELED)
    out = cleaning.label_hierarchy_violations(df, "toxic", COMMENT_LABELS[1:]).collect()
    assert [(r["id"], r["violated_labels"]) for r in out] == [("a" * 16, ["obscene", "insult"])]


def test_validation_reasons(spark):
    ok = "0123456789abcdef"
    rows = [
        ("More", "spilled text", None, None, None, None, None, None),  # made-up spilled fragment
        ("More", None, None, None, None, None, None, None),
        ("fedcba9876543210", "x", 0, None, 0, 0, 0, 0),
        ("00000000000000aa", "x", 0, 2, 0, 0, 0, 0),
        ("00000000000000bb", "one", 0, 0, 0, 0, 0, 0),
        ("00000000000000bb", "two", 0, 0, 0, 0, 0, 0),
        (ok, "same", 1, 0, 0, 0, 0, 0), (ok, "same", 1, 0, 0, 0, 0, 0), (ok, "same", 1, 0, 0, 0, 0, 0),
        ("00000000000000cc", None, 0, 0, 0, 0, 0, 0),
        ("00000000000000dd", "x", 0, 0, 0, 0, 0, 0), ("00000000000000dd", "x", 0, 0, None, 0, 0, 0),
    ]
    v = cleaning.validate_labeled_rows(spark.createDataFrame(rows, LABELED), "id", COMMENT_LABELS)
    summary = {r["reason"]: (r["n_rows"], r["n_ids"]) for r in v.summary.collect()}
    assert summary == {"bad_id": (2, 1), "missing_label": (2, 2), "bad_label": (1, 1),
                       "conflicting_id": (3, 2), "repeat": (2, 1), "valid": (2, 2)}
    assert sorted(r["id"] for r in v.valid.collect()) == ["00000000000000cc", ok]
    assert v.quarantine.agg(F.sum("n_rows")).first()[0] + v.valid.count() == len(rows)


def test_keyed_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"))
    train, test = sampling.keyed_split(df, "k")
    a = {r.k for r in train.collect()}
    b = {r.k for r in test.repartition(7).collect()}
    assert not a & b and len(a | b) == 2000
    assert 1500 < len(a) < 1700
    again, _ = sampling.keyed_split(df.repartition(5).union(df), "k")
    assert {r.k for r in again.collect()} == a


def test_keyed_fold_threshold_is_cccccccd(spark):
    # Fold by md5('20250510:<key>'): first 8 hex digits below cccccccd means train.
    df = spark.range(0, 500).select(F.col("id").cast("string").alias("k"))
    rows = df.select("k", sampling.keyed_fold(F.col("k")).alias("fold"),
                     F.substring(F.md5(F.concat(F.lit("20250510:"), "k")), 1, 8).alias("h")).collect()
    assert all((r["h"] < "cccccccd") == (r["fold"] == "train") for r in rows)


def test_cap_is_order_independent(spark):
    df = spark.range(0, 300).select(F.format_string("%016x", F.col("id")).alias("id"))
    a = sampling.cap_rows(df, "id", 50).collect()
    b = sampling.cap_rows(df.repartition(9).orderBy(F.rand(3)), "id", 50).collect()
    assert sorted(a) == sorted(b) and len(a) == 50
    assert sorted(r["cap_rank"] for r in a) == list(range(1, 51))
    assert sampling.cap_rows(df.limit(10), "id", 50).count() == 10


def test_random_split_covers_every_row_once(spark):
    df = spark.range(0, 5000).union(spark.range(0, 10))
    labeled, (train, val) = sampling.random_split(df, (0.8, 0.2), ("train", "validation"))
    labeled = labeled.cache()
    counts = {r["fold"]: r["count"] for r in labeled.groupBy("fold").count().collect()}
    n = 5010
    assert counts["train"] + counts["validation"] == n
    assert abs(counts["validation"] - 0.2 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_placeholders_are_trimmed_and_nulls_never_count(spark):
    df = spark.createDataFrame([(" ?",), ("?",), (None,), ("x?",)], "c string")
    r = profiling.placeholder_counts({"d": df}, ["c"]).first()
    assert (r["n_rows"], r["n_placeholder"]) == (4, 2)
    raw = profiling.placeholder_counts({"d": df}, ["c"], trim=False).first()
    assert raw["n_placeholder"] == 1


def test_unseen_categories_are_per_column(spark):
    train = spark.createDataFrame([("a", "b"), ("a", "z")], "c1 string, c2 string")
    test = spark.createDataFrame([("b", "b"), ("a", None), ("q", "z")], "c1 string, c2 string")
    got = {(r[0], r[1], r[2]) for r in profiling.unseen_categories(train, test, ["c1", "c2"]).collect()}
    assert got == {("c1", "b", 1), ("c1", "q", 1)}


def test_dedupe_keeps_nan_and_counts_copies(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan")), (2, None)], "k long, v double")
    got = {r["k"]: (r["v"], r["n_copies"]) for r in cleaning.dedupe_copies(df, "k").collect()}
    assert math.isnan(got[1][0]) and got[1][1] == 2 and got[2] == (None, 1)


def test_unknown_label_name_is_an_error(spark):
    df = spark.createDataFrame([], LABELED)
    with pytest.raises(ValueError):
        cleaning.filter_by_label(df, "spam", COMMENT_LABELS)


def test_preview_orders_nulls_first(spark):
    df = spark.createDataFrame([("b", "x"), ("a", None), ("a", "y")], "id string, t string")
    rows = sampling.preview_rows(df, 2, ["id", "t"]).collect()
    assert [(r["id"], r["t"], r["rank"]) for r in rows] == [("a", None, 1), ("a", "y", 2)]


def test_missing_column_raises(spark):
    with pytest.raises(AnalysisException):
        cleaning.lookup_by_key(spark.createDataFrame([Row(a=1)]), "b", 1).collect()


def test_select_columns_keeps_order_or_drops(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, label int")
    assert cleaning.select_columns(df, exclude=["label"]).columns == ["a", "b"]
    assert cleaning.select_columns(df, keep=["label", "a"]).columns == ["label", "a"]
    with pytest.raises(ValueError):
        cleaning.select_columns(df, exclude=["nope"])
