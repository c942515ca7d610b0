"""CSV under declared and under inferred types."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.sources.csv import read_typed_csv
from sparkclassify.sources.inference import read_inferred_csv

SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DoubleType()),
                       T.StructField("c", T.StringType()), T.StructField("d", T.LongType())])


def test_declared_types_are_kept(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('1,1.5,x,9999999999\n1,1.5,x,9999999999\nNA,NaN,,NA\n-3,NA,"q ""z""",4\n')
    df = read_typed_csv(spark, str(tmp_path / "rows.csv"), SCHEMA)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in SCHEMA]
    assert sorted(map(str, df.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, 1.5, "x", 9999999999)] * 2 + [(None, float("nan"), "", None), (-3, None, 'q "z"', 4)], SCHEMA).collect()))


@pytest.mark.parametrize("record", ["1,1.5,x", "1,1.5,x,4,5", "z,1,x,4", "1.0,1,x,4", "99999999999,1,x,4", " 1,1,x,4",
                                    ",1,x,4", "1,1d,x,4", "1,0x1p3,x,4"])
def test_misfits_fail_every_read(spark, tmp_path, record):
    (tmp_path / "rows.csv").write_text(f"1,1.5,x,4\n{record}\n")
    df = read_typed_csv(spark, str(tmp_path / "rows.csv"), SCHEMA)
    for read in (df.count, df.select("c").collect, df.collect):
        with pytest.raises((PySparkException, Py4JJavaError)):
            read()


def test_types_are_found_from_all_values(spark, tmp_path):
    (tmp_path / "rows.txt").write_text(
        "| made up for this test\n1, 1, 1.5, ?, , 7\n\n2, 3000000000, NaN, x, , word\r\nshort, line\n7, 1, 2, y, , 8\n")
    found = read_inferred_csv(spark, str(tmp_path / "rows.txt"), list("abcdef"), null_token="7", comment="|")
    assert found.types == {"a": "int", "b": "bigint", "c": "double", "d": "string", "e": "string", "f": "string"}
    assert found.n_missing == {"a": 1, "b": 0, "c": 0, "d": 0, "e": 3, "f": 1}
    assert found.rows.agg(F.sum("a"), F.sum("b"), F.count("d")).first()[:] == (3, 3000000002, 3)
