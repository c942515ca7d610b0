"""Reports over the income survey: drift between its files, population shares, errors by group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.operators import cleaning
from sparkclassify.operators.running import running_totals
from sparkclassify.plans import census
from sparkclassify.sources.tables import (CENSUS_CATEGORICAL, CENSUS_LABEL, CENSUS_NUMERIC,
                                          CENSUS_STRINGS)

HIGH_INCOME = ">50K"


def _clean(df: DataFrame) -> DataFrame:
    trimmed = cleaning.trim_strings(df, CENSUS_STRINGS)
    return trimmed.withColumn(CENSUS_LABEL, cleaning.clean_label_text(F.col(CENSUS_LABEL)))


def distribution_distances(first: DataFrame, second: DataFrame, strings: list[str], numbers: list[str]) -> DataFrame:
    """(column_name, n_first, n_second, distance): how far a column's values in two tables lie apart, from 0 to 1.

    For ``strings`` it is half the sum of the differences between the values' shares, for
    ``numbers`` the largest difference between the shares of values up to any number. NULL and
    empty values do not count; without values on one side the distance is NULL.
    """
    def cells(df: DataFrame, side: str) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"), F.lit(None).cast("double").alias("number"))
                   for c in strings]
        entries += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"),
                             F.nullif(F.col(c).cast("double"), F.lit(float("nan"))).alias("number")) for c in numbers]
        return df.select(F.inline(F.array(*entries))).where("text <> '' or number is not null").withColumn("side", F.lit(side))

    counts = (cells(first, "a").unionByName(cells(second, "b")).groupBy("column_name", "text", "number")
              .agg(F.count_if(F.col("side") == "a").alias("a"), F.count_if(F.col("side") == "b").alias("b")))
    totals = counts.groupBy("column_name").agg(F.sum("a").alias("n_first"), F.sum("b").alias("n_second"))

    def apart(a: str, b: str):
        return F.abs(F.try_divide(a, "n_first") - F.try_divide(b, "n_second"))

    by_text = (counts.where("text is not null").join(totals, "column_name")
               .groupBy("column_name").agg((F.sum(apart("a", "b")) / 2).alias("distance")))
    running = running_totals(counts.where("number is not null").drop("text"), ["number"], ["a", "b"], by=["column_name"])
    by_number = (running.join(totals, "column_name")
                 .groupBy("column_name").agg(F.max(apart("a_upto", "b_upto")).alias("distance")))
    names = first.sparkSession.createDataFrame([(c,) for c in [*strings, *numbers]], "column_name string")
    none = F.lit(0).cast("long")
    return (names.join(totals, "column_name", "left").join(by_text.unionByName(by_number), "column_name", "left")
            .select("column_name", F.coalesce("n_first", none).alias("n_first"), F.coalesce("n_second", none).alias("n_second"), "distance"))


def survey_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the holdout's distribution of every survey column departs from the training file's."""
    return (distribution_distances(_clean(census.census_train(spark, data_dir)), _clean(census.census_test(spark, data_dir)),
                                   CENSUS_STRINGS, CENSUS_NUMERIC)
            .withColumnsRenamed({"n_first": "n_train", "n_second": "n_test"}))


def weighted_income_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population (sum of survey weights) and its share of high incomes per category of every
    survey column; all columns in one scan."""
    rows = _clean(census.census_train(spark, data_dir)).where(F.col(CENSUS_LABEL).isNotNull())
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in CENSUS_CATEGORICAL])
    high = F.when(F.col(CENSUS_LABEL) == HIGH_INCOME, F.col("fnlwgt")).otherwise(0)
    return (rows.select("fnlwgt", high.alias("high"), F.inline(cells)).where("category is not null")
            .groupBy("column_name", "category")
            .agg(F.count("*").alias("n_rows"), F.sum("fnlwgt").alias("population"), F.sum("high").alias("high"))
            .select("column_name", "category", "n_rows", "population",
                    F.try_divide("high", "population").alias("high_income_share")))


def income_group_audit(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("sex", "race")) -> DataFrame:
    """Error rates of the logistic income model on the holdout for each group of people."""
    encoded = census.encode_survey(spark, data_dir)
    scored = census.fit_logistic(encoded).transform(encoded.test)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("group_value")) for c in columns])
    positive, flagged = F.col("label") == 1, F.col("prediction") == 1
    counts = (scored.select("label", "prediction", F.inline(cells)).groupBy("column_name", "group_value").agg(
        F.count("*").alias("n_test"), F.count_if(positive).alias("n_positive"), F.count_if(flagged).alias("n_flagged"),
        F.count_if(positive & flagged).alias("hits")))
    alarms = F.col("n_flagged") - F.col("hits")
    right = F.col("n_test") - F.col("n_positive") - alarms + F.col("hits")
    return counts.select("column_name", "group_value", "n_test", "n_positive", "n_flagged",
                         F.try_divide("hits", "n_positive").alias("true_positive_rate"),
                         F.try_divide(alarms, F.col("n_test") - F.col("n_positive")).alias("false_positive_rate"),
                         (right / F.col("n_test")).alias("accuracy"))
