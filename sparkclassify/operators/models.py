"""Model fitting and explanation on MLlib estimators.

Logistic regression here minimizes mean log-loss + (reg / 2) * sum_j (w_j * s_j)^2,
s_j the sample standard deviation of feature j: MLlib's objective with
standardization on, an unpenalized intercept, and coefficients reported in the
features' original units. Tolerances are tight so the fitted model is the unique
optimum, not an early-stopped iterate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkclassify.functions.vectors import positive_probability, vector_element

DEFAULT_SEED = 20250510
# Memory for split statistics per pass over the data: more nodes are split per
# pass, so deep trees need fewer passes. Node ids are cached next to the rows
# instead of shipping the growing trees to every task.
NODE_STATS_MB = 1024


def logistic(reg: float = 0.0, max_iter: int = 100, tol: float = 1e-10, features_col: str = "features",
             label_col: str = "label", prefix: str = "") -> LogisticRegression:
    """Binary L2 logistic regression on standardized features."""
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, tol=tol, standardization=True,
                              family="binomial", probabilityCol=f"{prefix}probability",
                              rawPredictionCol=f"{prefix}rawPrediction",
                              predictionCol=f"{prefix}prediction")


def decision_tree(max_depth: int = 10, max_bins: int = 32, seed: int = DEFAULT_SEED,
                  features_col: str = "features", label_col: str = "label") -> DecisionTreeClassifier:
    """Gini classification tree; continuous features use at most ``max_bins`` bins."""
    return DecisionTreeClassifier(featuresCol=features_col, labelCol=label_col, maxDepth=max_depth,
                                  maxBins=max_bins, impurity="gini", seed=seed, cacheNodeIds=True,
                                  maxMemoryInMB=NODE_STATS_MB)


def scored_columns(prefix: str = "") -> list:
    """probability (double, class 1), positive_probability (float) and prediction."""
    return [vector_element(f"{prefix}probability", 1).alias("probability"),
            positive_probability(f"{prefix}probability").alias("positive_probability"),
            F.col(f"{prefix}prediction").alias("prediction")]


def require_binary(model) -> None:
    n = getattr(model, "numClasses", 2)
    if n != 2:
        raise ValueError(f"model has {n} classes; coefficient rankings need a binary model")


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel,
                      names: Sequence[str], with_intercept: bool = True) -> DataFrame:
    """(feature, coefficient) for each named feature, plus '(intercept)'."""
    require_binary(model)
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(names):
        raise ValueError(f"{len(names)} names for {len(coefs)} coefficients")
    rows = list(zip(names, [float(c) for c in coefs]))
    if with_intercept:
        rows.append(("(intercept)", float(model.intercept)))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def coefficient_ranking(spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str],
                        stds: DataFrame | None = None) -> DataFrame:
    """Features ranked by |coefficient| (or |coefficient| x std when ``stds`` is given).

    ``stds`` holds (feature, std). Rank 1 is the largest; ties go by feature name.
    The table has one row per feature, so the ranking window is tiny.
    """
    coefs = coefficient_table(spark, model, names, with_intercept=False)
    if stds is None:
        out = coefs.withColumn("abs_coefficient", F.abs("coefficient"))
        key = "abs_coefficient"
    else:
        out = coefs.join(stds, "feature").withColumn("importance", F.abs("coefficient") * F.col("std"))
        key = "importance"
    return out.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(key).desc(), F.col("feature").asc())).cast("int"))


def feature_stds(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(feature, std): sample standard deviation of each column, one scan."""
    wide = df.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(names)])
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"s{i}").alias("std")) for i, c in enumerate(names)]
    return wide.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")
