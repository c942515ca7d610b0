"""Text features: tokens, hashed term counts and inverse document frequency.

Tokens follow MLlib's ``Tokenizer``: lowercase, then split at every single
whitespace character (space, tab, line feed, vertical tab, form feed, carriage
return). Runs of separators and leading separators give empty tokens, which are
kept; empty tokens at the end are dropped; ``''`` gives ``['']``. NULL text is
read as ``''``. The expression is plain Spark SQL, so it stays in codegen.

Term buckets are MLlib's ``HashingTF``: 32-bit MurmurHash3 (x86, seed 42) of the
token's UTF-8 bytes, taken non-negatively modulo the bucket count.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF, IDF, IDFModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclassify.functions.vectors import vector_entries

N_BUCKETS = 1 << 18

# The six single whitespace characters that end a token: space, tab, LF, VT, FF, CR.
SEPARATORS = " \t\n\x0b\f\r"


def tokens(text: Column) -> Column:
    """Lowercase tokens of ``text`` split at single whitespace characters."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    stripped = F.rtrim(lowered, F.lit(SEPARATORS))
    return (F.when(lowered == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, f"[{SEPARATORS}]", -1)))


def add_tokens(df: DataFrame, text_col: str = "comment_text", out_col: str = "tokens") -> DataFrame:
    return df.withColumn(out_col, tokens(F.col(text_col)))


def hashing_tf(n_buckets: int = N_BUCKETS, tokens_col: str = "tokens", out_col: str = "tf") -> HashingTF:
    """Raw term counts per hash bucket; different tokens in one bucket add up."""
    return HashingTF(inputCol=tokens_col, outputCol=out_col, numFeatures=n_buckets)


def add_term_counts(df: DataFrame, n_buckets: int = N_BUCKETS,
                    tokens_col: str = "tokens", out_col: str = "tf") -> DataFrame:
    return hashing_tf(n_buckets, tokens_col, out_col).transform(df)


def term_bucket_rows(tf_df: DataFrame, id_col: str = "id", tf_col: str = "tf") -> DataFrame:
    """(id, bucket, count) for every bucket with a positive count."""
    return vector_entries(tf_df, tf_col, [id_col], "bucket", "count")


def idf_table(tf_df: DataFrame, id_col: str = "id", tf_col: str = "tf") -> DataFrame:
    """(bucket, doc_freq, idf) with idf = ln((N + 1) / (doc_freq + 1)).

    Document frequencies are a distributed group-by over sparse entries, with
    map-side partial counts, so nothing per-bucket is gathered on the driver.
    N is a scalar subquery over the same documents.
    """
    n_docs = tf_df.select(F.count(F.lit(1)).alias("n")).scalar()
    entries = term_bucket_rows(tf_df, id_col, tf_col)
    return (entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
                   .select("bucket", "doc_freq",
                           F.ln((n_docs + 1) / (F.col("doc_freq") + 1)).alias("idf")))


def unseen_bucket_idf(n_docs: int) -> float:
    """Weight of a bucket no training document uses: ln(N + 1)."""
    return math.log(n_docs + 1)


def fit_idf(tf_df: DataFrame, tf_col: str = "tf", out_col: str = "tfidf") -> IDFModel:
    """MLlib IDF with no minimum document frequency (same weights as ``idf_table``)."""
    return IDF(inputCol=tf_col, outputCol=out_col, minDocFreq=0).fit(tf_df)
