"""Stream tables over the comment queue.

The queue is a folder of files read as a stream under a declared schema. Each job is one
Structured Streaming query that appends to a Parquet table; Spark's checkpoint and its
Parquet sink see to it that a restarted job neither loses nor repeats a row. Tables with
one row per comment, score or hour are reduced from the appended rows when they are read,
so late and repeated deliveries count as soon as they have arrived.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sparkclassify.sources.tables import QUEUE_SCHEMA

LATE_AFTER_MICROS = 3600 * 1_000_000
SCORED_SCHEMA = ("id string, comment_text string, posted_at timestamp, received_at timestamp, "
                 "scores array<struct<label: string, probability: float, prediction: double>>")


def read_queue_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The queue folder as an unbounded stream with the declared queue schema."""
    return (spark.readStream.schema(QUEUE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def append_stream(rows: DataFrame, table: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to the Parquet table with progress saved at ``checkpoint_dir``.

    With ``available_now`` the query processes everything present and stops.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint_dir))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def utc_hour(c: Column) -> Column:
    """Start of the UTC hour holding timestamp ``c`` (independent of the session time zone)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def delivery_order() -> Column:
    """Deliveries ordered by arrival, ties by text then posting time: min is the first, max the latest."""
    return F.struct("received_at", "comment_text", "posted_at")


def earliest_delivery(rows: pd.DataFrame) -> pd.DataFrame:
    """The first of one comment's deliveries, missing values before all others. A single row is
    returned as it is, because pandas takes about as long to sort one row as a few hundred."""
    if len(rows) == 1:
        return rows
    return rows.sort_values(["received_at", "comment_text", "posted_at"], na_position="first").head(1)


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Stream of every comment once, at its first delivery. The ids seen are the query's
    state and never expire, so a redelivery is recognized at any delay.

    Times travel as microseconds, which no time zone changes. Of the deliveries of one id only
    the earliest so far is kept while they are read."""

    def first(key: tuple, batches: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
        if seen.exists:
            return
        seen.update((True,))
        earliest = None
        for rows in batches:
            earliest = earliest_delivery(rows if earliest is None else pd.concat([earliest, rows]))
        yield earliest

    micros = [F.unix_micros(c).alias(c) for c in ("posted_at", "received_at")]
    found = deliveries.select("id", "comment_text", *micros).groupBy("id").applyInPandasWithState(
        first, "id string, comment_text string, posted_at long, received_at long", "seen boolean", "append",
        GroupStateTimeout.NoTimeout)
    return found.select("id", "comment_text", *[F.timestamp_micros(c).alias(c) for c in ("posted_at", "received_at")])


def latest_comments(deliveries: DataFrame) -> DataFrame:
    """One row per id: text and posting time of its latest delivery, first and last arrival
    and the number of deliveries."""
    return (deliveries.groupBy("id")
            .agg(F.max(delivery_order()).alias("r"), F.min("received_at").alias("first_received_at"),
                 F.count("*").alias("n_deliveries"))
            .select("id", "r.comment_text", "r.posted_at", "first_received_at",
                    F.col("r.received_at").alias("last_received_at"), "n_deliveries"))


def volume_by_hour(deliveries: DataFrame) -> DataFrame:
    """Per UTC posting hour: distinct comments posted in it, deliveries, and comments that
    first arrived over an hour after posting. An id whose deliveries name several posting
    hours counts in each of them."""
    per_id = (deliveries.groupBy("id", utc_hour(F.col("posted_at")).alias("window_start"))
              .agg(F.count("*").alias("n"), F.min("posted_at").alias("posted_at"), F.min("received_at").alias("arrived")))
    first_arrival = F.min("arrived").over(Window.partitionBy("id"))
    late = F.unix_micros(first_arrival) - F.unix_micros("posted_at") > LATE_AFTER_MICROS
    return (per_id.withColumn("late", late).groupBy("window_start")
            .agg(F.count("*").alias("n_comments"), F.sum("n").alias("n_deliveries"), F.count_if("late").alias("n_late")))


def score_deliveries(deliveries: DataFrame, models) -> DataFrame:
    """Each delivery with the array ``scores`` of fitted text models (``plans.comments.TextModels``)."""
    return models.with_scores(deliveries).select("id", "comment_text", "posted_at", "received_at", "scores")


def latest_scores(scored: DataFrame) -> DataFrame:
    """One row per id and label: the scores of the latest delivery."""
    latest = F.max_by(F.struct("posted_at", "received_at", "scores"), delivery_order())
    return (scored.groupBy("id").agg(latest.alias("r"))
            .select("id", "r.posted_at", "r.received_at", F.explode("r.scores").alias("s"))
            .select("id", "s.label", "posted_at", "received_at", "s.probability", "s.prediction"))


def flag_rate_by_hour(scores: DataFrame, label: str = "toxic") -> DataFrame:
    """Per UTC posting hour the comments, those flagged with the label and their share."""
    return (scores.where(F.col("label") == label).groupBy(utc_hour(F.col("posted_at")).alias("window_start"))
            .agg(F.count("*").alias("n_comments"), F.count_if(F.col("prediction") == 1.0).alias("n_flagged"))
            .withColumn("flagged_share", F.col("n_flagged") / F.col("n_comments")))
