"""Jobs over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Each takes the session and the folder and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkclassify.llm import (byte_bpe, decontaminate, exact_dedup, language, licenses, packing, piece_counts, quality,
                               ranked_search, repeats, simhash, toxicity, whitening)
from sparkclassify.llm.words import held_out
from sparkclassify.sources.tables import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that learns from four fifths of them.

    ``predicted`` is 1 from a score of 0.5 on."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.learn(documents.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that learns from four fifths of the labels.

    ``predicted`` is 1 from a score of 0.3 on, so that only clear junk is given up."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality.learn(documents, labels.where(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document by a model that learns from four fifths of them, with
    ``accepted`` false where the score is too low to rely on."""
    documents = read_table(spark, data_dir, "documents")
    model = language.learn(documents.where(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"), model.identify(F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical text; the largest id of each stays."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"))


def token_ids_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document as count and digest, with the digest of the
    bytes decoded from them, which shows that the round trip loses nothing."""
    ranks = byte_bpe.read_ranks()
    ids = byte_bpe.encode_text(spark, F.col("text"), ranks)
    coded = read_table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document.

    Exact phrases give ``n_base``, ``first_word``, ``last_word`` and ``base_labels``;
    ``labels`` adds notices found with small errors, ``score`` is the best similarity."""
    found = read_table(spark, data_dir, "documents").select(
        "doc_id", licenses.license_spans(F.col("text")).alias("found")).select("doc_id", "found.*")
    starts, names = F.col("exact.first_word"), F.col("exact.label")
    every = F.concat("exact.similarity", "fuzzy.similarity")
    return found.select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(names)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(names, "fuzzy.label"))), ",").alias("labels"),
        F.coalesce(F.array_max(every), F.lit(0.0)).alias("score"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of unigram tokens of every document, with its characters per token."""
    n_tokens = piece_counts.count_pieces(spark, F.col("text"), piece_counts.read_vocabulary())
    return (read_table(spark, data_dir, "documents")
            .select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"), n_tokens.alias("n_tokens"))
            .withColumn("chars_per_token", F.try_divide(F.col("n_chars"), F.col("n_tokens"))))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: shingles of three words, at most three differing bits."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that belong to a ten-word window of a benchmark item, with
    the number of such items and the digest of their ids."""
    found = decontaminate.contamination(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that belong to a 400-byte passage found elsewhere too, and
    the digest of what is left without them."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), least=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components of the distinct embeddings, scaled to
    unit variance: one row per vector and component."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=4)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best: one row per item and rank."""
    index = ranked_search.build_index(read_table(spark, data_dir, "documents"))
    return ranked_search.search_index(index, read_table(spark, data_dir, "benchmark"), k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training sequences of 2048: one row per piece, with a
    checksum of its ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), byte_bpe.read_ranks(), end_id=1, tokens=2048)
    return packed.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
