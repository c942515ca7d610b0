"""Benchmark contamination through a positional inverted index, in SQL functions only.

The index has one posting (document, position) for each word of the corpus that a test
item uses, and an end posting per document that holds its number of words. It stays cut
by document, so words as common as "the" never meet in one place. A test phrase is looked
up from its rarest words: their postings, each moved back by the word's offset in the
phrase, must agree on a start. A posting also names the word after it, so that places which
go on otherwise than the phrase are dropped before postings are grouped. Only documents with
such a start are read again to compare the whole phrase. Nothing is broadcast by hint: Spark
does so where it measures a side as small, and joins by shuffle beyond that.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkclassify.llm.rows import ROW_ID, document_rows
from sparkclassify.sources.scratch import materialize

WINDOW_WORDS = 10
RARE_WORDS = 3
# Everything in ASCII but digits and letters sets words apart.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def exact_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; NULL has none."""
    return _words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def test_phrases(items: DataFrame, window: int = WINDOW_WORDS, id_col: str = "item_id",
                 text_col: str = "text") -> DataFrame:
    """Distinct phrases of ``window`` consecutive words with the items that hold them; an
    item of fewer words, but not none, is one phrase. Columns: ``phrase`` (joined by
    spaces), ``n_phrase_words``, ``items`` (ids as sorted strings)."""
    words = items.select(F.col(id_col).cast("string").alias("item"), exact_words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    phrases = words.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
    part = F.slice("words", F.col("at"), F.lit(window))
    return (phrases.select("item", F.array_join(part, " ").alias("phrase"), F.size(part).alias("n_phrase_words"))
            .groupBy("phrase", "n_phrase_words").agg(F.array_sort(F.collect_set("item")).alias("items")))


def _phrase_terms(phrases: DataFrame) -> DataFrame:
    """Index form of every phrase word with its offset."""
    return (phrases.select("phrase", "n_phrase_words", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
            .withColumn("term", F.lower("term")))


def build_postings(documents: DataFrame, phrases: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Writes and returns the postings ``doc_id``, ``position``, ``term``, ``next_term`` of all words
    that the phrases use. The posting of the empty term stands at the document's end.

    Terms are in lower case throughout, a coarser form than the words compared later, so no
    phrase is missed. Each word is lower-cased by itself, as the form of a Greek sigma depends
    on the characters around it.
    """
    end = documents.sparkSession.createDataFrame([("",)], "term string")
    terms = materialize(_phrase_terms(phrases).select("term").union(end).distinct(), label="terms")
    words = F.concat(_words(F.col(text_col)), F.array(F.lit("")))
    pairs = (documents.select(F.col(id_col).alias("doc_id"), words.alias("word"))
             .select("doc_id", "word", F.slice("word", 2, F.size("word")).alias("next"))
             .select("doc_id", F.posexplode(F.arrays_zip("word", "next")).alias("position", "pair"))
             .select("doc_id", "position", F.lower("pair.word").alias("term"), "pair.next"))
    return materialize(pairs.join(terms, "term").select("doc_id", "position", "term", F.lower("next").alias("next_term")),
                       label="postings")


def rarest_terms(postings: DataFrame, phrases: DataFrame, rare: int = RARE_WORDS) -> DataFrame:
    """For each phrase whose words all occur in the corpus its ``rare`` rarest ones:
    ``phrase``, ``n_phrase_words``, ``offset``, ``term``, ``rarity`` (1 is the rarest), ``n_lists``."""
    # Written first, so that Spark knows how small they are and need not gather a common word's phrases in one task.
    counts = materialize(postings.groupBy("term").agg(F.count("*").alias("n")), label="term_counts")
    lists = (_phrase_terms(phrases).join(counts, "term")
             .groupBy("phrase", "n_phrase_words")
             .agg(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))).alias("lists"))
             .where(F.size("lists") == F.col("n_phrase_words")))
    return lists.select("phrase", "n_phrase_words", F.least(F.size("lists"), F.lit(rare)).alias("n_lists"),
                        F.posexplode(F.slice("lists", 1, rare)).alias("rarity", "list")).select(
        "phrase", "n_phrase_words", "n_lists", (F.col("rarity") + 1).alias("rarity"), "list.offset", "list.term")


def _placed(postings: DataFrame, rarest: DataFrame) -> DataFrame:
    """Postings of the rare words, moved back to where their phrase would start."""
    lists = rarest.withColumn("phrase_key", F.xxhash64("phrase")).drop("phrase")
    return postings.join(lists, "term").withColumn("start", F.col("position") - F.col("offset"))


def possible_starts(postings: DataFrame, rarest: DataFrame) -> DataFrame:
    """Postings of the rare words as by ``_placed``, where the document goes on with the
    phrase's next word, if the phrase has one."""
    following = F.lower(F.get(F.split("phrase", " "), F.col("offset") + 1))
    return (_placed(postings, rarest.withColumn("following", following))
            .where("start >= 0 and (following is null or following = next_term)"))


def phrase_matches(documents: DataFrame, postings: DataFrame, phrases: DataFrame, rarest: DataFrame,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every exact occurrence: ``doc_id``, ``start`` (word position from 0),
    ``n_phrase_words``, ``phrase`` and ``items``."""
    starts = (possible_starts(postings, rarest).groupBy("doc_id", "start", "phrase_key", "n_phrase_words", "n_lists")
              .agg(F.count("*").alias("n")).where("n >= n_lists")
              .groupBy("doc_id").agg(F.collect_set(F.struct("start", "n_phrase_words")).alias("starts")))
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The outer transform keeps the split words, so that they are not split again per start.
    found = F.transform(F.array(exact_words(F.col("text"))), lambda words: F.transform(
        F.col("starts"), lambda s: F.struct(
            s["start"].alias("start"),
            F.array_join(F.slice(words, s["start"] + 1, s["n_phrase_words"]), " ").alias("phrase"))))
    return (texts.join(starts, "doc_id").select("doc_id", F.explode(F.element_at(found, 1)).alias("found"))
            .select("doc_id", "found.start", "found.phrase").join(phrases, "phrase"))


def proximity_matches(postings: DataFrame, phrases: DataFrame, rarest: DataFrame, slack: int = 5) -> DataFrame:
    """Loose occurrences: the rare words of a phrase all stand within ``slack`` words of
    their place relative to the rarest one. Columns ``doc_id``, ``start``, ``phrase``,
    ``items``; exact occurrences are included. A document that begins in mid-phrase has a
    negative ``start``."""
    placed = _placed(postings, rarest).select("doc_id", "start", "phrase_key", "rarity", "n_lists",
                                              F.floor(F.col("start") / (slack + 1)).alias("band"))
    # Few documents hold all rare words of a phrase; only their postings are compared by place.
    seen = F.bit_or(F.expr("shiftleft(1, rarity)"))
    holders = materialize(placed.groupBy("doc_id", "phrase_key", "n_lists").agg(seen.alias("seen"))
                          .where(F.bit_count("seen") == F.col("n_lists")).select("doc_id", "phrase_key"), label="holders")
    placed = placed.join(holders, ["doc_id", "phrase_key"], "left_semi")
    lead = placed.where("rarity = 1").select(
        "doc_id", "phrase_key", "n_lists", F.col("start").alias("lead_start"),
        F.explode(F.array(*[F.col("band") + d for d in (-1, 0, 1)])).alias("band"))
    near = (lead.join(placed.drop("n_lists"), ["doc_id", "phrase_key", "band"])
            .where(F.abs(F.col("start") - F.col("lead_start")) <= slack)
            .groupBy("doc_id", "phrase_key", "lead_start", "n_lists")
            .agg(F.count_distinct("rarity").alias("n")).where("n = n_lists"))
    return (near.join(phrases.withColumn("phrase_key", F.xxhash64("phrase")), "phrase_key")
            .select("doc_id", F.col("lead_start").alias("start"), "phrase", "items"))


def _covered(spans: Column) -> Column:
    """Number of words under at least one (start, length) span."""
    step = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["start"] + span["length"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), span["start"] + span["length"]
                                    - F.greatest(seen["end"], span["start"]))).alias("n")))
    return step["n"]


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", slack: int | None = None) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words under an occurrence of a
    test phrase), ``item_ids`` (sorted strings) and ``contaminated``.

    With ``slack`` also ``near_item_ids``: items of which the document has a phrase at least
    loosely (``proximity_matches``), say with a common word changed or words put in. They do not count as
    contamination by themselves.

    NULL and empty texts have no words. Documents with a missing or repeated id are each
    judged by their own text. Repeated items count once by their id, items without an id
    mark words but are not listed.
    """
    rows = document_rows(documents, id_col)
    documents = rows.documents
    phrases = materialize(test_phrases(items, window, item_id_col, item_text_col), label="phrases")
    postings = build_postings(documents, phrases, ROW_ID, text_col)
    rarest = materialize(rarest_terms(postings, phrases), label="rarest")
    hits = (phrase_matches(documents, postings, phrases, rarest, ROW_ID, text_col).groupBy("doc_id")
            .agg(F.collect_set(F.struct("start", F.col("n_phrase_words").alias("length"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
            .select("doc_id", _covered(F.col("spans")).alias("n_hit"), "item_ids"))
    lengths = postings.where("term = ''").select("doc_id", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    no_items = F.array().cast("array<string>")
    found, near_items = lengths.join(hits, "doc_id", "left"), []
    if slack is not None:
        near = (proximity_matches(postings, phrases, rarest, slack).groupBy("doc_id")
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("near_item_ids")))
        found, near_items = found.join(near, "doc_id", "left"), [F.coalesce("near_item_ids", no_items).alias("near_item_ids")]
    return rows.restore(found.select(
        F.col("doc_id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", no_items).alias("item_ids"),
        (n_hit > 0).alias("contaminated"), *near_items), id_col)
