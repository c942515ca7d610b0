"""BPE, piece counts and license spans against the tokenizer libraries and plain searches."""

import random

import pytest
from pyspark.sql import functions as F

from sparkclassify.llm import byte_bpe, licenses, piece_counts

# Fragments that meet in ways the split pattern treats specially.
FRAGMENTS = ["a", "b", " ", "  ", "\n", "'s", "'", "'ll", " '", "é", "1", "22", "!", "\t", "\x1c", "  \n",
             "日本", "😀", "́", "re", "\u0085", "the", "ing"]


def mixed_texts(n, longest, seed=5):
    pick = random.Random(seed)
    return ["".join(pick.choice(FRAGMENTS) for _ in range(pick.randint(0, longest))) for _ in range(n)]


def test_tree_encoding_equals_encoding_at_once():
    codec = byte_bpe.TreeCodec(byte_bpe.read_ranks(), leaf_chars=5)
    for text in mixed_texts(3000, 60) + ["a" * 5000, " " * 999, "x y " * 700]:
        ids = codec.encode(text)
        assert ids == codec.leaf(text)
        assert codec.decode(ids) == text.encode()


def test_bpe_columns_round_trip(spark):
    rows = [(k, t) for k, t in enumerate([None, "", "same", "same", "long text " * 9000, *mixed_texts(50, 40)])]
    texts, ranks = spark.createDataFrame(rows, "id long, text string"), byte_bpe.read_ranks()
    coded = texts.withColumn("ids", byte_bpe.encode_text(spark, F.col("text"), ranks))
    back = coded.select("id", byte_bpe.decode_ids(spark, F.col("ids"), ranks).alias("back")).collect()
    assert {r.id: bytes(r.back) for r in back} == {k: (t or "").encode() for k, t in rows}
    assert coded.limit(0).count() == 0


def test_piece_counts_equal_the_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    vocabulary = piece_counts.read_vocabulary()
    worst = min(score for _, score in vocabulary)
    bytes_too = [("<unk>", worst)] + vocabulary + [(f"<0x{b:02X}>", worst) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram(bytes_too, 0, True))
    counter = piece_counts.PieceCounter(tuple(vocabulary))
    for text in filter(None, mixed_texts(2000, 40)):
        marked = piece_counts.SPACE + text.replace(" ", piece_counts.SPACE)
        assert counter.count(text) == len(tokenizer.encode(marked, add_special_tokens=False).ids), text
    assert counter.count(None) == counter.count("") == 0


def test_equal_scores_prefer_the_longest_last_piece():
    counter = piece_counts.PieceCounter((("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.0)))
    assert counter.count("ab") == 2  # the space and "ab", not three single pieces


@pytest.mark.parametrize("text, exact, fuzzy", [
    (None, [], []), ("", [], []),
    ("The MIT\n License.", [("mit", 1)], []),
    ("mit license mit-license", [("mit", 0), ("mit", 2)], []),
    ("smit license", [], []),
    ("under the GNU Genral Publik License", [], [("gpl", 2)]),  # misspelt for the test
])
def test_license_spans(spark, text, exact, fuzzy):
    row = spark.createDataFrame([(text,)], "text string").select(licenses.license_spans(F.col("text")).alias("f")).first().f
    assert [(s.label, s.first_word) for s in row.exact] == exact
    assert [(s.label, s.first_word) for s in row.fuzzy] == fuzzy
