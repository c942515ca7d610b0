"""Packed sequences hold every token once, without gaps and with little padding."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkclassify.llm import byte_bpe, jobs, packing


def check(rows, ids_of, tokens):
    """``rows`` hold every document's ids once, in gapless sequences; returns the padding's share."""
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append(r)
    total, padding = 0, 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= tokens
        total += end
        padding += 0 if end & (end - 1) == 0 else tokens - end
    assert documents.keys() == ids_of.keys()
    for doc_id, pieces in documents.items():
        ids, end = ids_of[doc_id], 0
        for r in sorted(pieces, key=lambda r: r.start):
            part = ids[r.start:r.start + r.length].astype("<u4").tobytes()
            assert r.start == end and r.doc_tokens == len(ids)
            assert (r.ids_crc32 == zlib.crc32(part)) if "ids_crc32" in r else (bytes(r.token_bytes) == part)
            end += r.length
        assert end == len(ids)
    return padding / max(total, 1)


def test_every_document_is_packed_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    ids_of = {r.doc_id: np.array(coder.encode(r.text or "", add_special_tokens=False).ids + [1])
              for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert check(jobs.packed_sequences(spark, folder).collect(), ids_of, 2048) < 0.01


@pytest.mark.parametrize("texts", [
    [None], ["", None, "a"], ["word " * 5000, "x", None, "y z"], ["same text here"] * 300, [f"{'tok ' * k}" for k in range(1, 90)]])
def test_odd_texts(spark, texts):
    ranks = byte_bpe.read_ranks()
    codec = byte_bpe.TreeCodec(ranks)
    ids_of = {k: np.array([*codec.encode(t or ""), 7]) for k, t in enumerate(texts)}
    documents = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, length int, piece long")
    assert check(packing.pack(documents, ranks, end_id=7, tokens=64).collect(), ids_of, 64) < 0.2


def test_an_empty_table_has_no_sequences(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), byte_bpe.read_ranks()).count() == 0


def test_patterns_place_pieces_in_nearly_the_fewest_sequences():
    """The pieces come from full sequences, so that a perfect packing is known to exist."""
    random, counts = np.random.default_rng(5), np.zeros(64, dtype=np.int64)
    for _ in range(4000):
        cuts = np.unique(np.append(random.integers(1, 64, random.integers(0, 5)), [0, 64]))
        np.add.at(counts, np.diff(cuts) - 1, 1)
    patterns = packing.whole_patterns(counts)
    room = sum(times for _, times in patterns)
    placed = sum(pattern * times for pattern, times in patterns)
    units = np.arange(1, 65)
    assert (placed <= counts).all() and all(pattern @ units <= 64 for pattern, _ in patterns)
    assert (counts - placed).sum() <= 64 * 4 and room * 64 <= 1.002 * (placed @ units)
