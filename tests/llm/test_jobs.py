"""Every column of the document jobs against plain Python over small tables written for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from sparkclassify.llm import byte_bpe, jobs, piece_counts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LICENSES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text):
    """Words with only A-Z in lower case."""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items():
    """Made-up test items: long, short, repeated, without words and missing."""
    pick = random.Random(11)
    long = [" ".join(pick.choice("abcdefgh") + str(pick.randint(0, 9)) for _ in range(n)) for n in (25, 10, 14)]
    return [(10, long[0]), (9, long[1]), (2, long[2]), (3, "Rare Short-item"), (4, "--"), (5, None), (6, long[1].upper())]


@pytest.fixture(scope="module")
def texts(items):
    """Made-up documents with copies, edits, shared passages, licenses, one very long text and odd rows."""
    pick = random.Random(7)
    known = ["".join(pick.choice("abcdeéßΣ") for _ in range(pick.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(pick.choice(known) for _ in range(n))

    passage = prose(130)
    found = [prose(pick.randint(1, 150)) for _ in range(30)]
    found += found[:6] + [f"{t} end" for t in found[4:12]] + [f"{t}\n{passage} {prose(9)}" for t in found[:5]]
    found += [f"{prose(5)} {text} {prose(5)}" for _, text in items if text]
    found += [" ".join(items[0][1].split()[3:15]) + " " + " ".join(items[0][1].split()[:9]), "a rare SHORT item"]
    found += ["The MIT License, CC-BY; mit license", "GNU General\nPublic License Apache license", "mit licenses"]
    found += [prose(30_000) + items[1][1] + " mit license", "x" * 70_000]  # past a token leaf and a search block
    return {k * 3 + 1: t for k, t in enumerate([*found, None, "", "", " \n", "One", "½ ² ①", "ab " * 500])}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, items):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, "en", "web") for k, t in texts.items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
     .repartition(5).write.parquet(f"{root}/documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def by_document(result, *columns):
    rows = result.collect()
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_benchmark_contamination(spark, folder, texts, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    want = {}
    for doc, text in texts.items():
        w, hit, found = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(w) - size + 1):
                of = windows.get(tuple(w[k:k + size]))
                if of:
                    hit.update(range(k, k + size))
                    found |= of
        want[doc] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    assert sum(row[4] for row in want.values()) >= 7
    got = by_document(jobs.benchmark_contamination(spark, folder),
                      "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want


def test_exact_copies(spark, folder, texts):
    groups = {}
    for doc, text in texts.items():
        groups.setdefault(text or "", []).append(doc)
    want = {doc: (max(g), len(g), doc == max(g), sha(text)) for text, g in groups.items() for doc in g}
    assert by_document(jobs.exact_copies(spark, folder), "keep_id", "group_size", "kept", "text_sha256") == want


def test_token_ids_digest(spark, folder, texts):
    codec = byte_bpe.TreeCodec(byte_bpe.read_ranks(), leaf_chars=1 << 30)  # every text in one leaf
    want = {}
    for doc, text in texts.items():
        ids = codec.leaf(text or "")
        want[doc] = (len(ids), sha(" ".join(map(str, ids))), sha(text or ""))
    assert by_document(jobs.token_ids_digest(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_repeated_passages(spark, folder, texts):
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(hash(d[k:k + 400]) for d in data.values() for k in range(len(d) - 399))
    want = {}
    for doc, d in data.items():
        kept, n_spans, end = bytearray(), 0, 0  # ``end`` of the last removed run
        starts = [k for k in range(len(d) - 399) if seen[hash(d[k:k + 400])] > 1]
        for k in starts:
            if k > end or not n_spans:
                kept += d[end:k]
                n_spans += 1
            end = k + 400
        kept += d[end:]
        want[doc] = (len(d), len(d) - len(kept), n_spans, sha(bytes(kept)))
    assert sum(row[1] > 0 for row in want.values()) > 5
    got = by_document(jobs.repeated_passages(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == want


def test_license_mentions(spark, folder, texts):
    got = by_document(jobs.license_mentions(spark, folder),
                      "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        w = words(text)
        places = [(k, label) for phrase, label in LICENSES.items() for k in range(len(w))
                  if w[k:k + phrase.count(" ") + 1] == phrase.split()]
        starts, labels = [k for k, _ in places], sorted({label for _, label in places})
        first, last = (min(starts), max(starts)) if places else (None, None)
        assert got[doc][:5] == (len(w), len(places), first, last, ",".join(labels))
        assert set(labels) <= set(got[doc][5].split(",")) and 0 <= got[doc][6] <= 1


def test_token_counts(spark, folder, texts):
    counter = piece_counts.PieceCounter(tuple(piece_counts.read_vocabulary()))
    want = {doc: (len(text or ""), counter.count(text)) for doc, text in texts.items()}
    assert by_document(jobs.token_counts(spark, folder), "n_chars", "n_tokens") == want


def test_near_duplicates(spark, folder, texts):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        if not w:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k:k + 3]), seed=42) for k in range(max(1, len(w) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    codes = {doc: fingerprint(text) for doc, text in texts.items()}
    root, changed = {doc: doc for doc in codes}, True
    while changed:
        new = {a: min(root[b] for b in codes if (codes[a] ^ codes[b]).bit_count() <= 3) for a in codes}
        root, changed = new, new != root
    want = {doc: (f"{code:016x}", root[doc]) for doc, code in codes.items()}
    assert by_document(jobs.near_duplicates(spark, folder), "fingerprint", "component_id") == want
