"""Exact, near and partial duplicates and contamination against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkclassify.llm import components, decontaminate, exact_dedup, repeats, simhash

DOCUMENTS = "doc_id long, text string, digest string, start long, code string"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "d", k, None) for k, t in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def prose():
    """Made-up texts with copies, small edits, shared passages and odd rows."""
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 200))) for _ in range(40)]
    shared = " ".join(pick.choice(words) for _ in range(120))
    texts += texts[:8] + [t + " end" for t in texts[5:15]] + [f"{t} {shared} {t[:9]}" for t in texts[:6]]
    return texts + [None, "", "", "One", "ab " * 300, "ab " * 301, "x" * 900, "Only two"]


def test_exact_copies(spark, prose):
    rows = exact_dedup.mark_copies(documents(spark, prose)).collect()
    groups = {}
    for k, text in enumerate(prose):
        groups.setdefault(text or "", []).append(k)
    want = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    assert exact_dedup.mark_copies(documents(spark, [])).count() == 0


def test_cuckoo_shard_grows_and_forgets():
    digests = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    shard = exact_dedup.Shard()
    for k, digest in enumerate(digests):
        shard.add(digest, k, 1)
    assert len(shard.contents) == 3000 and all(d in shard.filter for d in digests)
    for digest in digests[:2900]:
        shard.remove(digest)
    assert all(d in shard.filter for d in digests[2900:]) and sum(d in shard.filter for d in digests) < 200


def test_index_update_removes_then_adds(spark):
    rows = spark.sql("select id doc_id, unhex(sha2(cast(id div 2 as string), 256)) digest from range(6)")
    index = exact_dedup.DigestIndex.empty(spark, 3).update(added=rows)
    assert sorted((r.keep_id, r.group_size) for r in index.texts().collect()) == [(1, 2), (3, 2), (5, 2)]
    index = index.update(removed=rows.where("doc_id = 2"), added=rows.where("doc_id = 4"))
    assert sorted((r.keep_id, r.group_size) for r in index.texts().collect()) == [(1, 2), (5, 3)]


def test_near_duplicate_groups(spark, prose):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return simhash.fingerprint_of(" ".join(words))

    codes = [fingerprint(t) for t in prose]
    group = list(range(len(codes)))
    for _ in codes:  # smallest reachable id, spread until nothing changes
        group = [min(group[j] for j, d in enumerate(codes) if (c ^ d).bit_count() <= 3) for c in codes]
    rows = simhash.near_duplicate_groups(documents(spark, prose)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        k: (f"{c:016x}", group[k]) for k, c in enumerate(codes)}
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_tree_search_equals_comparing_all():
    pick = random.Random(1)
    codes = [pick.getrandbits(9) for _ in range(200)]
    tree = simhash.BKTree(codes[0])
    for code in codes[1:]:
        tree.add(code)
    for code in range(0, 512, 7):
        assert {tree.codes[k] for k in tree.within(code, 2)} == {c for c in codes if (c ^ code).bit_count() <= 2}


def test_crowded_shards_are_divided_without_losing_a_link(spark):
    """Fingerprints that agree on most blocks all meet in the same shards."""
    chance = random.Random(3)
    codes = sorted({0xF0F0 << 46 | chance.getrandbits(16) << 13 | chance.getrandbits(3) for _ in range(700)})
    table = spark.createDataFrame([(c - (c >> 63 << 64),) for c in codes], "code long")
    largest = [simhash.shards(table, 3, crowded).groupBy("key").count().agg({"count": "max"}).first()[0] for crowded in (50, 10**6)]
    assert largest[0] < largest[1] / 4

    def groups(links):
        root = {c: c for c in codes}

        def top(c):
            while root[c] != c:
                c = root[c]
            return c
        for a, b in links:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {c: top(c) for c in codes}

    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_links(table, 3, crowded=50).collect()]
    near = [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 3]
    assert groups(links) == groups(near) and len(set(groups(near).values())) > 1


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (300, 200)]
    roots = components.component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    want = {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)} | {300: 200}
    assert {r.node: r.root for r in roots} == want and len(roots) == len(want)


def test_contamination_and_loose_matches(spark):
    letters = "abcdefghijklmnop"
    phrase = " ".join(letters)
    texts = [f"x {phrase} y", phrase.upper().replace(" ", "--"), " ".join(letters[:9]), None, "", "hi you",
             " ".join(letters[:5]) + " zz " + " ".join(letters[5:]), f"{phrase} {phrase}"]
    items = spark.createDataFrame([(10, phrase), (2, phrase + " q"), (3, None), (4, ""), (5, "hi"), (5, "hi")],
                                  "item_id long, text string")
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, items).collect()}
    both = ["10", "2"]
    assert found == {0: (18, 16, both), 1: (16, 16, both), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, []),
                     5: (2, 1, ["5"]), 6: (17, 11, both), 7: (32, 32, both)}
    phrases = decontaminate.test_phrases(items)
    postings = decontaminate.build_postings(docs, phrases)
    near = decontaminate.proximity_matches(postings, phrases, decontaminate.rarest_terms(postings, phrases), slack=2)
    assert {r.doc_id for r in near.collect()} == {0, 1, 5, 6, 7}
    assert decontaminate.contamination(documents(spark, []), items).count() == 0


def test_items_with_a_common_word_changed_are_near(spark):
    phrase = "one two three four five six seven eight nine ten"
    texts = [f"before {phrase} after", phrase.replace("five", "5 and a half"), "five five five", None, ""]
    items = spark.createDataFrame([(7, phrase)], "item_id long, text string")
    found = decontaminate.contamination(documents(spark, texts), items, slack=5).collect()
    assert {r.doc_id: (r.contaminated, r.item_ids, r.near_item_ids) for r in found} == {
        0: (True, ["7"], ["7"]), 1: (False, [], ["7"]), 2: (False, [], []), 3: (False, [], []), 4: (False, [], [])}


def test_only_postings_that_go_on_like_the_phrase_are_grouped(spark):
    phrase = "one two three four"
    docs = documents(spark, [f"x {phrase.upper()}", "two one four three", "one, TWO", "four", None, ""])
    phrases = decontaminate.test_phrases(spark.createDataFrame([(1, phrase)], "item_id long, text string"))
    postings = decontaminate.build_postings(docs, phrases)
    rarest = decontaminate.rarest_terms(postings, phrases, rare=4)
    found = decontaminate.possible_starts(postings, rarest).select("doc_id", "start", "term").collect()
    # Of a phrase's last word any posting counts that leaves room for the words before it.
    assert sorted(map(tuple, found)) == [(0, 1, "four"), (0, 1, "one"), (0, 1, "three"), (0, 1, "two"), (2, 0, "one")]


def test_missing_and_repeated_ids_are_judged_by_their_own_text(spark):
    phrase = "one two three"
    rows = [(None, phrase), (None, "one three two"), (4, f"{phrase} {phrase}"), (4, "two three"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, phrase), (1, phrase), (None, "two")], "item_id long, text string")
    found = decontaminate.contamination(docs, items).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.item_ids) for r in found) == [
        (0, 3, 1, []), (0, 3, 3, ["1"]), (4, 2, 1, []), (4, 6, 6, ["1"]), (5, 0, 0, []), (5, 0, 0, [])]


def test_copies_of_greek_capitals_are_found(spark):
    texts = ["ΟΔΟΣ.ΑΒ", "Α.Σ. ΑΒ", "ΟΔΟΣ"]
    items = spark.createDataFrame([(1, texts[0]), (2, texts[1])], "item_id long, text string")
    found = decontaminate.contamination(documents(spark, texts), items).collect()
    assert {r.doc_id: r.item_ids for r in found} == {0: ["1"], 1: ["2"], 2: []}


def test_loose_matches_at_the_start_of_a_document(spark):
    docs = documents(spark, ["b c d e f", "a a a a"])
    phrases = decontaminate.test_phrases(spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string"))
    postings = decontaminate.build_postings(docs, phrases)
    near = decontaminate.proximity_matches(postings, phrases, decontaminate.rarest_terms(postings, phrases))
    assert [(r.doc_id, r.start) for r in near.collect()] == [(0, -1)]


def cut_by_counting(texts, least):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + least] for d in data for k in range(len(d) - least + 1))
    want = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for at in range(len(d) - least + 1):
            if seen[d[at:at + least]] > 1:
                gone[at:at + least] = True
        runs = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(int)]) == 1))
        want[k] = (len(d), int(gone.sum()), runs, np.frombuffer(d, np.uint8)[~gone].tobytes())
    return want


def cut_by_search(spark, texts, least):
    rows = repeats.remove_repeats(documents(spark, texts), least).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}


def test_repeated_passages_are_cut(spark, prose):
    assert cut_by_search(spark, prose, 60) == cut_by_counting(prose, 60)
    assert repeats.remove_repeats(documents(spark, []), 60).count() == 0


def test_texts_are_moved_once_to_find_and_to_cut_repeats(spark, prose):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cut = repeats.remove_repeats(documents(spark, prose), 60)
        cut.collect()
        plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#\w+\]", plan)


def test_a_passage_of_very_many_documents_is_searched_in_bounded_shards(spark, prose, monkeypatch):
    search, shard_bytes = repeats.repeated_starts, 16 << 10

    def bounded_search(data, least):
        assert len(data) <= 4 * shard_bytes, f"{len(data)} bytes in one shard"
        return search(data, least)

    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeats, "repeated_starts", bounded_search)
    pick = random.Random(5)

    def letters(n):
        return "".join(pick.choices("abcdefgh", k=n))

    footer = letters(150)  # made up, between letters that differ in every document
    texts = [letters(70) + footer[pick.choice((0, 0, 9)):] + letters(70) for _ in range(2000)] + prose
    assert cut_by_search(spark, texts, 60) == cut_by_counting(texts, 60)
