"""Deduplication and fingerprints against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from wrenchworks.llm.components import connected_components
from wrenchworks.llm.exact import group_equal_texts
from wrenchworks.llm.simhash import _links, fingerprint, group_near_texts, link_fingerprints
from wrenchworks.llm.winnowing import GRAM, WINDOW, compare_with_edits, likeness, winnow

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, key long")


def made_up_texts(n, seed=1):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(0, 60))) for _ in range(n)]
    return texts + [t.replace(" ", "\n\t", 1) for t in texts[::3]] + [texts[0]] * 40 + ["", None, " ", " ", "x" * 100_000]


@pytest.mark.parametrize("key_bits, bucket_entries", [(64, 20_000), (64, 5), (4, 5), (1, 1)])
def test_exact_groups(spark, key_bits, bucket_entries):
    """Few key bits put different texts under one key."""
    texts = made_up_texts(60)
    rows = group_equal_texts(documents(spark, texts), "doc_id", "text", bucket_entries, key_bits).collect()
    plain = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        group = [i for i, t in enumerate(plain) if t == plain[r.doc_id]]
        keep = min(group, key=lambda i: (-len(texts[i] or ""), i))
        digest = hashlib.sha256(plain[r.doc_id].encode()).hexdigest()
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(group), keep == r.doc_id, digest)


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    assert [r.kept for r in group_equal_texts(docs, "doc_id", "text").collect()].count(True) == 1


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in made_up_texts(40) + ["One TWO three"]:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = [sum(h >> b & 1 for h in hashes) * 2 > len(hashes) for b in range(64)]
        assert fingerprint(text or "") == sum(1 << b for b, on in enumerate(bits) if on)


def components_by_search(prints, max_bits):
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= max_bits
    while ((low := np.where(near, label, len(label)).min(axis=1)) != label).any():
        label = low
    return label


def crowded_prints(seed=0):
    """Made-up fingerprints: strangers, chains of close ones, and a crowd around one."""
    rng = random.Random(seed)
    prints = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(400):
        prints.append(prints[rng.randrange(150, len(prints))] ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))) % 2**64)
    prints += [prints[0] ^ (1 << a) ^ (1 << b) for a in range(0, 40, 2) for b in range(a + 1, 40, 3)]
    return np.unique(np.array(prints, np.uint64))


@pytest.mark.parametrize("max_bits", [2, 4])
def test_no_link_is_missed(spark, max_bits):
    prints = crowded_prints()
    nodes = spark.createDataFrame(list(enumerate(prints.view(np.int64).tolist())), "node long, fingerprint long")
    found = connected_components(link_fingerprints(nodes, max_bits), "a", "b").collect()
    label = np.arange(len(prints))
    for r in found:
        label[r.node] = r.component
    assert (label == components_by_search(prints, max_bits)).all()


def test_links_in_one_crowded_bucket():
    prints = crowded_prints(4)
    a, b = _links(np.zeros(len(prints), np.int64), prints, 4)
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 4).all()
    label = np.arange(len(prints))
    for _ in range(len(prints)):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        if (before == label).all():
            break
    assert (label == components_by_search(prints, 4)).all()


def test_near_groups_cover_every_row(spark):
    texts = made_up_texts(30)
    rows = {r.doc_id: r for r in group_near_texts(documents(spark, texts), "doc_id", "text").collect()}
    prints = np.array([fingerprint(t or "") for t in texts], np.uint64)
    assert [rows[i].component_id for i in range(len(texts))] == components_by_search(prints, 4).tolist()


def test_empty_tables(spark):
    for operator in (group_equal_texts, group_near_texts, compare_with_edits):
        assert operator(documents(spark, []), "doc_id", "text").count() == 0


def test_winnowing_keeps_a_hash_of_every_long_shared_passage():
    rng = random.Random(2)
    letters = lambda n: "".join(rng.choices("abcdé", k=n))
    for _ in range(50):
        passage = letters(GRAM + WINDOW - 1)
        a, b = (winnow(letters(rng.randint(0, 200)) + passage + letters(rng.randint(0, 200))) for _ in range(2))
        assert likeness(a, b) > 0
    for text in ("", "a", "short text", letters(500), "a" * 300):
        found = winnow(text)
        positions = (found & np.uint64(0xFFFFFFFF)).astype(int).tolist()
        assert positions == sorted(positions) and likeness(found, winnow(text)) == 1
        if len(text) >= GRAM + WINDOW:
            grams = {text[p : p + GRAM] for p in positions}
            starts = range(len(text) - GRAM - WINDOW + 2)
            assert all(any(text[s + i : s + i + GRAM] in grams for i in range(WINDOW)) for s in starts)
    assert (winnow("a" * 300) & np.uint64(0xFFFFFFFF)).tolist() == list(range(WINDOW - 1, 300 - GRAM + 1))


def test_winnowing_matches_a_search_of_every_window():
    rng = random.Random(4)
    for length in (GRAM, GRAM + 5, GRAM + WINDOW - 1, 200, 700):
        text = "".join(rng.choices("ab", k=length))  # few letters, so that grams repeat
        # A text of one gram has that gram's hash as its fingerprint.
        hashes = [int(winnow(text[p : p + GRAM])[0]) >> 32 for p in range(length - GRAM + 1)]
        windows = [range(s, min(s + WINDOW, len(hashes))) for s in range(max(1, len(hashes) - WINDOW + 1))]
        selected = sorted({min(w, key=lambda p: (hashes[p], -p)) for w in windows})
        assert winnow(text).tolist() == [hashes[p] << 32 | p for p in selected]


@pytest.mark.parametrize("range_bytes", [300, 16 << 20])
def test_edits_come_from_the_next_document(spark, range_bytes):
    texts = [t or "" for t in made_up_texts(50)]
    docs = documents(spark, texts).repartition(7)
    rows = {r.doc_id: r for r in compare_with_edits(docs, "doc_id", "text", range_bytes).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        following, cut = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].near_edited == likeness(winnow(text), winnow(edited))
        assert rows[i].near_next == likeness(winnow(text), winnow(following))


@pytest.mark.parametrize("range_bytes", [20, 16 << 20])
def test_fingerprints_of_rows_with_null_and_repeated_ids(spark, range_bytes):
    rows = [(None, "b" * 40), (None, "a" * 30), (5, "c" * 50), (5, "c" * 50), (5, "d" * 9), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = compare_with_edits(docs, "doc_id", "text", range_bytes).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 30), (0, 40), (5, 9), (5, 50), (5, 50), (7, 0)]
