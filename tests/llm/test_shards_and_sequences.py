"""Sharding and packing against their definitions, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wrenchworks.llm.numbering import number_rows
from wrenchworks.llm.packing import OpenBins, load_encoder, pack_documents
from wrenchworks.llm.sharding import shard_by_bytes
from wrenchworks.llm.staging import MOST_PARTS, parts_for

ODD = ["", None, "a  b", " \n x \t", "é 中文 🎉\r\n b", "it's <|endoftext|> x", "x" * 5000, "one two " * 3000]


def documents(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string")


@pytest.mark.parametrize("texts", [[], ["a"], ODD, ODD + ["copy of a text " * 9] * 400 + [f"text {i}" for i in range(300)]])
def test_shards_hold_every_row_in_even_gapless_shards(spark, texts):
    rows = shard_by_bytes(documents(spark, texts), "doc_id", "text", shards=4).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == [(i, t or "") for i, t in enumerate(texts)]
    assert all(r["size"] == len((r.text or "").encode()) + 1 for r in rows)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    if texts:
        sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
        assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


@pytest.mark.parametrize("part_bytes", [3000, 32 << 20])
def test_slots_follow_on_from_part_to_part(spark, part_bytes):
    texts = [f"text {i} " * (i % 30) for i in range(800)]
    rows = shard_by_bytes(documents(spark, texts), "doc_id", "text", shards=3, part_bytes=part_bytes).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_parts_grow_only_beyond_the_most_parts():
    assert [parts_for(n, 10) for n in (0, 9, 100, 10 * MOST_PARTS, 10**15)] == [1, 1, 10, MOST_PARTS, MOST_PARTS]


def test_copies_share_a_shard_unless_too_many(spark):
    texts = [f"text number {i // 2}" for i in range(2000)]
    rows = shard_by_bytes(documents(spark, texts), "doc_id", "text", shards=4).collect()
    assert len({(r.text, r.shard) for r in rows}) == 1000


def test_tightest_bin_matches_a_search_of_all_bins():
    rng, tree, plain = random.Random(3), OpenBins(50), []
    for sequence in range(3000):
        need = rng.randint(1, 50)
        fits = [room for _, room in plain if room >= need]
        found = tree.tightest(need)
        assert (found is None) == (not fits)
        if found:
            assert found[1] == min(fits)
            plain.remove(found)
        sequence, room = found or (sequence, 50)
        if room > need:
            plain.append((sequence, room - need))
        tree.open(sequence, room - need)


def test_packing_round_trip(spark):
    texts = ODD + [f"word{i} " * (i % 70) for i in range(500)]
    rows = pack_documents(documents(spark, texts), "doc_id", "text", capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert all(r.length == 256 for r in pieces[1:]) and len(pieces) == -(-len(ids) // 256)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_packing_rows_with_null_and_repeated_ids(spark):
    texts = [f"made up {i} " * 20 for i in range(200)] + ["the same row " * 9] * 30
    docs = spark.createDataFrame([(None if i % 2 else 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = pack_documents(docs, "doc_id", "text", capacity=512, group_bytes=5000).collect()
    encode = load_encoder(os.environ["TOKENIZER_DIR"])
    assert sorted(bytes(r.ids) for r in rows) == sorted(bytes(encode(t)) + bytes(4) for t in texts)
    ends = sorted((r.sequence_id, r.offset, r.offset + r.length) for r in rows)
    assert all(b[1] == (a[2] if a[0] == b[0] else 0) for a, b in zip(ends, ends[1:]))


def test_packing_an_empty_table(spark):
    assert pack_documents(documents(spark, []), "doc_id", "text").count() == 0


def test_words_encode_as_in_their_text():
    encode = load_encoder(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice([" ", "  ", "\n", "a", "The", "'s", "12", "!", "　", " ", "\x1c", "é"]) for _ in range(30))
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_positions_are_gapless_in_a_large_group(spark):
    rows = [(i % 7 == 0, i) for i in range(1000)]
    numbered = number_rows(spark.createDataFrame(rows, "g boolean, at long").repartition(5), "g", "at", "n").collect()
    for group in (True, False):
        ordered = sorted((r["at"], r.n) for r in numbered if r.g == group)
        assert [n for _, n in ordered] == list(range(len(ordered)))
