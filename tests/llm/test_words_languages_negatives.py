"""Spelling variants, languages and hard negatives against plain versions, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wrenchworks.llm.language import predict_languages
from wrenchworks.llm.spelling import count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words: dict[str, int], ratio: int) -> set:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(v, key=lambda x: (-words[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


def test_variants_equal_a_plain_search(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(1, 7))): draw.choice((1, 2, 5, 25, 300, 300)) for _ in range(700)}
    table = spark.createDataFrame([*words.items(), (None, 3), ("", 4), ("unknown", None)], "word string, n long").withColumn("form", F.lit(1))
    for part in (40, 100_000):
        found = group_variants(table, ratio=5, part=part)
        assert {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()} == plain_variants(words, 5)
    assert found.columns == ["word", "n", "n_near", "form", "form_n", "root"]


def test_variants_of_no_words_and_anagrams(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert group_variants(empty).collect() == []
    # Anagrams have equal letter counts, so no cut can tell them apart.
    words = {"".join(p): 7 for p in {tuple(random.Random(i).sample("aabbccdd", 8)) for i in range(300)}}
    found = group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), part=20)
    assert {(r.word, r.n_near) for r in found.collect()} == {(w, 0) for w in words}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["The CAT, the ÉTÉ; été 12x", None, "", "cat " * 50_000 + "End", "the"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    # Only A to Z are lower-cased.
    want = Counter("".join(c.lower() if c.isascii() else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {r.word: r.n for r in count_words(docs, "text").collect()} == want


# Made-up words of four languages, two in each of two families.
SOUNDS = {"aa": "ka ko ti to", "ab": "ka ko mi mo", "ba": "pé pu lé lu", "bb": "pé pu sé su"}


def made_up_texts(seed: int, each: int) -> list[tuple[int, str, str]]:
    draw = random.Random(seed)

    def word(lang):
        return "".join(draw.choice(SOUNDS[lang].split()) for _ in range(draw.randint(1, 4)))

    return [(seed + i, lang, " ".join(word(lang) for _ in range(draw.randint(4, 40)))) for lang in SOUNDS for i in range(each)]


def test_languages_of_unseen_texts(spark):
    labelled = made_up_texts(1, 60) + [(None, "aa", "pé"), (7, None, "pé"), (8, "ba", None), (9, "ba", "123")]
    odd = [(1, "aa", None), (2, "aa", ""), (3, "aa", "12 + 3 = 15 !"), (4, "aa", "ka to " * 100_000), (4, "aa", "ka to")]
    schema = "doc_id long, lang string, text string"
    docs = spark.createDataFrame(made_up_texts(1000, 50) + odd, schema).withColumn("score", F.lit("mine"))
    families = {"a": ("aa", "ab"), "b": ("ba", "bb")}
    learned = spark.createDataFrame(labelled, schema)
    found = predict_languages(docs, learned, "doc_id", "text", "lang", families, rows_per_language=50).collect()
    unseen = [r for r in found if r.doc_id >= 1000]
    assert len(unseen) == 200 and np.mean([r.lang == r.lang_pred for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    assert sorted((r.doc_id, r.lang_pred) for r in found if r.doc_id < 1000) == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa")]
    # One language is always the answer, none never is.
    one = predict_languages(docs, learned.where("lang = 'bb'"), "doc_id", "text", "lang").where("doc_id >= 1000")
    assert {(r.lang_pred, r.score) for r in one.collect()} == {("bb", 1.0)}
    none = predict_languages(docs, learned.where("false"), "doc_id", "text", "lang")
    assert {r.lang_pred for r in none.collect()} == {"und"}
    assert predict_languages(docs.where("false"), learned, "doc_id", "text", "lang").collect() == []


def plain_negatives(rows: list[tuple], positives: int, negatives: int) -> set:
    """``rows`` holds (id, whole-numbered vector, label)."""
    out = set()
    for anchor, vector, label in rows:
        if anchor % 5:
            continue
        by_score = sorted((-int(np.dot(v, vector)), i, other) for i, v, other in rows if i != anchor)
        for p, pid, _ in [x for x in by_score if x[2] == label][:positives]:
            fit = [x for x in by_score if x[2] != label and 50 * -p <= 100 * -x[0] <= 95 * -p]
            out |= {(anchor, pid, k + 1, i, -p, -n) for k, (n, i, _) in enumerate(fit[:negatives])}
    return out
