"""Spelling variants: words one letter apart, found with k-d trees over letter counts.

Inserting or deleting a letter changes one letter count by one; replacing a
letter changes two. So words one edit apart lie at most two steps apart in the
space of letter counts, and a tree of boxes over that space leads to them
without comparing every two words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.staging import stage_table

WORD = "[A-Za-zÀ-ÿ]+"
# Letters are counted in so many cells, by code point. Letters that share a cell can only bring words closer together.
CELLS = 32
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, text_col: str, pattern: str = WORD) -> DataFrame:
    """How often each word occurs in all texts, with A to Z in lower case: columns ``word``, ``n``.

    Words are the longest runs that match ``pattern``. A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = re.compile(pattern), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(text.as_py() or ""))
                if len(found) > 200_000:
                    yield counted()
                    found.clear()
        yield counted()

    words = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    upper, lower = ("".join(map(chr, x)) for x in (SMALL.keys(), SMALL.values()))
    return words.groupBy(F.translate("word", upper, lower).alias("word")).agg(F.sum("n").alias("n"))


def code_points(words: list[str], length: int) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.array(words, f"U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(points: np.ndarray) -> np.ndarray:
    """How many letters of each row fall in each cell, at most 127."""
    rows = np.arange(len(points))[:, None] * CELLS
    return np.minimum(np.bincount((rows + points % CELLS).ravel(), minlength=len(points) * CELLS), 127).astype(np.int8).reshape(-1, CELLS)


class CountTree:
    """A k-d tree over letter counts: every inner node cuts one count in two, and the leaves are numbered from 0."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.leaves = 0
        self.root = self._grow(counts, leaf)

    def _grow(self, counts: np.ndarray, leaf: int):
        if len(counts) > leaf:
            # The cut that comes closest to halving the words, over all cells and the counts up to 3.
            above = np.stack([(counts > k).sum(axis=0) for k in range(4)])
            uneven = np.abs(above - len(counts) / 2)
            at, cell = np.unravel_index(uneven.argmin(), above.shape)
            if 0 < above[at, cell] < len(counts):
                high = counts[:, cell] > at
                return int(cell), int(at), self._grow(counts[~high], leaf), self._grow(counts[high], leaf)
        self.leaves += 1
        return self.leaves - 1

    def reach(self, counts: np.ndarray, steps: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the numbers of the rows of ``counts`` that are within ``steps`` of its box."""
        low, high = np.zeros(CELLS, np.int8), np.full(CELLS, 127, np.int8)
        todo = [(self.root, np.arange(len(counts)), np.zeros(len(counts), np.int8), low, high)]
        while todo:
            node, rows, far, low, high = todo.pop()
            if isinstance(node, int):
                yield node, rows
                continue
            cell, at, lower, upper = node
            here = counts[rows, cell]
            so_far = np.maximum(low[cell] - here, 0) + np.maximum(here - high[cell], 0)
            for child, bound, value, now in (
                (lower, high, at, np.maximum(low[cell] - here, 0) + np.maximum(here - at, 0)),
                (upper, low, at + 1, np.maximum(at + 1 - here, 0) + np.maximum(here - high[cell], 0)),
            ):
                distance = far - so_far + now
                near = distance <= steps
                if near.any():
                    cut = bound.copy()
                    cut[cell] = value
                    box = (low, cut) if bound is high else (cut, high)
                    todo.append((child, rows[near], distance[near], *box))


def one_replaced(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For every word and every other word of its length, whether exactly one letter differs."""
    differ = np.zeros((len(words), len(others)), np.uint8)
    for a, b in zip(words.T, others.T):
        differ += a[:, None] != b
    return differ == 1


def one_deleted(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For every word and every other word one letter shorter, whether deleting a letter leads to it."""
    same = np.ones((len(words), len(others)), bool)  # so far nothing is deleted
    shifted = same.copy()  # so far one letter is deleted
    for i, b in enumerate(others.T):
        same &= words[:, i, None] == b
        shifted &= words[:, i + 1, None] == b
        shifted |= same
    return shifted


NEAR = "word string, n_near long, near_n long, near string"


def group_variants(words: DataFrame, ratio: int = 5, part: int = 20_000, sample: int = 200_000) -> DataFrame:
    """The likely correct form of every word in a table of distinct ``word`` and its count ``n``.

    Two words are near if one inserted, deleted or replaced letter leads from one to the
    other. A word's ``form`` is its near word with the largest count (ties: the
    least by code point), if that is at least ``ratio`` times the word's own;
    ``root`` is where the forms end. Returns ``word``, ``n``, ``n_near``,
    ``form``, ``form_n`` and ``root``.

    Words of each length are dealt to parts of about ``part`` words by the upper
    levels of a k-d tree, whose cuts come from at most about ``sample`` words;
    every word is in the part whose box holds it, and is looked up in all parts
    whose boxes are near enough. Inside a part a finer tree does the same, and
    only the words of a leaf are compared letter by letter. A part returns
    counts and best words, so the pairs themselves are never written. Null and
    empty words and null counts are left out; an empty table gives an empty
    result. ``ratio`` must be above 1.
    """
    words = stage_table(words.where("word != '' and n is not null").select("word", F.col("n").cast("long").alias("n")), "words")
    sizes = {r.length: r.n for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    share = min(1.0, sample / max(1, sum(sizes.values())))
    drawn = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20)).select("word").toArrow()["word"].to_pylist()
    trees = {}
    for length, n in sizes.items():
        some = [w for w in drawn if len(w) == length]
        parts = -(-n // part)
        trees[length] = CountTree(letter_counts(code_points(some, length)), max(1, -(-len(some) // parts)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["length", "part", "stored", "word", "n"]
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            for i, word in enumerate(batch["word"].to_pylist()):
                by_length.setdefault(len(word), []).append(i)
            for length, at in by_length.items():
                rows = batch.take(pa.array(at))
                counts = letter_counts(code_points(rows["word"].to_pylist(), length))
                for target, steps, stored in ((length, 0, True), (length, 2, False), (length - 1, 1, False)):
                    for leaf, near in trees[target].reach(counts, steps) if target in trees else ():
                        some = rows.take(pa.array(near))
                        same = [pa.array(np.full(len(near), x), t) for x, t in ((target, pa.int32()), (leaf, pa.int32()), (stored, pa.bool_()))]
                        yield pa.RecordBatch.from_arrays([*same, some["word"], some["n"]], names)

    dealt = words.mapInArrow(deal, "length int, part int, stored boolean, word string, n long")
    near = dealt.groupBy("length", "part").applyInArrow(near_words, NEAR)
    # Of the best near words of all parts, the one with the largest count, then the least one.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = stage_table(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"),
            F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "variants",
    )
    # A form has at least ``ratio`` times the count, so chains are short, and every round doubles the reach.
    roots = stage_table(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = longer.drop("next")
        if longer.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def near_words(table: pa.Table) -> pa.Table:
    """How many near words each word has in one part, and the best of them.

    Stored words belong to the part; the others, of their length or one letter
    longer, are looked up among them. Between words of different lengths the
    result counts for both.
    """
    length = table["length"][0].as_py()
    stored = table.filter(table["stored"])
    nothing = pa.table([[], [], [], []], schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near_n", pa.int64()), ("near", pa.string())]))
    if not len(stored):
        return nothing
    names, points = stored["word"].to_pylist(), code_points(stored["word"].to_pylist(), length)
    counts = letter_counts(points)
    tree = CountTree(counts, 48)
    leaves = dict(tree.reach(counts, 0))
    out = [nothing]
    asked = table.filter(pa.compute.invert(table["stored"]))
    sizes = pa.compute.utf8_length(asked["word"])
    for longer, compare in ((0, one_replaced), (1, one_deleted)):
        theirs = asked.filter(pa.compute.equal(sizes, length + longer))
        if not len(theirs):
            continue
        others = theirs["word"].to_pylist()
        their_points = code_points(others, length + longer)
        sides = Side(names, stored["n"].to_numpy()), Side(others, theirs["n"].to_numpy())
        for leaf, rows in tree.reach(letter_counts(their_points), 2 - longer):
            members = leaves[leaf]
            for start in range(0, len(rows), 4096):
                some = rows[start : start + 4096]
                asking, answering = np.nonzero(compare(their_points[some], points[members]))
                sides[1].meet(some[asking], sides[0], members[answering])
                if longer:
                    sides[0].meet(members[answering], sides[1], some[asking])
        out += [sides[1].result(sides[0])] + [sides[0].result(sides[1])] * longer
    return pa.concat_tables(out)


class Side:
    """Words of one length, with the number of near words met so far and the best of them."""

    def __init__(self, words: list[str], counts: np.ndarray):
        self.words = pa.array(words, pa.string())
        self.counts = counts
        self.order = np.lexsort((np.array(words), -counts))  # from the best form down
        self.rank = np.argsort(self.order)
        self.met = np.zeros(len(words), np.int64)
        self.best = np.full(len(words), np.iinfo(np.int64).max)

    def meet(self, rows: np.ndarray, other: Side, theirs: np.ndarray) -> None:
        np.add.at(self.met, rows, 1)
        np.minimum.at(self.best, rows, other.rank[theirs])

    def result(self, other: Side) -> pa.Table:
        rows = np.flatnonzero(self.met)
        near = other.order[self.best[rows]]
        return pa.table(
            {
                "word": self.words.take(pa.array(rows)),
                "n_near": pa.array(self.met[rows]),
                "near_n": pa.array(other.counts[near]),
                "near": other.words.take(pa.array(near)),
            }
        )
