"""Hashed text features for linear models, and gradient descent over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.staging import stage_table

FEATURES = 1 << 20


def text_features(text: str | None) -> np.ndarray:
    """Numbers of a text's features: its distinct words, and how often a word follows itself."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    repeats = 10 * sum(map(eq, words, words[1:])) // max(1, len(words))
    found = set(words)
    found.add(b"\n%d" % repeats)
    return np.fromiter(map(crc32, found), np.int64, len(found)) % FEATURES


def score(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Sum of the weights of a text's features, per output."""
    return weights[features].sum(axis=0)


def labelled_features(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label: str, rows: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``rows`` labelled documents, chosen by a hash of their id.

    The choice and the labels travel as one small table. Features are counted
    in Spark, and only those that tell labels apart reach the driver, so that
    very long texts need no more memory there.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .where("id is not null and label is not null")
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(rows)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [text_features(t.as_py()).astype(np.int32) for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["place"], b["label"], pa.array(found, pa.list_(pa.int32()))], ["place", "label", "found"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    schema = "place long, label int, found array<int>"
    sample = stage_table(texts.select(F.xxhash64("id").alias("place"), "label", "text").mapInArrow(describe, schema), "labelled-features")
    telling = telling_features(sample)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [x[telling[x]] for x in (np.asarray(x.values) for x in b["found"])]
            yield pa.RecordBatch.from_arrays([b["place"], b["label"], pa.array(found, pa.list_(pa.int32()))], ["place", "label", "found"])

    # In one order, so that the same labels always give the same model.
    picked = sample.mapInArrow(pick, schema).toArrow().sort_by([("place", "ascending"), ("label", "ascending")])
    return [np.asarray(x.values, np.int64) for x in picked["found"]], picked["label"].to_numpy()


def telling_features(sample: DataFrame, deviations: float = 5.0) -> np.ndarray:
    """Which features are in markedly more or fewer texts of some label than chance would put there.

    The rest, mostly words of a single text, would only be learned by heart.
    ``sample`` holds the ``label`` of each text and its features, ``found``.
    """
    texts = dict(sample.groupBy("label").count().collect())
    telling = np.zeros(FEATURES, bool)
    if not texts:
        return telling
    total = sum(texts.values())
    inside = {label: F.count_if(F.col("label") == label).alias(f"inside_{label}") for label in texts}
    counts = sample.select("label", F.explode("found").alias("feature")).groupBy("feature").agg(F.count("*").alias("overall"), *inside.values())
    unlike = F.lit(False)
    for label, n in texts.items():
        expected = F.col("overall") * (n / total)
        spread = F.sqrt(expected * (1 - n / total)) + 1e-9
        unlike |= F.abs(F.col(f"inside_{label}") - expected) > deviations * spread
    found = counts.where(unlike & (F.col("overall") >= max(5, total / 1000))).select("feature").toArrow()
    telling[found["feature"].to_numpy()] = True
    return telling


def descend(
    texts: list[np.ndarray],
    labels: np.ndarray,
    outputs: int,
    gradient: Callable[[np.ndarray, np.ndarray], np.ndarray],
    updates: int = 2_500,
    batch: int = 64,
    rate: float = 0.1,
    decay: float = 1e-5,
) -> np.ndarray:
    """Fit weights (features x outputs) to texts given by their features, with AdaGrad.

    ``gradient`` takes the positions of a batch's texts and their scores, and
    returns the gradient of the loss by score. Features that are in no text
    keep weight zero.
    """
    weights = np.zeros((FEATURES, outputs), np.float32)
    if not texts:
        return weights
    seen = np.full((FEATURES, outputs), 1e-6, np.float32)
    shuffle = np.random.default_rng(0)
    per_pass = max(1, len(texts) // batch)
    for _ in range(max(15, min(100, updates // per_pass))):
        for some in np.array_split(shuffle.permutation(len(texts)), per_pass):
            slope = gradient(some, np.stack([score(weights, texts[i]) for i in some])) / len(some)
            cells, place = np.unique(np.concatenate([texts[i] for i in some]), return_inverse=True)
            by_word = np.repeat(slope, [len(texts[i]) for i in some], axis=0)
            step = np.stack([np.bincount(place, x, len(cells)) for x in by_word.T], axis=1) + decay * weights[cells]
            seen[cells] += step**2
            weights[cells] -= rate * step / np.sqrt(seen[cells])
    return weights
