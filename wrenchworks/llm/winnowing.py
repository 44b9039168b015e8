"""Document fingerprints by winnowing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.staging import parts_for

# Characters per hashed piece of text (gram), a power of two.
GRAM = 16

# Consecutive grams of which the one with the smallest hash is selected.
WINDOW = 48

# Windows worked on at once in very long texts.
BLOCK = 1 << 20

LOW = np.uint64(0xFFFFFFFF)


def winnow(text: str) -> np.ndarray:
    """Selected grams of a text, in order: hash in the high 32 bits, position in the low ones.

    In every window of :data:`WINDOW` grams the one with the smallest hash is
    selected, the rightmost of equal ones. So two texts that share any
    ``GRAM + WINDOW - 1`` characters share a hash, and the positions tell
    where. A text shorter than a gram is hashed whole; an empty one has no
    hashes.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(chars):
        return np.empty(0, np.uint64)
    chars = np.pad(chars, (0, max(0, GRAM - len(chars))))
    windows = max(1, len(chars) - GRAM - WINDOW + 2)
    found = np.concatenate(
        [_smallest(chars[at : at + BLOCK + GRAM + WINDOW - 2], at) for at in range(0, windows, BLOCK)]
    )
    found = found[np.concatenate([[True], found[1:] != found[:-1]])]
    return found ^ LOW


def _smallest(chars: np.ndarray, first: int) -> np.ndarray:
    """The smallest hash of each window, above its position inverted, so that the rightmost of equals wins."""
    rolling, factor, width = chars.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while width < GRAM:
        rolling = rolling[:-width] * np.uint64(factor) + rolling[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    mixed = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    packed = (mixed & ~LOW) | (np.arange(first, first + len(mixed), dtype=np.uint64) ^ LOW)
    window, width = min(WINDOW, len(packed)), 1
    while 2 * width <= window:
        packed, width = np.minimum(packed[:-width], packed[width:]), 2 * width
    rest = window - width
    return np.minimum(packed[:-rest], packed[rest:]) if rest else packed


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared hashes of two fingerprints over their mean number of hashes (0 to 1); 1 if both are empty."""
    a, b = np.unique(a >> np.uint64(32)), np.unique(b >> np.uint64(32))
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def compare_with_edits(docs: DataFrame, id_col: str, text_col: str, range_bytes: int = 16 << 20) -> DataFrame:
    """Fingerprint every text and an edited version whose last quarter comes from the next document.

    The edited text replaces the last quarter of the characters with as many
    from the start of the document with the next id (after the last: the
    first). Returns ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (16 hex digits per selected
    gram: hash, then position), ``near_edited`` and ``near_next``, the likeness
    to the edited text and to the next document.

    Ids are whole numbers; a null id comes first, and rows with equal ids are
    ordered by text. A null text counts as empty. Documents are dealt to
    ranges of ids with about ``range_bytes`` of text (more where a table would
    have over 50,000 ranges), and the first document of a range also goes to
    the range before it.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col), F.lit(-(1 << 63))).cast("long").alias("order"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    heads = range_heads(rows, range_bytes)

    @F.pandas_udf("own int, also int")
    def place(order: pd.Series) -> pd.DataFrame:
        own = np.searchsorted(heads, order.to_numpy(), side="right") - 1
        head = heads[own] == order.to_numpy() if len(heads) else own
        return pd.DataFrame({"own": own, "also": np.where(head, (own - 1) % max(1, len(heads)), -1)})

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            columns = (batch[c].to_pylist() for c in ("part", "guest", "id", "text"))
            for part, guest, doc, text in zip(*columns):
                if guest and (last is None or last[0] != part):
                    continue  # a further copy of a repeated id
                now = part, doc, text, winnow(text)
                if last is not None and last[0] == part:
                    out.append(_compared(*last[1:], *now[2:]))
                last = None if guest else now
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = pa.schema(
        [
            ("id", pa.int32() if id_type == "int" else pa.int64()),
            ("n_chars", pa.int64()),
            *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
            *((c, pa.float64()) for c in ("near_edited", "near_next")),
        ]
    )
    own = F.struct(F.col("at.own").alias("part"), F.lit(False).alias("guest"))
    also = F.struct(F.col("at.also").alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("at.also") >= 0, F.array(own, also)).otherwise(F.array(own))
    return (
        rows.withColumn("at", place("order"))
        .select("id", "order", "text", F.explode(places).alias("to"))
        .select("to.part", "to.guest", "order", "id", "text")
        .repartitionById(max(1, len(heads)), "part")
        .sortWithinPartitions("part", "guest", "order", "text")
        .mapInArrow(
            fingerprints,
            f"id {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
        .withColumnRenamed("id", id_col)
    )


def range_heads(rows: DataFrame, range_bytes: int) -> np.ndarray:
    """The first id of each range of about ``range_bytes`` of text, by a sample of about 100 ids per range.

    The sample only decides how even the ranges are; every row belongs to one of them.
    """
    least, n, n_bytes = rows.agg(F.min("order"), F.count("*"), F.sum(F.octet_length("text").cast("long"))).first()
    if least is None:
        return np.empty(0, np.int64)
    ranges = parts_for(n_bytes, range_bytes)
    if ranges == 1:
        return np.array([least], np.int64)
    some = np.sort(rows.select("order").sample(min(1.0, 100 * ranges / n), seed=0).toArrow()["order"].to_numpy())
    return np.unique(np.append(some[np.arange(1, ranges) * len(some) // ranges], least)) if len(some) else np.array([least])


def _compared(doc, text: str, own: np.ndarray, next_text: str, following: np.ndarray) -> dict:
    cut = len(text) // 4
    edited_text = text[: len(text) - cut] + next_text[:cut]
    edited = winnow(edited_text)
    return {
        "id": doc,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited_text.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": own.astype(">u8").tobytes().hex(),
        "edited_fingerprint": edited.astype(">u8").tobytes().hex(),
        "near_edited": likeness(own, edited),
        "near_next": likeness(own, following),
    }
