"""Near-duplicate groups by SimHash fingerprints and tables of distances to reference fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchworks.llm.components import connected_components
from wrenchworks.llm.staging import stage_table

SEED = 42

# Reference fingerprints; their distances to a fingerprint are its coordinates.
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, 12, dtype=np.uint64)

# Above so many fingerprints in a bucket, only links that join something new are looked for.
CROWDED = 24


def group_near_texts(docs: DataFrame, id_col: str, text_col: str, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and link those whose fingerprints differ in at most ``max_bits`` bits.

    Returns a row per input row: ``id_col``, ``fingerprint`` (a long with the
    64 bits) and ``component_id``, the smallest id reachable over links. A null
    text counts as empty; texts without words have fingerprint zero and link
    like any other. Repeated rows share a component; null ids are never the
    smallest unless a component has no other. Other columns of ``docs`` are
    not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in b["text"]), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    signed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stage_table(signed.mapInArrow(sign, f"id {id_type}, fingerprint long"), "fingerprints")
    distinct = stage_table(rows.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = connected_components(link_fingerprints(distinct, max_bits), "a", "b")
    named = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def fingerprint(text: str, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are split at ASCII white space, with A-Z in lower case. Repeated
    shingles count each time; a text with fewer words is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((digest(join(words[i : i + shingle]), SEED) for i in range(n)), np.uint64, n)
    return int(np.packbits(2 * _bit_counts(hashes) > n, bitorder="little").view(np.uint64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have bit 0, 1, ... 63; adds eight counters at once, one in each byte of a word."""
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counts[:, bit] = np.add.reduceat(ones, starts).astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return counts.reshape(-1)


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between nodes of distinct fingerprints that join all that differ in at most ``max_bits`` bits.

    The 64 bits are cut into blocks, more than ``max_bits`` of them, so two
    linked fingerprints agree in all but ``max_bits`` blocks. They meet in the
    bucket of that set of blocks; there, pairs whose distances to some
    reference fingerprint differ by more than ``max_bits`` cannot be linked and
    are discarded, and the rest are compared. More blocks mean more buckets per
    fingerprint but fewer strangers in each, so their number follows the number
    of fingerprints.
    """
    n = distinct.count()

    def work(blocks: int) -> float:
        shared = 64 * (blocks - max_bits) / blocks
        return comb(blocks, max_bits) * n * (20 + n / 2**shared)

    blocks = min(range(max_bits + 1, max_bits + 6), key=work)
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - max_bits)):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    node_type = distinct.schema["node"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, prints, node in _whole_buckets(batches):
            a, b = _links(key, prints, max_bits)
            for at in range(0, len(a), 100_000):
                ends = [node.take(pa.array(x[at : at + 100_000])) for x in (a, b)]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return (
        distinct.select(F.explode(F.array(*keys)).alias("key"), "fingerprint", "node")
        .repartition("key")
        .sortWithinPartitions("key", "fingerprint")
        .mapInArrow(link, f"a {node_type}, b {node_type}")
    )


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Regroup sorted batches so that no bucket's rows are spread over two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch["key"].to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if last or held and held[-1]["key"][-1].as_py() != key[0]:
            yield _columns([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _columns(held)


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    t = pa.Table.from_batches(batches).combine_chunks()
    return t["key"].to_numpy(), t["fingerprint"].to_numpy().view(np.uint64), pa.concat_arrays(t["node"].chunks)


def _links(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints that share a key; ``key`` is sorted."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    shared = np.flatnonzero(np.repeat(sizes > 1, sizes))
    table = np.zeros((len(key), len(PIVOTS)), np.int8)
    table[shared] = np.bitwise_count(prints[shared, None] ^ PIVOTS)

    def linked(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        near = np.abs(table[i] - table[j]).max(axis=1, initial=0) <= max_bits
        near[near] = np.bitwise_count(prints[i[near] if len(i) > 1 else i] ^ prints[j[near]]) <= max_bits
        return near

    a, b = [], []
    ends = np.repeat(starts + sizes, sizes)
    few = shared[np.repeat(sizes, sizes)[shared] <= CROWDED]
    for step in range(1, CROWDED):
        few = few[few + step < ends[few]]
        if not len(few):
            break
        near = linked(few, few + step)
        a.append(few[near])
        b.append(few[near] + step)
    for start, size in zip(starts[sizes > CROWDED], sizes[sizes > CROWDED]):
        rest = np.arange(start, start + size)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                hub = reached.pop()
                near = linked(np.array([hub]), rest)
                a.append(np.full(near.sum(), hub))
                b.append(rest[near])
                reached.extend(rest[near])
                rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, np.int64), np.empty(0, np.int64))
