"""Even shards by histogram sort: exact byte counts below probe keys locate the splitters, then rows move once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.llm.staging import parts_for, stage_table

# Low bits of a sort key that order the copies of one text; the high bits come from the text.
COPY_BITS = 24

# Least number of keys probed in a round; more parts take four each.
PROBES = 1 << 14


def shard_by_bytes(
    docs: DataFrame, id_col: str, text_col: str, shards: int = 8, part_bytes: int = 32 << 20, tolerance: float = 0.001
) -> DataFrame:
    """Deal documents into ``shards`` of nearly equal bytes, numbered without gaps in each shard.

    Returns ``id_col``, ``text_col``, ``size`` (UTF-8 bytes plus one for the
    separator), ``shard`` and ``slot``. Rows are ordered by a hash of the text
    and, among copies, of the id. Splitters fall between different texts, so
    copies share a shard, unless a group of copies is so large that this would
    leave a shard off by more than ten times the tolerance: then the group is
    split. ``tolerance`` is the error, as a share of a shard, at which probing
    stops.

    Inside a shard, rows are put in order in parts of about ``part_bytes``,
    each in a task of its own; parts grow where a table would have over 50,000.

    A null text has size 1. Rows equal in text and id stay together. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col), F.col(text_col)).select(
        F.col(id_col),
        F.col(text_col),
        (F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long") + 1).alias("size"),
        F.shiftleft(F.shiftright(F.xxhash64(text_col), COPY_BITS), COPY_BITS)
        .bitwiseOR(F.xxhash64(id_col).bitwiseAND(F.lit((1 << COPY_BITS) - 1)))
        .alias("_key"),
    )
    keys = stage_table(rows.select("_key", "size"), "shard-keys")
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = -(-parts_for(total, part_bytes) // shards)
    splitters = find_splitters(keys, shards * per_shard, total, tolerance * total / shards)

    _, in_part = _histogram(keys, splitters)
    before = np.concatenate([[0], np.cumsum(in_part)[:-1]]).reshape(shards, per_shard)
    offsets = docs.sparkSession.createDataFrame(
        [(p, int(n)) for p, n in enumerate((before - before[:, :1]).reshape(-1))], "_part int, _offset long"
    )

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, key.to_numpy(), side="right").astype(np.int32))

    in_order = Window.partitionBy("_part").orderBy("_key", id_col)
    return (
        rows.withColumn("_part", part_of("_key"))
        .repartitionById(shards * per_shard, "_part")
        .withColumn("_place", F.row_number().over(in_order))
        .join(F.broadcast(offsets), "_part")  # one row per part
        .select(
            id_col,
            text_col,
            "size",
            F.floor(F.col("_part") / per_shard).cast("int").alias("shard"),
            (F.col("_offset") + F.col("_place") - 1).alias("slot"),
        )
    )


def find_splitters(keys: DataFrame, parts: int, total: int, enough: float) -> np.ndarray:
    """The ``parts - 1`` keys that cut ``keys`` (_key, size) into parts of nearly equal bytes.

    Every round counts the exact bytes below probes spread over the interval
    that still holds each splitter, and narrows the interval to two of them.
    """
    top = 1 << 63
    open_: dict[int, tuple[int, int, int, int]] = {i: (-top, 0, top - 1, total) for i in range(1, parts)}
    unit = dict.fromkeys(open_, 1 << COPY_BITS)
    found = {}
    while open_:
        each = max(4, PROBES // len(open_))
        probes = {}
        for i, (lo, _, hi, _) in open_.items():
            step = max(unit[i], -(-(hi - lo) // each))
            first = (lo // unit[i] + 1) * unit[i]
            probes[i] = [p // unit[i] * unit[i] for p in range(first, hi, step)]
        edges = np.unique(np.array([p for ps in probes.values() for p in ps], dtype=np.int64))
        below = dict(zip(edges.tolist(), np.cumsum(_histogram(keys, edges)[0])[:-1].tolist())) if len(edges) else {}
        for i in list(open_):
            target = i * total / parts
            lo, lo_bytes, hi, hi_bytes = open_[i]
            for p in probes[i]:
                if below[p] <= target:
                    lo, lo_bytes = p, below[p]
                else:
                    hi, hi_bytes = p, below[p]
                    break
            open_[i] = lo, lo_bytes, hi, hi_bytes
            off, key = min((target - lo_bytes, lo), (hi_bytes - target, hi))
            if off <= enough or not probes[i] and (off <= 10 * enough or unit[i] == 1):
                found[i] = key
                del open_[i]
            elif not probes[i]:
                unit[i] = 1
    return np.array([found[i] for i in range(1, parts)], dtype=np.int64)


def _histogram(keys: DataFrame, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows in each cell between sorted edges; an edge itself lies in the cell above it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for b in batches:
            cell = np.searchsorted(edges, b["_key"].to_numpy(), side="right")
            size += np.bincount(cell, b["size"].to_numpy(), len(size)).astype(np.int64)
            rows += np.bincount(cell, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, size[some], rows[some])], ["cell", "size", "n"])

    size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    counted = keys.mapInArrow(count, "cell long, size long, n long").groupBy("cell").agg(F.sum("size"), F.sum("n"))
    for cell, s, n in counted.collect():  # one row per cell at most
        size[cell], rows[cell] = s, n
    return size, rows
