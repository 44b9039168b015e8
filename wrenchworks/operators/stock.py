"""Ordered stock consumption: each part usage subtracts from stock, and each
subtraction that leaves less than 10 in stock adds one lot of 100.

Because a usage adds at most one lot, the order of usages matters and the
total usage alone does not give the closing stock. Two exact evaluations are
used, both partitioned so that one very busy part never lands whole in a
single window partition:

* Parts whose usages are all non-negative have a closed form. With opening
  stock ``q0``, position ``k`` (1-based) and running usage ``S_k``::

      need_k = max(0, ceil((10 - q0 + S_k) / 100))   lots needed to be at 10+
      lots_n = n + min(0, min_k (need_k - k))         at most one lot per usage
      stock  = q0 - S_n + 100 * lots_n

  ``S_k`` and ``k`` come from a two-level prefix scan: the usages of busy
  parts are cut into chunks by usage_seq range, each chunk is scanned locally
  and the chunk totals are scanned per part. ``min_k`` is then an ordinary
  aggregate, so the only per-part work is a partial aggregation.

* Parts with a return (negative usage) break the closed form. Written in
  lots, the rule is ``L_k = L_{k-1} + 1 if L_{k-1} < need_k else L_{k-1}``.
  Each chunk computes its transfer function: the lot count it hands on for
  every lot count it could receive (0 up to the usages before it). Two
  receiving counts either stay exactly one lot apart or merge, so the function
  is a short list of segments, each either "plus a constant" or "one value",
  built in one pass over the chunk. A second step per part composes only the
  chunk functions, in usage_seq order, starting from zero lots. Both steps
  work on bounded inputs, however many usages one part has.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchworks.functions.columns import ceil_div, restocked, stock_value
from wrenchworks.operators.ranges import carry_last, cut_ranges, number_rows
from wrenchworks.schema import LOT_SIZE, RESTOCK_THRESHOLD
from wrenchworks.session import cut_lineage

# The fold below runs in Python workers; ship it by value so executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most usage rows of a part that stay in one chunk, and target number of rows per usage_seq range of busier parts.
ROWS_PER_CHUNK = 1_000_000
# The chunk of parts that have only one: it comes after all ranges.
ONLY_CHUNK = 2**31 - 1
# Keys by which chunks are dealt to tasks. In the order of the join before it, the shuffle would be left out as
# a repeat of the join's own, and chunks would be torn apart where the join turns into a broadcast at run time.
CHUNK_KEYS = ("_bucket", "part_id")


def cut_chunks(usage: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``_bucket``: the chunk of its part that each usage belongs to, numbered in usage_seq order.

    Only parts with more than ``rows_per_chunk`` usages are cut, by ranges of
    usage_seq. So there are hardly more chunks than parts, however long the
    time over which a part was used.
    """
    # Every busy part has over rows_per_chunk rows, so there are few of them.
    busy = cut_lineage(usage.groupBy("part_id").count().where(F.col("count") > rows_per_chunk).select("part_id"))
    if busy.isEmpty():
        return usage.withColumn("_bucket", F.lit(ONLY_CHUNK))
    cut = cut_ranges(usage, ["usage_seq"], rows_per_chunk, "_bucket").join(F.broadcast(busy.withColumn("_busy", F.lit(True))), "part_id", "left")
    return cut.withColumn("_bucket", F.when(F.col("_busy"), F.col("_bucket")).otherwise(ONLY_CHUNK)).drop("_busy")


def chunk_offsets(u: DataFrame, opening: DataFrame) -> DataFrame:
    """One row per (part, chunk): usages and usage total before the chunk, the
    part's opening stock ``q0`` and whether the part has any return.

    Built from a partial aggregate of the usages, so it is as small as the
    number of (part, chunk) pairs.
    """
    chunks = u.groupBy("part_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_cn"),
        F.sum(F.col("quantity").cast("long")).alias("_cs"),
        F.min("quantity").alias("_cmin"),
    )
    before = Window.partitionBy("part_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("part_id")
    return chunks.join(opening, "part_id").select(
        "part_id",
        "_bucket",
        "q0",
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_cs").over(before), F.lit(0)).alias("_off_s"),
        (F.min("_cmin").over(whole) < 0).alias("has_return"),
    )


def running_totals(rows: DataFrame) -> DataFrame:
    """Per usage row: its position ``k`` and running usage ``S`` within its part.

    ``rows`` carries the chunk offsets; the scan runs within each (part,
    chunk), so no window partition is larger than a chunk.
    """
    local = Window.partitionBy("part_id", "_bucket").orderBy("usage_seq", "quantity")
    return rows.select(
        "part_id",
        "q0",
        "quantity",
        (F.col("_off_n") + F.row_number().over(local)).alias("k"),
        (
            F.col("_off_s")
            + F.sum(F.col("quantity").cast("long")).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ).alias("S"),
    )


def _closed_form(rows: DataFrame) -> DataFrame:
    """Closing stock and lot count of parts whose usages are all non-negative."""
    need = F.greatest(
        F.lit(0).cast("long"),
        ceil_div(F.lit(RESTOCK_THRESHOLD) - F.col("q0") + F.col("S"), LOT_SIZE),
    )
    agg = rows.groupBy("part_id", "q0").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("quantity").cast("long")).alias("_total"),
        F.min(need - F.col("k")).alias("_m"),
    )
    lots = F.col("_n") + F.least(F.lit(0).cast("long"), F.col("_m"))
    return agg.select(
        "part_id",
        (F.col("q0") - F.col("_total") + F.lit(LOT_SIZE) * lots).alias("final_q"),
        lots.alias("lots"),
    )


_CHUNK_SCHEMA = (
    "part_id long, _bucket long, q0 long, used long, "
    "seg_start array<long>, seg_len array<long>, seg_flat array<boolean>, seg_value array<long>"
)
_CHUNK_COLUMNS = ["part_id", "_bucket", "q0", "used", "seg_start", "seg_len", "seg_flat", "seg_value"]
_FINAL_SCHEMA = "part_id long, final_q long, lots long"


def _merge_groups(starts: list, lens: list, flats: list, i: int) -> None:
    """Merge group ``i`` (counted from the lowest) with group ``i + 1``.

    A segment covers the receiving lot counts ``start .. start + len - 1``;
    a flat segment is one group (all map to one value), any other segment
    holds one group per count (consecutive values).
    """
    g = 0
    s = 0
    while True:
        n = 1 if flats[s] else lens[s]
        if g + n > i:
            break
        g += n
        s += 1
    off = i - g
    if not flats[s] and off + 1 < lens[s]:
        st, ln = starts[s], lens[s]
        pieces = []
        if off > 0:
            pieces.append((st, off, False))
        pieces.append((st + off, 2, True))
        if off + 2 < ln:
            pieces.append((st + off + 2, ln - off - 2, False))
        starts[s : s + 1] = [x[0] for x in pieces]
        lens[s : s + 1] = [x[1] for x in pieces]
        flats[s : s + 1] = [x[2] for x in pieces]
        return
    t = s + 1
    if flats[s] and flats[t]:
        lens[s] += lens[t]
        del starts[t], lens[t], flats[t]
    elif flats[s]:
        lens[s] += 1
        starts[t] += 1
        lens[t] -= 1
        if lens[t] == 0:
            del starts[t], lens[t], flats[t]
    elif flats[t]:
        lens[s] -= 1
        starts[t] -= 1
        lens[t] += 1
        if lens[s] == 0:
            del starts[s], lens[s], flats[s]
    else:
        lens[s] -= 1
        starts[t] += 1
        lens[t] -= 1
        starts.insert(t, starts[t] - 2)
        lens.insert(t, 2)
        flats.insert(t, True)
        for idx in (t + 1, s):
            if lens[idx] == 0:
                del starts[idx], lens[idx], flats[idx]


def chunk_transfer(need: list[int], received_max: int) -> tuple[list, list, list, list]:
    """The lot count after one chunk for every count 0..received_max it may receive.

    ``need`` lists, in usage order, the lots each usage needs so that stock
    stays at or above the threshold. Returns segments as (start, len, flat,
    value of the segment's first count).
    """
    starts, lens, flats = [0], [received_max + 1], [False]
    vmin, vmax = 0, received_max
    for c in need:
        if c <= vmin:
            continue
        if c > vmax:
            vmin += 1
            vmax += 1
            continue
        _merge_groups(starts, lens, flats, c - 1 - vmin)
        vmin += 1
    values, v = [], vmin
    for ln, fl in zip(lens, flats):
        values.append(v)
        v += 1 if fl else ln
    return starts, lens, flats, values


def _groups(batches, keys: list[str]):
    """Rows sorted by ``keys``, regrouped across Arrow batches: yields the columns of
    one key group as arrays, holding only the current group in memory."""
    now, pending = None, []

    def group():
        return {c: np.concatenate([piece[c] for piece in pending]) for c in pending[0]} if len(pending) > 1 else pending[0]

    for pdf in batches:
        if pdf.empty:
            continue
        columns = {c: pdf[c].to_numpy() for c in pdf.columns}
        k = pdf[keys].to_numpy()
        cut = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        bounds = [0, *cut.tolist(), len(pdf)]
        for a, b in zip(bounds[:-1], bounds[1:]):
            key = k[a].tolist()
            if pending and key != now:
                yield group()
                pending = []
            now = key
            pending.append({c: v[a:b] for c, v in columns.items()})
    if pending:
        yield group()


def _chunk_functions(batches):
    """Per (part, chunk), rows sorted by usage_seq: total usage and lot transfer function."""
    out = {c: [] for c in _CHUNK_COLUMNS}
    for g in _groups(batches, ["part_id", "_bucket"]):
        q0 = g["q0"][0]
        if pd.isna(q0):
            # Unknown stock stays unknown; the part keeps its NULL quantity.
            continue
        q0 = int(q0)
        running = int(g["_off_s"][0]) + g["quantity"].astype("int64").cumsum()
        need = -((q0 - RESTOCK_THRESHOLD - running) // LOT_SIZE)
        starts, lens, flats, values = chunk_transfer(need.tolist(), int(g["_off_n"][0]))
        for c, v in zip(
            _CHUNK_COLUMNS,
            (int(g["part_id"][0]), int(g["_bucket"][0]), q0, int(running[-1] - int(g["_off_s"][0])),
             starts, lens, flats, values),
        ):
            out[c].append(v)
        if len(out["part_id"]) >= 4096:
            yield pd.DataFrame(out)
            out = {c: [] for c in _CHUNK_COLUMNS}
    if out["part_id"]:
        yield pd.DataFrame(out)


def _compose_chunks(batches):
    """Per part, chunk summaries sorted by chunk: run them in order from zero lots."""
    out_p, out_q, out_l = [], [], []
    for g in _groups(batches, ["part_id"]):
        lots = 0
        for starts, flats, values in zip(g["seg_start"], g["seg_flat"], g["seg_value"]):
            idx = bisect_right(list(starts), lots) - 1
            lots = int(values[idx]) if flats[idx] else int(values[idx]) + lots - int(starts[idx])
        out_p.append(int(g["part_id"][0]))
        out_q.append(int(g["q0"][0]) - int(g["used"].sum()) + LOT_SIZE * lots)
        out_l.append(lots)
    if out_p:
        yield pd.DataFrame({"part_id": out_p, "final_q": out_q, "lots": out_l})


_STATE_SCHEMA = "part_id long, _bucket long, lots long, used long"


def _compose_chunk_states(batches):
    """Per part, chunk summaries sorted by chunk: the lots and usage total after each chunk."""
    out = {"part_id": [], "_bucket": [], "lots": [], "used": []}
    for g in _groups(batches, ["part_id"]):
        lots, used = 0, 0
        part = int(g["part_id"][0])
        for bucket, u, starts, flats, values in zip(
            g["_bucket"], g["used"], g["seg_start"], g["seg_flat"], g["seg_value"]
        ):
            idx = bisect_right(list(starts), lots) - 1
            lots = int(values[idx]) if flats[idx] else int(values[idx]) + lots - int(starts[idx])
            used += int(u)
            for c, v in zip(out, (part, int(bucket), lots, used)):
                out[c].append(v)
    if out["part_id"]:
        yield pd.DataFrame(out)


def chunk_end_states(opening: DataFrame, usage: DataFrame) -> DataFrame:
    """Lots added and total usage after each chunk of each part, counted from ``opening``.

    ``opening`` holds part_id and q0 (the stock before the first usage given);
    ``usage`` holds part_id, usage_seq, quantity and ``_bucket``, the chunk
    each usage belongs to. Returns part_id, _bucket, lots and used for every
    chunk that has usages; the stock after a chunk is q0 - used + 100 * lots.
    """
    u = usage.where(F.col("part_id").isNotNull()).select("part_id", "_bucket", "usage_seq", "quantity")
    rows = u.join(chunk_offsets(u, opening.select("part_id", "q0")), ["part_id", "_bucket"])
    functions = (
        rows.select("part_id", "_bucket", "usage_seq", "quantity", "q0", "_off_n", "_off_s")
        .repartition(*CHUNK_KEYS)
        .sortWithinPartitions("part_id", "_bucket", "usage_seq", "quantity")
        .mapInPandas(_chunk_functions, _CHUNK_SCHEMA)
    )
    return (
        functions.repartition("part_id")
        .sortWithinPartitions("part_id", "_bucket")
        .mapInPandas(_compose_chunk_states, _STATE_SCHEMA)
    )


def _chunked(rows: DataFrame) -> DataFrame:
    """Closing stock and lot count of parts with returns, chunk by chunk.

    Rows are partitioned by (part, chunk) and sorted, so a busy part spreads
    over as many tasks as it has chunks; the summaries are then partitioned
    by part and sorted by chunk.
    """
    functions = (
        rows.select("part_id", "_bucket", "usage_seq", "quantity", "q0", "_off_n", "_off_s")
        .repartition(*CHUNK_KEYS)
        .sortWithinPartitions("part_id", "_bucket", "usage_seq", "quantity")
        .mapInPandas(_chunk_functions, _CHUNK_SCHEMA)
    )
    return (
        functions.repartition("part_id")
        .sortWithinPartitions("part_id", "_bucket")
        .mapInPandas(_compose_chunks, _FINAL_SCHEMA)
    )


def consume_stock(parts: DataFrame, usage: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Apply every usage to its part's stock in usage_seq order.

    ``parts`` holds part_id, quantity (opening stock) and purchase_price;
    ``usage`` holds part_id, usage_seq and quantity. Usages with a NULL or
    unknown part change nothing; NULL stock stays NULL. Returns the part rows
    with the closing ``quantity``, ``total_price`` = price x quantity and
    ``lots``, the number of usages after which a lot was added.
    """
    opening = parts.select("part_id", F.col("quantity").alias("q0"))
    used = usage.where(F.col("part_id").isNotNull()).select("part_id", "usage_seq", "quantity")
    u = cut_chunks(used, rows_per_chunk)
    rows = u.join(chunk_offsets(u, opening), ["part_id", "_bucket"])
    closing = _closed_form(running_totals(rows.where(~F.col("has_return")))).unionByName(
        _chunked(rows.where(F.col("has_return")))
    )
    out = parts.join(closing, "part_id", "left")
    quantity = F.when(F.col("final_q").isNotNull(), F.col("final_q")).otherwise(
        F.col("quantity")
    ).cast("int")
    lots = F.when(F.col("quantity").isNull(), F.lit(0)).otherwise(F.coalesce("lots", F.lit(0)))
    result = out.withColumn("lots", lots.cast("long")).withColumn("quantity", quantity)
    return result.withColumn("total_price", stock_value("purchase_price", "quantity")).select(
        *parts.columns if "total_price" in parts.columns else [*parts.columns, "total_price"],
        "lots",
    )


LEDGER_SCHEMA = "usage_seq long, part_id long, used int, stock long, restocked boolean"


def _replay(batches):
    """Stock after each usage, rows sorted by part, chunk and usage_seq; a chunk begins with its ``start`` stock."""
    now, stock = None, None
    for batch in batches:
        stocks, restocks = [], []
        for part, bucket, used, start in zip(*(batch[c].to_pylist() for c in ("part_id", "_bucket", "quantity", "start"))):
            if (part, bucket) != now:
                now, stock = (part, bucket), start
            low = False
            if stock is not None:
                stock -= used
                low = stock < RESTOCK_THRESHOLD
                stock += LOT_SIZE * low
            stocks.append(stock)
            restocks.append(low)
        columns = [batch["usage_seq"], batch["part_id"], batch["quantity"], pa.array(stocks, pa.int64()), pa.array(restocks, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["usage_seq", "part_id", "used", "stock", "restocked"])


def stock_ledger(parts: DataFrame, usage: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """The stock of each usage's part right after it, and whether a lot was added then.

    Follows the rule of :func:`consume_stock`, usage by usage. Every chunk of
    a part starts from the stock that the chunks before it lead to, so the
    chunks of a busy part are replayed side by side. A part without opening
    stock has none after its usages either. Usages of NULL or unknown parts
    are left out.
    """
    opening = parts.select("part_id", F.col("quantity").alias("q0"))
    used = usage.where(F.col("part_id").isNotNull()).select("part_id", "usage_seq", "quantity")
    u = cut_chunks(used, rows_per_chunk)
    last_range = u.agg(F.max("_bucket")).scalar()
    # What the last chunk leads to starts no other, so parts with a single chunk are not summarised.
    lots = chunk_end_states(opening, u.where(F.col("_bucket") < last_range)).select("part_id", "_bucket", "lots")
    before = Window.partitionBy("part_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    lots_before = F.coalesce(F.last("lots", ignorenulls=True).over(before), F.lit(0))
    starts = chunk_offsets(u, opening).join(lots, ["part_id", "_bucket"], "left").select(
        "part_id", "_bucket", (F.col("q0") - F.col("_off_s") + LOT_SIZE * lots_before).alias("start")
    )
    return (
        u.join(starts, ["part_id", "_bucket"])
        .repartition(*CHUNK_KEYS)
        .sortWithinPartitions("part_id", "_bucket", "usage_seq", "quantity")
        .mapInArrow(_replay, LEDGER_SCHEMA)
    )


def stock_reconciliation(
    parts: DataFrame, usage: DataFrame, changes: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Every counted stock beside the stock that was expected just before the count.

    Usages and changes apply in time order, at one instant usages first. Each
    of them, a mere price change too, adds a lot if the stock is below 10
    afterwards. A count sets the stock, whatever it was before. So it ends one
    stretch of a part's history and opens the next, and every stretch is
    consumed like a part of its own that starts with the counted stock.

    Rows of ``changes`` with the same change_id count once; usages and changes
    of NULL or unknown parts are ignored. Returns change_id, part_id, expected,
    counted and their difference, NULL while the stock is unknown.
    """
    known = parts.select("part_id", F.col("quantity").alias("opening"))
    no_count = [F.lit(None).cast(t).alias(c) for c, t in (("counted", "long"), ("change_id", "long"))]
    used = usage.select("part_id", F.col("loaded_at").alias("at"), F.lit(0).alias("kind"), F.col("usage_seq").alias("seq"), "quantity", *no_count)
    changed = changes.dropDuplicates(["change_id"]).select(
        "part_id",
        F.col("changed_at").alias("at"),
        F.lit(1).alias("kind"),
        F.col("change_id").alias("seq"),
        F.lit(0).alias("quantity"),
        F.col("quantity").cast("long").alias("counted"),
        "change_id",
    )
    events = used.unionByName(changed).join(known.select("part_id"), "part_id", "left_semi")
    placed = number_rows(events, ["at", "kind", "seq", "quantity"], "place", rows_per_chunk)
    # The count that opened the stretch an event belongs to; its place names the stretch.
    opened = F.when(F.col("counted").isNotNull(), F.struct("place", "counted"))
    placed = cut_lineage(carry_last(placed.withColumn("opened", opened), "part_id", ["place"], "opened", rows_per_chunk))
    is_count = F.col("counted").isNotNull()
    # A part's first stretch has no count; it gets a number below all places.
    firsts = number_rows(known, ["part_id"], "first", rows_per_chunk).select("part_id", "opening", (-F.col("first")).alias("first"))
    stretch = F.coalesce("opened.place", "first")
    lines = placed.where(is_count).join(firsts, "part_id").select(
        stretch.alias("part_id"),
        F.when(F.col("opened").isNull(), F.col("opening")).otherwise(restocked("opened.counted")).alias("quantity"),
        F.lit(None).cast("decimal(10,2)").alias("purchase_price"),
        F.col("part_id").alias("of_part"),
        "change_id",
        "counted",
    )
    flow = placed.where(~is_count).join(firsts, "part_id").select(stretch.alias("part_id"), F.col("place").alias("usage_seq"), "quantity")
    expected = F.col("quantity").cast("long")
    return consume_stock(lines, flow, rows_per_chunk).select(
        "change_id", F.col("of_part").alias("part_id"), expected.alias("expected"), "counted", (F.col("counted") - expected).alias("difference")
    )
