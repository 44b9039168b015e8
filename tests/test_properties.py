"""Set-based operators agree with plain sequential loops on random small inputs.

The loops restate the rules one row at a time, in order, the way the source
system applies them. All rows are generated for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workshop_samples import make_db
from wrenchworks.operators.changes import apply_pay_changes, apply_stock_changes
from wrenchworks.operators.stock import chunk_transfer, consume_stock, cut_chunks


def stock_loop(opening, usages):
    q, lots = opening, 0
    if q is None:
        return None, 0
    for u in usages:
        q -= u
        if q < 10:
            q += 100
            lots += 1
    return q, lots


def _random_usage(rng, parts, n, with_returns):
    rows, seqs = [], rng.sample(range(1, 50 * n + 1), n)
    for seq in seqs:
        part = rng.choice(parts + [None, 999])
        u = rng.choice([0, 1, 2, 3, 4, 5, 40, 99, 100, 101, 250])
        if with_returns and rng.random() < 0.15:
            u = -rng.choice([1, 5, 120])
        rows.append({"part_id": part, "usage_seq": seq, "quantity": u})
    return rows


@pytest.mark.parametrize("seed, with_returns, chunk", [(1, False, 3), (2, True, 3), (3, False, 1000), (4, True, 7)])
def test_consume_stock_matches_sequential_loop(spark, seed, with_returns, chunk):
    rng = random.Random(seed)
    parts = list(range(1, 9))
    opening = {p: rng.choice([None, -150, 0, 5, 9, 10, 11, 50, 300]) for p in parts}
    usage = _random_usage(rng, parts, 160, with_returns)
    db = make_db(
        spark,
        spare_parts=[{"part_id": p, "quantity": q, "purchase_price": Decimal("1.50")} for p, q in opening.items()],
        part_usage=usage,
    )
    got = {r["part_id"]: (r["quantity"], r["lots"]) for r in consume_stock(db.spare_parts, db.part_usage, chunk).collect()}
    want = {}
    for p, q0 in opening.items():
        ordered = [r["quantity"] for r in sorted(usage, key=lambda r: r["usage_seq"]) if r["part_id"] == p]
        want[p] = stock_loop(q0, ordered)
    assert got == want


def test_chunk_transfer_matches_lot_loop_for_every_received_count():
    def lots_after(need, lots):
        for c in need:
            if lots < c:
                lots += 1
        return lots

    rng = random.Random(11)
    for _ in range(2000):
        need = [rng.randint(-5, 25) for _ in range(rng.randint(0, 40))]
        received_max = rng.randint(0, 30)
        starts, lens, flats, values = chunk_transfer(need, received_max)
        assert starts[0] == 0 and sum(lens) == received_max + 1
        for lots in range(received_max + 1):
            i = max(j for j, st in enumerate(starts) if st <= lots)
            got = values[i] if flats[i] else values[i] + lots - starts[i]
            assert got == lots_after(need, lots)


def test_consume_stock_ignores_partitioning(spark):
    rng = random.Random(9)
    parts = list(range(1, 6))
    usage = _random_usage(rng, parts, 120, True)
    db = make_db(
        spark,
        spare_parts=[{"part_id": p, "quantity": 20, "purchase_price": Decimal("1.00")} for p in parts],
        part_usage=usage,
    )
    base = sorted(tuple(r) for r in consume_stock(db.spare_parts, db.part_usage).collect())
    shuffled = sorted(tuple(r) for r in consume_stock(db.spare_parts.repartition(5), db.part_usage.repartition(7), 4).collect())
    assert base == shuffled


def test_one_batch_equals_two_batches(spark):
    rng = random.Random(5)
    parts = [1, 2, 3]
    usage = sorted(_random_usage(rng, parts, 60, False), key=lambda r: r["usage_seq"])
    opening = [{"part_id": p, "quantity": 30, "purchase_price": Decimal("1.00")} for p in parts]
    whole = make_db(spark, spare_parts=opening, part_usage=usage)
    once = {r["part_id"]: r["quantity"] for r in consume_stock(whole.spare_parts, whole.part_usage).collect()}
    first = make_db(spark, spare_parts=opening, part_usage=usage[:30])
    middle = consume_stock(first.spare_parts, first.part_usage).drop("lots")
    second = make_db(spark, part_usage=usage[30:])
    twice = {r["part_id"]: r["quantity"] for r in consume_stock(middle, second.part_usage).collect()}
    assert once == twice


def _ts(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)


def test_pay_changes_match_sequential_loop(spark):
    rng = random.Random(11)
    employees = [{"emp_id": e, "hourly_pay": rng.choice([None, Decimal("100.00"), Decimal("250.50")])} for e in range(1, 7)]
    changes = []
    for cid in range(1, 40):
        row = {
            "change_id": cid,
            "emp_id": rng.choice([1, 2, 3, 4, 5, 6, 77]),
            "hourly_pay": rng.choice([None, Decimal("101.25"), Decimal("300.00"), Decimal("99.99")]),
            "changed_at": _ts(rng.randint(0, 10)),
        }
        changes.append(row)
        if rng.random() < 0.2:
            changes.append(dict(row))
    db = make_db(spark, employees=employees, employee_pay_changes=changes)
    got = {r["emp_id"]: (r["hourly_pay"], r["ann_salary"]) for r in apply_pay_changes(db.employees, db.employee_pay_changes).collect()}
    want = {}
    for e in employees:
        pay = e["hourly_pay"]
        salary = None if pay is None else pay * 2184
        seen = set()
        for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
            if c["emp_id"] != e["emp_id"] or c["change_id"] in seen:
                continue
            seen.add(c["change_id"])
            new = c["hourly_pay"]
            salary = None if salary is None or new is None or pay is None else salary + (new - pay) * 2184
            pay = new
        want[e["emp_id"]] = (pay, salary)
    assert got == want


def test_stock_changes_match_sequential_loop(spark):
    rng = random.Random(13)
    parts = [{"part_id": p, "quantity": rng.choice([None, -200, 5, 50]), "purchase_price": Decimal("2.00")} for p in range(1, 7)]
    changes = []
    for cid in range(1, 50):
        row = {
            "change_id": cid,
            "part_id": rng.choice([1, 2, 3, 4, 5, 6, 88]),
            "quantity": rng.choice([None, None, -300, -50, 3, 9, 10, 70]),
            "purchase_price": rng.choice([None, Decimal("1.10"), Decimal("4.00")]),
            "changed_at": _ts(rng.randint(0, 12)),
        }
        changes.append(row)
        if rng.random() < 0.2:
            changes.append(dict(row))
    db = make_db(spark, spare_parts=parts, part_stock_changes=changes)
    got = {r["part_id"]: (r["quantity"], r["purchase_price"], r["total_price"]) for r in apply_stock_changes(db.spare_parts, db.part_stock_changes).collect()}
    want = {}
    for p in parts:
        q, price = p["quantity"], p["purchase_price"]
        seen = set()
        for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
            if c["part_id"] != p["part_id"] or c["change_id"] in seen:
                continue
            seen.add(c["change_id"])
            if c["quantity"] is not None:
                q = c["quantity"]
            if c["purchase_price"] is not None:
                price = c["purchase_price"]
            if q is not None and q < 10:
                q += 100
        want[p["part_id"]] = (q, price, None if q is None or price is None else price * q)
    assert got == want


def test_stock_of_parts_used_over_a_long_time(spark):
    """Only the busy part is cut into chunks, and every chunk is consumed as a whole and in order."""
    draw = random.Random(11)
    part_of = [draw.choice([1, 1, 1, 1, 2, 3, 4]) for _ in range(20_000)]
    used = [(part, seq, draw.choice([-5, 1, 2, 90, 150])) for seq, part in enumerate(part_of)]
    want = {p: stock_loop(500, [q for part, _, q in used if part == p]) for p in (1, 2, 3, 4)}
    usage = spark.createDataFrame(used, "part_id long, usage_seq long, quantity int").repartition(8)
    parts = spark.createDataFrame([(p, 500, None) for p in want], "part_id long, quantity int, purchase_price decimal(10,2)")
    chunks = {r.part_id: r.n for r in cut_chunks(usage, 4_000).groupBy("part_id").agg(F.countDistinct("_bucket").alias("n")).collect()}
    assert chunks == {1: 5, 2: 1, 3: 1, 4: 1}
    assert {r.part_id: (r.quantity, r.lots) for r in consume_stock(parts, usage, 4_000).collect()} == want
