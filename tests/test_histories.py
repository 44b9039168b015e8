"""Ledgers and histories agree with plain loops over random rows made for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from workshop_samples import D, make_db
from wrenchworks.operators.histories import employee_history, part_cost_by_month
from wrenchworks.operators.hierarchy import totals_below
from wrenchworks.operators.keys import assign_keys
from wrenchworks.operators.ranges import carry_last, number_rows
from wrenchworks.operators.stock import consume_stock, stock_ledger, stock_reconciliation
from wrenchworks.schema import TEAM_CHANGES

START = dt.datetime(2024, 1, 1)


def after_use(stock, used):
    """Stock after a usage, and whether a lot was added."""
    if stock is None:
        return None, False
    stock -= used
    return (stock + 100, True) if stock < 10 else (stock, False)


def made_up_stock(spark, seed, n=250):
    rng = random.Random(seed)
    parts = [{"part_id": p, "quantity": rng.choice([None, -20, 5, 50, 400]), "purchase_price": rng.choice([None, D("2.50")])} for p in range(6)]
    usage = [
        {
            "part_id": rng.choice([0, 0, 0, 1, 2, 3, 4, 5, None, 99]),
            "usage_seq": s,
            "quantity": rng.choice([0, 1, 3, 30, 250, -2, -300]),
            "loaded_at": START + dt.timedelta(days=rng.randrange(90)),
        }
        for s in rng.sample(range(10 * n), n)
    ]
    changes = [
        {
            "change_id": c,
            "part_id": rng.choice([0, 0, 1, 2, 3, None, 99]),
            "quantity": rng.choice([None, 3, 12, 80, -5]),
            "purchase_price": rng.choice([None, D("3.00"), D("4.10")]),
            "changed_at": START + dt.timedelta(days=rng.randrange(90)),
        }
        for c in range(80)
    ]
    return make_db(spark, spare_parts=parts, part_usage=usage, part_stock_changes=changes + changes[:9]), parts, usage, changes


@pytest.mark.parametrize("chunk", [20, 100_000])
def test_ledger_lists_the_stock_after_every_usage(spark, chunk):
    db, parts, usage, _ = made_up_stock(spark, 1)
    want, closing = set(), {}
    for p in parts:
        stock = p["quantity"]
        for u in sorted((u for u in usage if u["part_id"] == p["part_id"]), key=lambda u: u["usage_seq"]):
            stock, low = after_use(stock, u["quantity"])
            want.add((u["usage_seq"], p["part_id"], u["quantity"], stock, low))
        closing[p["part_id"]] = stock
    got = stock_ledger(db.spare_parts, db.part_usage, chunk).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.part_id: r.quantity for r in consume_stock(db.spare_parts, db.part_usage, chunk).collect()} == closing


def test_ledger_of_two_large_usages(spark):
    db = make_db(
        spark, spare_parts=[{"part_id": 1, "quantity": 50}], part_usage=[{"part_id": 1, "usage_seq": i, "quantity": q} for i, q in ((1, 250), (2, 1))]
    )
    assert [tuple(r) for r in stock_ledger(db.spare_parts, db.part_usage).orderBy("usage_seq").collect()] == [(1, 1, 250, -100, True), (2, 1, 1, -1, True)]


@pytest.mark.parametrize("chunk", [25, 100_000])
def test_counts_are_compared_with_the_expected_stock(spark, chunk):
    db, parts, usage, changes = made_up_stock(spark, 2)
    want = set()
    for p in parts:
        stock = p["quantity"]
        events = [(u["loaded_at"], 0, u["usage_seq"], u) for u in usage if u["part_id"] == p["part_id"]]
        events += [(c["changed_at"], 1, c["change_id"], c) for c in changes if c["part_id"] == p["part_id"]]
        for _, is_change, number, e in sorted(events, key=lambda e: e[:3]):
            if is_change and e["quantity"] is not None:
                want.add((number, p["part_id"], stock, e["quantity"], None if stock is None else e["quantity"] - stock))
                stock = e["quantity"]
            stock, _ = after_use(stock, 0 if is_change else e["quantity"])
    got = stock_reconciliation(db.spare_parts, db.part_usage, db.part_stock_changes, chunk).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


@pytest.mark.parametrize("rows_per_range", [30, 100_000])
def test_parts_cost_what_was_valid_when_used(spark, rows_per_range):
    db, parts, usage, changes = made_up_stock(spark, 3)
    own = {p["part_id"]: p["purchase_price"] for p in parts}
    want = {}
    for u in (u for u in usage if u["part_id"] in own):
        earlier = [
            (c["changed_at"], c["change_id"], c["purchase_price"])
            for c in changes
            if c["part_id"] == u["part_id"] and c["purchase_price"] is not None and c["changed_at"] <= u["loaded_at"]
        ]
        price = max(earlier)[2] if earlier else own[u["part_id"]]
        key = u["part_id"], u["loaded_at"].date().replace(day=1)
        used, cost = want.get(key, (0, None))
        want[key] = used + u["quantity"], cost if price is None else (cost or Decimal(0)) + price * u["quantity"]
    got = part_cost_by_month(db.part_usage, db.spare_parts, db.part_stock_changes, rows_per_range).collect()
    assert {(r.part_id, r.month): (r.used, r.cost) for r in got} == want and len(got) == len(want)


def test_periods_start_where_pay_or_team_changes(spark):
    rng = random.Random(4)
    staff = [{"emp_id": e, "hourly_pay": D("10.00"), "team_id": 1} for e in range(12)]

    def feed(column, values):
        rows = [(c, rng.choice([0, 0, 1, 2, 3, 4, 5, 99]), rng.choice(values), START + dt.timedelta(hours=rng.randrange(20))) for c in range(60)]
        return rows, [dict(zip(("change_id", "emp_id", column, "changed_at"), r)) for r in rows + rows[:7]]

    pays, pay_rows = feed("hourly_pay", [None, D("10.00"), D("12.00")])
    teams, team_rows = feed("team_id", [None, 1, 2])
    db = make_db(spark, employees=staff, employee_pay_changes=pay_rows)
    moves = spark.createDataFrame([tuple(r.values()) for r in team_rows], "change_id long, emp_id long, team_id long, changed_at timestamp").select(
        TEAM_CHANGES.columns
    )
    want = set()
    for e in range(12):
        now, since, period = (D("10.00"), 1), None, 1
        for at in sorted({r[3] for r in pays + teams if r[1] == e}):
            pay, team = (max((r[0], r[2]) for r in rows if r[1] == e and r[3] == at)[1:] if any(r[1] == e and r[3] == at for r in rows) else () for rows in (pays, teams))
            new = (pay or now[:1])[0], (team or now[1:])[0]
            if new != now:
                want.add((e, period, since, at, *now))
                now, since, period = new, at, period + 1
        want.add((e, period, since, None, *now))
    got = employee_history(db.employees, db.employee_pay_changes, moves).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_rows_are_numbered_without_gaps_in_any_ranges(spark):
    rows = spark.range(500).select((F.col("id") * 7 % 500).alias("x"))
    assert sorted((r.x, r.n) for r in number_rows(rows, ["x"], "n", 40).collect()) == [(i, i + 1) for i in range(500)]
    keyed = carry_last(rows.selectExpr("1 as k", "x", "if(x % 90 = 3, x, null) as v"), "k", ["x"], "v", 40)
    assert {r.x: r.v for r in keyed.collect()} == {x: max((y for y in range(3, x, 90)), default=None) for x in range(500)}


def test_plans_do_not_grow_with_the_number_of_ranges(spark):
    batch = spark.range(3000).select(F.lit(None).cast("long").alias("key"), F.col("id").alias("seq"))

    def size(rows_per_range):
        return len(assign_keys(batch, "key", "seq", rows_per_range=rows_per_range)._jdf.queryExecution().optimizedPlan().toString())

    assert size(10) < 1.2 * size(1000)


def test_totals_below_equal_a_graph_search(spark):
    rng = random.Random(6)
    for n, cut in ((40, 0), (60, 12)):  # the second staff has several cycles
        staff = [{"emp_id": e, "mng_id": rng.choice([None, 777, e, *range(n)]) if e < cut else rng.randrange(max(1, e)), "hourly_pay": D(f"{e}.50")} for e in range(n)]
        staff[0]["mng_id"] = staff[0]["mng_id"] if cut else None
        boss = {r["emp_id"]: r["mng_id"] for r in staff}
        below = {e: set() for e in boss}
        for e in boss:
            up, seen = boss[e], set()
            while up in boss and up not in seen:
                seen.add(up)
                below[up].add(e)
                up = boss[up]
        want = {
            (e, sum(boss[r] == e and r != e for r in boss), len(b - {e}), sum(D(f"{r}.50") for r in b - {e})) for e, b in below.items() if b - {e}
        }
        table = make_db(spark, employees=staff).employees
        assert {tuple(r) for r in totals_below(table, F.col("hourly_pay")).collect()} == want
