"""Small worked examples of what parts, visits and wages cost. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from workshop_samples import D, make_db
from wrenchworks.operators.links import least_linked
from wrenchworks.plans import parts, trends


def at(year, month, day):
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("shape", ["random", "chain", "star"])
def test_linked_ids_find_the_least_one(spark, shape):
    rng = random.Random(5)
    ids = rng.sample(range(1000), 200)
    links = {
        "random": [(rng.choice(ids), rng.choice(ids)) for _ in range(110)] + [(None, 3), (7, 7)],
        "chain": list(zip(ids, ids[1:])),
        "star": [(999, i) for i in ids],
    }[shape]
    group = {i: {i} for pair in links for i in pair if i is not None}
    for a, b in links:
        if a is not None and b is not None and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    want = {(i, min(g)) for i, g in group.items() if len(g) > 1}
    assert rows(least_linked(spark.createDataFrame(links, "a long, b long"), "a", "b")) == want


def test_parts_last_until_they_are_ordered_again(spark):
    db = make_db(
        spark,
        spare_parts=[{"part_id": p, "quantity": q} for p, q in ((1, 100), (2, 4), (3, None), (4, 50), (5, 50))],
        service_records=[{"record_id": 1, "date": dt.date(2024, 10, 3)}, {"record_id": 2, "date": dt.date(2025, 1, 1)}, {"record_id": 3}],
        part_usage=[
            {"usage_seq": i, "record_id": r, "part_id": p, "quantity": q}
            for i, (r, p, q) in enumerate([(1, 1, 45), (2, 1, 10), (3, 1, 5), (None, 1, 1), (1, 3, 9), (1, 4, -9)])
        ],
    )
    # Part 1 has 39 left and half a piece is used a day.
    want = {(1, 39, 0.5, 58.0), (2, 4, 0.0, 0.0), (3, None, 0.1, None), (4, 59, -0.1, None), (5, 50, 0.0, None)}
    assert rows(parts.part_reorder_forecast(db, dt.date(2025, 1, 1))) == want


def test_parts_in_use_count_as_long_as_they_were_seen(spark):
    days = [(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 2, 10)), (3, dt.date(2024, 12, 1)), (4, dt.date(2025, 1, 1)), (5, None)]
    uses = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (2, 2, 1), (3, 3, 1), (3, 1, -1), (4, 1, 1), (5, 1, 1), (3, None, 1)]
    db = make_db(
        spark,
        service_records=[{"record_id": r, "date": d} for r, d in days],
        part_usage=[{"usage_seq": i, "record_id": r, "vehicle_id": v, "part_id": 7, "quantity": q} for i, (r, v, q) in enumerate(uses)],
    )
    # Replaced after 40 days: one of three seen that long. The fitting of December was last seen after 31 days.
    found = parts.part_service_life(db, dt.date(2025, 1, 1)).collect()
    assert [(r.part_id, r.fitted, r.replaced) for r in found] == [(7, 4, 1)]
    assert [found[0].lasting_90, found[0].lasting_365] == pytest.approx([2 / 3, 2 / 3])


def test_profit_takes_prices_and_pay_of_the_month(spark):
    db = make_db(
        spark,
        service_records=[
            {"record_id": 1, "service_cost": D("100.00"), "material_cost": D("0.10")},
            {"record_id": 2, "service_cost": D("5.00")},
        ],
        payments=[
            {"payment_id": i, "record_id": r, "payment_date": d}
            for i, (r, d) in enumerate([(1, dt.date(2024, 1, 5)), (1, dt.date(2024, 1, 9)), (2, dt.date(2024, 3, 1)), (1, None)])
        ],
        spare_parts=[{"part_id": 1, "purchase_price": D("2.00")}],
        part_usage=[{"usage_seq": 1, "part_id": 1, "quantity": 3, "loaded_at": at(2024, 1, 2)}, {"usage_seq": 2, "part_id": 1, "quantity": 3, "loaded_at": at(2024, 3, 2)}],
        part_stock_changes=[{"change_id": 1, "part_id": 1, "purchase_price": D("4.00"), "changed_at": at(2024, 2, 1)}],
        employees=[{"emp_id": 1, "hourly_pay": D("1.00")}, {"emp_id": 2, "hourly_pay": None}],
        employee_pay_changes=[
            {"change_id": c, "emp_id": e, "hourly_pay": p, "changed_at": t}
            for c, e, p, t in [
                (1, 2, D("3.00"), at(2024, 2, 1)), (2, 1, D("9.00"), at(2024, 3, 1)), (3, 1, None, at(2024, 3, 1)), (3, 1, None, at(2024, 3, 1)), (4, 5, D("7.00"), at(2024, 1, 1))
            ]
        ],
    )
    assert rows(parts.monthly_profit(db)) == {
        (dt.date(2024, 1, 1), D("200.20"), D("36.04"), D("6.00"), D("182.00"), D("12.20")),
        (dt.date(2024, 3, 1), D("0.00"), D("0.00"), D("12.00"), D("546.00"), D("-558.00")),
    }


def test_quartiles_are_exact_over_many_ranges(spark):
    rng = random.Random(3)
    models = {i: rng.choice([" Street", "STREET", "sport ", "tour"]) for i in range(1, 300)}
    costs = {i: D(f"{rng.choice([1, 2, 3, 5, 80]) * rng.randint(1, 9)}.00") for i in models}
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": i, "model": m, "kms_driven": D("500.0")} for i, m in models.items()]
        + [{"vehicle_id": 500, "model": "tour", "kms_driven": D("0.0")}, {"vehicle_id": 501, "kms_driven": D("1.0")}, {"vehicle_id": 502, "model": "tour", "kms_driven": D("1.0")}],
        service_records=[{"record_id": i, "vehicle_id": i, "service_cost": c, "material_cost": D("0.00")} for i, c in costs.items()]
        + [{"record_id": 1000 + i, "vehicle_id": i, "service_cost": D("900.00"), "material_cost": None if i == 502 else D("1.00")} for i in (500, 501, 502)],
    )
    want = set()
    for model in ("STREET", "SPORT", "TOUR"):
        rates = {i: float(costs[i]) * 2 for i, m in models.items() if m.strip().upper() == model}
        q1, median, q3 = np.quantile(list(rates.values()), [0.25, 0.5, 0.75])
        want |= {(i, model, r, median, q3 + 3 * (q3 - q1)) for i, r in rates.items() if r > q3 + 3 * (q3 - q1)}
    assert want and rows(trends.vehicle_cost_outliers(db, rows_per_range=40)) == want


def test_a_visit_is_one_fact(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": 1, "model": "Tour"}],
        service_records=[
            {"record_id": 1, "vehicle_id": 1, "service_cost": D("1.00"), "material_cost": D("1.00")},
            {"record_id": 2, "vehicle_id": 8, "service_cost": D("1.00")},
        ],
        part_usage=[
            {"usage_seq": i, "record_id": r, "team_id": t, "part_id": p, "quantity": 2}
            for i, (r, t, p) in enumerate([(1, 5, 9), (1, 5, 9), (1, 3, 4), (1, None, 4), (1, 6, None), (None, 1, 1)])
        ],
        payments=[{"payment_id": i, "record_id": r, "payment_status": s} for i, (r, s) in enumerate([(1, "Pending"), (1, None), (2, "PENDING"), (None, "PAID")])],
    )
    found = [r[4:] for r in trends.visit_facts(db).orderBy("record_id").collect()]
    assert found == [
        ("Tour", D("2.00"), [3, 5, 6], [(4, 4), (9, 4)], 2, D("4.72"), D("2.36")),
        (None, None, [], [], 1, None, None),
    ]
