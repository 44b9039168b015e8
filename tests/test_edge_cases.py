"""Small invented inputs that pin the semantic decisions of each rule, report and question.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workshop_samples import D, make_db
from wrenchworks.operators import keys, rules
from wrenchworks.operators.hierarchy import management_chain
from wrenchworks.operators.integrity import check_domains, check_foreign_keys, check_not_null, check_unique
from wrenchworks.operators.ranges import cut_ranges
from wrenchworks.operators.stock import consume_stock
from wrenchworks.plans import queries, reports
from wrenchworks.schema import VEHICLES

DAY = dt.date(2023, 5, 1)


def test_annual_salary_replaces_supplied_value(spark):
    db = make_db(spark, employees=[{"emp_id": 1, "hourly_pay": D("100.00"), "ann_salary": D("1.00")}])
    assert rules.derive_annual_salary(db.employees).first()["ann_salary"] == D("218400.00")


def test_pay_update_moves_salary_by_delta(spark):
    db = make_db(spark, employees=[{"emp_id": 1, "hourly_pay": D("100.00"), "ann_salary": D("220000.00")}])
    new = spark.createDataFrame([(1, D("110.00"))], "emp_id long, hourly_pay decimal(10,2)")
    row = rules.adjust_annual_salary(db.employees, new).first()
    assert row["ann_salary"] == D("241840.00")


def test_stock_value_on_insert_has_no_restock(spark):
    db = make_db(spark, spare_parts=[{"part_id": 1, "quantity": 5, "purchase_price": D("2.50")}])
    row = rules.derive_stock_value(db.spare_parts).first()
    assert (row["quantity"], row["total_price"]) == (5, D("12.50"))


def test_restock_then_revalue(spark):
    db = make_db(
        spark,
        spare_parts=[
            {"part_id": i, "quantity": q, "purchase_price": D("2.00")} for i, q in enumerate([10, 9, -150, None])
        ],
    )
    rows = sorted(rules.revalue_stock(db.spare_parts).collect(), key=lambda r: r["part_id"])
    assert [r["quantity"] for r in rows] == [10, 109, -50, None]
    assert [r["total_price"] for r in rows] == [D("20.00"), D("218.00"), D("-100.00"), None]


def test_odometer_stamp_and_refresh(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": 1, "kms_driven": D("100.0")}],
        service_records=[{"record_id": 1, "vehicle_id": 1}, {"record_id": 2, "vehicle_id": 1}, {"record_id": 3}],
    )
    stamped = rules.stamp_odometer(db.service_records, db.vehicles)
    moved = db.vehicles.withColumn("kms_driven", F.lit(D("250.0")).cast("decimal(7,1)"))
    updated = spark.createDataFrame([(1,)], "record_id long")
    out = dict(rules.refresh_odometer(stamped, updated, moved).select("record_id", "odometer_reading").collect())
    assert out == {1: D("250.0"), 2: D("100.0"), 3: None}


@pytest.mark.parametrize(
    "opening, used, closing",
    [(50, [45, 100], 105), (50, [250, 1], -1), (50, [1, 250], -101), (12, [5, -5], 112), (5, [0], 105)],
)
def test_ordered_stock_consumption(spark, opening, used, closing):
    db = make_db(
        spark,
        spare_parts=[{"part_id": 7, "quantity": opening, "purchase_price": D("1.00")}],
        part_usage=[{"part_id": 7, "usage_seq": i, "quantity": u} for i, u in enumerate(used)],
    )
    row = consume_stock(db.spare_parts, db.part_usage).first()
    assert row["quantity"] == closing
    assert row["total_price"] == D(closing)


def test_stock_ignores_unknown_and_null_parts_and_keeps_null_stock(spark):
    db = make_db(
        spark,
        spare_parts=[{"part_id": 1, "quantity": None}, {"part_id": 2, "quantity": 3}],
        part_usage=[
            {"part_id": 1, "usage_seq": 1, "quantity": 5},
            {"part_id": None, "usage_seq": 2, "quantity": 5},
            {"part_id": 99, "usage_seq": 3, "quantity": 5},
        ],
    )
    rows = {r["part_id"]: (r["quantity"], r["lots"]) for r in consume_stock(db.spare_parts, db.part_usage).collect()}
    assert rows == {1: (None, 0), 2: (3, 0)}


def test_invoice_total_rounds_once(spark):
    db = make_db(
        spark,
        service_records=[
            {"record_id": 1, "service_cost": D("0.25"), "material_cost": D("0.25")},
            {"record_id": 2, "service_cost": D("10.00"), "material_cost": None},
            {"record_id": 3, "service_cost": D("1.00"), "material_cost": D("2.00")},
        ],
        payments=[{"payment_id": i, "record_id": i} for i in (1, 2, 3, 4)] + [{"payment_id": 5}],
    )
    out = dict(rules.compute_invoice_total(db.payments, db.service_records).select("payment_id", "total_amount").collect())
    assert out == {1: D("0.59"), 2: None, 3: D("3.54"), 4: None, 5: None}


def test_cost_sums_differ_with_one_null_cost(spark):
    db = make_db(
        spark,
        service_records=[
            {"record_id": 1, "vehicle_id": 1, "customer_id": 1, "service_cost": D("10.00")},
            {"record_id": 2, "vehicle_id": 1, "customer_id": 1, "service_cost": D("1.00"), "material_cost": D("2.00")},
        ],
    )
    assert queries.total_service_amount(db).first()[0] == D("13.00")
    assert reports.vehicle_service_expense(db).first()["total_cost"] == D("3.00")


def test_last_service_follows_latest_visit_even_backwards(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": 1, "prev_service": DAY}, {"vehicle_id": 2, "prev_service": DAY}],
        service_records=[{"record_id": 1, "vehicle_id": 1, "delivery_date": None}, {"record_id": 2}],
    )
    out = dict(rules.refresh_last_service(db.vehicles, db.service_records).select("vehicle_id", "prev_service").collect())
    assert out == {1: None, 2: DAY}


def _team_db(spark, payment_vehicle: int):
    return make_db(
        spark,
        teams=[{"team_id": 1, "team_name": "Engine"}],
        service_records=[{"record_id": 1, "vehicle_id": 1, "service_cost": D("100.00"), "material_cost": D("0.00")}],
        payments=[{"payment_id": 1, "record_id": 1, "vehicle_id": payment_vehicle}],
        part_usage=[
            {"record_id": 1, "vehicle_id": 1, "team_id": 1, "part_id": 1, "quantity": 1, "usage_seq": 1},
            {"record_id": 1, "vehicle_id": 1, "team_id": 1, "part_id": 1, "quantity": 1, "usage_seq": 2},
        ],
    )


def test_team_reports_keep_the_fan_out(spark):
    db = _team_db(spark, payment_vehicle=1)
    assert reports.team_expense(db).first()["total_cost"] == D("200.00")
    assert reports.team_paid(db).first()["total_bill_amount"] == D("236.00")


def test_team_expense_needs_the_same_vehicle(spark):
    db = _team_db(spark, payment_vehicle=2)
    assert reports.team_expense(db).count() == 0
    assert reports.team_paid(db).first()["total_bill_amount"] == D("236.00")


def test_profit_margin_pairs_teams_by_name_ignoring_case(spark):
    db = make_db(
        spark,
        teams=[{"team_id": 1, "team_name": "Body"}, {"team_id": 2, "team_name": "BODY"}],
        service_records=[
            {"record_id": r, "vehicle_id": 1, "service_cost": D("10.00"), "material_cost": D("0.00")} for r in (1, 2)
        ],
        payments=[{"payment_id": r, "record_id": r, "vehicle_id": 1} for r in (1, 2)],
        part_usage=[{"record_id": r, "team_id": r, "part_id": 1, "quantity": 1, "usage_seq": r} for r in (1, 2)],
    )
    assert reports.profit_margin(db).count() == 4


def test_find_customers_ignores_case_and_accents(spark):
    db = make_db(
        spark,
        workshop_customers=[
            {"customer_id": i, "customer_name": n} for i, n in enumerate(["RAO", "Sarao", "Ráo", "Roa", None])
        ],
    )
    assert sorted(r["customer_name"] for r in queries.find_customers(db).collect()) == ["RAO", "Ráo", "Sarao"]
    assert queries.find_customers(db, "RÁO").count() == 3


def test_month_sales_spans_years_and_is_null_without_invoices(spark):
    db = make_db(
        spark,
        service_records=[{"record_id": 1, "service_cost": D("100.00"), "material_cost": D("0.00")}],
        payments=[
            {"payment_id": 1, "record_id": 1, "payment_date": dt.date(2021, 12, 3)},
            {"payment_id": 2, "record_id": 1, "payment_date": dt.date(2023, 12, 9)},
        ],
    )
    assert queries.month_sales(db).first()[0] == D("236.00")
    assert queries.month_sales(db, 11).collect()[0][0] is None


def test_serviced_before_is_strict(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": 1}, {"vehicle_id": 2}],
        service_records=[
            {"record_id": 1, "vehicle_id": 1, "delivery_date": dt.date(2022, 1, 1)},
            {"record_id": 2, "vehicle_id": 2, "delivery_date": dt.date(2021, 12, 31)},
        ],
    )
    assert [r[0] for r in queries.vehicles_serviced_before(db, "2022-01-01").collect()] == [2]


def test_headcount_zero_and_ownerless_group(spark):
    db = make_db(
        spark,
        teams=[{"team_id": 1, "team_name": "A"}, {"team_id": 2, "team_name": "B"}],
        employees=[{"emp_id": 1, "team_id": 1}, {"emp_id": 2, "team_id": None}],
        vehicles=[{"vehicle_id": 1}, {"vehicle_id": 2}, {"vehicle_id": 3, "customer_id": 5}],
    )
    assert dict(queries.team_headcount(db).select("team_id", "employee_count").collect()) == {1: 1, 2: 0}
    assert [tuple(r) for r in queries.multi_vehicle_customers(db).collect()] == [(None, 2)]


def test_never_serviced_is_empty_when_a_visit_lacks_a_vehicle(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": 1}, {"vehicle_id": 2}],
        service_records=[{"record_id": 1, "vehicle_id": 1}],
    )
    assert [r[0] for r in queries.never_serviced_vehicles(db).collect()] == [2]
    with_null = db.replace(
        service_records=db.service_records.unionByName(
            make_db(spark, service_records=[{"record_id": 2}]).service_records
        )
    )
    assert queries.never_serviced_vehicles(with_null).count() == 0


def test_management_chain_depth_and_cycles(spark):
    db = make_db(
        spark,
        employees=[
            {"emp_id": 1},
            {"emp_id": 2, "mng_id": 1},
            {"emp_id": 3, "mng_id": 2},
            {"emp_id": 4, "mng_id": 99},
            {"emp_id": 5, "mng_id": 6},
            {"emp_id": 6, "mng_id": 5},
            {"emp_id": 7, "mng_id": 6},
            {"emp_id": 8, "mng_id": 8},
        ],
    )
    out = {r[0]: (r[1], r[2]) for r in management_chain(db.employees).collect()}
    assert out == {
        1: (1, 0),
        2: (1, 1),
        3: (1, 2),
        4: (4, 0),
        5: (None, None),
        6: (None, None),
        7: (None, None),
        8: (None, None),
    }


def test_assign_keys_dense_in_seq_order(spark):
    batch = spark.createDataFrame(
        [(None, 30), (3, 10), (None, 20), (8, 5), (None, 40)], "customer_id long, seq long"
    )
    out = dict((r["seq"], r["customer_id"]) for r in keys.assign_keys(batch, "customer_id", "seq", 8, 1).collect())
    assert out == {10: 3, 5: 8, 20: 9, 30: 10, 40: 11}


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, None), (2, "HALF")], "vehicle_id long, fuel_level string")
    out = {r["vehicle_id"]: (r["model"], r["fuel_level"]) for r in keys.apply_defaults(batch, VEHICLES).collect()}
    assert out == {1: ("BASIC VARIANT", None), 2: ("BASIC VARIANT", "HALF")}
    explicit = spark.createDataFrame([(3, None)], "vehicle_id long, model string")
    assert keys.apply_defaults(explicit, VEHICLES).first()["model"] is None


def test_checks_report_one_violation_each(spark):
    db = make_db(
        spark,
        workshop_customers=[
            {"customer_id": 1, "customer_name": None, "contact_number": 1, "dob": DAY, "address": "a", "emailid": "x" * 26}
        ],
        payments=[{"payment_id": 1, "invoice_id": "INV-1", "payment_status": "LATE"}],
    )
    nulls = [tuple(r) for r in check_not_null(db).collect()]
    bad = sorted(tuple(r) for r in check_domains(db).collect())
    assert nulls == [("workshop_customers", 1, "customer_name")]
    assert bad == [("payments", 1, "payment_status"), ("workshop_customers", 1, "emailid")]


def test_unique_text_collides_ignoring_case_but_not_nulls(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": i, "vin": v} for i, v in enumerate([None, None, "ab1", "AB1"])],
    )
    rows = [tuple(r) for r in check_unique(db).collect()]
    assert rows == [("vehicles", "vin", "AB1", 2)]


def test_foreign_keys_skip_null_children(spark):
    db = make_db(
        spark,
        teams=[{"team_id": 1, "team_name": "A"}],
        employees=[{"emp_id": 1, "team_id": None}, {"emp_id": 2, "team_id": 999}, {"emp_id": 3, "team_id": 999}],
    )
    rows = [tuple(r) for r in check_foreign_keys(db).collect()]
    assert rows == [("employees", "team_id", 999, 2)]


def test_delete_and_renumber_carry_into_children(spark):
    db = make_db(
        spark,
        vehicles=[{"vehicle_id": 1, "reg_no": "A"}, {"vehicle_id": 2, "reg_no": "B"}],
        service_records=[{"record_id": 1, "vehicle_id": 1, "odometer_reading": D("5.0")}],
        payments=[{"payment_id": 1, "vehicle_id": 1, "record_id": 1}],
        part_usage=[{"record_id": 1, "vehicle_id": 1, "quantity": 1, "usage_seq": 1}],
    )
    children = {n: db[n] for n in ("service_records", "payments", "part_usage")}
    doomed = spark.createDataFrame([(1,)], "vehicle_id long")
    kept, nulled = keys.delete_set_null(db.vehicles, children, "vehicles", doomed)
    assert [r[0] for r in kept.select("vehicle_id").collect()] == [2]
    assert all(df.first()["vehicle_id"] is None for df in nulled.values())
    assert nulled["service_records"].first()["odometer_reading"] == D("5.0")
    mapping = spark.createDataFrame([(1, 100)], "old_key long, new_key long")
    parent, moved = keys.cascade_key_update(db.vehicles, children, "vehicles", mapping)
    assert sorted(r[0] for r in parent.select("vehicle_id").collect()) == [2, 100]
    assert all(df.first()["vehicle_id"] == 100 for df in moved.values())
    clash = spark.createDataFrame([(1, 2)], "old_key long, new_key long")
    with pytest.raises(keys.KeyCollision):
        keys.cascade_key_update(db.vehicles, children, "vehicles", clash)


def test_time_with_a_line_break_is_malformed(spark):
    db = make_db(spark, service_records=[{"record_id": 1, "time": "10:15:00\n"}, {"record_id": 2, "time": "10:15:00"}])
    assert [r.row_key for r in check_domains(db, ("service_records",)).collect()] == [1]


def test_white_space_around_a_label_does_not_count(spark):
    day = dt.date(2024, 1, 1)
    rows = [{"record_id": i, "service_type": t, "date": day, "delivery_date": day} for i, t in enumerate(["Paid\t", " paid", "PAID\n"])]
    assert [r.visits for r in queries.service_turnaround(make_db(spark, service_records=rows)).collect()] == [3]


def test_very_large_amounts_can_be_summed(spark):
    staff = [{"emp_id": 1, "hourly_pay": D("50000.00")}]
    assert queries.total_salary_expenditure(make_db(spark, employees=staff)).first()[0] == D("109200000.00")
    visits = [{"record_id": 1, "service_cost": D("90000000.00"), "material_cost": D("0.00")}]
    paid = [{"payment_id": 1, "record_id": 1, "payment_date": dt.date(2024, 12, 1)}]
    assert queries.month_sales(make_db(spark, service_records=visits, payments=paid)).first()[0] == D("106200000.00")


def test_a_far_off_position_leaves_chunks_even(spark):
    usage = spark.createDataFrame([(i,) for i in range(1000)] + [(10**15,)], "usage_seq long")
    sizes = [r["count"] for r in cut_ranges(usage, ["usage_seq"], 100).groupBy("_range").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 110


def test_deleted_manager_leaves_no_reference(spark):
    db = make_db(spark, employees=[{"emp_id": 1}, {"emp_id": 2, "mng_id": 1}, {"emp_id": 3, "mng_id": 2}])
    kept, _ = keys.delete_set_null(db.employees, {}, "employees", spark.createDataFrame([(1,)], "emp_id long"))
    assert {r.emp_id: r.mng_id for r in kept.collect()} == {2: None, 3: 2}
    mapping = spark.createDataFrame([(1, 11)], "old_key long, new_key long")
    moved, _ = keys.cascade_key_update(db.employees, {}, "employees", mapping)
    assert {r.emp_id: r.mng_id for r in moved.collect()} == {11: None, 2: 11, 3: 2}


def test_an_older_late_visit_does_not_move_the_last_service_back(spark):
    old = [{"record_id": 1, "vehicle_id": 1, "delivery_date": dt.date(2023, 5, 1)}]
    late = [{"record_id": 2, "vehicle_id": 1, "delivery_date": dt.date(2021, 5, 1)}]
    vehicles = make_db(spark, vehicles=[{"vehicle_id": 1}]).vehicles
    stored, new = (make_db(spark, service_records=rows).service_records for rows in (old, late))
    assert rules.refresh_last_service(vehicles, new, stored).first().prev_service == dt.date(2023, 5, 1)
