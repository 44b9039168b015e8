"""Writing to stored tables: what is kept, refused and updated, and what SQL users see afterwards.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from workshop_samples import D, make_db
from wrenchworks import jobs
from wrenchworks.operators.updates import Update
from wrenchworks.schema import CORE_TABLES

OLD, NEW = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def folder(spark, scratch):
    """Writes small tables as a folder of raw tables; those not given are empty."""

    def write(**tables):
        base = tempfile.mkdtemp(dir=scratch)
        db = make_db(spark, **({name: [] for name in CORE_TABLES} | tables))
        for name, table in db.items():
            table.write.parquet(f"{base}/{name}.parquet")
        return base

    return write


def vehicle(i, year, **more):
    return {"vehicle_id": i, "vehicle_name": f"bike {i}", "pur_year": year, **more}


def test_stored_vehicles_win_over_new_ones(spark, folder, scratch):
    rows = [
        vehicle(1, 2015, reg_no="AB-1", vin="Frame 1", vehicle_name=None),  # stored, though it breaks a rule
        vehicle(2, None, vin="FRAME 2"),
        vehicle(3, 2020, vin="fràme 1"),
        vehicle(4, 2020, reg_no="ab-1"),
        vehicle(5, 2020, reg_no="CD-5"),
        vehicle(6, 2021, reg_no="cd-5"),
        vehicle(7, 2021, reg_no="EF-7", vin=None, customer_id=9),
        vehicle(8, 2021, customer_id=77),
        vehicle(2, 2022),
    ]
    base, out = folder(vehicles=rows, workshop_customers=[{"customer_id": 9}]), tempfile.mkdtemp(dir=scratch)
    judged = jobs.append_vehicles(spark, base, out_dir=out).collect()
    assert sorted(tuple(r) for r in judged) == [(2, False), (3, False), (4, False), (5, False), (6, False), (7, True), (8, False)]
    assert sorted(r.vehicle_id for r in spark.read.parquet(f"{out}/vehicles").collect()) == [1, 2, 7]
    refused = spark.read.parquet(f"{out}/_quarantine/vehicles").collect()
    assert {(r.row_key, r.rule) for r in refused} == {
        (2, "unique:vehicle_id"), (3, "unique:vin"), (4, "unique:reg_no"), (5, "unique:reg_no"), (6, "unique:reg_no"), (8, "foreign_key:customer_id")
    }
    assert json.loads(next(r.row for r in refused if r.row_key == 8))["vehicle_name"] == "bike 8"


def test_a_late_visit_moves_no_date_back_and_reports_follow(spark, folder):
    visits = [
        {"record_id": 1, "vehicle_id": 1, "customer_id": 1, "delivery_date": dt.date(2023, 5, 1), "odometer_reading": D("7.0"), "loaded_at": OLD},
        {"record_id": 2, "vehicle_id": 1, "customer_id": 1, "delivery_date": dt.date(2021, 1, 1), "time": "9:05:00", "loaded_at": NEW},
        {"record_id": 3, "vehicle_id": 2, "customer_id": 1, "delivery_date": None, "loaded_at": NEW},
        {"record_id": 4, "vehicle_id": 3, "customer_id": 1, "time": "25:00:00", "loaded_at": NEW},
        {"record_id": 1, "vehicle_id": 3, "customer_id": 1, "loaded_at": NEW},
    ]
    day = dt.date(2020, 2, 2)
    vehicles = [vehicle(i, 2015, kms_driven=D("50.0"), prev_service=day) for i in (1, 2, 3)]
    base = folder(service_records=visits, vehicles=vehicles, workshop_customers=[{"customer_id": 1, "customer_name": "Rao"}])
    jobs.publish_reports(spark, base).collect()
    other = spark.newSession()
    assert other.table("workshop.maintenance_record").count() == 5
    rows = jobs.append_service_records(spark, base).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, dt.date(2023, 5, 1)), (2, 1, None), (3, 0, day)]
    stored = {r.record_id: (r.odometer_reading, r.time) for r in other.table("workshop.service_records").collect()}
    assert stored == {1: (D("7.0"), None), 2: (D("50.0"), "09:05:00"), 3: (D("50.0"), None)}
    assert {r.record_id for r in other.table("workshop.maintenance_record").collect()} == {1, 2, 3}
    # A later job on the same tables builds on what was written; one on other tables does not.
    jobs.ingest_customers(spark, base).collect()
    assert other.table("workshop.maintenance_record").count() == 0  # the customer breaks a rule
    jobs.ingest_vehicles(spark, folder(vehicles=vehicles)).collect()
    assert other.table("workshop.maintenance_record").count() == 0


def test_closing_visits_twice_changes_nothing(spark, folder, scratch):
    visits = [
        {"record_id": 1, "vehicle_id": 1, "odometer_reading": D("3.0")},
        {"record_id": 2, "vehicle_id": 9, "odometer_reading": D("3.0")},
        {"record_id": 3, "vehicle_id": 1, "odometer_reading": D("3.0"), "delivery_date": dt.date(2024, 1, 1)},
        {"record_id": None},
    ]
    owed = [(1, 1, "pending"), (2, 1, "PENDING"), (3, 1, "LATE"), (4, 3, "PENDING"), (5, None, "PENDING"), (6, 2, None)]
    payments = [{"payment_id": p, "record_id": r, "payment_status": s, "total_amount": D("5.00")} for p, r, s in owed]
    given = {"vehicles": [vehicle(1, 2015, kms_driven=D("80.5"), prev_service=None)], "service_records": visits, "payments": payments}
    out, day = tempfile.mkdtemp(dir=scratch), dt.date(2025, 1, 1)
    closed = jobs.close_open_visits(spark, folder(**given), out_dir=out).collect()
    assert {tuple(r) for r in closed} == {(1, day, D("80.5"), 2), (2, day, None, 0), (None, day, None, 0)}
    written = {n: [r.asDict() for r in spark.read.parquet(f"{out}/{n}").collect()] for n in ("service_records", "payments")}
    assert {r["payment_id"]: r["payment_status"] for r in written["payments"]} == {1: "PAID", 2: "PAID", 3: "LATE", 4: "PENDING", 5: "PENDING", 6: None}
    assert {r["odometer_reading"] for r in written["service_records"] if r["record_id"] == 3} == {D("3.0")}
    assert jobs.close_open_visits(spark, folder(**given | written)).collect() == []


def test_updates_follow_the_rules_and_are_logged(spark, folder, scratch):
    parts = [
        {"part_id": 1, "quantity": 4, "purchase_price": D("2.00")},
        {"part_id": 2, "quantity": 20, "purchase_price": None},
        {"part_id": 3, "quantity": None, "purchase_price": D("1.05"), "total_price": D("9.99")},
    ]
    base = folder(spare_parts=parts, employees=[{"emp_id": 7, "hourly_pay": D("1.00"), "team_id": 2}])
    updates = (
        Update("spare_parts", "quantity >= 4", {"quantity": "quantity - 15"}),
        Update("employees", F.col("team_id") == 2, {"hourly_pay": "hourly_pay * 2", "team_id": F.lit(None)}),
        Update("spare_parts", "part_id in (1, 3)", {"purchase_price": "round(purchase_price * 1.1, 2)"}),
        Update("employees", "team_id = 2", {"hourly_pay": "99"}),
    )
    out = tempfile.mkdtemp(dir=scratch)
    log = {tuple(r) for r in jobs.update_tables(spark, base, updates, out).collect()}
    assert log == {
        (1, "spare_parts", 1, "quantity", "4", "89"),
        (1, "spare_parts", 1, "total_price", "8.00", "178.00"),
        (1, "spare_parts", 2, "quantity", "20", "105"),
        (2, "employees", 7, "hourly_pay", "1.00", "2.00"),
        (2, "employees", 7, "ann_salary", "2184.00", "4368.00"),
        (2, "employees", 7, "team_id", "2", None),
        (3, "spare_parts", 1, "purchase_price", "2.00", "2.20"),
        (3, "spare_parts", 1, "total_price", "178.00", "195.80"),
        (3, "spare_parts", 3, "purchase_price", "1.05", "1.16"),
    }
    assert {r.part_id: r.total_price for r in spark.read.parquet(f"{out}/spare_parts").collect()} == {1: D("195.80"), 2: None, 3: None}


def test_arrivals_follow_the_visit_they_name(spark, folder, scratch):
    day = dt.date(2024, 5, 1)
    base = folder(
        workshop_customers=[{"customer_id": 1}],
        teams=[{"team_id": 1}],
        vehicles=[vehicle(1, 2015, kms_driven=D("9.0")), vehicle(2, 2015, prev_service=dt.date(2020, 1, 1))],
        spare_parts=[{"part_id": 1, "quantity": 12, "purchase_price": D("2.00")}, {"part_id": 2, "quantity": 5, "purchase_price": D("1.00")}],
        service_records=[
            {"record_id": 1, "vehicle_id": 1, "service_cost": D("10.00"), "material_cost": D("0.00"), "delivery_date": dt.date(2023, 1, 1), "loaded_at": OLD},
            {"record_id": 2, "vehicle_id": 1, "service_cost": D("100.00"), "material_cost": D("50.00"), "delivery_date": day, "loaded_at": NEW},
            {"record_id": 3, "vehicle_id": 2, "time": "30:00:00", "loaded_at": NEW},
        ],
        payments=[
            {"payment_id": 1, "record_id": 1, "invoice_id": "A", "payment_status": "LATE", "loaded_at": OLD},
            {"payment_id": 2, "record_id": 2, "invoice_id": "B", "payment_status": "pending", "loaded_at": NEW},
            {"payment_id": 3, "record_id": 3, "invoice_id": "C", "loaded_at": NEW},  # its visit is refused
            {"payment_id": 1, "record_id": 1, "invoice_id": "D", "loaded_at": NEW},  # stored already
        ],
        part_usage=[
            {"usage_seq": 1, "record_id": 1, "part_id": 1, "quantity": 4, "loaded_at": OLD},
            {"usage_seq": 2, "record_id": 2, "part_id": 1, "quantity": 3, "loaded_at": NEW},
            {"usage_seq": 3, "record_id": 3, "part_id": 2, "quantity": 3, "loaded_at": NEW},
            {"usage_seq": 1, "record_id": 1, "part_id": 1, "quantity": 4, "loaded_at": NEW},
        ],
    )
    out = tempfile.mkdtemp(dir=scratch)
    assert {tuple(r) for r in jobs.load_new_arrivals(spark, base, out_dir=out).collect()} == {
        ("service_records", 1, 1, 1, 0), ("payments", 1, 1, 2, 0), ("part_usage", 1, 1, 2, 0), ("vehicles", 2, 0, 0, 1), ("spare_parts", 2, 0, 0, 1)
    }
    written = {n: spark.read.parquet(f"{out}/{n}").collect() for n in ("payments", "part_usage", "vehicles", "spare_parts")}
    assert {(r.payment_id, r.payment_status, r.total_amount) for r in written["payments"]} == {(1, "LATE", None), (2, "PENDING", D("177.00"))}
    assert {r.usage_seq for r in written["part_usage"]} == {1, 2}
    assert {r.vehicle_id: r.prev_service for r in written["vehicles"]} == {1: day, 2: dt.date(2020, 1, 1)}
    assert {(r.part_id, r.quantity, r.total_price) for r in written["spare_parts"]} == {(1, 109, D("218.00")), (2, 5, D("5.00"))}
    refused = {(r.table_name, r.row_key, r.rule) for n in ("payments", "part_usage") for r in spark.read.parquet(f"{out}/_quarantine/{n}").collect()}
    assert refused == {
        ("payments", 3, "foreign_key:record_id"), ("payments", 1, "unique:payment_id"),
        ("part_usage", 3, "foreign_key:record_id"), ("part_usage", 1, "unique:usage_seq"),
    }


def test_vehicles_registered_twice_become_one(spark, folder, scratch):
    rows = [
        vehicle(4, 2015, reg_no="AB-1", vin="x"),
        vehicle(2, 2016, reg_no="áb-1", vin="Y"),
        vehicle(9, 2017, reg_no="CD-2", vin="y"),
        vehicle(5, 2017, reg_no=" AB-1", vin="  "),
        vehicle(6, 2017, reg_no=None, vin="  "),
    ]
    given = {
        "vehicles": rows,
        "service_records": [{"record_id": 1, "vehicle_id": 9}, {"record_id": 2, "vehicle_id": 2}, {"record_id": 3}],
        "payments": [{"payment_id": 1, "vehicle_id": 9}, {"payment_id": 2, "vehicle_id": 9}, {"payment_id": 3, "vehicle_id": 77}],
        "part_usage": [{"usage_seq": 1, "vehicle_id": 4}, {"usage_seq": 2, "vehicle_id": 6}],
    }
    out = tempfile.mkdtemp(dir=scratch)
    assert {tuple(r) for r in jobs.merge_duplicate_vehicles(spark, folder(**given), out_dir=out).collect()} == {(4, 2, 0, 0, 1), (9, 2, 1, 2, 0)}
    written = {n: [r.asDict() for r in spark.read.parquet(f"{out}/{n}").collect()] for n in given}
    assert {r["vehicle_id"]: r["reg_no"] for r in written["vehicles"]} == {2: "áb-1", 5: " AB-1", 6: None}
    named = [sorted(((r[k], r["vehicle_id"]) for r in written[n]), key=str) for n, k in (("service_records", "record_id"), ("payments", "payment_id"), ("part_usage", "usage_seq"))]
    assert named == [[(1, 2), (2, 2), (3, None)], [(1, 2), (2, 2), (3, 77)], [(1, 2), (2, 6)]]
    assert jobs.merge_duplicate_vehicles(spark, folder(**written)).collect() == []
