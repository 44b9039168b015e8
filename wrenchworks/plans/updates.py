"""Writing to stored tables: batches that are appended to them and updates of their rows.

Stored rows lie beside new ones in the tables under ``base_dir``; each job says
how it tells them apart. It writes every table that it changes as one whole
snapshot, registers it in the catalog, and publishes the reports on it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchworks.functions.columns import folded, is_pending, padded_time
from wrenchworks.operators import integrity as chk
from wrenchworks.operators.integrity import union_all
from wrenchworks.operators.links import least_linked
from wrenchworks.operators.rules import (
    compute_invoice_total,
    derive_annual_salary,
    derive_stock_value,
    refresh_last_service,
    stamp_odometer,
)
from wrenchworks.operators.stock import consume_stock
from wrenchworks.operators.updates import Update, update_rows
from wrenchworks.plans.ingest import quarantine, run_folder
from wrenchworks.plans.publishing import tables_written
from wrenchworks.plans import trends
from wrenchworks.schema import TABLES, TableSpec
from wrenchworks.sources.tables import Workshop, load_workshop, write_table

SINCE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 1, 1)


def append_batch(stored: DataFrame, judged: DataFrame, spec: TableSpec, run_dir: str) -> DataFrame:
    """Write ``stored`` and the rows of ``judged`` without reasons as one table, the others to quarantine.

    Returns the judged batch with ``accepted``.
    """
    decisions = write_table(judged.withColumn("accepted", F.size("_reasons") == 0), f"{run_dir}/_decisions/{spec.name}")
    accepted = decisions.where("accepted").select(*spec.columns)
    write_table(stored.select(*spec.columns).unionByName(accepted), f"{run_dir}/{spec.name}")
    write_table(quarantine(decisions, spec), f"{run_dir}/_quarantine/{spec.name}")
    return decisions


def split(table: DataFrame, is_new: Column) -> tuple[DataFrame, DataFrame]:
    """Stored rows and new ones; rows of which it isn't known are stored ones."""
    is_new = F.coalesce(is_new, F.lit(False))
    return table.where(~is_new), table.where(is_new)


def append_vehicles(spark: SparkSession, base_dir: str, year: int = 2018, out_dir: str | None = None) -> DataFrame:
    """Append the vehicles bought in ``year`` or later to the stored, older ones.

    Refused are vehicles whose id, registration or chassis number is taken,
    case and accents aside, and those that break a rule for vehicles. Stored
    vehicles stay as they are, whatever a new one claims. Returns
    (vehicle_id, accepted) for each new vehicle.
    """
    spec = TABLES["vehicles"]
    db = load_workshop(spark, base_dir, (spec.name, "workshop_customers"))
    stored, batch = split(db.vehicles, F.col("pur_year") >= year)
    parents = {"customer_id": db.workshop_customers}
    judged = chk.flag_rows(batch, spec, chk.ALL_RULES, parents, required=spec.required, stored=stored)
    run_dir = run_folder(spark, "append_vehicles", out_dir)
    decisions = append_batch(stored, judged, spec, run_dir)
    tables_written(spark, base_dir, run_dir, [spec.name])
    return decisions.select("vehicle_id", "accepted")


def _append_visits(db: Workshop, since: dt.datetime, run_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append the visits loaded from ``since`` on and refresh their vehicles.

    Returns the stored visits, the judged new ones and the written vehicles.
    """
    spec = TABLES["service_records"]
    stored, batch = split(db.service_records, F.col("loaded_at") >= F.lit(since))
    judged = chk.flag_rows(
        stamp_odometer(batch, db.vehicles),
        spec,
        (chk.DOMAIN, chk.FOREIGN_KEY, chk.UNIQUE),
        {"vehicle_id": db.vehicles, "customer_id": db.workshop_customers},
        stored=stored,
    ).withColumn("time", F.when(F.size("_reasons") == 0, padded_time("time")).otherwise(F.col("time")))
    decisions = append_batch(stored, judged, spec, run_dir)
    vehicles = write_table(refresh_last_service(db.vehicles, decisions.where("accepted"), stored), f"{run_dir}/vehicles")
    return stored, decisions, vehicles


def append_service_records(
    spark: SparkSession, base_dir: str, since: dt.datetime = SINCE, out_dir: str | None = None
) -> DataFrame:
    """Append the visits that arrived from ``since`` on to the stored ones, and refresh their vehicles.

    New visits get their odometer reading from the vehicle. A vehicle with an
    accepted visit gets the latest delivery date over its stored and accepted
    visits, so a late record never moves the date back. Returns vehicle_id,
    new_visits and prev_service for every vehicle.
    """
    db = load_workshop(spark, base_dir, ("service_records", "vehicles", "workshop_customers"))
    run_dir = run_folder(spark, "append_service_records", out_dir)
    _, decisions, vehicles = _append_visits(db, since, run_dir)
    tables_written(spark, base_dir, run_dir, ["service_records", "vehicles"])
    added = decisions.where("accepted").groupBy("vehicle_id").agg(F.count("*").alias("new_visits"))
    return vehicles.join(added, "vehicle_id", "left").select(
        "vehicle_id", F.coalesce("new_visits", F.lit(0)).alias("new_visits"), "prev_service"
    )


def _append_invoices(db: Workshop, visits: DataFrame, since: dt.datetime, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append the invoices loaded from ``since`` on, with totals from their visit; returns stored and judged ones."""
    spec = TABLES["payments"]
    stored, batch = split(db.payments, F.col("loaded_at") >= F.lit(since))
    judged = chk.flag_rows(
        compute_invoice_total(batch, visits).withColumn("payment_status", F.upper("payment_status")),
        spec,
        chk.ALL_RULES,
        {"customer_id": db.workshop_customers, "vehicle_id": db.vehicles, "record_id": visits},
        required=spec.required,
        stored=stored,
    )
    return stored, append_batch(stored, judged, spec, run_dir)


def _append_usages(db: Workshop, visits: DataFrame, since: dt.datetime, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Append the part usages loaded from ``since`` on and take them from stock; returns stored and judged ones.

    A usage that is stored already is refused, so that it isn't taken from stock twice.
    """
    spec = TABLES["part_usage"]
    stored, batch = split(db.part_usage, F.col("loaded_at") >= F.lit(since))
    parents = {"record_id": visits, "vehicle_id": db.vehicles, "team_id": db.teams, "part_id": db.spare_parts}
    known = stored.select("usage_seq").distinct().withColumn("_known", F.lit(True))
    again = F.when(F.col("_known"), F.array(F.lit(f"{chk.UNIQUE}:usage_seq"))).otherwise(F.array())
    judged = (
        chk.flag_rows(batch, spec, (chk.FOREIGN_KEY,), parents)
        .join(known, "usage_seq", "left")
        .withColumn("_reasons", F.concat("_reasons", again))
        .select(*spec.columns, "_reasons")
    )
    decisions = append_batch(stored, judged, spec, run_dir)
    write_table(consume_stock(db.spare_parts, decisions.where("accepted")).drop("lots"), f"{run_dir}/spare_parts")
    return stored, decisions


def load_new_arrivals(spark: SparkSession, base_dir: str, since: dt.datetime = SINCE, out_dir: str | None = None) -> DataFrame:
    """Add the visits, invoices and part usages that arrived from ``since`` on, and bring all that follows from them up to date.

    Visits come first, since an invoice or a usage may name one that arrived
    with it; if that visit is refused, so are they. Then vehicles get their last
    service date and parts their stock, and the reports on all five tables are
    published once. Refused rows go to quarantine with their reasons. Returns
    per table the rows stored before, added, rejected and updated.
    """
    names = ("service_records", "payments", "part_usage", "vehicles", "spare_parts")
    db = load_workshop(spark, base_dir, (*names, "workshop_customers", "teams"))
    run_dir = run_folder(spark, "load_new_arrivals", out_dir)
    stored_visits, new_visits, _ = _append_visits(db, since, run_dir)
    spec = TABLES["service_records"]
    visits = stored_visits.unionByName(new_visits.where("accepted").select(*spec.columns))
    stored_invoices, new_invoices = _append_invoices(db, visits, since, run_dir)
    stored_usages, new_usages = _append_usages(db, visits, since, run_dir)
    tables_written(spark, base_dir, run_dir, names)

    none = F.lit(0).cast("long")

    def appended(name: str, stored: DataFrame, judged: DataFrame) -> DataFrame:
        rows = stored.select(F.lit(None).cast("boolean").alias("accepted")).unionByName(judged.select("accepted"))
        return rows.agg(
            F.count_if(F.col("accepted").isNull()).alias("stored"),
            F.count_if("accepted").alias("added"),
            F.count_if(~F.col("accepted")).alias("rejected"),
        ).select(F.lit(name).alias("table_name"), "*", none.alias("updated"))

    def updated(name: str, judged: DataFrame) -> DataFrame:
        key = TABLES[name].key
        touched = judged.where("accepted").select(key).distinct().withColumn("_touched", F.lit(True))
        rows = db[name].select(key).join(touched, key, "left").agg(F.count("*").alias("stored"), F.count_if("_touched").alias("updated"))
        return rows.select(F.lit(name).alias("table_name"), "stored", none.alias("added"), none.alias("rejected"), "updated")

    return union_all(
        [
            appended("service_records", stored_visits, new_visits),
            appended("payments", stored_invoices, new_invoices),
            appended("part_usage", stored_usages, new_usages),
            updated("vehicles", new_visits),
            updated("spare_parts", new_usages),
        ]
    )


def same_vehicles(vehicles: DataFrame) -> DataFrame:
    """The vehicle_ids that are a vehicle registered before, with the least id of that vehicle as ``kept_id``.

    Rows with the same registration or chassis number, case and accents aside,
    are one vehicle, also through a third row. Blank numbers say nothing.
    """
    links = []
    for column in TABLES["vehicles"].unique_text:
        numbered = vehicles.where(F.col(column).rlike(r"(?U)\S")).select("vehicle_id", folded(column).alias("number"))
        shared = numbered.groupBy("number").agg(F.min("vehicle_id").alias("first"), F.max("vehicle_id").alias("_last"))
        links.append(numbered.join(shared.where("first != _last"), "number").select("vehicle_id", "first"))
    merged = least_linked(union_all(links), "vehicle_id", "first").where("id != least")
    return merged.select(F.col("id").alias("vehicle_id"), F.col("least").alias("kept_id"))


def merge_duplicate_vehicles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge vehicles that were registered more than once into the one with the least id.

    That one keeps its own values. Visits, invoices and part usages of the
    others become its own; nothing else in them changes and no row is dropped.
    Writes all four tables. Run again over them, it finds nothing to merge.
    Returns vehicle_id and kept_id for every removed vehicle, and how many
    visits, invoices and usages named it.
    """
    moved = {"service_records": "visits", "payments": "invoices", "part_usage": "usages"}
    db = load_workshop(spark, base_dir, ("vehicles", *moved))
    run_dir = run_folder(spark, "merge_duplicate_vehicles", out_dir)
    merged = write_table(same_vehicles(db.vehicles), f"{run_dir}/_decisions/vehicles")
    write_table(db.vehicles.join(merged, "vehicle_id", "left_anti").select(*db.vehicles.columns), f"{run_dir}/vehicles")
    for name in moved:
        rows = db[name].join(merged, "vehicle_id", "left").withColumn("vehicle_id", F.coalesce("kept_id", "vehicle_id"))
        write_table(rows.select(*db[name].columns), f"{run_dir}/{name}")
    tables_written(spark, base_dir, run_dir, ["vehicles", *moved])
    named = union_all(db[name].select("vehicle_id", F.lit(name).alias("_in")) for name in moved)
    counts = named.groupBy("vehicle_id").agg(*(F.count_if(F.col("_in") == name).alias(c) for name, c in moved.items()))
    return merged.join(counts, "vehicle_id", "left").select(
        "vehicle_id", "kept_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in moved.values())
    )


def close_open_visits(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Hand over every vehicle still in the shop on ``as_of``, and take its pending invoices as paid.

    Run again over the tables it wrote, it finds nothing to do. Returns
    record_id, delivery_date, odometer_reading and invoices_paid for every
    visit that was closed.
    """
    db = load_workshop(spark, base_dir, ("service_records", "payments", "vehicles"))
    run_dir = run_folder(spark, "close_open_visits", out_dir)
    handed_over = Update("service_records", "delivery_date is null", {"delivery_date": F.lit(as_of)})
    visits = write_table(update_rows(db.service_records, [(1, handed_over)], db.vehicles), f"{run_dir}/_decisions/service_records")
    closed = visits.where(F.size("_met") > 0)

    open_ids = closed.where("record_id is not null").select(F.col("record_id").alias("_closed")).distinct()
    marked = db.payments.join(open_ids, db.payments["record_id"] == open_ids["_closed"], "left")
    settles = is_pending() & F.col("_closed").isNotNull()
    payments = write_table(
        marked.select("*", settles.alias("_settled")).drop("_closed").withColumn(
            "payment_status", F.when(F.col("_settled"), F.lit("PAID")).otherwise(F.col("payment_status"))
        ),
        f"{run_dir}/_decisions/payments",
    )
    write_table(visits.drop("_met", "_log"), f"{run_dir}/service_records")
    write_table(payments.drop("_settled"), f"{run_dir}/payments")
    tables_written(spark, base_dir, run_dir, ["service_records", "payments"])
    paid = payments.where("_settled").groupBy("record_id").agg(F.count("*").alias("invoices_paid"))
    return closed.join(paid, "record_id", "left").select(
        "record_id", "delivery_date", "odometer_reading", F.coalesce("invoices_paid", F.lit(0)).alias("invoices_paid")
    )


def visit_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide table of visits and register it as ``visit_facts`` for analysts; returns its rows."""
    db = load_workshop(spark, base_dir, ("service_records", "vehicles", "part_usage", "payments"))
    run_dir = run_folder(spark, "visit_facts", out_dir)
    facts = write_table(trends.visit_facts(db), f"{run_dir}/visit_facts")
    tables_written(spark, base_dir, run_dir, ["visit_facts"])
    return facts


# A stock count, a price rise for old stock, and a pay rise for a team.
UPDATES = (
    Update("spare_parts", "part_id = 13", {"quantity": "50"}),
    Update("spare_parts", "purchase_date < date'2020-01-01'", {"purchase_price": "round(purchase_price * 1.1, 2)"}),
    Update("employees", "team_id = 1", {"hourly_pay": "hourly_pay + 10"}),
)


def update_tables(
    spark: SparkSession, base_dir: str, updates: tuple[Update, ...] = UPDATES, out_dir: str | None = None
) -> DataFrame:
    """Apply ``updates`` in order, with the workshop's rules for updated rows, and log every changed value.

    Parts and employees start with their stock value and salary filled in.
    Every updated table is written whole. Returns update_no (from 1),
    table_name, row_key, column_name, old_value and new_value.
    """
    names = list(dict.fromkeys(u.table for u in updates))
    db = load_workshop(spark, base_dir, {*names, "vehicles"})
    filled = {"spare_parts": derive_stock_value, "employees": derive_annual_salary}
    run_dir, logs = run_folder(spark, "update_rows", out_dir), []
    for name in names:
        numbered = [(i, u) for i, u in enumerate(updates, 1) if u.table == name]
        rows = filled[name](db[name]) if name in filled else db[name]
        updated = write_table(update_rows(rows, numbered, db.vehicles), f"{run_dir}/_decisions/{name}")
        write_table(updated.drop("_met", "_log"), f"{run_dir}/{name}")
        logs.append(updated.select(F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), F.explode("_log").alias("e")))
    tables_written(spark, base_dir, run_dir, names)
    return union_all(logs).select("e.update_no", "table_name", "row_key", "e.column_name", "e.old_value", "e.new_value")
