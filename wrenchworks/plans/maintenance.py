"""Maintenance jobs: integrity reports, change feeds, deletes, renumbering,
report publication and the full rebuild of derived tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchworks.operators import changes, histories, integrity, keys, rules
from wrenchworks.operators.ranges import number_rows
from wrenchworks.operators.stock import consume_stock
from wrenchworks.plans import reports
from wrenchworks.plans.publishing import DATABASE, publish, tables_written
from wrenchworks.schema import CORE_TABLES, TABLES
from wrenchworks.session import cut_lineage, new_run_dir
from wrenchworks.sources.tables import Workshop, finished_attempt, load_workshop, register_table, table_path, write_table

VEHICLE_CHILDREN = ("service_records", "payments", "part_usage")


def _run_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


# ---- integrity reports ---------------------------------------------------------


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_not_null(load_workshop(spark, base_dir, integrity.NOT_NULL_TABLES))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_unique(load_workshop(spark, base_dir, integrity.KEYED_TABLES))


def check_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return integrity.check_domains(load_workshop(spark, base_dir, integrity.DOMAIN_TABLES))


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    names = sorted({fk.child for fk in integrity.FOREIGN_KEYS} | {fk.parent for fk in integrity.FOREIGN_KEYS})
    return integrity.check_foreign_keys(load_workshop(spark, base_dir, names))


# ---- change feeds --------------------------------------------------------------


def apply_pay_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the pay change feed and write the updated employee table."""
    db = load_workshop(spark, base_dir, ("employees", "employee_pay_changes"))
    updated = changes.apply_pay_changes(db.employees, db.employee_pay_changes)
    run_dir = _run_dir(spark, "apply_pay_changes", out_dir)
    written = write_table(updated, f"{run_dir}/employees")
    tables_written(spark, base_dir, run_dir, ["employees"])
    return written.select("emp_id", "hourly_pay", "ann_salary")


def apply_stock_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stock and price change feed and write the updated part table."""
    db = load_workshop(spark, base_dir, ("spare_parts", "part_stock_changes"))
    updated = changes.apply_stock_changes(db.spare_parts, db.part_stock_changes)
    run_dir = _run_dir(spark, "apply_stock_changes", out_dir)
    written = write_table(updated, f"{run_dir}/spare_parts")
    tables_written(spark, base_dir, run_dir, ["spare_parts"])
    return written.select("part_id", "quantity", "purchase_price", "total_price")


def employee_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the periods in which each employee's pay and team stayed the same."""
    db = load_workshop(spark, base_dir, ("employees", "employee_pay_changes", "employee_team_changes"))
    history = histories.employee_history(db.employees, db.employee_pay_changes, db.employee_team_changes)
    run_dir = _run_dir(spark, "employee_history", out_dir)
    written = write_table(history, f"{run_dir}/employee_history")
    register_table(spark, DATABASE, "employee_history", f"{run_dir}/employee_history", base_dir)
    return written


# ---- deletes and renumbering ---------------------------------------------------


def _null_count(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col(column).isNull(), 1)).alias("nulls"))


def delete_vehicles_set_null(
    spark: SparkSession, base_dir: str, doomed: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Delete vehicles and set every visit, invoice and usage reference to them to NULL.

    ``doomed`` holds the vehicle_ids to delete; by default the vehicles
    without a registration number. Writes new snapshots of the four tables
    and returns (table_name, row_count, nulled_count); for vehicles,
    nulled_count is the number of rows removed.
    """
    db = load_workshop(spark, base_dir, ("vehicles", *VEHICLE_CHILDREN))
    if doomed is None:
        doomed = db.vehicles.where(F.col("reg_no").isNull()).select("vehicle_id")
    kept, children = keys.delete_set_null(
        db.vehicles, {n: db[n] for n in VEHICLE_CHILDREN}, "vehicles", doomed
    )
    run_dir = _run_dir(spark, "delete_vehicles_set_null", out_dir)
    new_vehicles = write_table(kept, f"{run_dir}/vehicles")
    before = db.vehicles.agg(F.count(F.lit(1))).scalar()
    counts = [
        _null_count(new_vehicles, "vehicle_id").select(
            F.lit("vehicles").alias("table_name"),
            F.col("n").alias("row_count"),
            (before - F.col("n")).alias("nulled_count"),
        )
    ]
    for name, df in children.items():
        new = write_table(df, f"{run_dir}/{name}")
        old_nulls = db[name].agg(F.count(F.when(F.col("vehicle_id").isNull(), 1))).scalar()
        counts.append(
            _null_count(new, "vehicle_id").select(
                F.lit(name).alias("table_name"),
                F.col("n").alias("row_count"),
                (F.col("nulls") - old_nulls).alias("nulled_count"),
            )
        )
    tables_written(spark, base_dir, run_dir, ["vehicles", *children])
    return integrity.union_all(counts)


def renumber_vehicle_keys(
    spark: SparkSession, base_dir: str, mapping: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Give vehicles new keys from ``mapping`` (old_key, new_key) and carry them into the children.

    A mapping that would collide with a kept key or another new key is
    refused before anything is written. Writes new snapshots of the four
    tables; returns (table_name, row_count, changed_count).
    """
    db = load_workshop(spark, base_dir, ("vehicles", *VEHICLE_CHILDREN))
    new_parent, children = keys.cascade_key_update(
        db.vehicles, {n: db[n] for n in VEHICLE_CHILDREN}, "vehicles", mapping
    )
    run_dir = _run_dir(spark, "renumber_vehicle_keys", out_dir)
    olds = mapping.select(F.col("old_key").alias("_old")).distinct()
    counts = []
    for name, df in {"vehicles": new_parent, **children}.items():
        write_table(df, f"{run_dir}/{name}")
        before = db[name].select("vehicle_id")
        changed = before.join(olds, before["vehicle_id"] == olds["_old"], "left_semi")
        counts.append(
            before.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                changed.agg(F.count(F.lit(1))).scalar().alias("changed_count"),
            )
        )
    tables_written(spark, base_dir, run_dir, ["vehicles", *children])
    return integrity.union_all(counts)


BORN_BEFORE = dt.date(1985, 1, 1)


def remove_and_renumber_staff(
    spark: SparkSession, base_dir: str, leavers: DataFrame | None = None, out_dir: str | None = None
) -> DataFrame:
    """Remove ``leavers`` (emp_id), by default everyone born before 1985, and number the others from 1 without gaps.

    Managers in employees and departments follow the new numbers; one who left
    or never was there becomes NULL. No other value changes and no department
    link is dropped. Writes both tables and returns old_emp_id, emp_id, mng_id
    and department_links for every remaining employee.
    """
    db = load_workshop(spark, base_dir, ("employees", "departments"))
    if leavers is None:
        leavers = db.employees.where(F.col("dob") < F.lit(BORN_BEFORE)).select("emp_id")
    staying = db.employees.join(leavers.select("emp_id"), "emp_id", "left_anti")
    numbered = cut_lineage(number_rows(staying, ["emp_id"], "_number"))
    numbers = numbered.select(F.col("emp_id").alias("_old"), F.col("_number").alias("_new"))

    def with_new_managers(table: DataFrame) -> DataFrame:
        return table.join(numbers, F.col("mng_id") == F.col("_old"), "left").withColumn("mng_id", F.col("_new")).drop("_old", "_new")

    run_dir = _run_dir(spark, "remove_and_renumber_staff", out_dir)
    renumbered = with_new_managers(numbered).withColumnRenamed("emp_id", "old_emp_id").withColumn("emp_id", F.col("_number").cast("long"))
    kept = write_table(renumbered.select("old_emp_id", *db.employees.columns), f"{run_dir}/_decisions/employees")
    write_table(kept.drop("old_emp_id"), f"{run_dir}/employees")
    departments = write_table(with_new_managers(db.departments).select(*db.departments.columns), f"{run_dir}/departments")
    tables_written(spark, base_dir, run_dir, ["employees", "departments"])
    links = departments.where("mng_id is not null").groupBy(F.col("mng_id").alias("emp_id")).agg(F.count("*").alias("links"))
    return kept.join(links, "emp_id", "left").select(
        "old_emp_id", "emp_id", "mng_id", F.coalesce("links", F.lit(0)).alias("department_links")
    )


# ---- reports -------------------------------------------------------------------


def publish_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten reports on the tables of ``base_dir`` and register tables and reports for SQL users.

    From then on, jobs that write one of the tables publish its reports again.
    Returns (report_name, row_count).
    """
    db = load_workshop(spark, base_dir)
    for name in db:
        register_table(spark, DATABASE, name, table_path(base_dir, name), base_dir)
    published = publish(db, _run_dir(spark, "publish_reports", out_dir), base_dir)
    return integrity.union_all(
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report_name"), "row_count") for name, df in published.items()
    )


# ---- full rebuild --------------------------------------------------------------


def _step(spark: SparkSession, path: str, build) -> DataFrame:
    """Run a rebuild step unless a finished attempt of it exists (resume after a stop).

    Each attempt writes to its own folder, so an attempt cut short is simply
    ignored and never overwritten.
    """
    done = finished_attempt(spark, path)
    if done:
        return spark.read.parquet(done)
    return write_table(build(), f"{path}/attempt={uuid.uuid4().hex[:12]}")


def rebuild_workshop_snapshot(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rebuild every derived table and report from the raw tables, in dependency order.

    Order: rows judged (those with dangling references or broken rules are
    quarantined with their reasons, beside the clean ones), pay
    changes into salaries, stock changes into parts, odometers stamped on
    visits, last service dates on vehicles, invoice totals, stock consumed by
    usage in usage_seq order, then the reports. Each step writes a snapshot
    under ``run_dir``; rerunning with the same ``run_dir`` skips finished
    steps, so a stopped rebuild resumes where it stopped. Returns
    (step, table_name, row_count).
    """
    run_dir = _run_dir(spark, "rebuild_workshop_snapshot", run_dir)
    raw = load_workshop(spark, base_dir, TABLES)
    clean, quarantined = {}, {}
    for name, spec in TABLES.items():
        parents = {fk.column: raw[fk.parent] for fk in integrity.edges_of(name)}

        def judge(name=name, spec=spec, parents=parents):
            return integrity.flag_rows(raw[name], spec, integrity.validation_rules(name), parents).select(
                *spec.columns, "_reasons"
            )

        judged = _step(spark, f"{run_dir}/judged/{name}", judge)
        clean[name] = judged.where(F.size("_reasons") == 0).select(*spec.columns)
        quarantined[name] = judged.where(F.size("_reasons") > 0)
    db = Workshop(clean)
    derived = {}
    derived["employees"] = _step(
        spark, f"{run_dir}/derived/employees", lambda: changes.apply_pay_changes(db.employees, db.employee_pay_changes)
    )
    restocked = _step(
        spark, f"{run_dir}/derived/parts_restocked", lambda: changes.apply_stock_changes(db.spare_parts, db.part_stock_changes)
    )
    derived["service_records"] = _step(
        spark, f"{run_dir}/derived/service_records", lambda: rules.stamp_odometer(db.service_records, db.vehicles)
    )
    derived["vehicles"] = _step(
        spark, f"{run_dir}/derived/vehicles", lambda: rules.refresh_last_service(db.vehicles, db.service_records)
    )
    derived["payments"] = _step(
        spark, f"{run_dir}/derived/payments", lambda: rules.compute_invoice_total(db.payments, db.service_records)
    )
    derived["spare_parts"] = _step(
        spark, f"{run_dir}/derived/spare_parts", lambda: consume_stock(restocked, db.part_usage).drop("lots")
    )
    final = db.replace(**derived)
    published = {}
    for name in CORE_TABLES:
        if name in derived:
            register_table(spark, DATABASE, name, finished_attempt(spark, f"{run_dir}/derived/{name}"), base_dir)
        else:
            clean_rows = "size(_reasons) = 0"
            register_table(spark, DATABASE, name, finished_attempt(spark, f"{run_dir}/judged/{name}"), base_dir, clean_rows)
    for name, report in reports.REPORTS.items():
        def build(name=name, report=report):
            if name == "profit_margin":
                return reports.profit_margin_of(published["team_paid"], published["team_expense"])
            return report(final)

        published[name] = _step(spark, f"{run_dir}/reports/{name}", build)
        register_table(spark, DATABASE, name, finished_attempt(spark, f"{run_dir}/reports/{name}"), base_dir)
    log = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(step).alias("step"), F.lit(name).alias("table_name"), "row_count")
        for step, tables in (("clean", clean), ("quarantined", quarantined), ("derived", derived))
        for name, df in tables.items()
    ]
    log += [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("report").alias("step"), F.lit(name).alias("table_name"), "row_count")
        for name, df in published.items()
    ]
    return integrity.union_all(log)
